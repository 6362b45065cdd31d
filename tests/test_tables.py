"""Tests for stored tables: atomic writes, failed writes, idempotent replays and upserts."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from reelwise.sources.formats import CSV, JSON_LINES, MULTILINE_CSV, PARQUET
from reelwise.sources.inputs import read_validated_inputs, scan
from reelwise.sources.tables import KeyedTable, StoredTable
from tests.building import make_df
from tests.comparing import assert_rows_equal, get_physical_plan

SCHEMA = "id int, text string"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


@pytest.fixture
def stored(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], max_parts=3)


def test_appends_accumulate_until_table_is_replaced(stored, rows):
    assert not stored.exists() and stored.read().isEmpty()
    stored.append(rows((1, "a")))
    stored.append(rows((1, "a")))
    snapshot_df = stored.read()
    stored.replace(rows((2, "b")))
    assert_rows_equal(stored.read(), [(2, "b")])
    assert_rows_equal(snapshot_df, [(1, "a"), (1, "a")])


def test_failed_write_leaves_table_unchanged(spark, stored, rows):
    stored.replace(rows((1, "a")))
    failing_col = (
        when(col("id") < 99, "x").otherwise(raise_error("stopped")).alias("text")
    )
    with pytest.raises(PySparkException):
        stored.replace(spark.range(100).select(col("id").cast("int"), failing_col))
    assert_rows_equal(stored.read(), [(1, "a")])
    stored.append(rows((2, "b")))
    assert_rows_equal(stored.read(), [(1, "a"), (2, "b")])


def test_labeled_appends_are_idempotent_and_support_time_travel(stored, rows):
    stored.append(rows((1, "a")), "batch-1")
    stored.append(rows((2, "b")), "batch-2")
    stored.append(rows((3, "replayed")), "batch-2")
    assert_rows_equal(stored.read(), [(1, "a"), (2, "b")])
    assert_rows_equal(stored.read(before="batch-2"), [(1, "a")])


def test_upserts_overwrite_by_key_and_survive_compaction(keyed, rows):
    expected = {}
    for step in range(6):
        changes = {0: f"step {step}", step: None, step + 1: "new"}
        keyed.upsert(rows(*changes.items()))
        expected.update(changes)
        assert_rows_equal(keyed.read(), expected.items())
        assert max(map(len, keyed.parts())) <= 3
    assert_rows_equal(keyed.rows_for(rows((0, ""), (0, ""), (99, ""))), [(0, "step 5")])


def test_key_filter_is_pushed_down_to_every_file_scan(keyed, rows):
    for text in "abc":
        keyed.upsert(rows((1, text), (2, text)))
    filtered_df = keyed.read().filter("id = 1")
    scans = [
        line
        for line in get_physical_plan(filtered_df).splitlines()
        if "FileScan" in line
    ]
    assert scans and all("EqualTo(id,1)" in line for line in scans)
    assert_rows_equal(filtered_df, [(1, "c")])


def test_small_upsert_writes_one_file_per_bucket_regardless_of_partitioning(
    keyed, rows
):
    keyed.upsert(rows(*enumerate("abcdefgh")).repartition(4).checkpoint())
    assert len(keyed.read().inputFiles()) == sum(map(len, keyed.parts()))


def test_single_key_merge_reads_and_compacts_one_bucket(keyed, rows, monkeypatch):
    keyed.replace(rows(*enumerate("abcdefghijklmnop")))
    initial_layout = keyed.parts()
    original_load = KeyedTable._load
    buckets_read = set()

    def spy_load(table, parts):
        parts = list(parts)
        buckets_read.update(part.rpartition("/")[2] for part in parts)
        return original_load(table, parts)

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_load", spy_load)
        for text in "wxyz":
            keyed.merge(rows((5, text)))

    changed_buckets = [
        after for after, before in zip(keyed.parts(), initial_layout) if after != before
    ]
    assert (
        len(initial_layout) > 1
        and len(buckets_read) == 1
        and list(map(len, changed_buckets)) == [2]
    )
    assert_rows_equal(keyed.read(), enumerate("abcdezghijklmnop"))


def test_replay_reads_snapshot_before_its_label_despite_compaction(keyed, rows):
    for batch_id, text in enumerate("abcd"):
        keyed.upsert(rows((1, text)), f"batch{batch_id}")
    bigint_key_df = rows((1, "")).select(col("id").cast("bigint"))
    assert_rows_equal(keyed.rows_for(bigint_key_df, before="batch3"), [(1, "c")])


def test_merge_writes_only_changed_rows(spark, keyed, rows):
    keyed.merge(rows((1, "a"), (2, None)))
    keyed.merge(rows((1, "a"), (2, None)))
    assert len(keyed.commits()) == 1
    keyed.merge(rows((1, "b"), (2, None)))
    last_commit_path = f"{keyed.location}/{keyed.commits()[-1].name}"
    assert_rows_equal(scan(spark, last_commit_path, columns=["text"]), [("b",)])


@pytest.mark.parametrize("file_format", [PARQUET, JSON_LINES, CSV, MULTILINE_CSV])
def test_file_formats_round_trip(spark, tmp_path, rows, file_format):
    texts = [
        None,
        "",
        " padded ",
        '"',
        'a\\"b',
        "a,b",
        "#",
        "null",
        "NaN",
        "\x00",
        "é🎬",
    ]
    texts += [] if file_format is CSV else ["a\nb", "a\r\nb", "\r"]
    table = StoredTable(spark, str(tmp_path), SCHEMA, file_format)
    table.replace(rows(*enumerate(texts)))
    assert_rows_equal(table.read(), enumerate(texts))


def test_rejects_inputs_with_mismatched_schema(spark, tmp_path):
    make_df(spark, "movie_id int, title string", []).write.parquet(
        str(tmp_path / "movies.parquet")
    )
    with pytest.raises(
        ValueError, match="movie_id should be bigint but is int.*genres.*missing"
    ):
        read_validated_inputs(spark, str(tmp_path), "movies")
