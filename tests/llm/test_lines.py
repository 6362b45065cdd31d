"""Tests for line deduplication against a dictionary-based reference implementation."""

import numpy as np
import pytest

from reelwise.llm import queries
from reelwise.llm.lines import drop_common_lines, index_lines
from reelwise.llm.perfect_hash import PerfectHash
from tests.building import make_df
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.brute_force import sha256, remove_common_lines
from tests.llm.corpus import (
    COPYRIGHT_NOTICE,
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    assert_conflicting_columns_preserved,
    generate_text,
    read_document_texts,
    create_df_with_conflicting_columns,
)


def test_line_dedup_matches_brute_force_without_join(spark, corpus):
    expected = [
        (*row, sha256(kept_text))
        for *row, kept_text in remove_common_lines(read_document_texts(corpus))
    ]
    result_df = queries.common_lines(spark, corpus)
    assert_rows_equal(result_df, expected)
    assert "Join" not in get_physical_plan(result_df)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_sharded_index_matches_brute_force_with_and_without_broadcast(
    spark, as_if_large, broadcast_bytes
):
    min_length_line, short_line = "é" * 20, "é" * 19
    rows = EDGE_CASE_TEXTS + [
        (200 + n, f"{min_length_line}\n{short_line}\n{COPYRIGHT_NOTICE}")
        for n in range(300)
    ]
    docs_df = create_df_with_conflicting_columns(spark, rows)
    index = index_lines(docs_df, shard_lines=500)
    cleaned_rows = drop_common_lines(
        docs_df, index, 3, broadcast_bytes, task_probes=400
    ).collect()
    actual = [
        (row.doc_id, row.n_lines, row.n_dropped, row.kept_text) for row in cleaned_rows
    ]
    assert index.shard_count > 5
    assert_rows_equal(actual, remove_common_lines(rows))
    assert_conflicting_columns_preserved(cleaned_rows)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_fingerprints_prevent_dropping_unindexed_lines(spark, broadcast_bytes):
    index = index_lines(
        make_df(spark, TEXT_SCHEMA, [(n, COPYRIGHT_NOTICE) for n in range(3)])
    )
    new_docs_df = make_df(
        spark, TEXT_SCHEMA, [(9, f"{generate_text(1, 2_400)}\n{COPYRIGHT_NOTICE}")]
    )
    cleaned_df = drop_common_lines(new_docs_df, index, broadcast_bytes=broadcast_bytes)
    assert cleaned_df.first().kept_text == generate_text(1, 2_400)


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.column_stack([np.arange(count) % 7, np.arange(count) // 7]).astype(
        np.uint64
    )
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.marks.words.nbytes <= 16 + count / 2
