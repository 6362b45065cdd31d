"""Tests that a partial recommendation refresh avoids recomputation and skips unaffected users."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import udf
from reelwise.operators.joins import BROADCAST_THRESHOLD_BYTES, filter_by_ids
from reelwise.sources.tables import KeyedTable
from tests.building import timestamp_at, make_df
from tests.comparing import assert_rows_equal, get_physical_plan


def _with_evaluation_counter(df, column, counter):
    @udf(df.schema[column].dataType)
    def count_evaluation(value):
        counter.add(1)
        return value

    return df.withColumn(column, count_evaluation.asNondeterministic()(column))


def test_materialized_changes_are_not_reaggregated(spark, tmp_path):
    evaluation_counter = spark.sparkContext.accumulator(0)
    schema = "id bigint, total bigint"
    totals_table = KeyedTable(spark, str(tmp_path), schema, ["id"])
    totals_table.replace(make_df(spark, schema, [(1, 10), (2, 20)]))

    def sum_totals(df):
        return _with_evaluation_counter(
            df.groupBy("id").agg(F.sum("total").alias("total")),
            "total",
            evaluation_counter,
        )

    before_df, after_df = totals_table.accumulate(
        make_df(spark, schema, [(1, 5)]), sum_totals, keep=True
    )
    assert_rows_equal(before_df.union(after_df), [(1, 10), (1, 15)])
    assert evaluation_counter.value == 1


@pytest.mark.parametrize("max_bytes", [0, BROADCAST_THRESHOLD_BYTES])
def test_filter_by_ids_handles_bitmap_collisions(spark, monkeypatch, max_bytes):
    monkeypatch.setattr("reelwise.operators.joins._BITMAP_WORDS", 2)
    ids = [(value,) for value in range(-500, 500, 7)]
    ids_df = make_df(spark, "id bigint", [*ids, *ids, (None,), (2**63 - 1,)])
    assert_rows_equal(
        filter_by_ids(spark.range(-500, 500), ids_df, "id", max_bytes), ids
    )


def test_filter_by_ids_prefilters_rows_before_shuffle(spark, as_if_large):
    plan = get_physical_plan(
        filter_by_ids(spark.range(1_000), spark.range(10), "id", max_bytes=0)
    )
    expected_order = (
        "SortMergeJoin",
        "Exchange hashpartitioning",
        "BroadcastHashJoin",
        "& shiftleft",
    )
    assert sorted(expected_order, key=plan.index) == list(expected_order)
