"""Tests for row numbering and running aggregates with a hot key that spans all partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id

from reelwise.operators.ordering import (
    number_rows,
    number_rows_per_group,
    top_per_group,
    with_preceding_aggregates,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    rng = random.Random(1)
    records = [
        (
            rng.choice(["hot", "hot", "hot", f"key{rng.randrange(40)}", "first"]),
            n,
            value,
        )
        for n in range(600)
        for value in [rng.choice([None, 1, 2, 3])]
    ]
    return make_df(spark, "key string, id int, value int", records).repartition(3)


def _get_sort_columns():
    return [desc("value"), "id"]


def test_number_rows_matches_global_window(rows):
    row_number = F.row_number().over(Window.orderBy(*_get_sort_columns()))
    assert_rows_equal(
        number_rows(rows, _get_sort_columns()), rows.select("*", row_number, lit(600))
    )


def test_number_rows_per_group_matches_partitioned_window(rows):
    window = Window.partitionBy("key")
    row_number = F.row_number().over(window.orderBy(*_get_sort_columns()))
    group_size = count("*").over(window)
    assert_rows_equal(
        number_rows_per_group(rows, ["key"], _get_sort_columns()),
        rows.select("*", row_number, group_size),
    )


def test_with_preceding_aggregates_matches_partitioned_window(rows):
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    value = col("value")
    result_df = with_preceding_aggregates(
        rows, ["key"], ["id"], total=(F.sum, value), least=(F.min, value)
    )
    assert_rows_equal(
        result_df,
        rows.select("*", F.sum(value).over(window), F.min(value).over(window)),
    )


def test_hot_key_is_split_across_partitions(rows):
    running_counts_df = with_preceding_aggregates(
        rows, ["key"], ["id"], before=(F.sum, lit(1))
    )
    for result_df in (running_counts_df, number_rows_per_group(rows, ["key"], ["id"])):
        rows_with_partition = result_df.select(
            "*", spark_partition_id().alias("task")
        ).collect()
        assert (
            len(Counter(row.task for row in rows_with_partition if row.key == "hot"))
            > 1
        )


def test_top_per_group_applies_partial_limit_before_shuffle(rows):
    assert "Partial" in next(
        line
        for line in reversed(
            get_physical_plan(
                top_per_group(rows, ["key"], _get_sort_columns(), 5)
            ).splitlines()
        )
        if "WindowGroupLimit" in line
    )


def test_top_per_group_is_unchanged_above_window_group_limit_threshold(rows, configure):
    expected = top_per_group(rows, ["key"], _get_sort_columns(), 5).collect()
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "2"})
    assert_rows_equal(top_per_group(rows, ["key"], _get_sort_columns(), 5), expected)
