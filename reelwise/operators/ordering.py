"""Ranking, row numbering and running aggregates that scale to skewed groups.

A standard window sorts each group in a single task. Here rows are range-partitioned by both the
group keys and the sort order, so a large group spans consecutive partitions. Partitions are
processed in parallel, and only one summary row per group and partition is combined across them.
"""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from reelwise.workspace import checkpointed

Order = Sequence[Column | str]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
# monotonically_increasing_id stores the 0-based row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def row_index_in_partition() -> Column:
    """Return each row's 0-based index within its partition."""
    return monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)


def _range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort, adding the partition id ``_slice`` and 0-based index ``_row``.

    Range bounds are sampled, so the result is checkpointed: all downstream reads and task retries
    must see the same partitions.
    """
    return checkpointed(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_slice": spark_partition_id(), "_row": row_index_in_partition()})
    )


def number_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Add ``position``, the 1-based row number in the given order, and ``total``, the row count."""
    partitioned = _range_partition(df, order_by)
    # Only one count per partition is collected. JSON encoding keeps the offsets in one literal.
    sizes = dict(partitioned.groupBy("_slice").count().collect())
    partition_ids = range(max(sizes, default=0) + 1)
    offsets = list(accumulate((sizes.get(pid, 0) for pid in partition_ids), initial=0))
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_slice")]
    return partitioned.select(
        *df.columns,
        (offset + col("_row") + 1).alias("position"),
        lit(offsets[-1]).cast("bigint").alias("total"),
    )


def number_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Add a 1-based ``position`` per group and the group size ``total``. Keys must be non-null."""
    partitioned = _range_partition(df, [*keys, *order_by])
    group_window = Window.partitionBy(*keys)
    preceding_count = F.sum("_size").over(group_window.orderBy("_slice")) - col("_size")
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(count("*").alias("_size"), F.min("_row").alias("_first_row"))
        .select(
            *keys,
            "_slice",
            (preceding_count - col("_first_row") + 1).alias("_shift"),
            F.sum("_size").over(group_window).alias("total"),
        )
    )
    return partitioned.join(offsets, [*keys, "_slice"]).select(
        *df.columns, (col("_row") + col("_shift")).alias("position"), "total"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based rank in ``rank_col``.

    Spark's window group limit keeps only ``k`` rows per group in each task before the shuffle,
    which mitigates skew. It only applies up to a configured threshold, so larger values of ``k``
    fall back to range-partitioned numbering.
    """
    if k < int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)
    numbered = number_rows_per_group(df, keys, order_by).filter(col("position") <= k)
    return numbered.select(*df.columns, col("position").cast("int").alias(rank_col))


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    **aggregates: tuple[Callable[[str], Column], Column],
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    Each aggregate is given as ``name=(agg_fn, value)``. The function must be able to merge its own
    partial results, as ``sum``, ``min`` and ``max`` can. The first row of a group gets null.
    """

    def aggregate_preceding(
        partition_cols: Sequence[str], sort_cols: Order
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding)
            for name, (agg_fn, _) in aggregates.items()
        }

    values = {name: value for name, (_, value) in aggregates.items()}
    partitioned = _range_partition(df, [*keys, *order_by]).withColumns(
        {**values, "_is_row": lit(True)}
    )
    # When a group spans partitions, seed each one with the aggregate of the preceding partitions.
    seed_rows = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()])
        .withColumns(aggregate_preceding(keys, ["_slice"]))
        .dropna(how="all", subset=list(aggregates))
        .withColumn("_is_row", lit(False))
    )
    return (
        partitioned.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(aggregate_preceding([*keys, "_slice"], ["_is_row", "_row"]))
        .filter("_is_row")
        .select(*df.columns, *aggregates)
    )
