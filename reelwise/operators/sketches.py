"""Low-cost approximate statistics for the rating matrix, using fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from reelwise.operators.profiles import sparsity_pct
from reelwise.schemas import RATING_COLUMNS

PERCENTILES = (10, 25, 50, 75, 90, 99)
# A 2^15-entry sketch is exact below that cardinality and has a 0.55% standard error above it.
_DISTINCT_SKETCH_BITS = 15
_MERGE_GROUPS = 512


def _merge_group() -> Column:
    """Return the grouping key for a two-stage merge, so no single task reads every sketch."""
    return spark_partition_id() % _MERGE_GROUPS


def estimate_matrix_size(ratings: DataFrame) -> DataFrame:
    """Return one row with exact ``valid_rows`` and estimated distinct triples, users and movies.

    A theta sketch retains the smallest hashes, so duplicates and partitioning do not affect it.
    """
    inputs = {
        "rating_count": xxhash64(*RATING_COLUMNS),
        "user_count": col("user_id"),
        "movie_count": col("movie_id"),
    }
    sketches = [
        theta_sketch_agg(inputs[n], _DISTINCT_SKETCH_BITS).alias(n) for n in inputs
    ]
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _DISTINCT_SKETCH_BITS)).alias(name)
        for name in inputs
    ]
    return (
        ratings.groupBy(_merge_group())
        .agg(count("*").alias("rows"), *sketches)
        .agg(coalesce(F.sum("rows"), lit(0)).alias("valid_rows"), *estimates)
        .select("*", sparsity_pct())
    )


def estimate_popular_movies(ratings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every movie with at least ``min_share`` of the rows, and none below half of that.

    A frequent-items sketch with n counters has an error of at most 3.5 / n of the rows, regardless
    of input order. It is sized to keep the error below 25% of ``min_share``, and results are
    filtered at 75% of ``min_share``.
    """
    num_counters = int(16 / min_share)
    top_k = int(2 / min_share) + 1
    return (
        ratings.groupBy(_merge_group())
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(movie_id, {num_counters})").alias("sketch"),
        )
        # Group by a constant so that empty input, which has no sketch to read, produces no row.
        .groupBy(lit("all"))
        .agg(
            F.sum("rows").alias("total_rows"),
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        )
        .select(inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_rows")
        .toDF("movie_id", "estimated_count", "total_rows")
        .filter(col("estimated_count") >= col("total_rows") * (0.75 * min_share))
    )


def estimate_count_percentiles(
    counts: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of the ``count_ratings_per_entity`` output for each ``side``.

    The relative rank error is at most ``1 / accuracy``.
    """
    values = percentile_approx("rating_count", [p / 100 for p in percentiles], accuracy)
    return (
        counts.groupBy("side")
        .agg(values.alias("rating_count"), count("*").alias("entity_count"))
        .withColumn("percentile", lit(list(percentiles)))
        .select(
            "side", inline(arrays_zip("percentile", "rating_count")), "entity_count"
        )
    )
