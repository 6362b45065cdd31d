"""Top-k ranking for movie tables that are too large for a single task.

Each pool is split into shards by descending vector norm. The shards are searched in passes that
double in size. Each pass raises a user's score threshold, and the next pass prunes the shards whose
maximum norm is too small to reach it.
"""

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from reelwise.functions.draws import hash_bucket
from reelwise.functions.once import evaluate_once
from reelwise.functions.vectors import length
from reelwise.model.candidates import CandidateIndex
from reelwise.model.pools import POOL_USER_KEY, POOLED_LISTS_SCHEMA, lists_of, with_seen
from reelwise.operators.joins import broadcast_if_small, skew_join
from reelwise.operators.ordering import number_rows_per_group, top_per_group
from reelwise.workspace import checkpointed, task_count

_SHARD_KEY = ["pool", "shard"]
# Upper bound on a score's rounding error, relative to the product of the two vector norms.
_ROUNDING_TOLERANCE = 1e-12
_TASKS_PER_CORE = 3


def rank_by_shards(
    users: DataFrame,
    movies: DataFrame,
    seen: DataFrame | None,
    rank: int,
    k: int,
    shard_movies: int,
    block_users: int,
) -> DataFrame:
    """Compute the same result as ``rank_by_broadcast``, one shard and user block at a time."""
    movies_with_norm = movies.withColumn("length", length("features", rank))
    numbered_df = number_rows_per_group(
        movies_with_norm, ["pool"], [desc("length"), "movie_id"]
    )
    sharded = numbered_df.withColumn(
        "shard", floor((col("position") - 1) / shard_movies)
    )
    shard_stats = broadcast_if_small(_summarize_shards(sharded))
    seen = None if seen is None else checkpointed(seen)

    empty_list = array().cast(
        StructType.fromDDL(POOLED_LISTS_SCHEMA)["recommendations"].dataType
    )
    state_df = checkpointed(users).withColumn("recommendations", empty_list)
    active_users = skew_join(state_df, shard_stats, ["pool"])
    results, start_shard = [], 0
    while not results or not active_users.isEmpty():
        end_shard = max(1, 2 * start_shard)
        in_pass = (col("shard") >= start_shard) & (col("shard") < end_shard)
        shards = sharded.filter(in_pass).select(*movies.columns, "shard")
        user_shards = _with_candidate_shards(active_users, rank, k, start_shard).select(
            *POOL_USER_KEY, "features", "to_beat", explode("prospects").alias("shard")
        )
        shard_top_k = _rank_visits(
            user_shards.filter(in_pass), shards, seen, rank, k, block_users
        )
        top_k = _merge_lists(
            active_users.select(*shard_top_k.columns).union(shard_top_k), k
        )
        state_df = checkpointed(
            active_users.select(*users.columns).join(top_k, POOL_USER_KEY, "left")
        )

        next_pass_df = _with_candidate_shards(
            skew_join(state_df, shard_stats, ["pool"]), rank, k, end_shard
        )
        is_done = size("prospects") == 0
        results.append(next_pass_df.filter(is_done).select(*shard_top_k.columns))
        active_users = next_pass_df.filter(~is_done)
        start_shard = end_shard
    return reduce(DataFrame.union, results).dropna(subset="recommendations")


def rank_in_one_pass(
    users: DataFrame,
    movies: DataFrame,
    seen: DataFrame | None,
    rank: int,
    k: int,
    shard_movies: int,
    block_users: int,
) -> DataFrame:
    """Compute the same result as ``rank_by_shards`` by scanning every shard in a single pass.

    Use this when there are so few users that a full scan is cheaper than sorting the movies.
    """
    num_shards = max(1, math.ceil(movies.count() / shard_movies))
    sharded = movies.withColumn("shard", hash_bucket(num_shards, "movie_id"))
    user_shards = users.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    return checkpointed(
        _merge_lists(_rank_visits(user_shards, sharded, seen, rank, k, block_users), k)
    )


def _summarize_shards(sharded: DataFrame) -> DataFrame:
    """Return one row per pool, listing its ``shards`` with the maximum vector norm of each."""
    return checkpointed(
        sharded.groupBy(*_SHARD_KEY)
        .agg(F.max("length").alias("longest"))
        .groupBy("pool")
        .agg(collect_list(struct("shard", "longest")).alias("shards"))
    )


def _with_candidate_shards(
    users: DataFrame, rank: int, k: int, start_shard: int
) -> DataFrame:
    """Add each user's score threshold and the shards from ``start_shard`` on that could meet it."""

    def is_candidate(shard: Column) -> Column:
        return (shard["shard"] >= start_shard) & (
            shard["longest"] * col("reach") >= col("to_beat")
        )

    threshold = coalesce(
        get("recommendations", k - 1)["prediction"], lit(float("-inf"))
    )
    norm_bound = length("features", rank) * (1 + _ROUNDING_TOLERANCE)
    bounds_df = users.withColumn("to_beat", threshold).withColumn(
        "reach", evaluate_once(norm_bound)
    )
    return bounds_df.withColumn("prospects", F.filter("shards", is_candidate)["shard"])


def _rank_visits(
    visits: DataFrame,
    sharded: DataFrame,
    seen: DataFrame | None,
    rank: int,
    k: int,
    block_users: int,
) -> DataFrame:
    """Return the top ``k`` per user-shard pair, replicating a shard to each of its user blocks."""

    def rank_block(user_block: pa.Table, shard: pa.Table) -> pa.Table:
        return lists_of(user_block, CandidateIndex(shard, rank, k))

    num_blocks = ceil(count("*") / block_users).cast("int").alias("blocks")
    block_counts = broadcast_if_small(
        checkpointed(visits.groupBy(*_SHARD_KEY).agg(num_blocks))
    )
    # Blocks are small to shuffle but slow to rank, so Spark must not coalesce partitions by size.
    num_partitions = _TASKS_PER_CORE * task_count(visits.sparkSession)
    block_key = [*_SHARD_KEY, "block"]
    user_blocks = (
        skew_join(
            with_seen(visits, seen, sharded, _SHARD_KEY), block_counts, _SHARD_KEY
        )
        .withColumn("block", hash_bucket(col("blocks"), "user_id"))
        .repartition(num_partitions, *block_key)
    )
    replicated_shards = (
        skew_join(
            sharded.repartition(num_partitions, "movie_id"), block_counts, _SHARD_KEY
        )
        .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
        .repartition(num_partitions, *block_key)
    )
    cogrouped = user_blocks.groupBy(*block_key).cogroup(
        replicated_shards.groupBy(*block_key)
    )
    return cogrouped.applyInArrow(rank_block, POOLED_LISTS_SCHEMA)


def _merge_lists(partial_lists: DataFrame, k: int) -> DataFrame:
    entries = partial_lists.select(*POOL_USER_KEY, inline("recommendations"))
    top_k = top_per_group(entries, POOL_USER_KEY, [desc("prediction"), "movie_id"], k)
    entry = struct("rank", struct("movie_id", "prediction").alias("entry"))
    sorted_entries = sort_array(collect_list(entry))["entry"]
    return top_k.groupBy(*POOL_USER_KEY).agg(sorted_entries.alias("recommendations"))
