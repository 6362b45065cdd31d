"""Exact top-k recommendations without materializing the user-movie cross join.

Tasks score batches of users against movie vectors and emit only top-k lists. The strategy depends
on the movie count: a small table is broadcast in full. For a larger one, only the largest-radius
movies are broadcast, and users left unresolved fall back to a sharded search of the full table.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelwise.model.factors import FactorModel
from reelwise.model.outermost import rank_outermost
from reelwise.model.pools import rank_by_broadcast
from reelwise.model.shards import rank_by_shards, rank_in_one_pass
from reelwise.operators.browse import movies_by_genre
from reelwise.operators.joins import filter_by_keys, skew_join
from reelwise.operators.lists import flatten_lists
from reelwise.workspace import checkpointed

# Number of recommendations per user in the app and in offline reports.
APP_LIST_LENGTH = 8
REPORT_LIST_LENGTH = 10


@dataclass(frozen=True)
class RankingLimits:
    """The maximum number of vector values to broadcast, and the per-task sizes used above it."""

    broadcast_values: int = 4_000_000
    shard_movies: int = 100_000
    block_users: int = 20_000


DEFAULT_LIMITS = RankingLimits()


def rank_pools(
    users: DataFrame,
    movies: DataFrame,
    rank: int,
    k: int,
    seen: DataFrame | None = None,
    limits: RankingLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the top ``k`` of the ``movies`` in the same ``pool`` for each row of ``users``.

    Lists are sorted by descending score, with ties broken by lower movie id. Pairs in ``seen`` are
    excluded, and users with no remaining candidates are omitted.
    """
    if k < 1:
        raise ValueError(f"A list must have room for at least one movie, not {k}.")
    users = users.select("pool", "user_id", "features")
    # Both sides may derive from the same DataFrame; aliases avoid ambiguous self-join columns.
    columns = [col(name).alias(name) for name in ("pool", "movie_id", "features")]
    movies = checkpointed(movies.select(*columns))
    num_values = movies.count() * rank
    tile_shape = (limits.shard_movies, limits.block_users)
    if num_values <= limits.broadcast_values:
        return rank_by_broadcast(users, movies, seen, rank, k)
    if limits.broadcast_values < k * rank:
        return rank_by_shards(users, movies, seen, rank, k, *tile_shape)
    top_k, unresolved_users = rank_outermost(
        users, movies, seen, rank, k, limits.broadcast_values / num_values
    )
    unresolved_users = checkpointed(unresolved_users)
    if not (num_unresolved := unresolved_users.count()):
        return top_k
    seen = None if seen is None else filter_by_keys(seen, unresolved_users, ["user_id"])
    rank_fn = (
        rank_in_one_pass if num_unresolved <= limits.block_users else rank_by_shards
    )
    return top_k.union(rank_fn(unresolved_users, movies, seen, rank, k, *tile_shape))


def recommend(
    model: FactorModel,
    k: int = REPORT_LIST_LENGTH,
    seen: DataFrame | None = None,
    limits: RankingLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each user's ``recommendations`` from all model movies, excluding ``seen`` pairs."""
    users, movies = (
        df.withColumn("pool", lit("")) for df in (model.users, model.movies)
    )
    return rank_pools(users, movies, model.rank, k, seen, limits).drop("pool")


def recommend_by_genre(
    model: FactorModel,
    interests: DataFrame,
    catalog: DataFrame,
    k: int = APP_LIST_LENGTH,
    limits: RankingLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the top ``k`` catalog movies for each ``user_id`` and ``genre`` in ``interests``."""
    titles = checkpointed(catalog.select("movie_id", "title", "genres"))
    user_genres = interests.select("user_id", "genre").dropna().distinct()
    users = skew_join(user_genres, model.users, ["user_id"]).withColumnRenamed(
        "genre", "pool"
    )
    movie_pools = movies_by_genre(titles).withColumnRenamed("genre", "pool")
    movies = movie_pools.join(model.movies, "movie_id")
    entries = flatten_lists(rank_pools(users, movies, model.rank, k, limits=limits))
    return skew_join(entries, titles, ["movie_id"]).select(
        "user_id", col("pool").alias("genre"), "rank", "movie_id", "title", "prediction"
    )
