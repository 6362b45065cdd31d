"""Top-k ranking for movie tables that are small enough to broadcast.

Users and movies have a string ``pool`` column; a user's candidates are the movies in the same pool.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_set, size

from reelwise import schemas
from reelwise.model.candidates import CandidateIndex
from reelwise.operators.joins import skew_join

POOL_USER_KEY = ["pool", "user_id"]
POOLED_LISTS_SCHEMA = f"pool string, {schemas.LISTS}"


def with_seen(
    users: DataFrame, seen: DataFrame | None, movies: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``seen`` column of the user's seen movie ids, limited to movies matching on ``keys``.

    The caller must bound the number of movies per key, which bounds the set size for even the most
    active user.
    """
    if seen is None:
        return users
    keyed_seen = skew_join(
        seen.select(*schemas.RATING_KEY_COLUMNS),
        movies.select("movie_id", *keys),
        ["movie_id"],
    )
    seen_by_user = keyed_seen.groupBy("user_id", *keys).agg(
        collect_set("movie_id").alias("seen")
    )
    return users.join(seen_by_user, ["user_id", *keys], "left")


def lists_of(users: pa.Table, candidates: CandidateIndex) -> pa.Table:
    """Return recommendations for users from a single pool as ``POOLED_LISTS_SCHEMA`` rows."""
    return users.select(POOL_USER_KEY).append_column(
        "recommendations", candidates.best_for(users)
    )


def _split_by_pool(table: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    sorted_table, offset = table.sort_by("pool"), 0
    for pool in pc.value_counts(sorted_table["pool"]).to_pylist():
        yield pool["values"], sorted_table.slice(offset, pool["counts"])
        offset += pool["counts"]


def map_pools(
    users: DataFrame,
    movies: DataFrame,
    seen: DataFrame | None,
    rank: int,
    k: int,
    rank_fn: Callable[[pa.Table, CandidateIndex], pa.Table],
    schema: str,
) -> DataFrame:
    """Broadcast ``movies`` and apply ``rank_fn`` to each pool's users and movies, per batch."""
    movies_broadcast = users.sparkSession.sparkContext.broadcast(movies.toArrow())

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = {
            pool: CandidateIndex(rows, rank, k)
            for pool, rows in _split_by_pool(movies_broadcast.value)
        }
        empty_index = CandidateIndex(
            movies_broadcast.value.schema.empty_table(), rank, k
        )
        for batch in batches:
            for pool, pool_users in _split_by_pool(pa.Table.from_batches([batch])):
                yield from rank_fn(
                    pool_users, indexes.get(pool, empty_index)
                ).to_batches()

    return with_seen(users, seen, broadcast(movies), ["pool"]).mapInArrow(
        rank_batches, schema
    )


def rank_by_broadcast(
    users: DataFrame, movies: DataFrame, seen: DataFrame | None, rank: int, k: int
) -> DataFrame:
    """Rank within each user partition. The caller must check that ``movies`` fits a broadcast."""
    top_k = map_pools(users, movies, seen, rank, k, lists_of, POOLED_LISTS_SCHEMA)
    return top_k.filter(size("recommendations") > 0)
