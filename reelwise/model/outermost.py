"""First-pass ranking that resolves most users against a small subset of a large catalog.

The movies with the largest radii (see ``bounds``) are broadcast and users are ranked within their
partitions. A top-k list is final if its lowest score exceeds the bound on all other movies.
Sampling affects only how many lists are final, never their contents.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from reelwise.model.arrays import to_matrix
from reelwise.model.bounds import SAMPLE_VECTORS, find_tightest_bound
from reelwise.model.candidates import CandidateIndex
from reelwise.model.pools import POOLED_LISTS_SCHEMA, lists_of, map_pools
from reelwise.workspace import checkpointed

# All movies tie for a zero-vector user, so also broadcast the lowest ids (a small multiple of k).
_LOWEST_IDS_PER_ENTRY = 4


def _sample_vectors(vectors: DataFrame, id_col: str, rank: int) -> np.ndarray:
    sample_df = vectors.orderBy(xxhash64(id_col)).limit(SAMPLE_VECTORS)
    return to_matrix(sample_df.toArrow()["features"], rank)


def rank_outermost(
    users: DataFrame,
    movies: DataFrame,
    seen: DataFrame | None,
    rank: int,
    k: int,
    fraction: float,
) -> tuple[DataFrame, DataFrame]:
    """Rank users against at most the top ``fraction`` of movies by radius, plus the lowest ids.

    Return the final lists and the unresolved users, who need a search of all movies.
    """
    bound = find_tightest_bound(
        _sample_vectors(users, "user_id", rank),
        _sample_vectors(movies, "movie_id", rank),
    )

    @arrow_udf("double")
    def radius(features: pa.Array) -> pa.Array:
        return pa.array(bound.radii(to_matrix(features, rank)))

    movies_with_radius = checkpointed(movies.withColumn("radius", radius("features")))
    rel_error = fraction / 50
    [cutoff] = movies_with_radius.approxQuantile(
        "radius", [1 - fraction + rel_error], rel_error
    )
    lowest_ids = (
        movies.select("movie_id").orderBy("movie_id").limit(_LOWEST_IDS_PER_ENTRY * k)
    )
    [last_id] = lowest_ids.agg(F.max("movie_id")).first()

    def rank_and_check_bound(
        pool_users: pa.Table, candidates: CandidateIndex
    ) -> pa.Table:
        top_k = lists_of(pool_users, candidates)
        recommendations = top_k["recommendations"].combine_chunks()
        user_idx = pc.list_parent_indices(recommendations).to_numpy()
        vectors = to_matrix(pool_users["features"], rank)
        entries = recommendations.flatten()
        intercept, slope = bound.lines(vectors)
        is_exact = (
            entries.field("prediction").to_numpy()
            > (intercept + slope * cutoff)[user_idx]
        )
        is_exact |= ~vectors.any(axis=1)[user_idx] & (
            entries.field("movie_id").to_numpy() <= last_id
        )
        is_final = np.bincount(user_idx[is_exact], minlength=len(pool_users)) == k
        unresolved_idx = pa.array(np.arange(len(pool_users)), mask=is_final)
        return top_k.append_column(
            "features", pool_users["features"].take(unresolved_idx)
        )

    schema = f"{POOLED_LISTS_SCHEMA}, features {users.schema['features'].dataType.simpleString()}"
    should_broadcast = (col("radius") > cutoff) | (col("movie_id") <= last_id)
    outermost = movies_with_radius.filter(should_broadcast).drop("radius")
    ranked_df = checkpointed(
        map_pools(users, outermost, seen, rank, k, rank_and_check_bound, schema)
    )
    is_unresolved = col("features").isNotNull()
    return ranked_df.filter(~is_unresolved).drop("features"), ranked_df.filter(
        is_unresolved
    ).drop("recommendations")
