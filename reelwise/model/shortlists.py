"""Approximate recommendations for when even a pruned search over all users and movies is too costly.

Similar users' top movies come from a small subset of the catalog, so users are grouped into pools
by their largest latent factor. Exact recommendations are computed for a sample of each pool, and
the whole pool is then scored against only those candidates. The sample size, and with it the
maximum shortlist length, grows with the square root of the user count, regardless of catalog size.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
)

from reelwise.functions.draws import uniform_draw
from reelwise.model.factors import FactorModel
from reelwise.model.ranking import REPORT_LIST_LENGTH, rank_pools, recommend
from reelwise.operators.joins import skew_join
from reelwise.operators.lists import flatten_lists
from reelwise.workspace import checkpointed

_SAMPLE_SIZE_FACTOR = 20
_MIN_SAMPLED_USERS = 30
# Generate more than k candidates per sampled user to cover users with slightly different tastes.
_CANDIDATES_PER_ENTRY = 2
_ALL_MOVIES = "all"


def _build_shortlists(candidates: DataFrame, k: int, recall: float) -> DataFrame:
    """Select the smallest set of movies per pool that is expected to reach ``recall`` at ``k``.

    Recall is estimated by leave-one-out validation: if a ``recall`` fraction of the sampled users'
    top-k entries has at least n votes from other sampled users, movies with at least n votes are
    selected. Pools where n is 0 get no shortlist.
    """
    votes = candidates.groupBy("pool", "movie_id").agg(count("*").alias("votes"))
    thresholds = (
        skew_join(candidates.filter(col("rank") <= k), votes, ["pool", "movie_id"])
        .groupBy("pool")
        .agg(
            percentile_approx(col("votes") - 1, 1 - recall).alias("quorum"),
            count_if(col("rank") == 1).alias("scouts"),
        )
        .filter((col("quorum") > 0) & (col("scouts") >= _MIN_SAMPLED_USERS))
    )
    selected = skew_join(votes, thresholds, ["pool"]).filter(
        col("votes") >= col("quorum")
    )
    return selected.select("pool", "movie_id")


def recommend_approximately(
    model: FactorModel, k: int = REPORT_LIST_LENGTH, recall: float = 0.96, seed: int = 0
) -> DataFrame:
    """Approximate ``recommend``: predictions are exact, but a few top movies may be missed.

    Pools with no shortlist estimated to reach ``recall`` fall back to ranking all movies.
    """
    top_factor_index = array_position("features", array_max("features"))
    users = model.users.withColumn("pool", top_factor_index.cast("string"))
    # Safe to collect: there is at most one pool per latent factor.
    pool_sizes = dict(users.groupBy("pool").count().collect())
    sample_fraction = _SAMPLE_SIZE_FACTOR / math.sqrt(max(1, sum(pool_sizes.values())))
    sampled_users = checkpointed(
        users.filter(uniform_draw("scout", seed, ["user_id"]) < sample_fraction)
    )
    sample_lists = recommend(
        FactorModel(sampled_users, model.movies, model.rank), k * _CANDIDATES_PER_ENTRY
    )
    candidates = checkpointed(
        flatten_lists(sample_lists.join(sampled_users.drop("features"), "user_id"))
    )
    shortlists = checkpointed(_build_shortlists(candidates, k, recall))

    movies = skew_join(shortlists, model.movies, ["movie_id"])
    covered_pools = {row.pool for row in shortlists.select("pool").distinct().collect()}
    if fallback_pools := sorted(pool_sizes.keys() - covered_pools):
        users = users.replace(fallback_pools, _ALL_MOVIES, "pool")
        movies = movies.unionByName(model.movies.withColumn("pool", lit(_ALL_MOVIES)))
    return rank_pools(users, movies, model.rank, k).drop("pool")
