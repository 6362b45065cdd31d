"""Tests for broadcast and sharded top-k ranking against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest

from reelwise import schemas
from reelwise.model import candidates, ranking, shards
from reelwise.model.arrays import to_list_array
from reelwise.model.factors import FactorModel
from reelwise.model.shortlists import recommend_approximately
from reelwise.operators.lists import enrich_lists, flatten_lists
from reelwise.queries import scoring, scoring_sql
from reelwise.queries.loading import load_catalog, load_saved_model
from reelwise.sources.inputs import read_input
from tests.building import make_df
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    to_pandas,
    get_physical_plan,
)

SHARDED_LIMITS = ranking.RankingLimits(
    broadcast_values=0, shard_movies=40, block_users=25
)
parametrize_ranking_modes = pytest.mark.parametrize(
    "limits", [ranking.DEFAULT_LIMITS, SHARDED_LIMITS], ids=["broadcast", "shards"]
)


def _generate_vectors(count: int, seed: int, low: int = 0) -> np.ndarray:
    """Generate vectors with widely varying norms whose dot products are exact and often tie."""
    rng = np.random.default_rng(seed)
    return rng.integers(low, 4, (count, 4)) * rng.choice([0.25, 1, 2], (count, 1))


def _model(spark, users: np.ndarray, movies: np.ndarray) -> FactorModel:
    factors_by_side = {"user": users.tolist(), "movie": movies.tolist()}
    vectors = [
        (side, *vector)
        for side in factors_by_side
        for vector in enumerate(factors_by_side[side])
    ]
    return FactorModel.from_vectors(
        make_df(spark, schemas.VECTORS, vectors), users.shape[1]
    )


def _brute_force_top_k(
    users: np.ndarray, movies: np.ndarray, k: int, seen=frozenset()
) -> list[tuple]:
    rows = []
    for user, scores in enumerate(users @ movies.T):
        unseen = (
            m
            for m in np.argsort(-scores, kind="stable").tolist()
            if (user, m) not in seen
        )
        rows += [
            (user, rank, m, float(scores[m]))
            for rank, m in zip(range(1, k + 1), unseen)
        ]
    return rows


@pytest.mark.parametrize("k", [1, 10, 70, 2_000])
@pytest.mark.parametrize("low", [0, -3])
def test_candidate_index_matches_brute_force_across_panels(monkeypatch, k, low):
    monkeypatch.setattr(candidates, "_MOST_PENDING", 5_000)
    monkeypatch.setattr(candidates, "_PANEL_USERS", 32)
    users = _generate_vectors(70, 1, low)
    movies = _generate_vectors(1_500, 2, low)
    movie_table = pa.table(
        {"movie_id": np.arange(len(movies)), "features": to_list_array(movies)}
    )
    recs = candidates.CandidateIndex(movie_table, 4, k).best_for(
        pa.table({"features": to_list_array(users)})
    )
    actual = [
        (user, rank, *entry.values())
        for user, entries in enumerate(recs.to_pylist())
        for rank, entry in enumerate(entries, 1)
    ]
    assert actual == _brute_force_top_k(users, movies, k)


@pytest.mark.parametrize("scale", [1e-30, 1, 1e30])
def test_prefilter_keeps_top_k_when_score_gaps_are_below_float32_precision(scale):
    rng = np.random.default_rng(9)
    users = rng.random((20, 4)) * scale
    movies = (1 + 1e-9 * rng.random((2_000, 4))) * scale
    movie_table = pa.table(
        {"movie_id": np.arange(len(movies)), "features": to_list_array(movies)}
    )
    recs = candidates.CandidateIndex(movie_table, 4, 5).best_for(
        pa.table({"features": to_list_array(users)})
    )
    actual = [entry["movie_id"] for entries in recs.to_pylist() for entry in entries]
    assert actual == [movie for _, _, movie, _ in _brute_force_top_k(users, movies, 5)]


@parametrize_ranking_modes
@pytest.mark.parametrize("k", [3, 50])
def test_recommendations_match_brute_force(spark, limits, k):
    users = _generate_vectors(60, 3, -1)
    movies = _generate_vectors(300, 4, -1)
    recs = flatten_lists(
        ranking.recommend(_model(spark, users, movies), k, limits=limits)
    )
    assert_rows_equal(recs, _brute_force_top_k(users, movies, k))
    assert "CartesianProduct" not in get_physical_plan(
        recs
    ) and "NestedLoop" not in get_physical_plan(recs)


@parametrize_ranking_modes
def test_excludes_seen_movies_regardless_of_history_size(spark, limits):
    users = _generate_vectors(30, 5)
    movies = _generate_vectors(300, 6)
    seen = {(0, movie) for movie in range(400)} | {
        (1, movie) for movie in range(3, 300)
    }
    seen |= {
        (user, movie)
        for user, _, movie, _ in _brute_force_top_k(users, movies, 45)
        if user > 10
    }
    seen_with_duplicates = make_df(
        spark, "user_id bigint, movie_id bigint", [*seen, *seen, (999, 1)]
    )
    recs = ranking.recommend(
        _model(spark, users, movies), 5, seen_with_duplicates, limits
    )
    assert_rows_equal(flatten_lists(recs), _brute_force_top_k(users, movies, 5, seen))
    assert recs.count() == 29


def test_high_scores_in_one_pass_prune_remaining_shards(spark, monkeypatch):
    # The highest-norm movies score zero, the second shard has the top scores, and 18 more shards follow.
    movies = np.repeat(
        [[0, 9.0], [8, 0], *[[n / 4, 0] for n in range(1, 19)]], 40, axis=0
    )
    users = np.tile([1.0, 0], (30, 1))
    checkpoint_counts = []
    visit_counts = []
    original_checkpointed = shards.checkpointed
    original_rank_visits = shards._rank_visits

    def spy_checkpointed(df):
        checkpoint_counts.append((df := original_checkpointed(df)).count())
        return df

    def spy_rank_visits(df, *args):
        visit_counts.append(df.count())
        return original_rank_visits(df, *args)

    monkeypatch.setattr(shards, "checkpointed", spy_checkpointed)
    monkeypatch.setattr(shards, "_rank_visits", spy_rank_visits)
    recs = ranking.recommend(_model(spark, users, movies), 3, limits=SHARDED_LIMITS)
    assert_rows_equal(flatten_lists(recs), _brute_force_top_k(users, movies, 3))
    assert visit_counts == [30, 30] and max(checkpoint_counts) == 30


def test_sharded_genre_recommendations_match_sql(spark, sample_dir):
    model = load_saved_model(spark, sample_dir)
    catalog = load_catalog(spark, sample_dir)
    requests = read_input(spark, sample_dir, "browse_requests")
    limits = ranking.RankingLimits(broadcast_values=0, shard_movies=3, block_users=4)
    recs = ranking.recommend_by_genre(model, requests, catalog, limits=limits)
    assert_matches_sql(recs, scoring_sql.GENRE_LISTS_SQL, sample_dir)


def test_recommendation_scores_exactly_match_model_predictions(spark):
    rng = np.random.default_rng(7)
    model = _model(spark, rng.random((50, 20)), np.tile(rng.random((101, 20)), (6, 1)))
    recs = flatten_lists(ranking.recommend(model, 6)).withColumnRenamed(
        "prediction", "listed"
    )
    scored = to_pandas(model.predict(recs))
    assert (scored.listed == scored.prediction).all()
    assert (scored.movie_id // 101 == scored["rank"] - 1).all()


def _assert_high_recall(model: FactorModel, recs) -> None:
    scored = to_pandas(model.predict(recs.withColumnRenamed("prediction", "listed")))
    exact = to_pandas(flatten_lists(ranking.recommend(model)))
    assert (
        len(scored) == len(exact)
        and not scored.duplicated(["user_id", "movie_id"]).any()
    )
    assert (scored.listed == scored.prediction).all()
    by_score = scored.sort_values(
        ["user_id", "listed", "movie_id"], ascending=[True, False, True]
    )
    assert (by_score["rank"] == by_score.groupby("user_id").cumcount() + 1).all()
    misses = scored.listed < scored.user_id.map(
        exact.groupby("user_id").prediction.min()
    )
    assert misses.sum() <= 0.05 * len(scored)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approximate_recommendations_have_high_recall(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    recs = scoring.approx_top_movies(spark, data_dir)
    _assert_high_recall(load_saved_model(spark, data_dir), recs)


def test_approximate_ranking_falls_back_for_dissimilar_users(spark):
    rng = np.random.default_rng(8)
    users = rng.normal(size=(2_000, 20))
    movies = rng.normal(size=(8_000, 20))
    model = _model(spark, users, movies / np.linalg.norm(movies, axis=1, keepdims=True))
    _assert_high_recall(model, flatten_lists(recommend_approximately(model)))
