"""Tests for ranking a catalog too large to broadcast, starting with the largest-radius movies."""

import numpy as np
import pyarrow as pa
import pytest

from reelwise.model import candidates, ranking
from reelwise.model.arrays import to_list_array
from reelwise.model.bounds import ScoreBound
from reelwise.operators.lists import flatten_lists
from reelwise.queries import scoring_sql
from reelwise.queries.loading import load_catalog, load_saved_model
from reelwise.sources.inputs import read_input
from tests.building import make_df
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.test_ranking import _model, _brute_force_top_k, _generate_vectors


def _generate_similar_norm_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Generate user and movie vectors where a movie's norm is a poor predictor of its scores."""
    rng = np.random.default_rng(1)
    users = rng.normal(1, 0.5, (40, 4))
    movies = rng.normal(4, 0.25, (5_000, 4))
    return np.round(users * 64) / 64, np.round(movies * 64) / 64


@pytest.mark.parametrize("sampled", [0, 1, 100])
def test_score_bound_holds_for_out_of_distribution_vectors(sampled):
    bound = ScoreBound(
        *(vectors[:sampled] for vectors in _generate_similar_norm_vectors())
    )
    users = _generate_vectors(200, 1, -3)
    movies = _generate_vectors(900, 2, -3)
    intercept, slope = bound.lines(users)
    assert (
        users @ movies.T <= intercept[:, None] + np.outer(slope, bound.radii(movies))
    ).all()


def test_search_terminates_early_for_movies_with_similar_norms(monkeypatch):
    (users, movies), original_screen, pair_counts = (
        _generate_similar_norm_vectors(),
        candidates._TopKSearch._screen,
        [],
    )

    def spy_screen(search, panel, is_active):
        pair_counts.append(is_active.sum() * (panel.stop - panel.start))
        original_screen(search, panel, is_active)

    monkeypatch.setattr(candidates._TopKSearch, "_screen", spy_screen)
    movie_table = pa.table(
        {"movie_id": np.arange(len(movies)), "features": to_list_array(movies)}
    )
    candidates.CandidateIndex(movie_table, 4, 5).best_for(
        pa.table({"features": to_list_array(users)})
    )
    assert sum(pair_counts) < 0.15 * len(users) * len(movies)


def test_users_resolved_by_broadcast_skip_shard_search(spark, monkeypatch):
    monkeypatch.setattr(
        ranking, "rank_by_shards", lambda *_: pytest.fail("A shard was visited.")
    )
    users, movies = _generate_similar_norm_vectors()
    limits = ranking.RankingLimits(broadcast_values=6_000)
    recs_df = ranking.recommend(_model(spark, users, movies), 5, limits=limits)
    assert_rows_equal(flatten_lists(recs_df), _brute_force_top_k(users, movies, 5))


@pytest.mark.parametrize("distinct", [1, 300])
def test_users_unresolved_by_broadcast_fall_back_to_full_search(spark, distinct):
    users = np.vstack([_generate_vectors(30, 5, -1), np.zeros(4)])
    movies = np.resize(_generate_vectors(distinct, 6, -1), (300, 4))
    seen = {(0, movie) for movie in range(300)} | {
        (1, movie) for movie in range(3, 300)
    }
    seen |= {
        (user, movie)
        for user, _, movie, _ in _brute_force_top_k(users, movies, 60)
        if user > 20
    }
    seen_df = make_df(spark, "user_id bigint, movie_id bigint", seen)
    limits = ranking.RankingLimits(broadcast_values=600, shard_movies=200)
    recs_df = ranking.recommend(_model(spark, users, movies), 5, seen_df, limits)
    assert_rows_equal(
        flatten_lists(recs_df), _brute_force_top_k(users, movies, 5, seen)
    )
    assert recs_df.count() == 30


def test_genres_without_broadcast_movies_still_get_recommendations(spark, sample_dir):
    model = load_saved_model(spark, sample_dir)
    catalog_df = load_catalog(spark, sample_dir)
    requests_df = read_input(spark, sample_dir, "browse_requests")
    limits = ranking.RankingLimits(broadcast_values=300)
    recs_df = ranking.recommend_by_genre(model, requests_df, catalog_df, limits=limits)
    assert_matches_sql(recs_df, scoring_sql.GENRE_LISTS_SQL, sample_dir)


@pytest.mark.parametrize(
    "block_users, unused", [(30, "rank_by_shards"), (9, "rank_in_one_pass")]
)
def test_sorts_movies_only_when_many_users_are_unresolved(
    spark, monkeypatch, block_users, unused
):
    monkeypatch.setattr(
        ranking, unused, lambda *_: pytest.fail(f"{unused} was called.")
    )
    users = _generate_vectors(30, 5, -1)
    movies = np.ones((300, 4))
    seen = {(2, 0), (2, 4), (7, 1)}
    seen_df = make_df(spark, "user_id bigint, movie_id bigint", seen)
    limits = ranking.RankingLimits(600, shard_movies=200, block_users=block_users)
    recs_df = ranking.recommend(_model(spark, users, movies), 5, seen_df, limits)
    assert_rows_equal(
        flatten_lists(recs_df), _brute_force_top_k(users, movies, 5, seen)
    )
