"""Fold-in and warm start, checked against naive reference solvers."""

import itertools

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from reelwise.model.nonnegative import solve_nonnegative_ridge, solve_nonnegative
from reelwise.operators.lists import flatten_lists
from reelwise.queries.feedback_sql import LIVE_RATINGS_SQL
from reelwise.queries.loading import load_clean_ratings, load_saved_model
from reelwise.queries.ratings_sql import MERGED_RATINGS_SQL
from reelwise.queries.users_sql import (
    ACCEPTED_ANSWERS_SQL,
    AUDIENCE_SQL,
    STALE_USERS_SQL,
)
from tests.building import make_df
from tests.comparing import to_pandas, collect_sorted_rows

REG_PARAM = 0.14


def _fit_by_coordinate_descent(
    ratings: pd.DataFrame, id_col: str, fixed_id_col: str, fixed_vectors: dict
) -> dict:
    """Fit each entity's non-negative vector by running coordinate descent to convergence."""
    groups = {
        entity_id: (
            np.array([fixed_vectors[i] for i in rows[fixed_id_col]]),
            rows.rating.to_numpy(),
        )
        for entity_id, rows in ratings.groupby(id_col)
    }
    if not groups:
        return {}
    a = np.array(
        [m.T @ m + REG_PARAM * len(m) * np.eye(m.shape[1]) for m, _ in groups.values()]
    )
    b = np.array([m.T @ r for m, r in groups.values()])
    x, x_prev = np.zeros_like(b), np.ones_like(b)
    while np.abs(x - x_prev).max() > 1e-10:
        x_prev = x.copy()
        for i in range(b.shape[1]):
            x[:, i] = np.maximum(
                x[:, i] + (b[:, i] - (a[:, i] * x).sum(axis=1)) / a[:, i, i], 0
            )
    return dict(zip(groups, x))


def _collect_vectors_by_id(vectors_df) -> dict:
    return {row[0]: np.array(row.features) for row in vectors_df.collect()}


@settings(deadline=None, database=None, derandomize=True)
@given(
    rows=arrays(int, (3, 5), elements=st.integers(-4, 4)),
    values=arrays(int, 3, elements=st.integers(-5, 5)),
)
def test_pivoting_matches_exhaustive_active_set_search(rows, values):
    a = rows.T @ rows + 0.1 * np.eye(5)
    b = (rows.T @ values).astype(float)
    feasible = []
    for free_mask in map(np.array, itertools.product([False, True], repeat=5)):
        x = np.zeros(5)
        x[free_mask] = np.linalg.solve(a[np.ix_(free_mask, free_mask)], b[free_mask])
        feasible.append(np.maximum(x, 0))
    optimum = min(feasible, key=lambda x: x @ a @ x - 2 * b @ x)
    assert solve_nonnegative(a[None], b[None])[0] == pytest.approx(optimum, abs=1e-6)
    ridge_solutions = solve_nonnegative_ridge(
        rows[None] * 1.0, values[None] * 1.0, np.array([0.1])
    )
    assert ridge_solutions[0] == pytest.approx(optimum, abs=1e-6)


def _compute_fold_in_recommendations(
    spark, data_dir: str, ratings: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Fit user vectors to ``ratings`` and return each user's top-k movies by sorting all scores."""
    movies = _collect_vectors_by_id(load_saved_model(spark, data_dir).movies)
    users = _fit_by_coordinate_descent(
        ratings[ratings.movie_id.isin(movies)], "user_id", "movie_id", movies
    )
    rows = [
        (user_id, rank, movie_id, -neg_score)
        for user_id, x in users.items()
        for rank, (neg_score, movie_id) in enumerate(
            sorted((-x @ movies[m], m) for m in movies)[:k], 1
        )
    ]
    return pd.DataFrame(rows, columns=["user_id", "rank", "movie_id", "prediction"])


def _assert_recommendations_match(result_df, expected: pd.DataFrame) -> None:
    actual_rows = collect_sorted_rows(result_df.select(*expected))
    expected_rows = collect_sorted_rows(expected.itertuples(index=False))
    assert [row[:3] for row in actual_rows] == [row[:3] for row in expected_rows]
    assert [row[3] for row in actual_rows] == pytest.approx(
        [row[3] for row in expected_rows]
    )


def _compute_expected_progress(spark, data_dir: str, iterations: int) -> list[tuple]:
    ratings = to_pandas(load_clean_ratings(spark, data_dir))
    model = load_saved_model(spark, data_dir)
    users = dict.fromkeys(ratings.user_id, np.zeros(20)) | _collect_vectors_by_id(
        model.users
    )
    movies = dict.fromkeys(ratings.movie_id, np.zeros(20)) | _collect_vectors_by_id(
        model.movies
    )
    progress = []
    for iteration in range(iterations + 1):
        if iteration:
            movies = _fit_by_coordinate_descent(ratings, "movie_id", "user_id", users)
            users = _fit_by_coordinate_descent(ratings, "user_id", "movie_id", movies)
        u = np.stack(ratings.user_id.map(users))
        m = np.stack(ratings.movie_id.map(movies))
        squared_errors = np.square(ratings.rating - (u * m).sum(axis=1))
        penalty = REG_PARAM * (np.square(u).sum() + np.square(m).sum())
        progress.append(
            (iteration, squared_errors.sum() + penalty, np.sqrt(squared_errors.mean()))
        )
    return progress
