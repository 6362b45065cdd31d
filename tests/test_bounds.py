"""Tests for how effectively the score upper bound prunes the catalog."""

import numpy as np

from reelwise.model.bounds import ScoreBound, find_tightest_bound


def test_prunes_movies_with_low_scores_for_all_users():
    rng = np.random.default_rng(3)
    users = rng.normal(1, 0.1, (200, 4))
    movies = rng.normal(4, 0.25, (8_000, 4)) - rng.exponential(0.3, (8_000, 1))
    scores = users @ movies.T

    def count_candidates(bound: ScoreBound) -> int:
        intercept, slope = bound.lines(users)
        upper_bounds = intercept[:, None] + np.outer(slope, bound.radii(movies))
        assert (scores <= upper_bounds).all()
        return (upper_bounds >= np.sort(scores)[:, [-10]]).sum()

    assert (
        count_candidates(find_tightest_bound(users, movies))
        < count_candidates(ScoreBound(users, movies)) / 10
    )
