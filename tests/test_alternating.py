"""ALS fitting in bounded-size blocks, checked against MLlib's iterations."""

import numpy as np
import pytest
from reelwise.model.nonnegative import solve_nonnegative_ridge
from tests.comparing import to_pandas


def _create_skewed_ratings(spark):
    """Create skewed ratings with one hot movie, one hot user and some duplicate rows."""
    ratings_df = spark.range(6_000).selectExpr(
        "if(id % 10 = 1, 0, pmod(hash(id, 1), 500)) * 4294967297 - 9 AS user_id",
        "if(id % 10 < 1, 0, pmod(hash(id, 2), 1 + id % 199)) AS movie_id",
        "double(1 + pmod(hash(id), 5)) AS rating",
    )
    return ratings_df.union(ratings_df.where("rating = 5"))


def _fit_vectors(training_set):
    return (
        to_pandas(training_set.fit_vectors())
        .set_index(["side", "entity_id"])
        .sort_index()
    )


@pytest.mark.parametrize("size", [1, 4, 9])
def test_batched_nonnegative_ridge_satisfies_kkt_conditions(size):
    rng = np.random.default_rng(size)
    features = rng.normal(size=(2_000, size, 6))
    targets = rng.uniform(1, 5, (2_000, size))
    x = solve_nonnegative_ridge(features, targets, np.full(2_000, 0.3))
    residuals = np.einsum("nik,nk->ni", features, x) - targets
    gradient = np.einsum("nik,ni->nk", features, residuals) + 0.3 * x
    assert x.min() == 0 and gradient.min() > -1e-8 and np.abs(gradient * x).max() < 1e-8
