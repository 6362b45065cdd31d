"""Tests for joining factor vectors to user-movie pairs without shuffling a vector per pair."""

import pytest

from reelwise import schemas
from reelwise.model import factors
from reelwise.model.factors import FactorModel
from tests.building import make_df
from tests.comparing import assert_rows_equal, get_physical_plan

RATINGS = [(user, movie, 3.0) for user in range(6) for movie in range(user + 2)] + [
    (1, None, 3.0)
]


def _model(
    spark, user_ids: range = range(5), movie_ids: range = range(5)
) -> FactorModel:
    return FactorModel(
        make_df(spark, "user_factors", [(user, [user, 1]) for user in user_ids]),
        make_df(spark, "movie_factors", [(movie, [10, movie]) for movie in movie_ids]),
        rank=2,
    )


@pytest.mark.parametrize("broadcast_values", [4, 1_000])
def test_frequent_movies_are_joined_last(
    spark, as_if_large, monkeypatch, broadcast_values
):
    monkeypatch.setattr(factors, "_BROADCAST_VALUES", broadcast_values)
    model = _model(spark)
    ratings = make_df(spark, schemas.RATING, RATINGS)
    known_rows = [
        (u, m, r, 10.0 * u + m) for u, m, r in RATINGS if u < 5 and m in range(5)
    ]
    unknown_rows = [
        (u, m, r, None) for u, m, r in RATINGS if u >= 5 or m not in range(5)
    ]
    assert_rows_equal(model.predict(ratings), known_rows)
    assert_rows_equal(
        model.predict(ratings, keep_unknown=True), known_rows + unknown_rows
    )
    plan = get_physical_plan(model.predict(ratings))
    assert plan.split("Exchange hashpartitioning(")[1].startswith("user_id")
