"""Tests for trained models: coverage, data leakage and accuracy against a per-movie mean baseline."""

import logging

import numpy as np
import pandas as pd
import pytest

from reelwise import schemas
from reelwise.model.factors import FactorModel
from reelwise.model.ranking import recommend
from reelwise.model.settings import SEARCH_GRID, AlsSettings
from reelwise.queries.loading import load_clean_ratings
from reelwise.queries.users_sql import ACCEPTED_ANSWERS_SQL
from tests.comparing import assert_rows_equal, to_pandas, run_sql

PAIR = list(schemas.RATING_KEY_COLUMNS)
TRIPLE = list(schemas.RATING_COLUMNS)


def _run_sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def _rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean(np.square(predicted - actual))))


def _assert_beats_movie_mean_baseline(
    scored: pd.DataFrame, train: pd.DataFrame
) -> None:
    movie_means = scored.movie_id.map(train.groupby("movie_id").rating.mean())
    assert (scored.prediction >= 0).all()
    assert _rmse(scored.prediction, scored.rating) < _rmse(movie_means, scored.rating)


def _assert_valid_holdout_predictions(test: pd.DataFrame, train: pd.DataFrame) -> None:
    is_known = test.user_id.isin(train.user_id) & test.movie_id.isin(train.movie_id)
    assert (test.prediction.notna() == is_known).all()
    _assert_beats_movie_mean_baseline(test[is_known], train)


def _assert_valid_vectors(result, train: pd.DataFrame, scored: pd.DataFrame) -> None:
    vectors = to_pandas(result).set_index(["side", "entity_id"])
    factors = []
    for side in ("user", "movie"):
        assert_rows_equal(
            vectors.rating_count[side].items(),
            train[f"{side}_id"].value_counts().items(),
        )
        factors.append(np.stack(scored[f"{side}_id"].map(vectors.features[side])))
    assert (
        np.stack(vectors.features).shape[1] == 20
        and np.stack(vectors.features).min() >= 0
    )
    _assert_beats_movie_mean_baseline(
        scored.assign(prediction=(factors[0] * factors[1]).sum(axis=1)), train
    )


def _assert_valid_recommendations(
    result, user_ids: set, k: int, train: pd.DataFrame
) -> None:
    recs = to_pandas(result).sort_values(
        ["prediction", "movie_id"], ascending=[False, True]
    )
    assert set(recs.user_id) == user_ids and len(recs) == k * len(user_ids)
    assert (recs["rank"] == recs.groupby("user_id").cumcount() + 1).all()
    assert not recs.duplicated(PAIR).any() and (recs.prediction >= 0).all()
    assert (
        recs.movie_id.map(train.groupby("movie_id").rating.mean()).mean()
        > train.rating.mean()
    )


def test_search_grid_has_sixty_combinations_including_serving_settings():
    assert len(set(SEARCH_GRID)) == 60 and AlsSettings(blocks=2) in SEARCH_GRID


def test_invalid_settings_and_missing_model_raise_errors(spark, tmp_path):
    with pytest.raises(ValueError):
        AlsSettings(reg_param=0)
    with pytest.raises(FileNotFoundError):
        FactorModel.load(spark, str(tmp_path))
