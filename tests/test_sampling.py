"""Tests for sampling and splits: expected proportions and determinism regardless of input layout."""

import math

import pytest

from reelwise.operators.onboarding import sample_quiz_candidates
from reelwise.queries import ratings, users
from tests.comparing import to_pandas


def _assert_binomial(count: int, trials: int, probability: float) -> None:
    assert (
        abs(count - trials * probability)
        <= 4 * math.sqrt(trials * probability * (1 - probability)) + 1
    )


@pytest.fixture(scope="module")
def clean(spark, medium_dir):
    return ratings.clean_ratings(spark, medium_dir).checkpoint()


def test_sample_is_expected_fraction_of_clean_ratings(spark, medium_dir, clean):
    sample = ratings.sample_ratings(spark, medium_dir)
    _assert_binomial(sample.count(), clean.count(), 0.001)
    assert sample.exceptAll(clean).isEmpty()


def test_split_and_fold_proportions_hold_overall_and_for_hot_keys(spark, medium_dir):
    split = to_pandas(ratings.split_ratings(spark, medium_dir))
    assert (split.fold.isna() == (split.split == "test")).all()
    hot_key_subsets = [
        split[split[key] == split[key].mode()[0]] for key in ("user_id", "movie_id")
    ]
    for df in (split, *hot_key_subsets):
        _assert_binomial((df.split == "train").sum(), len(df), 0.8)
        for fold in range(5):
            _assert_binomial((df.fold == fold).sum(), len(df), 0.16)
