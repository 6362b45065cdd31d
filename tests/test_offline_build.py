"""Tests for offline build row counts and resuming after an interruption."""

import pytest

from reelwise.model.settings import AlsSettings
from reelwise.plans import offline_build
from reelwise.queries import ratings
from reelwise.queries.loading import CATALOG_INPUTS, load_catalog
from reelwise.sources.inputs import read_inputs
from tests.comparing import assert_rows_equal, to_pandas


@pytest.fixture
def inputs(spark, sample_dir):
    return read_inputs(spark, sample_dir, "ratings", *CATALOG_INPUTS)


def _raise_interrupted(*_):
    raise InterruptedError


def test_interrupted_build_resumes_without_rerunning_completed_stages(
    spark, sample_dir, inputs, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(offline_build, "recommend", _raise_interrupted)
        offline_build.run_offline_build(*inputs, str(tmp_path))
    for completed_stage in ("build_catalog", "clean_ratings", "TrainingSet"):
        monkeypatch.setattr(offline_build, completed_stage, _raise_interrupted)

    report_df = offline_build.run_offline_build(*inputs, str(tmp_path))

    split = to_pandas(ratings.split_ratings(spark, sample_dir))
    train = split[split.split == "train"]
    test = split[split.split == "test"]
    scorable = test[
        test.user_id.isin(train.user_id) & test.movie_id.isin(train.movie_id)
    ]
    expected = {
        "catalog": load_catalog(spark, sample_dir).count(),
        "clean_ratings": len(split),
        "train": len(train),
        "test": len(test),
        "user_vectors": train.user_id.nunique(),
        "movie_vectors": train.movie_id.nunique(),
        "predictions": len(scorable),
        "recommendations": 10 * train.user_id.nunique(),
    }
    assert_rows_equal(report_df.drop("rmse"), expected.items())
    [(stage, _, rmse)] = report_df.dropna().collect()
    baseline_errors = scorable.rating - scorable.movie_id.map(
        train.groupby("movie_id").rating.mean()
    )
    assert stage == "predictions" and 0 < rmse < baseline_errors.pow(2).mean() ** 0.5
    assert_rows_equal(
        offline_build.run_offline_build(*inputs, str(tmp_path)), report_df
    )
    with pytest.raises(InterruptedError):
        offline_build.run_offline_build(*inputs, str(tmp_path), AlsSettings(rank=5))
    with pytest.raises(InterruptedError):
        offline_build.run_offline_build(
            inputs[0].where("rating > 1"), *inputs[1:], str(tmp_path)
        )


def test_validates_schemas_before_writing(inputs, tmp_path):
    ratings_df, *catalog_inputs = inputs
    with pytest.raises(ValueError, match="ratings.rating"):
        offline_build.run_offline_build(
            ratings_df.drop("rating"), *catalog_inputs, str(tmp_path)
        )
    assert not list(tmp_path.iterdir())
