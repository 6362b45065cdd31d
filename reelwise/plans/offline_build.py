"""Resumable offline build of the catalog, model, predictions and recommendations from raw data."""

import logging
from collections.abc import Callable
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, isnull, lit, xxhash64

from reelwise import schemas
from reelwise.model.evaluation import rmse
from reelwise.model.factors import FactorModel
from reelwise.model.ranking import REPORT_LIST_LENGTH, recommend
from reelwise.model.settings import SERVING_SETTINGS, AlsSettings
from reelwise.model.training import TrainingSet
from reelwise.operators.catalog import build_catalog
from reelwise.operators.lists import flatten_lists
from reelwise.operators.ratings import clean_ratings
from reelwise.operators.sampling import side_of, split_ratings
from reelwise.sources.tables import StoredTable

logger = logging.getLogger(__name__)

STAGE_SCHEMAS = {
    "catalog": schemas.CATALOG,
    "clean_ratings": schemas.RATING,
    "train": schemas.RATING,
    "test": schemas.RATING,
    "model": schemas.VECTORS,
    "predictions": schemas.PREDICTION,
    "recommendations": "user_id bigint, rank int, movie_id bigint, prediction double",
}


def _summarize_stage(stage: str, output: DataFrame) -> DataFrame:
    rmse_col = rmse() if stage == "predictions" else lit(None).cast("double")
    return output.agg(lit(stage), count("*"), rmse_col).toDF(
        "stage", "row_count", "rmse"
    )


def _checksum(*tables: DataFrame) -> str:
    """Compute an order-independent checksum of the tables' rows."""
    hashes = (
        table.select(xxhash64("*", *map(isnull, table.columns))) for table in tables
    )
    total = (
        reduce(DataFrame.union, hashes).toDF("hash").agg(expr("sum(hash::decimal(20))"))
    )
    return f"{int(total.first()[0] or 0) % 2**64:016x}"


def run_offline_build(
    history: DataFrame,
    movies: DataFrame,
    links: DataFrame,
    records: DataFrame,
    base_dir: str,
    settings: AlsSettings = SERVING_SETTINGS,
    k: int = REPORT_LIST_LENGTH,
) -> DataFrame:
    """Run the stages missing from ``base_dir`` and report per-stage row counts and the test RMSE.

    Each stage reads the stored output of upstream stages and is written atomically, so an
    interrupted build resumes where it stopped. Completed stages are recomputed if their input
    checksum or model settings have changed.
    """
    schemas.validate_input_schemas(
        ratings=history, movies=movies, movie_links=links, scraped_records=records
    )
    catalog_key = f"inputs-{_checksum(movies, links, records)}"
    ratings_key = f"ratings-{_checksum(history)}"
    model_key = f"{ratings_key}/" + "-".join(
        f"{name}_{value}" for name, value in asdict(settings).items()
    )

    def run_stage(
        name: str, build: Callable[[], DataFrame], cache_key: str
    ) -> DataFrame:
        location = f"{base_dir}/{cache_key}/{name}"
        table = StoredTable(history.sparkSession, location, STAGE_SCHEMAS[name])
        if table.exists():
            logger.info("Stage %s is already finished.", name)
        else:
            table.replace(build())
        return table.read()

    catalog = run_stage(
        "catalog", lambda: build_catalog(movies, links, records), catalog_key
    )
    cleaned = run_stage("clean_ratings", lambda: clean_ratings(history), ratings_key)
    train = run_stage(
        "train", lambda: side_of(split_ratings(cleaned), "train"), ratings_key
    )
    test = run_stage(
        "test", lambda: side_of(split_ratings(cleaned), "test"), ratings_key
    )
    vectors = run_stage(
        "model", lambda: TrainingSet(train, settings).fit_vectors(), model_key
    )
    model = FactorModel.from_vectors(vectors, settings.rank)
    predictions = run_stage("predictions", lambda: model.predict(test), model_key)
    recs = run_stage(
        "recommendations",
        lambda: flatten_lists(recommend(model, k)),
        f"{model_key}/top{k}",
    )

    outputs = {
        "catalog": catalog,
        "clean_ratings": cleaned,
        "train": train,
        "test": test,
        "user_vectors": model.users,
        "movie_vectors": model.movies,
        "predictions": predictions,
        "recommendations": recs,
    }
    return reduce(
        DataFrame.union,
        (_summarize_stage(name, output) for name, output in outputs.items()),
    )
