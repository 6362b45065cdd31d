"""Loaders for derived tables shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.model.factors import FactorModel
from reelwise.operators.catalog import build_catalog
from reelwise.operators.feedback import get_live_ratings
from reelwise.operators.ratings import clean_ratings
from reelwise.sources.inputs import read_input, read_inputs, repartition_if_few_files

CATALOG_INPUTS = ("movies", "movie_links", "scraped_records")


def load_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct, valid (user_id, movie_id, rating) rows from the rating history."""
    return clean_ratings(read_input(spark, data_dir, "ratings"))


def load_live_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the current ratings from the full event log."""
    return get_live_ratings(read_input(spark, data_dir, "rating_events"))


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog from its input tables."""
    return build_catalog(*read_inputs(spark, data_dir, *CATALOG_INPUTS))


def load_saved_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load a model from the valid vectors in the user and movie factor tables."""
    user_factors, movie_factors = read_inputs(
        spark, data_dir, "user_factors", "movie_factors"
    )
    return FactorModel.from_tables(
        repartition_if_few_files(user_factors), movie_factors
    )
