"""Queries that ingest source CSV files."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.plans import ingest
from reelwise.sources.csv_files import import_lines
from reelwise.sources.inputs import read_input
from reelwise.workspace import new_temp_path


def load_csv_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four CSV datasets into typed tables and return the quarantined lines."""
    lines = read_input(spark, data_dir, "csv_lines")
    return ingest.load_csv_batches(lines, new_temp_path(spark, "loaded"))


def import_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import valid ratings, dropping their timestamps."""
    return import_lines(read_input(spark, data_dir, "csv_lines"), "ratings").drop(
        "rated_at"
    )


def import_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import movies, preserving commas, quotes and Unicode characters in titles."""
    return import_lines(read_input(spark, data_dir, "csv_lines"), "movies")


def import_links_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import links, keeping external IDs as strings to preserve leading zeros."""
    return import_lines(read_input(spark, data_dir, "csv_lines"), "links")


def import_tags_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import free-text tags with their timestamps."""
    return import_lines(read_input(spark, data_dir, "csv_lines"), "tags")
