"""Cleaning the rating history and combining it with newer ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from reelwise.functions.scales import is_valid_rating
from reelwise.operators.joins import skew_join
from reelwise.schemas import RATING_KEY_COLUMNS, RATING_COLUMNS


def as_triples(ratings: DataFrame) -> DataFrame:
    """Select only the (user, movie, rating) columns, casting the rating to double."""
    return ratings.select(*RATING_KEY_COLUMNS, col("rating").cast("double"))


def filter_valid_ratings(history: DataFrame) -> DataFrame:
    """Keep only rows whose rating is a valid value on the rating scale."""
    return history.filter(is_valid_rating(col("rating")))


def clean_ratings(history: DataFrame) -> DataFrame:
    """Return the distinct valid triples. Conflicting ratings for a user-movie pair are all kept."""
    return as_triples(filter_valid_ratings(history)).distinct()


def _latest_rating_aggregate() -> Column:
    """Aggregate to the latest rating. Null timestamps sort oldest; ties go to the higher rating."""
    return F.max(struct("rated_at", "rating")).alias("latest")


def get_latest_ratings(history: DataFrame) -> DataFrame:
    """Return the latest valid rating and its timestamp for each user-movie pair."""
    latest = (
        filter_valid_ratings(history)
        .groupBy(*RATING_KEY_COLUMNS)
        .agg(_latest_rating_aggregate())
    )
    return latest.select(*RATING_KEY_COLUMNS, "latest.rating", "latest.rated_at")


def resolve_reratings(history: DataFrame) -> DataFrame:
    """Return ``get_latest_ratings`` plus ``value_count``, the distinct rating count per pair."""
    return (
        filter_valid_ratings(history)
        .groupBy(*RATING_COLUMNS)
        .agg(F.max("rated_at").alias("rated_at"))
        .groupBy(*RATING_KEY_COLUMNS)
        .agg(_latest_rating_aggregate(), count("*").alias("value_count"))
        .select(*RATING_KEY_COLUMNS, "latest.rating", "latest.rated_at", "value_count")
    )


def append_ratings(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the triples of both inputs without deduplicating."""
    return as_triples(base).union(as_triples(updates))


def merge_ratings(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the valid history with ``updates`` and deduplicate, keeping conflicting ratings."""
    return append_ratings(filter_valid_ratings(history), updates).distinct()


def override_ratings(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the triples of ``base`` with ``updates`` upserted by user-movie pair."""
    return append_ratings(
        skew_join(base, updates, RATING_KEY_COLUMNS, "left_anti"), updates
    )
