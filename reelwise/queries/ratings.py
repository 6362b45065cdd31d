"""Queries that clean, profile, sample and extend the rating history."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import (
    onboarding,
    personal,
    profiles,
    ratings,
    sampling,
    sketches,
)
from reelwise.plans.profiling import profile_history
from reelwise.queries.loading import load_clean_ratings, load_live_ratings
from reelwise.sources.inputs import read_input
from reelwise.workspace import new_temp_path


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid ratings for training, with timestamps and exact duplicates removed."""
    return load_clean_ratings(spark, data_dir)


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating and the count of distinct rating values per user and movie."""
    return ratings.resolve_reratings(read_input(spark, data_dir, "ratings"))


def profile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows dropped by cleaning and the remaining size and sparsity; write counts per ID."""
    return profile_history(
        read_input(spark, data_dir, "ratings"), new_temp_path(spark, "profile")
    )


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by rating count."""
    return profiles.rank_by_count(load_clean_ratings(spark, data_dir), "user_id")


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rated movies by rating count."""
    return profiles.rank_by_count(load_clean_ratings(spark, data_dir), "movie_id")


def genre_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, mean and sparsity of the rating matrix for each genre."""
    movies = read_input(spark, data_dir, "movies")
    return profiles.build_genre_profile(load_clean_ratings(spark, data_dir), movies)


def sample_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 0.1% random sample of the ratings."""
    return sampling.sample_ratings(load_clean_ratings(spark, data_dir))


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible 80/20 train/test split, with the training rows in five folds."""
    return sampling.split_ratings(load_clean_ratings(spark, data_dir))


def top_rated_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten highest ratings, with movie titles."""
    movies = read_input(spark, data_dir, "movies")
    return personal.get_top_rated(load_clean_ratings(spark, data_dir), movies)


def append_quiz_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new users' accepted quiz answers to the clean ratings."""
    quiz_ratings = onboarding.accept_answers(
        read_input(spark, data_dir, "quiz_answers")
    )
    return ratings.append_ratings(load_clean_ratings(spark, data_dir), quiz_ratings)


def merge_training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and deduplicate historical and live ratings for retraining."""
    history = read_input(spark, data_dir, "ratings")
    return ratings.merge_ratings(history, load_live_ratings(spark, data_dir))


def approx_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rating matrix's size and sparsity in one pass, without shuffling ratings."""
    history = read_input(spark, data_dir, "ratings")
    return sketches.estimate_matrix_size(ratings.filter_valid_ratings(history))


def approx_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies that account for at least 0.2% of all valid ratings, with estimated counts."""
    history = read_input(spark, data_dir, "ratings")
    return sketches.estimate_popular_movies(ratings.filter_valid_ratings(history))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the rating count per user and per movie."""
    counts = profiles.count_ratings_per_entity(load_clean_ratings(spark, data_dir))
    return sketches.estimate_count_percentiles(counts)
