"""Queries for user onboarding, access checks and personalized pages."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.model.ranking import APP_LIST_LENGTH, recommend
from reelwise.operators import accounts, onboarding, personal
from reelwise.operators.feedback import get_first_add_times
from reelwise.queries.loading import (
    load_catalog,
    load_clean_ratings,
    load_live_ratings,
    load_saved_model,
)
from reelwise.sources.inputs import read_input, read_inputs
from reelwise.workspace import checkpointed


def app_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts for each user ID that receives recommendations."""
    return accounts.count_accounts_per_user(read_input(spark, data_dir, "app_users"))


def onboarding_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many of the five required ratings each registered user has yet to submit."""
    app_users, events = read_inputs(spark, data_dir, "app_users", "rating_events")
    return accounts.onboarding_status(
        accounts.get_registered_users(app_users), get_first_add_times(events)
    )


def gate_browse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each request against the sign-in and five-rating requirements as of request time."""
    return accounts.classify_requests(
        *read_inputs(spark, data_dir, "browse_requests", "rating_events")
    )


def stale_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered users whose recommendations are missing or predate their latest rating."""
    return accounts.find_stale_users(
        *read_inputs(spark, data_dir, "app_users", "rating_events")
    )


def onboarding_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample movies for the onboarding quiz, weighted by popularity."""
    movies = read_input(spark, data_dir, "movies")
    return onboarding.sample_quiz_candidates(
        load_clean_ratings(spark, data_dir), movies
    )


def accept_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each new user's free-text quiz answers into at most five ratings."""
    return onboarding.accept_answers(read_input(spark, data_dir, "quiz_answers"))


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered user's full rating history with titles, highest rating first."""
    app_users, movies = read_inputs(spark, data_dir, "app_users", "movies")
    return personal.get_user_history(
        app_users, load_clean_ratings(spark, data_dir), movies
    )


def user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each registered user's live ratings and eight recommendations from the saved model."""
    app_users, movies = read_inputs(spark, data_dir, "app_users", "movies")
    users = accounts.get_registered_users(app_users)
    recommendations = recommend(
        load_saved_model(spark, data_dir).for_users(users), APP_LIST_LENGTH
    )
    return personal.build_user_report(
        users, load_live_ratings(spark, data_dir), recommendations, movies
    )


def home_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the home page for each registered user with at least five live ratings."""
    app_users, movies = read_inputs(spark, data_dir, "app_users", "movies")
    live_ratings = checkpointed(load_live_ratings(spark, data_dir))
    status = accounts.onboarding_status(
        accounts.get_registered_users(app_users), live_ratings
    )
    eligible_users = checkpointed(status.filter("is_eligible").select("user_id"))
    recommendations = recommend(
        load_saved_model(spark, data_dir).for_users(eligible_users), APP_LIST_LENGTH
    )
    return personal.build_home_pages(
        eligible_users,
        live_ratings,
        recommendations,
        movies,
        load_catalog(spark, data_dir),
    )
