"""Queries that apply and audit the app's rating events."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators.feedback import classify_event_outcomes
from reelwise.plans import feedback
from reelwise.sources.inputs import read_input, read_inputs
from reelwise.workspace import new_temp_path


def record_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event log into an empty table and return the current rating per user and movie."""
    events = read_input(spark, data_dir, "rating_events")
    return feedback.record_feedback(events, new_temp_path(spark, "feedback")).select(
        "user_id", "movie_id", "rating", "added_at", "changed_at"
    )


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest historical ratings, upsert the app's add events and return the result."""
    history, events = read_inputs(spark, data_dir, "ratings", "rating_events")
    table = feedback.store_latest_ratings(history, new_temp_path(spark, "ratings"))
    return feedback.apply_adds(table, events)


def update_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest historical ratings, apply update events and return old and new values."""
    history, events = read_inputs(spark, data_dir, "ratings", "rating_events")
    table = feedback.store_latest_ratings(history, new_temp_path(spark, "ratings"))
    return feedback.apply_updates(table, events)


def feedback_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each rating event's outcome as inserted, overwritten, ignored or rejected."""
    return classify_event_outcomes(read_input(spark, data_dir, "rating_events"))
