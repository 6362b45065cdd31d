"""Derive current ratings from the app's event log of rating adds and updates.

An add is an upsert; an update overwrites but never inserts. The final state needs no replay: a
user-movie pair is live once it has any add, and its latest event sets its rating. Both aggregates
are order-independent and idempotent, so late, duplicate and separately delivered events converge
to the same state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from reelwise.functions.scales import is_valid_star_rating
from reelwise.operators.ordering import with_preceding_aggregates
from reelwise.schemas import RATING_KEY_COLUMNS

PAIR_STATE_SCHEMA = (
    "user_id bigint, movie_id bigint, changed_at timestamp, last_event_id bigint, rating int, "
    "added_at timestamp"
)


def _is_valid() -> Column:
    return (
        col("op").isin("add", "update")
        & col("movie_id").isNotNull()
        & col("rating").isNotNull()
        & is_valid_star_rating(col("rating"))
    )


def filter_valid_events(events: DataFrame, op: str | None = None) -> DataFrame:
    """Return adds and updates with a movie id and a 1-5 rating, optionally filtered by ``op``."""
    valid = events.filter(_is_valid())
    return valid if op is None else valid.filter(col("op") == op)


def filter_invalid_events(events: DataFrame) -> DataFrame:
    """Return the distinct events that fail validation."""
    return events.filter(~_is_valid()).distinct()


def merge_pair_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per user-movie pair."""
    latest = F.max(struct("changed_at", "last_event_id", "rating"))
    return (
        states.groupBy(*RATING_KEY_COLUMNS)
        .agg(latest.alias("last"), F.min("added_at").alias("added_at"))
        .select(*RATING_KEY_COLUMNS, "last.*", "added_at")
    )


def aggregate_pair_states(events: DataFrame, op: str | None = None) -> DataFrame:
    """Compute each pair's latest valid event and first add time, in batch or streaming mode.

    A pair with only updates has a null ``added_at``. It is kept because an add may arrive late.
    """
    return merge_pair_states(
        filter_valid_events(events, op).select(
            *RATING_KEY_COLUMNS,
            col("event_time").alias("changed_at"),
            col("event_id").alias("last_event_id"),
            "rating",
            when(col("op") == "add", col("event_time")).alias("added_at"),
        )
    )


def filter_live_states(states: DataFrame) -> DataFrame:
    """Return the states of pairs with at least one add event."""
    return states.filter(col("added_at").isNotNull())


def get_live_ratings(events: DataFrame) -> DataFrame:
    """Return the current rating for each user-movie pair."""
    return filter_live_states(aggregate_pair_states(events))


def get_first_add_times(events: DataFrame) -> DataFrame:
    """Return the time of each live pair's first add event as ``added_at``."""
    return (
        filter_valid_events(events, "add")
        .groupBy(*RATING_KEY_COLUMNS)
        .agg(F.min("event_time").alias("added_at"))
    )


def replay_events(events: DataFrame) -> DataFrame:
    """Deduplicate valid events and add each one's ``outcome`` and replaced ``previous_rating``.

    Updates before a pair's first add are ``ignored``, the first add is ``inserted``, and all later
    events are ``overwritten``. There is no limit on the number of events per pair.
    """
    history = with_preceding_aggregates(
        filter_valid_events(events).distinct(),
        RATING_KEY_COLUMNS,
        ["event_time", "event_id"],
        was_live=(F.max, col("op") == "add"),
        previous=(F.max, struct("event_time", "event_id", "rating")),
    )
    outcome = when(col("was_live"), "overwritten").when(col("op") == "add", "inserted")
    return history.select(
        *events.columns,
        outcome.otherwise("ignored").alias("outcome"),
        when(col("was_live"), col("previous.rating")).alias("previous_rating"),
    )


def classify_event_outcomes(events: DataFrame) -> DataFrame:
    """Return each event's outcome from ``replay_events``, or ``rejected`` if it is invalid."""
    rejected = filter_invalid_events(events).select(
        "event_id", lit("rejected").alias("outcome")
    )
    replayed = replay_events(events).select("event_id", "outcome", "previous_rating")
    return replayed.unionByName(rejected, allowMissingColumns=True)
