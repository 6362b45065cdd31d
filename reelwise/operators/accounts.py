"""Registered users, browsing eligibility and detection of stale recommendation lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, greatest, lit, when

from reelwise.operators.feedback import get_first_add_times, replay_events
from reelwise.operators.joins import skew_join
from reelwise.operators.ordering import with_preceding_aggregates

# Signed-in users are redirected to the onboarding page until they have rated this many movies.
REQUIRED_RATINGS = 5
NEW_USER_ROUTE = "ask"


def _drop_null_user_ids(accounts: DataFrame) -> DataFrame:
    return accounts.filter(col("user_id").isNotNull())


def get_registered_users(accounts: DataFrame) -> DataFrame:
    """Return the distinct non-null user ids in ``accounts``."""
    return _drop_null_user_ids(accounts).select("user_id").distinct()


def count_accounts_per_user(accounts: DataFrame) -> DataFrame:
    """Count accounts per user id. Ids are randomly generated and can collide."""
    return (
        _drop_null_user_ids(accounts)
        .groupBy("user_id")
        .agg(
            count("*").alias("account_count"),
            F.min("joined_at").alias("first_joined_at"),
        )
    )


def ratings_remaining(rated_count: Column, required: int = REQUIRED_RATINGS) -> Column:
    """Return the number of movies a user still has to rate."""
    return greatest(required - rated_count, lit(0)).cast("int")


def onboarding_status(
    users: DataFrame, live_ratings: DataFrame, required: int = REQUIRED_RATINGS
) -> DataFrame:
    """Return each user's rating count, number of ratings still required and eligibility flag."""
    rating_counts = live_ratings.groupBy("user_id").agg(count("*").alias("rated_count"))
    return (
        users.join(rating_counts, "user_id", "left")
        .fillna({"rated_count": 0})
        .withColumn("remaining", ratings_remaining(col("rated_count"), required))
        .withColumn("is_eligible", col("remaining") == 0)
    )


def classify_requests(
    requests: DataFrame, events: DataFrame, required: int = REQUIRED_RATINGS
) -> DataFrame:
    """Classify each request as ``served``, ``sign_in`` or ``rate_more`` as of the request time.

    Requests and first ratings are unioned into a per-user timeline with a running rating count.
    A join would instead produce every request-rating combination, which is costly for heavy users.
    """
    rating_events = get_first_add_times(events).select(
        "user_id", col("added_at").alias("at")
    )
    request_events = requests.select(
        "user_id", col("requested_at").alias("at"), "request_id", "route"
    )
    is_guest = col("user_id").isNull()
    is_rating = col("request_id").isNull()
    timeline = with_preceding_aggregates(
        request_events.filter(~is_guest).unionByName(
            rating_events, allowMissingColumns=True
        ),
        ["user_id"],
        ["at", asc_nulls_first("request_id")],
        rated_count=(F.sum, is_rating.cast("bigint")),
    )
    signed_in = timeline.filter(~is_rating).fillna({"rated_count": 0})
    is_onboarding_route = col("route") == NEW_USER_ROUTE
    needs_ratings = ~is_onboarding_route & (col("rated_count") < required)
    outcome = when(is_guest & is_onboarding_route, "sign_in").when(
        needs_ratings, "rate_more"
    )
    remaining = when(needs_ratings, ratings_remaining(col("rated_count"), required))
    return signed_in.unionByName(
        request_events.filter(is_guest), allowMissingColumns=True
    ).select(
        "request_id",
        "rated_count",
        outcome.otherwise("served").alias("outcome"),
        remaining.otherwise(0).alias("remaining"),
    )


def find_stale_users(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Find users whose recommendation list is missing or stale, with their pending event counts.

    The ``reason`` is ``no_list``, or ``ratings_changed`` if ratings changed after it was stored.
    """
    list_times = (
        _drop_null_user_ids(accounts)
        .groupBy("user_id")
        .agg(F.max("list_stored_at").alias("stored_at"))
    )
    has_no_list = col("stored_at").isNull()
    applied_events = replay_events(events).filter(col("outcome") != "ignored")
    pending_id = when(
        has_no_list | (col("event_time") > col("stored_at")), col("event_id")
    )
    pending_counts = (
        skew_join(applied_events, list_times, ["user_id"])
        .groupBy("user_id")
        .agg(count(pending_id).alias("pending_events"))
    )
    return (
        list_times.join(pending_counts, "user_id", "left")
        .fillna({"pending_events": 0})
        .filter(has_no_list | (col("pending_events") > 0))
        .select(
            "user_id",
            when(has_no_list, "no_list").otherwise("ratings_changed").alias("reason"),
            "pending_events",
        )
    )
