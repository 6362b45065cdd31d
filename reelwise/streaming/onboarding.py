"""Streaming jobs that track user onboarding from rating events and quiz answers.

The tables store only the first ``REQUIRED_RATINGS`` entries per user. Later batches can be merged
without the user's full history, so per-user state stays bounded regardless of activity.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from reelwise.operators.accounts import REQUIRED_RATINGS, ratings_remaining
from reelwise.operators.feedback import (
    merge_pair_states,
    aggregate_pair_states,
    filter_valid_events,
)
from reelwise.operators.onboarding import parse_answer_rating
from reelwise.operators.ordering import top_per_group
from reelwise.plans.feedback import pair_table
from reelwise.schemas import RATING_KEY_COLUMNS
from reelwise.sources.tables import KeyedTable
from reelwise.streaming.batches import for_each_batch


def _first_entries_per_user(entries: DataFrame, *sort_columns: str) -> DataFrame:
    """Collect each user's first ``REQUIRED_RATINGS`` entries into the sorted array ``first``."""
    first_entries = top_per_group(entries, ["user_id"], sort_columns, REQUIRED_RATINGS)
    sorted_entries = sort_array(collect_list(struct(*sort_columns)))
    return first_entries.groupBy("user_id").agg(sorted_entries.alias("first"))


def _progress_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = (
        "user_id bigint, rated_count bigint, "
        "first array<struct<added_at: timestamp, movie_id: bigint>>"
    )
    return KeyedTable(spark, f"{output_dir}/users", schema, ["user_id"])


def _merge_progress(rows: DataFrame) -> DataFrame:
    earliest_adds = (
        rows.select("user_id", inline("first"))
        .groupBy(*RATING_KEY_COLUMNS)
        .agg(F.min("added_at").alias("added_at"))
    )
    counts = rows.groupBy("user_id").agg(F.sum("rated_count").alias("rated_count"))
    return counts.join(
        _first_entries_per_user(earliest_adds, "added_at", "movie_id"), "user_id"
    )


def track_progress(events: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain each user's rated movie count and the timestamps of their earliest ratings."""
    spark = events.sparkSession
    pairs = pair_table(spark, output_dir)
    users = _progress_table(spark, output_dir)

    def process_batch(add_events: DataFrame, label: str) -> None:
        before, after = pairs.accumulate(
            aggregate_pair_states(add_events), merge_pair_states, label
        )
        entries = array(struct("added_at", "movie_id"))
        deltas = after.select("user_id", lit(1), entries).union(
            before.select("user_id", lit(-1), entries)
        )
        users.accumulate(deltas.toDF(*users.columns), _merge_progress, label)

    return for_each_batch(filter_valid_events(events, "add"), output_dir, process_batch)


def read_progress(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each user's ``rated_count``, ratings ``remaining`` and onboarding completion time."""
    users = _progress_table(spark, output_dir).read()
    return users.select(
        "user_id",
        "rated_count",
        ratings_remaining(col("rated_count")).alias("remaining"),
        get("first", REQUIRED_RATINGS - 1)["added_at"].alias("passed_at"),
    )


def _quiz_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    answer_type = "struct<answer_id: bigint, movie_id: bigint, rating: double>"
    schema = f"user_id bigint, first array<{answer_type}>"
    return KeyedTable(spark, f"{output_dir}/quizzes", schema, ["user_id"])


def _merge_quizzes(rows: DataFrame) -> DataFrame:
    answers = rows.select("user_id", inline("first"))
    first_answers = _first_entries_per_user(answers, "answer_id", "movie_id", "rating")
    all_users = rows.select("user_id").distinct().join(first_answers, "user_id", "left")
    return all_users.withColumn("first", coalesce("first", array()))


def track_quizzes(answers: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain each user's accepted answers. A late-arriving answer can evict the last one."""
    quizzes = _quiz_table(answers.sparkSession, output_dir)
    rating = parse_answer_rating(col("answer"))
    entry = when(
        rating.isNotNull(), struct("answer_id", "movie_id", rating.alias("rating"))
    )
    entries = answers.select("user_id", array_compact(array(entry)).alias("first"))
    return for_each_batch(
        entries,
        output_dir,
        lambda rows, label: quizzes.accumulate(rows, _merge_quizzes, label),
    )


def read_quizzes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each user's accepted movies and ratings, and whether there are enough for a model."""
    quizzes = _quiz_table(spark, output_dir).read()
    return quizzes.select(
        "user_id",
        col("first.movie_id").alias("movie_ids"),
        col("first.rating").alias("ratings"),
        (size("first") == REQUIRED_RATINGS).alias("is_complete"),
    )
