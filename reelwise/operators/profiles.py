"""Exact rating matrix statistics: size, sparsity and rating counts per user and movie."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    try_divide,
    when,
)

from reelwise.functions.scales import is_valid_rating
from reelwise.functions.text import split_genres
from reelwise.operators.joins import skew_join, with_totals
from reelwise.operators.ordering import number_rows


def sparsity_pct() -> Column:
    """Compute percent sparsity from the three count columns; null if the matrix has no cells."""
    cell_count = col("user_count").cast("double") * col("movie_count")
    return (100 * (1 - try_divide(col("rating_count"), cell_count))).alias(
        "sparsity_pct"
    )


def count_ratings(ratings: DataFrame, key: str) -> DataFrame:
    """Return ``rating_count`` per user or per movie."""
    return ratings.groupBy(key).agg(count("*").alias("rating_count"))


def rank_by_count(ratings: DataFrame, key: str) -> DataFrame:
    """Return ``count_ratings`` with a ``position``, ordered by count descending, then by id."""
    return number_rows(count_ratings(ratings, key), [desc("rating_count"), key]).drop(
        "total"
    )


def count_ratings_per_entity(ratings: DataFrame) -> DataFrame:
    """Compute ``rating_count`` per ``side`` (user or movie) and ``entity_id`` in a single pass."""
    return (
        ratings.select(col("user_id").alias("user"), col("movie_id").alias("movie"))
        .unpivot([], ["user", "movie"], "side", "entity_id")
        .groupBy("side", "entity_id")
        .agg(count("*").alias("rating_count"))
    )


def compute_matrix_size(counts: DataFrame) -> DataFrame:
    """Reduce ``count_ratings_per_entity`` to one row: rating, user and movie counts, sparsity."""
    is_user = col("side") == "user"
    return counts.agg(
        coalesce(F.sum(when(is_user, col("rating_count"))), lit(0)).alias(
            "rating_count"
        ),
        count_if(is_user).alias("user_count"),
        count_if(~is_user).alias("movie_count"),
    ).select("*", sparsity_pct())


def build_cleaning_report(history: DataFrame, clean_counts: DataFrame) -> DataFrame:
    """Build a one-row report of invalid and duplicate row counts and the cleaned matrix size."""
    raw_counts = history.agg(
        count("*").alias("input_rows"),
        count_if(is_valid_rating(col("rating"))).alias("valid_rows"),
    )
    matrix_size = compute_matrix_size(clean_counts)
    return with_totals(raw_counts, matrix_size).select(
        "input_rows",
        (col("input_rows") - col("valid_rows")).alias("invalid_rows"),
        (col("valid_rows") - col("rating_count")).alias("repeated_rows"),
        *matrix_size.columns,
    )


def build_genre_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute matrix size, mean rating and sparsity per genre.

    Ratings are pre-aggregated per movie, and genres collected per user, before exploding by genre.
    This way no task holds an entry for every (user, genre) pair.
    """
    genres = movies.select("movie_id", "genres")
    genre = explode(split_genres(col("genres"))).alias("genre")
    totals = (
        ratings.groupBy("movie_id")
        .agg(count("*").alias("ratings"), F.sum("rating").alias("rating_sum"))
        .join(genres, "movie_id")
        .select(genre, "ratings", "rating_sum")
        .groupBy("genre")
        .agg(
            F.sum("ratings").alias("rating_count"),
            count("*").alias("movie_count"),
            (F.sum("rating_sum") / F.sum("ratings")).alias("mean_rating"),
        )
    )
    user_counts = (
        skew_join(ratings, genres, ["movie_id"])
        .groupBy("user_id")
        .agg(array_join(collect_set("genres"), "|").alias("genres"))
        .select(genre, "user_id")
        .groupBy("genre")
        .agg(count("user_id").alias("user_count"))
    )
    return totals.join(user_counts, "genre").select(
        "genre",
        "rating_count",
        "user_count",
        "movie_count",
        "mean_rating",
        sparsity_pct(),
    )
