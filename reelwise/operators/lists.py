"""Operators on recommendation lists: one row per user, with movies and predictions in rank order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    arrays_overlap,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode_outer,
    flatten,
    lit,
    posexplode,
)

from reelwise.functions.text import NO_GENRES, split_genres
from reelwise.operators.joins import (
    broadcast_if_small,
    is_small,
    filter_by_keys,
    skew_join,
)
from reelwise.operators.profiles import count_ratings
from reelwise.schemas import RATING_KEY_COLUMNS
from reelwise.workspace import checkpointed


def flatten_lists(lists: DataFrame) -> DataFrame:
    """Explode lists into one row per entry with 1-based ``rank``, ``movie_id`` and ``prediction``."""
    other_cols = [name for name in lists.columns if name != "recommendations"]
    entries = lists.select(
        *other_cols, posexplode("recommendations").alias("index", "entry")
    )
    return entries.select(*other_cols, (col("index") + 1).alias("rank"), "entry.*")


def _get_recommended_movie_ids(lists: DataFrame) -> DataFrame:
    """Return the distinct recommended movie ids. Lists overlap, so the result is often small."""
    return checkpointed(flatten_lists(lists).select("movie_id").distinct())


def _lookup_movies(ids: DataFrame, movies: DataFrame) -> DataFrame:
    return broadcast_if_small(checkpointed(filter_by_keys(movies, ids, ["movie_id"])))


def enrich_lists(
    lists: DataFrame, movies: DataFrame, keep_unlisted: bool = False
) -> DataFrame:
    """Flatten recommendation lists and add titles and genres.

    Entries not in ``movies`` are dropped, leaving gaps in the ranks, unless ``keep_unlisted`` is set.
    """
    movies = movies.select("movie_id", "title", "genres")
    if is_small(movies):
        movies = broadcast(movies)
    else:
        lists = checkpointed(lists)
        movies = _lookup_movies(_get_recommended_movie_ids(lists), movies)
    how = "left" if keep_unlisted else "inner"
    enriched = skew_join(flatten_lists(lists), movies, ["movie_id"], how)
    return enriched.select(
        "user_id", "rank", "movie_id", "title", "genres", "prediction"
    )


def compute_exposure(
    lists: DataFrame, candidates: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Count each candidate movie's list appearances, top-ranked appearances and ratings."""
    list_counts = (
        flatten_lists(lists)
        .groupBy("movie_id")
        .agg(
            count("*").alias("list_count"),
            count_if(col("rank") == 1).alias("first_count"),
        )
    )
    return (
        candidates.select("movie_id")
        .join(list_counts, "movie_id", "left")
        .join(count_ratings(ratings, "movie_id"), "movie_id", "left")
        .fillna(0, ["list_count", "first_count", "rating_count"])
    )


def _valid_genres() -> Column:
    return array_remove(split_genres(col("genres")), NO_GENRES)


def compare_with_favourites(
    lists: DataFrame, favourites: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Count recommendations that are already rated, are favourites or share a genre with one.

    Returns one row per user in ``favourites``, which holds a few movies per user with their
    metadata, as returned by ``get_top_rated``.
    """
    preferences = favourites.groupBy("user_id").agg(
        collect_set("movie_id").alias("favourite_ids"),
        array_distinct(flatten(collect_list(_valid_genres()))).alias(
            "favourite_genres"
        ),
    )
    # Explode the lists only after joining them to each user's ratings and preferences.
    lists = checkpointed(lists.select("user_id", "recommendations"))
    ids = _get_recommended_movie_ids(lists)
    movie_id = col("movie_id")
    lists = lists.select("user_id", col("recommendations.movie_id").alias("listed_ids"))
    already_rated = (
        skew_join(
            filter_by_keys(ratings.select(*RATING_KEY_COLUMNS), ids, ["movie_id"]),
            lists,
            ["user_id"],
        )
        .filter(array_contains("listed_ids", movie_id))
        .groupBy("user_id")
        .agg(collect_set(movie_id).alias("rated_ids"))
    )
    entries = (
        preferences.join(lists, "user_id", "left")
        .join(already_rated, "user_id", "left")
        .withColumn("movie_id", explode_outer("listed_ids"))
    )
    genres = movies.select(
        movie_id, _valid_genres().alias("genres"), lit(True).alias("is_known")
    )
    is_known = col("is_known")
    metrics = {
        "listed": is_known,
        "already_rated": is_known & array_contains("rated_ids", movie_id),
        "favourite_hits": is_known & array_contains("favourite_ids", movie_id),
        "genre_hits": arrays_overlap("favourite_genres", "genres"),
    }
    return (
        skew_join(entries, _lookup_movies(ids, genres), ["movie_id"], "left")
        .groupBy("user_id")
        .agg(
            *[
                count_if(condition).cast("int").alias(name)
                for name, condition in metrics.items()
            ]
        )
    )
