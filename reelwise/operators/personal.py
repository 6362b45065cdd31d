"""Per-user views: rating history, recommendations and home pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
)

from reelwise.operators.browse import with_user_stars, paginate
from reelwise.operators.joins import lookup, filter_by_keys, skew_join, with_totals
from reelwise.operators.lists import enrich_lists
from reelwise.operators.ordering import Order, number_rows_per_group, top_per_group


def _rating_desc_order() -> Order:
    return [desc("rating"), "movie_id"]


def _filter_known_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return filter_by_keys(
        ratings.select("user_id", "movie_id", "rating"), movies, ["movie_id"]
    )


def _with_movie_details(
    ratings: DataFrame, rank_col: str, movies: DataFrame
) -> DataFrame:
    """Add title and genres. They are joined last to keep them out of the sorts."""
    enriched = skew_join(ratings, movies, ["movie_id"])
    return enriched.select("user_id", rank_col, "movie_id", "rating", "title", "genres")


def get_top_rated(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's ``k`` highest ratings of known movies, with title and genres."""
    top_rated = top_per_group(
        _filter_known_movies(ratings, movies), ["user_id"], _rating_desc_order(), k
    )
    return _with_movie_details(top_rated, "rank", movies)


def get_user_history(
    users: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return all of the given users' ratings of known movies, ranked highest first per user."""
    user_ratings = lookup(_filter_known_movies(ratings, movies), "user_id", users)
    return _with_movie_details(
        number_rows_per_group(user_ratings, ["user_id"], _rating_desc_order()),
        "position",
        movies,
    )


def _build_section(
    df: DataFrame, section: str, position_col: str, value_col: str
) -> DataFrame:
    return df.select(
        "user_id",
        lit(section).alias("section"),
        col(position_col).cast("int").alias("position"),
        "movie_id",
        "title",
        "genres",
        col(value_col).cast("double").alias("value"),
    )


def _build_recommended_section(
    users: DataFrame, recs: DataFrame, movies: DataFrame
) -> DataFrame:
    enriched = enrich_lists(recs.join(users, "user_id", "left_semi"), movies)
    return _build_section(enriched, "recommended", "rank", "prediction")


def build_user_report(
    users: DataFrame, live_ratings: DataFrame, recs: DataFrame, movies: DataFrame
) -> DataFrame:
    """Build each user's personal page, with the ``rated`` and ``recommended`` sections."""
    rated = _build_section(
        get_user_history(users, live_ratings, movies), "rated", "position", "rating"
    )
    return rated.union(_build_recommended_section(users, recs, movies))


def build_shelves(
    users: DataFrame, live_ratings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build each user's ``shelf`` section: the first catalog page with their star ratings.

    The page is attached to each user as a single array value to avoid a join.
    """
    sorted_movies = sort_array(collect_list(struct("movie_id", "title", "genres")))
    shelf = paginate(catalog).agg(sorted_movies.alias("shelf"))
    exploded = with_totals(users, shelf).select(
        "*", posexplode("shelf").alias("index", "movie")
    )
    shelf_items = exploded.select(
        "user_id", (col("index") + 1).alias("position"), "movie.*"
    )
    return _build_section(
        with_user_stars(shelf_items, live_ratings), "shelf", "position", "stars"
    ).drop("genres")


def build_home_pages(
    users: DataFrame,
    live_ratings: DataFrame,
    recs: DataFrame,
    movies: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Build each user's home page, with the ``shelf`` and ``recommended`` sections."""
    return build_shelves(users, live_ratings, catalog).union(
        _build_recommended_section(users, recs, movies).drop("genres")
    )
