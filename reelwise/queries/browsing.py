"""Catalog pagination and search queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelwise.operators import browse
from reelwise.operators.catalog import build_catalog_cards
from reelwise.operators.joins import with_totals
from reelwise.queries.loading import load_catalog, load_live_ratings
from reelwise.sources.inputs import read_input


def catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the full catalog in a stable order, eight movies per page."""
    return browse.catalog_pages(load_catalog(spark, data_dir))


def genre_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pages for each genre in the browse menu."""
    return browse.genre_pages(load_catalog(spark, data_dir))


def browse_one_page(
    spark: SparkSession,
    data_dir: str,
    genre: str | None = "drama",
    search_text: str | None = "a",
    page_no: int = 1,
) -> DataFrame:
    """Return one page of cards with pagination totals, filtered by both genre and search text."""
    catalog = load_catalog(spark, data_dir)
    matches = browse.filter_catalog(catalog, genre, search_text, browse.GENRE_AND_TITLE)
    cards = build_catalog_cards(browse.paginate(matches, page_no))
    return with_totals(cards, browse.count_matches(matches))


def search_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matching catalog titles for each distinct search term."""
    requests = read_input(spark, data_dir, "browse_requests")
    return browse.search_titles(requests, load_catalog(spark, data_dir))


def serve_browse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's page and total, filtered by genre or, failing that, by search text."""
    requests = read_input(spark, data_dir, "browse_requests")
    return browse.serve_requests(requests, load_catalog(spark, data_dir)).drop(
        "user_id"
    )


def search_within_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's page, filtered by genre and title, ignoring spaces and punctuation."""
    requests = read_input(spark, data_dir, "browse_requests")
    catalog = load_catalog(spark, data_dir)
    return browse.serve_requests(requests, catalog, browse.GENRE_AND_TITLE).drop(
        "user_id"
    )


def browse_pager_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pagination totals for each request, including requests with no matches."""
    requests = read_input(spark, data_dir, "browse_requests")
    return browse.pagination_totals(requests, load_catalog(spark, data_dir))


def overlay_user_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies on pages requested by signed-in users, with their current star ratings."""
    user_requests = read_input(spark, data_dir, "browse_requests").filter(
        col("user_id").isNotNull()
    )
    pages = browse.serve_requests(user_requests, load_catalog(spark, data_dir))
    pages_with_stars = browse.with_user_stars(pages, load_live_ratings(spark, data_dir))
    return pages_with_stars.select(
        "request_id", "position", "user_id", "movie_id", "stars"
    )
