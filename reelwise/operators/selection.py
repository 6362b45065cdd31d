"""Selecting movies for metadata collection and planning which pages to fetch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct

from reelwise.functions.text import NO_GENRES, first_genre
from reelwise.functions.urls import DEFAULT_SITE, plot_url, title_url
from reelwise.operators.joins import filter_by_keys
from reelwise.operators.ordering import top_per_group
from reelwise.workspace import checkpointed

GENRE_QUOTA = 48


def _get_candidate_movies(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Return the movies that have an external id and a genre, with their first-listed genre."""
    by_genre = movies.select("movie_id", first_genre(col("genres")).alias("genre"))
    valid_links = links.select("movie_id", "external_id").filter(
        col("external_id").isNotNull()
    )
    return by_genre.filter(col("genre") != NO_GENRES).join(valid_links, "movie_id")


def select_movies(
    movies: DataFrame, links: DataFrame, quota: int = GENRE_QUOTA
) -> DataFrame:
    """Select the ``quota`` lowest linked movie ids per first-listed genre, with ``position``."""
    return top_per_group(
        _get_candidate_movies(movies, links), ["genre"], ["movie_id"], quota, "position"
    )


def group_ids_by_genre(
    movies: DataFrame, links: DataFrame, quota: int = GENRE_QUOTA
) -> DataFrame:
    """Collect the selected ids into ordered arrays per genre, with the genre's candidate count."""
    sorted_ids = sort_array(collect_list(struct("movie_id", "external_id")))
    ids_by_genre = (
        select_movies(movies, links, quota)
        .groupBy("genre")
        .agg(
            sorted_ids["movie_id"].alias("movie_ids"),
            sorted_ids["external_id"].alias("external_ids"),
        )
    )
    counts = (
        _get_candidate_movies(movies, links)
        .groupBy("genre")
        .agg(count("*").alias("candidate_count"))
    )
    return ids_by_genre.join(counts, "genre")


def select_external_ids(
    movies: DataFrame, links: DataFrame, quota: int = GENRE_QUOTA
) -> DataFrame:
    """Return the distinct external ids of the selected movies."""
    return select_movies(movies, links, quota).select("external_id").distinct()


def plan_fetches(
    target_ids: DataFrame, pages: DataFrame, site: str = DEFAULT_SITE
) -> DataFrame:
    """List each id's title and plot URLs, flagged ``is_due`` unless the latest fetch succeeded."""
    external_id = col("external_id")
    urls = (
        checkpointed(target_ids)
        .select(
            external_id,
            title_url(external_id, site).alias("title"),
            plot_url(external_id, site).alias("plot"),
        )
        .unpivot("external_id", None, "page_kind", "url")
    )
    succeeded = col("http_status").eqNullSafe(200) & col("html").isNotNull()
    fetch = struct("fetched_at", "page_id", succeeded.alias("ok")).alias("fetch")
    fetch_status = (
        filter_by_keys(pages.select("url", fetch), urls, ["url"])
        .groupBy("url")
        .agg(count("*").alias("fetch_count"), (~F.max("fetch")["ok"]).alias("is_due"))
    )
    return (
        urls.join(fetch_status, "url", "left")
        .fillna({"fetch_count": 0, "is_due": True})
        .select("external_id", "page_kind", "url", "fetch_count", "is_due")
    )
