"""Catalog filtering by genre and title, with pagination, for single requests or request logs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from reelwise.functions.text import normalize_search_text
from reelwise.operators.joins import broadcast_if_small, skew_join
from reelwise.operators.ordering import Order, number_rows, number_rows_per_group
from reelwise.operators.search import match_terms
from reelwise.schemas import RATING_KEY_COLUMNS
from reelwise.workspace import checkpointed

PAGE_SIZE = 8
_MAX_OFFSET = 1_000
_MOVIES_PER_RANGE = 1_024
# Genres in the browse menu, using the menu's spelling and display order.
MENU_GENRES = (
    "comedy",
    "action",
    "drama",
    "animation",
    "documentary",
    "sci-fi",
    "adventure",
    "crime",
    "horror",
    "children",
    "uncategories",
    "fantasy",
    "thriller",
    "mystery",
    "romance",
    "western",
    "musical",
    "war",
    "film-noir",
)


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching requests to movies. Genres always require an exact match.

    With ``genre_wins``, the search text is ignored when a request specifies a genre. Spaces and
    punctuation are always stripped from search text, and also from titles with ``strip_titles``.
    """

    genre_wins: bool
    strip_titles: bool

    def term(self, genre: Column, search_text: Column) -> Column:
        """Return the normalized term a title must contain. An empty term matches any title."""
        term = normalize_search_text(coalesce(search_text, lit("")))
        return when(genre.isNull(), term).otherwise("") if self.genre_wins else term

    def searched(self, title: Column) -> Column:
        """Normalize a title for matching against search terms."""
        return normalize_search_text(title) if self.strip_titles else lower(title)


GENRE_OR_TITLE = MatchSettings(genre_wins=True, strip_titles=False)
GENRE_AND_TITLE = MatchSettings(genre_wins=False, strip_titles=True)


def page_number(position: Column, page_size: int = PAGE_SIZE) -> Column:
    """Return the page number for a position, or the page count when given a total row count."""
    return ceil(position / page_size)


def filter_catalog(
    catalog: DataFrame,
    genre: str | None = None,
    search_text: str | None = None,
    settings: MatchSettings = GENRE_OR_TITLE,
) -> DataFrame:
    """Return the movies that match a single request."""
    term = settings.term(lit(genre), lit(search_text))
    matches = catalog.filter(settings.searched(col("title")).contains(term))
    return matches if genre is None else matches.filter(array_contains("genres", genre))


def paginate(
    rows: DataFrame,
    page_no: int = 1,
    page_size: int = PAGE_SIZE,
    order: Order = ("movie_id",),
) -> DataFrame:
    """Return one page of rows, empty if ``page_no`` is out of range. ``order`` must have no ties.

    An offset sends all preceding rows through a single task, so deep pages use row numbers instead.
    """
    if page_no < 1:
        return rows.limit(0)
    offset = (page_no - 1) * page_size
    if offset <= _MAX_OFFSET:
        return rows.orderBy(*order).offset(offset).limit(page_size)
    page = number_rows(rows, order).filter(
        page_number(col("position"), page_size) == page_no
    )
    return page.orderBy("position").select(*rows.columns)


def count_matches(movies: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return one row with the match count and page count for a single request."""
    total = count("*")
    return movies.agg(
        total.alias("total_matches"), page_number(total, page_size).alias("page_count")
    )


def catalog_pages(catalog: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Assign a position and page number to every movie in the unfiltered catalog."""
    return number_rows(catalog.select("movie_id", "title"), ["movie_id"]).select(
        "movie_id",
        "title",
        "position",
        page_number(col("position"), page_size).alias("page_no"),
        page_number(col("total"), page_size).alias("page_count"),
    )


def movies_by_genre(catalog: DataFrame) -> DataFrame:
    """Explode the catalog into one row per movie and distinct ``genre``."""
    genres = array_distinct(array_compact("genres"))
    return catalog.select(explode(genres).alias("genre"), "movie_id", "title")


def genre_pages(
    catalog: DataFrame,
    menu_genres: Sequence[str] = MENU_GENRES,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Assign a position and page number to every movie within each menu genre."""
    genre_movies = movies_by_genre(catalog).filter(col("genre").isin(*menu_genres))
    return number_rows_per_group(genre_movies, ["genre"], ["movie_id"]).select(
        *genre_movies.columns,
        "position",
        page_number(col("position"), page_size).alias("page_no"),
        col("total").alias("total_matches"),
    )


def search_titles(
    requests: DataFrame, catalog: DataFrame, settings: MatchSettings = GENRE_OR_TITLE
) -> DataFrame:
    """Return the matching titles for each distinct search ``term``."""
    terms = (
        requests.select(normalize_search_text(col("search_text")).alias("term"))
        .dropna()
        .distinct()
    )
    titles = checkpointed(catalog.select("movie_id", "title"))
    return match_terms(checkpointed(terms), titles, settings.searched(col("title")))


def _normalize_requests(requests: DataFrame, settings: MatchSettings) -> DataFrame:
    """Default the page number to 1 and build a ``filter`` key shared by equivalent requests."""
    term = settings.term(col("genre"), col("search_text"))
    return requests.select(
        "request_id",
        "user_id",
        struct("genre", term.alias("term")).alias("filter"),
        coalesce("page_no", lit(1)).cast("bigint").alias("page_no"),
    )


def _find_filter_matches(
    asked: DataFrame, titles: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Match the materialized ``titles`` once per distinct filter rather than once per request."""
    known_genres = (
        movies_by_genre(titles).select("genre").union(titles.selectExpr("string(NULL)"))
    )
    filters = asked.select("filter.*").distinct()
    # Collect the requested genres per term: at most the catalog's genres, plus null for any genre.
    terms = checkpointed(
        filters.join(
            known_genres.distinct().toDF("known"), expr("genre <=> known"), "left_semi"
        )
        .groupBy("term")
        .agg(collect_list(struct("genre"))["genre"].alias("wanted"))
    )
    matches = match_terms(terms.select("term"), titles, settings.searched(col("title")))
    genres = array_intersect("wanted", array_append("genres", lit(None)))
    return (
        skew_join(matches.drop("title"), broadcast_if_small(terms), ["term"])
        .withColumn("genre", explode(genres))
        .withColumn("filter", struct("genre", "term"))
    )


def _requested_pages(matches: DataFrame, asked: DataFrame, page_size: int) -> DataFrame:
    """Return the matches on requested pages, with their ``position`` and the filter's ``total``.

    Matches are collected into one array per filter and catalog ``range``. Cumulative array sizes
    give the pages each range spans, so only ranges with a requested page are sorted and exploded.
    """
    ranges = checkpointed(
        matches.groupBy("filter", "range").agg(
            collect_list("movie_id").alias("movie_ids")
        )
    )
    filter_window = Window.partitionBy("filter")
    size = col("size")
    offset = col("before")
    page_numbers = sequence(
        page_number(offset + 1, page_size), page_number(offset + size, page_size)
    )
    pages = (
        ranges.select("filter", "range", F.size("movie_ids").alias("size"))
        .withColumn("before", F.sum(size).over(filter_window.orderBy("range")) - size)
        .withColumn("total", F.sum(size).over(filter_window))
        .withColumn("page_no", explode(page_numbers))
        .join(asked.select("filter", "page_no").distinct(), ["filter", "page_no"])
    )
    page_end = col("page_no") * page_size
    first = greatest(page_end - page_size, offset) + 1
    last = least(page_end, offset + size)
    page_movie_ids = F.slice(
        sort_array("movie_ids"),
        (first - offset).cast("int"),
        (last - first + 1).cast("int"),
    )
    return (
        pages.join(ranges, ["filter", "range"])
        .select("*", posexplode(page_movie_ids).alias("index", "movie_id"))
        .withColumn("position", first + col("index"))
        .select("filter", "page_no", "movie_id", "position", "total")
    )


def serve_requests(
    requests: DataFrame,
    catalog: DataFrame,
    settings: MatchSettings = GENRE_OR_TITLE,
    page_size: int = PAGE_SIZE,
    range_movies: int = _MOVIES_PER_RANGE,
) -> DataFrame:
    """Return the movies on each request's page, with their position among all matches.

    Each distinct requested page is computed once. Requests are then joined on filter and page
    number, which limits the fan-out to one page of movies per request, even for broad filters.
    """
    normalized_requests = _normalize_requests(requests, settings)
    numbered = number_rows(catalog.select("movie_id", "title", "genres"), ["movie_id"])
    titles = numbered.withColumn("range", page_number(col("position"), range_movies))
    page_matches = _requested_pages(
        _find_filter_matches(normalized_requests, titles, settings),
        normalized_requests,
        page_size,
    )
    pages = skew_join(page_matches, titles.select("movie_id", "title"), ["movie_id"])
    return skew_join(normalized_requests, pages, ["filter", "page_no"]).select(
        "request_id",
        "position",
        "user_id",
        "movie_id",
        "title",
        col("total").alias("total_matches"),
    )


def pagination_totals(
    requests: DataFrame,
    catalog: DataFrame,
    settings: MatchSettings = GENRE_OR_TITLE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Count matches, pages and movies ``shown`` per request, including requests with no matches."""
    normalized_requests = _normalize_requests(requests, settings)
    titles = checkpointed(catalog.select("movie_id", "title", "genres"))
    totals = (
        _find_filter_matches(normalized_requests, titles, settings)
        .groupBy("filter")
        .count()
    )
    total = coalesce("count", lit(0))
    page_no = col("page_no")
    page_count = page_number(total, page_size)
    shown_count = least(total - (page_no - 1) * page_size, lit(page_size))
    return skew_join(normalized_requests, totals, ["filter"], "left").select(
        "request_id",
        total.alias("total_matches"),
        page_count.alias("page_count"),
        when(page_no.between(1, page_count), shown_count)
        .otherwise(0)
        .cast("int")
        .alias("shown"),
    )


def with_user_stars(df: DataFrame, live_ratings: DataFrame) -> DataFrame:
    """Add a ``stars`` column with the user's current rating of the movie, or null if unrated."""
    return skew_join(
        df,
        live_ratings.select(*RATING_KEY_COLUMNS, col("rating").alias("stars")),
        RATING_KEY_COLUMNS,
        "left",
    )
