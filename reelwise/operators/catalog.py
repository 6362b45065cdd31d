"""Build the catalog by joining movies to their scraped records, and run data quality checks."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    format_string,
    lit,
    max_by,
    raise_error,
    struct,
    when,
)

from reelwise.functions import text
from reelwise.functions.json_text import decode_record, encode_record
from reelwise.functions.once import evaluate_once
from reelwise.functions.parsing import parse_leading_year, parse_decimal
from reelwise.operators.joins import skew_join
from reelwise.operators.profiles import count_ratings
from reelwise.schemas import RECORD_FIELDS

_LISTING_FIELDS = ("title", "genres")


def is_complete(columns: Sequence[str] = RECORD_FIELDS) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def join_movies_and_links(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Full outer join movies and links, with flags showing which side contains each id."""
    joined = movies.withColumn("in_movies", lit(True)).join(
        links.withColumn("in_links", lit(True)), "movie_id", "full"
    )
    flags = ["in_movies", "in_links"]
    return joined.select(*movies.columns, "external_id", "alt_id", *flags).fillna(
        False, flags
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the latest complete record per external id, or the latest record if none is complete.

    Record ids are unique, so all fields come from the same record. Aggregating each field
    separately lets Spark prune unused columns, such as the long summaries, before the shuffle.
    """
    precedence = struct("is_complete", "record_id")
    columns = (*RECORD_FIELDS, "record_id", "is_complete")
    aggregates = [
        max_by(name, precedence).alias(name)
        for name in columns
        if name != "external_id"
    ]
    return (
        records.withColumn("is_complete", is_complete())
        .groupBy("external_id")
        .agg(*aggregates, count("*").alias("record_count"))
    )


def encode_records(records: DataFrame) -> DataFrame:
    """Serialize each record to ``json_text``. The query fails if a record does not round-trip."""
    record = struct(*RECORD_FIELDS)
    json_text = col("json_text")
    error = raise_error(
        format_string("Record %d does not survive encoding.", "record_id")
    )
    validated_json = when(decode_record(json_text) == record, json_text).otherwise(
        error
    )
    encoded = records.withColumn("json_text", evaluate_once(encode_record(record)))
    return encoded.select("record_id", validated_json.alias("json_text"))


def build_catalog_rows(
    movies: DataFrame, links: DataFrame, current_records: DataFrame
) -> DataFrame:
    """Join movies that have a title and genres to their records to produce catalog rows.

    ``current_records`` must hold one complete record per external id. External ids are matched as
    exact strings. Titles and genres come from the record, not from ``movies``.
    """
    valid_links = links.join(
        movies.filter(is_complete(_LISTING_FIELDS)), "movie_id", "left_semi"
    )
    return skew_join(valid_links, current_records, ["external_id"]).select(
        "external_id",
        "movie_id",
        "title",
        "release_year",
        "poster",
        parse_decimal(col("score")).alias("score"),
        "summary",
        "runtime",
        text.lower_genres(col("genres")).alias("genres"),
    )


def build_catalog(movies: DataFrame, links: DataFrame, records: DataFrame) -> DataFrame:
    """Build one catalog row per movie from its latest complete record, if it has one.

    Records are deduplicated before the join to avoid fan-out on heavily duplicated external ids.
    """
    return build_catalog_rows(
        movies, links, deduplicate_records(records.filter(is_complete()))
    )


def find_catalog_gaps(
    movies: DataFrame, links: DataFrame, records: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Find movies missing from the catalog, with the exclusion reason and their rating count."""
    record_status = records.groupBy("external_id").agg(
        bool_or(is_complete()).alias("has_complete")
    )
    listing_status = movies.select(
        "movie_id", is_complete(_LISTING_FIELDS).alias("is_listed_whole")
    )
    link_status = skew_join(
        links.dropna(subset="external_id"), record_status, ["external_id"], "left"
    )
    reason = (
        when(~col("is_listed_whole"), "incomplete_listing")
        .when(col("external_id").isNull(), "no_link")
        .when(col("has_complete").isNull(), "no_record")
        .when(~col("has_complete"), "incomplete_record")
    )
    return (
        listing_status.join(link_status, "movie_id", "left")
        .select("movie_id", reason.alias("reason"))
        .filter(col("reason").isNotNull())
        .join(count_ratings(ratings, "movie_id"), "movie_id", "left")
        .fillna({"rating_count": 0})
    )


def audit_movie_ids(
    movies: DataFrame, links: DataFrame, history: DataFrame, events: DataFrame
) -> DataFrame:
    """Report referenced ids that are missing from ``movies``, and movies with no link or rating.

    All four tables are unioned and counted per id in one aggregation, avoiding a join on ratings.
    """
    tables = {"listed": movies, "linked": links, "rated": history, "feedback": events}
    checks = [
        ("rated", "listed"),
        ("linked", "listed"),
        ("feedback", "listed"),
        ("listed", "linked"),
        ("listed", "rated"),
    ]
    references = reduce(
        DataFrame.union,
        (
            table.select("movie_id", lit(name).alias("source"))
            for name, table in tables.items()
        ),
    )
    violation_counts = [
        when(col(target) == 0, col(source)).alias(f"{source}_not_{target}")
        for source, target in checks
    ]
    return (
        references.filter(col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(*[count_if(col("source") == name).alias(name) for name in tables])
        .select("movie_id", *violation_counts)
        .unpivot("movie_id", None, "problem", "row_count")
        .filter(col("row_count") > 0)
        .select("problem", "movie_id", "row_count")
    )


def build_catalog_cards(catalog: DataFrame) -> DataFrame:
    """Format the display text for each movie's card."""
    return catalog.select(
        "movie_id",
        text.format_heading(col("title"), col("release_year")).alias("heading"),
        text.format_score(col("score")).alias("score_text"),
        text.format_teaser(col("summary")).alias("teaser"),
        text.format_genres(col("genres")).alias("genre_text"),
    )


def filter_by_release_year(
    catalog: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return movies released within the inclusive year range, adding a numeric ``year`` column."""
    with_year = catalog.withColumn("year", parse_leading_year(col("release_year")))
    return with_year.filter(col("year").between(first_year, last_year))
