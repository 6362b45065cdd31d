"""Genre parsing, search text normalization and display formatting for movie cards."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    format_string,
    lit,
    lower,
    regexp_replace,
    split,
    substring,
    substring_index,
    transform,
)

# Placeholder used in the movies table for a movie with no genres.
NO_GENRES = "(no genres listed)"
TEASER_LENGTH = 100


def first_genre(genres: Column) -> Column:
    """Return the first of a movie's pipe-separated genres."""
    return substring_index(genres, "|", 1)


def split_genres(genres: Column) -> Column:
    """Split pipe-separated genres into distinct non-empty values without normalizing them."""
    return array_remove(array_distinct(split(genres, r"\|")), "")


def lower_genres(genres: Column) -> Column:
    """Lowercase a genre array, preserving order, duplicates and nulls."""
    return transform(genres, lambda genre: lower(genre))


def normalize_search_text(text: Column) -> Column:
    """Keep only Unicode letters, digits and underscores, and lowercase the result."""
    return lower(regexp_replace(text, r"[^\p{L}\p{N}_]+", ""))


def format_heading(title: Column, release_year: Column) -> Column:
    """Format a heading as ``Title - (1999)``."""
    return concat(title, lit(" - ("), release_year, lit(")"))


def format_score(score: Column) -> Column:
    """Format a score to two decimal places, treating null as zero."""
    return format_string("%.2f", coalesce(score, lit(0.0)))


def format_teaser(summary: Column) -> Column:
    """Truncate a summary for a movie card, always appending an ellipsis."""
    return concat(substring(summary, 1, TEASER_LENGTH), lit("..."))


def format_genres(genres: Column) -> Column:
    """Format a genre array as ``comedy | drama``."""
    return array_join(genres, " | ")
