"""Schemas of the input tables and of the outputs shared across jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

RATING_KEY_COLUMNS = ("user_id", "movie_id")
RATING_COLUMNS = ("user_id", "movie_id", "rating")
RECORD_FIELDS = (
    "external_id",
    "title",
    "release_year",
    "poster",
    "score",
    "summary",
    "runtime",
    "genres",
)

RATING = "user_id bigint, movie_id bigint, rating double"
PREDICTION = f"{RATING}, prediction double"
RECORD = (
    "external_id string, title string, release_year string, poster string, score string, "
    "summary string, runtime string, genres array<string>"
)
CATALOG = (
    "external_id string, movie_id bigint, title string, release_year string, poster string, "
    "score double, summary string, runtime string, genres array<string>"
)
LISTS = "user_id bigint, recommendations array<struct<movie_id: bigint, prediction: double>>"
VECTORS = "side string, entity_id bigint, features array<float>"

INPUTS = {
    "ratings": f"{RATING}, rated_at bigint",
    "movies": "movie_id bigint, title string, genres string",
    "movie_links": "movie_id bigint, external_id string, alt_id string",
    "csv_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "movie_pages": "page_id bigint, url string, fetched_at timestamp, http_status int, html string",
    "pages": "page_id bigint, url string, html string",
    "scraped_records": f"record_id bigint, {RECORD}",
    "app_users": (
        "account_id bigint, user_id bigint, email string, joined_at timestamp, "
        "list_stored_at timestamp"
    ),
    "rating_events": (
        "event_id bigint, event_time timestamp, user_id bigint, movie_id bigint, rating int, "
        "op string"
    ),
    "quiz_answers": (
        "answer_id bigint, user_id bigint, movie_id bigint, answer string, answered_at timestamp"
    ),
    "browse_requests": (
        "request_id bigint, requested_at timestamp, user_id bigint, route string, genre string, "
        "search_text string, page_no int"
    ),
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "movie_id bigint, features array<float>",
}


def validate_input_schemas(**tables: DataFrame) -> None:
    """Raise a ValueError listing every expected column that is missing or has the wrong type."""
    errors = []
    for name, df in tables.items():
        actual_types = dict(df.dtypes)
        for field in StructType.fromDDL(INPUTS[name]):
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name, "missing")
            if actual != expected:
                errors.append(
                    f"{name}.{field.name} should be {expected} but is {actual}"
                )
    if errors:
        raise ValueError("; ".join(errors))
