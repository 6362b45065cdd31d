"""Parsing and validation of incoming ratings, tags, movies and links CSV files.

Each line is validated independently as one RFC 4180 record, so an unclosed quote cannot corrupt
adjacent lines. Spark's CSV reader silently repairs malformed quoting and gives no rejection
reason, so lines are read as text and parsed with built-in string functions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    timestamp_seconds,
    transform,
    when,
    xxhash64,
)

from reelwise.functions.once import evaluate_once, expand_struct_once
from reelwise.functions.parsing import parse_decimal, parse_epoch_seconds, parse_id
from reelwise.functions.scales import is_valid_rating
from reelwise.operators.joins import broadcast_if_small
from reelwise.workspace import checkpointed

# Matches a quoted field (quotes escaped by doubling) or an unquoted one with no quotes or commas.
# Possessive quantifiers prevent backtracking and stack overflows on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


@dataclass(frozen=True)
class FieldType:
    """A field's SQL type, parser and, for required fields, rejection reason on parse failure."""

    sql_type: str
    parse: Callable[[Column], Column]
    rejection: str | None = None


def _parse_rating(text: Column) -> Column:
    rating = parse_decimal(text)
    return when(is_valid_rating(rating), rating)


ID = FieldType("bigint", parse_id, rejection="id")
RATING = FieldType("double", _parse_rating, rejection="rating")
TEXT = FieldType("string", lambda text: when(text != "", text))
SECONDS = FieldType("bigint", parse_epoch_seconds)
TIME = FieldType("timestamp", lambda text: timestamp_seconds(parse_epoch_seconds(text)))

# Ordered fields for each file kind. Files are named after their kind, e.g. ratings.csv.
LAYOUTS = {
    "ratings": {"user_id": ID, "movie_id": ID, "rating": RATING, "rated_at": SECONDS},
    "tags": {"user_id": ID, "movie_id": ID, "tag": TEXT, "tagged_at": TIME},
    "movies": {"movie_id": ID, "title": TEXT, "genres": TEXT},
    "links": {"movie_id": ID, "external_id": TEXT, "alt_id": TEXT},
}


def layout_schema(kind: str) -> str:
    """Return the DDL schema of the parsed rows for a file kind."""
    return ", ".join(
        f"{name} {field.sql_type}" for name, field in LAYOUTS[kind].items()
    )


def split_record(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        unescaped = replace(inner, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), transform(fields, unquote)
    )


def _with_raw_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_texts", evaluate_once(split_record(col("line_text"))))


def _parse_fields(kind: str) -> Column:
    fields = enumerate(LAYOUTS[kind].items())
    return struct(
        *[field.parse(get("_texts", i)).alias(name) for i, (name, field) in fields]
    )


def _rejection_reason(kind: str, parsed: Column) -> Column:
    layout = LAYOUTS[kind]
    raw_fields = col("_texts")
    reason = when(raw_fields.isNull(), "quoting").when(
        size(raw_fields) != len(layout), "field_count"
    )
    for name, field in layout.items():
        if field.rejection:
            reason = reason.when(parsed[name].isNull(), field.rejection)
    return reason


def parse_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Parse ``line_text`` into typed columns and add ``reason``, which is null for valid lines.

    Invalid lines get the first failed check: ``quoting``, ``field_count``, ``id`` or ``rating``.
    """
    return (
        _with_raw_fields(lines)
        .select("*", expand_struct_once(_parse_fields(kind)))
        .withColumn("reason", _rejection_reason(kind, struct(*LAYOUTS[kind])))
        .drop("_texts")
    )


def parse_all_kinds(lines: DataFrame) -> DataFrame:
    """Parse all data lines in one pass, adding ``kind``, ``reason`` and one struct per kind."""
    is_kind = {kind: _is_kind(kind) for kind in LAYOUTS}
    parsed = struct(
        *[when(is_kind[kind], _parse_fields(kind)).alias(kind) for kind in LAYOUTS]
    )
    reasons = [
        when(is_kind[kind], _rejection_reason(kind, col(kind))) for kind in LAYOUTS
    ]
    return (
        _with_raw_fields(filter_data_lines(lines, *LAYOUTS))
        .select("*", expand_struct_once(parsed))
        .withColumn("kind", coalesce(*[when(is_kind[kind], kind) for kind in LAYOUTS]))
        .withColumn("reason", coalesce(*reasons))
        .drop("_texts")
    )


def _is_kind(kind: str) -> Column:
    return col("file_name").endswith(f"/{kind}.csv")


def filter_data_lines(lines: DataFrame, *kinds: str) -> DataFrame:
    """Filter to lines from the given file kinds, excluding headers and empty lines."""
    is_data = (col("line_no") != 1) & (col("line_text") != "")
    return lines.filter(reduce(or_, map(_is_kind, kinds)) & is_data)


def _parse_valid_rows(lines: DataFrame, kind: str) -> DataFrame:
    return (
        parse_lines(lines, kind).filter(col("reason").isNull()).select(*LAYOUTS[kind])
    )


def import_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Return one typed row per valid line of ``kind`` in a batch or streaming DataFrame."""
    return _parse_valid_rows(filter_data_lines(lines, kind), kind)


def _read_text(spark: SparkSession, path: str, file_pattern: str) -> DataFrame:
    return spark.read.schema("line_text string").text(
        path, pathGlobFilter=file_pattern, recursiveFileLookup=True
    )


def read_csv(
    spark: SparkSession, path: str, kind: str, file_pattern: str | None = None
) -> DataFrame:
    """Recursively read UTF-8 ``<kind>.csv`` files from ``path``, one typed row per valid line.

    ``file_pattern`` overrides the file name glob. Headers are dropped as they fail ID validation.
    """
    return _parse_valid_rows(
        _read_text(spark, path, file_pattern or f"{kind}.csv"), kind
    )


def read_csv_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the CSV files under ``input_dir`` as numbered lines with the ``csv_lines`` schema.

    Large files are read in splits. Only per-split line counts are shuffled to number the lines.
    """
    split_keys = ["file_name", "_split"]
    lines = checkpointed(
        _read_text(spark, input_dir, "*.csv").select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("_split"),
            monotonically_increasing_id().alias("_row"),
            "line_text",
        )
    )
    running_count = F.sum("_size").over(
        Window.partitionBy("file_name").orderBy("_split")
    )
    offsets = checkpointed(
        lines.groupBy(*split_keys)
        .agg(count("*").alias("_size"), F.max("_row").alias("_last_row"))
        .select(*split_keys, (running_count - col("_last_row")).alias("_shift"))
    )
    line_no = (col("_row") + col("_shift")).cast("int")
    return lines.join(broadcast_if_small(offsets), split_keys).select(
        xxhash64("file_name", line_no).alias("line_id"),
        "file_name",
        line_no.alias("line_no"),
        "line_text",
    )
