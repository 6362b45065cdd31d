"""Serialization of records in the single-line JSON format the collector writes to its store."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    from_json,
    lit,
    lower,
    regexp_extract_all,
    replace,
    to_json,
    transform,
    when,
)

from reelwise import schemas
from reelwise.functions.once import bound

_ESCAPE_OR_PLAIN = r"\\u....|\\.|[^\\]++"


def _encode_string(value: Column) -> Column:
    """Encode a JSON string or null. Unlike Spark's writer, use lowercase hex and escape U+007F."""

    def lower_escape(token: Column) -> Column:
        return when(token.startswith(r"\u"), lower(token)).otherwise(token)

    def lower_escapes(text: Column) -> Column:
        lowered = transform(
            regexp_extract_all(text, lit(_ESCAPE_OR_PLAIN), 0), lower_escape
        )
        return when(text.contains(r"\u"), array_join(lowered, "")).otherwise(text)

    json_array = to_json(array(value), {"writeNonAsciiCharacterAsCodePoint": "true"})
    text = bound(btrim(json_array, lit("[]")), lower_escapes)
    return replace(text, lit("\x7f"), lit(r"\u007f"))


def encode_record(record: Column) -> Column:
    """Encode a record as ASCII JSON with explicit nulls and a space after each comma and colon."""
    genres = array_join(transform(record["genres"], _encode_string), ", ")
    values = {name: _encode_string(record[name]) for name in schemas.RECORD_FIELDS[:-1]}
    values["genres"] = coalesce(concat(lit("["), genres, lit("]")), lit("null"))
    members = [concat(lit(f'"{name}": '), value) for name, value in values.items()]
    return concat(lit("{"), concat_ws(", ", *members), lit("}"))


def decode_record(text: Column) -> Column:
    """Parse a JSON string into a record struct."""
    return from_json(text, schemas.RECORD)
