"""Tests for serializing records to JSON strings and JSON array files."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.operators.catalog import encode_records
from reelwise.queries.metadata import encode_metadata_json
from reelwise.schemas import RECORD_FIELDS
from reelwise.sources.inputs import read_input
from reelwise.sources.json_files import read_json_arrays, write_json_arrays
from tests.building import make_scraped_record, read_input_rows, make_df
from tests.comparing import assert_rows_equal, get_physical_plan

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*'\\"/[]\x00\x1f\x7f\x80\b\f\u2028🎬', "u00E9", "null", ", "]
)
NULLABLE_STRINGS = st.none() | st.lists(
    EDGE_CASE_FRAGMENTS | st.text(max_size=3), max_size=6
).map("".join)


@settings(deadline=None, database=None, derandomize=True, max_examples=12)
@given(
    st.lists(
        st.tuples(
            *[NULLABLE_STRINGS] * 7, st.none() | st.lists(NULLABLE_STRINGS, max_size=3)
        ),
        min_size=8,
    )
)
def test_encoding_matches_json_dumps_without_python_udf(spark, records):
    encoded_df = encode_records(
        make_df(spark, "scraped_records", [(0, *values) for values in records])
    )
    assert_rows_equal(
        encoded_df,
        [(0, json.dumps(dict(zip(RECORD_FIELDS, values)))) for values in records],
    )
    assert "EvalPython" not in get_physical_plan(encoded_df)


def test_json_is_ascii_with_spaced_separators_and_explicit_nulls(spark):
    records = [
        make_scraped_record(1, "007", 'é/"\\\n\x7f🎬', poster=None, genres=["A", None])
    ]
    assert encode_records(
        make_df(spark, "scraped_records", records)
    ).first().json_text == (
        r'{"external_id": "007", "title": "\u00e9/\"\\\n\u007f\ud83c\udfac", '
        '"release_year": "1995", "poster": null, "score": "6.5", "summary": "A plot.", '
        '"runtime": "2h", "genres": ["A", null]}'
    )


def test_json_strings_decode_to_original_records(spark, any_dir):
    json_by_id = dict(encode_metadata_json(spark, any_dir).collect())
    decoded = [
        {"record_id": record_id, **json.loads(text)}
        for record_id, text in json_by_id.items()
    ]
    assert_rows_equal(decoded, read_input_rows(any_dir, "scraped_records"))


def test_array_files_are_valid_json_and_round_trip(spark, any_dir, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    records_df = read_input(spark, any_dir, "scraped_records").drop("record_id")
    write_json_arrays(records_df, str(tmp_path / "arrays"))
    file_contents = [path.read_text() for path in tmp_path.glob("arrays/part-*")]
    arrays = [json.loads(text) for text in file_contents if text]
    assert all(len(array) <= 10 for array in arrays)
    assert_rows_equal([item for array in arrays for item in array], records_df)
    assert_rows_equal(read_json_arrays(spark, str(tmp_path / "arrays")), records_df)
