"""Reader and writer for the scraper's format: one indented JSON array of records per file."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelwise import schemas


def read_json_arrays(
    spark: SparkSession, path: str, schema: str = schemas.RECORD
) -> DataFrame:
    """Read JSON array files in parallel, one row per object. A malformed file fails the read."""
    return spark.read.json(
        path, schema=schema, multiLine=True, mode="FAILFAST", encoding="UTF-8"
    )


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"text": [json.dumps(batch.to_pylist(), indent=2)]})


def write_json_arrays(records: DataFrame, output_dir: str) -> None:
    """Write records to a new directory, one Arrow batch per file so each fits in task memory."""
    json_arrays = records.mapInArrow(_serialize_batches, "text string")
    json_arrays.write.option("maxRecordsPerFile", 1).text(output_dir)
