"""Readers for the input tables."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise import schemas

# Reloads a table on each call. A DataFrame would keep the file listing from when it was created.
Reader = Callable[[], DataFrame]

_REPARTITION_FILE_THRESHOLD = 16


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(input_path(data_dir, name))


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables, in the order given."""
    return [read_input(spark, data_dir, name) for name in names]


def input_readers(spark: SparkSession, data_dir: str, *names: str) -> list[Reader]:
    """Return readers for input tables that may grow while a job runs."""
    return [partial(read_input, spark, data_dir, name) for name in names]


def read_validated_inputs(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Read input tables with their stored schemas, failing fast on a schema mismatch."""
    tables = {name: scan(spark, input_path(data_dir, name)) for name in names}
    schemas.validate_input_schemas(**tables)
    return list(tables.values())


def scan(
    spark: SparkSession,
    path: str | None = None,
    source: str = "parquet",
    columns: Sequence[str] = ("*",),
    **options: str,
) -> DataFrame:
    """Read ``columns`` (all by default) from any Spark data source, using the source's schema."""
    return spark.read.load(path, format=source, **options).select(*columns)


def from_records(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a typed DataFrame from a few driver-side records, such as user IDs or job metrics."""
    struct_type = StructType.fromDDL(schema)
    rows = [dict(zip(struct_type.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type))
    )


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Repartition across all cores if ``df`` has few input files, ahead of costly per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    has_few_files = (
        0 < len(df.inputFiles()) < min(parallelism, _REPARTITION_FILE_THRESHOLD)
    )
    return df.repartition(parallelism) if has_few_files else df
