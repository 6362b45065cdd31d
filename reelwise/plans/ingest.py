"""Ingesting raw CSV files into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reelwise import schemas
from reelwise.operators.joins import filter_by_keys
from reelwise.sources.csv_files import LAYOUTS, layout_schema, parse_all_kinds
from reelwise.sources.tables import StoredTable
from reelwise.workspace import new_temp_path

_LINEAGE_COLUMNS = ["line_id", "file_name", "line_no"]


def loaded_table(spark: SparkSession, base_dir: str, kind: str) -> StoredTable:
    """Return the typed table for one kind of file, including its lineage columns."""
    schema = f"{layout_schema(kind)}, line_id bigint, file_name string, line_no int"
    return StoredTable(spark, f"{base_dir}/{kind}", schema)


def quarantine_table(spark: SparkSession, base_dir: str) -> StoredTable:
    """Return the table of rejected raw lines and their rejection reasons."""
    schema = f"{schemas.INPUTS['csv_lines']}, reason string"
    return StoredTable(spark, f"{base_dir}/quarantine", schema)


def _append_new_lines(table: StoredTable, batch: DataFrame) -> None:
    if table.exists():
        file_names = batch.select("file_name").distinct()
        existing = filter_by_keys(table.read(), file_names, ["file_name"])
        batch = batch.join(existing, _LINEAGE_COLUMNS, "left_anti")
    table.append(batch)


def load_csv_batches(lines: DataFrame, base_dir: str) -> DataFrame:
    """Load each line into its typed table or the quarantine, and return the quarantined rows.

    The load is idempotent: each table skips lines it already contains, so rerunning is safe even
    after a partial failure. To load a directory of files, get ``lines`` from ``read_csv_lines``.
    """
    spark = lines.sparkSession
    quarantine = quarantine_table(lines.sparkSession, base_dir)
    # Partition by target table in a single pass, so each table reads only its own partition.
    target = when(col("reason").isNull(), col("kind")).otherwise("quarantine")
    parsed = parse_all_kinds(lines).withColumn("target", target)
    staging_path = new_temp_path(spark, "lines")
    parsed.write.partitionBy("target").parquet(staging_path)
    staged = spark.read.schema(parsed.schema).parquet(staging_path)
    for kind in LAYOUTS:
        batch = staged.filter(col("target") == kind).select(
            f"{kind}.*", *_LINEAGE_COLUMNS
        )
        _append_new_lines(loaded_table(spark, base_dir, kind), batch)
    _append_new_lines(quarantine, staged.filter(col("target") == "quarantine"))
    return quarantine.read()
