"""Text table schemas and shared helpers that let operators accept arbitrary input tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from reelwise.sources.inputs import input_path
from reelwise.workspace import new_temp_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "pages": "page_id bigint, url string, html string",
}

# Identifies a document even if its id is null or duplicated. Rows share a key only if id and text match.
ROW_KEY = ["_id", "_content"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the ``ROW_KEY`` columns, which are never null."""
    values = coalesce(col("doc_id").cast("bigint"), lit(-1)), xxhash64("doc_id", "text")
    return docs.withColumns(dict(zip(ROW_KEY, values, strict=True)))


def isolate_unused_columns(
    df: DataFrame, *used_cols: str
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Rename all columns except ``used_cols`` to avoid collisions with intermediate columns.

    Also returns ``restore_columns(result, *added_cols)``, which selects the remaining input columns
    under their original names, then the added ones. An added column replaces any of the same name.
    """
    names = df.columns
    aliases = [
        name if name in used_cols else f"_aside_{index}"
        for index, name in enumerate(names)
    ]

    def restore_columns(result: DataFrame, *added_cols: str) -> DataFrame:
        original_cols = [
            col(alias).alias(name)
            for alias, name in zip(aliases, names, strict=True)
            if alias in result.columns and name.lower() not in added_cols
        ]
        return result.select(*original_cols, *added_cols)

    return df.toDF(*aliases), restore_columns


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared temporary storage and read it back, truncating its lineage.

    Unlike a checkpoint, the Parquet files allow column pruning in downstream reads.
    """
    path = new_temp_path(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
