"""Profiling the rating history before modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from reelwise.operators.profiles import build_cleaning_report, count_ratings_per_entity
from reelwise.operators.ratings import clean_ratings
from reelwise.sources.tables import StoredTable
from reelwise.workspace import checkpointed


def count_table(spark: SparkSession, base_dir: str, side: str) -> StoredTable:
    """Return the ``user`` or ``movie`` rating count table, sorted descending across its files."""
    return StoredTable(
        spark, f"{base_dir}/{side}_counts", f"{side}_id bigint, rating_count bigint"
    )


def profile_history(history: DataFrame, base_dir: str) -> DataFrame:
    """Write the cleaned history's user and movie count tables and return its cleaning report."""
    counts = checkpointed(count_ratings_per_entity(clean_ratings(history)))
    for side in ("user", "movie"):
        sorted_counts = counts.filter(col("side") == side).orderBy(
            desc("rating_count"), "entity_id"
        )
        table = count_table(history.sparkSession, base_dir, side)
        table.replace(sorted_counts.withColumnRenamed("entity_id", f"{side}_id"))
    return build_cleaning_report(history, counts)
