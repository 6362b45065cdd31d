"""Streaming ingestion of rating files and fetched pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reelwise import schemas
from reelwise.functions.urls import DEFAULT_SITE
from reelwise.operators.extraction import extract_latest_complete_records
from reelwise.operators.joins import filter_by_keys, skew_join
from reelwise.schemas import RATING_COLUMNS
from reelwise.sources.csv_files import import_lines
from reelwise.sources.inputs import Reader
from reelwise.sources.tables import KeyedTable
from reelwise.streaming.batches import first_sightings, for_each_batch
from reelwise.workspace import task_count


def imported_ratings(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the ratings table that ``import_ratings`` appends to."""
    return KeyedTable(spark, f"{output_dir}/ratings", schemas.RATING, RATING_COLUMNS)


def import_ratings(
    lines: DataFrame, read_history: Reader, output_dir: str
) -> DataStreamWriter:
    """Deduplicate and append incoming ratings, skipping any in the history at processing time."""
    table = imported_ratings(lines.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        existing = filter_by_keys(
            read_history().select(*RATING_COLUMNS), batch_df, RATING_COLUMNS
        ).distinct()
        first_sightings(
            skew_join(batch_df, existing, RATING_COLUMNS, "left_anti"), table, label
        )

    return for_each_batch(
        import_lines(lines, "ratings").select(*RATING_COLUMNS),
        output_dir,
        process_batch,
    )


def current_records(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the records table that ``collect_records`` maintains."""
    return KeyedTable(
        spark, f"{output_dir}/current_records", schemas.RECORD, ["external_id"]
    )


def collect_records(
    pages: DataFrame, output_dir: str, site: str = DEFAULT_SITE
) -> DataStreamWriter:
    """Upsert one record per ID from its latest pair of valid pages, however far apart they arrive.

    A micro-batch may be a single file. Parsing a page costs far more than shuffling it, so pages
    are first repartitioned across all cores.
    """
    spark = pages.sparkSession
    records = extract_latest_complete_records(
        pages.repartition(task_count(spark), "page_id"), site
    )
    return for_each_batch(
        records, output_dir, current_records(spark, output_dir).upsert
    )
