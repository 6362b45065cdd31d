"""Extracting movie records from stored pages into a JSON store, and compacting that store."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelwise import schemas
from reelwise.functions.urls import DEFAULT_SITE
from reelwise.operators import extraction
from reelwise.operators.catalog import deduplicate_records
from reelwise.operators.joins import broadcast_if_small
from reelwise.operators.selection import GENRE_QUOTA, select_external_ids
from reelwise.sources.formats import JSON_LINES
from reelwise.sources.tables import StoredTable
from reelwise.workspace import checkpointed

logger = logging.getLogger(__name__)


def record_store(spark: SparkSession, base_dir: str) -> StoredTable:
    """Return the record store. JSON Lines allows appends without rewriting existing data."""
    return StoredTable(spark, f"{base_dir}/records", schemas.RECORD, JSON_LINES)


def failure_log(spark: SparkSession, base_dir: str) -> StoredTable:
    """Return the failure log: one row per failed attempt, with the id and first missing item."""
    schema = "external_id string, missing string"
    return StoredTable(spark, f"{base_dir}/failures", schema, JSON_LINES)


def _extract_and_append_records(
    target_ids: DataFrame, pages: DataFrame, base_dir: str, site: str
) -> DataFrame:
    """Extract, append and return the records for ``target_ids``, logging the ids that fail."""
    attempts = checkpointed(
        extraction.extract_records_with_status(target_ids, pages, site)
    )
    records = extraction.filter_successful_extractions(attempts)
    failures = extraction.filter_failed_extractions(attempts)
    if failure_count := failures.count():
        log = failure_log(pages.sparkSession, base_dir)
        log.append(failures)
        logger.warning(
            "%d ids could not be extracted; see %s", failure_count, log.location
        )
    if not records.isEmpty():
        record_store(pages.sparkSession, base_dir).append(records)
    return records


def collect_metadata(
    movies: DataFrame,
    links: DataFrame,
    pages: DataFrame,
    base_dir: str,
    quota: int = GENRE_QUOTA,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Select movies per genre, append their records to the store and return all stored records."""
    _extract_and_append_records(
        select_external_ids(movies, links, quota), pages, base_dir, site
    )
    return record_store(pages.sparkSession, base_dir).read()


def resume_collection(
    movies: DataFrame,
    links: DataFrame,
    pages: DataFrame,
    base_dir: str,
    quota: int = GENRE_QUOTA,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Collect only the selected ids not yet stored. Return all records with an ``is_new`` flag."""
    store = record_store(pages.sparkSession, base_dir)
    stored_ids = store.read().select("external_id").distinct()
    missing_ids = select_external_ids(movies, links, quota).join(
        stored_ids, "external_id", "left_anti"
    )
    new_ids = _extract_and_append_records(
        missing_ids, pages, base_dir, site
    ).selectExpr("external_id", "true AS is_new")
    flagged = store.read().join(broadcast_if_small(new_ids), "external_id", "left")
    return flagged.fillna({"is_new": False})


def compact_store(records: DataFrame, location: str) -> DataFrame:
    """Deduplicate records by external id, overwrite ``location`` and return its contents."""
    schema = (
        f"{schemas.RECORD}, record_id bigint, is_complete boolean, record_count bigint"
    )
    compacted = StoredTable(records.sparkSession, location, schema)
    compacted.replace(deduplicate_records(records))
    return compacted.read()
