"""Writing the catalog, updating it from fetched pages and exporting it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    from_json,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
)

from reelwise import schemas
from reelwise.functions.urls import DEFAULT_SITE
from reelwise.operators.catalog import build_catalog, build_catalog_rows
from reelwise.operators.extraction import extract_records
from reelwise.sources.csv_files import read_csv
from reelwise.sources.formats import MULTILINE_CSV
from reelwise.sources.json_files import read_json_arrays
from reelwise.sources.tables import KeyedTable, StoredTable


def catalog_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the catalog table. ``from_page`` flags rows last written by ``update_from_pages``."""
    return KeyedTable(
        spark, location, f"{schemas.CATALOG}, from_page boolean", ["movie_id"]
    )


def read_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Read the stored catalog without the ``from_page`` flag."""
    return catalog_table(spark, location).read().drop("from_page")


def replace_catalog(
    movies: DataFrame, links: DataFrame, records: DataFrame, location: str
) -> DataFrame:
    """Build the catalog, overwrite the stored table and return its contents."""
    table = catalog_table(movies.sparkSession, location)
    table.replace(
        build_catalog(movies, links, records).withColumn("from_page", lit(False))
    )
    return read_catalog(movies.sparkSession, location)


def _deduplicate_by_movie(df: DataFrame) -> DataFrame:
    """Keep the maximum row per ``movie_id``, so populated fields take priority over empty ones."""
    return df.groupBy("movie_id").agg(F.max(struct("*")).alias("line")).select("line.*")


def replace_catalog_from_files(
    spark: SparkSession,
    movies_csv: str,
    links_csv: str,
    records_json: str,
    location: str,
) -> DataFrame:
    """Run ``replace_catalog`` on movie and link CSV files and JSON arrays of records.

    The append order of records is determined by file name, then by position within the file.
    """
    movies = _deduplicate_by_movie(read_csv(spark, movies_csv, "movies", "*.csv"))
    links = _deduplicate_by_movie(read_csv(spark, links_csv, "links", "*.csv"))
    append_order = struct("_metadata.file_path", monotonically_increasing_id())
    records = read_json_arrays(spark, records_json).withColumn(
        "record_id", append_order
    )
    return replace_catalog(movies, links, records, location)


def update_from_pages(
    movies: DataFrame,
    links: DataFrame,
    pages: DataFrame,
    location: str,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Upsert movies whose pages yield a complete record, and return the updated catalog.

    Other rows are left unchanged, and nothing is written unless a row differs.
    """
    table = catalog_table(movies.sparkSession, location)
    extracted = build_catalog_rows(movies, links, extract_records(pages, site))
    table.merge(extracted.withColumn("from_page", lit(True)))
    return table.read()


def export_csv(catalog: DataFrame, location: str) -> DataFrame:
    """Overwrite the CSV export, serializing genres as a JSON array, and read it back."""
    schema = schemas.CATALOG.replace("genres array<string>", "genres string")
    export = StoredTable(catalog.sparkSession, location, schema, MULTILINE_CSV)
    export.replace(catalog.withColumn("genres", to_json("genres")))
    return export.read().withColumn("genres", from_json("genres", "array<string>"))
