"""Queries that build, validate, update and export the catalog."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import catalog
from reelwise.plans.catalog import export_csv, replace_catalog, update_from_pages
from reelwise.queries.loading import CATALOG_INPUTS, load_catalog, load_clean_ratings
from reelwise.sources.inputs import read_inputs
from reelwise.workspace import new_temp_path


def align_movies_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join movies and links on movie ID."""
    return catalog.join_movies_and_links(
        *read_inputs(spark, data_dir, "movies", "movie_links")
    )


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie ID mismatches across movies, links, ratings and rating events."""
    inputs = read_inputs(
        spark, data_dir, "movies", "movie_links", "ratings", "rating_events"
    )
    return catalog.audit_movie_ids(*inputs)


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the nine-column catalog, and return the stored table."""
    inputs = read_inputs(spark, data_dir, *CATALOG_INPUTS)
    return replace_catalog(*inputs, new_temp_path(spark, "catalog"))


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exclusion reason and rating count for each movie missing from the catalog."""
    inputs = read_inputs(spark, data_dir, *CATALOG_INPUTS)
    return catalog.find_catalog_gaps(*inputs, load_clean_ratings(spark, data_dir))


def update_catalog_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog, upsert records from all fetched pages and return the updated table."""
    movies, links, records, pages = read_inputs(
        spark, data_dir, *CATALOG_INPUTS, "movie_pages"
    )
    catalog_path = new_temp_path(spark, "catalog")
    replace_catalog(movies, links, records, catalog_path)
    return update_from_pages(movies, links, pages, catalog_path)


def export_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog to CSV and read it back. The round trip is lossless."""
    return export_csv(
        load_catalog(spark, data_dir), new_temp_path(spark, "catalog-csv")
    )


def catalog_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each catalog movie's heading, score, teaser and genres for display."""
    return catalog.build_catalog_cards(load_catalog(spark, data_dir))


def filter_catalog_by_year(
    spark: SparkSession, data_dir: str, first_year: int = 1990, last_year: int = 2009
) -> DataFrame:
    """Return catalog movies released from ``first_year`` to ``last_year``, inclusive."""
    filtered_catalog = catalog.filter_by_release_year(
        load_catalog(spark, data_dir), first_year, last_year
    )
    return filtered_catalog.select("movie_id", "title", "year", "genres")
