"""Queries that select movies, parse their stored pages and maintain the metadata store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelwise.functions.markup import Rule, Selector
from reelwise.operators import catalog, extraction, selection
from reelwise.operators.selection import GENRE_QUOTA
from reelwise.plans import metadata
from reelwise.sources.inputs import read_input, read_inputs, repartition_if_few_files
from reelwise.workspace import new_temp_path

# Site-independent rules that extract a page outline and cover every rule type.
OUTLINE_RULES = (
    Rule("language", Selector("html"), attribute="lang"),
    Rule("page_title", Selector("title"), (Selector("head"),)),
    Rule("heading", Selector("h1"), (Selector("body"),), pick="last"),
    Rule("first_paragraph", Selector("p"), (Selector("body"),)),
    Rule("menu_labels", Selector("a"), (Selector("nav"),), pick="all"),
    Rule("menu_links", Selector("a"), (Selector("nav"),), pick="all", attribute="href"),
)


def select_genre_quota(
    spark: SparkSession, data_dir: str, quota: int = GENRE_QUOTA
) -> DataFrame:
    """Select the first ``quota`` movies per first-listed genre, with their external IDs."""
    return selection.group_ids_by_genre(
        *read_inputs(spark, data_dir, "movies", "movie_links"), quota
    )


def plan_page_fetches(
    spark: SparkSession, data_dir: str, quota: int = GENRE_QUOTA
) -> DataFrame:
    """List the URLs for the selected movies and flag those the crawler still needs to fetch."""
    movies, links, pages = read_inputs(
        spark, data_dir, "movies", "movie_links", "movie_pages"
    )
    return selection.plan_fetches(
        selection.select_external_ids(movies, links, quota), pages
    )


def extract_title_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, year, runtime, score, genres and poster from each stored title page."""
    return extraction.extract_title_pages(
        repartition_if_few_files(read_input(spark, data_dir, "movie_pages"))
    )


def extract_plot_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first summary from each stored plot page."""
    return extraction.extract_plot_pages(
        repartition_if_few_files(read_input(spark, data_dir, "movie_pages"))
    )


def extract_fields_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``OUTLINE_RULES`` to all stored pages, including non-movie pages."""
    movie_pages, other_pages = (
        read_input(spark, data_dir, table_name).select(
            lit(table_name).alias("source"), "page_id", "url", "html"
        )
        for table_name in ("movie_pages", "pages")
    )
    return extraction.extract_fields(
        repartition_if_few_files(movie_pages.union(other_pages)), OUTLINE_RULES
    )


def extraction_rejects(
    spark: SparkSession, data_dir: str, quota: int = GENRE_QUOTA
) -> DataFrame:
    """Return selected movies that lack a complete record, each with its first failure reason."""
    movies, links, pages = read_inputs(
        spark, data_dir, "movies", "movie_links", "movie_pages"
    )
    selected_ids = selection.select_external_ids(movies, links, quota)
    return extraction.filter_failed_extractions(
        extraction.extract_records_with_status(selected_ids, pages)
    )


def collect_metadata(
    spark: SparkSession, data_dir: str, quota: int = GENRE_QUOTA
) -> DataFrame:
    """Extract the selected movies' records into a JSON store and return its contents."""
    inputs = read_inputs(spark, data_dir, "movies", "movie_links", "movie_pages")
    return metadata.collect_metadata(*inputs, new_temp_path(spark, "collection"), quota)


def encode_metadata_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each scraped record as one line of ASCII JSON and verify the round trip."""
    return catalog.encode_records(read_input(spark, data_dir, "scraped_records"))


def compact_metadata_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the metadata store to one record per external ID, removing duplicates from reruns."""
    records = read_input(spark, data_dir, "scraped_records")
    return metadata.compact_store(records, new_temp_path(spark, "compacted"))
