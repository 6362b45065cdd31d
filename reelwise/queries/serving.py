"""Queries that populate and read the app's serving stores."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.model.settings import SERVING_SETTINGS, AlsSettings
from reelwise.operators.joins import lookup
from reelwise.plans.catalog import replace_catalog
from reelwise.plans.feedback import record_feedback
from reelwise.plans.recommending import publish_lists, refresh_lists
from reelwise.plans.serving import Stores, export_collections, serve_pages
from reelwise.queries.loading import CATALOG_INPUTS, load_saved_model
from reelwise.sources.inputs import read_input, read_inputs
from reelwise.workspace import new_temp_path


def serve_stored_pages(
    spark: SparkSession, data_dir: str, settings: AlsSettings = SERVING_SETTINGS
) -> DataFrame:
    """Serve pages for registered users with browse requests.

    First writes the catalog, feedback and the retrained model's recommendations to the stores.
    """
    history, events, accounts, requests, movies = read_inputs(
        spark,
        data_dir,
        "ratings",
        "rating_events",
        "app_users",
        "browse_requests",
        "movies",
    )
    stores = Stores.under(new_temp_path(spark, "stores"))
    replace_catalog(*read_inputs(spark, data_dir, *CATALOG_INPUTS), stores.catalog)
    live_ratings = record_feedback(events, stores.feedback)
    refresh_lists(history, live_ratings, accounts, stores.lists, settings)
    return serve_pages(lookup(accounts, "user_id", requests), movies, stores)


def export_app_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog and the saved model's recommendations to JSON Lines and read them back."""
    model = load_saved_model(spark, data_dir)
    accounts = read_input(spark, data_dir, "app_users")
    stores = Stores.under(new_temp_path(spark, "stores"))
    replace_catalog(*read_inputs(spark, data_dir, *CATALOG_INPUTS), stores.catalog)
    publish_lists(model, accounts, stores.lists)
    return export_collections(spark, stores, new_temp_path(spark, "export"))
