"""Serving layer: building user pages and exporting collections from the stores for the app."""

import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from reelwise import schemas
from reelwise.operators import personal
from reelwise.operators.accounts import onboarding_status
from reelwise.operators.feedback import filter_live_states
from reelwise.operators.joins import lookup, filter_by_keys
from reelwise.plans.catalog import read_catalog
from reelwise.plans.feedback import pair_table
from reelwise.plans.recommending import stored_lists
from reelwise.sources.files import SharedPath
from reelwise.sources.formats import JSON_LINES, FileFormat
from reelwise.sources.inputs import from_records
from reelwise.workspace import checkpointed


class Stores(NamedTuple):
    """Output locations of ``replace_catalog``, ``record_feedback`` and ``publish_lists``."""

    catalog: str
    feedback: str
    lists: str

    @classmethod
    def under(cls, base_dir: str) -> "Stores":
        return cls(*(f"{base_dir}/{name}" for name in cls._fields))


def serve_pages(
    users: Collection[int] | DataFrame, movies: DataFrame, stores: Stores
) -> DataFrame:
    """Build the given users' home and personal pages from the current state of the stores.

    The sections are ``rated``, ``recommended`` and, for users who meet the five-rating onboarding
    threshold, ``shelf``. No training or scoring is performed. Ids passed as a collection are pushed
    down to the scans, whose files are sorted by user.
    """
    spark = movies.sparkSession
    tables = filter_live_states(
        pair_table(spark, stores.feedback).read()
    ), stored_lists(spark, stores.lists)
    if isinstance(users, DataFrame):
        users = checkpointed(users.select("user_id").dropna().distinct())
        live_ratings, recs = (
            filter_by_keys(table, users, ["user_id"]) for table in tables
        )
    else:
        live_ratings, recs = (lookup(table, "user_id", users) for table in tables)
        users = from_records(
            spark, [[user_id] for user_id in set(users)], "user_id bigint"
        )
    live_ratings = checkpointed(live_ratings)
    eligible_users = (
        onboarding_status(users, live_ratings).filter("is_eligible").select("user_id")
    )
    shelves = personal.build_shelves(
        eligible_users, live_ratings, read_catalog(spark, stores.catalog)
    )
    pages = shelves.union(
        personal.build_user_report(users, live_ratings, recs, movies).drop("genres")
    )
    is_predicted = col("section") == "recommended"
    value = col("value")
    stars = when(~is_predicted, value).cast("int")
    prediction = when(is_predicted, value)
    return pages.withColumns({"stars": stars, "prediction": prediction}).drop("value")


def export_collections(
    spark: SparkSession,
    stores: Stores,
    destination: str,
    file_format: FileFormat = JSON_LINES,
) -> DataFrame:
    """Export the current catalog and recommendation lists, and read back the exported documents.

    They are written to ``destination`` as the plain datasets ``movies`` and ``recommendations``.
    Each is fully staged before it replaces the previous export, which is archived in ``_replaced``.
    """
    collections = {
        "movies": (read_catalog(spark, stores.catalog), schemas.CATALOG, "movie_id"),
        "recommendations": (
            stored_lists(spark, stores.lists),
            schemas.LISTS,
            "user_id",
        ),
    }
    documents = []
    for name, (df, schema, key) in collections.items():
        location = f"{destination}/{name}"
        version = f"{name}-{uuid.uuid4().hex}"
        file_format.write(df, staging_path := f"{destination}/_staged/{version}")
        target_path = SharedPath(spark, location)
        if target_path.exists():
            target_path.move_to(SharedPath(spark, f"{destination}/_replaced/{version}"))
        SharedPath(spark, staging_path).move_to(target_path)
        exported = file_format.read(spark, [location], schema)
        id_cols = lit(name).alias("collection"), col(key).alias("doc_id")
        documents.append(exported.select(*id_cols, "*").drop(key))
    return DataFrame.unionByName(*documents, allowMissingColumns=True)
