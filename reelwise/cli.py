"""Run a job that reads input tables from one directory and writes its results to another."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reelwise.functions.urls import DEFAULT_SITE
from reelwise.model.factors import FactorModel
from reelwise.model.settings import (
    SEARCH_SETTINGS,
    SERVING_SETTINGS,
    AlsSettings,
    build_settings_grid,
)
from reelwise.model.tuning import tune
from reelwise.operators.feedback import get_live_ratings
from reelwise.operators.selection import GENRE_QUOTA
from reelwise.plans import (
    catalog,
    feedback,
    ingest,
    metadata,
    modelling,
    recommending,
    serving,
)
from reelwise.plans.offline_build import run_offline_build
from reelwise.plans.profiling import profile_history
from reelwise.queries import loading
from reelwise.queries.directory import all_queries
from reelwise.session import build_session
from reelwise.sources.csv_files import read_csv_lines
from reelwise.sources.formats import JSON_LINES, FileFormat
from reelwise.sources.inputs import input_path, input_readers, read_validated_inputs
from reelwise.streaming import deliveries, onboarding
from reelwise.streaming import feedback as feedback_streams
from reelwise.streaming.batches import catch_up, watch_folder

# Default job options. Queries define their own defaults and accept only the options they declare.
_DEFAULTS = {
    "master": None,
    "model": None,
    "quota": GENRE_QUOTA,
    "site": DEFAULT_SITE,
    "files_per_batch": None,
    "every": None,
    "stores": None,
    "users": None,
    "format": None,
    "option": (),
}
_ALS_OPTIONS = [field.name for field in fields(AlsSettings)]


def _build_als_settings(defaults: AlsSettings, cli_args: dict) -> AlsSettings:
    return replace(
        defaults, **{name: cli_args[name] for name in _ALS_OPTIONS if name in cli_args}
    )


class Jobs:
    """CLI jobs. Each public method is a command returning a DataFrame to show or a stream to run."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self._spark, self._options = spark, options
        self._data, self._out = options.data, options.out
        self._settings = _build_als_settings(SERVING_SETTINGS, vars(options))

    def _inputs(self, *names: str) -> list[DataFrame]:
        return read_validated_inputs(self._spark, self._data, *names)

    def _arriving(self, name: str) -> DataFrame:
        path = input_path(self._data, name)
        return watch_folder(self._spark, path, name, self._options.files_per_batch)

    def _growing(self, *names: str) -> list[Callable[[], DataFrame]]:
        self._inputs(*names)
        return input_readers(self._spark, self._data, *names)

    def _stores(self) -> serving.Stores:
        if not self._options.stores:
            raise SystemExit("This job needs --stores CATALOG FEEDBACK LISTS.")
        return serving.Stores(*self._options.stores)

    def _model(self) -> FactorModel:
        if self._options.model:
            return FactorModel.load(self._spark, self._options.model)
        return loading.load_saved_model(self._spark, self._data)

    def load_csv(self) -> DataFrame:
        """Load CSV files under the data directory into typed tables, quarantining invalid rows."""
        return ingest.load_csv_batches(
            read_csv_lines(self._spark, self._data), self._out
        )

    def collect(self) -> DataFrame:
        """Extract metadata records for selected movies that are not yet in the store."""
        inputs = self._inputs("movies", "movie_links", "movie_pages")
        quota = self._options.quota
        site = self._options.site
        return metadata.resume_collection(*inputs, self._out, quota, site)

    def build_catalog(self) -> DataFrame:
        """Rebuild and overwrite the stored catalog."""
        return catalog.replace_catalog(
            *self._inputs(*loading.CATALOG_INPUTS), self._out
        )

    def update_catalog(self) -> DataFrame:
        """Upsert the records from all fetched pages into the stored catalog."""
        inputs = self._inputs("movies", "movie_links", "movie_pages")
        return catalog.update_from_pages(*inputs, self._out, self._options.site)

    def record_feedback(self) -> DataFrame:
        """Merge the rating events into the stored live ratings."""
        return feedback.record_feedback(*self._inputs("rating_events"), self._out)

    def profile(self) -> DataFrame:
        """Report the rating history's size and sparsity, and save counts per user and movie."""
        return profile_history(*self._inputs("ratings"), self._out)

    def tune(self) -> DataFrame:
        """Run a cross-validated grid search and save the best model."""
        search_settings = _build_als_settings(SEARCH_SETTINGS, vars(self._options))
        grid = build_settings_grid(
            seed=search_settings.seed, blocks=search_settings.blocks
        )
        tuning = tune(loading.load_clean_ratings(self._spark, self._data), grid)
        tuning.model.save(self._out)
        return tuning.report().orderBy("cv_rmse")

    def train(self) -> DataFrame:
        """Fit on a training split, save the model and export its test predictions."""
        return modelling.train_final_model(
            *self._inputs("ratings"), self._out, self._settings
        )

    def warm_start(self) -> DataFrame:
        """Continue training a saved model and save the result."""
        [history] = self._inputs("ratings")
        return modelling.warm_start(self._model(), history, self._out, self._settings)

    def offline_build(self) -> DataFrame:
        """Build the catalog, model, predictions and recommendations, skipping completed stages."""
        inputs = self._inputs("ratings", *loading.CATALOG_INPUTS)
        return run_offline_build(*inputs, self._out, self._settings)

    def publish(self) -> DataFrame:
        """Overwrite registered users' recommendations using a saved model."""
        return recommending.publish_lists(
            self._model(), *self._inputs("app_users"), self._out
        )

    def refresh(self) -> DataFrame:
        """Retrain with app feedback and overwrite registered users' recommendations."""
        history, accounts, events = self._inputs(
            "ratings", "app_users", "rating_events"
        )
        live_ratings = get_live_ratings(events)
        return recommending.refresh_lists(
            history, live_ratings, accounts, self._out, self._settings
        )

    def refresh_stale(self) -> DataFrame:
        """Refresh only missing or stale recommendations using a saved model."""
        history, accounts, events = self._inputs(
            "ratings", "app_users", "rating_events"
        )
        stale_users = recommending.due_users(accounts, events, self._out)
        live_ratings = get_live_ratings(events)
        return recommending.refresh_users(
            self._model(), stale_users, history, live_ratings, self._out
        )

    def serve(self) -> DataFrame:
        """Build pages from the stores for the given users (default: all registered users)."""
        users = self._options.users or self._inputs("app_users")[0]
        serving.serve_pages(
            users, *self._inputs("movies"), self._stores()
        ).write.parquet(self._out)
        return self._spark.read.parquet(self._out).orderBy(
            "user_id", "section", "position"
        )

    def export(self) -> DataFrame:
        """Export the stored catalog and recommendations as plain datasets (default: JSON Lines)."""
        overrides = dict(option.split("=", 1) for option in self._options.option)
        base = FileFormat(self._options.format) if self._options.format else JSON_LINES
        file_format = FileFormat(
            base.source, base.read_options | overrides, base.write_options | overrides
        )
        return serving.export_collections(
            self._spark, self._stores(), self._out, file_format
        )

    def follow_ratings(self) -> DataStreamWriter:
        """Keep the live ratings up to date."""
        return feedback_streams.track_ratings(
            self._arriving("rating_events"), self._out
        )

    def follow_popularity(self) -> DataStreamWriter:
        """Maintain the count and mean of live ratings for each movie."""
        return feedback_streams.track_popularity(
            self._arriving("rating_events"), self._out
        )

    def follow_error(self) -> DataStreamWriter:
        """Track a saved model's daily prediction error on incoming feedback."""
        events = self._arriving("rating_events")
        return feedback_streams.track_error(events, self._model(), self._out)

    def follow_lists(self) -> DataStreamWriter:
        """Retrain and republish recommendations whenever feedback changes a rating."""
        inputs = [
            self._arriving("rating_events"),
            *self._growing("ratings", "app_users"),
        ]
        return feedback_streams.keep_lists_fresh(*inputs, self._out, self._settings)

    def follow_users(self) -> DataStreamWriter:
        """Refresh a user's recommendations using a saved model whenever their ratings change."""
        events = self._arriving("rating_events")
        inputs = self._growing("ratings", "app_users")
        return feedback_streams.keep_users_fresh(
            events, self._model(), *inputs, self._out
        )

    def follow_onboarding(self) -> DataStreamWriter:
        """Track each user's progress toward the five-rating onboarding threshold."""
        return onboarding.track_progress(self._arriving("rating_events"), self._out)

    def follow_quizzes(self) -> DataStreamWriter:
        """Keep each new user's accepted quiz answers up to date."""
        return onboarding.track_quizzes(self._arriving("quiz_answers"), self._out)

    def follow_imports(self) -> DataStreamWriter:
        """Append incoming ratings that are not already in the rating history."""
        lines = self._arriving("csv_lines")
        return deliveries.import_ratings(lines, *self._growing("ratings"), self._out)

    def follow_pages(self) -> DataStreamWriter:
        """Maintain one record per movie from incoming crawled pages."""
        pages = self._arriving("movie_pages")
        return deliveries.collect_records(pages, self._out, self._options.site)


def _format_help_section(title: str, functions: dict[str, Callable]) -> str:
    return "\n".join(
        [title, *(f"  {name:32}{f.__doc__}" for name, f in functions.items())]
    )


def _build_parser(
    jobs: dict[str, Callable], queries: dict[str, Callable]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelwise",
        description=__doc__,
        epilog=f"{_format_help_section('jobs:', jobs)}\n\n{_format_help_section('queries, saved as Parquet:', queries)}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        argument_default=argparse.SUPPRESS,
    )
    add = parser.add_argument
    add(
        "command", choices=[*jobs, *queries], metavar="command", help="a job or a query"
    )
    add("--data", required=True, help="folder of the input tables")
    add("--out", required=True, help="folder of the results")
    add("--master", help="Spark master, unless spark-submit sets it")
    add("--model", help="saved model to use in place of the factor tables")
    add("--rank", type=int, help="values per vector")
    add("--max-iter", type=int, help="iterations of a fit")
    add("--reg-param", type=float, help="regularization of a fit")
    add("--seed", type=int, help="seed of a fit")
    add("--blocks", type=int, help="tasks in each step of a fit")
    add("--quota", type=int, help="movies to collect per genre")
    add("--site", help="how the urls of title pages start")
    add("--files-per-batch", type=int, help="most input files in one batch of a stream")
    add("--every", help="keep a stream running at this interval, such as '5 minutes'")
    add(
        "--stores",
        nargs=3,
        metavar=("CATALOG", "FEEDBACK", "LISTS"),
        help="the app's stores",
    )
    add("--users", nargs="+", type=int, help="ids of the users to serve")
    add("--format", help="Spark data source of an export")
    add(
        "--option",
        action="append",
        metavar="NAME=VALUE",
        help="an option of that source",
    )
    add(
        "--genre", help="genre to browse; empty for any", type=lambda name: name or None
    )
    add("--search-text", help="what the browsed titles must contain")
    add("--page-no", type=int, help="page to browse")
    add("--first-year", type=int, help="earliest year of release")
    add("--last-year", type=int, help="latest year of release")
    return parser


def _resolve_query_arguments(
    query: Callable, cli_args: dict, parser: argparse.ArgumentParser
) -> dict:
    """Convert CLI options to a query's keyword arguments, rejecting any it does not support."""
    parameters = inspect.signature(query).parameters
    handled_options = ["command", "data", "out", "master"]
    if "settings" in parameters:
        cli_args = {
            **cli_args,
            "settings": _build_als_settings(parameters["settings"].default, cli_args),
        }
        handled_options += _ALS_OPTIONS
    query_kwargs = {
        name: value for name, value in cli_args.items() if name not in handled_options
    }
    for name in query_kwargs.keys() - parameters.keys():
        parser.error(f"{query.__name__} does not take --{name.replace('_', '-')}")
    return query_kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job or query."""
    jobs = {
        name.replace("_", "-"): job
        for name, job in vars(Jobs).items()
        if inspect.isfunction(job) and not name.startswith("_")
    }
    queries = all_queries()
    parser = _build_parser(jobs, queries)
    cli_args = vars(parser.parse_args(argv))
    options = argparse.Namespace(**_DEFAULTS | cli_args)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelwise").setLevel(logging.INFO)

    if options.command in queries:
        query = queries[options.command]
        query_kwargs = _resolve_query_arguments(query, cli_args, parser)
        query(
            build_session(options.master), options.data, **query_kwargs
        ).write.parquet(options.out)
        return
    result = jobs[options.command](Jobs(build_session(options.master), options))
    if isinstance(result, DataFrame):
        result.show()
    elif options.every:
        result.trigger(processingTime=options.every).start().awaitTermination()
    else:
        catch_up(result)
