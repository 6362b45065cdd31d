"""Queries that predict and rank with the saved model."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.model import ranking
from reelwise.model.shortlists import recommend_approximately
from reelwise.operators import lists
from reelwise.operators.feedback import filter_valid_events
from reelwise.operators.personal import get_top_rated
from reelwise.operators.ratings import append_ratings, filter_valid_ratings
from reelwise.plans.modelling import export_predictions, save_and_evaluate
from reelwise.plans.recommending import publish_lists
from reelwise.queries.loading import load_catalog, load_clean_ratings, load_saved_model
from reelwise.sources.inputs import read_input, read_inputs
from reelwise.workspace import new_temp_path


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every rating the model can score, export to CSV and read the result back."""
    predictions = load_saved_model(spark, data_dir).predict(
        load_clean_ratings(spark, data_dir)
    )
    return export_predictions(predictions, new_temp_path(spark, "predictions"))


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE before and after saving the model, and count unscored cold-start ratings."""
    model = load_saved_model(spark, data_dir)
    history = read_input(spark, data_dir, "ratings")
    return save_and_evaluate(model, history, new_temp_path(spark, "model"))


def top_movies_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top ten recommendations for each user."""
    return lists.flatten_lists(ranking.recommend(load_saved_model(spark, data_dir)))


def approx_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top ten recommendations by scoring only shortlisted candidates."""
    return lists.flatten_lists(
        recommend_approximately(load_saved_model(spark, data_dir))
    )


def top_unseen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten movies, excluding those they rated in the history or the app."""
    history, events = read_inputs(spark, data_dir, "ratings", "rating_events")
    seen = append_ratings(
        filter_valid_ratings(history), filter_valid_events(events, "add")
    )
    return lists.flatten_lists(
        ranking.recommend(load_saved_model(spark, data_dir), seen=seen)
    )


def publish_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an array of eight recommendations per registered user and return the stored table."""
    model = load_saved_model(spark, data_dir)
    accounts = read_input(spark, data_dir, "app_users")
    return publish_lists(model, accounts, new_temp_path(spark, "lists"))


def describe_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each user's top ten recommendations into ranked rows with titles and genres."""
    recommendations = ranking.recommend(load_saved_model(spark, data_dir))
    return lists.enrich_lists(recommendations, read_input(spark, data_dir, "movies"))


def recommend_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top eight catalog movies in every genre they have browsed."""
    model = load_saved_model(spark, data_dir)
    catalog = load_catalog(spark, data_dir)
    requests = read_input(spark, data_dir, "browse_requests")
    return ranking.recommend_by_genre(model, requests, catalog)


def compare_lists_with_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's top ten recommendations with their ten highest ratings."""
    model = load_saved_model(spark, data_dir)
    movies = read_input(spark, data_dir, "movies")
    ratings = load_clean_ratings(spark, data_dir)
    favourites = get_top_rated(ratings, movies).join(
        model.users, "user_id", "left_semi"
    )
    return lists.compare_with_favourites(
        ranking.recommend(model), favourites, ratings, movies
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendation count and rating count for each movie."""
    model = load_saved_model(spark, data_dir)
    ratings = load_clean_ratings(spark, data_dir)
    return lists.compute_exposure(ranking.recommend(model), model.movies, ratings)
