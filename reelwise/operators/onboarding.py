"""Onboarding quiz: select movies for new users to rate and parse their answers into ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trim, when

from reelwise.functions.draws import uniform_draw
from reelwise.functions.parsing import parse_decimal
from reelwise.functions.scales import is_valid_star_rating
from reelwise.operators.accounts import REQUIRED_RATINGS
from reelwise.operators.ordering import number_rows, top_per_group
from reelwise.operators.sampling import SAMPLE_FRACTION, SAMPLE_SEED, sample_ratings
from reelwise.schemas import RATING_COLUMNS


def sample_quiz_candidates(
    ratings: DataFrame,
    movies: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Select the ``movies`` that appear in a sample of ratings and number them in random order.

    Sampling ratings rather than movies makes popular titles more likely to appear, and earlier.
    """
    sampled = (
        sample_ratings(ratings, fraction, seed)
        .groupBy("movie_id")
        .agg(
            count("*").alias("times_drawn"),
            F.min(uniform_draw("asking", seed, RATING_COLUMNS)).alias("turn"),
        )
    )
    with_titles = sampled.join(movies.select("movie_id", "title"), "movie_id")
    numbered = number_rows(with_titles, ["turn", "movie_id"])
    return numbered.select("movie_id", "title", "times_drawn", "position")


def parse_answer_rating(answer: Column) -> Column:
    """Parse an answer as a decimal rating from 1 to 5, or null for "not seen" or invalid input."""
    value = parse_decimal(trim(answer))
    return when(is_valid_star_rating(value), value)


def filter_valid_answers(answers: DataFrame) -> DataFrame:
    """Return the answers that parse to a valid rating."""
    rating = parse_answer_rating(col("answer")).alias("rating")
    return answers.select("user_id", "answer_id", "movie_id", rating).dropna(
        subset="rating"
    )


def take_first_answers(
    valid_answers: DataFrame, limit: int = REQUIRED_RATINGS
) -> DataFrame:
    """Return each user's first ``limit`` valid answers in question order, with their ``position``."""
    first_answers = top_per_group(
        valid_answers, ["user_id"], ["answer_id"], limit, "position"
    )
    return first_answers.select(
        "user_id", "position", "answer_id", "movie_id", "rating"
    )


def accept_answers(answers: DataFrame, limit: int = REQUIRED_RATINGS) -> DataFrame:
    """Convert answers to ratings. Invalid answers are skipped and do not count toward ``limit``."""
    return take_first_answers(filter_valid_answers(answers), limit)
