"""Range checks for historical and in-app ratings."""

from pyspark.sql import Column

MAX_RATING = 5


def is_valid_rating(rating: Column) -> Column:
    """Check that a historical rating is in [0.5, 5]. NaN fails as it sorts above all numbers."""
    return rating.between(0.5, MAX_RATING)


def is_valid_star_rating(rating: Column) -> Column:
    """Check that an in-app rating is in [1, 5]."""
    return rating.between(1, MAX_RATING)
