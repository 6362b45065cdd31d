"""A latent factor model that predicts a rating as the dot product of user and movie vectors."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, struct

from reelwise import schemas
from reelwise.functions.vectors import dot, is_valid_vector
from reelwise.operators.joins import skew_join
from reelwise.sources.tables import StoredTable
from reelwise.workspace import checkpointed

DEFAULT_RANK = 20
_BROADCAST_VALUES = 4_000_000


@dataclass(frozen=True)
class FactorModel:
    """Latent factors held in ``(user_id, features)`` and ``(movie_id, features)`` DataFrames.

    Unlike MLlib's model, it supports 64-bit ids, can be built from any two factor tables and
    predicts in double precision.
    """

    users: DataFrame
    movies: DataFrame
    rank: int

    @classmethod
    def from_tables(
        cls, users: DataFrame, movies: DataFrame, rank: int = DEFAULT_RANK
    ) -> Self:
        """Build a model from factor tables, keeping only vectors of ``rank`` finite values."""
        is_valid = is_valid_vector("features", rank)
        return cls(users.filter(is_valid), movies.filter(is_valid), rank)

    @classmethod
    def from_vectors(cls, vectors: DataFrame, rank: int) -> Self:
        """Build a model from the combined table that ``vectors()`` returns."""
        users, movies = (
            vectors.filter(col("side") == side).selectExpr(
                f"entity_id AS {side}_id", "features"
            )
            for side in ("user", "movie")
        )
        return cls(users, movies, rank)

    @classmethod
    def from_mllib(cls, als_model: ALSModel) -> Self:
        """Build a model from the factors of a fitted or loaded MLlib ``ALSModel``."""
        users = als_model.userFactors.selectExpr("bigint(id) AS user_id", "features")
        movies = als_model.itemFactors.selectExpr("bigint(id) AS movie_id", "features")
        return cls(users, movies, als_model.rank)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        """Load the latest model saved at ``location``."""
        store = model_store(spark, location)
        if not store.exists():
            raise FileNotFoundError(f"No model has been saved at {location}.")
        vectors = store.read()
        first_row = vectors.select("features").first()
        return cls.from_vectors(
            vectors, len(first_row[0]) if first_row else DEFAULT_RANK
        )

    def save(self, location: str) -> None:
        """Save user and movie factors in a single write, overwriting any existing model."""
        model_store(self.users.sparkSession, location).replace(self.vectors())

    def vectors(self) -> DataFrame:
        """Union both factor tables as ``side``, ``entity_id`` and single-precision ``features``."""
        features = col("features").cast("array<float>")
        users = self.users.select(lit("user"), "user_id", features)
        movies = self.movies.select(lit("movie"), "movie_id", features)
        return users.union(movies).toDF("side", "entity_id", "features")

    def for_users(self, users: DataFrame) -> Self:
        """Return the model restricted to ``users``, ignoring duplicate, null and unknown ids."""
        return replace(
            self, users=self.users.join(users.select("user_id").distinct(), "user_id")
        )

    def with_vectors(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``user_vector`` and ``movie_vector`` by joining on ``user_id`` and ``movie_id``."""
        return join_vectors(pairs, *self.sides("vector"), self.rank, how)

    def sides(self, name: str) -> tuple[DataFrame, DataFrame]:
        """Return both tables with ``features`` aliased to ``user_<name>`` and ``movie_<name>``."""
        users = self.users.select("user_id", col("features").alias(f"user_{name}"))
        movies = self.movies.select("movie_id", col("features").alias(f"movie_{name}"))
        return users, movies

    def predict(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add an unclipped ``prediction`` column.

        Rows missing a vector are dropped, or get a null prediction if ``keep_unknown`` is set.
        """
        joined_df = self.with_vectors(pairs, "left" if keep_unknown else "inner")
        prediction = dot("user_vector", "movie_vector", self.rank)
        return joined_df.select(*pairs.columns, prediction.alias("prediction"))


def join_vectors(
    pairs: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    values_per_movie: int,
    how: str,
) -> DataFrame:
    """Join user and movie vectors to ``pairs`` with an ``inner`` or ``left`` join.

    Two regular joins would shuffle a vector with every pair. Instead, the most frequent movies are
    broadcast and joined last, so only pairs with rarer movies carry a vector through the shuffle.
    """
    broadcast_limit = _BROADCAST_VALUES // values_per_movie
    if movies.count() <= broadcast_limit:
        return skew_join(pairs, users, ["user_id"], how).join(
            broadcast(movies), "movie_id", how
        )
    movie_counts = pairs.groupBy("movie_id").count().orderBy(desc("count"), "movie_id")
    hot_keys = broadcast(
        checkpointed(movie_counts.limit(broadcast_limit).select("movie_id"))
    )
    vector_cols = [name for name in movies.columns if name != "movie_id"]
    common_movies, rare_movies = (
        movies.join(hot_keys, "movie_id", join_type).select(
            "movie_id", struct(*vector_cols).alias(name)
        )
        for name, join_type in (("_common", "left_semi"), ("_rare", "left_anti"))
    )
    joined_df = (
        skew_join(
            skew_join(pairs, rare_movies, ["movie_id"], "left"), users, ["user_id"], how
        )
        .join(broadcast(checkpointed(common_movies)), "movie_id", "left")
        .withColumns(
            {name: coalesce(f"_common.{name}", f"_rare.{name}") for name in vector_cols}
        )
    )
    if how == "inner":
        joined_df = joined_df.filter(coalesce("_common", "_rare").isNotNull())
    return joined_df.drop("_common", "_rare")


def model_store(spark: SparkSession, location: str) -> StoredTable:
    """Return the table that stores the model at ``location``."""
    return StoredTable(spark, location, schemas.VECTORS)
