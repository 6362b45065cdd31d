"""Double-precision arithmetic on feature vectors, referenced by column name.

Sums are unrolled term by term. Unlike higher-order array functions, this supports code generation.
It also fixes the order of addition, so equal vectors always produce identical results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, forall, size, sqrt


def dot(left_col: str, right_col: str, rank: int) -> Column:
    """Return the dot product of two ``rank``-dimensional vectors, or null if either is null."""
    terms = (f"double({left_col}[{i}]) * {right_col}[{i}]" for i in range(rank))
    return expr(" + ".join(terms))


def length(vector_col: str, rank: int) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return sqrt(dot(vector_col, vector_col, rank))


def is_valid_vector(vector_col: str, rank: int) -> Column:
    """Check that a vector contains exactly ``rank`` values, all finite."""
    return (size(vector_col) == rank) & forall(
        vector_col, lambda x: F.abs(x) < float("inf")
    )
