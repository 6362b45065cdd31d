"""Deterministic pseudorandom values derived by hashing a row's columns.

Unlike ``rand`` or ``randomSplit``, they do not depend on row order or partitioning, so results are
reproducible across task retries, reruns and physical table layouts.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def uniform_draw(salt: str, seed: int, columns: Sequence[Column | str]) -> Column:
    """Return a uniform value in [0, 1), independent across salts even with the same seed."""
    row_hash = xxhash64(lit(f"{salt}:{seed}"), *columns)
    return shiftrightunsigned(row_hash, 64 - _MANTISSA_BITS) / float(
        1 << _MANTISSA_BITS
    )


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash distinct values evenly into buckets numbered 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")
