"""Join helpers for skewed keys and for inputs where one side is much smaller than the other."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from reelwise.functions.once import evaluate_once

BROADCAST_THRESHOLD_BYTES = 16 << 20
_BITMAP_WORDS = 1 << 19
_KEY_HASH = "_key_hash"
_WORD_BYTES, _WORDS_AROUND_A_ROW = 8, 3
_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key in ``left``.

    Spark splits a skewed partition only if both inputs were shuffled specifically for the join and
    no downstream operator relies on its partitioning. An aggregation on the same keys, before or
    after, silently disables this. Adding a hash of the keys as an extra join key forces dedicated
    shuffles without changing the result. A side that is small at runtime is still broadcast.
    """
    key_hash = F.hash(*keys)
    return (
        left.withColumn(_KEY_HASH, key_hash)
        .join(right.withColumn(_KEY_HASH, key_hash), [*keys, _KEY_HASH], how)
        .drop(_KEY_HASH)
    )


def is_small(df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES) -> bool:
    """Return whether the estimated size of ``df`` is at most ``max_bytes``.

    Variable-width columns are measured only if the estimate from the row count is within the limit.
    """
    size_bytes = df.count() * _WORD_BYTES * (len(df.columns) + _WORDS_AROUND_A_ROW)
    variable_width_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    if variable_width_cols and 0 < size_bytes <= max_bytes:
        size_bytes += df.agg(
            F.sum(octet_length(to_json(struct(*variable_width_cols))))
        ).first()[0]
    return size_bytes <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``df`` if its estimated size is at most ``max_bytes``.

    AQE makes the same decision only after shuffling the other side, so checking up front pays off
    when that side is large. ``df`` should be cheap to read twice.
    """
    return broadcast(df) if is_small(df, max_bytes) else df


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    max_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Semi-join a large DataFrame to ``keys_df``, which is read twice.

    If the keys are small enough to broadcast, ``df`` is filtered without a shuffle.
    """
    keys_df = keys_df.select(*keys)
    if is_small(keys_df, max_bytes):
        return df.join(broadcast(keys_df), list(keys), "left_semi")
    return skew_join(df, keys_df.distinct(), keys, "left_semi")


def filter_by_ids(
    df: DataFrame,
    ids_df: DataFrame,
    key: str,
    max_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Filter like ``filter_by_keys``, optimized for a large but selective set of integer ids.

    If the ids are too large to broadcast, a fixed-size bitmap of their hashes is broadcast instead.
    It acts as a Bloom filter, dropping most non-matching rows before the exact join's shuffle.
    """
    ids_df = ids_df.select(key)
    if is_small(ids_df, max_bytes):
        return df.join(broadcast(ids_df), key, "left_semi")
    key_hash = xxhash64(col(key).cast("bigint"))
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS)).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = ids_df.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    with_bits = df.select("*", word_index).join(broadcast(bitmap), "_word")
    candidates = with_bits.filter(col("_bits").bitwiseAND(bit_mask) != 0).select(
        *df.columns
    )
    # Prevent the optimizer from moving the exact join ahead of the bitmap filter.
    candidates = candidates.withColumn(key, evaluate_once(col(key)))
    return skew_join(candidates, ids_df.distinct(), [key], "left_semi")


def lookup(df: DataFrame, key: str, values: Collection | DataFrame) -> DataFrame:
    """Return rows whose ``key`` is in a Python collection or in that column of another DataFrame."""
    if isinstance(values, DataFrame):
        return skew_join(df, values.select(key).distinct(), [key], "left_semi")
    return df.filter(col(key).isin(list(values)))


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of single-row ``totals`` to every row using a scalar subquery, not a join."""
    with_struct = df.withColumn("_totals", totals.select(struct("*")).scalar())
    return with_struct.select(*df.columns, "_totals.*")
