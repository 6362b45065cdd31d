"""Partition documents into size-bounded shards using extendible hashing.

A shard holds the rows whose key hash starts with a given prefix. All rows start in one bucket, and
a bucket splits on the next bit only if it exceeds the byte limit. As the corpus grows, only rows in
overflowing shards are reassigned. See Fagin et al., "Extendible hashing" (1979).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from reelwise.llm.tables import isolate_unused_columns
from reelwise.operators.joins import broadcast_if_small, filter_by_keys
from reelwise.operators.ordering import number_rows_per_group
from reelwise.workspace import checkpointed

SHARD_BYTES = 16 << 20

_BUCKET_TYPE = "struct<depth: int, _prefix: bigint, shard_bytes: bigint>"
_HASH_BITS = 60
# Each aggregation computes bucket sizes for this many successive splits.
_BITS_PER_PASS = 10


def assign_shards(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and text size (``n_bytes``), plus the shard's ``depth`` and size.

    In binary, a shard id is a 1 followed by its ``depth`` prefix bits, so shard ``s`` splits into
    ``2s`` and ``2s + 1``. ``shard_bytes`` is at most ``max_bytes``, except that a text over the
    limit gets its own shard. Null text counts as zero bytes.

    Rows with the same key, including null, are co-located as long as they fit in one shard.
    Otherwise the key is salted with the row number, which separates even duplicate rows.
    """
    df, restore_columns = isolate_unused_columns(docs, key, "text")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    df = df.withColumns({"_hash": _shard_hash(key), "n_bytes": n_bytes})
    sizes = _aggregate_sizes_by_hash(df)

    hot_keys = sizes.filter((col("n_bytes") > max_bytes) & (col("n_rows") > 1)).select(
        "_hash"
    )
    if not hot_keys.isEmpty():
        numbered = number_rows_per_group(
            filter_by_keys(df, hot_keys, ["_hash"]), ["_hash"], [F.hash("text")]
        )
        salted = numbered.withColumn("_hash", _shard_hash("_hash", "position")).select(
            *df.columns
        )
        df = df.join(broadcast_if_small(hot_keys), "_hash", "left_anti").unionByName(
            salted
        )
        sizes = _aggregate_sizes_by_hash(df)

    directory, slot_bits = _build_bucket_directory(_split_buckets(sizes, max_bytes))
    sharded = (
        df.withColumn("_slot", _bit_prefix(col("_hash"), slot_bits))
        .join(broadcast_if_small(directory), "_slot")
        .filter(_bit_prefix(col("_hash"), col("depth")) == col("_prefix"))
        .withColumn("shard", expr("shiftleft(1L, depth) + _prefix"))
    )
    return restore_columns(sharded, "shard", "n_bytes", "depth", "shard_bytes")


def write_shards(sharded: DataFrame, location: str) -> DataFrame:
    """Write one Parquet file per shard to a new directory and return a DataFrame over the files."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(location)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(location)


def _shard_hash(*columns: str) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 64 - _HASH_BITS)


def _bit_prefix(
    value: Column, prefix_bits: Column | int, total_bits: Column | int = _HASH_BITS
) -> Column:
    return call_function("shiftright", value, lit(total_bits - prefix_bits))


def _aggregate_sizes_by_hash(df: DataFrame) -> DataFrame:
    totals = F.sum("n_bytes").alias("n_bytes"), count("*").alias("n_rows")
    return checkpointed(df.groupBy("_hash").agg(*totals))


def _split_buckets(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Return the ``depth``, ``_prefix`` and ``shard_bytes`` of each non-empty leaf bucket."""
    leaf_buckets = []
    for min_depth in range(0, _HASH_BITS, _BITS_PER_PASS):
        max_depth = min_depth + _BITS_PER_PASS
        cell = col("cell")
        sizes = sizes.withColumn("cell", _bit_prefix(col("_hash"), max_depth))
        cells = (
            sizes.groupBy(cell)
            .agg(F.sum("n_bytes").alias("n_bytes"), count("*").alias("n_hashes"))
            .withColumn("origin", _bit_prefix(cell, min_depth, max_depth))
            .repartition("origin")
        )
        # Assign each cell to the shallowest bucket that is within the limit or cannot be split.
        candidates = []
        for depth in range(min_depth, max_depth + 1):
            prefix = _bit_prefix(cell, depth, max_depth)
            bucket_window = Window.partitionBy("origin", prefix)
            n_bytes = F.sum("n_bytes").over(bucket_window)
            n_hashes = F.sum("n_hashes").over(bucket_window)
            bucket_struct = struct(lit(depth), prefix, n_bytes).cast(_BUCKET_TYPE)
            candidates.append(
                when((n_bytes <= max_bytes) | (n_hashes == 1), bucket_struct)
            )
        cells = checkpointed(cells.select(cell, coalesce(*candidates).alias("bucket")))

        leaf_buckets.append(cells.dropna(subset="bucket").select("bucket.*"))
        oversized = cells.filter(isnull("bucket"))
        if oversized.isEmpty():
            break
        sizes = checkpointed(filter_by_keys(sizes, oversized, ["cell"]))
    return checkpointed(reduce(DataFrame.union, leaf_buckets).distinct())


def _build_bucket_directory(buckets: DataFrame) -> tuple[DataFrame, int]:
    """Return a lookup table from ``_slot`` (a hash prefix) to buckets, and the prefix bit length.

    The length is the maximum bucket depth, capped so that the directory is not far larger than the
    number of buckets. Buckets deeper than the cap share a slot.
    """
    n_buckets, max_depth = buckets.agg(count("*"), F.max("depth")).first()
    slot_bits = min(max_depth or 0, n_buckets.bit_length() + 1)
    extra_bits = lit(slot_bits) - col("depth")
    start_slot, end_slot = (
        call_function("shiftleft", col("_prefix") + n, extra_bits) for n in (0, 1)
    )
    slots = when(extra_bits >= 0, sequence(start_slot, end_slot - 1)).otherwise(
        array(_bit_prefix(col("_prefix"), slot_bits, col("depth")))
    )
    return buckets.withColumn("_slot", explode(slots)), slot_bits
