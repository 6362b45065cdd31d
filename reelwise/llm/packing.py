"""Pack tokenized documents into training sequences with little padding.

``tokenize_and_split`` splits documents into pieces that fit the context window, ``pack_pieces``
assigns each piece a sequence and offset, and ``assemble_sequences`` concatenates their token IDs.
The planner sees only the length histogram.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from reelwise.llm.arrays import concat_ranges
from reelwise.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    map_batches,
    slice_batches,
)
from reelwise.llm.packing_plan import PackingPattern, plan_sequences
from reelwise.llm.tables import isolate_unused_columns, materialize
from reelwise.llm.tokens import END_ID, ID_TYPE, Encoder, broadcast_tokenizer
from reelwise.operators.ordering import number_rows_per_group
from reelwise.sources.inputs import from_records

CONTEXT_LENGTH = 2048

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
    }
)
_SLOT_SCHEMA = (
    "length bigint, first_piece bigint, pieces bigint, copies bigint, first_sequence bigint, "
    "first_offset bigint"
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = CONTEXT_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into full windows plus a remainder.

    Returns ``doc_id``, the piece's ``start`` in the document, its ``length`` and ``ids``, and
    ``doc_tokens``. A null or empty text yields one piece containing only ``end_id``. Rows with a
    null or duplicate ID are processed normally, and other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Batches) -> Iterator[Columns]:
        encoder = Encoder(tokenizer_broadcast.value, end_id)
        for batch in slice_batches(batches, "text"):
            token_ids, offsets = encoder.encode(batch["text"])
            doc_tokens = np.diff(offsets)
            piece_counts = -(-doc_tokens // window)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
            bounds = np.append(offsets[row_indices] + starts, len(token_ids))
            piece_token_ids = to_binary_array(token_ids, bounds * ID_TYPE.itemsize)
            yield batch["doc_id"].take(row_indices), starts, np.diff(
                bounds
            ), piece_token_ids, doc_tokens[row_indices]

    return map_batches(docs.select("doc_id", "text"), tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, window: int = CONTEXT_LENGTH, depth: int = 3
) -> DataFrame:
    """Add each piece's zero-based ``sequence_id`` and its ``offset`` within that sequence.

    A sequence has no gaps and at most ``window`` tokens. Every row gets its own position, including
    duplicates; a ``length`` that is null or outside 1 to ``window`` raises ValueError. Pieces of
    equal length are assigned in an order that depends only on ``doc_id`` and ``start``.
    """
    narrow_df, restore_columns = isolate_unused_columns(
        pieces, "doc_id", "start", "length"
    )
    narrow_df = materialize(
        narrow_df.withColumn("piece", monotonically_increasing_id()), "pieces"
    )

    histogram = np.zeros(window + 1, np.int64)
    valid_length = when(col("length").between(1, window), col("length"))
    for length, count in narrow_df.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(
                f"{count} pieces do not have between 1 and {window} tokens."
            )
        histogram[length] = count
    slots = _build_slots(pieces.sparkSession, plan_sequences(histogram, depth))

    # Sort only IDs and lengths. The slot table is bounded by the window, regardless of corpus size.
    sort_keys = narrow_df.select(
        "piece", "length", xxhash64("doc_id", "start").alias("draw")
    )
    index_in_slot = col("position") - 1 - col("first_piece")
    assignments = (
        number_rows_per_group(sort_keys, ["length"], ["draw", "piece"])
        .join(broadcast(slots), "length")
        .filter((index_in_slot >= 0) & (index_in_slot < col("pieces")))
        .withColumn("place", index_in_slot)
        .selectExpr(
            "piece",
            "first_sequence + place DIV copies AS sequence_id",
            "first_offset + place % copies * length AS offset",
        )
    )
    return restore_columns(
        narrow_df.join(assignments, "piece"), "sequence_id", "offset"
    )


def assemble_sequences(
    packed_pieces: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, piece ``offsets`` and padded token ``ids``.

    A sequence is padded to ``window`` tokens unless its length is a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(window - col("n_tokens"))
    padding = lit(np.full(window, pad_id, ID_TYPE).tobytes())
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_ids = concat(
        token_ids, substring(padding, 1, (pad_length * ID_TYPE.itemsize).cast("int"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _build_slots(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Build a lookup table mapping each length's zero-based piece index ranges to sequences."""
    slots, assigned_counts, sequence_id = [], {}, 0
    for contents, repeats in patterns:
        offset = 0
        for length, copies in contents:
            first_piece = assigned_counts.get(length, 0)
            slots.append(
                (length, first_piece, repeats * copies, copies, sequence_id, offset)
            )
            assigned_counts[length] = first_piece + repeats * copies
            offset += length * copies
        sequence_id += repeats
    return from_records(spark, slots, _SLOT_SCHEMA)
