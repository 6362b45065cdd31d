"""Deduplicate boilerplate lines, such as menus and legal notices, across documents.

Line text is never shuffled or joined. The distinct 128-bit hashes of the line keys are partitioned
into shards, where a minimal perfect hash indexes arrays of fingerprints and document counts, using
about six bytes per line. Each document's lines are then looked up in those arrays.
"""

from collections.abc import Iterator
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    pmod,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from reelwise.functions.draws import hash_bucket
from reelwise.llm.arrays import RankedBits, sizes_to_offsets, find_segment_indices
from reelwise.llm.batches import (
    Batches,
    Columns,
    add_columns,
    to_byte_strings,
    map_batches,
    slice_batches,
)
from reelwise.llm.perfect_hash import PerfectHash
from reelwise.llm.tables import (
    ROW_KEY,
    isolate_unused_columns,
    materialize,
    with_row_key,
)
from reelwise.operators.joins import broadcast_if_small, skew_join
from reelwise.workspace import checkpointed

# Counts are stored in one byte and saturate at this value.
MAX_COUNT = 255

_HASH_COLUMNS = ["high", "low"]
_OCCURRENCE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", *ROW_KEY, "line", *_HASH_COLUMNS], pa.int64())
)
_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "occurrences": pa.int64(),
        "n_bytes": pa.int64(),
        "level_sizes": pa.list_(pa.int64()),
        **dict.fromkeys(["marks", "fingerprints", "counts", "owners"], pa.binary()),
    }
)
_CLEANED_SCHEMA = pa.schema(
    {"n_lines": pa.int64(), "n_dropped": pa.int64(), "kept_text": pa.binary()}
)


class LineIndex(NamedTuple):
    """An index of line keys with at least ``min_chars`` code points, one row of arrays per shard."""

    shards: DataFrame
    shard_count: int
    min_chars: int


def index_lines(
    docs: DataFrame, min_chars: int = 20, shard_lines: int = 1 << 18
) -> LineIndex:
    """Index the document frequency of each line, in shards of about ``shard_lines`` lines.

    A line's key is the line with surrounding ASCII whitespace stripped and A-Z lowercased.
    Rows with the same ``doc_id`` count as one document, and rows with a null id are not counted.
    """
    line_counts = checkpointed(
        _extract_line_occurrences(docs, min_chars)
        .groupBy(*_HASH_COLUMNS)
        .agg(
            count_distinct("doc_id").alias("documents"),
            F.max("doc_id").alias("owner"),
            count("*").alias("occurrences"),
        )
    )
    shard_count = line_counts.count() // shard_lines + 1
    shards = (
        line_counts.withColumn("shard", pmod("high", lit(shard_count)))
        .groupBy("shard")
        .applyInArrow(_build_shard, from_arrow_schema(_SHARD_SCHEMA))
    )
    return LineIndex(materialize(shards, "line-index"), shard_count, min_chars)


def drop_common_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    min_documents: int = 3,
    broadcast_bytes: int = 64 << 20,
    task_probes: int = 1 << 20,
) -> DataFrame:
    """Drop common lines, adding ``kept_text``, ``n_lines`` (before dropping) and ``n_dropped``.

    A line whose key occurs in at least ``min_documents`` documents is kept only in the one with the
    largest ``doc_id``. Counts come from ``index``, which is built from ``docs`` by default.
    An index of up to ``broadcast_bytes`` is broadcast. For a larger one, the line hashes are
    shuffled to its shards, about ``task_probes`` per task. Both strategies give the same result.

    A null or empty text counts as one empty line. Every row is returned: duplicate rows get
    identical results, and a row with a null id has all common lines dropped.
    """
    if not 2 <= min_documents <= MAX_COUNT:
        raise ValueError(f"min_documents must be between 2 and {MAX_COUNT}.")
    df, restore = isolate_unused_columns(docs, "doc_id", "text")
    index = index or index_lines(df)
    if (index.shards.agg(F.sum("n_bytes")).first()[0] or 0) <= broadcast_bytes:
        cleaned = _probe_by_broadcast(df, index, min_documents)
    else:
        cleaned = _probe_by_shuffle(df, index, min_documents, task_probes)
    decoded = cleaned.withColumn("kept_text", col("kept_text").cast("string"))
    return restore(decoded, *_CLEANED_SCHEMA.names)


class _LineBatch:
    """The flattened lines of a batch of texts, with methods to hash and drop them."""

    def __init__(self, texts: pa.Array) -> None:
        lines_by_text = [text.split(b"\n") for text in to_byte_strings(texts)]
        self.offsets = sizes_to_offsets([len(lines) for lines in lines_by_text])
        self.lines = [line for lines in lines_by_text for line in lines]

    def hashed(self, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions, row indices and hashes of lines whose keys meet ``min_chars``."""
        keys = [line.strip().lower() for line in self.lines]
        is_long = [len(key.decode(errors="replace")) >= min_chars for key in keys]
        digests = b"".join(map(xxh3_128_digest, compress(keys, is_long)))
        positions = np.flatnonzero(is_long)
        hashes = np.frombuffer(digests, "<i8").reshape(-1, 2)
        return positions, find_segment_indices(self.offsets, positions), hashes

    def without(self, drop_indices: np.ndarray) -> Columns:
        keep_mask = np.ones(len(self.lines), bool)
        keep_mask[drop_indices] = False
        cleaned = [
            b"\n".join(compress(self.lines[start:end], keep_mask[start:end].tolist()))
            for start, end in pairwise(self.offsets.tolist())
        ]
        return (
            np.diff(self.offsets),
            np.diff(sizes_to_offsets(~keep_mask)[self.offsets]),
            cleaned,
        )


class _IndexShard:
    """A deserialized index shard. Only lines in multiple documents have an entry in ``owners``."""

    def __init__(self, row: dict) -> None:
        self.hash = PerfectHash(
            row["level_sizes"], RankedBits(np.frombuffer(row["marks"], "<u8"))
        )
        self.fingerprints = np.frombuffer(row["fingerprints"], "<u4")
        self.counts = np.frombuffer(row["counts"], np.uint8)
        self.has_owner = RankedBits.pack(self.counts > 1)
        self.owners = np.frombuffer(row["owners"], "<i8")

    def dropped(
        self, hashes: np.ndarray, doc_ids: pa.Array, min_documents: int
    ) -> np.ndarray:
        """Return the indices of the probes whose line is common and owned by another document."""
        slots = self.hash.slots(hashes.view(np.uint64))
        is_indexed = (slots >= 0) & (
            self.fingerprints[slots] == _get_fingerprints(hashes)
        )
        common_indices = np.flatnonzero(
            is_indexed & (self.counts[slots] >= min_documents)
        )
        owners = self.owners[self.has_owner.rank(slots[common_indices])]
        is_duplicate = pc.not_equal(doc_ids.take(common_indices), owners).fill_null(
            True
        )
        return common_indices[is_duplicate.to_numpy(zero_copy_only=False)]


def _get_fingerprints(hashes: np.ndarray) -> np.ndarray:
    return hashes[:, 1].astype("<u4")


def _get_hashes(table: pa.Table) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in _HASH_COLUMNS])


def _extract_line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_lines(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            lines = _LineBatch(batch["text"])
            positions, rows, hashes = lines.hashed(min_chars)
            id_columns = batch.select(["doc_id", *ROW_KEY]).take(rows).columns
            yield *id_columns, positions - lines.offsets[rows], *hashes.T

    return map_batches(
        with_row_key(docs.select("doc_id", "text")), hash_lines, _OCCURRENCE_SCHEMA
    )


def _build_shard(lines: pa.Table) -> pa.Table:
    hashes = _get_hashes(lines)
    perfect_hash = PerfectHash.build(hashes.view(np.uint64))
    slot_order = np.argsort(perfect_hash.slots(hashes.view(np.uint64)))
    counts = np.minimum(lines["documents"].to_numpy()[slot_order], MAX_COUNT).astype(
        np.uint8
    )
    arrays = {
        "marks": perfect_hash.marks.words,
        "fingerprints": _get_fingerprints(hashes[slot_order]),
        "counts": counts,
        "owners": lines["owner"].take(slot_order[counts > 1]).to_numpy().astype("<i8"),
    }
    row = {
        "shard": lines["shard"][0].as_py(),
        "occurrences": int(lines["occurrences"].to_numpy().sum()),
        "n_bytes": sum(array.nbytes for array in arrays.values()),
        "level_sizes": perfect_hash.level_sizes,
        **{name: array.tobytes() for name, array in arrays.items()},
    }
    return pa.Table.from_pylist([row], _SHARD_SCHEMA)


def _probe_by_broadcast(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(
        {row.shard: row.asDict() for row in index.shards.collect()}
    )
    shard_count = index.shard_count
    min_chars = index.min_chars
    shards = {}

    def clean_batch(batch: pa.RecordBatch) -> Columns:
        if not shards:
            shards.update(
                {
                    shard_id: _IndexShard(row)
                    for shard_id, row in broadcast_shards.value.items()
                }
            )
        lines = _LineBatch(batch["text"])
        positions, rows, hashes = lines.hashed(min_chars)
        shard_ids = hashes[:, 0] % shard_count
        drop_indices = [np.empty(0, int)]
        for shard_id, shard in shards.items():
            probes = np.flatnonzero(shard_ids == shard_id)
            doc_ids = batch["doc_id"].take(rows[probes])
            drop_indices.append(
                positions[probes[shard.dropped(hashes[probes], doc_ids, min_documents)]]
            )
        return lines.without(np.concatenate(drop_indices))

    return add_columns(docs, clean_batch, _CLEANED_SCHEMA)


def _probe_by_shuffle(
    docs: DataFrame, index: LineIndex, min_documents: int, task_probes: int
) -> DataFrame:
    # Very common lines cause skew, so replicate hot shards and salt their probes across replicas.
    shards = index.shards.withColumn("copies", ceil(col("occurrences") / task_probes))
    replicas = shards.withColumn("copy", explode(expr("sequence(0, int(copies) - 1)")))
    probes = (
        _extract_line_occurrences(docs, index.min_chars)
        .withColumn("shard", pmod("high", lit(index.shard_count)))
        .join(broadcast_if_small(shards.select("shard", "copies")), "shard")
        .withColumn("copy", hash_bucket(col("copies"), *ROW_KEY, "line"))
        .drop("copies")
    )

    def probe_shard(probe_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        shard = _IndexShard(shard_table.to_pylist()[0])
        drop_indices = shard.dropped(
            _get_hashes(probe_table), probe_table["doc_id"], min_documents
        )
        return probe_table.select([*ROW_KEY, "line"]).take(drop_indices)

    lines_to_drop = (
        probes.groupBy("shard", "copy")
        .cogroup(replicas.groupBy("shard", "copy"))
        .applyInArrow(probe_shard, probes.select(*ROW_KEY, "line").schema)
        .groupBy(*ROW_KEY)
        .agg(collect_set("line").alias("dropped"))
    )

    def clean_batch(batch: pa.RecordBatch) -> Columns:
        lines = _LineBatch(batch["text"])
        line_numbers = batch["dropped"]
        row_offsets = np.repeat(
            lines.offsets[:-1], line_numbers.value_lengths().fill_null(0)
        )
        return lines.without(row_offsets + line_numbers.flatten().to_numpy())

    return add_columns(
        skew_join(with_row_key(docs), lines_to_drop, ROW_KEY, "left"),
        clean_batch,
        _CLEANED_SCHEMA,
    )
