"""Detect benchmark contamination in training documents.

Each task builds an FM-index over one shard of its documents at a time and searches it for every
benchmark n-gram. The documents are not shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    concat_ws,
    octet_length,
    when,
    zip_with,
)

from reelwise.functions.draws import hash_bucket
from reelwise.functions.once import bound
from reelwise.llm.arrays import (
    merge_spans,
    sizes_to_offsets,
    concat_ranges,
    find_segment_indices,
)
from reelwise.llm.batches import (
    SLICE_BYTES,
    SPANS,
    Columns,
    Words,
    add_columns,
    split_words,
)
from reelwise.llm.fm_index import FmIndex
from reelwise.llm.tables import isolate_unused_columns
from reelwise.workspace import checkpointed

# All non-alphanumeric ASCII characters.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_DOCUMENT_END, _FIRST_WORD = 1, 2
_CONTAMINATION_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "items": pa.list_(pa.string()),
        "hit_words": SPANS,
        "removal_spans": SPANS,
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_percent: int = 5,
    shard_bytes: int = SLICE_BYTES,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Search each document's ``text`` for n-grams of the benchmark items (``item_id``, ``text``).

    Words are split on ASCII punctuation, whitespace and control characters, with A-Z lowercased.
    An n-gram is ``ngram_size`` consecutive words of an item, or the whole item if shorter. Adds:

    - ``n_words`` and ``n_hit``: the total word count and the count inside any matched n-gram;
    - ``items``: the distinct ids of the matched items, as sorted strings;
    - ``removal_spans``: the byte offsets of each maximal run of matched words;
    - ``contaminated``: whether ``n_hit`` is nonzero and at least ``min_percent`` of ``n_words``.

    A null text has no words. Rows are evaluated independently, so ids may be null or duplicated.
    An item with a null id still matches but is not listed in ``items``. The benchmark is broadcast
    in blocks of about ``block_bytes``, each of which requires one pass over the documents.
    """
    df, restore = isolate_unused_columns(docs, "text")
    df = df.selectExpr(
        "*",
        "CAST(array() AS array<string>) AS items",
        "CAST(array() AS array<struct<start: bigint, end: bigint>>) AS hit_words",
    )
    for i, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        df = _match_benchmark_block(
            checkpointed(df) if i else df, items, ngram_size, shard_bytes
        )
    n_hit = col("n_hit")
    contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
    output_columns = "n_words", "n_hit", "items", "removal_spans", "contaminated"
    return restore(df.withColumn("contaminated", contaminated), *output_columns)


def remove_spans(text: Column, spans: Column) -> Column:
    """Strip ``removal_spans`` from a text, to keep a document without its contaminated passages.

    Separators around each span are preserved, so adjacent words do not merge. Null stays null.
    """
    starts = array_prepend(spans.end.cast("array<int>"), 0)
    ends = array_append(spans.start.cast("array<int>"), octet_length(text))

    def extract_segments(data: Column) -> Column:
        return zip_with(
            starts, ends, lambda start, end: data.substr(start + 1, end - start)
        )

    segments = bound(text.cast("binary"), extract_segments).cast("array<string>")
    return when(text.isNotNull(), array_join(segments, ""))


class _Phrases(NamedTuple):
    """The n-grams of a block of benchmark items, stored as ranges over the items' words."""

    words: Words
    starts: np.ndarray
    lengths: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: pa.Table, ngram_size: int) -> "_Phrases":
        words = split_words(items["text"], _SEPARATORS)
        sizes = np.diff(words.offsets)
        counts = np.where(sizes > 0, np.maximum(sizes - ngram_size + 1, 1), 0)
        lengths = np.repeat(np.minimum(sizes, ngram_size), counts)
        return cls(
            words,
            concat_ranges(words.offsets[:-1], counts),
            lengths,
            items["item_id"].to_pylist(),
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    n_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")) + 8)
    ).first()[0]
    num_blocks = (n_bytes or 0) // block_bytes + 1
    for block_id in range(num_blocks):
        yield items.filter(
            hash_bucket(num_blocks, "item_id", "text") == block_id
        ).toArrow()


def _match_benchmark_block(
    df: DataFrame, items: pa.Table, ngram_size: int, shard_bytes: int
) -> DataFrame:
    """Merge one benchmark block's matches into the accumulated ``items`` and ``hit_words``."""
    broadcast_items, phrases = df.sparkSession.sparkContext.broadcast(items), None

    def search_shard(batch: pa.RecordBatch) -> Columns:
        nonlocal phrases
        phrases = phrases or _Phrases.of(broadcast_items.value, ngram_size)
        words = split_words(batch["text"], _SEPARATORS)
        item_ids = [set(ids) for ids in batch["items"].to_pylist()]
        hits = [
            [tuple(span.values()) for span in row]
            for row in batch["hit_words"].to_pylist()
        ]
        for positions, length, matched_ids in _find_phrase_occurrences(words, phrases):
            matched_rows = find_segment_indices(words.offsets, positions)
            starts = positions - words.offsets[matched_rows]
            for row, start in zip(matched_rows.tolist(), starts.tolist(), strict=True):
                hits[row].append((start, start + length))
            for row in set(matched_rows.tolist()):
                item_ids[row] |= matched_ids

        hits = [merge_spans(spans) for spans in hits]
        n_hit = [sum(end - start for start, end in spans) for spans in hits]
        byte_spans = [
            _to_byte_spans(words, row, spans) for row, spans in enumerate(hits)
        ]
        return (
            np.diff(words.offsets),
            n_hit,
            [sorted(ids) for ids in item_ids],
            hits,
            byte_spans,
        )

    return add_columns(df, search_shard, _CONTAMINATION_SCHEMA, size=shard_bytes)


def _find_phrase_occurrences(
    words: Words, phrases: _Phrases
) -> Iterator[tuple[np.ndarray, int, set[str]]]:
    """Yield (start positions, length, item ids) for each distinct phrase found in ``words``."""
    index = FmIndex(
        np.insert(words.ids + _FIRST_WORD, words.offsets[1:], _DOCUMENT_END)
    )
    vocab_map = (
        pc.index_in(phrases.words.vocabulary, words.vocabulary).fill_null(-1).to_numpy()
    )
    word_ids = vocab_map[phrases.words.ids]
    oov_cumsum = sizes_to_offsets(word_ids < 0)
    in_vocab = (
        oov_cumsum[phrases.starts] == oov_cumsum[phrases.starts + phrases.lengths]
    )
    starts = phrases.starts[in_vocab]
    lengths = phrases.lengths[in_vocab]
    first_rows, counts = index.search(word_ids + _FIRST_WORD, starts, lengths)

    # Duplicate phrases match the same index rows, so deduplicate to locate each only once.
    items_by_phrase: dict[tuple[int, ...], set] = {}
    item_indices = find_segment_indices(phrases.words.offsets, starts)
    results = np.column_stack([first_rows, counts, lengths, item_indices])
    for *phrase_key, item_index in results[counts > 0].tolist():
        items_by_phrase.setdefault(tuple(phrase_key), set()).add(
            phrases.item_ids[item_index]
        )
    first_rows, counts, lengths = (
        np.array(list(items_by_phrase), np.int64).reshape(-1, 3).T
    )
    positions = index.locate(concat_ranges(first_rows, counts))
    positions -= find_segment_indices(
        words.offsets + np.arange(len(words.offsets)), positions
    )
    starts_by_phrase = np.split(positions, np.cumsum(counts))
    for phrase_starts, length, item_ids in zip(
        starts_by_phrase, lengths, items_by_phrase.values()
    ):
        yield phrase_starts, int(length), item_ids - {None}


def _to_byte_spans(
    words: Words, row: int, spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    starts = words.starts[words.offsets[row] :]
    ends = words.ends[words.offsets[row] :]
    base = words.text_starts[row]
    return [
        (int(starts[start] - base), int(ends[end - 1] - base)) for start, end in spans
    ]
