"""Exact deduplication of long substrings across a corpus, using suffix arrays.

A suffix array of the whole corpus does not fit on one machine, so suffixes are sharded by content.
Each suffix is partitioned by the anchor of its first window (see ``anchors``), so identical windows
end up adjacent in the suffix array of one shard. Three optimizations keep the shards small:

- A fragment whose anchor occurs only once cannot contain a duplicate window and is not fetched.
- Identical fragments (same anchor and 64-bit digest) are deduplicated with a count and sorted once.
- Fragments of a hot anchor that would overflow a shard are split again using a longer anchor.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    length,
    lit,
    pmod,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from reelwise.llm.anchors import split_into_fragments
from reelwise.llm.arrays import (
    merge_spans,
    concat_ranges,
    is_run_start,
    find_segment_indices,
)
from reelwise.llm.batches import (
    SPANS,
    Batches,
    Columns,
    add_columns,
    to_byte_strings,
    concat_bytes,
    map_batches,
    slice_batches,
)
from reelwise.llm.suffix_sorting import SuffixSorter
from reelwise.llm.tables import (
    ROW_KEY,
    isolate_unused_columns,
    materialize,
    with_row_key,
)
from reelwise.operators.joins import filter_by_keys, skew_join
from reelwise.workspace import task_count

_FRAGMENT_KEY = ["anchor", "digest"]
_LOCATION_SCHEMA = pa.schema(
    dict.fromkeys([*ROW_KEY, "copies", *_FRAGMENT_KEY], pa.int64())
    | {"at": pa.int32(), "size": pa.int32(), "recurs": pa.bool_()}
)
_FRAGMENT_TEXT_SCHEMA = pa.schema(
    dict.fromkeys([*ROW_KEY, "copies"], pa.int64())
    | {"crowded": pa.bool_(), "text": pa.binary()}
)
_REPEATED_SPAN_SCHEMA = pa.schema(dict.fromkeys([*ROW_KEY, "start", "end"], pa.int64()))
_REMOVAL_SCHEMA = pa.schema({"removed_spans": SPANS, "kept_bytes": pa.binary()})


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 400, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once.

    Adds ``removed_spans``, the maximal removed ranges as byte offsets, and ``kept_bytes``, which is
    binary because a span can split a character. All occurrences are removed, even if they overlap
    or are in the same text. Matches never cross documents and are found in the original input.

    Null text is treated as empty. Every row is a separate document regardless of ``doc_id``, so
    duplicate rows match each other. ``shard_bytes`` controls task memory, not the result.
    """
    df, restore_columns = isolate_unused_columns(docs, "doc_id", "text")
    df = with_row_key(df)
    texts = df.select(*ROW_KEY, lit(1).alias("copies"), "text")
    anchor_sizes = [max(1, window // 3), max(1, window * 3 // 4), window]
    spans = (
        _find_repeated_spans(texts, window, anchor_sizes, shard_bytes)
        .groupBy(*ROW_KEY)
        .agg(collect_set(array("start", "end")).alias("found"))
    )
    deduplicated = add_columns(
        skew_join(df, spans, ROW_KEY, "left"),
        _remove_batch_spans,
        _REMOVAL_SCHEMA,
        drop=["found"],
    )
    return restore_columns(deduplicated, *_REMOVAL_SCHEMA.names)


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_sizes: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return spans covering the repeated windows per row key; each text counts ``copies`` times."""
    anchor_size, *longer_sizes = anchor_sizes
    locations = materialize(
        map_batches(
            texts, partial(_locate_fragments, window, anchor_size), _LOCATION_SCHEMA
        ),
        "places",
    )
    n_occurrences = F.sum(col("copies") + col("recurs").cast("int")).alias("sightings")
    repeated_anchors = (
        locations.groupBy("anchor")
        .agg(n_occurrences)
        .where("sightings > 1")
        .select("anchor")
    )
    locations = materialize(
        filter_by_keys(locations, materialize(repeated_anchors, "anchors"), ["anchor"]),
        "places",
    )

    fragments = locations.groupBy(*_FRAGMENT_KEY, "size").agg(
        F.sum("copies").alias("copies"), F.min(struct(*ROW_KEY, "at")).alias("source")
    )
    needs_split = (F.sum("size") > shard_bytes) & lit(bool(longer_sizes))
    anchor_flags = fragments.groupBy("anchor").agg(needs_split.alias("crowded"))
    fragment_texts = _fetch_fragment_texts(
        texts, skew_join(fragments, anchor_flags, ["anchor"])
    )

    bytes_by_split_flag = dict(
        fragment_texts.groupBy("crowded").agg(F.sum(length("text"))).collect()
    )
    n_shards = bytes_by_split_flag.get(False, 0) // shard_bytes + 1
    spans = (
        fragment_texts.where("NOT crowded")
        .withColumn("shard", pmod(ROW_KEY[0], lit(n_shards)))
        .repartition(task_count(texts.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_shard(shard, window),
            from_arrow_schema(_REPEATED_SPAN_SCHEMA),
        )
    )
    if True in bytes_by_split_flag:
        hot_fragments = fragment_texts.where("crowded").drop("crowded")
        spans = spans.union(
            _find_repeated_spans(hot_fragments, window, longer_sizes, shard_bytes)
        )
    return skew_join(
        locations, spans.toDF(*_FRAGMENT_KEY, "start", "end"), _FRAGMENT_KEY
    ).selectExpr(*ROW_KEY, "at + start AS start", "at + `end` AS `end`")


def _locate_fragments(
    window: int, anchor_size: int, batches: Batches
) -> Iterator[Columns]:
    """Yield the location and key of each fragment, without its bytes."""
    for batch in slice_batches(batches, "text"):
        data, offsets = concat_bytes(batch["text"])
        starts, sizes, anchors, recurs = split_into_fragments(
            data, offsets, window, anchor_size
        )
        bounds = zip(starts.tolist(), (starts + sizes).tolist(), strict=True)
        digests = np.array(
            [xxh3_64_intdigest(data[start:end]) for start, end in bounds], np.uint64
        )
        row_indices = find_segment_indices(offsets, starts)
        metadata_cols = batch.select([*ROW_KEY, "copies"]).take(row_indices).columns
        yield *metadata_cols, anchors, digests.view(np.int64), starts - offsets[
            row_indices
        ], sizes, recurs


def _fetch_fragment_texts(texts: DataFrame, fragments: DataFrame) -> DataFrame:
    """Return the text of each distinct fragment, using its anchor and digest as the row key."""
    request = struct(*_FRAGMENT_KEY, "copies", "crowded", "source.at", "size")
    by_source = fragments.groupBy(
        *[col("source")[name].alias(name) for name in ROW_KEY]
    )
    requests = materialize(
        by_source.agg(collect_list(request).alias("wanted")), "requests"
    )

    def extract_fragments(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            data, offsets = concat_bytes(batch["text"])
            *metadata_cols, relative_starts, sizes = batch["wanted"].flatten().flatten()
            starts = (
                np.repeat(offsets[:-1], batch["wanted"].value_lengths())
                + relative_starts.to_numpy()
            )
            bounds = zip(
                starts.tolist(), (starts + sizes.to_numpy()).tolist(), strict=True
            )
            yield *metadata_cols, [data[start:end] for start, end in bounds]

    # Duplicate rows share a join key, so deduplicate them to extract each fragment only once.
    sources = filter_by_keys(texts, requests, ROW_KEY).dropDuplicates(ROW_KEY)
    return materialize(
        map_batches(
            sources.join(requests, ROW_KEY), extract_fragments, _FRAGMENT_TEXT_SCHEMA
        ),
        "fragments",
    )


def _search_shard(fragments: pa.Table, window: int) -> pa.Table:
    """Scan a shard's suffix array, bucket by bucket, for adjacent suffixes with equal first windows."""
    data, offsets = concat_bytes(fragments["text"])
    window_counts = np.diff(offsets) - window + 1
    starts = concat_ranges(offsets[:-1], window_counts)
    windows = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=(1,))

    is_repeated = np.zeros(len(data), bool)
    is_repeated[starts] = np.repeat(fragments["copies"].to_numpy() > 1, window_counts)
    suffixes = np.empty(0, np.int64)
    for bucket in SuffixSorter(data).buckets(starts):
        suffixes = np.concatenate([suffixes[-1:], bucket])
        prefixes = windows[suffixes]
        matches = np.flatnonzero(prefixes[:-1] == prefixes[1:])
        is_repeated[suffixes[matches]] = is_repeated[suffixes[matches + 1]] = True

    repeated_starts = np.flatnonzero(is_repeated)
    row_indices = find_segment_indices(offsets, repeated_starts)
    is_first = is_run_start(
        repeated_starts - np.arange(len(repeated_starts)) + row_indices
    )
    first_starts = repeated_starts[is_first]
    last_starts = repeated_starts[np.roll(is_first, -1)]
    row_indices = row_indices[is_first]
    keys = fragments.select(ROW_KEY).take(row_indices).columns
    return pa.table(
        [
            *keys,
            first_starts - offsets[row_indices],
            last_starts + window - offsets[row_indices],
        ],
        schema=_REPEATED_SPAN_SCHEMA,
    )


def _remove_batch_spans(batch: pa.RecordBatch) -> Columns:
    spans = [merge_spans(row_spans or ()) for row_spans in batch["found"].to_pylist()]
    cleaned_texts = []
    for text, removed_spans in zip(to_byte_strings(batch["text"]), spans, strict=True):
        bounds = [0, *(offset for span in removed_spans for offset in span), len(text)]
        cleaned_texts.append(
            b"".join(
                text[start:end]
                for start, end in zip(bounds[::2], bounds[1::2], strict=True)
            )
        )
    return spans, cleaned_texts
