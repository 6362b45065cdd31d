"""Two byte-level variable-order Markov models, one for accepted strings and one for rejected.

Both use Witten-Bell smoothing with no n-gram pruning. N-grams of the most frequent contexts are
broadcast. The rest stay in a DataFrame and are looked up with a join, which gives the same scores.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    lit,
    log2,
    map_from_entries,
    map_keys,
    monotonically_increasing_id,
    shiftright,
    struct,
    try_element_at,
)

from reelwise.llm.batches import (
    Batches,
    Columns,
    add_columns,
    concat_bytes,
    map_batches,
    slice_batches,
)
from reelwise.operators.joins import skew_join
from reelwise.workspace import checkpointed

# An n-gram is bit-packed into one integer. Symbols are byte values plus 1, or a start/end marker.
MAX_ORDER = 6
_SYMBOL_BITS = 9
_BOUNDARY_SYMBOL = _SYMBOLS = 257

# Pseudocount given to the lower-order context for each distinct symbol seen after a context. With
# the standard value of 1, random IDs in rare contexts would dominate a URL's score.
_ESCAPE_WEIGHT = 8
_SLICE_BYTES = 1 << 19
_COUNT_SCHEMA = pa.schema(
    {"rejected": pa.bool_(), "gram": pa.int64(), "count": pa.int64()}
)
_LOOKUP_SCHEMA = pa.schema({"id": pa.int64(), "gram": pa.int64()})
_SCORE_SCHEMA = pa.schema({"score": pa.float64()})


class MarkovModel(NamedTuple):
    """Probability contributions per n-gram and escape (backoff) weights per context."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    def probabilities(
        self, ngrams_by_order: list[np.ndarray], rare_model: "MarkovModel | None" = None
    ) -> np.ndarray:
        """Return each symbol's probability from the n-grams ending at it, lowest order first.

        Missing entries fall back to ``rare_model``, which holds the same model's rare contexts.
        """
        probabilities = 1 / _SYMBOLS
        for ngrams in ngrams_by_order:
            shares, escapes = self._weights(
                ngrams, *(rare_model._weights(ngrams) if rare_model else ())
            )
            probabilities = shares + escapes * probabilities
        return probabilities

    def _weights(
        self,
        ngrams: np.ndarray,
        default_share: np.ndarray | float = 0.0,
        default_escape: np.ndarray | float = 1.0,
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            _look_up(self.grams, self.shares, ngrams, default_share),
            _look_up(
                self.contexts, self.escapes, ngrams >> _SYMBOL_BITS, default_escape
            ),
        )


class ModelPair(NamedTuple):
    """In-memory models of the most frequent contexts, plus a DataFrame of any ``rare`` contexts."""

    accepted: MarkovModel
    rejected: MarkovModel
    order: int
    rare: DataFrame | None = None


def fit_models(
    examples: DataFrame, order: int = 4, max_grams: int = 1_000_000
) -> ModelPair:
    """Fit both models to rows of (``text``, ``rejected``).

    At most ``max_grams`` n-grams are kept in memory. The limit affects scoring cost, not scores.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}.")

    def count_ngrams(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", size=_SLICE_BYTES):
            ngrams, offsets = _extract_ngrams(batch["text"], order)
            labels = np.repeat(batch["rejected"].to_numpy(False), np.diff(offsets))
            for label in (False, True):
                unique_ngrams, counts = np.unique(
                    np.array(ngrams)[:, labels == label], return_counts=True
                )
                yield np.full(len(unique_ngrams), label), unique_ngrams, counts

    # A context and all its n-grams are kept in memory for both models or for neither.
    context_frequency = F.sum("count").over(Window.partitionBy("context"))
    counts = map_from_entries(collect_list(struct("gram", "count")))
    contexts = checkpointed(
        map_batches(examples.select("text", "rejected"), count_ngrams, _COUNT_SCHEMA)
        .groupBy("rejected", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("context", shiftright("gram", _SYMBOL_BITS))
        .withColumn("magnitude", floor(4 * log2(context_frequency)))
        .groupBy("context", "rejected", "magnitude")
        .agg(
            counts.alias("counts"), F.sum(col("count") + _ESCAPE_WEIGHT).alias("total")
        )
    )
    # Keep whole frequency buckets in memory, most frequent first, while they fit in max_grams.
    bucket_sizes = contexts.groupBy("magnitude").agg(F.sum(F.size("counts"))).collect()
    in_memory_buckets, total = [], 0
    for magnitude, size in sorted(bucket_sizes, reverse=True):
        if (total := total + size) <= max_grams:
            in_memory_buckets.append(magnitude)
    is_in_memory = col("magnitude").isin(in_memory_buckets)
    frequent_df = contexts.filter(is_in_memory).withColumn(
        "gram", explode(map_keys("counts"))
    )
    rare_df = contexts.filter(~is_in_memory) if total > max_grams else None
    return ModelPair(
        *_build_models(frequent_df.select(*_entry_columns()).toArrow()), order, rare_df
    )


def with_scores(df: DataFrame, models: ModelPair) -> DataFrame:
    """Add ``score``, the per-symbol log-likelihood ratio of ``text`` (rejected over accepted).

    If the models have a DataFrame of rare contexts, ``df`` is read twice and joined to its scores.
    """
    broadcast_models = df.sparkSession.sparkContext.broadcast(
        [tuple(model) for model in models[:2]]
    )
    order = models.order
    has_rare = models.rare is not None

    def score_batch(batch: pa.RecordBatch) -> Columns:
        ngrams, offsets = _extract_ngrams(batch["text"], order)
        rare_models = [None, None]
        if has_rare:
            rare_models = _build_models(
                pa.Table.from_struct_array(batch["entries"].flatten())
            )
        accepted_probs, rejected_probs = (
            MarkovModel(*model).probabilities(ngrams, rare_model)
            for model, rare_model in zip(
                broadcast_models.value, rare_models, strict=True
            )
        )
        return [
            np.add.reduceat(np.log(rejected_probs / accepted_probs), offsets[:-1])
            / np.diff(offsets)
        ]

    if not has_rare:
        return add_columns(df, score_batch, _SCORE_SCHEMA, size=_SLICE_BYTES)
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    texts = df.select(text_bytes.alias("text")).distinct()
    texts = _with_rare_entries(texts, models.rare, broadcast_models, order)
    scores = add_columns(
        texts, score_batch, _SCORE_SCHEMA, drop=["entries"], size=_SLICE_BYTES
    )
    keyed_df = df.drop("score").withColumn("_text", text_bytes)
    return skew_join(keyed_df, scores.toDF("_text", "score"), ["_text"], "left").drop(
        "_text"
    )


def _with_rare_entries(
    texts: DataFrame, rare_df: DataFrame, broadcast_models: Broadcast, order: int
) -> DataFrame:
    """Add the model ``entries`` for n-grams of ``text`` whose contexts are in ``rare_df``."""

    def find_missing_ngrams(batches: Batches) -> Iterator[Columns]:
        in_memory_contexts = np.union1d(
            *(MarkovModel(*model).contexts for model in broadcast_models.value)
        )
        for batch in slice_batches(batches, "text", size=_SLICE_BYTES):
            ngrams_by_order, offsets = _extract_ngrams(batch["text"], order)
            ids = np.repeat(batch["id"].to_numpy(), np.diff(offsets))
            for ngrams in ngrams_by_order:
                is_missing = (
                    _look_up(
                        in_memory_contexts,
                        in_memory_contexts,
                        ngrams >> _SYMBOL_BITS,
                        -1,
                    )
                    < 0
                )
                yield ids[is_missing], ngrams[is_missing]

    texts_with_ids = checkpointed(texts.withColumn("id", monotonically_increasing_id()))
    missing_ngrams = map_batches(texts_with_ids, find_missing_ngrams, _LOOKUP_SCHEMA)
    missing_ngrams = missing_ngrams.withColumn(
        "context", shiftright("gram", _SYMBOL_BITS)
    )
    entries_by_id = (
        skew_join(missing_ngrams, rare_df, ["context"])
        .select("id", struct(*_entry_columns()).alias("entry"))
        # A text's entries are spread across partitions, so map-side aggregation would not help.
        .repartition("id")
        .groupBy("id")
        .agg(collect_set("entry").alias("entries"))
    )
    return texts_with_ids.join(entries_by_id, "id", "left").drop("id")


def _entry_columns() -> list[Column]:
    """Return model entry columns for a possibly unseen ``gram``, derived from its context's row."""
    count = coalesce(try_element_at("counts", col("gram")), lit(0))
    share = count / col("total")
    escape = _ESCAPE_WEIGHT * F.size("counts") / col("total")
    return [col("rejected"), col("gram"), share.alias("share"), escape.alias("escape")]


def _build_models(entries: pa.Table) -> list[MarkovModel]:
    """Build the accepted and rejected models from ``entries``, which may contain duplicates."""
    labels, *columns = (
        entries[name].to_numpy() for name in ("rejected", "gram", "share", "escape")
    )
    return [
        _model(*(column[labels == label] for column in columns))
        for label in (False, True)
    ]


def _model(ngrams: np.ndarray, shares: np.ndarray, escapes: np.ndarray) -> MarkovModel:
    ngrams, ngram_indices = np.unique(ngrams, return_index=True)
    contexts, context_indices = np.unique(ngrams >> _SYMBOL_BITS, return_index=True)
    return MarkovModel(
        ngrams, shares[ngram_indices], contexts, escapes[ngram_indices[context_indices]]
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-grams of each order ending at every byte and end marker, plus text offsets."""
    data, offsets = concat_bytes(texts)
    symbols = np.insert(
        np.frombuffer(data, np.uint8).astype(np.int64) + 1,
        offsets[1:],
        _BOUNDARY_SYMBOL,
    )
    offsets = offsets + np.arange(len(offsets))
    positions = np.arange(len(symbols)) - np.repeat(offsets[:-1], np.diff(offsets))
    ngrams = [symbols]
    for lag in range(1, order + 1):
        lagged_symbols = np.where(
            positions >= lag, np.roll(symbols, lag), _BOUNDARY_SYMBOL
        )
        ngrams.append(ngrams[-1] | lagged_symbols << (_SYMBOL_BITS * lag))
    return ngrams, offsets


def _look_up(
    keys: np.ndarray,
    values: np.ndarray,
    query_keys: np.ndarray,
    default: np.ndarray | float,
):
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)
