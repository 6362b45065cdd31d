"""Encode text as token ids.

A tokenizer spends nearly all of its time on words it has already seen. Texts are therefore split at
boundaries that no token can cross, and each task caches the token ids of each distinct segment.
"""

import os
import string
from collections.abc import Callable
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelwise.llm.arrays import sizes_to_offsets, concat_ranges
from reelwise.llm.batches import WHITE_SPACE, to_binary_array, concat_bytes

END_ID = 1
# Token id columns are binary: concatenated little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 48 << 20
_SEGMENTS_PER_CALL = 256
_SEPARATOR = " ~"
# If segmenting this text changes its token ids, the encoder falls back to encoding whole texts.
_PROBE_TEXT = "It's 10.5%, isn't it?  Yes...\n\n\tCafé (naïve)!\r\nof the x=y_z   end. "

_OTHER, _LETTER, _MARK, _SPACE, _CONTROL = range(5)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Read a tokenizer definition on the driver and broadcast it for use by ``Encoder``."""
    return spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))


class Encoder:
    """A tokenizer with a size-bounded cache of encoded segments."""

    def __init__(self, definition: str, end_id: int = END_ID) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._end_id = end_id
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = _PROBE_TEXT.encode()
        segments = to_binary_array(
            probe, np.flatnonzero(_find_segment_boundaries(probe))
        ).to_pylist()
        ids_per_segment = self._encode_each([segment.decode() for segment in segments])
        expected_ids, self._divider = self._encode_each([_PROBE_TEXT, _SEPARATOR])
        self._may_cut = (
            list(chain(*ids_per_segment)) == expected_ids and len(self._divider) == 1
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, with the end id after each text.

        Null or empty text is encoded as just the end id. Special token strings in the input are
        treated as ordinary text.
        """
        data, text_starts = concat_bytes(texts)
        is_boundary = (
            _find_segment_boundaries(data)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._places(segments.dictionary)[segments.indices.to_numpy()]
        starts = self._offsets[cache_indices]
        sizes = self._offsets[cache_indices + 1] - starts
        offsets = sizes_to_offsets(sizes)[np.searchsorted(boundaries, text_starts)]
        ids = np.insert(
            self._ids[concat_ranges(starts, sizes)], offsets[1:], self._end_id
        )
        return ids, offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        self._segments = pa.array([], pa.large_binary())
        self._ids, self._offsets = np.empty(0, ID_TYPE), np.zeros(1, np.int64)

    def _places(self, segments: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``segments``, encoding and caching any misses."""
        if self._segments.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        matches = pc.index_in(self._segments, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        texts = [
            segment.decode(errors="replace")
            for segment in segments.take(misses).to_numpy(False)
        ]
        is_word = np.array(
            [self._may_cut and _is_spaced_word(text) for text in texts], bool
        )
        misses = np.concatenate([misses[is_word], misses[~is_word]])
        cache_indices[misses] = len(self._segments) + np.arange(len(misses))
        self._segments = pa.concat_arrays([self._segments, segments.take(misses)])
        self._learn(list(compress(texts, is_word)), self._encode_together)
        self._learn(list(compress(texts, ~is_word)), self._encode_apart)
        return cache_indices

    def _learn(self, texts: list[str], encode_fn: Callable) -> None:
        """Cache the output of ``encode_fn``, which returns concatenated ids and per-text counts."""
        ids, offsets = [self._ids], [self._offsets]
        for start in range(0, len(texts), _SEGMENTS_PER_CALL):
            new_ids, sizes = encode_fn(texts[start : start + _SEGMENTS_PER_CALL])
            ids.append(new_ids)
            offsets.append(offsets[-1][-1] + np.cumsum(sizes))
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(offsets)

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one delimited string, which is cheaper than encoding them separately."""
        ids = np.array(self._encode_each([_SEPARATOR.join([*words, ""])])[0], ID_TYPE)
        separator_indices = np.flatnonzero(ids == self._divider[0])
        if len(separator_indices) != len(words):
            return self._encode_apart(words)
        return (
            np.delete(ids, separator_indices),
            np.diff(separator_indices, prepend=-1) - 1,
        )

    def _encode_apart(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = self._encode_each(texts)
        return np.fromiter(chain(*ids_per_text), ID_TYPE), np.array(
            [len(ids) for ids in ids_per_text]
        )

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _is_spaced_word(segment: str) -> bool:
    """Return whether a segment keeps its token boundaries when placed between two separators."""
    return segment[0] == " " and not segment[-1].isspace()


def _find_segment_boundaries(data: bytes) -> np.ndarray:
    """Mark both ends and each byte offset where whitespace starts or punctuation follows a letter."""
    class_lookup = np.full(256, _OTHER, np.uint8)
    class_lookup[:0x20] = _CONTROL
    class_lookup[list(WHITE_SPACE)] = _SPACE
    class_lookup[list(string.ascii_letters.encode())] = _LETTER
    class_lookup[list(string.punctuation.encode())] = _MARK
    byte_classes = np.frombuffer(data.translate(class_lookup.tobytes()), np.uint8)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (before < _SPACE) & (after == _SPACE) | (before == _LETTER) & (
        after == _MARK
    )

    byte_values = np.frombuffer(data, np.uint8)
    after_multibyte = np.flatnonzero(is_boundary[2:-1] & (byte_values[1:-1] > 0x7F)) + 2
    is_boundary[after_multibyte] = ~np.isin(
        byte_values[after_multibyte - 2], _UNICODE_SPACE_BYTES
    )
    return is_boundary
