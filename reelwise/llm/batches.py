"""Run NumPy code over text DataFrames in Arrow batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from reelwise.llm.arrays import sizes_to_offsets, is_run_start

SLICE_BYTES = 2 << 20
WHITE_SPACE = b" \t\n\v\f\r"
SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

Batches = Iterable[pa.RecordBatch]
# One list, NumPy array or Arrow array for each field of a schema.
Columns = Sequence[Sequence]


def slice_batches(
    batches: Batches, *columns: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``columns`` exceed ``size`` bytes by at most one row."""
    for batch in batches:
        lengths = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        )
        starts = np.flatnonzero(is_run_start(sizes_to_offsets(lengths)[:-1] // size))
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield batch[start:end]


def to_arrow_arrays(columns: Columns, schema: pa.Schema) -> list[pa.Array]:
    """Convert columns to Arrow arrays with the schema's types."""
    return [
        (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )
        for values, data_type in zip(columns, schema.types, strict=True)
    ]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return the output as a DataFrame."""

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(to_arrow_arrays(columns, schema), schema=schema)
        _release_memory()

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def add_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: pa.Schema,
    drop: Sequence[str] = (),
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace columns by applying ``func`` to slices of about ``size`` bytes of ``text``."""
    passthrough_fields = [
        field for field in df.schema if field.name not in (*schema.names, *drop)
    ]
    names = [field.name for field in passthrough_fields]

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", size=size):
            arrays = [
                *batch.select(names).columns,
                *to_arrow_arrays(func(batch), schema),
            ]
            yield pa.record_batch(arrays, names=[*names, *schema.names])
        _release_memory()

    return df.mapInArrow(
        process_partition, StructType([*passthrough_fields, *from_arrow_schema(schema)])
    )


def _release_memory() -> None:
    """Release unused memory. Spark reuses Python workers, whose pools would stay at peak size."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    """Convert each text to bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def concat_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    strings = to_byte_strings(texts)
    return b"".join(strings), sizes_to_offsets([len(string) for string in strings])


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` and byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """Flattened, dictionary-encoded words of a batch. Text ``i`` starts at word ``offsets[i]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    # Byte offsets of word starts, word ends and text starts in the concatenated texts.
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Lowercase ASCII letters and split the texts on any of the ASCII ``separators``."""
    data, text_starts = concat_bytes(texts)
    data = data.lower()
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[text_starts] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    words = to_binary_array(
        data.translate(None, separators), sizes_to_offsets(ends - starts)
    )
    encoded = words.dictionary_encode()
    offsets = np.searchsorted(starts, text_starts)
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets,
        starts,
        ends,
        text_starts,
    )
