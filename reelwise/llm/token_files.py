"""Read and write token ids as flat files that a trainer can memory-map.

A dataset is a directory of parts in ascending ``doc_id`` order. All numbers are little-endian.

- ``<part>.tokens``: the concatenated token ids of the part's documents, as unsigned integers.
- ``<part>.offsets``: unsigned 64-bit; each document's start offset in tokens, then the end offset.
- ``<part>.docs``: signed 64-bit; the document ids. Null ids sort last and are omitted here.
- ``manifest``: a Parquet table of the parts. A part's ``base`` is the number of tokens in all parts
  before it. The manifest is written last and lists only files from successful tasks.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from tokenizers import Tokenizer

from reelwise.llm.arrays import is_run_start
from reelwise.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    map_batches,
    slice_batches,
)
from reelwise.llm.tokens import END_ID, ID_TYPE, Encoder, broadcast_tokenizer
from reelwise.sources.files import SharedPath
from reelwise.sources.inputs import from_records
from reelwise.workspace import task_count

MANIFEST_SCHEMA = (
    "name string, documents bigint, tokens bigint, base bigint, id_bytes int"
)

_WRITE_RESULT_SCHEMA = pa.schema(
    {"name": pa.string(), "documents": pa.int64(), "tokens": pa.int64()}
)
_READ_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame, location: str, tokenizer_file: str, end_id: int = END_ID
) -> None:
    """Encode each ``text``, append ``end_id`` and write the ids to a new dataset at ``location``.

    Token ids use two bytes if the vocabulary fits, otherwise four. Null or empty text is encoded as
    just ``end_id``. Duplicate rows are preserved; ties on ``doc_id`` are broken by a text hash and
    null ids sort last. An empty table produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = SharedPath(spark, location).uri()
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values()
    )
    id_bytes = 2 if max_token_id < 1 << 16 else 4

    # Shuffle before encoding: texts are smaller than their ids, and range sampling would encode twice.
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_partition = partial(
        _write_part,
        folder,
        broadcast_tokenizer(spark, tokenizer_file),
        end_id,
        id_bytes,
    )

    # Only one row per task is collected to the driver.
    parts = sorted(
        map_batches(sorted_texts, write_partition, _WRITE_RESULT_SCHEMA).collect()
    )
    base_offsets = accumulate((part.tokens for part in parts), initial=0)
    manifest = [
        (*part, base_offset, id_bytes)
        for part, base_offset in zip(parts, base_offsets, strict=False)
    ]
    from_records(spark, manifest, MANIFEST_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read a dataset's manifest, which has one row per part."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{location}/manifest")


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``."""
    folder = SharedPath(spark, location).uri()

    def read_parts(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _read_part(
                    f"{folder}/{part['name']}", part["base"], part["id_bytes"]
                )

    return map_batches(
        read_manifest(spark, folder).repartition(task_count(spark)),
        read_parts,
        _READ_SCHEMA,
    )


def _write_part(
    folder: str, definition: Broadcast, end_id: int, id_bytes: int, rows: Batches
) -> Iterator[Columns]:
    batches = slice_batches(rows, "text")
    if (first_batch := next(batches, None)) is None:
        return
    # Use a unique name per attempt so that retried or speculative tasks never overwrite files.
    name = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}"
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    encoder = Encoder(definition.value, end_id)
    n_docs = 0
    n_tokens = 0
    with (
        file_system.open_output_stream(f"{path}/{name}.tokens") as token_file,
        file_system.open_output_stream(f"{path}/{name}.offsets") as offset_file,
        file_system.open_output_stream(f"{path}/{name}.docs") as doc_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            ids, offsets = encoder.encode(batch["text"])
            token_file.write(ids.astype(f"<u{id_bytes}"))
            offset_file.write((n_tokens + offsets[1:]).astype("<u8"))
            doc_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(ids)
    yield [name], [n_docs], [n_tokens]


def _read_part(path_prefix: str, base_offset: int, id_bytes: int) -> Iterator[Columns]:
    with (
        _open_file(f"{path_prefix}.offsets") as offset_file,
        _open_file(f"{path_prefix}.docs") as doc_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), "<u8").astype(np.int64)
        non_null_ids = pa.array(np.frombuffer(doc_file.read(), "<i8"))
    doc_ids = pa.concat_arrays(
        [non_null_ids, pa.nulls(len(offsets) - 1 - len(non_null_ids), pa.int64())]
    )
    batch_starts = np.flatnonzero(is_run_start(offsets[:-1] // _TOKENS_PER_BATCH))
    with _open_file(f"{path_prefix}.tokens") as token_file:
        for start, end in pairwise([*batch_starts.tolist(), len(doc_ids)]):
            bounds = offsets[start : end + 1]
            data = token_file.read_buffer(int(bounds[-1] - bounds[0]) * id_bytes)
            ids = np.frombuffer(data, f"<u{id_bytes}").astype(ID_TYPE)
            encoded_docs = to_binary_array(ids, (bounds - bounds[0]) * ID_TYPE.itemsize)
            yield doc_ids[start:end], base_offset + bounds[:-1], np.diff(
                bounds
            ), encoded_docs


def _open_file(uri: str) -> pa.NativeFile:
    """Open a file, using a memory map if it is mounted locally and range reads otherwise."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, path = uri.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
