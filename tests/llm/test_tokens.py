"""Tests for segmented tokenization and flat token files."""

import json
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelwise.llm import queries, tokens
from reelwise.llm.token_files import read_manifest, read_token_files, write_token_files
from tests.llm.brute_force import crc32, tokenize_documents
from tests.llm.corpus import (
    generate_text,
    read_document_texts,
    create_df_with_conflicting_columns,
)

NON_ASCII_WHITESPACE = [
    chr(code) for code in range(0x80, 0x3001) if chr(code).isspace()
]
TEXT_FRAGMENTS = [*" \n\t\r\v\x00\x1c\x7f'.,~=1aAséΣİ中🎬\u0338\u0301\u180e"]
TEXT_FRAGMENTS += ["  ", "'ll", " the", "<|endoftext|>"]
TEXT = st.lists(
    st.sampled_from(TEXT_FRAGMENTS * 2 + NON_ASCII_WHITESPACE), max_size=30
).map("".join)


def _assert_matches_reference_tokenizer(tokenizer_json: str, max_examples: int) -> None:
    encoder = tokens.Encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    reference.encode_special_tokens = True

    @settings(deadline=None, database=None, derandomize=True, max_examples=max_examples)
    @given(st.lists(st.none() | TEXT, min_size=1, max_size=8))
    def assert_ids_match(texts: list) -> None:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            [*reference.encode(t or "", add_special_tokens=False).ids, 1] for t in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_ids_match()


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def test_segmented_encoding_matches_reference_with_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2_000)
    _assert_matches_reference_tokenizer(
        Path(tokens.tokenizer_path(name)).read_text("utf-8"), 400
    )


def test_encodes_whole_texts_when_tokenizer_does_not_support_segmentation():
    config = json.loads(
        Path(tokens.tokenizer_path(queries.BYTE_TOKENIZER)).read_text("utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    _assert_matches_reference_tokenizer(json.dumps(config), 50)


def test_token_files_contain_all_ids_in_document_order(spark, corpus, as_if_large):
    docs = read_document_texts(corpus)
    rows = queries.token_file_contents(spark, corpus).orderBy("start").collect()
    encoded = zip(docs, tokenize_documents(docs, queries.WORD_TOKENIZER))
    expected = Counter((doc_id, len(ids), crc32(ids)) for (doc_id, _), ids in encoded)
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows) == expected
    )
    assert rows == sorted(rows, key=lambda row: (row.doc_id is None, row.doc_id or 0))
    assert [row.start for row in rows] == [
        *accumulate((r.n_tokens for r in rows), initial=0)
    ][:-1]


@pytest.mark.parametrize(("end_id", "id_bytes"), [(1, 2), (70_000, 4)])
def test_token_files_support_memmap_and_orphan_files_are_ignored(
    spark, tmp_path, end_id, id_bytes
):
    docs = [(seed, generate_text(seed, 20)) for seed in range(9)]
    output_dir = tmp_path / "data set"
    tokenizer_path = tokens.tokenizer_path(queries.BYTE_TOKENIZER)
    write_token_files(
        create_df_with_conflicting_columns(spark, docs),
        str(output_dir),
        tokenizer_path,
        end_id,
    )
    (output_dir / "part-00000000-lost.tokens").write_bytes(b"left by a failed task")

    actual = []
    for part in read_manifest(spark, str(output_dir)).orderBy("base").collect():
        ids = np.memmap(output_dir / f"{part.name}.tokens", f"<u{id_bytes}", "r")
        offsets = np.memmap(output_dir / f"{part.name}.offsets", "<u8", "r")
        actual += [
            document.tolist() for document in np.split(ids, offsets[1:-1].tolist())
        ]
    assert actual == [
        [*ids[:-1], end_id] for ids in tokenize_documents(docs, queries.BYTE_TOKENIZER)
    ]
    assert read_token_files(spark, str(output_dir)).count() == len(docs)
