"""Duplicate substring removal, checked against a brute-force sliding-window count."""

from operator import mul

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm import queries
from reelwise.llm.anchors import split_into_fragments
from reelwise.llm.arrays import sizes_to_offsets
from reelwise.llm.repeats import remove_duplicate_substrings
from reelwise.llm.suffix_sorting import COVER, PERIOD, SuffixSorter
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import sha256, remove_repeated_spans
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_document_texts,
    create_df_with_conflicting_columns,
)

BYTE_RUNS = st.builds(
    mul, st.sampled_from([b"a", b"ab", b"\0", b"\xff"]), st.integers(1, 150)
)
REPETITIVE_BYTES = st.lists(BYTE_RUNS, min_size=1, max_size=6).map(b"".join)


def test_removed_bytes_match_brute_force(spark, corpus):
    expected = []
    for doc_id, spans, kept_bytes in remove_repeated_spans(
        read_document_texts(corpus), 400
    ):
        num_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + num_removed,
                num_removed,
                len(spans),
                sha256(kept_bytes),
            )
        )
    assert_rows_equal(queries.repeated_passages(spark, corpus), expected)


def test_splitting_skewed_anchors_preserves_results(spark, as_if_large):
    boilerplate = "".join(chr(ord("A") + n) for n in range(39))
    texts = [
        f"{generate_text(seed, 6)}{boilerplate[: 32 + seed % 8]}{generate_text(-seed, 6)}"
        for seed in range(120)
    ]
    docs = [
        *enumerate([*texts, texts[0], "a" * 40, "b" * 41, "c" * 20, "c" * 20]),
        (1, texts[1]),
    ]
    rows = remove_duplicate_substrings(
        create_df_with_conflicting_columns(spark, docs), window=40, shard_bytes=500
    ).collect()
    actual = [(row.doc_id, row.removed_spans, row.kept_bytes) for row in rows]
    assert_rows_equal(actual, remove_repeated_spans(docs, 40))
    assert_conflicting_columns_preserved(rows)


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, database=None, derandomize=True)
@given(REPETITIVE_BYTES, st.integers(1, 3))
def test_concatenated_buckets_equal_suffix_array(data, step):
    starts = np.arange(0, len(data), step)
    buckets = list(SuffixSorter(data).buckets(starts, size=64))
    assert np.concatenate(buckets).tolist() == sorted(
        starts, key=lambda start: data[start:]
    )


def test_bucket_size_is_bounded_when_suffixes_share_a_prefix():
    buckets = SuffixSorter(b"a" * 50_000).buckets(np.arange(50_000), size=1_000)
    assert max(map(len, buckets)) < 2_000


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(REPETITIVE_BYTES | st.binary(max_size=80), max_size=4), st.integers(1, 20)
)
def test_fragments_partition_windows_and_equal_windows_share_an_anchor(
    texts, anchor_size
):
    data = b"".join(texts)
    offsets = sizes_to_offsets(list(map(len, texts)))
    actual_starts, anchor_by_window = [], {}
    for start, size, anchor, may_repeat in zip(
        *split_into_fragments(data, offsets, 20, anchor_size)
    ):
        starts = range(start, start + size - 19)
        windows = {data[pos : pos + 20] for pos in starts}
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert may_repeat or len(windows) == len(starts)
        actual_starts += starts
    assert actual_starts == [
        pos for a, b in zip(offsets, offsets[1:]) for pos in range(a, b - 19)
    ]
