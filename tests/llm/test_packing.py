"""Tests that sequence packing places each token exactly once, with no gaps and little padding."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm import queries
from reelwise.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from reelwise.llm.packing_plan import (
    iter_integer_partitions,
    plan_sequences,
    solve_repeats,
)
from reelwise.llm.tokens import tokenizer_path
from tests.building import make_df
from tests.llm.brute_force import assert_packed
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_document_texts,
    create_df_with_conflicting_columns,
)


def _count_packed_sequences(histogram: np.ndarray, **options) -> int:
    packed_counts = np.zeros_like(histogram)
    patterns = plan_sequences(histogram, **options)
    for contents, repeats in patterns:
        assert repeats > 0 and sum(length * n for length, n in contents) < len(
            histogram
        )
        for length, count in contents:
            packed_counts[length] += count * repeats
    assert (packed_counts == histogram).all()
    return sum(repeats for _, repeats in patterns)


def test_each_token_is_packed_once_without_gaps(spark, corpus):
    pieces = queries.packed_pieces(spark, corpus).collect()
    assert_packed(pieces, read_document_texts(corpus), queries.BYTE_TOKENIZER)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=40),
    st.integers(1, 4),
)
def test_packing_plan_covers_histogram_exactly(counts, depth):
    _count_packed_sequences(np.array([0, *counts]), depth=depth, classes=16)


@pytest.mark.parametrize("median", [15, 250, 700])
def test_padding_stays_under_one_percent(median):
    sizes = np.random.default_rng(0).lognormal(np.log(median), 0.9, 200_000)
    lengths = sizes.astype(int) % 2048 + 1
    assert (
        2048 * _count_packed_sequences(np.bincount(lengths, minlength=2049))
        < 1.01 * lengths.sum()
    )


def test_least_squares_satisfies_optimality_conditions():
    combinations = np.array(list(iter_integer_partitions(24, 3, 24)))
    matrix = np.array([np.bincount(sizes, minlength=25)[1:] for sizes in combinations])
    target_counts = np.random.default_rng(3).integers(0, 1_000, 24)
    repeats = solve_repeats(combinations, target_counts)
    negative_gradient = matrix @ (target_counts - repeats @ matrix)
    assert (
        len(combinations) == 61
        and repeats.min() >= 0
        and negative_gradient.max() < 1e-4
    )
    assert negative_gradient[repeats > 0] == pytest.approx(0, abs=1e-4)


def test_least_squares_finds_perfect_packing_missed_by_greedy():
    histogram = np.bincount([7, 5, 4] * 60, minlength=17)
    assert (
        _count_packed_sequences(histogram)
        == 60
        < _count_packed_sequences(histogram, depth=1)
    )


def test_sequences_contain_pieces_and_are_padded_unless_length_is_power_of_two(
    spark, as_if_large
):
    docs_df = create_df_with_conflicting_columns(
        spark, [(seed, generate_text(seed, seed)) for seed in range(40)]
    )
    pieces_df = tokenize_and_split(
        docs_df, tokenizer_path(queries.BYTE_TOKENIZER), window=50
    )
    packed_df = pack_pieces(pieces_df, window=50)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 50).collect()
    }
    for piece in packed_df.collect():
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )

    schema = "sequence_id int, offset bigint, length bigint, ids binary"
    short_pieces_df = spark.createDataFrame(
        [(n, 0, n, b"\1\0\0\0" * n) for n in (3, 4)], schema
    )
    padded_rows = (
        assemble_sequences(short_pieces_df, window=6, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert [list(row.ids[::4]) for row in padded_rows] == [
        [1, 1, 1, 9, 9, 9],
        [1, 1, 1, 1],
    ]


def test_duplicate_pieces_get_distinct_positions_and_preserve_columns(spark):
    schema = "doc_id bigint, start bigint, length bigint"
    rows = pack_pieces(
        create_df_with_conflicting_columns(spark, [(None, 0, 4)] * 6, schema), window=8
    ).collect()
    assert {(r.sequence_id, r.offset) for r in rows} == {
        (n, offset) for n in range(3) for offset in (0, 4)
    }
    assert_conflicting_columns_preserved(rows)
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(make_df(spark, schema, [(1, 0, 9), (2, 0, None)]), window=8)
