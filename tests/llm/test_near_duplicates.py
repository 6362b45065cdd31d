"""Tests for near-duplicate detection against brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reelwise.llm import hyperminhash, queries
from reelwise.llm.components import connected_components
from reelwise.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    replace_words,
    generate_text,
    read_document_texts,
    create_df_with_conflicting_columns,
)


def test_groups_match_brute_force(spark, corpus):
    expected = brute_force.find_near_duplicate_groups(read_document_texts(corpus), 2)
    assert_rows_equal(queries.near_duplicate_groups(spark, corpus), expected)


def test_groups_match_brute_force_for_chains_and_clusters_near_threshold(
    spark, as_if_large
):
    texts = [generate_text(1, 200)]
    for seed in range(40):
        texts.append(replace_words(texts[-1], seed, 3))
    texts += [
        replace_words(generate_text(2, 200), seed, 1 + seed % 7)
        for seed in range(100, 220)
    ]
    outliers = [
        replace_words(generate_text(2, 200), seed, 7) for seed in range(300, 310)
    ]
    texts += [*outliers, *(f"{text} too" for text in outliers)]
    docs = list(enumerate(random.Random(1).sample(texts, len(texts))))
    groups_df = group_near_duplicates(
        create_df_with_conflicting_columns(spark, docs),
        SimilaritySettings(block_members=16),
    )
    assert_rows_equal(groups_df, brute_force.find_near_duplicate_groups(docs, 5))


def test_keeps_one_row_per_group_with_all_columns(spark):
    groups = brute_force.find_near_duplicate_groups(EDGE_CASE_TEXTS, 5)
    rows = drop_near_duplicates(
        create_df_with_conflicting_columns(spark, EDGE_CASE_TEXTS)
    ).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        {doc for doc, group in zip(EDGE_CASE_TEXTS, groups) if group[3]},
    )
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize("size", [10, 300, 20_000])
@pytest.mark.parametrize("shared", [0.0, 0.4, 0.8])
def test_similarity_estimate_is_unbiased_across_set_sizes(size, shared):
    rng = np.random.default_rng(size)
    set_size = round(size * (1 + shared) / 2)
    unions = [rng.integers(2**64, size=size, dtype=np.uint64) for _ in range(200)]
    left = hyperminhash.compute_sketches(
        [np.sort(union[:set_size]) for union in unions]
    )
    right = hyperminhash.compute_sketches(
        [np.sort(union[-set_size:]) for union in unions]
    )
    estimates = hyperminhash.estimate_similarity(
        (left == right).sum(axis=1), set_size, set_size
    )
    assert estimates.mean() == pytest.approx(shared, abs=0.01 if shared else 0.0002)
    assert np.abs(estimates - shared).max() < 0.2


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 3 << 56 | 0b000_1_1010101010 << 42
    registers = hyperminhash.compute_sketches(
        [np.array([min_hash, 3 << 56 | 1 << 55], np.uint64)]
    )
    assert set(registers[0]) == {(3 + 1) << 10 | 0b1010101010}


@pytest.mark.parametrize("size", [1, 2, 5])
def test_shingle_set_sizes_match_brute_force(size):
    texts = [text for _, text in EDGE_CASE_TEXTS]
    shingle_sets = hyperminhash.shingle_sets(pa.array(texts), size)
    assert list(map(len, shingle_sets)) == [
        len(brute_force.build_shingles(text, size)) for text in texts
    ]


def test_connected_components_merge_long_chains_and_high_degree_nodes_across_tasks(
    spark,
):
    edges = [(n, n + 1) for n in range(300)] + [
        (1_000, n) for n in range(1_001, 1_300)
    ] * 2
    components_df = connected_components(
        make_df(spark, "left bigint, right bigint", edges), task_links=150
    )
    labels = dict(components_df.collect())
    assert len(labels) == 601
    assert {(node >= 1_000, label) for node, label in labels.items()} == {
        (False, labels[0]),
        (True, labels[1_000]),
    }
    assert labels[0] != labels[1_000]
