"""Tests for the corpus pipeline, checking each stage against brute force on its upstream output."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from reelwise.llm import queries
from reelwise.llm.tables import SCHEMAS, read_table, materialize
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TABLES,
    assert_conflicting_columns_preserved,
    read_columns,
    create_df_with_conflicting_columns,
)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_each_stage_transforms_previous_stage_output(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    stage_dfs = [read_table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))
    *docs_by_stage, pieces = (df.collect() for df in stage_dfs)
    raw, filtered, line_deduped, near_deduped, decontaminated = (
        [row[:2] for row in rows] for rows in docs_by_stage
    )

    accepted_df = (
        queries.quality_verdicts(spark, data_dir).filter("kept").select("doc_id")
    )
    assert_rows_equal([row[:1] for row in filtered], accepted_df)
    assert set(filtered) < set(raw)

    assert_rows_equal(
        line_deduped,
        [(row[0], row[3]) for row in brute_force.remove_common_lines(filtered)],
    )
    assert all(row.n_chars == len(row.text) for row in docs_by_stage[2])

    groups = brute_force.find_near_duplicate_groups(line_deduped, 5)
    assert_rows_equal(
        near_deduped, {doc for doc, group in zip(line_deduped, groups) if group[3]}
    )

    benchmark = read_columns(data_dir, "benchmark", "item_id", "text")
    contamination_results = brute_force.detect_contamination(near_deduped, benchmark)
    assert_rows_equal(
        decontaminated,
        [
            doc
            for doc, result in zip(near_deduped, contamination_results)
            if not result[4]
        ],
    )

    assert 0 < len(decontaminated) < len(near_deduped) < len(line_deduped)
    brute_force.assert_packed(pieces, decontaminated, queries.BYTE_TOKENIZER)


@pytest.mark.parametrize(
    ("name", "null_texts_left"),
    [
        ("quality_rules", 0),
        ("line_dedup", 0),
        ("near_dedup", 2),
        ("decontamination", 2),
    ],
)
def test_stage_handles_edge_case_rows_and_conflicting_column_names(
    spark, odd_corpus, name, null_texts_left
):
    stage_columns = (
        "kept rule n_words kept_text n_lines component_id contaminated items".split()
    )
    docs_df = create_df_with_conflicting_columns(
        spark, EDGE_CASE_TABLES["documents"], SCHEMAS["documents"]
    )
    docs_df = docs_df.select(
        "*", *[lit("mine").alias(column) for column in stage_columns]
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, odd_corpus)
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes
    assert sum(row.text is None for row in rows) == null_texts_left
    assert {row[column] for row in rows for column in stage_columns} == {"mine"}
    assert_conflicting_columns_preserved(rows)


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
