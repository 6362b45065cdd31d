"""Turn raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input
tables. All but the last return documents with the same columns as their input, regardless of
column names. Every stage processes texts of any length in full and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from reelwise.llm.decontamination import find_contamination
from reelwise.llm.lines import drop_common_lines
from reelwise.llm.near_duplicates import drop_near_duplicates
from reelwise.llm.packing import tokenize_and_split, pack_pieces
from reelwise.llm.quality import apply_quality_rules, learn_quality_rules
from reelwise.llm.queries import BYTE_TOKENIZER
from reelwise.llm.tables import read_table, isolate_unused_columns, materialize
from reelwise.llm.tokens import tokenizer_path
from reelwise.session import build_session
from reelwise.sources.inputs import repartition_if_few_files


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the baseline quality check or a rule learned from the labels.

    Null or empty texts fail. Rows are evaluated independently, so duplicates get the same result.
    """
    df, restore_columns = isolate_unused_columns(docs, "doc_id", "text")
    rules = learn_quality_rules(df, read_table(spark, sf_dir, "labels"))
    return restore_columns(
        apply_quality_rules(repartition_if_few_files(df), rules).filter("kept")
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in three or more documents and recompute ``n_chars``.

    Rows are kept even if no lines remain, and null text becomes empty. Duplicate rows count once.
    """
    df, restore_columns = isolate_unused_columns(docs, "doc_id", "text", "n_chars")
    updates = {"text": col("kept_text"), "n_chars": length("kept_text").cast("bigint")}
    return restore_columns(drop_common_lines(df).withColumns(updates))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    Each cluster keeps the document with the smallest id, and duplicate rows collapse to one. A text
    that is null or has no words forms its own cluster.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null or empty texts pass. Rows are evaluated independently, so duplicates get the same result.
    """
    df, restore_columns = isolate_unused_columns(docs, "text")
    flagged_df = find_contamination(
        repartition_if_few_files(df), read_table(spark, sf_dir, "benchmark")
    )
    return restore_columns(flagged_df.filter("NOT contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split them into pieces and pack those into 2048-token sequences.

    A null or empty text yields only the end token. Duplicate rows are packed separately.
    """
    pieces = tokenize_and_split(docs, tokenizer_path(BYTE_TOKENIZER))
    packed = pack_pieces(pieces).withColumn("ids_crc32", crc32("ids"))
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--out", required=True, help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.out)


if __name__ == "__main__":
    main()
