"""Full-table queries for each operator, all with the signature ``(spark, data_dir)``.

Where an operator outputs text or token ids, its query returns checksums instead, so that runs are
easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    every,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from reelwise.functions.once import expand_struct_once
from reelwise.llm.chat import (
    MAX_TURNS_PER_PART,
    format_conversations,
    extract_span_texts,
    parse_turns,
)
from reelwise.llm.decontamination import find_contamination
from reelwise.llm.lines import drop_common_lines
from reelwise.llm.near_duplicates import SimilaritySettings, group_near_duplicates
from reelwise.llm.packing import tokenize_and_split, pack_pieces
from reelwise.llm.quality import apply_quality_rules, learn_quality_rules
from reelwise.llm.repeats import remove_duplicate_substrings
from reelwise.llm.sharding import assign_shards, write_shards
from reelwise.llm.tables import read_table
from reelwise.llm.token_files import read_token_files, write_token_files
from reelwise.llm.tokens import tokenizer_path
from reelwise.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls
from reelwise.sources.inputs import repartition_if_few_files
from reelwise.workspace import new_temp_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
BIGRAM_SIMILARITY = SimilaritySettings(shingle_words=2)
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def chat_digests(turns: DataFrame, max_turns: int = MAX_TURNS_PER_PART) -> DataFrame:
    """Return counts and checksums of the turns and loss text parsed from formatted conversations.

    SHA-256 digests cannot be merged, so the parts of a very long conversation must be concatenated
    before hashing. Single-part conversations are hashed before the shuffle.
    """
    text = col("text")
    is_single_part = col("parts") == 1
    loss_text = array_join(extract_span_texts(text, col("loss_spans")), "")
    parsed = struct(parse_turns(text).alias("turns"), loss_text.alias("loss"))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )

    def checksum(content: Column) -> Column:
        payload = (
            when(is_single_part, sha2(content, 256)).otherwise(content).alias("sent")
        )
        concatenated = array_join(
            sort_array(collect_list(struct("part", payload))).sent, ""
        )
        return when(is_single_part, concatenated).otherwise(sha2(concatenated, 256))

    return (
        format_conversations(turns, max_turns=max_turns)
        .select("*", expand_struct_once(parsed))
        .groupBy("conv_id", "parts")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            checksum(array_join(lines, "")).alias("turns_sha256"),
            F.sum(length("loss")).alias("loss_chars"),
            checksum(col("loss")).alias("loss_sha256"),
            F.sum(length(text)).alias("formatted_chars"),
            F.sum("n_escaped").alias("n_escaped"),
            every("round_trips").alias("round_trips"),
        )
        .drop("parts")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules learned from the labels."""
    rules = learn_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return apply_quality_rules(_read_texts(spark, data_dir), rules).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = tokenize_and_split(
        _read_texts(spark, data_dir), tokenizer_path(BYTE_TOKENIZER)
    )
    return pack_pieces(_with_id_checksums(pieces))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on word bigram similarity."""
    return group_near_duplicates(_read_texts(spark, data_dir), BIGRAM_SIMILARITY)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return substring deduplication counts and a checksum of the remaining bytes per document."""
    n_bytes = coalesce(octet_length("text"), lit(0))
    return remove_duplicate_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        _as_bigint(n_bytes, "n_bytes"),
        _as_bigint(n_bytes - length("kept_bytes"), "n_removed"),
        _as_bigint(size("removed_spans"), "n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped common lines and a checksum of the remaining text."""
    return drop_common_lines(_read_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed by the URL rules, falling back to its URL spam score."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).drop("url")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to flat token files, then read back and summarize each document."""
    output_dir = new_temp_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, tokenizer_path(WORD_TOKENIZER))
    return _with_id_checksums(read_token_files(spark, output_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to size-bounded shards and return their shard assignments."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"))
    written = write_shards(sharded, new_temp_path(spark, "shards"))
    return written.select("doc_id", "shard", "n_bytes", "depth", "shard_bytes")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination counts and a checksum of the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _as_bigint(size("items"), "n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_files(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _as_bigint(value: Column, name: str) -> Column:
    return value.cast("bigint").alias(name)


def _with_id_checksums(df: DataFrame) -> DataFrame:
    return df.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
