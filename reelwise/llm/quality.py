"""Document quality filtering with interpretable rules learned from labelled examples.

Training uses a bounded sample. Inference is one Spark projection, with no Python UDF or shuffle.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    flatten,
    greatest,
    isnull,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from reelwise.functions.draws import uniform_draw
from reelwise.functions.once import bound, evaluate_once
from reelwise.llm.decision_lists import Rule, first_matching_rule, learn_rules
from reelwise.llm.tables import isolate_unused_columns
from reelwise.llm.text_statistics import quality_statistics, extract_terms, with_counts
from reelwise.operators.joins import filter_by_keys, skew_join
from reelwise.workspace import checkpointed, task_count

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Minimum count and fraction of toxic examples containing a flagged prefix, and its minimum purity:
# the fraction of matching words, each counted once per example, that occur in toxic examples. Benign
# words can share a prefix with an insult, so the rules learn how many matches warrant rejection.
_MIN_TERM_EXAMPLES = 6
_MIN_TERM_SHARE = 0.02
_MIN_TERM_PURITY = 0.8
_MIN_TERM_LETTERS, _MAX_TERM_LETTERS = 3, 12
_MAX_FLAGGED_TERMS = 1000
# Near-duplicate detection: shingle size, minimum Jaccard similarity and bottom-k blocking key count.
_SHINGLE_WORDS = 5
_MIN_COPY_SIMILARITY = 0.5
_COPY_KEYS = 4
# Minimum support among unwanted examples. Rules below it are assumed to fit noise.
_MIN_RULE_EXAMPLES, _MIN_RULE_SHARE = 4, 0.01


class QualityRules(NamedTuple):
    """A decision list for rejecting documents, and the word prefixes it flags."""

    rules: list[Rule]
    flagged_terms: list[str]


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityRules:
    """Learn rules that reject documents labelled ``quality`` 0 or ``toxic`` 1.

    Uses at most ``max_examples`` labelled documents, sampled by a hash of ``doc_id``. A document
    with several labels takes the worst one, and null labels are ignored. Returns no rules if there
    are no usable examples.
    """
    examples = _sample_examples(docs, labels, max_examples)
    flagged_terms = _learn_toxic_terms(examples)
    feature_columns = quality_statistics()
    rows = (
        with_counts(examples, flagged_terms)
        .filter(~_fails_base_checks())
        .select("draw", "unwanted", *feature_columns.values())
        .collect()
    )
    matrix = np.array([row[1:] for row in sorted(rows)], float).reshape(
        -1, len(feature_columns) + 1
    )
    is_unwanted = matrix[:, 0] > 0
    features = dict(zip(feature_columns, matrix[:, 1:].T, strict=True))
    min_support = max(_MIN_RULE_EXAMPLES, int(_MIN_RULE_SHARE * is_unwanted.sum()))
    return QualityRules(
        learn_rules(features, is_unwanted, min_support=min_support), flagged_terms
    )


def apply_quality_rules(docs: DataFrame, model: QualityRules) -> DataFrame:
    """Add the ``BASE_COUNTS`` (see ``with_counts``), ``base_failed``, ``kept`` and ``rule``.

    A document fails the base checks if it has under 20 words or over 30% repeated words, so null
    or empty text fails. Other documents are kept unless a rule matches, and ``rule`` names the
    first match. Rows are evaluated independently, so IDs may be null or duplicated.
    """
    narrow_df, restore_columns = isolate_unused_columns(docs, "text")
    classified_df = (
        with_counts(narrow_df, model.flagged_terms)
        .withColumn("base_failed", _fails_base_checks())
        .withColumn(
            "rule",
            when(
                ~col("base_failed"),
                first_matching_rule(model.rules, quality_statistics()),
            ),
        )
        .withColumn("kept", ~col("base_failed") & isnull("rule"))
    )
    return restore_columns(classified_df, *BASE_COUNTS, "base_failed", "kept", "rule")


def _fails_base_checks() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    is_toxic = F.max("toxic") == 1
    labelled_df = checkpointed(
        labels.groupBy("doc_id")
        .agg(
            is_toxic.alias("toxic"),
            ((F.min("quality") == 0) | is_toxic.eqNullSafe(True)).alias("unwanted"),
        )
        .dropna(subset=["doc_id", "unwanted"])
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", uniform_draw("example", 0, ["doc_id"]))
    )
    # The final top-k sort runs in a single task, so prefilter to about twice the sample size.
    fraction = (2 * max_examples + 100) / max(1, labelled_df.count())
    sampled_df = (
        labelled_df.filter(col("draw") < fraction).orderBy("draw").limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    # Deduplicate to one example per doc_id.
    examples = texts.groupBy(*sampled_df.columns).agg(F.max("text").alias("text"))
    return checkpointed(examples.repartition(task_count(docs.sparkSession, 16)))


def _learn_toxic_terms(examples: DataFrame) -> list[str]:
    """Return word prefixes that are frequent in toxic examples and rare in the others.

    Prefixes catch inflected insults where no single form is frequent enough. When one prefix
    extends another, the most discriminative is selected, with ties going to the longest. A prefix
    is also dropped in favour of longer ones that together score higher, since its extra matches
    are mostly benign words.
    """
    deduplicated_df = _deduplicate_examples(examples)
    min_support = max(
        _MIN_TERM_EXAMPLES, _MIN_TERM_SHARE * deduplicated_df.filter("toxic").count()
    )

    def extract_prefixes(word: Column) -> Column:
        lengths = sequence(lit(_MIN_TERM_LETTERS), F.length(word))
        return transform(lengths, lambda length: substring(word, 1, length))

    words = F.filter("terms", lambda word: F.length(word) >= _MIN_TERM_LETTERS)
    stems = transform(words, lambda word: substring(word, 1, _MAX_TERM_LETTERS))
    prefixes = deduplicated_df.withColumn(
        "term", explode(flatten(transform(stems, extract_prefixes)))
    )
    frequent_prefixes = checkpointed(
        prefixes.filter("toxic")
        .groupBy("term")
        .agg(count("*").alias("toxic"), count_distinct("draw").alias("examples"))
        .filter(col("examples") >= min_support)
    )
    non_toxic_df = (
        filter_by_keys(prefixes.filter("NOT toxic"), frequent_prefixes, ["term"])
        .groupBy("term")
        .count()
    )
    n_toxic = col("toxic")
    n_non_toxic = coalesce("count", lit(0))
    ranked_prefixes = (
        frequent_prefixes.join(non_toxic_df, "term", "left")
        .filter(n_toxic >= _MIN_TERM_PURITY * (n_toxic + n_non_toxic))
        .orderBy(n_non_toxic - n_toxic, -F.length("term"), "term")
        .limit(_MAX_FLAGGED_TERMS)
    )
    margins, selected = (
        dict(ranked_prefixes.select("term", n_toxic - n_non_toxic).collect()),
        set(),
    )
    for term, margin in sorted(margins.items(), key=lambda item: -len(item[0])):
        extension_margins = {
            other: margins[other] for other in selected if other.startswith(term)
        }
        if margin > max(extension_margins.values(), default=0) and margin >= sum(
            extension_margins.values()
        ):
            selected = selected.difference(extension_margins) | {term}
    return [term for term in margins if term in selected]


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates, which inflate rare word counts, and return distinct ``terms`` per row.

    Each example is compared with the first sampled example that shares its ``toxic`` label and one
    of its smallest shingle hashes. It is dropped only if the full shingle sets confirm the match.
    """
    labelled_df = examples.dropna(subset=["toxic", "text"])
    shingles = _shingle_hashes(col("text"))
    blocking_key = explode(F.slice(sort_array(shingles), 1, _COPY_KEYS))
    keyed_df = checkpointed(
        labelled_df.select("doc_id", "draw", "toxic", blocking_key.alias("key"))
    )
    representatives = keyed_df.groupBy("toxic", "key").agg(
        min_by("doc_id", "draw").alias("first_id")
    )
    pairs = checkpointed(
        skew_join(keyed_df, representatives, ["toxic", "key"])
        .filter("doc_id != first_id")
        .select("doc_id", "first_id")
        .distinct()
    )

    def get_shingles(id_column: str, output_column: str) -> DataFrame:
        texts = filter_by_keys(
            labelled_df.select(col("doc_id").alias(id_column), "text"),
            pairs,
            [id_column],
        )
        return texts.select(id_column, evaluate_once(shingles).alias(output_column))

    candidates = get_shingles("doc_id", "own").join(broadcast(pairs), "doc_id")
    jaccard = size(array_intersect("own", "other")) / size(array_union("own", "other"))
    duplicate_ids = checkpointed(
        skew_join(candidates, get_shingles("first_id", "other"), ["first_id"])
        .filter(jaccard >= _MIN_COPY_SIMILARITY)
        .select("doc_id")
    )
    distinct_terms = evaluate_once(array_distinct(extract_terms(col("text"))))
    deduplicated_df = labelled_df.join(broadcast(duplicate_ids), "doc_id", "left_anti")
    return deduplicated_df.select("draw", "toxic", distinct_terms.alias("terms"))


def _shingle_hashes(text: Column) -> Column:
    """Return the distinct hashes of a text's five-term shingles. A shorter text is one shingle."""

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - _SHINGLE_WORDS + 1, lit(1)))
        return transform(
            starts, lambda start: xxhash64(F.slice(words, start, _SHINGLE_WORDS))
        )

    return array_distinct(bound(extract_terms(text), hash_shingles))
