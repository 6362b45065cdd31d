"""Text statistics (counts and ratios), computed as Spark expressions without a shuffle."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelwise.functions.once import bound, evaluate_once, expand_struct_once

REPEAT_WINDOW = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_COUNTED_CHARACTERS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_stops": r"[.,]",
}


def with_counts(docs: DataFrame, flagged_terms: Sequence[str] = ()) -> DataFrame:
    """Add count columns computed over the full ``text``; all are zero for null text.

    - ``n_words`` (split on ASCII whitespace), ``n_distinct_words`` and total ``word_chars``;
    - ``n_symbols``, ``n_capitals``, ``n_digits`` and ``n_stops``, which count characters;
    - ``n_lines``, the non-blank lines, and ``n_dup_lines``, those that duplicate an earlier line;
    - ``n_repeat_words``, the words covered by any 8-gram that occurs more than once in the text;
    - ``n_flagged``, the letter sequences that start with one of the lowercase ``flagged_terms``.
    """
    text = coalesce("text", lit(""))
    words = col("_words")
    lines = col("_lines")
    terms_pattern = "|".join(map(re.escape, flagged_terms))
    n_flagged = regexp_count(lower(text), lit(rf"(?<!\p{{L}})(?:{terms_pattern})"))
    counts = {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "word_chars": length(array_join(words, "")),
        **{
            name: regexp_count(text, lit(pattern))
            for name, pattern in _COUNTED_CHARACTERS.items()
        },
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_flagged": n_flagged if flagged_terms else lit(0),
    }
    counts_struct = struct(
        *[value.cast("bigint").alias(name) for name, value in counts.items()]
    )
    return (
        docs.withColumn(
            "_words", evaluate_once(regexp_extract_all(text, lit(_WORD_PATTERN), 0))
        )
        .withColumn(
            "_lines",
            F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
        )
        .select(*docs.columns, expand_struct_once(counts_struct))
    )


def quality_statistics() -> dict[str, Column]:
    """Return the named statistics available to quality rules, based on ``with_counts`` columns."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "stops_per_word": ratio("n_stops", "n_words"),
        "chars_per_word": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "flagged_terms": col("n_flagged"),
        "words": col("n_words"),
    }


def extract_terms(text: Column) -> Column:
    """Extract all sequences of consecutive letters from the lowercased text."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _count_repeated_words(words: Column) -> Column:
    ngram_count = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(1), ngram_count)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def build_ngram_entry(start: Column) -> Column:
        return struct(
            array_join(get_ngram(start), " ").alias("words"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_ngrams, index - 1)
            next_entry = get(sorted_ngrams, index + 1)
            return entry.words.eqNullSafe(prev_entry.words) | entry.words.eqNullSafe(
                next_entry.words
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(sorted_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(sorted_starts, index - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(sorted_starts, count_new_words),
            lit(0),
            lambda total, n: total + n,
        )

    # Most texts have no duplicate n-grams, so check the hashes first to avoid sorting strings.
    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    exact_count = bound(
        bound(sort_array(transform(starts, build_ngram_entry)), find_duplicate_starts),
        count_covered_words,
    )
    return (
        when(ngram_count < 2, 0)
        .when(size(array_distinct(hashes)) == ngram_count, 0)
        .otherwise(exact_count)
    )
