"""Bulk substring search over titles, implemented as an equi-join on n-grams.

A title that contains a term also contains all of its n-grams. Each term therefore uses one n-gram,
its anchor, as the join key and is checked only against titles with that n-gram. The candidate that
occurs in the fewest titles is chosen, so a common word in a term does not cause a join explosion.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract_all,
    shiftright,
    struct,
    when,
)

from reelwise.operators.joins import filter_by_keys, skew_join
from reelwise.workspace import checkpointed

# A term's anchor n-gram uses the largest of these lengths that fits in the term.
_NGRAM_LENGTHS = (8, 4, 2, 1)


def _extract_ngrams(text: Column) -> Column:
    """Return the distinct character n-grams of ``text`` for all of ``_NGRAM_LENGTHS``."""
    patterns = [f"(?s)(?=(.{{{length}}}))." for length in _NGRAM_LENGTHS]
    ngram_arrays = [regexp_extract_all(text, lit(pattern)) for pattern in patterns]
    return array_distinct(concat(*ngram_arrays))


def _candidate_anchor_ngrams(term: Column) -> Column:
    """Return the n-grams at the start, middle and end of a term."""
    length = coalesce(*[when(F.length(term) >= n, n) for n in _NGRAM_LENGTHS])
    max_offset = F.length(term) - length
    offsets = (lit(0), shiftright(max_offset, 1), max_offset)
    return array_distinct(
        array(*[term.substr(offset + 1, length) for offset in offsets])
    )


def match_terms(terms: DataFrame, catalog: DataFrame, text_col: Column) -> DataFrame:
    """Pair each ``catalog`` row with every ``term`` that its ``text_col`` contains.

    Terms must be distinct and non-null; an empty term matches every row. Both inputs are read more
    than once and should be stored or checkpointed.
    """
    term = col("term")
    term_ngrams = terms.filter(term != "").withColumn(
        "piece", explode(_candidate_anchor_ngrams(term))
    )
    title_ngrams = catalog.select(
        "movie_id", explode(_extract_ngrams(text_col)).alias("piece")
    )
    postings = checkpointed(filter_by_keys(title_ngrams, term_ngrams, ["piece"]))
    title_count = coalesce("count", lit(0))
    anchors = (
        skew_join(term_ngrams, postings.groupBy("piece").count(), ["piece"], "left")
        .groupBy("term")
        .agg(F.min(struct(title_count, "piece"))["piece"].alias("piece"))
    )
    candidates = skew_join(postings, anchors, ["piece"])
    matches = skew_join(candidates, catalog, ["movie_id"]).filter(
        text_col.contains(term)
    )
    has_empty_term = terms.filter(term == "").exists()
    empty_term_matches = catalog.filter(has_empty_term).select(
        lit("").alias("term"), "*"
    )
    return empty_term_matches.unionByName(matches.drop("piece"))
