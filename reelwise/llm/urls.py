"""URL filtering with allow/block rules and a language model fallback for unmatched URLs."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    exp,
    lit,
    regexp_extract,
    split,
    translate,
    when,
)

from reelwise.functions.draws import hash_bucket
from reelwise.llm.markov import ModelPair, fit_models, with_scores
from reelwise.llm.tables import isolate_unused_columns

ALLOW, BLOCK = "allow", "block"
# Hostname keywords associated with gambling, adult, drug and spam sites.
SUSPECT_WORDS = (
    *("bet", "bets", "betting", "casino", "gambling", "jackpot", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "steroids", "viagra"),
    *("ads", "malware", "phishing", "spam", "warez"),
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_FOLDS = 5
_SCORE_DIGITS = 2


class UrlRule(NamedTuple):
    """A rule that matches URLs by host (including subdomains) and path prefix."""

    verdict: str
    host: str
    path: str = "/"


class UrlClassifier(NamedTuple):
    """A calibrated model pair. The log-odds of blocking are ``slope * score + intercept``."""

    models: ModelPair
    slope: float
    intercept: float


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict`` for each ``url``.

    The host follows the first ``://`` and has its ASCII letters lowercased; the path excludes the
    query and fragment. Both are empty if the URL is null or has no ``://``. Ties in rule length go
    to the first rule listed. If no rule matches, rule and verdict are null. The rules compile to a
    single CASE expression, which is suitable for hundreds of rules.
    """
    urls_df, restore_columns = isolate_unused_columns(pages, "url")
    return restore_columns(
        _with_matching_rule(urls_df, rules), "host", "path", "rule", "verdict"
    )


def generate_weak_labels(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    suspect_words: Sequence[str] = SUSPECT_WORDS,
) -> DataFrame:
    """Return each ``url`` of an unlabelled crawl with a heuristic ``verdict`` for training.

    A URL is blocked if its host contains a suspect word or a rule blocks it, and allowed otherwise.
    Empty URLs are dropped. Training on rule-matched URLs alone is not enough: a rule that blocks
    one path of a domain would teach the models to block the whole domain.
    """
    is_suspect = arrays_overlap(split("host", "[^a-z]+"), lit(list(suspect_words)))
    verdict = when(is_suspect, BLOCK).otherwise(coalesce("verdict", lit(ALLOW)))
    annotated_df = _with_matching_rule(pages.select("url"), rules).filter(
        _model_input_text() != ""
    )
    return annotated_df.select("url", verdict.alias("verdict"))


def fit_url_classifier(examples: DataFrame, order: int = 4) -> UrlClassifier:
    """Fit a classifier on (``url``, ``verdict``) rows, ignoring rows without a verdict.

    The models are trained on 80% of the URLs. The rest calibrate the score with Platt scaling,
    using a histogram whose size is independent of the row count. If the held-out set lacks either
    class, every URL gets a probability of 0.5.
    """
    labelled_df = examples.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        _model_input_text().alias("text"), (col("verdict") == BLOCK).alias("rejected")
    )
    is_held_out = hash_bucket(_FOLDS, "text") == 0
    models = fit_models(labelled_df.filter(~is_held_out), order)
    scored_df = with_scores(labelled_df.filter(is_held_out), models)
    histogram = (
        scored_df.groupBy(F.round("score", _SCORE_DIGITS), "rejected").count().collect()
    )
    return UrlClassifier(
        models, *_calibrate(*np.array(sorted(histogram), float).reshape(-1, 3).T)
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier | None = None,
    block_above: float = 0.9,
) -> DataFrame:
    """Add the ``apply_rules`` columns, the model ``score`` and ``block_probability``.

    A URL that matches no rule is blocked if its probability exceeds ``block_above``, unless both
    its host and path are empty. The default classifier is trained on ``generate_weak_labels`` of
    the pages. Rows are classified independently, so duplicate rows get identical results.
    """
    urls_df, restore_columns = isolate_unused_columns(pages, "url")
    annotated_df = _with_matching_rule(urls_df, rules)
    models, slope, intercept = classifier or fit_url_classifier(
        generate_weak_labels(urls_df, rules)
    )
    probability = 1 / (1 + exp(-slope * col("score") - intercept))
    is_blocked = (col("block_probability") > block_above) & (col("text") != "")
    scored_df = (
        with_scores(annotated_df.withColumn("text", _model_input_text()), models)
        .withColumn("block_probability", probability)
        .withColumn(
            "verdict", coalesce("verdict", when(is_blocked, BLOCK).otherwise(ALLOW))
        )
    )
    return restore_columns(
        scored_df, "host", "path", "rule", "verdict", "score", "block_probability"
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _model_input_text() -> Column:
    return concat(*_parse_host_and_path())


def _with_matching_rule(df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    best_match = when(lit(False), array(lit(""), lit("")))
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        matches_host = (col("host") == host) | col("host").endswith(f".{host}")
        matches_rule = matches_host & col("path").startswith(path)
        best_match = best_match.when(matches_rule, lit([host + path, verdict]))
    parsed_df = df.withColumns(
        dict(zip(("host", "path"), _parse_host_and_path(), strict=True))
    )
    return parsed_df.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def _calibrate(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept with Newton's method. Label smoothing keeps them finite."""
    num_blocked = counts @ labels
    num_allowed = counts @ (1 - labels)
    if not num_blocked or not num_allowed:
        return 0.0, 0.0
    targets = np.where(
        labels > 0, (num_blocked + 1) / (num_blocked + 2), 1 / (num_allowed + 2)
    )
    inputs = np.column_stack([scores, np.ones(len(scores))])
    weights = counts / counts.sum()

    def loss(coefs: np.ndarray) -> float:
        return weights @ (np.logaddexp(0, inputs @ coefs) - targets * (inputs @ coefs))

    coefs = np.zeros(2)
    for _ in range(100):
        predicted = np.exp(-np.logaddexp(0, -inputs @ coefs))
        hessian = inputs.T * (
            weights * predicted * (1 - predicted)
        ) @ inputs + 1e-12 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (weights * (predicted - targets)))
        coefs = min((coefs - step / 2**halvings for halvings in range(8)), key=loss)
    return float(coefs[0]), float(coefs[1])
