"""Tests for URL filter rules and the URL classifier's language models. All URLs are synthetic."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reelwise.llm import markov, queries
from reelwise.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    fit_url_classifier,
    generate_weak_labels,
)
from tests.building import make_df
from tests.llm.brute_force import lowercase_ascii
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    read_columns,
    create_df_with_conflicting_columns,
)

EXAMPLE_SCHEMA = "url string, verdict string"


def _generate_labeled_urls(seed: int, count: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    words = {
        ALLOW: "news wiki docs river park".split(),
        BLOCK: "win4u xx bets p1lls cash".split(),
    }
    verdicts = rng.choices([ALLOW, BLOCK], [3, 1], k=count)
    return [
        (
            f"http://{'-'.join(rng.choices(words[v], k=2))}.example/{rng.randrange(10**6)}",
            v,
        )
        for v in verdicts
    ]


def _compute_reference_scores(
    examples: list[tuple[str, str]], texts: list[str | None]
) -> list[float]:
    """Compute reference scores from two order-4 Markov models, one symbol at a time."""

    def extract_transitions(text: str | None) -> list:
        padded = ["edge"] * 4 + [*(text or "").encode(), "edge"]
        return [
            (padded[end], [tuple(padded[end - order : end]) for order in range(5)])
            for end in range(4, len(padded))
        ]

    transition_counts = defaultdict(Counter)
    for text, verdict in examples:
        for symbol, contexts in extract_transitions(text):
            for context in contexts:
                transition_counts[verdict, context][symbol] += 1

    def log_probability(
        verdict: str, symbol: int | str, contexts: list[tuple]
    ) -> float:
        probability = 1 / 257
        for counts in filter(
            None, (transition_counts[verdict, context] for context in contexts)
        ):
            backoff_weight = 8 * len(counts)
            probability = (counts[symbol] + backoff_weight * probability) / (
                counts.total() + backoff_weight
            )
        return np.log(probability)

    return [
        np.mean(
            [
                log_probability(BLOCK, *step) - log_probability(ALLOW, *step)
                for step in transitions
            ]
        )
        for transitions in map(extract_transitions, texts)
    ]


def test_longest_matching_rule_takes_precedence(spark, corpus):
    verdicts = {
        row.page_id: row for row in queries.url_verdicts(spark, corpus).collect()
    }
    pages = read_columns(corpus, "pages", "page_id", "url")
    assert len(verdicts) == len(pages)
    for page_id, url in pages:
        host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        host, path, actual = lowercase_ascii(host), slash + rest, verdicts[page_id]
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        }
        rule = max(matching_rules, key=len, default=None)
        model_verdict = (
            BLOCK if actual.block_probability > 0.9 and host + path else ALLOW
        )
        assert actual[1:5] == (
            host,
            path,
            rule,
            matching_rules.get(rule, model_verdict),
        )


def test_classifier_is_accurate_and_calibrated_on_unseen_urls(spark):
    rng = random.Random(0)
    noisy_examples = [
        (url, rng.choice([ALLOW, BLOCK]) if rng.random() < 0.1 else verdict)
        for url, verdict in _generate_labeled_urls(1, 4_000)
    ]
    classifier = fit_url_classifier(
        make_df(spark, EXAMPLE_SCHEMA, [*noisy_examples, (None, ALLOW), ("x", None)])
    )
    pages_df = create_df_with_conflicting_columns(
        spark, _generate_labeled_urls(2, 500), "url string, truth string"
    )
    rows = filter_urls(pages_df, [], classifier, block_above=0.5).collect()
    assert np.mean([row.verdict == row.truth for row in rows]) > 0.98
    for true_label, block_rate in ((ALLOW, 0.05), (BLOCK, 0.95)):
        probabilities = [
            row.block_probability for row in rows if row.truth == true_label
        ]
        assert np.mean(probabilities) == pytest.approx(block_rate, abs=0.07)
    assert_conflicting_columns_preserved(rows)

    overridden_df = filter_urls(pages_df, [UrlRule(ALLOW, "example")], classifier)
    assert {row.verdict for row in overridden_df.collect()} == {ALLOW}


def test_weak_labels_block_spam_without_generalizing_path_rule_to_domain(spark):
    def make_urls_df(hosts: list[str], count: int):
        rng = random.Random(count)
        paths = (
            f"{rng.choice(['de', 'en', 'es'])}/{number}" for number in range(count)
        )
        urls = [(f"http://{rng.choice(hosts)}.example.com/{path}",) for path in paths]
        return make_df(spark, "url string", urls)

    rules = [UrlRule(BLOCK, "example.com", "/de/")]
    train_df = make_urls_df(
        [*["river-news", "alphabet", "garden"] * 3, "casino-bonus", "best-pills"], 3_000
    )
    classifier = fit_url_classifier(generate_weak_labels(train_df, rules))
    test_df = make_urls_df(["alphabet", "garden-news", "bestcasinobonus"], 200)
    classified_rows = (
        filter_urls(test_df, rules, classifier).filter("rule IS NULL").collect()
    )
    assert {(row.host.split(".")[0], row.verdict) for row in classified_rows} == {
        ("alphabet", ALLOW),
        ("garden-news", ALLOW),
        ("bestcasinobonus", BLOCK),
    }


@pytest.mark.parametrize("max_grams", [0, 300, 10**6])
def test_probabilities_sum_to_one_at_any_pruning_level(spark, max_grams):
    examples_df = make_df(spark, EXAMPLE_SCHEMA, _generate_labeled_urls(3, 200))
    train_df = examples_df.selectExpr("url AS text", f"verdict = '{BLOCK}' AS rejected")
    models = markov.fit_models(train_df, order=3, max_grams=max_grams)
    assert len(models.accepted.grams) + len(models.rejected.grams) <= max_grams
    for context in (b"", b"http://wi", b"unseen"):
        texts = pa.array([context + bytes([byte]) for byte in range(256)] + [context])
        ngrams, offsets = markov._extract_ngrams(texts, 3)
        next_symbol_probs = models.accepted.probabilities(ngrams)[
            offsets[:-1] + len(context)
        ]
        assert next_symbol_probs.min() > 0 and next_symbol_probs.sum() == pytest.approx(
            1
        )


@pytest.mark.parametrize("max_grams", [0, 1_000, 10**6])
def test_scores_use_all_ngrams_regardless_of_in_memory_limit(
    spark, as_if_large, max_grams
):
    examples = [*_generate_labeled_urls(4, 200), ("http://seen-once.example/ñ", BLOCK)]
    train_df = make_df(spark, EXAMPLE_SCHEMA, examples)
    train_df = train_df.selectExpr("url AS text", f"verdict = '{BLOCK}' AS rejected")
    models = markov.fit_models(train_df, max_grams=max_grams)
    assert len(models.accepted.grams) + len(models.rejected.grams) <= max_grams

    texts = [url for url, _ in examples[-20:] * 2 + _generate_labeled_urls(5, 20)]
    texts += [None, "", "QQQQQQ", "seen-once" * 500]
    texts_df = make_df(spark, "id int, text string", enumerate(texts))
    scored_df = markov.with_scores(texts_df, models)
    assert scored_df.columns == ["id", "text", "score"]
    actual = sorted(scored_df.collect())
    assert [row.text for row in actual] == texts
    assert [row.score for row in actual] == pytest.approx(
        _compute_reference_scores(examples, texts), abs=1e-9
    )
    assert not markov.with_scores(texts_df.limit(0), models).collect()
