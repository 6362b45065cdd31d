"""Tests for substring search, catalog filtering and pagination."""

import itertools
import random

import pytest
from pyspark.sql.functions import col

from reelwise.operators import browse
from reelwise.operators.search import match_terms
from tests.building import timestamp_at, make_df
from tests.comparing import assert_rows_equal

TITLE_SCHEMA = "movie_id bigint, title string, genres array<string>"


def test_substring_join_matches_brute_force(spark, as_if_large):
    rng = random.Random(3)
    titles = [
        "".join(rng.choices("ab🎬\n", [6, 6, 1, 1], k=rng.randrange(30)))
        for _ in range(80)
    ]
    terms = {
        title[start:end]
        for title in titles[:12]
        for start in (0, 3)
        for end in range(22)
    }
    terms |= {term + "b" for term in terms} | {"c"}
    matches_df = match_terms(
        make_df(spark, "term string", [(term,) for term in terms]),
        make_df(spark, "movie_id bigint, title string", enumerate(titles)),
        col("title"),
    )
    all_pairs = itertools.product(terms, enumerate(titles))
    assert_rows_equal(
        matches_df,
        [
            (term, movie_id, title)
            for term, (movie_id, title) in all_pairs
            if term in title
        ],
    )


@pytest.mark.parametrize(
    ("genre", "search_text", "either", "both"),
    [
        (None, None, [1, 2], [1, 2]),
        ("sci-fi", None, [1], [1]),
        ("sci", None, [], []),
        ("Drama", None, [], []),
        (None, "WIDGET", [1], [1]),
        (None, "red widget", [], [1]),
        (None, "!!", [1, 2], [1, 2]),
        ("drama", "CAFÉ", [1, 2], [2]),
    ],
)
def test_filters_catalog_by_genre_and_search_text(
    spark, genre, search_text, either, both
):
    catalog_df = make_df(
        spark,
        TITLE_SCHEMA,
        [(1, "Red Widget", ["sci-fi", "drama"]), (2, "Café", ["drama"])],
    )
    for match_mode, expected in (
        (browse.GENRE_OR_TITLE, either),
        (browse.GENRE_AND_TITLE, both),
    ):
        matches_df = browse.filter_catalog(catalog_df, genre, search_text, match_mode)
        assert sorted(row.movie_id for row in matches_df.collect()) == expected


def test_pagination_returns_each_match_once(spark):
    movies_df = spark.range(17, 0, -1).toDF("movie_id")
    pages = [
        [row.movie_id for row in browse.paginate(movies_df, n).collect()]
        for n in range(5)
    ]
    assert pages == [[], list(range(1, 9)), list(range(9, 17)), [17], []]
    assert browse.paginate(movies_df, 2**31 - 1).isEmpty()
    assert_rows_equal(browse.count_matches(movies_df), [(17, 3)])


def test_pagination_handles_large_offsets(spark):
    page_df = browse.paginate(spark.range(200_000, 0, -1).toDF("movie_id"), 20_000)
    assert [row.movie_id for row in page_df.collect()] == list(range(159_993, 160_001))


def test_unpacks_only_requested_pages_for_any_range_size(
    spark, as_if_large, monkeypatch
):
    movies = [
        (n, f"Film {n % 7}", ["drama", "war"][: 1 + (n % 3 == 0)]) for n in range(200)
    ]
    filters = [(None, None), ("war", None), ("war", "3"), (None, "5"), ("none", None)]
    cases = list(enumerate(itertools.product(filters, (0, 1, 2, 9, 25))))
    requests = [
        (n, timestamp_at(0), None, "movies", *criteria, page)
        for n, (criteria, page) in cases
    ]
    expected = []
    for n, ((genre, text), page) in cases:
        matches = [m for m in movies if genre in (None, *m[2]) and (text or "") in m[1]]
        ranked_matches = enumerate(matches, 1)
        expected += [
            (n, p, None, *m[:2], len(matches))
            for p, m in ranked_matches
            if (p + 7) // 8 == page
        ]

    original_requested_pages = browse._requested_pages
    row_counts = []

    def spy_requested_pages(*args):
        row_counts.append((df := original_requested_pages(*args)).count())
        return df

    monkeypatch.setattr(browse, "_requested_pages", spy_requested_pages)
    inputs = make_df(spark, "browse_requests", requests), make_df(
        spark, TITLE_SCHEMA, movies
    )
    assert_rows_equal(
        browse.serve_requests(*inputs, browse.GENRE_AND_TITLE, range_movies=11),
        expected,
    )
    assert row_counts == [len(expected)]
