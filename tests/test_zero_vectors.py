"""Tests for users with an all-zero factor vector, for whom every movie has the same score."""

import numpy as np
import pyarrow as pa
import pytest

from reelwise.model import candidates, ranking, shards
from reelwise.model.arrays import to_list_array
from reelwise.operators.lists import flatten_lists
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.test_ranking import _model, _brute_force_top_k, _generate_vectors


def test_zero_vector_users_get_lowest_unseen_ids_without_scoring(monkeypatch):
    monkeypatch.setattr(
        candidates._TopKSearch, "_screen", lambda *_: pytest.fail("A panel was read.")
    )
    movie_table = pa.table(
        {
            "movie_id": np.arange(2_000),
            "features": to_list_array(_generate_vectors(2_000, 1)),
        }
    )
    seen = [None, [0, 2], list(range(1_999))]
    user_table = pa.table({"features": to_list_array(np.zeros((3, 4))), "seen": seen})
    recs = candidates.CandidateIndex(movie_table, 4, 3).best_for(user_table).to_pylist()
    assert [[entry["movie_id"] for entry in entries] for entries in recs] == [
        [0, 1, 2],
        [1, 3, 4],
        [1999],
    ]


def test_zero_vector_users_skip_all_shards_of_large_catalog(spark, monkeypatch):
    monkeypatch.setattr(
        shards, "_rank_visits", lambda *_: pytest.fail("A shard was visited.")
    )
    users = np.zeros((3, 4))
    movies = _generate_vectors(900, 2)
    seen = {(1, 0), (1, 3)}
    seen_df = make_df(spark, "user_id bigint, movie_id bigint", seen)
    limits = ranking.RankingLimits(broadcast_values=600)
    recs = ranking.recommend(_model(spark, users, movies), 5, seen_df, limits)
    assert_rows_equal(flatten_lists(recs), _brute_force_top_k(users, movies, 5, seen))
