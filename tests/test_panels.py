"""Tests for top-k searches that must scan a large part of the catalog."""

import numpy as np
import pyarrow as pa

from reelwise.model import candidates
from reelwise.model.arrays import to_list_array


def test_small_user_batch_scans_large_catalog_in_few_iterations(monkeypatch):
    rng = np.random.default_rng(4)
    original_screen = candidates._TopKSearch._screen
    calls = []
    users = rng.normal(size=(70, 20))
    movies = rng.normal(size=(60_000, 20))
    movies /= np.linalg.norm(movies, axis=1, keepdims=True)
    monkeypatch.setattr(
        candidates._TopKSearch,
        "_screen",
        lambda *args: calls.append(original_screen(*args)),
    )
    movie_table = pa.table(
        {"movie_id": np.arange(len(movies)), "features": to_list_array(movies)}
    )
    recs = candidates.CandidateIndex(movie_table, 20, 5).best_for(
        pa.table({"features": to_list_array(users)})
    )
    actual = [
        [entry["movie_id"] for entry in user_recs] for user_recs in recs.to_pylist()
    ]
    assert actual == np.argsort(-users @ movies.T)[:, :5].tolist()
    assert len(calls) < 30
