"""Task-local top-k search for a batch of users over a bounded set of movies.

Movies are scanned in descending radius order (see ``bounds``), so a user's search stops at the
first movie whose score bound is too low for their top k. Until then, movies are prefiltered in
single precision with a margin for rounding error; only those that pass are scored exactly.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.model.arrays import to_matrix
from reelwise.model.bounds import lengths, find_tightest_bound

# Scores are computed in panels (matrix blocks) sized to fit the CPU cache.
_PANEL_USERS = 1_024
_PANEL_MOVIES = 512
_MAX_PANEL_MOVIES = 8_192
_LANES = 32
_SPARSE_HIT_THRESHOLD = 0.25
_MOST_PENDING = 500_000


class CandidateIndex:
    """A reusable index of movies for finding each user's top ``k``."""

    def __init__(self, movies: pa.Table, rank: int, k: int) -> None:
        self.movies, self.rank, self.k = movies, rank, k
        self.shelf: _SortedMovies | None = None

    def best_for(self, users: pa.Table) -> pa.ChunkedArray:
        """Return each user's top-k recommendations.

        Two columns of ``users`` are optional: movies in ``seen`` are always excluded, and movies
        scoring below ``to_beat`` may be pruned.
        """
        self.shelf = self.shelf or _SortedMovies(self.movies, users, self.rank, self.k)
        batches = users.combine_chunks().to_batches(max_chunksize=_PANEL_USERS)
        return pa.chunked_array(
            [_TopKSearch(self.shelf, batch).run() for batch in batches]
        )


class _SortedMovies:
    """Movies in search order. The order is valid for any user but optimized for ``users``."""

    def __init__(self, movies: pa.Table, users: pa.Table, rank: int, k: int) -> None:
        ids = movies["movie_id"].to_numpy()
        vectors = to_matrix(movies["features"], rank)
        self.bound = find_tightest_bound(to_matrix(users["features"], rank), vectors)
        radii = self.bound.radii(vectors)
        order = np.lexsort((ids, -radii))
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.radii = radii[order]
        self.lengths = lengths(self.vectors)
        self.rank, self.k = rank, k
        self.by_id = np.argsort(self.ids)
        # For each movie, count the movies with an identical vector that win the tie-break.
        positions = np.arange(len(ids))
        is_run_start = (self.vectors != np.roll(self.vectors, 1, axis=0)).any(axis=1)
        is_run_start |= self.radii != np.roll(self.radii, 1)
        self.copies_ahead = positions - np.maximum.accumulate(positions * is_run_start)
        self._shrunk: dict[int, tuple[np.ndarray, float]] = {}

    def panels(self) -> Iterator[slice]:
        """Yield movie slices of increasing size, since fewer users stay active later in a scan."""
        start = 0
        while start < len(self.ids):
            width = min(
                _MAX_PANEL_MOVIES, _PANEL_MOVIES * max(1, start // (2 * _PANEL_MOVIES))
            )
            yield slice(start, start + width)
            start += width

    def shrunk(self, panel: slice) -> tuple[np.ndarray, float]:
        """Return a panel's vectors divided by their maximum norm, as float32, and that norm."""
        if panel.start not in self._shrunk:
            max_norm = self.lengths[panel].max()
            self._shrunk[panel.start] = (self.vectors[panel] / max_norm).astype(
                np.float32
            ), max_norm
        return self._shrunk[panel.start]


class _Entries(NamedTuple):
    """Candidates as parallel arrays of user indices, movie indices and scores or upper bounds."""

    user: np.ndarray
    movie: np.ndarray
    score: np.ndarray

    def take(self, indexer: np.ndarray) -> Self:
        return self._make(values[indexer] for values in self)


class _TopKSearch:
    """A top-k search over the candidate movies for one batch of users."""

    def __init__(self, movies: _SortedMovies, users: pa.RecordBatch) -> None:
        self.movies = movies
        self.vectors = to_matrix(users["features"], movies.rank)
        self.lengths = lengths(self.vectors)
        self.directions = (self.vectors / self.lengths[:, None]).astype(np.float32)
        self.margin = (movies.rank + 4) * float(np.finfo(np.float32).eps)
        self.seen = self.seen_by = np.empty(0, int)
        if "seen" in users.schema.names:
            seen_ids = pc.list_flatten(users["seen"]).to_numpy()
            self.seen = movies.by_id[
                np.searchsorted(movies.ids, seen_ids, sorter=movies.by_id)
            ]
            self.seen_by = pc.list_parent_indices(users["seen"]).to_numpy()
        self.useful_ties = movies.k + np.bincount(
            self.seen_by, minlength=users.num_rows
        )
        # Per user, score lower bounds for k distinct movies; the smallest is the pruning threshold.
        self.leaders = np.full((users.num_rows, movies.k), -np.inf)
        if "to_beat" in users.schema.names:
            self.leaders[:] = users["to_beat"].to_numpy()[:, None]
        self.bar = self.leaders[:, 0]
        self.is_zero = ~self.vectors.any(axis=1)
        self.pending = [self._lowest_ids()]

    def _lowest_ids(self) -> _Entries:
        """Return the lowest-id unseen movies for zero-vector users, for whom all scores tie."""
        count = len(self.movies.ids)
        user = np.arange(len(self.vectors)).repeat(
            self.is_zero * self.useful_ties.clip(max=count)
        )
        movie = self.movies.by_id[np.arange(len(user)) - np.searchsorted(user, user)]
        seen = (self.seen_by * count + self.seen)[self.is_zero[self.seen_by]]
        return _Entries(user, movie, np.zeros(len(user))).take(
            ~np.isin(user * count + movie, seen)
        )

    def run(self) -> pa.ListArray:
        movies = self.movies
        intercept, slope = movies.bound.lines(self.vectors)
        for panel in movies.panels():
            can_improve = (
                intercept + slope * movies.radii[panel.start] >= self.bar
            ) & ~self.is_zero
            if not can_improve.any():
                break
            is_active = can_improve & (
                movies.copies_ahead[panel].min() < self.useful_ties
            )
            chunk_size = max(
                1, _PANEL_USERS * _PANEL_MOVIES // (panel.stop - panel.start)
            )
            chunk_ids = (is_active.cumsum() - 1) // chunk_size
            for chunk_id in range(chunk_ids[-1] + 1):
                self._screen(panel, is_active & (chunk_ids == chunk_id))
                if sum(len(entries.user) for entries in self.pending) > _MOST_PENDING:
                    self.pending = [self._best_pending()]
        user, movie, score = self._best_pending()
        offsets = np.searchsorted(user, np.arange(len(self.vectors) + 1)).astype(
            np.int32
        )
        entries = pa.StructArray.from_arrays(
            [movies.ids[movie], score], ["movie_id", "prediction"]
        )
        return pa.ListArray.from_arrays(offsets, entries)

    def _screen(self, panel: slice, is_active: np.ndarray) -> None:
        """Update the active users' thresholds from a panel and queue movies that may meet them."""
        active, (scaled_vectors, max_norm) = np.flatnonzero(
            is_active
        ), self.movies.shrunk(panel)
        score_bound = self.lengths[active] * max_norm
        # One row per movie and one column per active user, normalized by that user's score bound.
        scores = scaled_vectors @ self.directions[active].T
        scores[self.movies.copies_ahead[panel] >= self.useful_ties[active].max()] = (
            -np.inf
        )
        masked = (
            (self.seen >= panel.start)
            & (self.seen < panel.stop)
            & is_active[self.seen_by]
        )
        scores[
            self.seen[masked] - panel.start, active.searchsorted(self.seen_by[masked])
        ] = -np.inf

        num_lanes = _LANES if len(scores) % _LANES == 0 else len(scores)
        lane_max = scores.reshape(len(scores) // num_lanes, num_lanes, len(active)).max(
            axis=0
        )
        panel_max = lane_max.max(axis=0)
        improved = panel_max * score_bound > self.bar[active]
        lower_bounds = (lane_max.T[improved] - self.margin) * score_bound[
            improved, None
        ]
        merged = np.sort(np.hstack([self.leaders[active[improved]], lower_bounds]))
        self.leaders[active[improved]] = merged[:, -self.movies.k :]

        # Normalized scores are >= -1, so a user with no threshold yet keeps every unmasked movie.
        cutoff = np.maximum(self.bar[active] / score_bound - self.margin, -2).astype(
            np.float32
        )
        hits = np.flatnonzero(panel_max >= cutoff)
        if len(hits) < _SPARSE_HIT_THRESHOLD * len(active):
            active = active[hits]
            score_bound = score_bound[hits]
            cutoff = cutoff[hits]
            scores = scores.take(hits, axis=1)
        row, column = np.divmod(np.flatnonzero(scores >= cutoff), len(active))
        upper_bounds = (scores[row, column] + self.margin) * score_bound[column]
        self.pending.append(_Entries(active[column], panel.start + row, upper_bounds))

    def _best_pending(self) -> _Entries:
        """Return each user's top ``k`` pending entries in order, breaking ties by lower movie id.

        Scores are summed term by term, as in ``dot``, so identical vectors tie exactly.
        """
        entries = _Entries._make(map(np.concatenate, zip(*self.pending)))
        user, movie, _ = entries.take(entries.score >= self.bar[entries.user])
        score = sum((self.vectors[user] * self.movies.vectors[movie]).T)
        ranked = _Entries(user, movie, score).take(
            np.lexsort((self.movies.ids[movie], -score, user))
        )
        positions = np.arange(len(user)) - np.searchsorted(ranked.user, ranked.user)
        return ranked.take(positions < self.movies.k)
