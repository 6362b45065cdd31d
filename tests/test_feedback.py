"""Tests for stored ratings with incremental, late-arriving and duplicate feedback events."""

import random

import pytest

from reelwise.operators.feedback import classify_event_outcomes
from tests.building import timestamp_at, make_df
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def log() -> list[tuple]:
    """Return rating events in arrival order, skewed toward one (user, movie) key."""
    rng = random.Random(5)
    return [
        (
            event_id,
            timestamp_at(rng.randrange(40)),
            *rng.choice([(1, 1), (1, 1), (rng.randrange(6), rng.randrange(6))]),
            rng.choice([None, 0, 1, 2, 3, 4, 5]),
            rng.choice(["add", "update", "update", "update"]),
        )
        for event_id in range(300)
    ]


def _replay_events(events: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Apply events in event-time order and return the final ratings and each event's outcome."""
    ratings, outcomes = {}, []
    for event_id, _, *key, rating, op in sorted(
        events, key=lambda event: (event[1], event[0])
    ):
        previous = ratings.get(tuple(key))
        if not rating:
            outcomes.append((event_id, "rejected", None))
        elif previous or op == "add":
            outcomes.append(
                (event_id, "overwritten" if previous else "inserted", previous)
            )
            ratings[tuple(key)] = rating
        else:
            outcomes.append((event_id, "ignored", None))
    return [(*key, rating) for key, rating in ratings.items()], outcomes


def test_event_outcomes_match_sequential_replay(spark, log, as_if_large):
    assert_rows_equal(
        classify_event_outcomes(make_df(spark, "rating_events", log + log[:50])),
        _replay_events(log)[1],
    )
