"""Hyperparameters for alternating least squares (ALS) training."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from reelwise.model.factors import DEFAULT_RANK


@dataclass(frozen=True)
class AlsSettings:
    """Settings for explicit-feedback, non-negative ALS with regularization scaled by rating count.

    The defaults match the model served by the app. ``blocks`` is the number of tasks per training
    step. Like the seed, it affects the fitted vectors, so it is never adjusted automatically. On a
    cluster, use one block for every few million ratings.
    """

    rank: int = DEFAULT_RANK
    max_iter: int = 8
    reg_param: float = 0.14
    seed: int = 432
    blocks: int = 8

    def __post_init__(self) -> None:
        if min(self.rank, self.max_iter, self.reg_param, self.blocks) <= 0:
            raise ValueError(f"All settings but the seed must be positive: {self}.")


SERVING_SETTINGS = AlsSettings()
NEW_USER_SETTINGS = AlsSettings(rank=10, max_iter=50, reg_param=0.15)
# Grid search fits many models concurrently, so each needs fewer tasks.
SEARCH_SETTINGS = AlsSettings(blocks=2)


def build_settings_grid(
    ranks: Sequence[int] = (5, 10, 12, 15, 20),
    max_iters: Sequence[int] = (4, 6, 8),
    reg_params: Sequence[float] = (0.10, 0.12, 0.14, 0.16),
    seed: int = SEARCH_SETTINGS.seed,
    blocks: int = SEARCH_SETTINGS.blocks,
) -> tuple[AlsSettings, ...]:
    """Return settings for every combination of the given hyperparameter values."""
    combinations = product(ranks, max_iters, reg_params)
    return tuple(AlsSettings(*values, seed, blocks) for values in combinations)


SEARCH_GRID = build_settings_grid()
