"""An upper bound on a user's scores that requires only one scalar per movie.

For any centre ``c`` and invertible ``A``, the score ``u'm`` is ``u'c + (A'u)'(inv(A)(m - c))``, and
so at most ``u'c + |A'u| |inv(A)(m - c)|``. The last norm is the movie's radius. The bound holds for
any choice of ``c`` and ``A``; fitting them to a sample only tightens it.
"""

import numpy as np

SAMPLE_VECTORS = 4_096
# Keeps the axes well conditioned, so that rounding error stays far below the tolerance.
_MOMENT_REGULARIZATION = 1e-5
_ROUNDING_TOLERANCE = 1e-9
_CENTER_OFFSETS = (0, 1, 2, 4, 8, 16)
_TRIAL_USERS = 128


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, clamped above zero to avoid division by zero."""
    return np.maximum(np.linalg.norm(vectors, axis=1), 1e-100)


def _sample_vectors(vectors: np.ndarray, size: int = SAMPLE_VECTORS) -> np.ndarray:
    return vectors[:: max(1, len(vectors) // size)]


def _second_moment_matrix(vectors: np.ndarray) -> np.ndarray:
    moments = vectors.T @ vectors
    return moments / (np.trace(moments) or 1) + _MOMENT_REGULARIZATION * np.eye(
        len(moments)
    )


def _matrix_power(matrix: np.ndarray, exponent: float) -> np.ndarray:
    eigvals, eigvecs = np.linalg.eigh(matrix)
    return eigvecs * eigvals**exponent @ eigvecs.T


class ScoreBound:
    """A score upper bound in a basis that balances the second moments of users and movies.

    When centred on the mean movie, universally disliked movies have as large a radius as
    universally liked ones. ``centre_offset`` shifts the centre towards the disliked movies, in
    standard deviations.
    """

    def __init__(
        self, users: np.ndarray, movies: np.ndarray, centre_offset: float = 0
    ) -> None:
        users = _sample_vectors(users)
        movies = _sample_vectors(movies)
        directions = users / lengths(users)[:, None]
        count = max(1, len(movies))
        mean = movies.sum(axis=0) / count
        affinity = (movies - mean) @ directions.sum(axis=0)
        deviation = (
            affinity
            @ (movies - mean)
            / (np.linalg.norm(affinity) * np.sqrt(count) or 1)
        )
        self.centre = mean - centre_offset * deviation
        user_moments = _second_moment_matrix(directions)
        root = _matrix_power(user_moments, 0.5)
        inverse_root = _matrix_power(user_moments, -0.5)
        joint_root = _matrix_power(
            root @ _second_moment_matrix(movies - self.centre) @ root, 0.5
        )
        eigvals, eigvecs = np.linalg.eigh(inverse_root @ joint_root @ inverse_root)
        self.user_axes = eigvecs * np.sqrt(eigvals)
        self.movie_axes = eigvecs / np.sqrt(eigvals)

    def radii(self, movies: np.ndarray) -> np.ndarray:
        """Return each movie's distance from the centre in the transformed space."""
        return lengths((movies - self.centre) @ self.movie_axes)

    def lines(self, users: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each user's coefficients for the bound ``score <= intercept + slope * radius``."""
        intercept = users @ self.centre + _ROUNDING_TOLERANCE * lengths(
            users
        ) * np.linalg.norm(self.centre)
        return intercept, lengths(users @ self.user_axes) * (1 + _ROUNDING_TOLERANCE)


def find_tightest_bound(users: np.ndarray, movies: np.ndarray) -> ScoreBound:
    """Return the bound that prunes the most sampled movies, given sampled users' top scores."""
    trial_users, movies = _sample_vectors(users, _TRIAL_USERS), _sample_vectors(movies)
    top_scores = (trial_users @ movies.T).max(axis=1, initial=-np.inf)

    def count_pruned(bound: ScoreBound) -> int:
        intercept, slope = bound.lines(trial_users)
        return np.searchsorted(
            np.sort(bound.radii(movies)), (top_scores - intercept) / slope
        ).sum()

    return max(
        (ScoreBound(users, movies, offset) for offset in _CENTER_OFFSETS),
        key=count_pruned,
    )
