"""Non-negative ridge regression for stacks of small problems, as solved inside a task.

Stacks are given and returned with one problem after the other. In between the problems lie along
the last axis, so that each step of arithmetic covers all of them.
"""

import numpy as np

_GREEDY_ATTEMPTS, _MOST_ATTEMPTS = 12, 5_000
_TOLERANCE = 1e-11
_SMALL_BATCH_THRESHOLD = 100


def _solve_cholesky(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Solve ``Ax = b`` by Cholesky's method; for many problems that beats a LAPACK call each."""
    if b.shape[1] < _SMALL_BATCH_THRESHOLD:
        return np.linalg.solve(a.T, b.T[:, :, None])[:, :, 0].T
    upper, x = np.empty(a.shape), np.empty(b.shape)
    for i in range(len(b)):
        row = a[i, i:] - np.einsum("jn,jkn->kn", upper[:i, i], upper[:i, i:])
        np.multiply(row, 1 / np.sqrt(row[0]), out=upper[i, i:])
        x[i] = (b[i] - np.einsum("jn,jn->n", upper[:i, i], x[:i])) / upper[i, i]
    for i in reversed(range(len(b))):
        x[i] = (x[i] - np.einsum("jn,jn->n", upper[i, i + 1 :], x[i + 1 :])) / upper[
            i, i
        ]
    return x


def _move_batch_axis_last(stack: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.moveaxis(stack, 0, -1), np.float64)


def solve_nonnegative(
    matrices: np.ndarray, targets: np.ndarray, guess: np.ndarray | None = None
) -> np.ndarray:
    """For a stack of positive definite ``A`` and of ``b``, the x >= 0 minimising x'Ax - 2b'x.

    Block principal pivoting: guess which values are positive, solve for those, and swap the guesses
    that turn out wrong. Swapping all at once is fast; the few problems still open after several
    attempts swap one at a time, which is known to end.
    """
    a, b = _move_batch_axis_last(matrices), _move_batch_axis_last(targets)
    free = (b if guess is None else _move_batch_axis_last(guess)) > 0
    solutions, unsolved = np.zeros_like(targets), np.arange(len(targets))
    for attempt in range(_MOST_ATTEMPTS):
        if not unsolved.size:
            return solutions
        if free.all():
            x = _solve_cholesky(a, b)
            wrong = x < -_TOLERANCE
        else:
            restricted = a * (free[:, None] & free)
            np.einsum("iin->in", restricted)[:] += ~free
            x = _solve_cholesky(restricted, b * free)
            slope = np.einsum("ijn,jn->in", a, x) - b
            margin = _TOLERANCE * np.abs(b).max(axis=0)
            wrong = free & (x < -_TOLERANCE) | ~free & (slope < -margin)
        if attempt >= _GREEDY_ATTEMPTS:
            wrong &= wrong.cumsum(axis=0) == 1
        solutions[unsolved] = np.maximum(x, 0).T
        again = np.flatnonzero(wrong.any(axis=0))
        a, b, free, unsolved = (
            v.take(again, axis=-1) for v in (a, b, free ^ wrong, unsolved)
        )
    raise ArithmeticError(f"{unsolved.size} least-squares problems did not settle.")


def solve_nonnegative_ridge(
    rows: np.ndarray, values: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """For each problem in a stack, the x >= 0 minimising |rows x - values|^2 + penalty |x|^2.

    Most are solved by ignoring the bound. With fewer rows than unknowns, as most users have, that
    takes a system of only as many equations as there are rows.
    """
    _, size, rank = rows.shape
    if size >= rank:
        matrices, targets = _build_normal_equations(rows, values, penalties)
        return solve_nonnegative(matrices, targets, np.ones_like(targets))
    turned = _move_batch_axis_last(rows)
    products = np.empty((size, size, len(rows)))
    for i in range(size):
        products[i, i:] = products[i:, i] = np.einsum(
            "kn,jkn->jn", turned[i], turned[i:]
        )
        products[i, i] += penalties
    x = np.einsum(
        "jkn,jn->kn", turned, _solve_cholesky(products, _move_batch_axis_last(values))
    ).T
    bound = (x < 0).any(axis=1)
    if bound.any():
        equations = _build_normal_equations(
            rows[bound], values[bound], penalties[bound]
        )
        x[bound] = solve_nonnegative(*equations, x[bound])
    return x


def _build_normal_equations(
    rows: np.ndarray, values: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    z = np.concatenate([rows, values[:, :, None]], axis=2, dtype=np.float64)
    moments = z[:, :, :-1].mT @ z
    np.einsum("nii->ni", moments[:, :, :-1])[:] += penalties[:, None]
    return moments[:, :, :-1], moments[:, :, -1]
