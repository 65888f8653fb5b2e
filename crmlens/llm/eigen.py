"""Leading eigenvalues and eigenvectors of a symmetric matrix, by way of a tridiagonal one."""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(np.float64).eps


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reflections ``q`` with ``q.T @ matrix @ q`` tridiagonal: its diagonal, the entries beside it, and ``q``."""
    a = np.array(matrix, np.float64)
    size = len(a)
    q = np.eye(size)
    for k in range(size - 2):
        mirror = a[k + 1 :, k].copy()
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror[0] += np.copysign(length, mirror[0])
        mirror /= np.linalg.norm(mirror)
        a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, beside: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each of ``bounds``: the negative pivots of a Sturm sequence."""
    floor = _EPS * max(np.abs(diagonal).max(initial=0), np.abs(beside).max(initial=0), np.finfo(np.float64).tiny)
    pivot, below = np.ones(len(bounds)), np.zeros(len(bounds), np.int64)
    for d, b in zip(diagonal, np.append(0, beside), strict=True):
        pivot = d - bounds - b * b / pivot
        pivot = np.where(np.abs(pivot) < floor, -floor, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each found by halving an interval until it can't be halved."""
    radius = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    ranks = len(diagonal) - 1 - np.arange(count)  # how many eigenvalues are smaller
    low, high = np.full(count, (diagonal - radius).min()), np.full(count, (diagonal + radius).max())
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        lower = count_below(diagonal, beside, middle) <= ranks
        low, high = np.where(lower, middle, low), np.where(lower, high, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, floor: float) -> np.ndarray:
    """``x`` with the tridiagonal matrix times ``x`` equal to ``right``, by elimination with row exchanges; a zero pivot becomes ``floor``."""
    size = len(diagonal)
    rows = np.zeros((size, 3))  # each row from its diagonal on
    rows[:, 0], rows[:-1, 1] = diagonal, beside
    x = right.copy()
    for k in range(size - 1):
        lower, following = beside[k], (rows[k + 1, 0], rows[k + 1, 1])
        if abs(lower) > abs(rows[k, 0]):
            factor = rows[k, 0] / lower
            upper = rows[k, 1], rows[k, 2]
            rows[k] = lower, *following
            rows[k + 1] = upper[0] - factor * following[0], upper[1] - factor * following[1], 0
            x[k], x[k + 1] = x[k + 1], x[k] - factor * x[k + 1]
        else:
            if rows[k, 0] == 0:
                rows[k, 0] = floor
            factor = lower / rows[k, 0]
            rows[k + 1] = following[0] - factor * rows[k, 1], following[1] - factor * rows[k, 2], 0
            x[k + 1] -= factor * x[k]
    if abs(rows[-1, 0]) < floor:
        rows[-1, 0] = floor
    for k in range(size - 1, -1, -1):
        for step in (1, 2):
            if k + step < size:
                x[k] -= rows[k, step] * x[k + step]
        x[k] /= rows[k, 0] if abs(rows[k, 0]) >= floor else np.copysign(floor, rows[k, 0])
    return x


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric ``matrix``, falling, and their unit eigenvectors as rows.

    Each vector comes from inverse iteration, starting at random. Vectors of close eigenvalues would
    fall together, so each is made orthogonal to the others of its cluster in every round.
    """
    count = min(count, len(matrix))
    if not np.any(matrix):
        return np.zeros(count), np.eye(len(matrix))[:count]
    diagonal, beside, q = tridiagonalise(matrix)
    values = leading_eigenvalues(diagonal, beside, count)
    scale = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0))
    random, found, cluster = np.random.default_rng(0), np.empty((count, len(matrix))), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * scale:
            cluster = k
        vector = random.standard_normal(len(matrix))
        for _ in range(6):
            vector = _solve(diagonal - value, beside, vector / np.linalg.norm(vector), _EPS * scale)
            vector /= np.abs(vector).max()
            for _ in range(2):
                vector -= found[cluster:k].T @ (found[cluster:k] @ vector)
        found[k] = vector / np.linalg.norm(vector)
    return values, found @ q.T
