"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections make the matrix tridiagonal, bisection on Sturm counts
finds its leading eigenvalues, and inverse iteration finds their vectors, which
are reorthogonalised among neighbouring eigenvalues.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(np.float64).eps
#: Eigenvalues closer than this share of the matrix's norm are one cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal ``t``, and the orthogonal
    ``q`` with ``matrix = q @ t @ q.T``."""
    a = np.array(matrix, dtype=np.float64)
    q = np.eye(len(a))
    for i in range(len(a) - 2):
        v = a[i + 1:, i].copy()
        length = np.linalg.norm(v)
        if length == 0 or not v[1:].any():
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[i + 1:, i:] -= 2 * np.outer(v, v @ a[i + 1:, i:])
        a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ v, v)
        q[:, i + 1:] -= 2 * np.outer(q[:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def values_below(diagonal: np.ndarray, side: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each bound the number of eigenvalues less than it (Sturm count)."""
    tiny = EPSILON * max(np.abs(diagonal).max(), np.abs(side).max(initial=0), np.finfo(np.float64).tiny / EPSILON)
    pivot, count = np.inf, np.zeros(len(bounds), dtype=np.int64)
    for entry, square in zip(diagonal, np.r_[0, side ** 2]):
        pivot = entry - bounds - square / pivot
        pivot[np.abs(pivot) < tiny] = -tiny
        count += pivot < 0
    return count


def leading_values(diagonal: np.ndarray, side: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, each bisected until its interval
    holds no further number."""
    reach = np.abs(np.r_[side, 0]) + np.abs(np.r_[0, side])
    low = np.full(k, (diagonal - reach).min())
    high = np.full(k, (diagonal + reach).max())
    margin = EPSILON * len(diagonal) * max(abs(low[0]), abs(high[0]))
    low, high = low - margin, high + margin
    place = len(diagonal) - 1 - np.arange(k)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below = values_below(diagonal, side, middle) <= place
        low, high = np.where(below, middle, low), np.where(below, high, middle)


def solve(diagonal: np.ndarray, side: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solves a tridiagonal system by elimination with row exchanges; pivots
    of nearly zero are made ``tiny``."""
    n = len(diagonal)
    first, second, third = diagonal.copy(), np.r_[side, 0.0], np.zeros(n)
    x = right.copy()
    for i in range(n - 1):
        lead, row = side[i], (first[i + 1], second[i + 1])
        if abs(lead) > abs(first[i]):
            (first[i], second[i], third[i]), (lead, *row) = (lead, *row), (first[i], second[i], third[i])
            x[i], x[i + 1] = x[i + 1], x[i]
        else:
            row = (*row, 0.0)
        if abs(first[i]) < tiny:
            first[i] = tiny
        share = lead / first[i]
        first[i + 1] = row[0] - share * second[i]
        second[i + 1] = row[1] - share * third[i]
        x[i + 1] -= share * x[i]
    if abs(first[-1]) < tiny:
        first[-1] = tiny
    for i in range(n - 1, -1, -1):
        if i + 1 < n:
            x[i] -= second[i] * x[i + 1]
        if i + 2 < n:
            x[i] -= third[i] * x[i + 2]
        x[i] /= first[i]
    return x


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and unit
    eigenvectors as columns."""
    diagonal, side, q = tridiagonal(matrix)
    k = min(k, len(diagonal))
    values = leading_values(diagonal, side, k)
    norm = np.abs(diagonal).max() + 2 * np.abs(side).max(initial=0) or 1.0
    random = np.random.default_rng(1)
    vectors = np.empty((len(diagonal), k))
    start = 0
    for i in range(k):
        if i and values[i - 1] - values[i] > CLUSTER * norm:
            start = i
        # Equal eigenvalues are moved apart a little, so that their vectors differ.
        shift = values[i] - (i - start) * 2 * EPSILON * norm
        x = random.standard_normal(len(diagonal))
        for _ in range(5):
            x = solve(diagonal - shift, side, x / np.linalg.norm(x), EPSILON * norm)
            for _ in range(2):
                x -= vectors[:, start:i] @ (vectors[:, start:i].T @ x)
        vectors[:, i] = x / np.linalg.norm(x)
    return values, q @ vectors
