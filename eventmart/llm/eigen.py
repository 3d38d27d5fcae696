"""The greatest eigenvalues of a covariance matrix and their vectors, by contour integration.

A circle is drawn around an interval of eigenvalues. Solving shifted systems at points of
the circle, and adding the solutions up, keeps of any vectors mostly their parts inside the
interval; a small eigenvalue problem in the space of these parts then gives the components.
How many there must be is known beforehand: a matrix has as many eigenvalues above x as
eliminating the matrix less x has positive pivots. The search goes on until all are found.

The matrix has a row per dimension of the vectors, however many vectors there are.
"""

from __future__ import annotations

import numpy as np

_POINTS = 8  # on half of the circle; the other half is its mirror image
_TOGETHER = 32  # eigenvalues sought in one interval
_SMALL = 1e-12  # of the matrix's trace; less than this is rounding


def count_above(matrix: np.ndarray, x: float) -> int:
    """Number of eigenvalues greater than ``x``."""
    rest, found, least = matrix - x * np.eye(len(matrix)), 0, np.finfo(float).tiny ** 0.5
    while len(rest):
        pivot = rest[0, 0] if abs(rest[0, 0]) > least else -least
        found += pivot > 0
        rest = rest[1:, 1:] - np.outer(rest[1:, 0] / pivot, rest[0, 1:])
    return found


def _intervals(matrix: np.ndarray, k: int, top: float, least: float, together: int) -> list[tuple[float, float, int]]:
    """Intervals with their numbers of eigenvalues, which together hold the ``k`` greatest and few others."""
    low, high, inside = least, top, count_above(matrix, least)
    while inside > k and high - low > _SMALL * top:
        middle = (low + high) / 2
        above = count_above(matrix, middle)
        if above >= k:
            low, inside = middle, above
        else:
            high = middle
    waiting, done = [(low, top, inside)], []
    while waiting:
        a, b, inside = waiting.pop()
        if inside > together and b - a > _SMALL * top:
            middle = (a + b) / 2
            above = count_above(matrix, middle) - count_above(matrix, b)
            waiting += [(a, middle, inside - above), (middle, b, above)]
        elif inside:
            done.append((a, b, inside))
    return done


def _inside(matrix: np.ndarray, a: float, b: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``a`` and ``b``, and their vectors as columns."""
    size, norm = len(matrix), np.linalg.norm(matrix)
    turns = np.exp(1j * np.pi * (np.arange(_POINTS) + 0.5) / _POINTS) * (b - a) / 2
    systems = [np.linalg.inv((turn + (a + b) / 2) * np.eye(size) - matrix) for turn in turns]
    width = min(size, 2 * count + 8)
    while True:
        space, best = np.random.default_rng(0).standard_normal((size, width)), np.inf
        while True:
            space = sum((turn * (system @ space)).real for turn, system in zip(turns, systems, strict=True))
            basis = np.linalg.qr(space)[0]
            values, small = np.linalg.eigh(basis.T @ matrix @ basis)
            space = basis @ small
            held = np.argsort(np.maximum(a - values, values - b), kind="stable")[:count]
            error = np.linalg.norm(matrix @ space[:, held] - space[:, held] * values[held], axis=0).max() / norm
            if error >= best / 2:  # no longer getting better
                break
            best = error
        near = _SMALL * norm
        if width == size or (error < _SMALL and ((values[held] > a - near) & (values[held] < b + near)).all()):
            return values[held], space[:, held]
        width = min(size, 2 * width)


def greatest(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues of a covariance matrix, falling, and their unit vectors as columns.

    Eigenvalues that can't be told from zero are left out, so there may be fewer.
    """
    trace = float(np.trace(matrix))
    if not trace > 0:
        return np.empty(0), np.empty((len(matrix), 0))
    for together in (_TOGETHER, len(matrix)):
        parts = [_inside(matrix, *interval)[1] for interval in _intervals(matrix, k, trace * (1 + 1e-9), trace * _SMALL, together)]
        # Vectors of nearly equal eigenvalues in two intervals are made orthogonal here.
        basis = np.linalg.qr(np.concatenate(parts, axis=1))[0]
        values, small = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ small
        if np.abs(matrix @ vectors - vectors * values).max() < 100 * _SMALL * trace:
            break
    return values[::-1][:k], vectors[:, ::-1][:, :k]
