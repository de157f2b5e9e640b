"""The largest eigenvalues of a symmetric matrix with their vectors, by contour integration (FEAST).

The eigenvectors of an interval are what the contour integral of the shifted
inverse around it leaves of any start vectors.  A few complex solves
approximate the integral; repeating it sharpens the result.  Counting the signs
of a factorisation tells how many eigenvalues an interval holds, so none is
missed.
"""

from __future__ import annotations

import numpy as np

NODES = 12
#: Eigenvalues sought in one interval, if gaps allow.
GROUP = 8
_ROUNDS = 60
#: An interval's upper bound over its lower one, at most: wider ones blur the small eigenvalues.
_SPAN = 50


def count_above(symmetric: np.ndarray, bound: float) -> int:
    """How many eigenvalues exceed ``bound``: the positive pivots of the shifted matrix.

    Eliminates one row at a time by the largest diagonal entry, or two where an
    entry beside the diagonal dominates; such a pair has one eigenvalue of each sign.
    """
    rest, positive = symmetric - bound * np.eye(len(symmetric)), 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        beside = np.abs(rest - np.diag(np.diag(rest)))
        pair = np.unravel_index(beside.argmax(), rest.shape)
        if diagonal.max() >= 0.64 * beside[pair]:
            pivot = [int(diagonal.argmax())]
            positive += int(rest[pivot[0], pivot[0]] > 0)
            if not diagonal.max():
                break
        else:
            pivot, positive = list(pair), positive + 1
        others = np.delete(np.arange(len(rest)), pivot)
        beside = rest[np.ix_(pivot, others)]
        rest = rest[np.ix_(others, others)] - beside.T @ np.linalg.solve(rest[np.ix_(pivot, pivot)], beside)
    return positive


def _cut(symmetric: np.ndarray, wanted: int, low: float, high: float) -> tuple[float, int]:
    """A bound between ``low`` and ``high`` with ``wanted`` eigenvalues above it, or more where some are equal."""
    least, found, tight = low, count_above(symmetric, low), 1e-11 * high
    while found > wanted and high - least > tight:
        middle = (least + high) / 2
        above = count_above(symmetric, middle)
        if above >= wanted:
            least, found = middle, above
        else:
            high = middle
    return least, found


def _lowered(symmetric: np.ndarray, above: int, low: float, high: float) -> float:
    """An upper bound nearer to the largest eigenvalue between two bounds; ``above`` exceed it, as they do ``high``.

    Eigenvalues that lie close together can only be told apart by an interval about as narrow as they are.
    """
    while high - low > 1e-8 * high and count_above(symmetric, (low + high) / 2) == above:
        high = (low + high) / 2
    return high


def _project(symmetric: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """An orthonormal basis of the eigenvectors between two bounds that enclose ``count`` eigenvalues."""
    size, centre, radius = len(symmetric), (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (1 + points))
    inverses = [np.linalg.inv((centre + radius * t) * np.eye(size) - symmetric) for t in turns]
    small = 1e-11 * high + 1e-14 * np.linalg.norm(symmetric)
    width = min(size, 2 * count + 8)
    while True:
        basis = np.random.default_rng(0).standard_normal((size, width))
        for _ in range(_ROUNDS if width < size else 1):
            integral = sum((w / 2 * radius * t * inverse @ basis).real for t, w, inverse in zip(turns, weights, inverses, strict=True))
            values, basis = rayleigh_ritz(symmetric, integral)
            error = np.linalg.norm(symmetric @ basis - basis * values, axis=0)
            inside = (values > low) & (values < high) & (error <= small)
            if inside.sum() == count:
                return basis[:, inside]
        if width == size:
            # The basis spans everything, so the values are exact; only rounding at a bound can have hidden one.
            return basis[:, np.abs(values - centre).argsort()[:count]]
        # More eigenvalues lie close outside than the basis has room for.
        width = min(size, 2 * width)


def rayleigh_ritz(symmetric: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenpairs of a matrix within the span of some vectors, by falling eigenvalue."""
    basis = np.linalg.qr(vectors)[0]
    inner = basis.T @ symmetric @ basis
    values, turned = np.linalg.eigh((inner + inner.T) / 2)
    return values[::-1], (basis @ turned)[:, ::-1]


def largest_eigenpairs(symmetric: np.ndarray, most: int, least_part: float = 1e-11) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` positive eigenvalues, falling, and their unit vectors as columns.

    Eigenvalues below ``least_part`` of the largest possible one count as zero.
    """
    top = 1.01 * np.linalg.norm(symmetric) if symmetric.size else 0.0
    if not top:
        return np.zeros(0), np.zeros((len(symmetric), 0))
    low, bases, high, before = least_part * top, [], top, 0
    positive = count_above(symmetric, low)
    while before < min(most, positive):
        bound, found = _cut(symmetric, min(before + GROUP, most, positive), low, high)
        if bound < high / _SPAN:
            bound = high / _SPAN
            found = count_above(symmetric, bound)
        if found > before:
            bases.append(_project(symmetric, bound, _lowered(symmetric, before, bound, high), found - before))
        high, before = bound, found
    values, vectors = rayleigh_ritz(symmetric, np.hstack(bases))
    return values[:most], vectors[:, :most]
