"""Leading eigenpairs of a symmetric matrix by contour integration (the FEAST method).

The spectrum is cut into intervals with few eigenvalues each. Integrating the resolvent
(zI - A)^-1 along a circle around an interval projects vectors onto the eigenvectors inside;
a quadrature of ``NODES`` complex shifted solves stands for the integral. A Rayleigh-Ritz step
in the projected subspace gives the eigenpairs, and the two steps repeat until the residuals
stop falling. How many eigenvalues an interval holds is known beforehand from the inertia of
the shifted matrix, so a missed one is noticed.
"""

from __future__ import annotations

import numpy as np

#: Solves of one integral, eigenvalues of one interval, and cuts tried at once.
NODES, FEW, CUTS = 8, 8, 64
_ROUNDS = 40


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of ``a``, by reflections."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size:
            part = a[k + 1:, k + 1:]
            w = 2 / size * (part @ v)
            w -= (w @ v) / size * v
            part -= np.outer(v, w) + np.outer(w, v)
            a[k + 1:, k] -= 2 / size * (v @ a[k + 1:, k]) * v
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Number of eigenvalues above each shift: the positive pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot, found = np.full(len(shifts), np.inf), np.zeros(len(shifts), np.int64)
    for a, b in zip(diagonal, np.concatenate([[0.0], side])):
        pivot = a - shifts - b * b / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        found += pivot > 0
    return found


def inside(a: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenpairs of ``a`` between ``low`` and ``high``."""
    size, middle, radius = len(a), (low + high) / 2, (high - low) / 2
    x, weight = np.polynomial.legendre.leggauss(NODES)
    turn = np.exp(0.5j * np.pi * (1 + x))  # nodes of the upper half; the lower half is its mirror image
    shifted = (middle + radius * turn)[:, None, None] * np.eye(size) - a
    width, scale = min(size, 2 * count + 4), np.abs(a).max() * size
    while True:
        vectors, best = np.random.default_rng(width).standard_normal((size, width)), np.inf
        for _ in range(_ROUNDS):
            solved = np.linalg.solve(shifted, np.broadcast_to(vectors.astype(complex), (NODES, size, width)))
            basis, _ = np.linalg.qr(np.tensordot(weight * turn, solved, 1).real)
            values, turned = np.linalg.eigh(basis.T @ a @ basis)
            vectors = basis @ turned
            gap = np.linalg.norm(a @ vectors - vectors * values, axis=0)
            hit = (values > low) & (values <= high) & (gap < 1e-10 * scale)
            worst = gap[hit].max(initial=0)
            if hit.sum() == count and (worst == 0 or worst > best / 2):  # as exact as it gets
                return values[hit], vectors[:, hit]
            best = worst if hit.sum() == count else np.inf
        if width == size:
            raise ArithmeticError(f"{hit.sum()} of {count} eigenvalues found between {low} and {high}")
        width = min(size, 2 * width)


def leading_pairs(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of ``a``, falling, and their unit eigenvectors as columns."""
    if not a.any():
        return np.zeros(min(most, len(a))), np.eye(len(a))[:, :most]
    diagonal, side = tridiagonal(a)
    reach = np.abs(diagonal).max() + 2 * np.abs(side).max(initial=0)
    least = reach * 1e-11  # closer eigenvalues stay in one interval
    # Intervals still to be searched, the highest last: borders and eigenvalues above each.
    todo = [(-1.01 * reach - least, 1.01 * reach + least, len(a), 0)]
    values, vectors = [], []
    while todo and sum(map(len, values)) < most:
        low, high, above_low, above_high = todo.pop()
        count = above_low - above_high
        if count > FEW and high - low > 4 * least:
            # Cut in the middle of a gap, where about half lies on either side. Runs of equal counts
            # show gaps; a single cut may have hit a cluster, and is taken only if there is no run.
            cuts = low + (high - low) * (np.arange(1, CUTS) + 0.382) / (CUTS + 1)
            above = count_above(diagonal, side, cuts)
            off = np.abs(above - (above_low + above_high) / 2)
            narrow = np.array([(above == n).sum() < 3 for n in above])
            at = np.flatnonzero(above == above[np.lexsort((off, narrow))[0]])
            at = at[len(at) // 2]
            todo += [part for part in ((low, cuts[at], above_low, above[at]), (cuts[at], high, above[at], above_high)) if part[2] > part[3]]
        elif count:
            found = inside(a, low, high, count)
            values.append(found[0][::-1])
            vectors.append(found[1][:, ::-1])
    return np.concatenate(values)[:most], np.concatenate(vectors, axis=1)[:, :most]
