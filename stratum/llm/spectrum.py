"""Leading eigenvectors of a symmetric matrix by spectrum slicing.

The matrix is brought to tridiagonal form once. That doesn't change how many
eigenvalues lie above a shift, and the LDL^T factors of the shifted matrix then
cost one pass over the diagonal, for many shifts at once. The signs of D count
the eigenvalues above each shift (the inertia), which isolates every leading
eigenvalue in an interval of its own. Rayleigh quotient iteration finds the
vector inside, and the counts certify its number.
"""

from __future__ import annotations

import numpy as np

SHIFTS = 64


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and subdiagonal of a similar tridiagonal matrix, by Householder reflections."""
    a = a.copy()
    for i in range(len(a) - 2):
        v = a[i + 1 :, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        a[i + 1 :] -= 2 * np.outer(v, v @ a[i + 1 :])
        a[:, i + 1 :] -= 2 * np.outer(a[:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, below: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues are greater than each shift: the positive entries of D in LDL^T."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    d, found = np.ones(len(shifts)), np.zeros(len(shifts), np.int64)
    for a, b in zip(diagonal, np.r_[0.0, below], strict=True):
        d = a - shifts - b * b / d
        d = np.where(np.abs(d) < tiny, -tiny, d)
        found += d > 0
    return found


def _interval(diagonal: np.ndarray, below: np.ndarray, number: int, high: float, width: float) -> tuple[float, float]:
    """An interval up to ``high`` with eigenvalue ``number`` (1: the greatest), cut until it is alone there or ``width`` is reached."""
    low = 0.0
    while True:
        shifts = np.linspace(low, high, SHIFTS)
        above = count_above(diagonal, below, shifts)
        at = int(np.flatnonzero(above >= number)[-1]) if (above >= number).any() else 0
        low, high = shifts[at], shifts[min(at + 1, SHIFTS - 1)]
        alone = above[at] == number and above[min(at + 1, SHIFTS - 1)] == number - 1
        if alone or high - low <= width:
            return low, high


def leading(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest positive eigenvalues, falling, and their unit vectors as columns.

    Eigenvalues that are zero up to rounding are left out. Equal eigenvalues get any
    orthogonal vectors of their common space.
    """
    size = len(a)
    scale = float(np.abs(a).sum(axis=1).max(initial=0.0))
    values, vectors = [], np.zeros((size, 0))
    if scale == 0:
        return np.zeros(0), vectors
    diagonal, below = tridiagonal(a)
    rounding = size * np.finfo(float).eps * scale
    positive = int(count_above(diagonal, below, np.array([rounding]))[0])
    random = np.random.default_rng(0)
    for number in range(1, min(wanted, positive) + 1):
        low, high = _interval(diagonal, below, number, scale * 1.0001, rounding)
        while True:
            value, vector = _rayleigh(a, (low + high) / 2, vectors, random, rounding)
            if low - rounding <= value <= high + rounding or high - low <= rounding:
                break
            # The iteration ended at a neighbour; a narrower interval starts it nearer.
            middle = (low + high) / 2
            inside = count_above(diagonal, below, np.array([middle]))[0] >= number
            low, high = (middle, high) if inside else (low, middle)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _rayleigh(a: np.ndarray, shift: float, known: np.ndarray, random: np.random.Generator, rounding: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its vector, orthogonal to the ``known`` ones."""

    def step(vector: np.ndarray, shift: float) -> np.ndarray:
        try:
            vector = np.linalg.solve(a - shift * np.eye(len(a)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(a - (shift + rounding) * np.eye(len(a)), vector)
        for _ in range(2):
            vector = vector - known @ (known.T @ vector)
            vector /= np.linalg.norm(vector)
        return vector

    vector = step(step(random.standard_normal(len(a)), shift), shift)
    for _ in range(30):
        value = float(vector @ a @ vector)
        if np.linalg.norm(a @ vector - value * vector) <= rounding:
            break
        vector = step(vector, value)
    return float(vector @ a @ vector), vector
