"""Leading eigenvalues and eigenvectors of a symmetric matrix by spectrum slicing.

Reflections bring the matrix to tridiagonal form, which has the same eigenvalues. Factoring that form, shifted by s,
as L D L^T costs one pass over its diagonal, and by Sylvester's law D has as many positive entries as there are
eigenvalues above s. Bisection with these counts isolates one eigenvalue after the other. From the middle of its
interval, Rayleigh quotient iteration converges to it cubically, and two more counts, just below and just above the
result, certify its place in the order.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The diagonal and the one beside it of a tridiagonal matrix with the same eigenvalues."""
    a = np.array(matrix, float)
    n = len(a)
    for k in range(n - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        a[k + 1:, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """The number of eigenvalues above `shift`: positive pivots of the shifted tridiagonal matrix."""
    least = EPS * EPS * (1 + np.abs(diagonal).max())
    above, pivot = 0, 1.0
    for a, b in zip(diagonal.tolist(), [0.0, *beside.tolist()]):
        pivot = a - shift - b * b / pivot
        if abs(pivot) < least:
            pivot = -least
        above += pivot > 0
    return above


def _refined(matrix: np.ndarray, shift: float, known: np.ndarray, scale: float) -> tuple[float, np.ndarray, float]:
    """An eigenvalue near `shift`, its unit vector, orthogonal to the rows of `known`, and the error that is left."""
    n = len(matrix)
    vector = np.random.default_rng(len(known)).normal(size=n)
    best = (shift, vector, np.inf)
    for turn in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(n), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + 4 * EPS * scale) * np.eye(n), vector)
        vector /= np.abs(vector).max()
        for _ in range(2):
            vector = vector - known.T @ (known @ vector)
            vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if turn > 2 and error >= best[2]:
            break
        if error < best[2]:
            best = (value, vector, error)
        if turn > 0:  # the first two steps keep the shift and turn the random start towards the isolated eigenvalue
            shift = value
    return best


def leading_eigenpairs(matrix: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The `n` greatest eigenvalues, falling, and their unit eigenvectors as rows. Equal eigenvalues get orthogonal
    vectors of their common space."""
    diagonal, beside = tridiagonal(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max()) or 1.0
    # Counts are exact for a matrix that differs from the given one by rounding only.
    blur = 8 * len(matrix) * EPS * scale
    values, vectors = [], np.empty((0, len(matrix)))
    for place in range(1, min(n, len(matrix)) + 1):
        low, high = -scale - blur, scale + blur
        while True:
            middle = (low + high) / 2
            if count_above(diagonal, beside, middle) >= place:
                low = middle
            else:
                high = middle
            together = high - low <= blur
            alone = count_above(diagonal, beside, low) == place and count_above(diagonal, beside, high) == place - 1
            if not (alone or together):
                continue
            value, vector, error = _refined(matrix, (low + high) / 2, vectors, scale)
            width = error + blur
            if count_above(diagonal, beside, value - width) >= place > count_above(diagonal, beside, value + width):
                break
            if together:
                raise ArithmeticError(f"eigenvalue {place} could not be certified")
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors
