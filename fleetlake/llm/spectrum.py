"""Singular values and right singular vectors of a small square matrix.

The matrix is first reduced to two diagonals by Householder reflections. The dqds
algorithm (differential quotient-difference with shifts) then finds its singular
values to high relative accuracy, and twisted factorisations give each vector
directly, without iterating.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_TINY = np.finfo(float).tiny / _EPS


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor ``W``: ``matrix = U B W.T`` with orthogonal ``U`` and ``W``."""
    b = np.array(matrix, float)
    n = len(b)
    right = np.eye(n)
    for k in range(n):
        reflect = _reflection(b[k:, k])
        b[k:, k:] -= np.outer(reflect, reflect @ b[k:, k:])
        if k < n - 2:
            reflect = _reflection(b[k, k + 1 :])
            b[k:, k + 1 :] -= np.outer(b[k:, k + 1 :] @ reflect, reflect)
            right[:, k + 1 :] -= np.outer(right[:, k + 1 :] @ reflect, reflect)
    return np.diag(b).copy(), np.diag(b, 1).copy(), right


def _reflection(column: np.ndarray) -> np.ndarray:
    """``v`` such that ``I - v v.T`` moves all of ``column`` into its first entry."""
    size = np.linalg.norm(column)
    if size == 0:
        return np.zeros(len(column))
    v = column / size
    v[0] += np.copysign(1.0, v[0])
    return v / np.sqrt(abs(v[0]))


def dqds(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, falling."""
    found: list[float] = []
    blocks = [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        while q:
            # Where the upper diagonal vanishes, the matrix falls into independent parts.
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= _EPS**2 * (shifted + min(q[i], q[i + 1])) + _TINY), None)
            if cut is not None and cut < len(q) - 2:
                blocks.append((q[: cut + 1], e[:cut], shifted))
                q, e = q[cut + 1 :], e[cut + 1 :]
            elif cut is not None or len(q) == 1:
                found.append(shifted + q.pop())
                e = e[:-1]
            else:
                shift = _lowest_of_pair(q[-2], e[-1], q[-1])
                for shift in (shift * (1 - 4 * _EPS), shift / 4, 0.0):
                    step = _transform(q, e, shift)
                    if step:
                        q, e = step
                        shifted += shift
                        break
    return np.array(sorted(found, reverse=True))


def _lowest_of_pair(q1: float, e1: float, q2: float) -> float:
    """Smaller eigenvalue of the trailing two rows, which the smallest of all approaches."""
    total = q1 + e1 + q2
    root = np.sqrt(max(total * total - 4 * q1 * q2, 0.0))
    return float(2 * q1 * q2 / (total + root)) if total > 0 else 0.0


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One qd step that lowers all squared singular values by ``shift``; nothing if that is too much."""
    new_q, new_e, d = [], [], q[0] - shift
    for i, above in enumerate(e):
        if d < 0:
            return None
        new_q.append(max(d + above, _TINY))
        ratio = q[i + 1] / new_q[i]
        new_e.append(above * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of ``B.T B - value`` from the top and from the bottom, and the pivot where they meet at each row."""
    n = len(diagonal)
    size = max(np.abs(diagonal).max(), np.abs(upper).max(initial=0.0)) or 1.0
    a = np.where(np.abs(diagonal) < _EPS**2 * size, _EPS**2 * size, diagonal)
    d, slope = a**2, upper / a[:-1]
    least = _EPS**2 * size**2
    down, s = np.empty(n - 1), np.empty(n)
    s[0] = -value
    for i in range(n - 1):
        pivot = s[i] + d[i]
        pivot = pivot if abs(pivot) > least else least
        down[i] = d[i] * slope[i] / pivot
        s[i + 1] = down[i] * slope[i] * s[i] - value
    up, p = np.empty(n - 1), np.empty(n)
    p[-1] = d[-1] - value
    for i in range(n - 2, -1, -1):
        pivot = d[i] * slope[i] ** 2 + p[i + 1]
        pivot = pivot if abs(pivot) > least else least
        up[i] = slope[i] * d[i] / pivot
        p[i] = p[i + 1] * d[i] / pivot - value
    return down, up, s + p + value


def _vector(down: np.ndarray, up: np.ndarray, twist: int) -> np.ndarray:
    """Unit vector that the factorisation twisted at row ``twist`` gives."""
    z = np.ones(len(down) + 1)
    for i in range(twist - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, len(up)):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def right_singular(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values, and their right vectors as columns.

    Values that nearly coincide share a space of vectors. Each further one of them
    takes the twist that leaves most after removing the vectors found before.
    """
    diagonal, upper, right = bidiagonal(matrix)
    values = dqds(diagonal, upper)
    vectors = np.zeros((len(values), count))
    for k, value in enumerate(values[:count]):
        down, up, pivots = _twisted(diagonal, upper, value)
        near = vectors[:, :k][:, np.abs(values[:k] - value) <= 1e-3 * value]
        twists = np.argsort(np.abs(pivots))
        best, most = None, 0.0
        for twist in twists[: len(twists) if near.size else 1]:
            z = _vector(down, up, twist)
            for _ in range(2):
                z = z - near @ (near.T @ z)
            left = np.linalg.norm(z)
            if left > most * 1.01:
                best, most = z / left, left
            if most > 0.7:
                break
        vectors[:, k] = best
    return values[:count], right @ vectors
