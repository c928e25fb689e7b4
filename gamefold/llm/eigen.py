"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is reduced to three diagonals by reflections.  The signs in its Sturm
sequence tell how many eigenvalues lie below any number, so each one is found by
bisection on its own, and its vector by inverse iteration.  Vectors of eigenvalues
that lie close together are kept at right angles on the way.
"""

from __future__ import annotations

import numpy as np

CLUSTER = 1e-3  # of the matrix's norm: eigenvalues with a smaller gap form a cluster
STEPS = 5  # of inverse iteration; two or three are usually enough


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar matrix, and the unit normals of the reflections."""
    a, normals = np.array(matrix, float), []
    for k in range(len(a) - 2):
        normal = a[k + 1 :, k].copy()
        length = np.linalg.norm(normal)
        normal[0] += np.copysign(length, normal[0])
        normal /= np.linalg.norm(normal) or 1
        rest = a[k + 1 :, k + 1 :]
        image = rest @ normal
        image -= (normal @ image) * normal
        rest -= 2 * (np.outer(normal, image) + np.outer(image, normal))
        a[k + 1 :, k] -= 2 * (normal @ a[k + 1 :, k]) * normal
        normals.append(normal)
    return np.diag(a).copy(), np.diag(a, -1).copy(), normals


def below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues are less than each of the numbers ``at``."""
    least = np.finfo(float).tiny + np.finfo(float).eps ** 2 * np.abs(off).max(initial=0)
    pivot, found = np.ones(len(at)), np.zeros(len(at), int)
    for value, square in zip(diagonal, np.append(0, off**2)):
        pivot = value - at - square / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        found += pivot < 0
    return found


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, largest first."""
    radius = np.append(0, np.abs(off)) + np.append(np.abs(off), 0)
    low, high = np.full(count, (diagonal - radius).min()), np.full(count, (diagonal + radius).max())
    high += np.finfo(float).eps * np.abs(high) + np.finfo(float).tiny
    wanted = len(diagonal) - np.arange(count)  # eigenvalues below any number just above the wanted one
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        under = below(diagonal, off, middle) >= wanted
        low, high = np.where(under, low, middle), np.where(under, middle, high)


def _solved(diagonal: np.ndarray, off: np.ndarray, value: float, right: np.ndarray, least: float) -> np.ndarray:
    """``x`` with ``(T - value) x = right``, by elimination that swaps neighbouring rows for the larger pivot."""
    n, shifted, x = len(diagonal), diagonal - value, right.copy()
    rows = np.zeros((n, 3))  # pivot and the two entries to its right
    here = np.array([shifted[0], off[0] if n > 1 else 0.0, 0.0])
    for k in range(n - 1):
        following = np.array([off[k], shifted[k + 1], off[k + 1] if k + 2 < n else 0.0])
        if abs(following[0]) > abs(here[0]):
            here, following = following, here
            x[k], x[k + 1] = x[k + 1], x[k]
        here[0] = here[0] if abs(here[0]) > least else least
        factor = following[0] / here[0]
        rows[k] = here
        x[k + 1] -= factor * x[k]
        here = np.array([following[1] - factor * here[1], following[2] - factor * here[2], 0.0])
    rows[n - 1] = [here[0] if abs(here[0]) > least else least, 0, 0]
    for k in range(n - 1, -1, -1):
        x[k] = (x[k] - rows[k, 1:] @ np.append(x[k + 1 : k + 3], [0, 0])[:2]) / rows[k, 0]
    return x


def leading_vectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, largest first, and their unit eigenvectors as rows.

    The largest entry of each vector is positive.
    """
    diagonal, off, normals = tridiagonal(matrix)
    values = leading_values(diagonal, off, count)
    norm = max(np.abs(diagonal).max(), np.abs(off).max(initial=0)) or 1.0
    draw, vectors, first = np.random.default_rng(0), np.zeros((count, len(diagonal))), 0
    for k in range(count):
        if k and values[k - 1] - values[k] > CLUSTER * norm:
            first = k
        vector = draw.normal(size=len(diagonal))
        for _ in range(STEPS):
            vector = _solved(diagonal, off, values[k], vector / np.linalg.norm(vector), np.finfo(float).eps * norm)
            for _ in range(2):  # once more for what rounding left
                vector -= vectors[first:k].T @ (vectors[first:k] @ vector)
                vector /= np.linalg.norm(vector)
        vectors[k] = vector
    for k in range(len(normals) - 1, -1, -1):
        part = vectors[:, k + 1 :]
        part -= 2 * np.outer(part @ normals[k], normals[k])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return values, vectors * np.sign(vectors[np.arange(count), np.abs(vectors).argmax(axis=1)])[:, None]
