"""Leading eigenpairs of a symmetric matrix by spectrum slicing."""

from __future__ import annotations

import numpy as np

# Bunch and Kaufman's bound for taking a single diagonal entry as the pivot.
PIVOT_BOUND = (1 + 17**0.5) / 8


def swap(a: np.ndarray, i: int, j: int) -> None:
    """Exchange two rows and the same two columns in place."""
    a[[i, j]] = a[[j, i]]
    a[:, [i, j]] = a[:, [j, i]]


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie above ``shift``.

    By Sylvester's law of inertia they are the positive eigenvalues of D in the factorisation
    L D Lᵀ of the shifted matrix, where D has blocks of one or two rows.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest) > 1:
        column = np.abs(rest[1:, 0])
        far = 1 + int(column.argmax())
        largest, size = column[far - 1], 1
        if abs(rest[0, 0]) < PIVOT_BOUND * largest:
            others = np.abs(np.delete(rest[far], far)).max()
            if abs(rest[0, 0]) * others < PIVOT_BOUND * largest**2:
                if abs(rest[far, far]) >= PIVOT_BOUND * others:
                    swap(rest, 0, far)
                else:
                    swap(rest, 1, far)
                    size = 2
        pivot, side = rest[:size, :size], rest[size:, :size]
        above += int((np.linalg.eigvalsh(pivot) > 0).sum())
        rest = rest[size:, size:] - (side @ np.linalg.solve(pivot, side.T) if side.any() else 0)
    return above + int((rest > 0).sum())


def refined(matrix: np.ndarray, shift: float, found: np.ndarray, size: float) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift``, orthogonal to the rows of ``found``, by Rayleigh quotient iteration."""
    one, vector = np.eye(len(matrix)), np.random.default_rng(len(found)).standard_normal(len(matrix))
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * one, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + 1e-15 * size) * one, vector)
        for _ in range(2):  # twice, to lose what rounding leaves of the earlier vectors
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if step >= 2:  # the first steps keep the shift, to settle on the nearest eigenvalue
            if np.linalg.norm(matrix @ vector - value * vector) <= 4e-15 * size:
                break
            shift = value
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as rows.

    Bisection with eigenvalue counts isolates the next eigenvalue, Rayleigh quotient iteration
    refines it, and counts on both sides of the result certify its number. Where eigenvalues
    are equal to rounding, any orthogonal vectors of their common space are right.
    """
    size = float(np.abs(matrix).sum(axis=1).max(initial=0))  # no eigenvalue is larger in magnitude
    close = 1e-14 * len(matrix) * size
    values, vectors = np.zeros(0), np.zeros((0, len(matrix)))
    counts = {-size - close: len(matrix), size + close: 0}
    while len(values) < min(count, len(matrix)) and size > 0:
        number = len(values) + 1
        low = max(s for s, n in counts.items() if n >= number)
        high = min(s for s, n in counts.items() if n < number)
        middle = (low + high) / 2
        if high - low > close and (counts[low], counts[high]) != (number, number - 1):
            counts[middle] = count_above(matrix, middle)
            continue
        value, vector = refined(matrix, middle, vectors, size)
        if low - close <= value <= high + close and \
                count_above(matrix, value - close) >= number > count_above(matrix, value + close):
            values, vectors = np.append(values, value), np.vstack([vectors, vector])
        elif high - low > close:
            counts[middle] = count_above(matrix, middle)
        else:
            raise ArithmeticError(f"eigenvalue {number} can't be separated from its neighbours")
    return values, vectors
