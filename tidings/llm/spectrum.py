"""Leading eigenvalues and eigenvectors of a symmetric matrix by spectrum slicing.

The signs of D in an LDLᵀ factorisation of `a - s` tell how many eigenvalues lie above s. Halving
intervals by these counts isolates each eigenvalue, Rayleigh quotient iteration then converges to
it within a few steps, and the counts on both sides certify that none was skipped."""

from __future__ import annotations

import numpy as np

#: Bounds the growth of entries when single and double pivots are mixed.
PIVOT = (1 + 17**0.5) / 8
EPS = np.finfo(float).eps


def count_above(a: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of `a` greater than `shift`."""
    rest = a - shift * np.eye(len(a))
    count = 0
    while len(rest):
        i, j = np.unravel_index(np.abs(rest).argmax(), rest.shape)
        if rest[i, j] == 0:
            break
        p = int(np.abs(rest.diagonal()).argmax())
        pivot = [p] if abs(rest[p, p]) >= PIVOT * abs(rest[i, j]) else [i, j]
        # A double pivot is only taken where it has one positive and one negative eigenvalue.
        count += len(pivot) == 2 or bool(rest[p, p] > 0)
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
        rest = (rest + rest.T) / 2
    return count


def _refine(a: np.ndarray, start: float, found: np.ndarray, size: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the shift `start`, orthogonal to the rows of `found`."""
    x = np.random.default_rng(len(found)).standard_normal(len(a))
    value, best = start, np.inf
    for step in range(60):
        x -= found.T @ (found @ x)
        x /= np.linalg.norm(x)
        if step > 2:  # the first steps keep the shift, which brings x close to its eigenvector
            value = float(x @ a @ x)
            error = np.linalg.norm(a @ x - value * x)
            if error <= 4 * EPS * size or (error < 1e-10 * size and error >= best):
                break
            best = error
        try:
            x = np.linalg.solve(a - value * np.eye(len(a)), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            x = np.linalg.solve(a - (value + EPS * size) * np.eye(len(a)), x)
    x -= found.T @ (found @ x)
    x /= np.linalg.norm(x)
    return float(x @ a @ x), x


def leading(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to k largest eigenvalues above zero, falling, and their unit eigenvectors as rows.

    Eigenvalues that can't be told apart in double precision get orthogonal vectors."""
    size = float(np.abs(a).sum(1).max(initial=0))
    least = len(a) * EPS * size
    counts = {size * (1 + 1e-9): 0, least: count_above(a, least)}
    values, vectors = [], np.zeros((0, len(a)))
    for n in range(1, min(k, counts[least]) + 1):
        while True:
            low = max(s for s, c in counts.items() if c >= n)
            high = min(s for s, c in counts.items() if c < n)
            narrow = high - low <= 8 * least
            if narrow or (counts[low] == n and counts[high] == n - 1):
                value, x = _refine(a, (low + high) / 2, vectors, size)
                # Not even slightly below: next to the lowest bound lie the eigenvalues that are zero.
                if narrow or low < value <= high + least:
                    break
            counts[(low + high) / 2] = count_above(a, (low + high) / 2)
        values.append(value)
        vectors = np.vstack([vectors, x])
    return np.array(values), vectors
