"""Compute the leading eigenpairs of a symmetric matrix (Golub and Van Loan, Matrix Computations, ch. 8)."""

import numpy as np

_EPSILON = np.finfo(float).eps
_BISECTIONS = 64
_INVERSE_ITERATIONS = 4

# Adjacent eigenvalues within this fraction of the matrix norm are treated as one cluster.
_CLUSTER_GAP = 1e-3


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `count` of the largest eigenvalues in descending order, and their eigenvectors as columns.

    Each eigenvector has unit norm, and its largest-magnitude entry is positive.
    """
    count = min(count, len(matrix))
    norm = np.abs(matrix).sum(axis=1).max(initial=0)
    if not norm:
        return np.zeros(count), np.eye(len(matrix), count)
    diagonal, off_diagonal, reflectors = tridiagonalize(matrix / norm)
    values = _bisect_eigenvalues(diagonal, off_diagonal, count)
    vectors = _inverse_iteration(diagonal, off_diagonal, values)
    for normal in reversed(reflectors):
        vectors[-len(normal) :] -= 2 * np.outer(
            normal, normal @ vectors[-len(normal) :]
        )
    return values * norm, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(count)]
    )


def tridiagonalize(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Reduce a symmetric matrix to tridiagonal form and return the diagonal, off-diagonal and Householder vectors."""
    work, reflectors = matrix.astype(float), []
    for column in range(len(work) - 2):
        subcolumn = work[column + 1 :, column]
        submatrix = work[column + 1 :, column + 1 :]
        if np.linalg.norm(subcolumn[1:]) <= _EPSILON**2:
            continue
        normal = subcolumn.copy()
        subcolumn[0] = -np.copysign(np.linalg.norm(subcolumn), subcolumn[0])
        normal[0] -= subcolumn[0]
        normal /= np.linalg.norm(normal)
        update = 2 * (submatrix @ normal)
        update -= (normal @ update) * normal
        submatrix -= np.column_stack([normal, update]) @ np.vstack([update, normal])
        reflectors.append(normal)
    return work.diagonal(), work.diagonal(-1), reflectors


def count_eigenvalues_below(
    diagonal: np.ndarray, off_diagonal: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Count the eigenvalues below each limit by counting negative pivots in the Sturm sequence."""
    pivots = np.ones(len(limits))
    counts = np.zeros(len(limits), int)
    for entry, off_diagonal_sq in zip(diagonal, np.append(0, off_diagonal) ** 2):
        pivots = entry - limits - off_diagonal_sq / pivots
        pivots[np.abs(pivots) < _EPSILON**2] = -(_EPSILON**2)
        counts += pivots < 0
    return counts


def _bisect_eigenvalues(
    diagonal: np.ndarray, off_diagonal: np.ndarray, count: int
) -> np.ndarray:
    """Find the `count` largest eigenvalues by vectorized bisection. The matrix norm must be at most 1."""
    n_smaller = len(diagonal) - 1 - np.arange(count)
    low = np.full(count, -2.0)
    high = np.full(count, 2.0)
    for _ in range(_BISECTIONS):
        middle = (low + high) / 2
        too_high = count_eigenvalues_below(diagonal, off_diagonal, middle) > n_smaller
        low = np.where(too_high, low, middle)
        high = np.where(too_high, middle, high)
    return (low + high) / 2


def _inverse_iteration(
    diagonal: np.ndarray, off_diagonal: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute the eigenvectors of a tridiagonal matrix by inverse iteration.

    Vectors within an eigenvalue cluster are reorthogonalized so they do not converge to the same direction.
    """
    vectors = np.random.default_rng(0).uniform(-1, 1, (len(diagonal), len(values)))
    cluster_start = 0
    for index, value in enumerate(values):
        if index and values[index - 1] - value > _CLUSTER_GAP:
            cluster_start = index
        cluster = vectors[:, cluster_start:index]
        for _ in range(_INVERSE_ITERATIONS):
            vector = _solve_tridiagonal(
                diagonal - value, off_diagonal, vectors[:, index]
            )
            # A single Gram-Schmidt pass is not enough under severe cancellation.
            for _ in range(2):
                vector -= cluster @ (vector @ cluster)
            vectors[:, index] = vector / np.linalg.norm(vector)
    return vectors


def _solve_tridiagonal(
    diagonal: np.ndarray, off_diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a tridiagonal system by Gaussian elimination with partial pivoting.

    The system is nearly singular, so pivot magnitudes are clamped to at least machine epsilon. Each row is stored
    as three coefficients starting at the current column, followed by its right-hand side.
    """
    off_diagonal = np.append(off_diagonal, 0.0)
    row, upper = (diagonal[0], off_diagonal[0], 0.0, rhs[0]), []
    for next_row in [
        *zip(off_diagonal, diagonal[1:], off_diagonal[1:], rhs[1:]),
        (0.0,) * 4,
    ]:
        if abs(next_row[0]) > max(abs(row[0]), _EPSILON):
            row, next_row = next_row, row
        pivot = np.copysign(max(abs(row[0]), _EPSILON), row[0])
        upper.append((pivot, *row[1:]))
        first, second, row_rhs = (
            x - next_row[0] / pivot * y for x, y in zip(next_row[1:], row[1:])
        )
        row = first, second, 0.0, row_rhs
    reversed_solution = [0.0, 0.0]
    for pivot, first, second, row_rhs in reversed(upper):
        reversed_solution.append(
            (row_rhs - first * reversed_solution[-1] - second * reversed_solution[-2])
            / pivot
        )
    return np.array(reversed_solution[:1:-1])
