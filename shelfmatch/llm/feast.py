"""Leading eigenpairs of a covariance matrix by contour integration (the FEAST algorithm).

The integral of the resolvent (zI - V)^-1 around an interval projects onto the eigenvectors whose
eigenvalues lie in it (Polizzi, "Density-matrix-based algorithm for solving eigenvalue problems").
A few complex shifted solves approximate the integral, and the Rayleigh-Ritz method extracts the
eigenvectors. By Sylvester's law of inertia, the pivot signs of V - sI give the number of eigenvalues
above s. These counts partition the spectrum into intervals, and an interval has converged only once
its expected number of eigenpairs has been found.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

QUADRATURE_NODES = 8
MAX_EIGENVALUES_PER_INTERVAL = 16
MAX_ITERATIONS = 12

# These thresholds are relative to the matrix norm.
_CLEARANCE = 1e-12
_MIN_INTERVAL_WIDTH = 1e-9
_RESIDUAL_TOLERANCE = 1e-13


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, with their unit eigenvectors as columns."""

    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def none(cls, dim: int) -> "Eigenpairs":
        """Return an empty set of eigenpairs for a matrix of dimension ``dim``."""
        return cls(np.zeros(0), np.zeros((dim, 0)))

    def followed_by(self, other: "Eigenpairs") -> "Eigenpairs":
        """Concatenate these eigenpairs with ``other``, whose eigenvalues must be smaller."""
        return Eigenpairs(*map(np.hstack, zip(self, other)))


class EigenvalueCounter:
    """Counts eigenvalues from pivot signs, using the tridiagonal form for numerical stability."""

    def __init__(self, matrix: np.ndarray):
        reduced, self._couplings = matrix.copy(), [0.0]
        for step in range(1, len(reduced)):
            reflector = reduced[step:, step - 1].copy()
            submatrix = reduced[step:, step:]
            self._couplings.append(float(reflector @ reflector))
            if self._couplings[-1] > np.finfo(float).tiny:
                reflector[0] += np.copysign(np.linalg.norm(reflector), reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update = 2 * np.outer(
                    reflector, product - (reflector @ product) * reflector
                )
                submatrix -= update + update.T
        self._diagonal = reduced.diagonal().tolist()

    def above(self, shift: float) -> int:
        """Count the eigenvalues greater than ``shift``."""
        pivot, count = 1.0, 0
        for diagonal, off_diagonal_sq in zip(self._diagonal, self._couplings):
            pivot = (diagonal - float(shift) - off_diagonal_sq / pivot) or -1e-300
            count += pivot > 0
        return count

    def between(self, low: float, high: float) -> int:
        """Count the eigenvalues in an interval."""
        return self.above(low) - self.above(high)

    def clear_border(self, shift: float) -> float:
        """Lower ``shift`` until no eigenvalue is close enough for rounding to affect the count."""
        while self.between(shift - _CLEARANCE, shift + _CLEARANCE):
            shift -= 2 * _CLEARANCE
        return shift


def leading_eigenpairs(matrix: np.ndarray, k: int, min_ratio: float) -> Eigenpairs:
    """Return up to ``k`` leading eigenpairs of a symmetric matrix, above ``min_ratio * norm``."""
    eigenpairs = Eigenpairs.none(len(matrix))
    norm = np.linalg.norm(matrix)
    if norm > 0:
        counter = EigenvalueCounter(matrix / norm)
        for low, high in _split_spectrum(
            counter, counter.clear_border(min_ratio), 1.01
        ):
            eigenpairs = eigenpairs.followed_by(
                eigenpairs_between(matrix / norm, counter, low, high)
            )
            if len(eigenpairs.values) >= k:
                break
    # Reorthogonalize: eigenvectors from different intervals lose orthogonality if the eigengap is small.
    return Eigenpairs(
        eigenpairs.values[:k] * norm, np.linalg.qr(eigenpairs.vectors[:, :k]).Q
    )


def eigenpairs_between(
    matrix: np.ndarray, counter: EigenvalueCounter, low: float, high: float
) -> Eigenpairs:
    """Return all eigenpairs in an interval, raising an error if fewer converge than expected."""
    centre = (low + high) / 2
    radius = (high - low) / 2
    expected_count = counter.between(low, high)
    # If the subspace covers all eigenvalues within two radii, each iteration damps the rest by 2^(2 * nodes).
    subspace_dim = counter.between(centre - 2 * radius, centre + 2 * radius)
    vectors = np.random.default_rng(0).standard_normal((len(matrix), subspace_dim))
    prev_converged = False
    for _ in range(MAX_ITERATIONS):
        basis = np.linalg.qr(contour_projection(matrix, centre, radius, vectors)).Q
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ rotation
        residuals = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)
        accepted = np.flatnonzero(
            (low < values) & (values < high) & (residuals < _RESIDUAL_TOLERANCE)
        )[::-1]
        # One extra iteration reduces the residuals from the tolerance to machine precision.
        if prev_converged and len(accepted) == expected_count:
            return Eigenpairs(values[accepted], vectors[:, accepted])
        prev_converged = len(accepted) == expected_count
    raise ArithmeticError(
        f"found {len(accepted)} of the {expected_count} eigenvalues of an interval"
    )


def contour_projection(
    matrix: np.ndarray, centre: float, radius: float, vectors: np.ndarray
) -> np.ndarray:
    """Project ``vectors`` by integrating the resolvent around a circle with the trapezoid rule.

    By conjugate symmetry, only the upper half of the circle needs to be evaluated.
    """
    node_offsets = radius * np.exp(
        1j * np.pi * (np.arange(QUADRATURE_NODES) + 0.5) / QUADRATURE_NODES
    )
    identity = np.eye(len(matrix))
    terms = (
        offset * np.linalg.solve((centre + offset) * identity - matrix, vectors)
        for offset in node_offsets
    )
    return sum(terms).real / QUADRATURE_NODES


def _split_spectrum(
    counter: EigenvalueCounter, low: float, high: float
) -> Iterator[tuple[float, float]]:
    """Yield non-empty intervals in descending order, each with few eigenvalues or one tight cluster."""
    num_eigenvalues = counter.between(low, high)
    if (
        num_eigenvalues > MAX_EIGENVALUES_PER_INTERVAL
        and high - low > _MIN_INTERVAL_WIDTH
    ):
        midpoint = counter.clear_border((low + high) / 2)
        if midpoint > low:
            yield from _split_spectrum(counter, midpoint, high)
            yield from _split_spectrum(counter, low, midpoint)
            return
    if num_eigenvalues:
        yield low, high
