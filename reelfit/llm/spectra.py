"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

Adding ``z z'`` to a diagonal matrix moves its eigenvalues to the roots of a secular equation (Bunch,
Nielsen and Sorensen, "Rank-one modification of the symmetric eigenproblem", 1978). The eigenvectors are
computed from the ``z`` for which the computed roots are exact, which keeps them orthogonal (Gu and
Eisenstat, "A stable and efficient algorithm for the rank-one modification ...", 1994).
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

EPSILON = np.finfo(np.float64).eps

# Rational interpolation converges in under ten iterations. The rest is headroom for the bisection fallback.
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class Spectrum:
    """The count, mean and scatter matrix eigenpairs of a set of vectors: ascending ``values`` and column ``axes``."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, n_dimensions: int) -> Self:
        """Return the spectrum of an empty set of vectors."""
        return cls(
            0, np.zeros(n_dimensions), np.zeros(n_dimensions), np.eye(n_dimensions)
        )

    def with_rows(self, rows: np.ndarray) -> Self:
        """Add a batch of vectors. QR decomposition reduces the centred rows to at most one update per dimension."""
        mean = rows.mean(axis=0)
        return self._with_group(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def combined_with(self, other: Self) -> Self:
        """Merge with another spectrum by applying one rank-one update for each of its eigenpairs."""
        return (
            self._with_group(
                other.n, other.mean, (other.axes * np.sqrt(other.values)).T
            )
            if other.n
            else self
        )

    def _with_group(self, n: int, mean: np.ndarray, updates: np.ndarray) -> Self:
        """Apply a group's rank-one updates, plus a final one for the between-group scatter of the two means."""
        total, mean_delta = self.n + n, mean - self.mean
        eigenvalues, eigenvectors = self.values, self.axes
        for update in (*updates, math.sqrt(self.n * n / total) * mean_delta):
            eigenvalues, eigenvectors = rank_one_update(
                eigenvalues, eigenvectors, update
            )
        return type(self)(
            total, self.mean + n / total * mean_delta, eigenvalues, eigenvectors
        )


def rank_one_update(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending eigenvalues and their eigenvectors after adding the outer product of ``update`` with itself."""
    eigenvalues, eigenvectors, z = (
        eigenvalues.copy(),
        eigenvectors.copy(),
        update @ eigenvectors,
    )
    active = _deflate(eigenvalues, eigenvectors, z)
    if len(active):
        poles = eigenvalues[active]
        eigenvalues[active], distances = solve_secular_equation(poles, z[active] ** 2)
        gaps = poles - poles[:, None]
        np.fill_diagonal(gaps, -1)
        rotation = (
            np.copysign(np.sqrt(np.prod(distances / gaps, axis=0)), z[active])
            / distances
        )
        eigenvectors[:, active] = (
            eigenvectors[:, active]
            @ (rotation / np.linalg.norm(rotation, axis=1, keepdims=True)).T
        )
    order = np.argsort(eigenvalues, kind="stable")
    return eigenvalues[order], eigenvectors[:, order]


def solve_secular_equation(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the roots of ``1 + sum(weights / (poles - x))`` and a cancellation-free row of ``poles - root`` for each.

    Poles must be strictly increasing and weights positive, so one root lies above each pole. Each root is
    computed as an offset from the nearer endpoint of its interval. Each iteration solves a rational
    approximation of the sum that uses only the two endpoints as poles.
    """
    widths = np.append(np.diff(poles), 4 * weights.sum())
    in_lower_half = (weights / (poles - poles[:, None] - widths[:, None] / 2)).sum(
        axis=1
    ) >= -1
    origins = np.where(in_lower_half, poles, np.roll(poles, -1))
    left = np.where(in_lower_half, 0, -widths)
    right = np.where(in_lower_half, widths, 0)
    shifted_poles = poles - origins[:, None]
    is_below = np.tri(len(poles), dtype=bool)
    offsets = (left + right) / 2
    low = left
    high = right
    for _ in range(_MAX_ITERATIONS):
        distances = shifted_poles - offsets[:, None]
        terms = weights / distances
        residuals = 1 + terms.sum(axis=1)
        unconverged = np.abs(residuals) > (8 + len(poles)) * EPSILON * (
            1 + np.abs(terms).sum(axis=1)
        )
        if not unconverged.any():
            return origins + offsets, distances
        low = np.where(residuals < 0, offsets, low)
        high = np.where(residuals > 0, offsets, high)

        slopes = terms / distances
        to_left = left - offsets
        to_right = right - offsets
        left_weight = to_left**2 * slopes.sum(axis=1, where=is_below)
        right_weight = to_right**2 * slopes.sum(axis=1, where=~is_below)
        quadratic = residuals - left_weight / to_left - right_weight / to_right
        linear = quadratic * (left + right) + left_weight + right_weight
        constant = left_weight * right + right_weight * left
        sqrt_disc = np.sqrt(np.abs(linear**2 - 4 * quadratic * constant))
        with np.errstate(divide="ignore", invalid="ignore"):
            estimates = np.where(
                linear > 0,
                2 * constant / (linear + sqrt_disc),
                (linear - sqrt_disc) / (2 * quadratic),
            )
        offsets = np.where(
            unconverged,
            np.where(
                (low < estimates) & (estimates < high), estimates, (low + high) / 2
            ),
            offsets,
        )
    raise ArithmeticError("the secular equation did not converge")


def _deflate(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray, z: np.ndarray
) -> np.ndarray:
    """Return the indices of the eigenpairs affected by the update.

    For each cluster of equal eigenvalues, a Householder reflection modifies ``eigenvectors`` and ``z`` in
    place so that only one eigenpair is affected.
    """
    tolerance = 8 * EPSILON * max(eigenvalues.max(initial=0), z @ z)
    significant = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > tolerance)
    if not len(significant):
        return significant
    cluster_offsets = np.flatnonzero(
        np.diff(eigenvalues[significant], prepend=-np.inf, append=np.inf) > tolerance
    )
    for cluster in np.flatnonzero(np.diff(cluster_offsets) > 1):
        members = significant[cluster_offsets[cluster] : cluster_offsets[cluster + 1]]
        normal = z[members]
        signed_norm = math.copysign(np.linalg.norm(z[members]), z[members[-1]])
        normal[-1] += signed_norm
        eigenvectors[:, members] -= np.outer(
            eigenvectors[:, members] @ normal, 2 * normal / (normal @ normal)
        )
        z[members[-1]] = -signed_norm
    return significant[cluster_offsets[1:] - 1]
