"""Matrix-free solver for the leading eigenvectors of a covariance matrix, using only products with blocks of vectors.

Implements Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, "Self-consistent-field calculations
using Chebyshev-filtered subspace iteration", 2006). Each product costs a pass over the data, so the solver aims to
minimise the number of passes.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Limits on the passes between orthonormalisations, and on how much they may amplify one target vector over another.
MAX_DEGREE = 12
_MAX_GROWTH = 1e9

# Every task holds the block and its product in memory, so its size is capped. Its width doubles at this pass interval.
MAX_ENTRIES = 8_000_000
_PASSES_PER_WIDTH = 80

# A direction with less than this fraction of the variance is only rounding error.
_VARIANCE_TOLERANCE = 1e-20

MatrixProduct = Callable[[np.ndarray], np.ndarray]


class Eigenpairs(NamedTuple):
    """Descending ``values`` and unit column ``vectors``. Each value is within its residual of a true eigenvalue."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray
    n_passes: int


class _CovarianceOperator:
    """Covariance product with an extra column that runs a Lanczos step per pass to estimate the smallest eigenvalue."""

    def __init__(self, multiply: MatrixProduct, start: np.ndarray):
        self._multiply = multiply
        self._probe = start / np.linalg.norm(start)
        self._basis = self._images = np.empty((len(start), 0))
        self.n_passes = 0

    def times(self, block: np.ndarray) -> np.ndarray:
        product = self._multiply(np.column_stack([block, self._probe]))
        self.n_passes += 1
        if self._probe.any():
            self._basis = np.column_stack([self._basis, self._probe])
            self._images = np.column_stack([self._images, product[:, -1]])
            residual = _orthogonalize(self._basis, product[:, -1])
            norm = np.linalg.norm(residual)
            self._probe = (
                residual / norm
                if norm > 1e-10 * np.linalg.norm(product[:, -1])
                else 0 * residual
            )
        return product[:, :-1]

    def lowest(self) -> float:
        values, rotation = np.linalg.eigh(self._basis.T @ self._images)
        return max(
            0.0,
            values[0]
            - np.linalg.norm((self._images - values[0] * self._basis) @ rotation[:, 0]),
        )


def _orthogonalize(basis: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Project ``basis`` out of ``block``. A second projection removes the rounding errors of the first."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
    return block


def chebyshev_filter(
    multiply: MatrixProduct,
    block: np.ndarray,
    product: np.ndarray,
    interval: tuple[float, float],
    degree: int,
) -> np.ndarray:
    """Filter ``block`` with the Chebyshev polynomial that is bounded by 1 on ``interval`` and grows fastest outside it.

    ``product`` is the precomputed ``multiply(block)``, which saves the first pass. Returned columns have unit norm.
    """
    centre = (interval[1] + interval[0]) / 2
    radius = (interval[1] - interval[0]) / 2
    previous = block
    current = (product - centre * block) / radius
    for _ in range(degree - 1):
        norms = np.linalg.norm(current, axis=0).clip(min=1)
        previous = previous / norms
        current = current / norms
        previous, current = (
            current,
            2 * (multiply(current) - centre * current) / radius - previous,
        )
    return current / np.linalg.norm(current, axis=0).clip(min=1e-300)


def leading_eigenpairs(
    multiply: MatrixProduct,
    dimensions: int,
    k: int,
    trace: float,
    tolerance: float,
    max_passes: int,
    seed: int = 0,
) -> Eigenpairs:
    """Compute the top ``k`` eigenpairs, or fewer if the remaining directions have no variance.

    A pair has converged, and is deflated from later passes, once its residual is within ``tolerance`` times the
    geometric mean of its eigenvalue and the largest one, which is the scale of a pass's rounding errors. Raises
    ``ArithmeticError`` if any pair has not converged after ``max_passes``.
    """
    rng = np.random.default_rng(seed)
    covariance = _CovarianceOperator(multiply, rng.standard_normal(dimensions))
    # Oversample to widen the gap between the target eigenvalues and the damped ones.
    width = min(dimensions, k + max(20, k // 2))
    if dimensions * width > MAX_ENTRIES:
        raise ValueError(
            f"{k} components of {dimensions} dimensions need more than {MAX_ENTRIES:,} entries"
        )
    block, widen_at = rng.standard_normal((dimensions, width)), _PASSES_PER_WIDTH
    values, vectors, residuals = [], np.empty((dimensions, 0)), []

    def multiply_deflated(columns: np.ndarray) -> np.ndarray:
        return _orthogonalize(
            vectors, covariance.times(_orthogonalize(vectors, columns))
        )

    while covariance.n_passes < max_passes:
        block = np.linalg.qr(np.column_stack([vectors, block]))[0][:, len(values) :]
        product = multiply_deflated(block)
        projected = block.T @ product
        ritz, rotation = np.linalg.eigh((projected + projected.T) / 2)
        ritz, block, product = (
            ritz[::-1],
            block @ rotation[:, ::-1],
            product @ rotation[:, ::-1],
        )
        errors = np.linalg.norm(product - block * ritz, axis=0)
        if ritz[0] <= _VARIANCE_TOLERANCE * trace:
            break

        # Ritz values far below the block's largest lose precision, so they are only checked after it is deflated.
        scale = np.sqrt(ritz.clip(min=0)) * math.sqrt(max([ritz[0], *values]))
        is_converged = (errors <= tolerance * scale) & (ritz > 1e-4 * ritz[0])
        n_locked = min(int(np.cumprod(is_converged).sum()), k - len(values))
        values = [*values, *ritz[:n_locked]]
        residuals = [*residuals, *errors[:n_locked]]
        vectors = np.column_stack([vectors, block[:, :n_locked]])
        if len(values) == min(k, dimensions):
            break

        block, product, ritz, errors, scale = (
            array[..., n_locked:] for array in (block, product, ritz, errors, scale)
        )
        if (
            ritz[0] <= _VARIANCE_TOLERANCE * trace
            or len(values) + len(ritz) == dimensions
        ):
            continue
        last = min(k - len(values), len(ritz)) - 1
        # The damped interval must end below the target eigenvalues, even if all Ritz values in the block are equal.
        upper = max(min(ritz[-1], ritz[last] - errors[last] / 100), 1e-12 * ritz[0])
        lower = min(covariance.lowest(), (1 - 1e-9) * upper)
        max_rate, min_rate = np.arccosh(
            ((2 * ritz[[0, last]] - lower - upper) / (upper - lower)).clip(min=1 + 1e-9)
        )
        required_degree = (
            math.log(max(4 * errors[last] / max(tolerance * scale[last], 1e-300), 2))
            / min_rate
            + 1
        )
        stable_degree = math.log(_MAX_GROWTH) / max(max_rate - min_rate, 1e-9)
        # The first block is random and its Ritz values are poor estimates, so use a low-degree filter.
        degree = (
            3
            if covariance.n_passes == 1
            else int(max(1, min(required_degree, stable_degree, MAX_DEGREE)))
        )
        block = chebyshev_filter(
            multiply_deflated,
            block,
            _orthogonalize(vectors, product),
            (lower, upper),
            degree,
        )
        # An eigenvalue cluster wider than the block stalls convergence until the block grows to cover it.
        if covariance.n_passes >= widen_at:
            max_new_cols = min(
                dimensions - len(values), MAX_ENTRIES // dimensions
            ) - len(ritz)
            block = np.column_stack(
                [
                    block,
                    rng.standard_normal(
                        (dimensions, max(0, min(max_new_cols, len(ritz))))
                    ),
                ]
            )
            widen_at += _PASSES_PER_WIDTH
    else:
        raise ArithmeticError(
            f"only {len(values)} of {k} components were certified in {max_passes} passes"
        )
    largest_entries = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=0, keepdims=True), axis=0
    )
    return Eigenpairs(
        np.array(values),
        vectors * np.sign(largest_entries),
        np.array(residuals),
        covariance.n_passes,
    )
