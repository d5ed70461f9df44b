"""Fit Gaussian-kernel support vector machines for every gamma, cost and fold in shared Spark passes.

Each model minimises |w|^2 / 2 plus its cost times the total smoothed hinge loss on its training rows.
Smoothing bounds the Hessian in terms of the feature Gram matrix, which is computed once and used to
precondition every step of accelerated gradient descent. The whole grid takes a few dozen passes to fit.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from atalaya.learning.estimators import GaussianKernelMap
from atalaya.learning.sums import sum_over_partitions

# Width of the margin interval over which the hinge loss is smoothed.
HINGE_SMOOTHING = 0.25
MAX_PASSES = 200
TOLERANCE = 1e-4
# Rows per tile, small enough that the computed features stay in the CPU cache until they are used.
TILE_ROWS = 256


@dataclass(frozen=True)
class SvmGrid:
    """A grid of fitted SVMs, with `weights` indexed by gamma, cost, feature and held-out fold.

    The last fold is empty, so its models are trained on all rows. Input rows hold a fold number,
    a 0/1 label and then the input features, and should come from a scan or a checkpoint.
    """

    kernels: list[GaussianKernelMap]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        gammas: Sequence[float],
        costs: Sequence[float],
        n_folds: int,
        seed: int,
    ) -> "SvmGrid":
        kernels = [GaussianKernelMap(gamma, seed) for gamma in gammas]
        n_features = 2 * kernels[0].n_frequencies + 1
        cost = np.reshape(costs, (-1, 1, 1))

        def compute_gram(_: int, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
            features_f64 = features.astype(np.float64)
            return features_f64 @ features_f64.T

        def compute_gradients_and_loss(
            kernel_idx: int, features: np.ndarray, rows: np.ndarray
        ) -> np.ndarray:
            signs = 2 * rows[:, 1] - 1
            is_train = rows[:, 0] != np.arange(n_folds + 1)[:, None]
            margins = (
                (features.T @ models[kernel_idx].T)
                .T.copy()
                .reshape(len(costs), *is_train.shape)
            )
            violation = (1 + HINGE_SMOOTHING / 2 - signs * margins) * is_train
            hinge_grad = np.clip(violation / HINGE_SMOOTHING, 0, 1)
            loss = (
                np.vecdot(hinge_grad, violation)
                - np.vecdot(hinge_grad, hinge_grad) * HINGE_SMOOTHING / 2
            )
            gradients = (
                features
                @ (-signs * hinge_grad).astype(np.float32).reshape(-1, len(rows)).T
            )
            return np.column_stack([gradients.T, loss.ravel()]).reshape(*loss.shape, -1)

        is_penalised = np.arange(n_features) > 0
        hessian_bound = (
            cost
            * _sum_by_kernel(rows, kernels, compute_gram, (n_features, n_features))[
                :, None
            ]
            / HINGE_SMOOTHING
        )
        # Avoid `inv`: OpenBLAS's threaded LU can deadlock after a fork, and starting Spark forks the process.
        preconditioner = np.linalg.pinv(
            np.diag(is_penalised) + hessian_bound, hermitian=True
        )
        weights = lookahead = np.zeros(
            (len(gammas), len(costs), n_features, n_folds + 1)
        )
        prev_objective = np.inf
        for step in range(MAX_PASSES):
            models = _reshape_by_model(lookahead)
            sums = (
                cost
                * _sum_by_kernel(
                    rows,
                    kernels,
                    compute_gradients_and_loss,
                    (len(costs), n_folds + 1, n_features + 1),
                ).mT
            )
            objective = (
                sums[..., -1, :] + np.square(lookahead[..., 1:, :]).sum(axis=-2) / 2
            )
            new_weights = lookahead - preconditioner @ (
                sums[..., :-1, :] + is_penalised[:, None] * lookahead
            )
            weights, lookahead = new_weights, new_weights + step / (step + 3) * (
                new_weights - weights
            )
            if (abs(prev_objective - objective) <= TOLERANCE * objective).all():
                break
            prev_objective = objective
        return cls(kernels, weights)

    def accuracies(self, rows: DataFrame) -> np.ndarray:
        """Return held-out accuracy indexed by gamma, cost and fold, with NaN for empty folds."""
        models, (_, n_costs, _, n_folds) = (
            _reshape_by_model(self.weights),
            self.weights.shape,
        )

        def count_correct_and_total(
            kernel_idx: int, features: np.ndarray, rows: np.ndarray
        ) -> np.ndarray:
            is_correct = (models[kernel_idx] @ features > 0).reshape(
                n_costs, n_folds, -1
            ) == rows[:, 1]
            in_fold = np.broadcast_to(
                rows[:, 0] == np.arange(n_folds)[:, None], is_correct.shape
            )
            return np.stack([is_correct & in_fold, in_fold]).sum(axis=-1)

        n_correct, n_rows = np.unstack(
            _sum_by_kernel(
                rows, self.kernels, count_correct_and_total, (2, n_costs, n_folds)
            ),
            axis=1,
        )
        return n_correct / np.where(n_rows, n_rows, np.nan)


def _reshape_by_model(weights: np.ndarray) -> np.ndarray:
    """Reshape each kernel's weights to one row per (cost, fold), so one matrix product evaluates all its models."""
    return np.ascontiguousarray(weights.mT, np.float32).reshape(
        len(weights), -1, weights.shape[2]
    )


def _sum_by_kernel(
    rows: DataFrame,
    kernels: Sequence[GaussianKernelMap],
    statistic: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `statistic(kernel_idx, features, tile)` over all tiles of rows, for each kernel.

    The feature matrix has one column per input row. The first feature is the intercept.
    """
    n_frequencies = kernels[0].n_frequencies
    frequencies = [
        kernel.frequencies(len(rows.columns) - 2).T.copy() for kernel in kernels
    ]

    def aggregate_partition(matrices: Iterator[np.ndarray]) -> np.ndarray:
        totals = np.zeros((len(kernels), *shape))
        buffer = np.ones((2 * n_frequencies + 1, TILE_ROWS), np.float32)
        tiles = (
            tile
            for matrix in matrices
            for tile in np.split(matrix, range(TILE_ROWS, len(matrix), TILE_ROWS))
        )
        for tile in tiles:
            features = buffer[:, : len(tile)]
            inputs = tile[:, 2:].T.copy()
            for kernel_idx, kernel_frequencies in enumerate(frequencies):
                angles = (kernel_frequencies @ inputs).astype(np.float32)
                np.cos(angles, out=features[1:-n_frequencies])
                np.sin(angles, out=features[-n_frequencies:])
                features[1:] *= 1 / math.sqrt(n_frequencies)
                totals[kernel_idx] += statistic(kernel_idx, features, tile)
        return totals

    return sum_over_partitions(rows, aggregate_partition, (len(kernels), *shape))
