"""Linear regressions solved from moments whose last column is the target.

`Moments` are sufficient statistics both for fitting a model and for evaluating it on other rows, so a
single scan that computes them per fold supports a whole cross-validated grid search. A *path* is a matrix
with one row of coefficients, in the predictors' original units, for each hyperparameter value.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from atalaya.learning.moments import Moments, merge_moments, principal_components

EPSILON = 1e-12
MAX_SWEEPS = 10_000


def _standardised_normal_equations(
    moments: Moments, scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return X'X and X'y for the centred and scaled predictors."""
    scatter = moments.scatter
    return scatter[:-1, :-1] / np.outer(scales, scales), scatter[:-1, -1] / scales


def intercepts(path: np.ndarray, train_moments: Moments) -> np.ndarray:
    """Compute each fit's intercept so that the fit passes through the training means."""
    return train_moments.means[-1] - path @ train_moments.means[:-1]


def mean_squared_errors(
    path: np.ndarray, train_moments: Moments, test_moments: Moments
) -> np.ndarray:
    """Return each fit's MSE on the test set, or NaN if the test set is empty."""
    residual_coefs = np.column_stack(
        [-intercepts(path, train_moments), -path, np.ones(len(path))]
    )
    return ((residual_coefs @ test_moments.products) * residual_coefs).sum(axis=1) / (
        test_moments.n or np.nan
    )


def cross_validate(
    fit: Callable[[Moments], np.ndarray], folds: Sequence[Moments]
) -> np.ndarray:
    """Return the held-out MSE by fold and hyperparameter value. Empty folds are skipped."""
    folds = [fold for fold in folds if fold.n]
    if len(folds) < 2:
        raise ValueError("cross-validation needs rows in at least two folds")
    train_sets = [
        merge_moments(other for other in folds if other is not fold) for fold in folds
    ]
    return np.array(
        [
            mean_squared_errors(fit(train), train, fold)
            for train, fold in zip(train_sets, folds, strict=True)
        ]
    )


def least_squares_path(moments: Moments) -> np.ndarray:
    """Fit ordinary least squares and return the coefficients as a single-row path."""
    return pcr_path(moments)[-1:]


def ridge_path(
    moments: Moments, penalties: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Minimise the sum of squared errors plus penalty times the squared L2 norm of the standardised coefficients."""
    xx, xy = _standardised_normal_equations(moments, scales)
    eigvals, eigvecs = principal_components(xx)
    return (
        (eigvecs.T @ xy / (np.maximum(eigvals, 0) + penalties[:, None]))
        @ eigvecs.T
        / scales
    )


def lasso_path(
    moments: Moments, penalties: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Minimise half the mean squared error plus penalty times the L1 norm of the standardised coefficients.

    Coordinate descent is vectorised over all penalties.
    """
    xx, xy = (
        products / moments.n
        for products in _standardised_normal_equations(moments, scales)
    )
    path = np.zeros((len(penalties), len(xy)))
    for _ in range(MAX_SWEEPS):
        previous_path = path.copy()
        for j in np.flatnonzero(np.diag(xx) > EPSILON):
            rho = xy[j] - path @ xx[j] + path[:, j] * xx[j, j]
            path[:, j] = (
                np.sign(rho) * np.maximum(np.abs(rho) - penalties, 0) / xx[j, j]
            )
        if np.abs(path - previous_path).max() < EPSILON:
            break
    return path / scales


def pcr_path(moments: Moments) -> np.ndarray:
    """Fit least squares on the first 1, 2, ... principal components of the standardised predictors."""
    scales = moments.scales[:-1]
    xx, xy = _standardised_normal_equations(moments, scales)
    eigvals, eigvecs = principal_components(xx)
    slopes = eigvecs.T @ xy / np.where(eigvals > EPSILON * eigvals[0], eigvals, np.inf)
    return np.cumsum(slopes[:, None] * eigvecs.T, axis=0) / scales


class PlsFactors(NamedTuple):
    """PLS factors of the standardised predictors, one row per component; `slopes` are the target's loadings."""

    weights: np.ndarray
    loadings: np.ndarray
    rotations: np.ndarray
    slopes: np.ndarray


def pls_factors(moments: Moments) -> PlsFactors:
    """Fit single-target partial least squares using the kernel algorithm of Dayal and MacGregor (1997)."""
    xx, xy = _standardised_normal_equations(moments, moments.scales[:-1])
    factors = PlsFactors(*(np.zeros_like(xx) for _ in range(3)), np.zeros_like(xy))
    tolerance = EPSILON * np.linalg.norm(xy)
    for component in range(len(xy)):
        if np.linalg.norm(xy) <= tolerance:
            break
        weight = xy / np.linalg.norm(xy)
        rotation = weight - (factors.loadings @ weight) @ factors.rotations
        variance = rotation @ xx @ rotation
        slope = rotation @ xy / variance
        for factor, row in zip(
            factors, (weight, xx @ rotation / variance, rotation, slope), strict=True
        ):
            factor[component] = row
        xy = xy - slope * (xx @ rotation)
    return factors


def pls_path(moments: Moments) -> np.ndarray:
    """Fit partial least squares with 1, 2, ... components."""
    factors = pls_factors(moments)
    return (
        np.cumsum(factors.slopes[:, None] * factors.rotations, axis=0)
        / moments.scales[:-1]
    )


class LeastSquaresSummary(NamedTuple):
    """OLS statistics per predictor; NaN for constant or perfectly collinear predictors."""

    coefficients: np.ndarray
    std_errors: np.ndarray
    inflation: np.ndarray
    degrees_of_freedom: int


def least_squares_inference(moments: Moments) -> LeastSquaresSummary:
    """Fit ordinary least squares with classical standard errors and variance inflation factors."""
    scales = moments.scales[:-1]
    xx, _ = _standardised_normal_equations(moments, scales)
    inverse = np.linalg.pinv(xx, rcond=EPSILON, hermitian=True)
    projection_diag = np.diag(inverse @ xx)
    dof = moments.n - 1 - round(projection_diag.sum())
    if dof < 1:
        raise ValueError("least squares needs more rows than coefficients")
    path = least_squares_path(moments)
    residual_var = (
        max(0.0, mean_squared_errors(path, moments, moments)[0]) * moments.n / dof
    )
    estimable = np.where(np.isclose(projection_diag, 1), 1.0, np.nan)
    variances = np.diag(inverse) * estimable
    return LeastSquaresSummary(
        path[0] * estimable,
        np.sqrt(residual_var * variances) / scales,
        variances * moments.n,
        dof,
    )
