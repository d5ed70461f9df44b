"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

    P(grade > k) = sigmoid(weights . features - thresholds[k])

The ordered thresholds share one weight vector. Weights are non-negative and lasso-penalised, so the
solution is sparse. Fitting alternates between Newton's method on a small active set of features and
a Spark pass over all features that adds those that would still reduce the loss. Only the active set is
collected to the driver. The selected features are then refitted with a weaker penalty (relaxed lasso;
Meinshausen, 2007), because a penalty that selects well over-shrinks the weights for texts with only a
word or two of evidence.
"""

from dataclasses import dataclass

import numpy as np

from atalaya.llm.batches import parent_indices
from atalaya.llm.feature_table import FeatureColumns, FeatureTable, SparseRows

_MAX_ENTERING_FEATURES = 96
_MAX_PASSES = 60
# Factor by which a feature's gradient must exceed its penalty to justify another pass.
_TOLERANCE = 1.05
_RELAXATION = 0.25
_RIDGE = 0.02


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: sorted `features`, their `weights`, and increasing `thresholds`, one per grade above 0."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        in_model = np.isin(rows.features, self.features)
        terms = (
            rows.values[in_model]
            * self.weights[np.searchsorted(self.features, rows.features[in_model])]
        )
        return np.bincount(
            parent_indices(rows.lengths)[in_model], terms, len(rows.lengths)
        )

    def exceedances(self, rows: SparseRows) -> np.ndarray:
        """Return P(grade > k) for each row and threshold. Each row sums to its expected grade."""
        return _sigmoid(self.margins(rows)[:, None] - self.thresholds)


def fit_ordinal(
    table: FeatureTable,
    grades: np.ndarray,
    penalty: float,
    warm_start: FeatureColumns | None = None,
) -> tuple[OrdinalModel, FeatureColumns]:
    """Fit zero-based grades and return the model with its feature columns, which can `warm_start` another fit.

    Each feature's penalty is proportional to its gradient noise. One all-zero row is added per grade
    to keep the thresholds finite when a grade is missing from the data.
    """
    n_grades = int(grades.max(initial=0)) + 1
    padded_grades = np.concatenate([grades, np.arange(n_grades)])
    cdf = np.cumsum(np.bincount(padded_grades))[:-1] / len(padded_grades)
    active = warm_start or FeatureColumns(
        np.empty(0, int), np.empty(0), np.empty((0, len(grades)))
    )
    weights, thresholds = np.zeros(len(active.features)), np.log(cdf / (1 - cdf))
    if n_grades == 1:
        return OrdinalModel(active.features, weights, thresholds), active

    def fit_active_set(l1_strength: float) -> tuple[np.ndarray, np.ndarray]:
        columns = np.pad(active.values.T, ((0, n_grades), (0, 0)))
        return _minimise_projected_newton(
            columns, padded_grades, l1_strength * active.noise, weights, thresholds
        )

    for _ in range(_MAX_PASSES):
        weights, thresholds = fit_active_set(penalty)
        active, weights = (
            FeatureColumns(*(array[weights > 0] for array in active)),
            weights[weights > 0],
        )
        margins = weights @ active.values
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        residuals = _sigmoid(bounds[grades] - margins) - _sigmoid(
            margins - bounds[grades + 1]
        )
        entering = table.steepest(
            residuals, _TOLERANCE * penalty, active.features, _MAX_ENTERING_FEATURES
        )
        if not len(entering.features):
            break
        active = FeatureColumns(
            *map(np.concatenate, zip(active, entering, strict=True))
        )
        weights = np.pad(weights, (0, len(entering.features)))
    weights, thresholds = fit_active_set(_RELAXATION * penalty)
    order = np.argsort(active.features)
    return OrdinalModel(
        active.features[order], weights[order], thresholds
    ), FeatureColumns(*(array[order] for array in active))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _minimise_projected_newton(
    columns: np.ndarray,
    grades: np.ndarray,
    penalties: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the penalised loss by projected Newton steps.

    A row's loss is the sum of two logistic losses, one each for its lower and upper threshold,
    plus a term on the gap between them that keeps the thresholds ordered.
    """
    n_weights = len(weights)
    identity = np.eye(len(thresholds))
    has_lower = grades > 0
    has_upper = grades < len(thresholds)
    design = np.block(
        [
            [columns[has_lower], -identity[grades[has_lower] - 1]],
            [-columns[has_upper], identity[grades[has_upper]]],
        ]
    )
    gap_matrix = np.hstack(
        [np.zeros((len(thresholds) - 1, n_weights)), np.diff(identity, axis=0)]
    )
    interior_counts = np.bincount(grades)[1:-1]
    is_weight = np.arange(design.shape[1]) < n_weights
    l1_penalties = np.append(penalties, np.zeros(len(thresholds)))

    def compute_loss(params: np.ndarray) -> float:
        if (gap_matrix @ params <= 0).any():
            return np.inf
        neg_log_likelihood = np.logaddexp(
            0, -(design @ params)
        ).sum() - interior_counts @ np.log(-np.expm1(-(gap_matrix @ params)))
        return (
            neg_log_likelihood
            + l1_penalties @ params
            + _RIDGE / 2 * np.square(params[:n_weights]).sum()
        )

    params = np.append(weights, thresholds)
    for _ in range(100):
        error_probs = _sigmoid(-(design @ params))
        odds = 1 / np.expm1(gap_matrix @ params)
        gradient = (
            l1_penalties
            + _RIDGE * is_weight * params
            - error_probs @ design
            - (interior_counts * odds) @ gap_matrix
        )
        hessian = (design.T * (error_probs * (1 - error_probs))) @ design + (
            gap_matrix.T * (interior_counts * odds * (1 + odds))
        ) @ gap_matrix
        hessian += np.diag(_RIDGE * is_weight + 1e-9)
        step = _bounded_step(gradient, hessian, np.where(is_weight, -params, -np.inf))
        prev_loss = compute_loss(params)
        while (new_loss := compute_loss(params + step)) > prev_loss:
            step /= 2
        params = params + step
        if prev_loss - new_loss < 1e-3:
            break
    return params[:n_weights], params[n_weights:]


def _bounded_step(
    gradient: np.ndarray, hessian: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    """Find the step that minimises the quadratic model subject to `lower_bounds`, using an active-set method."""
    step = np.zeros(len(gradient))
    is_free = lower_bounds < 0
    for _ in range(10 * len(gradient)):
        direction = np.zeros(len(step))
        direction[is_free] = -_solve_cholesky(
            hessian[np.ix_(is_free, is_free)], (gradient + hessian @ step)[is_free]
        )
        step_limits = np.divide(
            lower_bounds - step,
            direction,
            out=np.full(len(step), np.inf),
            where=direction < 0,
        )
        if step_limits.min() < 1:
            step += step_limits.min() * direction
            step[step_limits.argmin()], is_free[step_limits.argmin()] = (
                lower_bounds[step_limits.argmin()],
                False,
            )
            continue
        step += direction
        multipliers = np.where(is_free, 0, gradient + hessian @ step)
        if multipliers.min() > -1e-9:
            break
        is_free[multipliers.argmin()] = True
    return step


def _solve_cholesky(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve `matrix @ x = rhs` by Cholesky decomposition.

    This avoids OpenBLAS's threaded LU, which can deadlock after the process forks, as it does when starting Spark.
    """
    lower, x = np.linalg.cholesky(matrix), rhs.copy()
    for i in range(len(x)):
        x[i] = (x[i] - lower[i, :i] @ x[:i]) / lower[i, i]
    for i in reversed(range(len(x))):
        x[i] = (x[i] - lower[i + 1 :, i] @ x[i + 1 :]) / lower[i, i]
    return x
