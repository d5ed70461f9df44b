"""Regressions of body mass index on all other survey variables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from atalaya.learning import regression
from atalaya.learning.moments import Moments, moments_by_group, merge_moments
from atalaya.plans.health.respondents import FEATURES, IS_TEST, LABEL, complete, fold_no

TARGET = "bmi"
PREDICTORS = tuple(name for name in (LABEL, *FEATURES) if name != TARGET)
# Ridge and lasso penalty grid, from almost no regularisation to enough to eliminate every predictor.
PENALTIES = np.logspace(-3, 6.5, 100)
N_FOLDS = 10


@dataclass(frozen=True)
class TunedModel:
    """A model's errors at each hyperparameter value, and its coefficient path on the full training set."""

    settings: np.ndarray
    cv_mse: np.ndarray
    cv_sd: np.ndarray
    test_mse: np.ndarray
    path: np.ndarray
    intercepts: np.ndarray

    @property
    def chosen(self) -> int:
        return int(np.argmin(self.cv_mse))

    @property
    def is_chosen(self) -> np.ndarray:
        return np.arange(len(self.settings)) == self.chosen

    def report(self) -> dict:
        """Return the best hyperparameter value and its coefficients, in the predictors' original units."""
        return {
            "setting": self.settings[self.chosen].item(),
            "intercept": self.intercepts[self.chosen].item(),
            "coefficients": dict(
                zip(PREDICTORS, self.path[self.chosen].tolist(), strict=True)
            ),
        }


class RegressionStudy:
    """Fits, tunes and evaluates all models from moments computed per train/test split and fold in a single scan."""

    def __init__(self, responses: DataFrame):
        group_expr = f"{fold_no(N_FOLDS)} + IF({IS_TEST}, {N_FOLDS}, 0)"
        self._cells = moments_by_group(
            complete(responses), (*PREDICTORS, TARGET), group_expr, 2 * N_FOLDS
        )
        self.training, self.test = merge_moments(self._cells[:N_FOLDS]), merge_moments(
            self._cells[N_FOLDS:]
        )

    def _folds(self, n_folds: int, with_test_rows: bool = False) -> list[Moments]:
        moments = self._cells if with_test_rows else self._cells[:N_FOLDS]
        return [merge_moments(moments[fold::n_folds]) for fold in range(n_folds)]

    def _tune(
        self,
        fit: Callable[[Moments], np.ndarray],
        param_grid: np.ndarray,
        folds: list[Moments],
    ) -> TunedModel:
        fold_mse = regression.cross_validate(fit, folds)
        path = fit(self.training)
        test_mse = regression.mean_squared_errors(path, self.training, self.test)
        intercepts = regression.intercepts(path, self.training)
        return TunedModel(
            param_grid,
            fold_mse.mean(axis=0),
            fold_mse.std(axis=0),
            test_mse,
            path,
            intercepts,
        )

    def _penalised(self, path_fn: Callable) -> TunedModel:
        fit = partial(path_fn, penalties=PENALTIES, scales=self.training.scales[:-1])
        return self._tune(fit, PENALTIES, self._folds(5))

    def ridge(self) -> TunedModel:
        return self._penalised(regression.ridge_path)

    def lasso(self) -> TunedModel:
        return self._penalised(regression.lasso_path)

    def pcr(self) -> TunedModel:
        """Tune principal component regression. The folds include test rows, so test error is slightly optimistic."""
        folds = self._folds(N_FOLDS, with_test_rows=True)
        return self._tune(regression.pcr_path, np.arange(len(PREDICTORS)) + 1, folds)

    def pls(self) -> TunedModel:
        return self._tune(
            regression.pls_path, np.arange(len(PREDICTORS)) + 1, self._folds(N_FOLDS)
        )

    def least_squares_test_mse(self) -> float:
        path = regression.least_squares_path(self.training)
        return regression.mean_squared_errors(path, self.training, self.test).item()

    def least_squares_table(
        self, spark: SparkSession, confidence: float = 0.95
    ) -> list[tuple]:
        """Return each predictor's OLS estimate, standard error, t-statistic, confidence bounds, p-value and VIF."""
        fit = regression.least_squares_inference(self.training)
        # Use the Student's t-distribution from Apache Commons Math, which ships with Spark.
        t_dist = spark._jvm.org.apache.commons.math3.distribution.TDistribution(
            float(fit.degrees_of_freedom)
        )
        margins = (
            t_dist.inverseCumulativeProbability((1 + confidence) / 2) * fit.std_errors
        )
        t_values = fit.coefficients / np.where(
            fit.std_errors > 0, fit.std_errors, np.nan
        )
        p_values = [
            2 * t_dist.cumulativeProbability(-abs(t)) for t in t_values.tolist()
        ]
        bounds = fit.coefficients - margins, fit.coefficients + margins
        columns = (
            PREDICTORS,
            fit.coefficients,
            fit.std_errors,
            t_values,
            *bounds,
            p_values,
            fit.inflation,
        )
        return list(zip(*columns, strict=True))

    def comparison(self) -> list[tuple]:
        """Return each model's best hyperparameter value, test MSE, RMSE, and RMSE normalised by the target mean."""
        tuned = {
            "ridge": self.ridge(),
            "lasso": self.lasso(),
            "pcr": self.pcr(),
            "pls": self.pls(),
        }
        results = [("ols", None, self.least_squares_test_mse())] + [
            (name, float(model.settings[model.chosen]), model.test_mse[model.chosen])
            for name, model in tuned.items()
        ]
        mean_target = merge_moments(self._cells).means[-1]
        return [
            (name, best_param, mse, np.sqrt(mse), np.sqrt(mse) / mean_target)
            for name, best_param, mse in results
        ]
