"""Logistic regression and linear discriminant analysis (LDA) for predicting the diabetes label."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from atalaya.learning.linear import Discriminant, GroupedExamples, fit_discriminant
from atalaya.learning.moments import moments_by_group, merge_moments
from atalaya.plans.health.respondents import IS_TEST, LABEL, complete, fold_no

# The strongest single predictor, and a small model that is still interpretable.
FEATURE_SETS = {"single": ("gen_hlth",), "triple": ("gen_hlth", "bmi", "age")}

FeatureSets = Mapping[str, Sequence[str]]


def _all_features(feature_sets: FeatureSets) -> list[str]:
    return sorted({name for features in feature_sets.values() for name in features})


def fit_logistic_terms(train_df: DataFrame, feature_sets: FeatureSets) -> list[tuple]:
    """Fit a logistic regression for each feature set.

    Returns each term's coefficient, standard error and odds ratio, and the model's pseudo R-squared.
    """
    examples = GroupedExamples(train_df, _all_features(feature_sets), LABEL, "0", 1)
    models = examples.fit_logistic(
        [(features, [0]) for features in feature_sets.values()]
    )
    return [
        (name, term, coef, std_error, np.exp(coef), model.pseudo_r2)
        for name, model in zip(feature_sets, models, strict=True)
        for term, coef, std_error in zip(
            ("intercept", *model.features), model.weights, model.std_errors, strict=True
        )
    ]


def train_discriminant(train_df: DataFrame, features: Sequence[str]) -> Discriminant:
    return fit_discriminant(*moments_by_group(train_df, features, LABEL, 2))


class ValidationResult(NamedTuple):
    """Confusion matrices for one model and feature set, indexed by [label, prediction]."""

    model: str
    feature_set: str
    folds: np.ndarray
    training: np.ndarray
    test: np.ndarray

    def summary(self) -> tuple:
        """Return model, feature set, mean and standard deviation of fold accuracy, and training and test accuracy."""
        accuracies = [_accuracy(fold) for fold in self.folds if fold.any()]
        return (
            *self[:2],
            np.mean(accuracies),
            np.std(accuracies),
            _accuracy(self.training),
            _accuracy(self.test),
        )


def _accuracy(confusion: np.ndarray) -> float:
    return np.trace(confusion) / (confusion.sum() or np.nan)


def cross_validate(
    responses: DataFrame, feature_sets: FeatureSets, n_folds: int
) -> list[ValidationResult]:
    """Cross-validate logistic regression and LDA, and fit both on the full training set. Fits share data scans."""
    df = complete(responses)
    features = _all_features(feature_sets)
    group_expr = f"IF({IS_TEST}, {n_folds}, {fold_no(n_folds)})"
    # Fit g is evaluated on group g. The validation folds come first, and the last group is the test set.
    train_folds = [
        [fold for fold in range(n_folds) if fold != held_out]
        for held_out in range(n_folds + 1)
    ]
    fit_specs = [
        (columns, folds) for columns in feature_sets.values() for folds in train_folds
    ]

    examples = GroupedExamples(df, features, LABEL, group_expr, n_folds + 1)
    moments = moments_by_group(
        df, features, f"2 * {group_expr} + {LABEL}", 2 * (n_folds + 1)
    )
    discriminants = [
        fit_discriminant(
            *(
                merge_moments(moments[2 * i + label] for i in folds).select(columns)
                for label in (0, 1)
            )
        )
        for columns, folds in fit_specs
    ]
    confusion_matrices = examples.confusion(
        [*examples.fit_logistic(fit_specs), *discriminants]
    )
    result_keys = [
        (model, name) for model in ("logistic", "lda") for name in feature_sets
    ]
    fold_ids = np.arange(n_folds)
    return [
        ValidationResult(
            *key,
            matrices[fold_ids, fold_ids],
            matrices[-1, :-1].sum(axis=0),
            matrices[-1, -1],
        )
        for key, matrices in zip(
            result_keys, np.split(confusion_matrices, len(result_keys)), strict=True
        )
    ]
