"""Tests for random forests, boosting, SVMs and neural networks, evaluated on held-out respondents."""

import tracemalloc

import numpy as np
import pytest
from atalaya.learning import svm_grid
from atalaya.learning.svm_grid import SvmGrid
from atalaya.session import materialise, create_small_df
from tests import local_models as local
from tests.rows import report, collect_sorted_tuples


@pytest.fixture(scope="module")
def yardstick(sample_data):
    """Return the test labels and a logistic regression baseline's test AUC, test accuracy and training accuracy."""
    df = local.load_respondents(sample_data)
    x = df.drop(columns="diabetes_binary")
    y = df.diabetes_binary
    is_test = df.index % 5 == 0
    p = local.predict_probability(x, local.logistic(x[~is_test], y[~is_test]))
    is_correct = (p > 0.5) == y
    return (
        y[is_test],
        local.auc(y[is_test], p[is_test]),
        is_correct[is_test].mean(),
        is_correct[~is_test].mean(),
    )


def assert_accuracy_near_baseline(predictions_df, metrics, baseline, threshold=0.5):
    labels, baseline_auc, baseline_accuracy, _ = baseline
    ids, y_true, scores, y_pred = np.array(collect_sorted_tuples(predictions_df)).T
    assert list(ids) == list(labels.index) and list(y_true) == list(labels)
    assert list(y_pred) == list(scores >= threshold)
    assert (
        baseline_auc - 0.05
        <= local.auc(y_true, scores)
        == pytest.approx(metrics["auc"])
    )
    assert (
        baseline_accuracy - 0.05
        <= np.mean(y_pred == y_true)
        == pytest.approx(1 - metrics["error"])
    )


def test_grid_svm_matches_reference_for_same_fold_and_cost(spark):
    column_exprs = [
        "int(id % 2) AS fold_no",
        "randn(1) AS a",
        "randn(2) AS b",
        "randn(3) AS noise",
    ]
    points_df = spark.range(0, 600, 1, 2).selectExpr(*column_exprs)
    labelled_df = materialise(
        points_df.selectExpr("fold_no", "int(a * b + noise / 2 > 0) AS label", "a", "b")
    )
    grid = SvmGrid.fit(labelled_df, [0.5], [0.05, 1.0], n_folds=2, seed=1)
    train_rows = np.array(labelled_df.where("fold_no != 0").collect())
    expected_weights = local.fit_svm(
        grid.kernels[0].project(train_rows[:, 2:]), train_rows[:, 1], cost=1.0
    )
    assert np.linalg.norm(
        grid.weights[0, 1, 1:, 0] - expected_weights
    ) < 0.12 * np.linalg.norm(expected_weights)


def patch_passes_to_run_locally(monkeypatch, module, matrix):
    """Patch the module's `sum_over_partitions` to run on the driver, with `matrix` as the only batch."""
    monkeypatch.setattr(
        module,
        "sum_over_partitions",
        lambda rows, statistic, shape: statistic(iter([matrix])),
    )


def test_kernel_features_are_not_materialised_for_entire_batch(spark, monkeypatch):
    features = np.random.default_rng(0).normal(size=(10_000, 2))
    patch_passes_to_run_locally(
        monkeypatch,
        svm_grid,
        np.column_stack([np.arange(10_000) % 2, features[:, 0] > 0, features]),
    )
    kernel = svm_grid.GaussianKernelMap(0.5, 1)
    weights = np.random.default_rng(1).normal(size=(1, 1, 513, 2))
    empty_df = create_small_df(spark, [], "fold_no int, label int, a double, b double")
    tracemalloc.start()
    accuracies = SvmGrid([kernel], weights).accuracies(empty_df)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    is_correct = (
        weights[0, 0, 0] + kernel.project(features) @ weights[0, 0, 1:] > 0
    ) == (features[:, :1] > 0)
    assert accuracies[0, 0] == pytest.approx(
        [is_correct[fold::2, fold].mean() for fold in (0, 1)]
    )
    assert peak_bytes < 5e6
