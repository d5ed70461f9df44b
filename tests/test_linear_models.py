"""Test that models fitted from distributed sums match reference fits on the full matrices."""

import math

import numpy as np
import pytest
from atalaya.jobs import health_exploration as exploration
from atalaya.jobs import health_regression as regression
from atalaya.learning import sums
from atalaya.learning.moments import compute_moments
from tests import local_models as local
from tests.rows import read_rows, report, collect_sorted_tuples

FEATURE_SETS = {"single": ["gen_hlth"], "triple": ["gen_hlth", "bmi", "age"]}


@pytest.fixture(scope="module")
def everyone(sample_data):
    return local.load_respondents(sample_data)


@pytest.fixture(scope="module")
def split(everyone):
    return everyone[everyone.index % 5 != 0], everyone[everyone.index % 5 == 0]


def folds(df, n_folds):
    fold_ids = df.index // 5 % n_folds
    return [
        (df[fold_ids != fold_id], df[fold_ids == fold_id]) for fold_id in range(n_folds)
    ]


def compute_test_mse(fit, hyperparam, train_df, test_df, scaled_by=None) -> float:
    x_train = train_df.drop(columns="bmi")
    x_test = test_df.drop(columns="bmi")
    scales = (
        (train_df if scaled_by is None else scaled_by)[x_train.columns]
        .std(ddof=0)
        .replace(0, 1)
    )
    weights = fit(
        ((x_train - x_train.mean()) / scales).to_numpy(),
        (train_df.bmi - train_df.bmi.mean()).to_numpy(),
        hyperparam,
    )
    return np.mean(
        (
            (x_test - x_train.mean()) / scales @ weights
            + train_df.bmi.mean()
            - test_df.bmi
        )
        ** 2
    )


@pytest.mark.parametrize(
    ("job", "fit"),
    [
        (regression.ridge_regression_cv, local.ridge),
        (regression.lasso_regression_cv, local.lasso),
    ],
)
def test_penalised_regressions(spark, sample_data, split, tmp_path, job, fit):
    rows = job(spark, sample_data, str(tmp_path)).orderBy("grid_no").collect()
    assert [row.penalty for row in rows] == pytest.approx(
        [10 ** (-3 + 9.5 * n / 99) for n in range(100)]
    )
    for row in rows[::14]:
        fold_mses = [
            compute_test_mse(fit, row.penalty, *fold, scaled_by=split[0])
            for fold in folds(split[0], 5)
        ]
        assert (row.cv_mse, row.test_mse) == pytest.approx(
            (np.mean(fold_mses), compute_test_mse(fit, row.penalty, *split))
        )
    [best_row] = [row for row in rows if row.is_chosen]
    assert best_row.cv_mse == min(row.cv_mse for row in rows)
    model = report(tmp_path / f"{fit.__name__}.json")
    predicted = model["intercept"] + sum(
        split[1][name] * value for name, value in model["coefficients"].items()
    )
    assert np.mean((predicted - split[1].bmi) ** 2) == pytest.approx(best_row.test_mse)


@pytest.mark.parametrize(
    ("job", "fit", "folds_hold_test_rows"),
    [
        (regression.pcr_regression_cv, local.principal_component_regression, True),
        (regression.pls_regression_cv, local.partial_least_squares, False),
    ],
)
def test_component_regressions(
    spark, sample_data, everyone, split, job, fit, folds_hold_test_rows
):
    rows = collect_sorted_tuples(job(spark, sample_data))
    for n_components, *metrics, _ in [*rows[:4], rows[7]]:
        cv_folds = folds(everyone if folds_hold_test_rows else split[0], 10)
        fold_mses = [compute_test_mse(fit, n_components, *fold) for fold in cv_folds]
        assert metrics == pytest.approx(
            [
                np.mean(fold_mses),
                np.std(fold_mses),
                compute_test_mse(fit, n_components, *split),
            ]
        )
    assert rows[20][3] == pytest.approx(compute_test_mse(local.ridge, 0, *split))


def test_model_comparison(spark, sample_data, everyone, split):
    fit_functions = {
        "lasso": local.lasso,
        "pcr": local.principal_component_regression,
        "pls": local.partial_least_squares,
    }
    rows = collect_sorted_tuples(
        regression.regression_model_comparison(spark, sample_data)
    )
    assert [model for model, *_ in rows] == ["lasso", "ols", "pcr", "pls", "ridge"]
    for model, hyperparam, *metrics in rows:
        mse = compute_test_mse(
            fit_functions.get(model, local.ridge),
            int(hyperparam) if model[0] == "p" else hyperparam or 0,
            *split,
        )
        assert metrics == pytest.approx([mse, mse**0.5, mse**0.5 / everyone.bmi.mean()])


def compute_two_sided_p_value(t: float, dof: int) -> float:
    x = np.linspace(0, abs(t), 20_001)
    norm_const = math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(dof * math.pi)
    return 1 - 2 * np.trapezoid(norm_const * (1 + x**2 / dof) ** (-(dof + 1) / 2), x)


def test_least_squares_report(spark, sample_data, split):
    x, y = split[0].drop(columns="bmi"), split[0].bmi
    design, dof = local.add_intercept(x), len(x) - 22
    weights, [rss], *_ = np.linalg.lstsq(design, y)
    std_errors = np.sqrt(rss / dof * np.diag(np.linalg.inv(design.T @ design)))
    rows = {
        row.predictor: row
        for row in regression.ols_collinearity_report(spark, sample_data).collect()
    }
    for name, weight, std_error in zip(
        x.columns, weights[1:], std_errors[1:], strict=True
    ):
        row, [auxiliary_rss] = (
            rows[name],
            np.linalg.lstsq(local.add_intercept(x.drop(columns=name)), x[name])[1],
        )
        vif = x[name].var(ddof=0) * len(x) / auxiliary_rss
        assert (*row[1:4], row.vif) == pytest.approx(
            (weight, std_error, weight / std_error, vif)
        )
        assert row.p_value == pytest.approx(
            compute_two_sided_p_value(row.t_value, dof), abs=1e-7
        )
        for bound in (row.conf_low, row.conf_high):
            assert compute_two_sided_p_value(
                (bound - weight) / std_error, dof
            ) == pytest.approx(0.05)


def test_regressions_handle_constant_and_duplicate_predictors(
    spark, sample_data, source_of
):
    rows = [
        row | {"stroke": 1, "fruits": row["veggies"]}
        for row in read_rows(sample_data, "health_survey")
    ]
    source = source_of(health_survey=rows)
    report_df = regression.ols_collinearity_report(spark, source)
    assert collect_sorted_tuples(report_df.where("vif IS NULL"), "predictor") == [
        ("fruits",),
        ("stroke",),
        ("veggies",),
    ]
    test_mses = [
        mse
        for (mse,) in collect_sorted_tuples(
            regression.regression_model_comparison(spark, source), "test_mse"
        )
    ]
    assert test_mses[-1] < 1.02 * test_mses[0]


def test_approximate_quartiles_are_within_one_percent(spark, sample_data):
    responses = read_rows(sample_data, "health_survey")
    rows = collect_sorted_tuples(
        exploration.survey_class_quartiles_approx(spark, sample_data)
    )
    assert len(rows) == 42
    for feature, label, count, min_value, *quartiles, max_value in rows:
        values = np.array(
            [
                r[feature]
                for r in responses
                if r["diabetes_binary"] == label and r[feature] is not None
            ]
        )
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for p, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (
                np.mean(values < quartile) - 0.01
                <= p
                <= np.mean(values <= quartile) + 0.01
            )


def test_split_covers_every_labelled_respondent_once(spark, sample_data):
    labelled = [
        r
        for r in read_rows(sample_data, "health_survey")
        if r["diabetes_binary"] in (0, 1)
    ]
    rows = collect_sorted_tuples(
        exploration.survey_stratified_split(spark, sample_data),
        "respondent_id",
        "label",
    )
    assert rows == sorted((r["respondent_id"], r["diabetes_binary"]) for r in labelled)


def test_tree_aggregation_combines_partition_sums(spark, monkeypatch):
    monkeypatch.setattr(sums, "FAN_IN", 3)
    moments = compute_moments(spark.range(0, 10, 1, 14), ["id"])
    assert moments.products.tolist() == [[10, 45], [45, 285]]
