"""Regress body mass index on the other survey features. Each job scans the survey once."""

from pyspark.sql import DataFrame, SparkSession

from atalaya.learning.regression import pls_factors
from atalaya.plans.health.regressions import PREDICTORS, RegressionStudy, TunedModel
from atalaya.session import resolve_output_folder, create_small_df
from atalaya.sources.sinks import write_report
from atalaya.sources.tables import Source, read_table


def _load_study(spark: SparkSession, source: Source) -> RegressionStudy:
    return RegressionStudy(read_table(spark, source, "health_survey"))


def _build_component_report(spark: SparkSession, model: TunedModel) -> DataFrame:
    columns = model.settings, model.cv_mse, model.cv_sd, model.test_mse, model.is_chosen
    schema = "n_components int, cv_mse double, cv_sd double, test_mse double, is_chosen boolean"
    return create_small_df(spark, zip(*columns, strict=True), schema)


def ols_collinearity_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Fit OLS and report each predictor's coefficient, uncertainty and variance inflation factor.

    Writes the test MSE to `ols.json`.
    """
    study = _load_study(spark, source)
    write_report(
        spark,
        f"{resolve_output_folder(spark, output)}/ols.json",
        test_mse=study.least_squares_test_mse(),
    )
    return create_small_df(
        spark,
        study.least_squares_table(spark),
        "predictor string, coefficient double, std_error double, t_value double,"
        " conf_low double, conf_high double, p_value double, vif double",
    )


def ridge_regression_cv(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Cross-validate a grid of 100 ridge penalties. Writes the selected coefficients to `ridge.json`."""
    model = _load_study(spark, source).ridge()
    write_report(
        spark, f"{resolve_output_folder(spark, output)}/ridge.json", **model.report()
    )
    columns = (
        range(len(model.settings)),
        model.settings,
        model.cv_mse,
        model.test_mse,
        model.is_chosen,
    )
    schema = (
        "grid_no int, penalty double, cv_mse double, test_mse double, is_chosen boolean"
    )
    return create_small_df(spark, zip(*columns, strict=True), schema)


def lasso_regression_cv(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Tune the lasso penalty by cross-validation and count the zero coefficients at each penalty.

    Writes the selected coefficients to `lasso.json`.
    """
    model = _load_study(spark, source).lasso()
    write_report(
        spark, f"{resolve_output_folder(spark, output)}/lasso.json", **model.report()
    )
    n_zero = (model.path == 0).sum(axis=1)
    columns = (
        range(len(model.settings)),
        model.settings,
        model.cv_mse,
        model.test_mse,
        n_zero,
        model.is_chosen,
    )
    schema = "grid_no int, penalty double, cv_mse double, test_mse double, n_zero int, is_chosen boolean"
    return create_small_df(spark, zip(*columns, strict=True), schema)


def pcr_regression_cv(spark: SparkSession, source: Source) -> DataFrame:
    """Tune the number of components for principal component regression by 10-fold cross-validation."""
    return _build_component_report(spark, _load_study(spark, source).pcr())


def pls_regression_cv(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Tune the number of components for partial least squares regression by 10-fold cross-validation.

    Writes the selected model's coefficients, weights, loadings and rotations to `pls.json`.
    """
    study = _load_study(spark, source)
    model = study.pls()
    factors = pls_factors(study.training)._asdict()
    selected_factors = {
        name: matrix[: model.chosen + 1].tolist() for name, matrix in factors.items()
    }
    write_report(
        spark,
        f"{resolve_output_folder(spark, output)}/pls.json",
        **model.report(),
        predictors=PREDICTORS,
        **selected_factors,
    )
    return _build_component_report(spark, model)


def regression_model_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare OLS with tuned ridge, lasso, PCR and PLS by their error on the same test set."""
    schema = "model string, setting double, test_mse double, test_rmse double, relative_rmse double"
    return create_small_df(spark, _load_study(spark, source).comparison(), schema)
