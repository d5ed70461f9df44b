"""Exploratory analysis and preprocessing of the health survey."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from atalaya.functions.columns import map_lookup
from atalaya.learning.metrics import binary_metrics
from atalaya.learning.scaling import Standardiser
from atalaya.operators.sampling import stratified_split
from atalaya.plans.health import exploration
from atalaya.plans.health.respondents import (
    FEATURES,
    IS_TEST,
    KEY,
    LABEL,
    SCALED_FEATURES,
    complete,
    filter_labelled,
)
from atalaya.session import resolve_output_folder
from atalaya.sources.tables import Source, read_table

SPLIT_FRACTIONS = {"train": 0.6, "validation": 0.2, "test": 0.2}
# General health, BMI and age band values at or above which a respondent is considered at risk.
RISK_THRESHOLDS = {"gen_hlth": 3, "bmi": 30, "age": 9}


def _read_survey(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "health_survey")


def survey_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every column: counts, nulls, distinct values, moments and exact quartiles."""
    return exploration.profile_columns(_read_survey(spark, source), (LABEL, *FEATURES))


def survey_value_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute value counts for every column. Refused answers are counted as null."""
    return exploration.value_counts(_read_survey(spark, source), (LABEL, *FEATURES))


def survey_band_crosstab(
    spark: SparkSession,
    source: Source,
    *,
    banded: str = "bmi",
    cuts: Sequence[int] = (0, 18, 25, 30, 40, 100),
    against: str = "gen_hlth",
) -> DataFrame:
    """Bin one column and cross-tabulate the bins against another column."""
    return exploration.band_crosstab(_read_survey(spark, source), banded, cuts, against)


def survey_class_quartiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate box plot statistics for each feature and class."""
    return exploration.box_plot_stats_by_class(
        filter_labelled(_read_survey(spark, source)), FEATURES, LABEL
    )


def survey_level_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate each feature against the label and compute the positive rate per level."""
    return exploration.label_rates_by_level(
        filter_labelled(_read_survey(spark, source)), FEATURES, LABEL
    )


def survey_histograms(
    spark: SparkSession,
    source: Source,
    *,
    features: Sequence[str] = ("bmi", "ment_hlth", "phys_hlth", "age"),
    n_bins: int = 10,
) -> DataFrame:
    """Compute equal-width histograms for `features`, by default those with a wide value range."""
    return exploration.compute_histograms(_read_survey(spark, source), features, n_bins)


def survey_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation matrix and rank the correlations for each column."""
    return exploration.compute_correlations(
        _read_survey(spark, source), (LABEL, *FEATURES)
    )


def survey_class_covariance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the covariance matrices of the two classes, which discriminant analysis assumes are equal."""
    return exploration.class_covariances(
        complete(_read_survey(spark, source)), FEATURES, LABEL
    )


def survey_stratified_split(
    spark: SparkSession,
    source: Source,
    *,
    fractions: Mapping = SPLIT_FRACTIONS,
    n_folds: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Split each class by the named `fractions` and assign stratified folds within the first split."""
    labelled = filter_labelled(_read_survey(spark, source)).selectExpr(
        KEY, f"{LABEL} AS label"
    )
    return stratified_split(labelled, KEY, "label", fractions, n_folds, seed)


def survey_standard_scaling(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Standardise the non-binary features using means and standard deviations from the training set only.

    Saves the scaler to `scaler.json`. Load it with `Standardiser.load` to scale new data.
    """
    survey = complete(_read_survey(spark, source)).selectExpr(
        "*", f"{IS_TEST} AS is_test"
    )
    scaler = Standardiser.fit(survey.where("NOT is_test"), SCALED_FEATURES)
    scaler.save(spark, f"{resolve_output_folder(spark, output)}/scaler.json")
    return survey.select(
        KEY,
        "is_test",
        *(scaler.scaled(name).alias(f"{name}_z") for name in SCALED_FEATURES),
    )


def classifier_metrics(
    spark: SparkSession, source: Source, *, thresholds: Mapping = RISK_THRESHOLDS
) -> DataFrame:
    """Evaluate individual features as risk scores: a value at or above its threshold predicts diabetes."""
    threshold = map_lookup("score_name", thresholds)
    scores = _read_survey(spark, source).unpivot(
        LABEL, list(thresholds), "score_name", "score"
    )
    return binary_metrics(
        scores.withColumn("predicted", col("score") >= threshold),
        "score",
        ["score_name"],
        LABEL,
    )
