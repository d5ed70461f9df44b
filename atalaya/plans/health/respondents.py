"""Filter respondents for modelling and assign them to dataset splits and folds."""

from pyspark.sql import DataFrame

from atalaya.sources.schemas import HEALTH_FEATURES, HEALTH_LABEL

KEY = "respondent_id"
LABEL = HEALTH_LABEL
FEATURES = HEALTH_FEATURES

# The ordinal and continuous features; all others are binary (0/1).
SCALED_FEATURES = (
    "age",
    "gen_hlth",
    "income",
    "education",
    "ment_hlth",
    "bmi",
    "phys_hlth",
)

# Splits depend only on the respondent ID, so every model is evaluated on the same rows.
IS_TEST = f"pmod({KEY}, 5) = 0"
IS_VALIDATION = f"pmod({KEY}, 5) = 1"


def fold_no(n_folds: int) -> str:
    """Return a SQL expression for a row's fold number, which is independent of its dataset split."""
    return f"(pmod({KEY}, {5 * n_folds}) DIV 5)"


def filter_labelled(responses: DataFrame) -> DataFrame:
    return responses.where(f"{LABEL} IN (0, 1)")


def complete(responses: DataFrame) -> DataFrame:
    """Return the labelled responses that have no missing values."""
    return filter_labelled(responses).dropna()


def split_train_test(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split complete responses 80/20 into training and test sets, with the label copied to `label`."""
    df = complete(responses).selectExpr("*", f"{LABEL} AS label")
    return df.where(f"NOT ({IS_TEST})"), df.where(IS_TEST)
