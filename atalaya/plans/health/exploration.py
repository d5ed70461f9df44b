"""Profiles, distributions and correlations of integer columns, each computed in a single table scan."""

from collections.abc import Sequence
from itertools import pairwise, permutations, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, percentile_approx

from atalaya.learning.moments import moments_by_group, pairwise_correlations
from atalaya.operators.ordered import OrderedGroups, sum_before
from atalaya.session import materialise, create_small_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def _unpivot_features(
    df: DataFrame, columns: Sequence[str], *id_cols: str
) -> DataFrame:
    return df.unpivot(list(id_cols), list(columns), "feature", "level")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows for each `feature` and `level`, including nulls."""
    return (
        _unpivot_features(df, columns)
        .groupBy("feature", "level")
        .agg(expr("count(*) AS n_rows"))
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, moments and exact quartiles for each column from its value counts."""
    counts = value_counts(df, columns).selectExpr(
        "*", "IF(level IS NULL, 0, n_rows) AS n"
    )
    ordered = OrderedGroups.of(counts, ["feature"], ["level"])
    feature_stats = ordered.rows.groupBy("feature").agg(
        expr("sum(n) AS total"),
        expr("try_divide(sum(double(level) * n), sum(n)) AS mean"),
    )

    def value_at(position: str) -> str:
        return f"min(double(level)) FILTER (WHERE smaller + n > {position})"

    def quantile(p: float) -> str:
        position = f"{p}D * (total - 1)"
        lower = value_at(f"floor({position})")
        upper = value_at(f"ceil({position})")
        return f"{lower} + ({upper} - {lower}) * ({position} % 1)"

    return (
        ordered.with_columns(smaller=sum_before("n"))
        .rows.join(broadcast(feature_stats), "feature")
        .groupBy(expr("feature AS column_name"), "total", "mean")
        .agg(
            expr("total AS n_values"),
            expr("sum(n_rows) - total AS n_nulls"),
            expr("count(level) AS n_distinct"),
            expr("mean AS mean_value"),
            expr(
                "sqrt(try_divide(sum(n * pow(level - mean, 2)), total - 1)) AS sd_value"
            ),
            expr("double(min(level)) AS min_value"),
            *(expr(f"{quantile(p)} AS {name}") for name, p in QUARTILES.items()),
            expr("double(max(level)) AS max_value"),
        )
        .drop("total", "mean")
    )


def box_plot_stats_by_class(
    df: DataFrame, columns: Sequence[str], label_col: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute min, max and approximate quartiles per feature and class, using fixed-size quantile sketches."""
    quartiles = percentile_approx(
        "level", list(QUARTILES.values()), round(1 / rank_error)
    )
    return (
        _unpivot_features(df, columns, label_col)
        .where("level IS NOT NULL")
        .groupBy("feature", expr(f"{label_col} AS label"))
        .agg(
            expr("count(*) AS n_values"),
            expr("min(level) AS min_value"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
            expr("max(level) AS max_value"),
        )
    )


def label_rates_by_level(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Cross-tabulate each feature's levels against a 0/1 label."""
    return (
        _unpivot_features(df, columns, label_col)
        .where("level IS NOT NULL")
        .groupBy("feature", "level")
        .agg(expr("count(*) AS n_rows"), expr(f"sum({label_col}) AS n_positive"))
        .selectExpr(
            "*",
            "n_rows - n_positive AS n_negative",
            "n_positive / n_rows AS positive_rate",
        )
    )


def band_crosstab(
    df: DataFrame, band_col: str, edges: Sequence[int], level_col: str
) -> DataFrame:
    """Count rows per band of `band_col` and level of `level_col`. Bands are right-closed: (low, high]."""
    if len(edges) < 2 or any(low >= high for low, high in pairwise(edges)):
        raise ValueError("give at least two cuts, in ascending order")
    when_clauses = " ".join(
        f"WHEN {band_col} <= {high} THEN '({low}, {high}]'"
        for low, high in pairwise(edges)
    )
    pairs = df.where(f"{band_col} > {edges[0]}").selectExpr(
        f"CASE {when_clauses} END AS band", f"{level_col} AS level"
    )
    counts = pairs.dropna().groupBy("band", "level").agg(expr("count(*) AS n_rows"))
    return counts.selectExpr(
        "*", "n_rows / sum(n_rows) OVER (PARTITION BY band) AS share_of_band"
    )


def compute_histograms(df: DataFrame, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Count rows in `n_bins` equal-width bins between each feature's min and max, including empty bins."""
    counts = materialise(value_counts(df, columns).where("level IS NOT NULL"))
    ranges = counts.groupBy("feature").agg(
        expr("bigint(min(level)) AS low"),
        expr("bigint(max(level)) - min(level) AS span"),
    )
    bin_expr = f"int(least(coalesce({n_bins} * (level - low) DIV nullif(span, 0), 0), {n_bins - 1})) AS bin_no"
    binned = counts.join(broadcast(ranges), "feature").selectExpr(
        *ranges.columns, bin_expr, "n_rows"
    )
    all_bins = ranges.selectExpr(
        "*", f"explode(sequence(0, {n_bins - 1})) AS bin_no", "0L AS n_rows"
    )
    return (
        binned.unionByName(all_bins)
        .groupBy(*ranges.columns, "bin_no")
        .agg(expr("sum(n_rows) AS n_rows"))
        .selectExpr(
            "feature",
            "bin_no",
            f"low + bin_no * span / {n_bins} AS bin_start",
            f"low + (bin_no + 1) * span / {n_bins} AS bin_end",
            "n_rows",
        )
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for each ordered column pair, ranked by absolute value within `column_a`."""
    n_rows, r = pairwise_correlations(df, columns)
    pairs = (
        (columns[a], columns[b], n_rows[a, b], r[a, b])
        for a, b in permutations(range(len(columns)), 2)
    )
    schema = "column_a string, column_b string, n_rows bigint, correlation double"
    window = "PARTITION BY column_a ORDER BY abs(correlation) DESC NULLS LAST, column_b"
    return create_small_df(df.sparkSession, pairs, schema).selectExpr(
        "*", f"row_number() OVER ({window}) AS place"
    )


def class_covariances(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute the covariance matrices of classes 0 and 1 and the Frobenius distance between them."""
    cov_negative, cov_positive = (
        (
            moments.scatter / (moments.n - 1)
            if moments.n > 1
            else np.full((len(columns),) * 2, np.nan)
        )
        for moments in moments_by_group(df, columns, label_col, 2)
    )
    distance = np.linalg.norm(cov_negative - cov_positive)
    rows = (
        (columns[a], columns[b], cov_negative[a, b], cov_positive[a, b], distance)
        for a, b in product(range(len(columns)), repeat=2)
    )
    schema = "feature_a string, feature_b string, cov_negative double, cov_positive double, frobenius_distance double"
    return create_small_df(df.sparkSession, rows, schema)
