"""Key handling: last-write-wins deduplication, uniqueness checks and dangling foreign keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


class KeyConstraintError(ValueError):
    """Raised when a key violates its unique or not-null constraint."""


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the entire row with the highest `version_cols` for each key, including its null values.

    Uses an aggregate rather than a window, so each task emits one row per key regardless of skew.
    `extra_aggs` are additional aggregates over all rows of a key.
    """
    order = (
        f"`{version_cols[0]}`"
        if len(version_cols) == 1
        else f"struct({', '.join(version_cols)})"
    )
    values = [
        expr(f"max_by(`{name}`, {order}) AS `{name}`")
        for name in rows.columns
        if name not in keys
    ]
    latest = rows.groupBy(*keys).agg(*values, *extra_aggs)
    return latest.select(*rows.columns, *latest.columns[len(rows.columns) :])


def require_unique(rows: DataFrame, key: str, table: str) -> None:
    """Raise KeyConstraintError if `key` has null or duplicate values."""
    violation = rows.groupBy(key).count().where(f"`count` > 1 OR {key} IS NULL").first()
    if violation:
        raise KeyConstraintError(
            f"{table}: {key} = {violation[key]} occurs in {violation['count']} row(s)"
        )


def find_missing_keys(
    rows: DataFrame, foreign_key: str, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return each non-null `foreign_key` absent from `parent_df` as `missing_id`, with its count as `n_rows`."""
    references = rows.selectExpr(f"{foreign_key} AS missing_id").dropna()
    counts = references.groupBy("missing_id").agg(expr("count(*) AS n_rows"))
    return counts.join(
        parent_df.selectExpr(f"{key} AS missing_id"), "missing_id", "left_anti"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
