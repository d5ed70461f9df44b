"""Build slowly changing dimension (SCD Type 2) versions from ordered observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from atalaya.operators.ordered import (
    OrderedGroups,
    SlicedWindowFunction,
    lead_non_null,
    lag_non_null,
    sum_before,
)


def filter_state_changes(
    observations: OrderedGroups, state: str, **extra_columns: SlicedWindowFunction
) -> OrderedGroups:
    """Keep the rows whose `state` differs from the previous non-null state. Rows with a null state are dropped.

    `extra_columns` are computed over all rows, before filtering.
    """
    with_previous = observations.with_columns(
        _earlier_state=lag_non_null(state), **extra_columns
    )
    return with_previous.where(
        f"{state} IS NOT NULL AND NOT ({state} <=> _earlier_state)"
    )


def build_scd2_versions(
    observations: OrderedGroups, attributes: Sequence[str], time_col: str
) -> DataFrame:
    """Return one row per run of equal attributes, with `version_no`, `valid_from`, `valid_to` and `is_current`.

    Comparison is null-safe, and reverting to earlier values starts a new version.
    """
    changes = filter_state_changes(observations, f"struct({', '.join(attributes)})")
    return changes.with_columns(
        _n_earlier=sum_before("1"), valid_to=lead_non_null(time_col)
    ).rows.selectExpr(
        *observations.keys,
        "int(_n_earlier + 1) AS version_no",
        *attributes,
        f"{time_col} AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
