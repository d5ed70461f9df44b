"""Skew-tolerant window functions over groups of any size.

A standard window processes a whole group in one task. Here the rows are range-partitioned by group and
sort keys, which splits a large group into normal-sized slices. Each function is evaluated within a
slice, then combined with the contribution of the group's other slices, using one summary row per slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from atalaya.session import materialise

SLICE, ROW = "_slice", "_row"
# Identifies the rows of one group within one slice. It is a struct so that joins also match null keys.
_SLICE_COLUMN = "_piece"
_SLICE_WINDOW = f"PARTITION BY {_SLICE_COLUMN} ORDER BY {ROW}"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class SlicedWindowFunction(NamedTuple):
    """SQL templates for a window function that can be evaluated slice by slice."""

    value: str
    summary: str
    window: str
    combine: str


def lag_non_null(value: str) -> SlicedWindowFunction:
    """Return the previous non-null `value` in the group."""
    summary = f"max_by({value}, {ROW}) FILTER (WHERE {value} IS NOT NULL)"
    return SlicedWindowFunction(
        value,
        summary,
        "lag({value}) IGNORE NULLS OVER ({order})",
        "coalesce({own}, {others})",
    )


def lead_non_null(value: str) -> SlicedWindowFunction:
    """Return the next non-null `value` in the group."""
    summary = f"min_by({value}, {ROW}) FILTER (WHERE {value} IS NOT NULL)"
    return SlicedWindowFunction(
        value,
        summary,
        "lead({value}) IGNORE NULLS OVER ({order})",
        "coalesce({own}, {others})",
    )


def sum_before(value: str) -> SlicedWindowFunction:
    """Return the sum of `value` over the group's preceding rows, or 0 if there are none."""
    window = f"sum({{value}}) OVER ({{order}} {_PRECEDING_FRAME})"
    return SlicedWindowFunction(
        value, f"sum({value})", window, "coalesce({own}, 0) + coalesce({others}, 0)"
    )


def max_before(value: str) -> SlicedWindowFunction:
    """Return the maximum `value` over the group's preceding rows, or null if there are none."""
    window = f"max({{value}}) OVER ({{order}} {_PRECEDING_FRAME})"
    return SlicedWindowFunction(
        value, f"max({value})", window, "greatest({own}, {others})"
    )


def sum_after(value: str) -> SlicedWindowFunction:
    """Return the sum of `value` over the group's following rows, or 0 if there are none."""
    return sum_before(value)._replace(
        window=f"sum({{value}}) OVER ({{order}} DESC {_PRECEDING_FRAME})"
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within their groups and range-partitioned into slices. Null is a valid group key."""

    sliced: DataFrame
    keys: tuple[str, ...]
    n_slices: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Sort and slice `df`. Range bounds are sampled, so a checkpoint keeps the slices stable."""
        sliced = materialise(
            df.orderBy(*keys, *order).selectExpr(
                "*",
                f"spark_partition_id() AS {SLICE}",
                f"monotonically_increasing_id() AS {ROW}",
            )
        )
        return cls(sliced, tuple(keys), sliced.rdd.getNumPartitions())

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE, ROW)

    def where(self, condition: Column | str) -> "OrderedGroups":
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **functions: SlicedWindowFunction) -> "OrderedGroups":
        """Add one column per window function."""
        df, cross_slice = self._with_piece(self.sliced), dict.fromkeys(
            functions, "NULL"
        )
        if self.n_slices > 1:
            cross_slice = {name: f"_others_{name}" for name in functions}
            df = self._join_summaries(
                [
                    f"{function.summary} AS {name}"
                    for name, function in functions.items()
                ],
                [
                    f"{f.window.format(value=name, order=self._across)} {cross_slice[name]}"
                    for name, f in functions.items()
                ],
            )
        columns = []
        for name, function in functions.items():
            in_slice = function.window.format(value=function.value, order=_SLICE_WINDOW)
            columns.append(
                f"{function.combine.format(own=in_slice, others=cross_slice[name])} AS {name}"
            )
        return replace(self, sliced=df.selectExpr(*self.sliced.columns, *columns))

    @classmethod
    def numbered(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        output_col: str,
    ) -> DataFrame:
        """Number each group's rows from 1. Row ids are consecutive in unfiltered slices, avoiding a second sort."""
        groups = cls.of(df, keys, order)
        if groups.n_slices <= 1:
            row_number = f"bigint(row_number() OVER ({_SLICE_WINDOW}))"
            return groups._with_piece(groups.sliced).select(
                *df.columns, expr(row_number).alias(output_col)
            )
        offset = f"coalesce(sum(_n) OVER ({groups._across} {_PRECEDING_FRAME}), 0) - _first + 1 AS _offset"
        with_offsets = groups._join_summaries(
            ["count(*) AS _n", f"min({ROW}) AS _first"], [offset]
        )
        return with_offsets.select(
            *df.columns, expr(f"{ROW} + _offset").alias(output_col)
        )

    @property
    def _across(self) -> str:
        """The window spec over a group's summary rows, of which there is at most one per slice."""
        return (
            f"PARTITION BY {', '.join(self.keys)} ORDER BY {SLICE}"
            if self.keys
            else f"ORDER BY {SLICE}"
        )

    def _with_piece(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_SLICE_COLUMN, struct(SLICE, *self.keys))

    def _join_summaries(
        self, summary_exprs: Sequence[str], cross_slice_exprs: Sequence[str]
    ) -> DataFrame:
        """Aggregate by slice and group, evaluate `cross_slice_exprs` on the summaries, and join back to the rows."""
        summaries = self._with_piece(
            self.sliced.groupBy(SLICE, *self.keys).agg(*map(expr, summary_exprs))
        )
        return self._with_piece(self.sliced).join(
            summaries.selectExpr(_SLICE_COLUMN, *cross_slice_exprs),
            _SLICE_COLUMN,
            "left",
        )
