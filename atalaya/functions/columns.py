"""General-purpose column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, create_map, expr, inline, lit, struct


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def evaluate_once(**columns: Column) -> Column:
    """Project expensive expressions through a generator so downstream filters do not re-evaluate them."""
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def map_lookup(key: Column | str, mapping: Mapping[str, float]) -> Column:
    """Look up each key in a small numeric mapping, returning null for missing keys."""
    return create_map(
        *(lit(x) for name, value in mapping.items() for x in (name, float(value)))
    )[as_column(key)]


def rounded_ratio(numerator: str, denominator: str, decimals: int = 0) -> Column:
    """Divide two integer expressions, rounding half away from zero with exact integer arithmetic."""
    scale = 10**decimals
    adjusted_numerator = f"{2 * scale} * abs({numerator}) + ({denominator})"
    return expr(
        f"int(sign({numerator})) * (({adjusted_numerator}) DIV nullif(2 * ({denominator}), 0)) / {scale}"
    )


def percentage(condition: str) -> Column:
    """Return an aggregate for the percentage of rows matching a condition, ignoring rows where it is null."""
    return expr(f"try_divide(100 * count_if({condition}), count({condition}))")
