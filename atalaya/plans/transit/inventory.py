"""Spare parts inventory per workshop. Stock is semi-additive: it can be summed across parts, but not over time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from atalaya.operators.joins import salted_join
from atalaya.session import materialise

CRITICAL_CLASS = "A"
IDLE_MONTHS = 12

_STOCK_KEYS = ("part_id", "workshop_id")
_UNITS_IN = "sum(greatest(bigint(quantity), 0))"
_UNITS_OUT = "sum(greatest(-bigint(quantity), 0))"


def _deduplicate_moves(movements: DataFrame, *columns: str) -> DataFrame:
    return movements.select(
        "move_id", "moved_at", *_STOCK_KEYS, "quantity", *columns
    ).distinct()


def _aggregate_stock_flows(
    movements: DataFrame, grain: str, attributes: tuple[str, ...]
) -> DataFrame:
    """Sum units in and out per part, workshop and period, with each attribute's latest non-null value and timestamp."""
    return (
        _deduplicate_moves(movements, *attributes)
        .groupBy(*_STOCK_KEYS, expr(f"date(date_trunc('{grain}', moved_at)) AS start"))
        .agg(
            expr(f"{_UNITS_IN} AS units_in"),
            expr(f"{_UNITS_OUT} AS units_out"),
            *(
                expr(
                    f"max((moved_at, move_id, {a})) FILTER (WHERE {a} IS NOT NULL) AS {a}"
                )
                for a in attributes
            ),
        )
    )


def _find_revaluations(flows: DataFrame, attributes: tuple[str, ...]) -> DataFrame:
    """Find the periods in which a part's attributes change, for every workshop that ever stocks the part."""
    has_changed = " OR ".join(
        f"({a} IS NOT NULL AND NOT ({a} <=> lag({a}) IGNORE NULLS OVER (PARTITION BY part_id ORDER BY start)))"
        for a in attributes
    )
    changes = (
        flows.groupBy("part_id", "start")
        .agg(*(expr(f"max({a}).{a} AS {a}") for a in attributes))
        .withColumn("differs", expr(has_changed))
        .where("differs")
    )
    return salted_join(flows.select(*_STOCK_KEYS).distinct(), changes, "part_id")


def _compute_stock_positions(
    movements: DataFrame,
    grain: str,
    attributes: tuple[str, ...],
    since: date | None = None,
) -> DataFrame:
    """Compute the closing stock position per part, workshop and `period` (day or month).

    Positions are computed only for periods with changes, then forward-filled over idle periods as the last
    step. Window size is therefore bounded by the number of periods, regardless of a part's movement count.
    """
    flows = materialise(_aggregate_stock_flows(movements, grain, attributes))
    max_period = flows.agg(F.max("start")).first()[0] or date.min
    running_window = "OVER (PARTITION BY part_id, workshop_id ORDER BY start)"
    positions = (
        flows.drop(*attributes)
        .unionByName(_find_revaluations(flows, attributes), allowMissingColumns=True)
        .repartition(*_STOCK_KEYS)
        .groupBy(*_STOCK_KEYS, "start")
        .agg(
            *(
                expr(f"max({name}) AS {name}")
                for name in ("units_in", "units_out", *attributes)
            )
        )
        .selectExpr(
            *_STOCK_KEYS,
            "units_in",
            "units_out",
            f"sum(units_in - units_out) {running_window} AS stock",
            f"max(IF(units_in IS NULL, NULL, start)) {running_window} AS last_moved",
            *(f"last({a}, true) {running_window} AS {a}" for a in attributes),
            f"greatest(start, DATE '{since or date.min}') AS first_period",
            f"coalesce(lead(start) {running_window} - INTERVAL 1 {grain}, DATE '{max_period}') AS last_period",
        )
    )
    return positions.where(
        "last_moved IS NOT NULL AND first_period <= last_period"
    ).selectExpr(
        "*",
        f"explode(sequence(first_period, last_period, INTERVAL 1 {grain})) AS period",
    )


def build_daily_snapshot(movements: DataFrame, since: date | None = None) -> DataFrame:
    """Snapshot daily flows, stock and value from a part's first movement in a workshop, or from `since` if later."""
    return _compute_stock_positions(movements, "DAY", ("unit_cost",), since).selectExpr(
        *_STOCK_KEYS,
        "period AS snapshot_date",
        "IF(period = last_moved, units_in, 0) AS units_in",
        "IF(period = last_moved, units_out, 0) AS units_out",
        "stock",
        "unit_cost",
        "CAST(stock * unit_cost AS decimal(28, 2)) AS stock_value",
    )


def monthly_indicators(movements: DataFrame) -> DataFrame:
    """Compute each workshop's month-end stock value, its critical and idle percentages, and critical stockouts."""
    value = "stock * coalesce(unit_cost, 0)"
    is_critical = f"abc_class = '{CRITICAL_CLASS}'"
    is_idle = f"add_months(last_moved, {IDLE_MONTHS}) <= period"

    def build_value_pct_sql(condition: str) -> str:
        return f"IF(sum({value}) > 0, 100 * double(sum(IF({condition}, {value}, 0))) / sum({value}), NULL)"

    return (
        _compute_stock_positions(movements, "MONTH", ("unit_cost", "abc_class"))
        .groupBy("workshop_id", expr("date_format(period, 'yyyy-MM') AS year_month"))
        .agg(
            expr(f"CAST(sum({value}) AS decimal(28, 2)) AS stock_value"),
            expr(f"{build_value_pct_sql(is_critical)} AS pct_critical"),
            expr(f"{build_value_pct_sql(is_idle)} AS pct_idle"),
            expr(f"count_if({is_critical} AND stock <= 0) AS n_critical_empty"),
        )
    )


def stockout_risk(movements: DataFrame, days: int) -> DataFrame:
    """Estimate days of cover from the net outflow over the last `days`, and flag stock with cover below `days`."""
    max_date = movements.selectExpr("date(max(moved_at))").first()[0] or date.min
    lookback_filter = f"FILTER (WHERE datediff(DATE '{max_date}', moved_at) < {days})"
    days_of_cover = f"{days} * greatest(stock, 0) / (recent_out - recent_in)"
    return (
        _deduplicate_moves(movements)
        .groupBy(*_STOCK_KEYS)
        .agg(
            expr("sum(quantity) AS stock"),
            expr(f"coalesce({_UNITS_IN} {lookback_filter}, 0) AS recent_in"),
            expr(f"coalesce({_UNITS_OUT} {lookback_filter}, 0) AS recent_out"),
        )
        .selectExpr(
            "*", f"IF(recent_out > recent_in, {days_of_cover}, NULL) AS days_of_cover"
        )
        .selectExpr("*", f"coalesce(days_of_cover < {days}, false) AS at_risk")
    )
