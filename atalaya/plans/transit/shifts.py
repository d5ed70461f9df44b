"""Overtime and labour rule breaches in planned shifts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from atalaya.functions.columns import percentage


@dataclass(frozen=True)
class LabourRules:
    """Daily shift limits in hours."""

    regular_hours: float = 8
    max_duty_hours: float = 13
    max_driving_hours: float = 9
    min_rest_hours: float = 11


def build_planned_shifts(trips: DataFrame) -> DataFrame:
    """Aggregate trips into one shift per driver and day, from the first departure to the last arrival.

    `rest_hours` is the time since the driver's previous shift ended, or null for their first shift.
    """
    assigned_trips = trips.where("driver_id IS NOT NULL").selectExpr(
        "driver_id",
        "date(planned_departure) AS day",
        "unix_seconds(planned_departure) AS departs",
        "unix_seconds(greatest(planned_departure, planned_arrival)) AS arrives",
    )
    shifts = assigned_trips.groupBy("driver_id", "day").agg(
        expr("min(departs) AS starts"),
        expr("max(arrives) AS ends"),
        expr("sum(arrives - departs) AS driven"),
    )
    return shifts.selectExpr(
        "driver_id",
        "day",
        "(ends - starts) / 3600 AS duty_hours",
        "driven / 3600 AS driving_hours",
        "(starts - lag(ends) OVER (PARTITION BY driver_id ORDER BY day)) / 3600 AS rest_hours",
    )


def monthly_indicators(shifts: DataFrame, rules: LabourRules) -> DataFrame:
    """Compute monthly overtime as a percentage of duty hours, and breach counts for each rule."""
    breach_conditions = {
        "n_long_duties": f"duty_hours > {rules.max_duty_hours}",
        "n_long_drives": f"driving_hours > {rules.max_driving_hours}",
        "n_short_rests": f"coalesce(rest_hours < {rules.min_rest_hours}, false)",
    }
    overtime_hours = f"sum(greatest(duty_hours - {rules.regular_hours}, 0))"
    return shifts.groupBy(expr("trunc(day, 'month') AS month")).agg(
        expr("count(*) AS n_shifts"),
        expr(f"try_divide(100 * {overtime_hours}, sum(duty_hours)) AS pct_overtime"),
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in breach_conditions.items()
        ),
        percentage(" OR ".join(breach_conditions.values())).alias(
            "pct_shifts_in_breach"
        ),
    )
