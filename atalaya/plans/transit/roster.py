"""Labour and availability KPIs from the operator's shift roster and vehicle register."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, expr, greatest, least, lit

from atalaya.functions.columns import percentage
from atalaya.operators.ordered import OrderedGroups, max_before
from atalaya.plans.transit.repairs import explode_repair_days


@dataclass(frozen=True)
class RosterRules:
    """Shift limits in minutes. Shifts longer than `break_due_after` require breaks totalling at least `min_break`."""

    max_duty: int = 12 * 60
    min_rest: int = 11 * 60
    break_due_after: int = 6 * 60
    min_break: int = 30


def labour_indicators(roster: DataFrame, rules: RosterRules) -> DataFrame:
    """Compute overtime and breach counts for each rule, per depot and shift start month.

    Overtime is paid time in excess of agreed time, as a percentage of the paid time of shifts that
    have both values. Rest is measured from the latest end of the employee's earlier shifts in any
    depot; a negative value indicates an overlap. Null break durations are not breaches, and rest
    rules do not apply to unassigned shifts.
    """
    shifts = roster.dropDuplicates(["shift_id"])
    ordered_shifts = OrderedGroups.of(shifts, ["driver_id"], ["starts_at", "shift_id"])
    shift_metrics = ordered_shifts.with_columns(
        free_since=max_before("ends_at")
    ).rows.selectExpr(
        "*",
        "(unix_seconds(ends_at) - unix_seconds(starts_at)) / 60 AS duty",
        "nvl2(driver_id, (unix_seconds(starts_at) - unix_seconds(free_since)) / 60, NULL) AS rest",
        "bigint(paid_minutes) - agreed_minutes AS beyond",
    )
    breach_conditions = {
        "n_long_shifts": f"duty > {rules.max_duty}",
        "n_missed_breaks": f"duty > {rules.break_due_after} AND break_minutes < {rules.min_break}",
        "n_short_rests": f"rest >= 0 AND rest < {rules.min_rest}",
        "n_overlaps": "rest < 0",
    }
    return shift_metrics.groupBy(
        "depot", expr("date_format(starts_at, 'yyyy-MM') AS year_month")
    ).agg(
        expr("count(*) AS n_shifts"),
        expr("count_if(driver_id IS NULL) AS n_unassigned"),
        expr(
            "try_divide(100 * sum(greatest(beyond, 0)), sum(nvl2(beyond, paid_minutes, 0))) AS pct_overtime"
        ),
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in breach_conditions.items()
        ),
        percentage(f"coalesce({' OR '.join(breach_conditions.values())}, false)").alias(
            "pct_shifts_in_breach"
        ),
    )


def depot_availability(vehicles: DataFrame, repairs: DataFrame) -> DataFrame:
    """Compute in-fleet vehicle-days and the percentage not spent in repair, per depot and month.

    `vehicles` is the vehicle dimension. The output covers the months from the earliest to the latest
    repair day. Each vehicle's repair days in a month are encoded as a bitmask to avoid joining at
    daily grain.
    """
    repair_days = explode_repair_days(repairs)
    min_date, max_date = repair_days.selectExpr(
        "trunc(min(day), 'month')", "last_day(max(day))"
    ).first()
    repair_bitmasks = repair_days.groupBy(
        "vehicle_id", expr("trunc(day, 'month') AS month")
    ).agg(expr("bit_or(shiftleft(1L, day(day))) AS days_lost"))
    start = greatest("valid_from", lit(min_date).cast("date")).alias("start")
    end = least(date_sub("valid_to", 1), lit(max_date).cast("date")).alias("end")
    fleet_periods = (
        vehicles.where(col("in_fleet") & lit(min_date is not None))
        .select("vehicle_id", "depot", start, end)
        .where("start <= end")
        .selectExpr(
            "*",
            "explode(sequence(trunc(start, 'month'), end, INTERVAL 1 MONTH)) AS month",
        )
        .withColumn(
            "days",
            expr(
                "(2L << day(least(end, last_day(month)))) - (1L << day(greatest(start, month)))"
            ),
        )
    )
    return (
        fleet_periods.join(repair_bitmasks, ["vehicle_id", "month"], "left")
        .groupBy("depot", expr("date_format(month, 'yyyy-MM') AS year_month"))
        .agg(
            expr("count(DISTINCT vehicle_id) AS n_vehicles"),
            expr("sum(bit_count(days)) AS n_fleet_days"),
            expr("sum(bit_count(days & coalesce(days_lost, 0))) AS n_days_in_repair"),
        )
        .selectExpr("*", "100 * (1 - n_days_in_repair / n_fleet_days) AS pct_available")
    )
