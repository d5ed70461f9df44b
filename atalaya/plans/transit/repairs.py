"""Repair facts inferred from the parts issued to each repair, and fleet availability."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, expr

from atalaya.operators.ranking import top_k_per_group

MICROS_PER_DAY = 86_400_000_000


def build_repair_facts(movements: DataFrame) -> DataFrame:
    """Build one row per repair, with attributes from its latest movement. `closed_at` is null for open repairs."""
    return (
        movements.dropna(subset=["repair_id", "vehicle_id", "repair_opened_at"])
        .groupBy("repair_id")
        .agg(
            expr("max_by(workshop_id, move_id) AS workshop_id"),
            expr("max_by(vehicle_id, move_id) AS vehicle_id"),
            expr("max_by(repair_opened_at, move_id) AS opened_at"),
            expr("max(repair_closed_at) AS closed_at"),
            expr("max(moved_at) AS last_issue_at"),
        )
    )


def find_rework(repairs: DataFrame, rework_days: int) -> DataFrame:
    """Find repairs opened at most `rework_days` after another repair of the same vehicle was closed.

    Timestamps are bucketed into intervals of `rework_days`. If any closure matches, so does the
    earliest in the bucket where the repair opened or the latest in the previous bucket. Two of each
    are kept because one may be the repair itself. This bounds the join candidates per repair, even
    for vehicles with many repairs.
    """
    bucket_micros = rework_days * MICROS_PER_DAY
    closed_repairs = repairs.where("closed_at IS NOT NULL").selectExpr(
        "vehicle_id AS other_vehicle",
        "repair_id AS other_id",
        "unix_micros(closed_at) AS closed",
        f"(unix_micros(closed_at) - pmod(unix_micros(closed_at), {bucket_micros})) AS span",
    )
    earliest, latest = (
        top_k_per_group(
            closed_repairs, ["other_vehicle", "span"], [order, "other_id"], 2
        )
        for order in (asc("closed"), desc("closed"))
    )
    candidates = earliest.unionByName(
        latest.withColumn("span", expr(f"span + {bucket_micros}"))
    )
    join_condition = expr(
        f"""vehicle_id = other_vehicle AND opened - pmod(opened, {bucket_micros}) = span
            AND repair_id != other_id AND opened - closed BETWEEN 0 AND {bucket_micros}"""
    )
    repair_starts = repairs.selectExpr("*", "unix_micros(opened_at) AS opened")
    return repair_starts.join(candidates, join_condition, "left_semi").drop("opened")


def monthly_indicators(repairs: DataFrame, rework_days: int) -> DataFrame:
    """Compute repair counts, rework rate and mean repair time per workshop and month opened."""
    rework = find_rework(repairs, rework_days).selectExpr(
        "workshop_id", "opened_at", "true AS is_rework"
    )
    repair_hours = "(unix_micros(closed_at) - unix_micros(opened_at)) / 3.6e9"
    return (
        repairs.unionByName(rework, allowMissingColumns=True)
        .groupBy("workshop_id", expr("date_format(opened_at, 'yyyy-MM') AS year_month"))
        .agg(
            expr("count(repair_id) AS n_repairs"),
            expr("count(closed_at) AS n_closed"),
            expr("count(is_rework) AS n_rework"),
            expr("100 * count(is_rework) / count(repair_id) AS pct_rework"),
            expr(f"avg({repair_hours}) AS mean_repair_hours"),
        )
    )


def _repair_date_ranges(repairs: DataFrame) -> DataFrame:
    return repairs.selectExpr(
        "vehicle_id",
        "date(opened_at) AS first_day",
        "date(greatest(opened_at, coalesce(closed_at, last_issue_at))) AS last_day",
    )


def explode_repair_days(repairs: DataFrame) -> DataFrame:
    """Explode each repair into daily (`vehicle_id`, `day`) rows. Open repairs end on their last part issue date."""
    return _repair_date_ranges(repairs).selectExpr(
        "vehicle_id", "explode(sequence(first_day, last_day)) AS day"
    )


def fleet_availability(trips: DataFrame, repairs: DataFrame) -> DataFrame:
    """Compute the monthly fleet size and the percentage of vehicle-days not spent in repair.

    A vehicle counts towards the fleet from the first to the last month in which it has a trip or repair.
    """
    service_dates = trips.where("vehicle_id IS NOT NULL").selectExpr(
        "vehicle_id",
        "date(planned_departure) AS first_day",
        "date(planned_departure) AS last_day",
    )
    fleet_size = (
        _repair_date_ranges(repairs)
        .unionByName(service_dates)
        .groupBy("vehicle_id")
        .agg(
            expr(
                "sequence(trunc(min(first_day), 'month'), max(last_day), INTERVAL 1 MONTH) AS months"
            )
        )
        .selectExpr("explode(months) AS month")
        .groupBy("month")
        .agg(expr("count(*) AS n_vehicles"))
    )
    downtime = (
        explode_repair_days(repairs)
        .distinct()
        .groupBy(expr("trunc(day, 'month') AS month"))
        .agg(expr("count(*) AS n_days_in_repair"))
    )
    availability_pct = "100 * (1 - n_days_in_repair / (n_vehicles * day(last_day(month)))) AS pct_fleet_available"
    return (
        fleet_size.join(downtime, "month", "left")
        .fillna(0)
        .selectExpr("*", availability_pct)
    )
