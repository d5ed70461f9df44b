"""Jobs for the bus operator's spare parts inventory, repairs, fleet and shifts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from atalaya.plans.transit import dimensions, inventory, repairs, roster, shifts
from atalaya.plans.transit.roster import RosterRules
from atalaya.plans.transit.shifts import LabourRules
from atalaya.plans.transit.trips import get_latest_reports
from atalaya.session import (
    materialise,
    resolve_output_folder,
    run_concurrently,
    session_settings,
)
from atalaya.sources.files import Location
from atalaya.sources.sinks import SMALL_PARTITION_SETTINGS, write_partitioned
from atalaya.sources.stored import KeyedTable, Partitioning, StoredTable
from atalaya.sources.tables import Source, read_table


def _get_refresh_start_date(movements: DataFrame, watermark: dict) -> date:
    """Return the earliest date of any newly booked movement or the first date not yet stored, whichever is earlier."""
    earliest = (
        movements.where(f"move_id > {watermark['last_move_id']}")
        .selectExpr("date(min(moved_at))")
        .first()[0]
    )
    return min(
        earliest or date.max,
        date.fromisoformat(watermark["last_day"]) + timedelta(days=1),
    )


def inventory_daily_snapshot(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    rebuild: bool = False,
) -> DataFrame:
    """Maintain `stock_snapshot`, the stock per part, workshop and day, partitioned by day.

    The source holds the full movement history. An incremental refresh overwrites only the partitions
    from the earliest newly booked movement onwards; `rebuild` forces a full refresh.
    """
    path = f"{resolve_output_folder(spark, output)}/stock_snapshot"
    watermark_file = Location(spark, f"{path}/_progress.json")
    movements = read_table(spark, source, "stock_moves")
    watermark = None if rebuild else watermark_file.read_json()
    snapshot = inventory.build_daily_snapshot(
        movements, _get_refresh_start_date(movements, watermark) if watermark else None
    )
    with session_settings(spark, SMALL_PARTITION_SETTINGS):
        write_partitioned(snapshot, path, "snapshot_date", keep_others=bool(watermark))
    new_watermark = movements.selectExpr(
        "max(move_id) AS last_move_id", "date(max(moved_at)) AS last_day"
    ).first()
    if new_watermark.last_day:
        watermark_file.write_json(new_watermark.asDict())
    return spark.read.schema(snapshot.schema).parquet(path).select(*snapshot.columns)


def inventory_monthly_indicators(spark: SparkSession, source: Source) -> DataFrame:
    """Report each workshop's month-end stock value, critical share, critical stock-outs and idle share."""
    return inventory.monthly_indicators(read_table(spark, source, "stock_moves"))


def inventory_stockout_risk(
    spark: SparkSession, source: Source, *, days: int = 30
) -> DataFrame:
    """Estimate the time to stock-out per part and workshop from stock levels and recent movements."""
    return inventory.stockout_risk(read_table(spark, source, "stock_moves"), days)


def part_dimension_scd2(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Maintain `suppliers` and the SCD Type 2 dimension `parts`, which tracks class, cost and supplier.

    A late-arriving movement can split an existing version, so all observations are stored in
    `part_observations`, and the parts affected by a load are recomputed from that table.
    """
    output_dir = resolve_output_folder(spark, output)
    by_year = Partitioning.by_time("moved_at", "year")
    by_supplier = Partitioning.by_id_range("supplier_id")
    log = KeyedTable(
        spark,
        f"{output_dir}/part_observations",
        by_year,
        ["part_id", "moved_at"],
        ["move_id"],
    )
    parts = StoredTable(
        spark,
        f"{output_dir}/parts",
        Partitioning.by_id_range("part_id"),
        ["part_id", "version_no"],
    )
    suppliers = KeyedTable(
        spark,
        f"{output_dir}/suppliers",
        by_supplier,
        ["supplier_id"],
        ["moved_at", "move_id"],
    )

    movements = read_table(spark, source, "stock_moves")
    updates = dimensions.part_observations(movements)
    affected_keys, affected_observations = log.groups_after_upsert(updates, "part_id")
    versions = dimensions.build_part_history(affected_observations)
    run_concurrently(
        spark,
        lambda: parts.replace_groups(versions, affected_keys),
        lambda: suppliers.upsert(dimensions.extract_supplier_observations(movements)),
        lambda: log.upsert(updates),
    )
    parts_with_suppliers = parts.read().join(suppliers.read(), "supplier_id", "left")
    return parts_with_suppliers.select(
        "part_id",
        "version_no",
        *dimensions.PART_ATTRIBUTES,
        "supplier_name",
        "valid_from",
        "valid_to",
        "is_current",
    )


def repair_indicators(
    spark: SparkSession, source: Source, *, rework_days: int = 30
) -> DataFrame:
    """Report the mean repair time and the share of repeat repairs per workshop and month."""
    repair_facts = materialise(
        repairs.build_repair_facts(read_table(spark, source, "stock_moves"))
    )
    return repairs.monthly_indicators(repair_facts, rework_days)


def fleet_and_shift_indicators(
    spark: SparkSession,
    source: Source,
    *,
    regular_hours: float = LabourRules.regular_hours,
    max_duty_hours: float = LabourRules.max_duty_hours,
    max_driving_hours: float = LabourRules.max_driving_hours,
    min_rest_hours: float = LabourRules.min_rest_hours,
) -> DataFrame:
    """Report monthly fleet availability, overtime share and labour rule violations."""
    trips = get_latest_reports(read_table(spark, source, "bus_trips"))
    fleet = repairs.fleet_availability(
        trips, repairs.build_repair_facts(read_table(spark, source, "stock_moves"))
    )
    rules = LabourRules(
        regular_hours, max_duty_hours, max_driving_hours, min_rest_hours
    )
    joined = fleet.join(
        shifts.monthly_indicators(shifts.build_planned_shifts(trips), rules),
        "month",
        "full",
    )
    count_cols = [name for name in joined.columns if name.startswith("n_")]
    return joined.fillna(0, count_cols).selectExpr(
        "date_format(month, 'yyyy-MM') AS year_month", "* EXCEPT (month)"
    )


def roster_labour_indicators(
    spark: SparkSession,
    source: Source,
    *,
    max_duty_minutes: int = RosterRules.max_duty,
    min_rest_minutes: int = RosterRules.min_rest,
    break_due_after_minutes: int = RosterRules.break_due_after,
    min_break_minutes: int = RosterRules.min_break,
) -> DataFrame:
    """Report the roster's paid overtime, long shifts, missed breaks, short rests and overlaps per depot and month."""
    rules = RosterRules(
        max_duty_minutes, min_rest_minutes, break_due_after_minutes, min_break_minutes
    )
    return roster.labour_indicators(read_table(spark, source, "driver_shifts"), rules)


def depot_fleet_availability(spark: SparkSession, source: Source) -> DataFrame:
    """Report the share of registered vehicle-days not spent in repair, per depot and month."""
    vehicles = dimensions.build_vehicle_history(
        read_table(spark, source, "vehicle_register")
    )
    return roster.depot_availability(
        vehicles,
        materialise(
            repairs.build_repair_facts(read_table(spark, source, "stock_moves"))
        ),
    )
