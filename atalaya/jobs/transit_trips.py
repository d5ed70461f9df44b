"""Jobs that build the bus operator's trip fact table, its dimensions and the planning KPIs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from atalaya.plans.transit import dimensions, trips
from atalaya.session import (
    materialise,
    resolve_output_folder,
    run_concurrently,
    session_settings,
)
from atalaya.sources.sinks import (
    SMALL_PARTITION_SETTINGS,
    write_csv_report,
    write_partitioned,
    write_table,
)
from atalaya.sources.stored import KeyedTable, Partitioning, StoredTable
from atalaya.sources.tables import Source, read_table


def trip_fact_table(
    spark: SparkSession, output_dir: str, folder_per: str
) -> KeyedTable:
    """Return the trip fact table definition shared by the batch and streaming jobs."""
    partitioning = Partitioning.by_time("service_date", folder_per)
    return KeyedTable(
        spark,
        f"{output_dir}/trip_facts",
        partitioning,
        keys=["trip_id"],
        version=["report_id"],
    )


def _load_trip_facts(spark: SparkSession, source: Source) -> DataFrame:
    return trips.trip_facts(read_table(spark, source, "bus_trips"))


def trips_fact_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    folder_per: str = "day",
) -> DataFrame:
    """Upsert reports, which may include duplicates and corrections, into `trip_facts`, one row per trip.

    The table is partitioned by 'day', 'month' or 'year', and a load rewrites only the affected partitions.
    Also writes the `calendar` and `time_of_day` dimensions.
    """
    output_dir = resolve_output_folder(spark, output)
    table = trip_fact_table(spark, output_dir, folder_per)
    with session_settings(spark, SMALL_PARTITION_SETTINGS):
        table.upsert(trips.to_trip_facts(read_table(spark, source, "bus_trips")))
    facts = table.read().drop("report_id")
    run_concurrently(
        spark,
        lambda: write_table(dimensions.calendar(facts), f"{output_dir}/calendar"),
        lambda: write_table(dimensions.time_of_day(spark), f"{output_dir}/time_of_day"),
    )
    return facts


def line_monthly_indicators(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute punctuality, occupancy and compliance per line and month.

    Overwrites only the matching month partitions of `line_months`.
    """
    indicators = materialise(trips.monthly_indicators(_load_trip_facts(spark, source)))
    write_partitioned(
        indicators,
        f"{resolve_output_folder(spark, output)}/line_months",
        "year_month",
        keep_others=True,
    )
    return indicators


def line_goal_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Check each line's monthly results against the goals for severe delays, occupancy and trips operated."""
    return trips.goal_scorecard(_load_trip_facts(spark, source))


def line_delay_comparison(
    spark: SparkSession,
    source: Source,
    *,
    slots: Sequence[int] | None = None,
    day_type: str | None = None,
) -> DataFrame:
    """Compare departure and arrival delays per line, optionally filtered by hourly slot or day type."""
    facts = _load_trip_facts(spark, source)
    if slots is not None:
        facts = facts.where(col("slot").isin(list(slots)))
    if day_type is not None:
        facts = facts.where(col("day_type") == day_type)
    return trips.delays_by_line(facts)


def weekly_punctuality_goal(
    spark: SparkSession, source: Source, *, goal_pct: int = 90
) -> DataFrame:
    """Compare each line's weekly punctuality with the goal and with the previous week."""
    return trips.evaluate_weekly_goal(_load_trip_facts(spark, source), goal_pct)


def line_yearly_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each line's delays, saturation and passenger variability year over year."""
    return trips.yearly_comparison(_load_trip_facts(spark, source))


def slot_incident_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute hourly percentages of punctual, late, operated and saturated trips. Writes `slots.csv`."""
    shares = materialise(trips.hourly_indicator_shares(_load_trip_facts(spark, source)))
    write_csv_report(
        shares, f"{resolve_output_folder(spark, output)}/slots.csv", ["slot", "answer"]
    )
    return shares


def worst_lines_by_slot(
    spark: SparkSession, source: Source, *, k: int = 5
) -> DataFrame:
    """Rank the `k` worst lines for each incident type, by hour and day type."""
    return trips.top_lines_by_incident_rate(_load_trip_facts(spark, source), k)


def driver_dimension_scd4(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Maintain the SCD Type 4 employee dimension: current rows in `employees`, versions in `employee_history`.

    Late-arriving or corrected reports can change history, so each trip's driver assignment is stored
    in `assignments`, and the employees affected by a load are recomputed from that table.
    """
    output_dir = resolve_output_folder(spark, output)
    by_employee = Partitioning.by_id_range("driver_id")
    log = KeyedTable(
        spark,
        f"{output_dir}/assignments",
        Partitioning.by_id_range("trip_id"),
        ["trip_id"],
        ["report_id"],
    )
    history_table = StoredTable(
        spark,
        f"{output_dir}/employee_history",
        by_employee,
        ["driver_id", "version_no"],
    )
    current_table = StoredTable(
        spark, f"{output_dir}/employees", by_employee, ["driver_id"]
    )

    updates = dimensions.extract_driver_assignments(
        read_table(spark, source, "bus_trips")
    )
    affected_keys, affected_assignments = log.groups_after_upsert(updates, "driver_id")
    versions = materialise(dimensions.employee_history(affected_assignments))
    run_concurrently(
        spark,
        lambda: history_table.replace_groups(versions, affected_keys),
        lambda: current_table.replace_groups(
            dimensions.get_current_employees(versions), affected_keys
        ),
    )
    # Upsert the log last, so that a rerun after an interruption finds the same affected employees.
    log.upsert(updates)
    return current_table.read()


def vehicle_dimension_scd2(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 dimension `vehicles` from the register, tracking depot, status and capacity."""
    history = dimensions.build_vehicle_history(
        read_table(spark, source, "vehicle_register")
    )
    return write_table(history, f"{resolve_output_folder(spark, output)}/vehicles")


def itinerary_stop_bridge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the time-varying bridge table between itineraries and their stops. Writes `itinerary_stops`."""
    bridge = dimensions.build_stop_bridge(
        trips.get_latest_reports(read_table(spark, source, "bus_trips"))
    )
    return write_table(
        bridge, f"{resolve_output_folder(spark, output)}/itinerary_stops"
    )
