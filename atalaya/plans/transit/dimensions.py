"""Warehouse dimension tables: date, time of day, employees, vehicles, parts and itineraries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from atalaya.operators.history import filter_state_changes, build_scd2_versions
from atalaya.operators.keys import get_latest_per_key
from atalaya.operators.ordered import OrderedGroups, lead_non_null, sum_after
from atalaya.plans.transit.trips import day_type

EMPLOYEE_ATTRIBUTES = ("driver_depot", "driver_contract")
VEHICLE_ATTRIBUTES = ("depot", "in_fleet", "capacity")
PART_ATTRIBUTES = ("abc_class", "unit_cost", "supplier_id")


def calendar(facts: DataFrame) -> DataFrame:
    """Build the date dimension: one row per day from the first to the last `service_date`, without gaps."""
    date_range = facts.selectExpr(
        "sequence(min(service_date), max(service_date)) AS days"
    )
    return date_range.selectExpr("explode(days) AS service_date").selectExpr(
        "service_date",
        "year(service_date) AS year",
        "quarter(service_date) AS quarter",
        "date_format(service_date, 'yyyy-MM') AS year_month",
        "trunc(service_date, 'week') AS week_start",
        "weekday(service_date) + 1 AS day_of_week",
        f"{day_type('service_date')} AS day_type",
    )


def time_of_day(spark: SparkSession) -> DataFrame:
    """Build the time dimension at minute grain. It is separate from the date dimension to keep both small."""
    return spark.range(0, 24 * 60, 1, 1).selectExpr(
        "int(id) AS minute_of_day",
        "int(id DIV 60) AS slot",
        "int(id % 60) AS minute",
        "format_string('%02d:%02d', id DIV 60, id % 60) AS clock",
    )


def extract_driver_assignments(reports: DataFrame) -> DataFrame:
    """Select the assigned driver and their attributes from each trip report."""
    return reports.select(
        "trip_id", "report_id", "planned_departure", "driver_id", *EMPLOYEE_ATTRIBUTES
    )


def employee_history(trip_assignments: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each employee's depot and contract. Expects one assignment per trip."""
    assigned_trips = trip_assignments.where("driver_id IS NOT NULL").drop("report_id")
    ordered_trips = OrderedGroups.of(
        assigned_trips, ["driver_id"], ["planned_departure", "trip_id"]
    )
    return build_scd2_versions(ordered_trips, EMPLOYEE_ATTRIBUTES, "planned_departure")


def get_current_employees(history: DataFrame) -> DataFrame:
    """Return each employee's current version from `employee_history`, with their version count."""
    return history.where("is_current").selectExpr(
        "driver_id",
        *EMPLOYEE_ATTRIBUTES,
        "valid_from AS current_since",
        "bigint(version_no) AS n_versions",
    )


def build_vehicle_history(register: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each vehicle, using its latest register entry per day."""
    daily_entries = get_latest_per_key(
        register, ["vehicle_id", "valid_from"], ["entry_id"]
    )
    return build_scd2_versions(
        OrderedGroups.of(daily_entries, ["vehicle_id"], ["valid_from"]),
        VEHICLE_ATTRIBUTES,
        "valid_from",
    )


def part_observations(movements: DataFrame) -> DataFrame:
    """Select the tracked part attributes from stock movements, dropping rows with any null."""
    return movements.select("part_id", "moved_at", "move_id", *PART_ATTRIBUTES).dropna()


def build_part_history(observations: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each part. Expects one observation per part and timestamp."""
    return build_scd2_versions(
        OrderedGroups.of(observations, ["part_id"], ["moved_at"]),
        PART_ATTRIBUTES,
        "moved_at",
    )


def extract_supplier_observations(movements: DataFrame) -> DataFrame:
    """Select the supplier ID and name from stock movements, dropping rows with any null."""
    return movements.select(
        "supplier_id", "supplier_name", "moved_at", "move_id"
    ).dropna()


def build_stop_bridge(trips: DataFrame) -> DataFrame:
    """Build the versioned itinerary-to-stop bridge table, with the trip count of each version.

    A version's trip count is the number of trips from its start onwards minus the number from the
    next version's start onwards. Using a running sum avoids a range join on the validity period.
    """
    departures = trips.groupBy(
        "itinerary_id", expr("planned_departure AS valid_from")
    ).agg(
        expr("count(*) AS n"),
        expr(
            "max_by(stop_codes, trip_id) FILTER (WHERE size(stop_codes) > 0) AS stops"
        ),
    )
    ordered_departures = OrderedGroups.of(departures, ["itinerary_id"], ["valid_from"])
    stop_changes = filter_state_changes(
        ordered_departures, "stops", n_later=sum_after("n")
    )
    versions = stop_changes.with_columns(
        valid_to=lead_non_null("valid_from"), n_from_next=lead_non_null("n + n_later")
    )
    return versions.rows.selectExpr(
        "*", "posexplode(stops) AS (position, stop_code)"
    ).selectExpr(
        "itinerary_id",
        "valid_from",
        "position + 1 AS stop_no",
        "stop_code",
        "valid_to",
        "n + n_later - coalesce(n_from_next, 0) AS n_trips",
    )
