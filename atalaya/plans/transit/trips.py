"""Trip fact table and the planning department's KPIs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc, expr, lit, struct

from atalaya.functions.columns import percentage
from atalaya.operators.keys import get_latest_per_key
from atalaya.operators.ranking import top_k_per_group

# These predicates are null when the measure is missing, which excludes the trip from percentages.
IS_PUNCTUAL = "abs(arrival_delay_min) <= 5"
IS_SEVERE = "arrival_delay_min > 15"
IS_SATURATED = "occupancy_pct > 90"

INCIDENTS = {
    "unpunctual": f"NOT ({IS_PUNCTUAL})",
    "severe": IS_SEVERE,
    "not_operated": "NOT operated",
    "saturated": IS_SATURATED,
}

# The planning department's monthly targets.
GOALS = {
    "severe_goal_met": "pct_severe <= 1",
    "occupancy_goal_met": "round(working_day_occupancy, 6) <= 75",
    "operated_goal_met": "pct_operated >= 99.5",
}


def day_type(date_col: str) -> str:
    """Build SQL that classifies a date as 'working' (Monday to Friday) or 'non_working'."""
    return f"IF(weekday({date_col}) < 5, 'working', 'non_working')"


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each trip."""
    return get_latest_per_key(reports, ["trip_id"], ["report_id"])


def to_trip_facts(reports: DataFrame) -> DataFrame:
    """Convert each report to a trip fact row, keeping `report_id`. Measures are null for trips that didn't run."""

    def build_delay_sql(event: str) -> str:
        return f"(unix_micros(actual_{event}) - unix_micros(planned_{event})) / 6e7"

    return reports.selectExpr(
        "trip_id",
        "line_id",
        "itinerary_id",
        "vehicle_id",
        "driver_id",
        "operated",
        "date(planned_departure) AS service_date",
        "hour(planned_departure) AS slot",
        f"{day_type('planned_departure')} AS day_type",
        f"IF(operated, {build_delay_sql('departure')}, NULL) AS departure_delay_min",
        f"IF(operated, {build_delay_sql('arrival')}, NULL) AS arrival_delay_min",
        "IF(operated AND capacity > 0, 100D * max_passengers / capacity, NULL) AS occupancy_pct",
        """IF(operated AND max_passengers > 0,
              100 * (double(max_passengers) - min_passengers) / max_passengers, NULL) AS variability_pct""",
        "report_id",
    )


def trip_facts(reports: DataFrame) -> DataFrame:
    """Build the trip fact table, with one row per trip from its latest report."""
    return to_trip_facts(get_latest_reports(reports)).drop("report_id")


def daily_punctuality(facts: DataFrame) -> DataFrame:
    """Count operated, timed, punctual and severely late trips per line and day."""
    return facts.groupBy("line_id", "service_date").agg(
        expr("count(*) AS n_trips"),
        expr("count_if(operated) AS n_operated"),
        expr("count(arrival_delay_min) AS n_timed"),
        expr(f"count_if({IS_PUNCTUAL}) AS n_punctual"),
        expr(f"count_if({IS_SEVERE}) AS n_severe"),
        percentage(IS_PUNCTUAL).alias("pct_punctual"),
    )


def monthly_indicators(facts: DataFrame) -> DataFrame:
    """Compute punctuality, occupancy and compliance KPIs per line, month and day type."""
    return facts.groupBy(
        "line_id",
        expr("date_format(service_date, 'yyyy-MM') AS year_month"),
        "day_type",
    ).agg(
        expr("count(*) AS n_trips"),
        percentage(IS_PUNCTUAL).alias("pct_punctual"),
        percentage(IS_SEVERE).alias("pct_severe"),
        percentage(IS_SATURATED).alias("pct_saturated"),
        percentage("operated").alias("pct_operated"),
        percentage("driver_id IS NOT NULL").alias("pct_covered"),
        expr("avg(arrival_delay_min) AS mean_arrival_delay"),
        expr("avg(departure_delay_min) AS mean_departure_delay"),
        expr("avg(occupancy_pct) AS mean_occupancy"),
        expr("avg(variability_pct) AS mean_variability"),
    )


def goal_scorecard(facts: DataFrame) -> DataFrame:
    """Evaluate each line's monthly KPIs against `GOALS`. A goal is null if there are no trips to evaluate it on."""
    monthly_kpis = facts.groupBy(
        "line_id", expr("date_format(service_date, 'yyyy-MM') AS year_month")
    ).agg(
        percentage(IS_SEVERE).alias("pct_severe"),
        expr(
            "avg(occupancy_pct) FILTER (WHERE day_type = 'working') AS working_day_occupancy"
        ),
        percentage("operated").alias("pct_operated"),
    )
    return monthly_kpis.withColumns(
        {name: expr(condition) for name, condition in GOALS.items()}
    )


def delays_by_line(facts: DataFrame) -> DataFrame:
    """Compute mean departure and arrival delays and their difference per line, over trips that have both."""
    return (
        facts.dropna(subset=["departure_delay_min", "arrival_delay_min"])
        .groupBy("line_id")
        .agg(
            expr("count(*) AS n_trips"),
            expr("avg(departure_delay_min) AS mean_departure_delay"),
            expr("avg(arrival_delay_min) AS mean_arrival_delay"),
        )
        .selectExpr(
            "*", "mean_arrival_delay - mean_departure_delay AS minutes_lost_en_route"
        )
    )


def evaluate_weekly_goal(facts: DataFrame, goal_pct: int) -> DataFrame:
    """Check whether each line's weekly punctuality meets `goal_pct` with no week-over-week decline.

    Comparisons use cross-multiplied counts rather than floating-point percentages.
    """
    weekly_counts = (
        facts.where("arrival_delay_min IS NOT NULL")
        .groupBy("line_id", expr("trunc(service_date, 'week') AS week_start"))
        .agg(
            expr("count(*) AS n_timed"), expr(f"count_if({IS_PUNCTUAL}) AS n_punctual")
        )
    )
    previous_row = "lag(struct(week_start, n_timed, n_punctual)) OVER (PARTITION BY line_id ORDER BY week_start)"
    no_decline = "n_punctual * before.n_timed >= before.n_punctual * n_timed"
    return (
        weekly_counts.selectExpr("*", f"{previous_row} AS earlier")
        .selectExpr(
            "*",
            "IF(datediff(week_start, earlier.week_start) = 7, earlier, NULL) AS before",
        )
        .selectExpr(
            "line_id",
            "week_start",
            "n_timed",
            "100 * n_punctual / n_timed AS pct_punctual",
            "100 * before.n_punctual / before.n_timed AS previous_pct",
            f"100 * n_punctual >= {goal_pct} * n_timed AND coalesce({no_decline}, true) AS goal_met",
        )
    )


def yearly_comparison(facts: DataFrame) -> DataFrame:
    """Compare each line's yearly KPIs with those of the previous calendar year."""
    yearly_kpis = facts.groupBy(
        "line_id", expr("year(service_date) AS service_year")
    ).agg(
        expr("avg(arrival_delay_min) AS arrival_delay"),
        expr("avg(departure_delay_min) AS departure_delay"),
        expr("avg(variability_pct) AS variability"),
        percentage(IS_SATURATED).alias("saturated"),
    )
    prior_year_window = "PARTITION BY line_id, indicator ORDER BY service_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return (
        yearly_kpis.unpivot(
            ["line_id", "service_year"], None, "indicator", "current_value"
        )
        .where("current_value IS NOT NULL")
        .selectExpr(
            "*", f"max(current_value) OVER ({prior_year_window}) AS previous_value"
        )
        .selectExpr("*", "current_value - previous_value AS yearly_change")
    )


def hourly_indicator_shares(facts: DataFrame) -> DataFrame:
    """Compute yes/no percentages of punctual, severely late, operated and saturated trips per hour of day."""
    indicators = {
        "punctual": IS_PUNCTUAL,
        "severe": IS_SEVERE,
        "operated": "operated",
        "saturated": IS_SATURATED,
    }
    shares = (
        struct(
            lit(label).alias("answer"),
            *(
                percentage(f"({condition}) = {expected}").alias(f"pct_{name}")
                for name, condition in indicators.items()
            ),
        )
        for label, expected in (("yes", True), ("no", False))
    )
    return (
        facts.groupBy("slot")
        .agg(array(*shares).alias("answers"))
        .selectExpr("slot", "inline(answers)")
    )


def top_lines_by_incident_rate(facts: DataFrame, k: int) -> DataFrame:
    """Return the `k` lines with the highest rate of each incident type, per day type and hour."""
    rates = (
        struct(
            lit(name).alias("incident"),
            expr(f"count({condition}) AS n_trips"),
            percentage(condition).alias("pct_incident"),
        )
        for name, condition in INCIDENTS.items()
    )
    line_rates = (
        facts.groupBy("day_type", "slot", "line_id")
        .agg(array(*rates).alias("rates"))
        .selectExpr("day_type", "slot", "line_id", "inline(rates)")
        .where("pct_incident > 0")
        .select("day_type", "slot", "incident", "line_id", "n_trips", "pct_incident")
    )
    return top_k_per_group(
        line_rates,
        ["day_type", "slot", "incident"],
        [desc("pct_incident"), "line_id"],
        k,
    )
