"""Clean daily weather records and relate them to activity on the site."""

import calendar
from collections.abc import Iterator, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, date_format, explode, expr

from atalaya.functions.parsing import plain_date, plain_decimal, parse_time_on_date
from atalaya.functions.tags import distinct_tags
from atalaya.operators.keys import get_latest_per_key
from atalaya.plans.community.posts import ANSWER, QUESTION, answers, questions
from atalaya.plans.community.waits import first_answer_times
from atalaya.sources.schemas import WEATHER_HOURS, WEATHER_NUMBERS

MAIN_STATION = "9001"
HEAVY_RAIN_MM = 20

# Spain's fixed-date national holidays, in MM-dd format.
HOLIDAYS = (
    "01-01",
    "01-06",
    "05-01",
    "08-15",
    "10-12",
    "11-01",
    "12-06",
    "12-08",
    "12-25",
)


def _with_station_and_date(raw_weather: DataFrame) -> DataFrame:
    return raw_weather.withColumnRenamed("indicativo", "station").withColumn(
        "obs_date", plain_date("fecha")
    )


def get_undated_records(raw_weather: DataFrame) -> DataFrame:
    """Return the raw records whose date cannot be parsed."""
    return raw_weather.where(plain_date("fecha").isNull())


def clean_records(
    raw_weather: DataFrame,
    numeric_cols: Sequence[str] = WEATHER_NUMBERS,
    hours: Sequence[str] = WEATHER_HOURS,
    numeric_type: str = "double",
) -> DataFrame:
    """Return typed records with a valid date. Codes such as 'Ip', 'Acum' and 'Varias' become null, never 0."""
    return (
        _with_station_and_date(raw_weather)
        .where("obs_date IS NOT NULL")
        .select(
            "record_id",
            "station",
            "obs_date",
            *(plain_decimal(name, numeric_type).alias(name) for name in numeric_cols),
            *(parse_time_on_date(name, "obs_date").alias(name) for name in hours),
        )
    )


def _get_daily_readings(raw_weather: DataFrame, measure: str) -> DataFrame:
    """Return `measure` as an exact decimal from the latest record for each station and date."""
    records = clean_records(raw_weather, [measure], [], "decimal(28, 12)")
    return get_latest_per_key(records, ["station", "obs_date"], ["record_id"])


def iter_download_windows(
    start_date: date, end_date: date, months: int
) -> Iterator[tuple[date, date]]:
    """Yield consecutive date windows with inclusive bounds.

    Once a start is clamped to the end of a shorter month, later windows keep that day of the month.
    """
    if months < 1:
        raise ValueError("a window lasts at least one month")
    start = start_date
    while start <= end_date:
        year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
        next_start = date(
            year, month + 1, min(start.day, calendar.monthrange(year, month + 1)[1])
        )
        yield start, min(end_date, next_start - timedelta(days=1))
        start = next_start


def plan_download_windows(
    raw_weather: DataFrame, posts: DataFrame, months: int = 6
) -> DataFrame:
    """Return each station's download windows over the posts' date range, with the number of days already loaded."""
    start_date, end_date = posts.selectExpr(
        "date(min(creation_date))", "date(max(creation_date))"
    ).first()
    windows = iter_download_windows(start_date, end_date, months) if start_date else ()
    literals = ", ".join(f"(DATE '{start}', DATE '{end}')" for start, end in windows)
    windows_expr = f"inline(CAST(array({literals}) AS array<struct<window_start: date, window_end: date>>))"
    return (
        _with_station_and_date(raw_weather)
        .select("station", "obs_date")
        .distinct()
        .selectExpr("*", windows_expr)
        .groupBy("station", "window_start", "window_end")
        .agg(
            expr(
                "count_if(obs_date BETWEEN window_start AND window_end) AS n_days_loaded"
            )
        )
        .selectExpr("*", "n_days_loaded = 0 AS is_pending")
    )


def _aggregate_by_day(posts: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Pre-aggregate posts to one row per day for joining with weather data."""
    return posts.groupBy(expr("date(creation_date) AS obs_date")).agg(
        expr("count(*) AS n"), *agg_exprs
    )


def rain_day_activity(
    posts: DataFrame, raw_weather: DataFrame, station: str, heavy_rain_mm: float
) -> DataFrame:
    """Count posts and active days with and without heavy rain. Unparseable precipitation counts as no rain."""
    readings = _get_daily_readings(raw_weather, "prec").where(col("station") == station)
    return (
        _aggregate_by_day(posts)
        .join(readings, "obs_date")
        .groupBy(expr(f"coalesce(prec, 0) > {heavy_rain_mm} AS heavy_rain"))
        .agg(expr("sum(n) AS n_posts"), expr("count(*) AS n_days"))
    )


def score_by_temperature(
    posts: DataFrame, raw_weather: DataFrame, station: str, band_width: int
) -> DataFrame:
    """Compute the answer count and mean score for each band of daily mean temperature."""
    readings = (
        _get_daily_readings(raw_weather, "tmed")
        .where(col("station") == station)
        .where("tmed IS NOT NULL")
    )
    return (
        _aggregate_by_day(
            answers(posts),
            expr("count(score) AS n_scored"),
            expr("sum(score) AS score"),
        )
        .join(readings, "obs_date")
        .groupBy(expr(f"int(floor(tmed / {band_width}) * {band_width}) AS band_min"))
        .agg(
            expr("sum(n) AS n_answers"),
            expr("try_divide(sum(score), sum(n_scored)) AS mean_score"),
        )
        .selectExpr(
            "band_min",
            f"band_min + {band_width} AS band_max",
            "n_answers",
            "mean_score",
        )
    )


def activity_correlations(
    posts: DataFrame, raw_weather: DataFrame, station: str, measures: Sequence[str]
) -> DataFrame:
    """Compute Pearson's r between each weather measure and activity metric, over the days that have both."""
    daily_weather = get_latest_per_key(
        clean_records(raw_weather, measures, []), ["station", "obs_date"], ["record_id"]
    )
    activity = _aggregate_by_day(
        posts,
        expr(f"count_if(post_type_id = {QUESTION}) AS n_questions"),
        expr(f"count_if(post_type_id = {ANSWER}) AS n_answers"),
        expr(f"avg(score) FILTER (WHERE post_type_id = {ANSWER}) AS mean_answer_score"),
    ).drop("n")
    metrics = activity.unpivot("obs_date", None, "activity", "figure")
    readings = daily_weather.where(col("station") == station).unpivot(
        "obs_date", list(measures), "measure", "reading"
    )
    return (
        metrics.join(readings, "obs_date")
        .dropna()
        .groupBy("measure", "activity")
        .agg(
            expr("count(*) AS n_days"),
            expr(
                "try_divide(covar_pop(figure, reading), stddev_pop(figure) * stddev_pop(reading)) AS correlation"
            ),
        )
    )


def classify_working_day_weather(
    raw_weather: DataFrame, heavy_rain_mm: float, holidays: Sequence[str]
) -> DataFrame:
    """Classify each working day's `weather` by mean precipitation across the stations that reported it."""
    is_holiday = date_format("obs_date", "MM-dd").isin(list(holidays))
    weather_expr = f"""CASE WHEN sum(prec) > {heavy_rain_mm} * count(*) THEN 'heavy_rain'
                       WHEN sum(prec) > 0 THEN 'rain' ELSE 'dry' END AS weather"""
    return (
        _get_daily_readings(raw_weather, "prec")
        .where("prec IS NOT NULL AND weekday(obs_date) < 5")
        .where(~is_holiday)
        .groupBy("obs_date")
        .agg(expr(weather_expr))
    )


def _join_questions_to_days(daily_weather: DataFrame, posts: DataFrame) -> DataFrame:
    # Safe to broadcast: `daily_weather` has at most one row per date, regardless of station and record counts.
    dated_questions = (
        questions(posts)
        .where("score >= 0")
        .selectExpr("*", "date(creation_date) AS obs_date")
    )
    return dated_questions.join(broadcast(daily_weather), "obs_date")


def response_by_weather(posts: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Compute mean time to first answer by the weather on the question's date, excluding negative-score posts."""
    response_hours = (
        "(unix_micros(first_answer_at) - unix_micros(creation_date)) / 3.6e9"
    )
    return (
        _join_questions_to_days(daily_weather, posts)
        .withColumnRenamed("id", "question_id")
        .join(first_answer_times(posts.where("score >= 0")), "question_id", "left")
        .groupBy("weather")
        .agg(
            expr("count(*) AS n_questions"),
            expr("count(first_answer_at) AS n_answered"),
            expr(f"avg({response_hours}) AS mean_response_hours"),
        )
    )


def tags_by_weather(posts: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Count questions by tag and weather, with a per-day rate because some weather types are much rarer."""
    with_day_counts = daily_weather.selectExpr(
        "*", "count(*) OVER (PARTITION BY weather) AS n_days"
    )
    return (
        _join_questions_to_days(with_day_counts, posts)
        .withColumn("tag", explode(distinct_tags()))
        .groupBy("tag", "weather")
        .agg(
            expr("count(*) AS n_questions"),
            expr("avg(score) AS mean_score"),
            expr("count(*) / max(n_days) AS questions_per_day"),
        )
    )
