"""Jobs that load weather records and analyse how weather relates to activity on the Q&A site."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from atalaya.plans.community import weather
from atalaya.plans.community.weather import HEAVY_RAIN_MM, HOLIDAYS, MAIN_STATION
from atalaya.session import materialise, resolve_output_folder, run_concurrently
from atalaya.sources.sinks import write_json_lines, write_table
from atalaya.sources.tables import Source, read_table


def _read_posts_and_weather(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source, "qa_posts"), read_table(
        spark, source, "weather_raw"
    )


def weather_clean_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse raw weather records (strings with decimal commas and special codes) into a typed table.

    Writes cleaned records to `weather` and records with an invalid date to `quarantine`.
    """
    output_dir = resolve_output_folder(spark, output)
    raw = read_table(spark, source, "weather_raw")
    cleaned, _ = run_concurrently(
        spark,
        lambda: write_table(weather.clean_records(raw), f"{output_dir}/weather"),
        lambda: write_table(
            weather.get_undated_records(raw), f"{output_dir}/quarantine"
        ),
    )
    return cleaned


def weather_window_plan(
    spark: SparkSession, source: Source, *, months: int = 6
) -> DataFrame:
    """Plan each station's download windows over the site's history and show which are still missing."""
    posts, raw = _read_posts_and_weather(spark, source)
    return weather.plan_download_windows(raw, posts, months)


def rain_day_activity(
    spark: SparkSession,
    source: Source,
    *,
    station: str = MAIN_STATION,
    heavy_mm: float = HEAVY_RAIN_MM,
) -> DataFrame:
    """Compare post counts between days with and without heavy rain."""
    return weather.rain_day_activity(
        *_read_posts_and_weather(spark, source), station, heavy_mm
    )


def answer_score_by_temperature(
    spark: SparkSession,
    source: Source,
    *,
    station: str = MAIN_STATION,
    band_width: int = 5,
) -> DataFrame:
    """Compute the mean answer score by daily temperature band."""
    return weather.score_by_temperature(
        *_read_posts_and_weather(spark, source), station, band_width
    )


def weather_activity_correlations(
    spark: SparkSession,
    source: Source,
    *,
    station: str = MAIN_STATION,
    measures: Sequence[str] = ("tmed", "prec", "sol", "velmedia", "hrmedia"),
) -> DataFrame:
    """Correlate daily weather measures with daily question count, answer count and mean answer score."""
    return weather.activity_correlations(
        *_read_posts_and_weather(spark, source), station, measures
    )


def workday_response_by_weather(
    spark: SparkSession,
    source: Source,
    *,
    heavy_mm: float = HEAVY_RAIN_MM,
    holidays: Sequence[str] = HOLIDAYS,
) -> DataFrame:
    """Compare the time to first answer between working days with bad and good weather."""
    posts, raw = _read_posts_and_weather(spark, source)
    return weather.response_by_weather(
        posts, weather.classify_working_day_weather(raw, heavy_mm, holidays)
    )


def tag_weather_summary(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    heavy_mm: float = HEAVY_RAIN_MM,
    holidays: Sequence[str] = HOLIDAYS,
) -> DataFrame:
    """Summarise working-day questions by tag and weather. Writes the result to `tag_weather` as JSON Lines."""
    posts, raw = _read_posts_and_weather(spark, source)
    summary = materialise(
        weather.tags_by_weather(
            posts, weather.classify_working_day_weather(raw, heavy_mm, holidays)
        )
    )
    write_json_lines(summary, f"{resolve_output_folder(spark, output)}/tag_weather")
    return summary
