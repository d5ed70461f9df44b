"""Streaming jobs that ingest files from a source directory.

Each job processes the files that arrived since its last run in `output` and returns the stored result.
Set `every` to a trigger interval, such as '1 minute', to keep it running instead. `files_per_batch` limits
the micro-batch size. Results are independent of batch size, arrival order and restarts.

A micro-batch rewrites only the affected table partitions.
"""

from pyspark.sql import DataFrame, SparkSession

from atalaya.jobs.transit_trips import trip_fact_table
from atalaya.session import resolve_output_folder, session_settings
from atalaya.sources.sinks import SMALL_PARTITION_SETTINGS
from atalaya.sources.stored import KeyedTable, Partitioning, StoredTable
from atalaya.sources.tables import Source, stream_table
from atalaya.streaming import feeds
from atalaya.streaming.runner import Streams


def weather_resumable_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert incoming weather records into `weather_days`, keeping the latest download per station and day."""
    output_dir = resolve_output_folder(spark, output)
    keys = ["station", "obs_date"]
    table = KeyedTable(
        spark,
        f"{output_dir}/weather_days",
        Partitioning.by_time("obs_date", "year"),
        keys,
        ["record_id"],
    )
    records = stream_table(spark, source, "weather_raw", files_per_batch)
    with Streams(output_dir, every) as streams:
        streams.start("weather_days", feeds.merge_weather(records, table))
    return table.read().select(*keys, "record_id", *feeds.DAILY_MEASURES)


def monthly_question_scores_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain `questions_by_month`, partitioned by month, and its score statistics in `monthly_scores`."""
    output_dir = resolve_output_folder(spark, output)
    posts = stream_table(spark, source, "qa_posts", files_per_batch)
    # Use few shuffle partitions: the only shuffle has one row per month, and each partition needs a state store.
    with Streams(output_dir, every) as streams, session_settings(
        spark, {"spark.sql.shuffle.partitions": "4"}
    ):
        streams.start(
            "questions_by_month",
            feeds.append_questions_by_month(posts, f"{output_dir}/questions_by_month"),
        )
        streams.start(
            "monthly_scores",
            feeds.write_monthly_scores(posts, f"{output_dir}/monthly_scores"),
        )
    return spark.read.parquet(f"{output_dir}/monthly_scores")


def news_crawl_index_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
    n_buckets: int = 64,
) -> DataFrame:
    """Extract incoming responses from all crawlers into `crawled_articles`, keeping the latest version per URL.

    A micro-batch reads and rewrites only the buckets containing its URLs, so use more buckets for a large table.
    """
    output_dir = resolve_output_folder(spark, output)
    path = f"{output_dir}/crawled_articles"
    version_cols = ["fetch_id", "part_no"]
    articles = KeyedTable(
        spark,
        path,
        Partitioning.by_hash("doc_key", n_buckets),
        ["doc_key"],
        version_cols,
    )
    fetches = stream_table(spark, source, "news_fetches", files_per_batch)
    with Streams(output_dir, every) as streams:
        streams.start("crawled_articles", feeds.merge_articles(fetches, articles))
    return articles.read().select(
        "doc_key", "url", "fetch_id", "pub_date", "title", "content", "document_type"
    )


def trips_punctuality_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
    folder_per: str = "day",
) -> DataFrame:
    """Keep `trip_facts` and each line's `daily_punctuality` up to date from the stream of trip reports."""
    output_dir = resolve_output_folder(spark, output)
    fact_table = trip_fact_table(spark, output_dir, folder_per)
    by_month = Partitioning.by_time("service_date", "month")
    daily_table = StoredTable(
        spark, f"{output_dir}/daily_punctuality", by_month, ["line_id", "service_date"]
    )
    reports = stream_table(spark, source, "bus_trips", files_per_batch)
    with Streams(output_dir, every) as streams, session_settings(
        spark, SMALL_PARTITION_SETTINGS
    ):
        streams.start("trip_facts", feeds.merge_trips(reports, fact_table, daily_table))
    return daily_table.read()
