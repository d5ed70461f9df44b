"""Transformations and sinks for each streaming feed.

No feed uses a watermark, because corrections must be applied however late they arrive. State that
would grow without bound is therefore kept in stored tables rather than in the state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from atalaya.plans.community import lookups, weather
from atalaya.plans.community.posts import questions
from atalaya.plans.news.articles import with_doc_key
from atalaya.plans.news.extraction import extract_all_documents
from atalaya.plans.transit import trips
from atalaya.session import materialise
from atalaya.sources.sinks import write_table
from atalaya.sources.stored import KeyedTable, StoredTable
from atalaya.streaming.runner import for_each_batch

DAILY_MEASURES = ("tmed", "prec", "tmin", "tmax")


def merge_weather(raw_df: DataFrame, daily_table: KeyedTable) -> DataStreamWriter:
    """Clean incoming records and upsert them into the daily weather table."""
    return for_each_batch(
        weather.clean_records(raw_df, DAILY_MEASURES, hours=()), daily_table.upsert
    )


def merge_articles(
    fetches_df: DataFrame, articles_table: KeyedTable
) -> DataStreamWriter:
    """Extract documents from incoming responses and upsert them into the articles table."""
    return for_each_batch(
        fetches_df,
        lambda batch_df: articles_table.upsert(
            with_doc_key(extract_all_documents(batch_df))
        ),
    )


def append_questions_by_month(posts_df: DataFrame, path: str) -> DataStreamWriter:
    """Append questions to a Parquet table partitioned by month.

    The file sink's metadata log guarantees exactly-once output, including across restarts.
    """
    questions_df = lookups.with_calendar_columns(questions(posts_df)).selectExpr(
        "id AS question_id",
        "creation_date",
        "owner_user_id",
        "title",
        "tags",
        "score",
        "year_month",
    )
    return (
        questions_df.writeStream.format("parquet")
        .partitionBy("year_month")
        .option("path", path)
    )


def write_monthly_scores(posts_df: DataFrame, path: str) -> DataStreamWriter:
    """Rewrite the monthly scores after every batch. Complete mode is cheap because state is one row per month."""
    scores_df = lookups.monthly_scores(
        lookups.with_calendar_columns(questions(posts_df))
    )
    return for_each_batch(
        scores_df, lambda batch_df: write_table(batch_df, path)
    ).outputMode("complete")


def merge_trips(
    reports_df: DataFrame, fact_table: KeyedTable, daily_table: StoredTable
) -> DataStreamWriter:
    """Upsert trip reports into the fact table and recompute the aggregates for each affected line and day.

    Recomputing removes the contribution of superseded reports. Aggregates are written first so that, until
    the fact table is updated, a replayed batch can still find a corrected trip's previous line and day.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        upsert_plan = fact_table.plan_upsert(batch_df)
        if upsert_plan.partitions is None:
            daily_table.overwrite(trips.daily_punctuality(upsert_plan.rows))
        else:
            changed_keys_df = materialise(
                upsert_plan.changed.select(*daily_table.keys).distinct()
            )
            daily_df = trips.daily_punctuality(
                upsert_plan.rows.join(
                    changed_keys_df, changed_keys_df.columns, "left_semi"
                )
            )
            daily_table.replace_groups(materialise(daily_df), changed_keys_df)
        fact_table.apply(upsert_plan)

    if fact_table.exists() and not daily_table.exists():
        daily_table.overwrite(trips.daily_punctuality(fact_table.read()))
    return for_each_batch(trips.to_trip_facts(reports_df), upsert_batch)
