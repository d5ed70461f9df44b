"""Deduplicate saved stories into articles, keeping the latest for each URL."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def get_latest_articles(stories: DataFrame) -> DataFrame:
    """Return the story with the highest `file_id` for each exact URL.

    The latest IDs are computed from two narrow columns. The text is shuffled once, partitioned evenly
    by `file_id`, so downstream aggregations by article need no further shuffle.
    """
    latest_ids = (
        stories.groupBy("url").agg(expr("max(file_id) AS file_id")).select("file_id")
    )
    return stories.repartition("file_id").join(latest_ids, "file_id")


def with_doc_key(documents: DataFrame) -> DataFrame:
    """Prepend a stable `doc_key` column containing the MD5 hash of the URL."""
    return documents.selectExpr("md5(url) AS doc_key", "*")
