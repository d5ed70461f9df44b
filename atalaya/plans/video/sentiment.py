"""Sentiment analysis of comments in nested channel records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, transform

from atalaya.operators.inference import Scorer, label_nested_texts


def with_sentiment(channels: DataFrame, scorer: Scorer, batch_size: int) -> DataFrame:
    """Add a `sentiment` field to every nested comment without shuffling or reordering."""

    def label_comments(video: Column, video_index: Column) -> Column:
        labels = col("labels")[video_index]
        comments = transform(
            video.comments, lambda comment, i: comment.withField("sentiment", labels[i])
        )
        return video.withField("comments", comments)

    texts = expr("transform(videos, video -> video.comments.comment_text)")
    scored = channels.withColumn(
        "labels", label_nested_texts(texts, scorer, batch_size)
    )
    return scored.withColumn("videos", transform("videos", label_comments)).drop(
        "labels"
    )


def explode_comment_labels(labelled_channels: DataFrame) -> DataFrame:
    """Explode `with_sentiment` output to one row per non-null comment, with 1-based video and comment positions."""
    return (
        labelled_channels.selectExpr(
            "channel_id", "posexplode(videos.comments) AS (video_at, comments)"
        )
        .selectExpr(
            "channel_id",
            "video_at + 1 AS video_no",
            "posexplode(comments) AS (at, comment)",
        )
        .where("comment IS NOT NULL")
        .selectExpr(
            "channel_id",
            "video_no",
            "at + 1 AS comment_no",
            "comment.author",
            "comment.sentiment",
        )
    )


def count_sentiments_by_channel(comments: DataFrame) -> DataFrame:
    """Count comments by channel and sentiment. Unscored comments are grouped under null."""
    return comments.groupBy("channel_id", "sentiment").agg(
        expr("count(*) AS n_comments")
    )


def sentiment_shares_by_topic(labelled_channels: DataFrame) -> DataFrame:
    """Return the count and share of each sentiment among each topic's scored comments."""
    return (
        labelled_channels.selectExpr("topic", "explode(videos.comments) AS comments")
        .selectExpr("topic", "explode(comments.sentiment) AS sentiment")
        .where("sentiment IS NOT NULL")
        .groupBy("topic", "sentiment")
        .agg(expr("count(*) AS n_comments"))
        .selectExpr(
            "*",
            "n_comments / sum(n_comments) OVER (PARTITION BY topic) AS share_of_topic",
        )
    )
