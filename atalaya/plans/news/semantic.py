"""Semantic search over title embeddings, and score blending for hybrid search."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from atalaya.functions.columns import evaluate_once
from atalaya.functions.vectors import is_finite_nonzero
from atalaya.operators.inference import Encoder, encode
from atalaya.operators.keys import union_all
from atalaya.operators.neighbours import find_nearest_to_queries

TITLE_DIMENSIONS = 16
# Compare similarity scores to this many decimal places so that equivalent title embeddings tie.
SCORE_DECIMALS = 9


def filter_valid_embeddings(
    articles: DataFrame, dimensions: int = TITLE_DIMENSIONS
) -> DataFrame:
    """Keep articles whose title embedding is finite, non-zero and of length `dimensions`."""
    return articles.where(f"size(title_embedding) = {dimensions}").where(
        is_finite_nonzero("title_embedding")
    )


def get_latest_title_vectors(articles: DataFrame, n: int) -> dict[int, list[float]]:
    """Return the title embeddings of the `n` latest articles, keyed by `file_id`."""
    latest_articles = articles.orderBy(desc("pub_date"), desc("file_id")).limit(n)
    return dict(latest_articles.select("file_id", "title_embedding").collect())


def encode_titles(articles: DataFrame, encoder: Encoder) -> DataFrame:
    """Return `file_id`, `url`, `title`, `pub_date` and the title's `vector`, dropping zero or non-finite vectors."""
    encoded = articles.select(
        "file_id",
        "url",
        "title",
        "pub_date",
        evaluate_once(vector=encode("title", encoder)),
    )
    return encoded.where(is_finite_nonzero("vector"))


def find_nearest_titles(
    titles: DataFrame, queries: Sequence[str], encoder: Encoder, k: int
) -> DataFrame:
    """Find the `k` nearest `encode_titles` rows per `query_text`, with rank `place` and `score` = cosine + 1."""
    if not (queries := list(dict.fromkeys(queries))):
        raise ValueError("give at least one query")
    query_vectors = {
        query_id: vector
        for query_id, vector in enumerate(encoder(queries))
        if np.any(vector)
    }
    return find_nearest_to_queries(
        titles, "file_id", "vector", query_vectors, k, SCORE_DECIMALS
    ).select(
        lit(queries)[col("query_id").cast("int")].alias("query_text"),
        *("place", "file_id", "url", "title", "pub_date"),
        expr("cosine + 1 AS score"),
    )


def blend_scores(
    scores: Mapping[str, DataFrame], weights: Mapping[str, float]
) -> DataFrame:
    """Return one row per `file_id` with each named score (0 if missing) and their weighted sum as `score`."""
    all_scores = union_all(
        df.select("file_id", col("score").alias(name)) for name, df in scores.items()
    )
    agg_exprs = (
        coalesce(F.max(name) if name in scores else lit(None), lit(0.0)).alias(name)
        for name in weights
    )
    weighted_sum = sum(col(name) * weight for name, weight in weights.items())
    return (
        all_scores.groupBy("file_id").agg(*agg_exprs).withColumn("score", weighted_sum)
    )
