"""Channel text extraction, embeddings and dimensionality reduction."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, exists, expr

from atalaya.functions.columns import evaluate_once
from atalaya.functions.text import WORD_PATTERN, words
from atalaya.functions.vectors import as_matrix, is_finite_nonzero, normalize_rows
from atalaya.learning.moments import compute_moments, principal_components
from atalaya.operators.inference import Encoder, encode
from atalaya.session import materialise, create_small_df

NEGLIGIBLE_VARIANCE = 1e-12


def build_channel_texts(channels: DataFrame) -> DataFrame:
    """Concatenate the words of each channel's video descriptions, in order and separated by single spaces."""
    channel_cols = ["channel_id", "channel_name", "topic"]
    tokenized = channels.select(
        *channel_cols, words(expr("concat_ws(' ', videos.description)")).alias("words")
    )
    return tokenized.selectExpr(
        *channel_cols,
        "concat_ws(' ', words) AS channel_text",
        "bigint(size(words)) AS n_words",
    )


def encode_channels(channels: DataFrame, encoder: Encoder) -> DataFrame:
    """Embed each non-empty channel text and checkpoint the result, dropping zero and non-finite vectors."""
    texts = build_channel_texts(
        channels.where(
            exists("videos.description", lambda text: text.rlike(WORD_PATTERN))
        )
    )
    embeddings = texts.select(
        "channel_id", "topic", evaluate_once(vector=encode("channel_text", encoder))
    )
    return materialise(embeddings.where(is_finite_nonzero("vector")))


def with_topic_match(neighbours: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Add a `same_topic` flag to each channel-neighbour pair."""
    neighbour_topics = embeddings.selectExpr(
        "channel_id AS neighbour_id", "topic AS other_topic"
    )
    return (
        neighbours.join(embeddings.select("channel_id", "topic"), "channel_id")
        .join(neighbour_topics, "neighbour_id")
        .selectExpr(
            "channel_id",
            "neighbour_id AS other_channel_id",
            "cosine",
            "topic = other_topic AS same_topic",
            "place",
        )
    )


def reduce_dimensions(
    embeddings: DataFrame, max_components: int
) -> tuple[DataFrame, DataFrame]:
    """Run PCA on L2-normalized embeddings. Return explained variance per component and coordinates per channel."""
    spark = embeddings.sparkSession
    summary_schema = "component_no int, variance double, variance_share double, cumulative_share double"
    n_channels, n_dimensions = embeddings.selectExpr(
        "count(*)", "max(size(vector))"
    ).first()
    if n_channels < 2:
        empty_coordinates = embeddings.selectExpr(
            "channel_id", "topic", "slice(vector, 1, 0) AS coordinates"
        )
        return create_small_df(spark, [], summary_schema), empty_coordinates
    with_norm = embeddings.selectExpr(
        "vector", "sqrt(aggregate(vector, 0D, (total, x) -> total + x * x)) AS length"
    )
    moments = compute_moments(
        with_norm, [f"vector[{i}] / length" for i in range(n_dimensions)]
    )
    variances, components = principal_components(moments.scatter / (n_channels - 1))
    variances = np.where(variances < NEGLIGIBLE_VARIANCE, 0.0, variances)
    ratios = variances / (variances.sum() or 1)
    n_components = min(max_components, n_channels - 1, n_dimensions)
    summary = zip(
        range(1, n_components + 1),
        variances,
        ratios,
        np.minimum(np.cumsum(ratios), 1),
        strict=False,
    )

    def project(batch: pa.Array) -> pa.Array:
        return pa.array(
            list(
                (normalize_rows(as_matrix(batch)) - moments.means)
                @ components[:, :n_components]
            )
        )

    coordinates = arrow_udf(project, "array<double>")("vector").alias("coordinates")
    return create_small_df(spark, summary, summary_schema), embeddings.select(
        "channel_id", "topic", coordinates
    )
