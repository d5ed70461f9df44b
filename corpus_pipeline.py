"""Convert raw documents to token IDs: filter toxic text, deduplicate, mix sources and tokenize.

Each stage consumes the previous stage's output, and all but the last preserve the input schema. See each
stage's operator in `atalaya.llm` for how it handles nulls, duplicate rows and empty tables. Intermediate
results are staged as Parquet, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from atalaya.llm.byte_bpe import ByteBpe
from atalaya.llm.columns import doc_id, doc_text
from atalaya.llm.exact_duplicates import drop_exact_duplicates
from atalaya.llm.jobs import (
    BYTE_BPE_RANKS_FILE,
    MAX_REPEATS,
    MIX_VOLUME,
    SOURCE_WEIGHTS,
)
from atalaya.llm.mixing import MixConfig, mix_sources, round_robin_weights
from atalaya.llm.near_duplicates import drop_near_duplicates
from atalaya.llm.tables import read_corpus_table, tokenizer_path
from atalaya.llm.toxicity import ToxicityModel, drop_toxic
from atalaya.session import configure_session, stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled documents in `sf_dir` and keep the `docs` more likely clean than toxic."""
    training_df, labels_df = (
        read_corpus_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    return drop_toxic(docs, ToxicityModel.fit_flags(training_df, labels_df, "toxic"))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the highest ID."""
    configure_session(spark)
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of near duplicates."""
    configure_session(spark)
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share of the word count."""
    configure_session(spark)
    return mix_sources(
        docs, MixConfig(round_robin_weights(*SOURCE_WEIGHTS), MIX_VOLUME, MAX_REPEATS)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `source`, `n_tokens`, `token_ids` and `lossless`.

    `lossless` is true if the token IDs decode back to the original text.
    The IDs are packed as little-endian 32-bit integers, ready for `numpy.frombuffer`.
    """
    round_trip_col = (
        ByteBpe(spark, tokenizer_path(BYTE_BPE_RANKS_FILE))
        .round_trip("text")
        .alias("coded")
    )
    return docs.select(
        doc_id(), "source", doc_text().cast("binary").alias("content"), round_trip_col
    ).select(
        "doc_id",
        "source",
        expr("octet_length(coded.ids) DIV 4 AS n_tokens"),
        col("coded.ids").alias("token_ids"),
        expr("coded.decoded = content AS lossless"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
