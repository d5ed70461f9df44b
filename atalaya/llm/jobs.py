"""Jobs that each apply one corpus operator to a full table and return row-level results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from atalaya.llm.byte_bpe import ByteBpe
from atalaya.llm.chats import format_chats
from atalaya.llm.columns import doc_id, doc_text
from atalaya.llm.cross_entropy import cross_entropy_difference
from atalaya.llm.exact_duplicates import find_duplicate_groups
from atalaya.llm.mixing import MixConfig, plan_mix, round_robin_weights
from atalaya.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from atalaya.llm.secret_scan import SECRET_PATTERNS, find_secrets
from atalaya.llm.tables import read_corpus_table, tokenizer_path
from atalaya.llm.token_files import read_token_files, write_token_files
from atalaya.llm.top_k import quantise, top_inner_products
from atalaya.llm.toxicity import MAX_LABELLED, ToxicityModel, score_toxicity
from atalaya.session import resolve_output_folder
from atalaya.sources.tables import Source

BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_REPEATS = 2


def token_file_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    tokenizer: str = "word_bpe_49k.json",
    end_id: int = 2,
) -> DataFrame:
    """Write all documents as entropy-coded token ids and read them back for verification.

    Returns each document's start offset, token count and checksum, based on the written files.
    """
    path = f"{resolve_output_folder(spark, output)}/tokens"
    write_token_files(
        read_corpus_table(spark, source, "documents"),
        path,
        tokenizer_path(tokenizer),
        end_id,
    )
    stored = read_token_files(spark, path, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def quality_likeness_scores(
    spark: SparkSession, source: Source, order: int = 2
) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality subset and the corpus; lower is better."""
    high_quality_labels = read_corpus_table(spark, source, "labels").where(
        "quality = 1"
    )
    return cross_entropy_difference(
        read_corpus_table(spark, source, "documents"), high_quality_labels, order
    )


def exact_duplicate_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's canonical id, duplicate group size and text SHA-256."""
    digest = sha2(doc_text(), 256).alias("text_sha256")
    return find_duplicate_groups(
        read_corpus_table(spark, source, "documents"), carry=[digest]
    )


def near_duplicate_report(
    spark: SparkSession, source: Source, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, source, "documents"),
        SimilarityConfig(threshold, shingle_words),
    )


def toxicity_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """Train a model on the toxicity labels, save it, and score every document from 0 (clean) to 2 (severe)."""
    docs = read_corpus_table(spark, source, "documents")
    model = ToxicityModel.fit_flags(
        docs, read_corpus_table(spark, source, "labels"), "toxic", max_labelled
    )
    model.save(spark, f"{resolve_output_folder(spark, output)}/toxicity_model.json")
    return score_toxicity(docs, model)


def source_mix_plan(
    spark: SparkSession,
    source: Source,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    volume: float = MIX_VOLUME,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Compute copies per document so that sources, weighted round-robin, reach their target word counts."""
    config = MixConfig(round_robin_weights(*weights), volume, max_repeats, seed)
    return plan_mix(read_corpus_table(spark, source, "documents"), config)


def secret_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the spans of secrets in each document without exposing their values.

    Spans that match known patterns are also counted by kind and hashed, so scans are easy to compare.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    findings = find_secrets(
        read_corpus_table(spark, source, "documents")
    ).withColumnRenamed("spans", "found")
    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, source: Source, ranks: str = BYTE_BPE_RANKS_FILE
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and hash both the token ids and the decoded text."""
    round_trip = ByteBpe(spark, tokenizer_path(ranks)).round_trip("text").alias("coded")
    return (
        read_corpus_table(spark, source, "documents")
        .select(doc_id(), round_trip)
        .selectExpr(
            "doc_id",
            "octet_length(coded.ids) DIV 4 AS n_tokens",
            "sha2(coded.ids, 256) AS ids_sha256",
            "sha2(coded.decoded, 256) AS decoded_sha256",
        )
    )


def chat_training_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Drop conversations that are prefixes of longer ones, and render the rest with their assistant spans."""
    return format_chats(read_corpus_table(spark, source, "conversations"))


def embedding_top_matches(
    spark: SparkSession,
    source: Source,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Run an exact top-k search over quantised embeddings, using those with ids divisible by `query_every` as queries."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", scale).alias("vector"))
    return top_inner_products(
        vectors.where(col("vec_id") % query_every == 0), vectors, k
    )
