"""Input table schemas, table loading and tokenizer path resolution for the corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from atalaya.session import configure_session
from atalaya.sources.tables import Source, resolve_paths_and_format

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_corpus_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a table from Parquet with all its columns, or from JSON Lines with the declared schema."""
    paths, file_format = resolve_paths_and_format(
        configure_session(spark), source, table
    )
    if file_format == "parquet":
        return spark.read.parquet(*paths)
    if file_format == "jsonl":
        return spark.read.schema(TABLES[table]).json(paths, mode="FAILFAST")
    raise ValueError(f"{table} cannot be read from {file_format} files")


def tokenizer_path(name: str) -> str:
    """Return a tokenizer's file path, resolving relative names against `TOKENIZER_DIR` if it is set."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)
