"""Exact deduplication by progressive refinement: match on length, then prefix hash, then full hash.

The first pass records each text's length and prefix hash, and the first two groupings run on those
fingerprints alone. The second pass computes the full hash only for texts that match another on both.
These candidates are flagged during the scan, so finding duplicates shuffles no text.

Texts are compared byte for byte, and null is treated as the empty string. All rows are counted, including
identical ones. The greatest `doc_id` is kept for each text, with null ids ranked lowest. Empty input
produces empty output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from atalaya.llm.columns import doc_id, doc_text, row_struct
from atalaya.llm.groups import FILTER_BITS, flag_matching_keys, with_group_totals
from atalaya.session import stage

PREFIX_BYTES = 256


def find_duplicate_groups(
    docs: DataFrame,
    carry: Sequence[Column] = (),
    prefix_bytes: int = PREFIX_BYTES,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the `carry` expressions for each row of `docs`.

    `kept` is true when `doc_id` equals `keep_id`, so it holds for every row in the group that shares that id.
    """
    flagged = stage(
        _flag_duplicate_candidates(
            docs, struct(doc_id(), *carry).alias("row"), prefix_bytes, filter_bits
        )
    )
    singletons = flagged.where("NOT survives").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("bigint")}
    )
    grouped = with_group_totals(
        flagged.where("survives"),
        ["digest"],
        "doc_id",
        keep_id=(F.max, col("doc_id")),
        group_size=(F.sum, lit(1)),
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    passthrough_cols = (
        col("row")[name].alias(name) for name in docs.select(*carry).columns
    )
    return singletons.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", is_kept, *passthrough_cols
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES, filter_bits: int = FILTER_BITS
) -> DataFrame:
    """Keep one full row of `docs` per text. Only duplicate candidates are shuffled, after partial aggregation."""
    flagged = _flag_duplicate_candidates(docs, row_struct(), prefix_bytes, filter_bits)
    deduplicated = (
        flagged.where("survives")
        .groupBy("digest")
        .agg(max_by("row", struct("doc_id")).alias("row"))
    )
    return (
        flagged.where("NOT survives")
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )


def _flag_duplicate_candidates(
    docs: DataFrame, row: Column, prefix_bytes: int, filter_bits: int
) -> DataFrame:
    """Return each document's `row`, with `survives` and a full `digest` set for length and prefix hash candidates."""
    content = doc_text().cast("binary")
    hashed_docs = docs.select(
        row,
        doc_id(),
        content.alias("content"),
        octet_length(doc_text()).alias("length"),
        xxhash64(substring(content, 1, prefix_bytes)).alias("prefix_hash"),
    )
    fingerprints = stage(hashed_docs.select("length", "prefix_hash"))
    same_length = flag_matching_keys(
        fingerprints,
        _find_duplicate_keys(fingerprints, "length"),
        "survives",
        filter_bits,
    ).where("survives")
    same_prefix = stage(_find_duplicate_keys(same_length, "length", "prefix_hash"))
    digest = when(col("survives"), unhex(sha2("content", 256))).alias("digest")
    return flag_matching_keys(hashed_docs, same_prefix, "survives", filter_bits).select(
        "row", "doc_id", "survives", digest
    )


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().where("`count` > 1").select(*keys)
