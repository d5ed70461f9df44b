"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A target n-gram model is estimated from selected documents and a background model from the full corpus.
Both use the same order, smoothing and vocabulary (every word in the corpus plus an end token), with
counts scaled to the target size, so a word unseen by both favours neither. Text is split into words on
ASCII whitespace, with A-Z lowercased.

    P(word)           = (count(word) + 1) / (tokens + vocabulary size)
    P(word | context) = (count(context word) + prior * P(word | shorter context)) / (count(context) + prior)

Scoring is leave-one-out: a document's own n-grams are excluded from the counts, so being in the target
gives no advantage. Its duplicates still count, so deduplicate first unless that weighting is intended.

Texts are shuffled once, into blocks of a few megabytes. Each block is read twice: first to request its
n-gram counts from `ngram_counts`, then to score its documents using the responses.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from atalaya.llm import ngram_counts
from atalaya.llm.batches import (
    hash_strings,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    positions_in_runs,
    splitmix64_mix,
    split_words,
)
from atalaya.llm.columns import doc_id, doc_text
from atalaya.session import parallelism, stage

BLOCK_BYTES = 6 << 20

_END_TOKEN = 1
_SCORES_SCHEMA = "doc_id bigint, in_target boolean, n_tokens bigint, target_loss double, background_loss double"


def cross_entropy_difference(
    docs_df: DataFrame,
    target_df: DataFrame,
    order: int = 2,
    prior: float = 100.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `in_target`, `n_tokens`, `target_loss`, `background_loss` and `score` for each document row.

    `target_df` lists the `doc_id` of each in-domain document. To use an external sample, append it to
    `docs_df`. Losses are mean bits per token, and `score` is their difference: lower is closer to the
    target. Null or empty text consists of just the end token. Duplicate rows are each counted and scored.
    Null ids are never in the target, and an empty target gives every document a score of 0. Empty input
    produces empty output.
    """
    if order < 1 or prior <= 0:
        raise ValueError("the order and the prior must be positive")
    partitioned_df, target_blocks_df, n_blocks = _partition_into_blocks(
        docs_df, target_df, block_bytes
    )
    empty_requests = _empty_table(ngram_counts.REQUEST_SCHEMA)
    empty_scores = _empty_table(_SCORES_SCHEMA)

    def build_requests(texts: pa.Table, targets: pa.Table) -> pa.Table:
        if not len(texts):
            return empty_requests
        block = _Block(texts, targets["target_id"], order)
        return ngram_counts.build_shard_requests(
            texts["block"][0].as_py(), block.keys, block.counts(), n_blocks
        )

    def score_block(texts: pa.Table, side_input: pa.Table) -> pa.Table:
        if not len(texts):
            return empty_scores
        block = _Block(texts, side_input["target_id"], order)
        responses = side_input.filter(side_input["shard"].is_valid())
        vocab_size, *n_tokens = responses["sizes"][0].as_py()
        losses = block.losses(
            ngram_counts.totals(responses), vocab_size, n_tokens, prior
        )
        return pa.table(
            [texts["doc_id"], block.in_target, block.lengths, *losses],
            schema=empty_scores.schema,
        )

    def group_by_block():
        """Group texts by block, re-aliasing the columns because both sides of a cogroup cannot share them."""
        return partitioned_df.toDF(*partitioned_df.columns).groupBy("block")

    requests_df = (
        group_by_block()
        .cogroup(target_blocks_df.groupBy("block"))
        .applyInArrow(build_requests, ngram_counts.REQUEST_SCHEMA)
    )
    responses_df = ngram_counts.answer(requests_df).withColumn(
        "sizes", ngram_counts.corpus_sizes(requests_df)
    )
    side_inputs = responses_df.unionByName(
        target_blocks_df, allowMissingColumns=True
    ).groupBy("block")
    scored_df = (
        group_by_block().cogroup(side_inputs).applyInArrow(score_block, _SCORES_SCHEMA)
    )
    return scored_df.withColumn("score", expr("target_loss - background_loss"))


def _partition_into_blocks(
    docs_df: DataFrame, target_df: DataFrame, block_bytes: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the texts with their `block`, each `target_id` with its candidate blocks, and the block count.

    Texts and targets are hash-partitioned by id, which co-locates them without a join. Rows of a skewed
    id that would overflow a block are distributed individually, then materialised so that their block
    assignments stay stable across task retries.
    """
    texts_df = docs_df.select(doc_id(), doc_text().alias("text"))
    target_ids_df = target_df.select(doc_id()).dropna().distinct()
    sizes_df = stage(
        texts_df.groupBy("doc_id").agg(
            expr("count(*) n_rows"), expr("sum(octet_length(text) + 32) size")
        )
    )
    n_blocks = max(
        parallelism(docs_df.sparkSession),
        -(-(sizes_df.agg(F.sum("size")).first()[0] or 0) // block_bytes),
    )

    def assign_blocks(df: DataFrame, key: Column | str) -> DataFrame:
        return df.withColumn("block", pmod(xxhash64(key), lit(n_blocks)))

    partitioned_df = assign_blocks(texts_df, "doc_id")
    target_blocks_df = assign_blocks(target_ids_df, "doc_id")
    skewed_ids_df = stage(
        sizes_df.where(f"n_rows > 1 AND size > {block_bytes}").selectExpr(
            "doc_id AS crowded_id"
        )
    )
    if not skewed_ids_df.isEmpty():
        is_skewed = expr("doc_id <=> crowded_id")
        rebalanced_df = stage(
            assign_blocks(
                texts_df.join(skewed_ids_df, is_skewed, "left_semi"),
                monotonically_increasing_id(),
            )
        )
        partitioned_df = partitioned_df.join(
            skewed_ids_df, is_skewed, "left_anti"
        ).unionByName(rebalanced_df)
        target_blocks_df = target_blocks_df.unionByName(
            rebalanced_df.select("doc_id", "block")
            .distinct()
            .join(target_ids_df, "doc_id", "left_semi")
        )
    return (
        partitioned_df,
        target_blocks_df.selectExpr("block", "doc_id AS target_id"),
        n_blocks,
    )


def _empty_table(schema_ddl: str) -> pa.Table:
    return to_arrow_schema(StructType.fromDDL(schema_ddl)).empty_table()


class _Block:
    """N-gram index for a block of documents: distinct hashes in `keys`, and their `entries` by order and token.

    Each document's end token also serves as the context for the next document's first word. Longer
    n-grams that cross a document boundary are never used.
    """

    def __init__(self, docs: pa.Table, target_ids: pa.ChunkedArray, order: int):
        self.in_target = pc.is_in(
            docs["doc_id"], target_ids.drop_null().combine_chunks()
        ).to_numpy()
        words = split_words(pc.ascii_lower(docs["text"].combine_chunks()))
        self.lengths = list_lengths(words) + 1
        ngrams = np.empty((order, self.lengths.sum()), np.uint64)
        ngrams[0] = np.insert(
            hash_strings(words.flatten()) | 1, np.cumsum(self.lengths - 1), _END_TOKEN
        )
        for n in range(1, order):
            ngrams[n] = (
                splitmix64_mix(splitmix64_mix(np.roll(ngrams[n - 1], 1)) + ngrams[0])
                << 1
            )
        self.keys, self.entries = np.unique_inverse(ngrams)

    def counts(self) -> np.ndarray:
        """Count each key's occurrences in this block's target documents and in the whole block."""
        target_entries = self.entries[:, np.repeat(self.in_target, self.lengths)]
        return np.stack(
            [
                np.bincount(entries.ravel(), minlength=len(self.keys))
                for entries in (target_entries, self.entries)
            ],
            1,
        )

    def losses(
        self, totals: np.ndarray, vocab_size: int, n_tokens: list[int], prior: float
    ) -> list[np.ndarray]:
        """Return each document's mean loss under the target and background models."""
        doc_counts = [self._counts_in_own_document(entries) for entries in self.entries]
        positions = positions_in_runs(self.lengths)
        offsets = lengths_to_offsets(self.lengths)
        losses = []
        prev_indices = np.arange(len(positions)) - 1
        prev_indices[offsets[:-1]] = offsets[1:] - 1
        target_size = n_tokens[0] - self.in_target * self.lengths
        for model_idx, in_model in enumerate(
            (self.in_target, np.ones_like(self.in_target))
        ):
            is_held_out = np.repeat(in_model, self.lengths)
            scale = np.repeat(
                target_size
                / np.maximum(n_tokens[model_idx] - in_model * self.lengths, 1),
                self.lengths,
            )
            counts = scale * (
                totals[self.entries[0], model_idx] - is_held_out * doc_counts[0]
            )
            probs = (counts + 1) / np.repeat(target_size + vocab_size, self.lengths)
            for n in range(1, len(self.entries)):
                context_counts = counts[prev_indices]
                counts = scale * (
                    totals[self.entries[n], model_idx] - is_held_out * doc_counts[n]
                )
                np.divide(
                    counts + prior * probs,
                    context_counts + prior,
                    out=probs,
                    where=positions >= n - 1,
                )
            losses.append(-np.add.reduceat(np.log2(probs), offsets[:-1]) / self.lengths)
        return losses

    def _counts_in_own_document(self, entries: np.ndarray) -> np.ndarray:
        doc_ngram_ids = np.unique_inverse(
            parent_indices(self.lengths) << 32 | entries
        ).inverse_indices
        return np.bincount(doc_ngram_ids).astype(np.int32)[doc_ngram_ids]
