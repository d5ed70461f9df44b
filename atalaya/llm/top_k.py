"""Exact top-k search by integer inner product, using term-at-a-time scoring.

Queries are partitioned into blocks and candidates into shards. Each block-shard pair (a tile) runs in
one task, so neither side is broadcast and both can be any size. The task builds an inverted index of
its shard, then processes queries in small batches, accumulating the weighted postings of each non-zero
term into a dense score array. Partial selection finds each query's top k without sorting that array,
and Spark merges the per-tile results.

A vector is an integer array or, for high-dimensional sparse data, a map from terms to integers. Missing
terms count as zero, so lengths may differ. Rows with a null id, vector or weight are dropped. Rows are
deduplicated by id, keeping the maximum vector. If either input is empty, the result is empty.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, floor, transform, when
from pyspark.sql.types import MapType

from atalaya.llm.batches import list_lengths, parent_indices, positions_in_runs
from atalaya.operators.ranking import top_k_per_group
from atalaya.session import parallelism, stage

BLOCK_ROWS = 8192
_QUERY_BATCH_SIZE = 32


def quantise(vector: Column | str, scale: int) -> Column:
    """Return floor(scale * x) for each element of a float vector, or null where that is not a finite 64-bit integer."""
    return transform(
        vector,
        lambda x: when(F.abs(x) < 2.0**63 / scale, floor(x.cast("double") * scale)),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs have `vec_id` and `vector` columns. Ties are broken by ascending `vec_id`. If a score
    could overflow 64 bits, the job fails rather than returning an incorrect ranking.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries = stage(_prepare_vectors(queries))
    candidates = stage(_prepare_vectors(candidates))
    n_blocks = max(1, -(-queries.count() // block_rows))
    n_shards = max(
        -(-candidates.count() // block_rows),
        -(-parallelism(queries.sparkSession) // n_blocks),
    )

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucket_expr = f"pmod(xxhash64(vec_id), {n_buckets}) AS {bucket_col}"
        replica_expr = f"explode(sequence(0L, {n_replicas - 1})) AS {replica_col}"
        return (
            df.selectExpr("*", bucket_expr, replica_expr)
            .repartition(n_partitions, "block", "shard")
            .groupBy("block", "shard")
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = (
            _search_tile(block, shard.sort_by("vec_id"), k, exclude_self)
            if len(block) and len(shard)
            else ()
        )
        return pa.table(
            list(np.hstack([np.empty((3, 0), np.int64), *results])),
            ["query_id", "vec_id", "score"],
        )

    # Use a fixed partition count, since a tile's compute cost is far higher than its size in bytes suggests.
    n_partitions = min(2 * n_blocks * n_shards, 50 * parallelism(queries.sparkSession))
    tiles = group_by_tile(queries, "block", n_blocks, "shard", n_shards)
    tiles = tiles.cogroup(
        group_by_tile(candidates, "shard", n_shards, "block", n_blocks)
    )
    local_top_k = tiles.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    ranked = top_k_per_group(
        local_top_k, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid rows and return one row per `vec_id` with its `weights` and `terms` (null for dense vectors)."""
    if isinstance(df.schema["vector"].dataType, MapType):
        terms = "map_keys(vector)"
        weights = "map_values(vector)"
    else:
        terms, weights = "NULL", "vector"
    entries = f"struct(CAST({terms} AS array<bigint>) AS terms, CAST({weights} AS array<bigint>) AS weights) AS entries"
    vectors = df.selectExpr("bigint(vec_id) AS vec_id", entries)
    vectors = vectors.where(
        "vec_id IS NOT NULL AND forall(entries.weights, weight -> weight IS NOT NULL)"
    )
    return (
        vectors.groupBy("vec_id")
        .agg(F.max("entries").alias("entries"))
        .select("vec_id", "entries.*")
    )


class _Entries(NamedTuple):
    """The non-zero entries of a batch of vectors, in coordinate (COO) format."""

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Table) -> "_Entries":
        terms = vectors["terms"].combine_chunks()
        weights = vectors["weights"].combine_chunks()
        lengths = list_lengths(weights)
        term_ids = (
            positions_in_runs(lengths)
            if terms.null_count
            else terms.flatten().to_numpy()
        )
        entries = cls(parent_indices(lengths), term_ids, weights.flatten().to_numpy())
        return entries.take(entries.weights != 0)

    def take(self, indexer: np.ndarray | slice) -> "_Entries":
        return _Entries(self.rows[indexer], self.terms[indexer], self.weights[indexer])

    def greatest_norm(self) -> float:
        return np.sqrt(
            np.bincount(self.rows, np.square(self.weights, dtype=float)).max(initial=1)
        )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> Iterator[np.ndarray]:
    """Yield each query's top `k` as stacked query ids, candidate ids and scores. `shard` must be sorted by id."""
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    queries = _Entries.of(block)
    postings = _Entries.of(shard)
    # By Cauchy-Schwarz, no partial sum of an inner product exceeds the product of the norms.
    score_bound = queries.greatest_norm() * postings.greatest_norm()
    if score_bound >= 2**62:
        raise OverflowError("inner products of these vectors may not fit 64 bits")
    score_type = np.int32 if score_bound < 2**30 else np.int64
    excluded_score = np.iinfo(score_type).min
    postings = postings.take(np.argsort(postings.terms, kind="stable"))
    postings = postings._replace(weights=postings.weights.astype(score_type))
    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        batch_ids = query_ids[start : start + _QUERY_BATCH_SIZE]
        batch = queries.take(
            slice(*np.searchsorted(queries.rows, [start, start + len(batch_ids)]))
        )
        scores = _accumulate_scores(
            batch._replace(rows=batch.rows - start),
            len(batch_ids),
            postings,
            len(vec_ids),
        )
        if exclude_self:
            scores[batch_ids[:, None] == vec_ids] = excluded_score
        for query_id, query_scores in zip(batch_ids, scores, strict=True):
            top_indices = _top_k_indices(query_scores, k)
            top_indices = top_indices[query_scores[top_indices] != excluded_score]
            yield np.stack(
                [
                    np.full(len(top_indices), query_id),
                    vec_ids[top_indices],
                    query_scores[top_indices],
                ]
            )


def _accumulate_scores(
    queries: _Entries, n_queries: int, postings: _Entries, n_candidates: int
) -> np.ndarray:
    """Return a dense query-by-candidate score matrix, scanning each term's postings once for all queries."""
    terms, term_indices = np.unique_inverse(queries.terms)
    query_weights = np.zeros((len(terms), n_queries), postings.weights.dtype)
    query_weights[term_indices, queries.rows] = queries.weights
    scores = np.zeros((n_candidates, n_queries), postings.weights.dtype)
    starts = np.searchsorted(postings.terms, terms)
    ends = np.searchsorted(postings.terms, terms, side="right")
    for start, end, weights in zip(starts, ends, query_weights, strict=True):
        scores[postings.rows[start:end]] += postings.weights[start:end, None] * weights
    return np.ascontiguousarray(scores.T)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, breaking ties by lowest index."""
    kth = max(0, len(scores) - k)
    threshold = np.partition(scores, kth)[kth]
    return np.concatenate(
        [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)]
    )[:k]
