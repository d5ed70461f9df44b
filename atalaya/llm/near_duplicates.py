"""Cluster near-duplicate documents using SuperMinHash, LSH banding, verification and union-find.

1. Every text is sketched during the scan. Texts with identical shingle sets collapse to one representative.
2. Signatures are split into bands. Documents that share a band and match in enough signature slots
   are candidates. Connected candidates form a candidate cluster.
3. Only texts in candidate clusters are shuffled, once each, and compared on their full shingle sets.
4. Union-find merges the verified edges into connected components.

No step materialises all pairs, caps a bucket or collects a large group into one task; see `spanning`.

A null or blank text has no shingles and matches nothing. Rows that share a `doc_id` are treated as
one document with the edges of all its texts. A row with a null id matches nothing and is kept.
Empty input produces empty output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, max_by, min_by, struct

from atalaya.llm.batches import (
    as_binary,
    as_lists,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    splitmix64_mix,
    text_spans,
)
from atalaya.llm.columns import doc_id, doc_text, row_struct
from atalaya.llm.components import connected_components
from atalaya.llm.groups import flag_matching_keys, with_group_totals
from atalaya.llm.spanning import TILE_ROWS, find_spanning_edges
from atalaya.llm.superminhash import shingle_sets, compute_signatures
from atalaya.session import stage

_SKETCH_SCHEMA = "id bigint, n_shingles bigint, n_bytes int, set_digest binary, sketch binary, buckets array<bigint>"
_MAX_MATRIX_CELLS = 1 << 22
# How many standard deviations a pair's matching slot count may fall below the count expected at the threshold.
_SLACK = 5.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold, shingle size and LSH settings for near-duplicate detection.

    With the defaults, the false negative rate is about 1e-6 for a pair exactly at the threshold and
    about 2e-9 at similarity 0.8. A lower threshold needs more or shorter bands.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    n_bands: int = 51
    band_slots: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.band_slots) < 1
        ):
            raise ValueError(f"invalid {self}")

    @property
    def n_slots(self) -> int:
        return self.n_bands * self.band_slots

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each text's shingle set digest, sketch (one byte per signature slot) and band hashes."""
        for docs in (
            batch[start:end]
            for batch in batches
            for start, end in text_spans(batch["text"])
        ):
            sets = shingle_sets(docs["text"], self.shingle_words)
            row_offsets = np.arange(len(docs) + 1)
            signatures = compute_signatures(sets, self.n_slots)
            buckets = splitmix64_mix(np.arange(self.n_bands, dtype=np.uint64))
            for slots in np.split(signatures, self.band_slots, axis=1):
                buckets = splitmix64_mix(buckets ^ slots)
            packed_sets = as_binary(
                sets.values.to_numpy(), sets.offsets.to_numpy()
            ).to_pylist()
            yield pa.record_batch(
                {
                    "id": docs["doc_id"],
                    "n_shingles": list_lengths(sets),
                    "n_bytes": pc.binary_length(docs["text"]).cast(pa.int32()),
                    "set_digest": list(map(xxhash.xxh3_128_digest, packed_sets)),
                    "sketch": as_binary(signatures.astype(np.uint8), row_offsets),
                    "buckets": as_lists(
                        buckets.view(np.int64).ravel(), row_offsets * self.n_bands
                    ),
                }
            )

    def screen(self, sketches: pa.Array, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a boolean matrix per tile marking the pairs that match in enough slots to be candidates."""
        expected_matches = self.n_slots * self.threshold
        min_matches = max(
            0,
            math.floor(
                expected_matches
                - _SLACK * math.sqrt(expected_matches * (1 - self.threshold) + 1)
            ),
        )
        slots = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
            -1, self.n_slots
        )
        for tile in np.split(slots, offsets[1:-1]):
            if len(tile) <= 64:
                yield (tile[:, None] == tile).sum(axis=2) >= min_matches
                continue
            match_counts = np.zeros(
                (len(tile), len(tile)), np.min_scalar_type(self.n_slots)
            )
            for slot in np.ascontiguousarray(tile.T):
                match_counts += (slot[:, None] == slot).view(np.uint8)
            yield match_counts >= min_matches

    def confirm(self, texts: pa.Array, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a boolean matrix per tile marking the pairs whose exact Jaccard similarity meets the threshold.

        The comparison uses integer arithmetic.
        """
        threshold = Fraction(self.threshold).limit_denominator()
        sets = shingle_sets(texts, self.shingle_words)
        shingles = sets.values.to_numpy()
        sizes = list_lengths(sets)
        set_offsets = lengths_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            set_sizes = sizes[start:end]
            intersections = _intersection_sizes(
                shingles[set_offsets[start] : set_offsets[end]], set_sizes
            )
            yield intersections * threshold.denominator >= (
                set_sizes[:, None] + set_sizes - intersections
            ) * threshold.numerator


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and `kept` for each row of `docs`."""
    sketches, components = _cluster_documents(docs, config, tile_rows)
    return sketches.join(components, "id", "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(root, id) AS component_id",
        "coalesce(root = id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep one full row of `docs` per component: the one with the smallest id, breaking ties by greatest text."""
    components = stage(
        _cluster_documents(docs, config, tile_rows)[1].withColumnRenamed("id", "doc_id")
    )
    flagged = flag_matching_keys(
        docs.select(row_struct(), doc_id()), components.select("doc_id"), "listed"
    )
    is_candidate = expr("listed AND doc_id IS NOT NULL")
    singletons = (
        flagged.where(is_candidate)
        .join(components, "doc_id", "left_anti")
        .unionByName(flagged.where(~is_candidate))
    )
    roots = flagged.where(is_candidate).join(
        components.where("root = doc_id"), "doc_id", "left_semi"
    )
    deduplicated = roots.groupBy("doc_id").agg(
        max_by("row", struct("row.text")).alias("row")
    )
    return singletons.select("row").union(deduplicated.select("row")).select("row.*")


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sketches of all rows and the component `root` of every `id` that has a near duplicate."""
    texts = docs.select(doc_id(), doc_text().alias("text"))
    sketches = stage(texts.mapInArrow(config.sketch, _SKETCH_SCHEMA))
    valid_sketches = sketches.where("id IS NOT NULL AND n_shingles > 0")
    aggregations = {"root": (F.min, col("id")), "n": (F.sum, lit(1))}
    duplicate_sets = with_group_totals(
        valid_sketches.select("id", "set_digest"), ["set_digest"], "id", **aggregations
    ).where("n > 1")
    representatives = stage(
        valid_sketches.groupBy("set_digest")
        .agg(min_by(struct("id", "n_bytes", "sketch", "buckets"), "id").alias("first"))
        .select("first.*")
    )

    bucket_members = representatives.select(
        explode("buckets").alias("group"), "id", lit(config.n_slots).alias("n_bytes")
    )
    candidate_edges = find_spanning_edges(
        bucket_members,
        representatives.selectExpr("id", "sketch AS payload"),
        config.screen,
        tile_rows,
    )
    candidate_clusters = stage(
        connected_components(candidate_edges)
        .join(representatives, "id")
        .selectExpr("root AS group", "id", "n_bytes")
    )

    candidate_texts = flag_matching_keys(
        texts.toDF("id", "payload"), candidate_clusters.select("id"), "listed"
    ).where("listed")
    candidate_texts = stage(
        candidate_texts.where(col("payload").rlike(r"[^\x20\x09-\x0D]"))
        .drop("listed")
        .distinct()
    )
    verified_edges = find_spanning_edges(
        candidate_clusters, candidate_texts, config.confirm, tile_rows
    )
    return sketches, connected_components(
        verified_edges.unionByName(duplicate_sets.select("id", "root"))
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes of shingle sets by multiplying incidence matrices in bounded chunks."""
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs > 1
    entry_mask = is_shared[shingle_ids]
    rows = parent_indices(sizes)[entry_mask]
    columns = lengths_to_offsets(is_shared)[shingle_ids[entry_mask]]
    n_columns = np.count_nonzero(is_shared)
    chunk_width = max(1, _MAX_MATRIX_CELLS // len(sizes))
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, n_columns, chunk_width):
        in_chunk = (start <= columns) & (columns < start + chunk_width)
        incidence = np.zeros(
            (len(sizes), min(chunk_width, n_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
