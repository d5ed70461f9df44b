"""A distributed sparse training matrix, stored in feature-major order."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from atalaya.llm.batches import as_binary, lengths_to_offsets, get_bytes_and_offsets
from atalaya.session import stage

ROWS_PER_SHARD = 500

_ENTRY_DTYPE = np.dtype([("row", "<i4"), ("value", "<f2")])


class SparseRows(NamedTuple):
    """A batch of sparse matrix rows: the entry count per row, and each entry's feature and value."""

    lengths: np.ndarray
    features: np.ndarray
    values: np.ndarray


class FeatureColumns(NamedTuple):
    """A subset of features with their expected gradient `noise` and dense `values`, one row per feature."""

    features: np.ndarray
    noise: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class FeatureTable:
    """Stores all entries of a feature in one row, so gradients can be computed without a shuffle."""

    columns: DataFrame
    n_rows: int

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        featurise: Callable[
            [Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, SparseRows]]
        ],
        n_rows: int,
    ) -> "FeatureTable":
        """Featurise and transpose `examples`. `featurise` yields row indices below `n_rows` and their sparse rows."""
        n_shards = n_rows // ROWS_PER_SHARD + 1

        def partition_by_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row_indices, rows in featurise(batches):
                entries = np.rec.fromarrays(
                    [np.repeat(row_indices, rows.lengths), rows.values], _ENTRY_DTYPE
                )
                order = np.argsort(shard_ids := rows.features % n_shards)
                offsets = lengths_to_offsets(np.bincount(shard_ids, minlength=n_shards))
                packed = (
                    as_binary(array[order], offsets)
                    for array in (rows.features.astype("<i4"), entries)
                )
                yield pa.record_batch(
                    [np.arange(n_shards), *packed], ["shard", "features", "entries"]
                )

        def group_by_feature(shard: pa.Table) -> pa.Table:
            features = get_bytes_and_offsets(shard["features"].combine_chunks())[
                0
            ].view("<i4")
            entries = get_bytes_and_offsets(shard["entries"].combine_chunks())[0].view(
                _ENTRY_DTYPE
            )
            order = np.argsort(features.astype(np.int64) << 32 | entries["row"])
            unique_features, lengths = np.unique_counts(features)
            return pa.table(
                {
                    "feature": unique_features,
                    "entries": as_binary(entries[order], lengths_to_offsets(lengths)),
                }
            )

        shards = examples.mapInArrow(
            partition_by_shard, "shard bigint, features binary, entries binary"
        ).groupBy("shard")
        return cls(
            stage(shards.applyInArrow(group_by_feature, "feature int, entries binary")),
            n_rows,
        )

    def steepest(
        self,
        residuals: np.ndarray,
        min_gain: float,
        excluded_features: np.ndarray,
        k: int,
    ) -> FeatureColumns:
        """Return the top `k` features by gain that exceed `min_gain` and are not in `excluded_features`.

        Gain is a feature's dot product with `residuals` divided by its noise, which grows with its variance.
        """
        n_rows = self.n_rows

        def score_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                packed, offsets = get_bytes_and_offsets(batch["entries"])
                entries, starts = (
                    packed.view(_ENTRY_DTYPE),
                    offsets[:-1] // _ENTRY_DTYPE.itemsize,
                )
                values = entries["value"].astype(np.float64)
                terms = values, values * values, values * residuals[entries["row"]]
                sums, sums_of_squares, gradients = (
                    np.add.reduceat(term, starts) for term in terms
                )
                noise = 2 + np.sqrt(np.maximum(sums_of_squares - sums**2 / n_rows, 0))
                is_candidate = (gradients > min_gain * noise) & ~np.isin(
                    batch["feature"].to_numpy(), excluded_features
                )
                scored_batch = pa.record_batch(
                    [*batch.columns, noise, gradients / noise],
                    [*batch.column_names, "noise", "gain"],
                )
                yield scored_batch.filter(is_candidate)

        candidates = self.columns.mapInArrow(
            score_features, "feature int, entries binary, noise double, gain double"
        )
        top_features = candidates.orderBy(desc("gain"), "feature").take(k)
        values = np.zeros((len(top_features), n_rows))
        for dense, column in zip(values, top_features, strict=True):
            entries = np.frombuffer(column.entries, _ENTRY_DTYPE)
            dense[entries["row"]] = entries["value"]
        return FeatureColumns(
            np.array([row.feature for row in top_features], int),
            np.array([row.noise for row in top_features]),
            values,
        )
