"""Aggregate fixed-size arrays by summing over all rows of a DataFrame.

Least squares, discriminant analysis, Newton steps and network averaging need only these sums. Tasks
compute them on Arrow batches, so the result sent to the driver scales with the model, not the data.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Maximum number of partial sums merged at each node of the tree aggregation.
FAN_IN = 64


def sum_over_partitions(
    rows: DataFrame,
    statistic: Callable[[Iterator[np.ndarray]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `statistic` over all partitions, passing each as an iterator of matrices with nulls as NaN.

    `rows` should be a scan or a checkpoint, because getting its partition count runs any upstream shuffle.
    """
    return sum_over_arrow(
        rows, lambda batches: statistic(map(_as_matrix, filter(len, batches))), shape
    )


def sum_over_arrow(
    rows: DataFrame,
    statistic: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Like `sum_over_partitions`, but pass the Arrow batches directly to `statistic`."""

    def serialize(total: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            [[np.asarray(total, np.float64).tobytes()]], names=["total"]
        )

    def sum_partials(partials: Iterator[bytes]) -> np.ndarray:
        return sum(map(np.frombuffer, partials), np.zeros(math.prod(shape)))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield serialize(statistic(batches))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield serialize(
            sum_partials(total.as_py() for batch in batches for total in batch["total"])
        )

    partials_df, n_partitions = (
        rows.mapInArrow(aggregate_partition, "total binary"),
        rows.rdd.getNumPartitions(),
    )
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        partials_df = partials_df.repartition(n_partitions).mapInArrow(
            combine, "total binary"
        )
    return sum_partials(row.total for row in partials_df.collect()).reshape(shape)


def sum_over_batches(
    rows: DataFrame,
    statistic: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `statistic` over all batches. It must be additive over the rows of its input matrix."""
    return sum_over_partitions(
        rows, lambda matrices: sum(map(statistic, matrices), np.zeros(shape)), shape
    )


def _as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns], np.float64
    ).T
