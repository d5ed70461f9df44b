"""Aggregate target and background counts of hashed n-grams and return them to the document blocks that use them.

Each block counts its n-grams locally and sends each distinct one to the shard that owns its hash range.
The shard sums the counts from all blocks and responds to each with the totals, in request order.
No count table is broadcast or pruned, and even the most frequent n-gram is sent to its shard only once
per block. Each request from a block to a shard is a single row of packed arrays.

Keys are 64-bit hashes: odd for unigrams and even for longer n-grams.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from atalaya.llm.batches import as_binary, get_bytes_and_offsets

REQUEST_SCHEMA = (
    "block bigint, shard bigint, keys binary, small_counts binary, large_counts binary"
)
RESPONSE_SCHEMA = "block bigint, shard bigint, small_counts binary, large_counts binary"

# The shard id stands in for a key's high bits, so only the low bytes are shuffled.
_KEY_BYTES = 6
# Most counts fit in one byte. This sentinel means the actual count is the next value in `large_counts`.
_LARGE_COUNT_THRESHOLD = 255


def build_shard_requests(
    block: int, keys: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.Table:
    """Build a block's shard requests from its sorted, distinct `keys` and their target and background `counts`."""
    shard_ids = (((keys >> 32) * n_shards) >> 32).astype(np.int64)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    offsets = np.append(starts, len(keys))
    packed = as_binary(
        keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES], offsets
    )
    routing_cols = {"block": np.full(len(starts), block), "shard": shard_ids[starts]}
    return pa.table(routing_cols | {"keys": packed} | _pack_counts(counts, offsets))


def answer(requests: DataFrame) -> DataFrame:
    """Return one response row per request, with the counts of its keys summed over all blocks."""

    def aggregate_shard(rows: pa.Table) -> pa.Table:
        keys, offsets = _unpack_keys(rows)
        key_indices = np.unique_inverse(keys).inverse_indices
        counts = _unpack_counts(rows)
        for column in counts.T:
            column[:] = np.bincount(key_indices, column)[key_indices]
        return pa.table(
            {"block": rows["block"], "shard": rows["shard"]}
            | _pack_counts(counts, offsets)
        )

    return requests.groupBy("shard").applyInArrow(aggregate_shard, RESPONSE_SCHEMA)


def corpus_sizes(requests: DataFrame) -> Column:
    """Return a scalar subquery of the array [vocabulary size, target token count, background token count]."""

    def compute_shard_sizes(rows: pa.Table) -> pa.Table:
        keys, _ = _unpack_keys(rows)
        is_unigram = keys % 2 == 1
        n_target, n_background = _unpack_counts(rows)[is_unigram].sum(axis=0)
        vocab_size = len(pa.array(keys[is_unigram]).unique())
        return pa.table(
            {"words": [vocab_size], "target": [n_target], "background": [n_background]}
        )

    shard_sizes = requests.groupBy("shard").applyInArrow(
        compute_shard_sizes, "words bigint, target bigint, background bigint"
    )
    return shard_sizes.selectExpr(
        "array(sum(words), sum(target), sum(background))"
    ).scalar()


def totals(responses: pa.Table) -> np.ndarray:
    """Unpack one block's responses into target and background counts per key, in the block's key order."""
    return _unpack_counts(responses.sort_by("shard"))


def _unpack_keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    packed, offsets = get_bytes_and_offsets(rows["keys"].combine_chunks())
    keys = np.zeros((len(packed) // _KEY_BYTES, 8), np.uint8)
    keys[:, :_KEY_BYTES] = packed.reshape(-1, _KEY_BYTES)
    return keys.view("<u8").ravel(), offsets // _KEY_BYTES


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT_THRESHOLD)
    return {
        "small_counts": as_binary(
            np.minimum(counts, _LARGE_COUNT_THRESHOLD).astype(np.uint8), offsets
        ),
        "large_counts": as_binary(
            counts.ravel()[large_indices].astype("<i8"),
            np.searchsorted(large_indices, 2 * offsets),
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = get_bytes_and_offsets(rows["small_counts"].combine_chunks())[0].astype(
        np.int64
    )
    counts[counts == _LARGE_COUNT_THRESHOLD] = get_bytes_and_offsets(
        rows["large_counts"].combine_chunks()
    )[0].view("<i8")
    return counts.reshape(-1, 2)
