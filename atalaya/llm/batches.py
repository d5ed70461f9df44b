"""Arrow and NumPy helpers for processing text in bounded-size slices within a Spark task."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

SLICE_BYTES = 2 << 20
# Per-row overhead, so that slices of very short texts are also bounded.
ROW_BYTES = 256
CACHE_BYTES = 32 << 20
ENCODE_BATCH_SIZE = 1 << 14


def broadcast_with_code(spark: SparkSession, obj: object) -> Broadcast:
    """Broadcast an object along with its class definition. Each Python worker reuses its copy across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(obj),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run each element belongs to, given consecutive run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given consecutive run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def spans(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges. A range may exceed `limit` by less than its last item's size."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def text_spans(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Yield index ranges covering a few megabytes of whole texts, releasing unused memory to the OS after each."""
    for span in spans(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, SLICE_BYTES
    ):
        yield span
        pa.default_memory_pool().release_unused()


def text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split text batches into slices of a few megabytes, replacing nulls with empty strings."""
    return (
        texts[start:end].fill_null("")
        for texts in batches
        for start, end in text_spans(texts)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 0
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by a numeric key so that no group is split across batches."""
    buffered = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start and sum(map(len, buffered)) + last_group_start >= min_rows:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered, batch = [], batch[last_group_start:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_int_list_array(sequences: list) -> pa.ListArray:
    """Convert Python sequences of 32-bit integers to an Arrow list array."""
    lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
    return as_lists(
        np.fromiter(chain.from_iterable(sequences), np.int32),
        lengths_to_offsets(lengths),
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary view of `values`, split at `offsets`."""
    values = np.ascontiguousarray(values)
    item_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = pa.array(
        np.asarray(offsets, np.int64) * item_bytes, pa.int32()
    ).buffers()[1]
    return pa.BinaryArray.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.ravel())],
    )


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the value offsets of a string or binary array."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, hashing each distinct value only once."""
    dict_array = strings.dictionary_encode()
    distinct = dict_array.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[dict_array.indices.to_numpy()]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with pseudorandom output."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


class PieceCache:
    """Encodes pre-tokenised texts by concatenating the cached integer encodings of their pieces.

    `encode` is called only for cache misses. A full cache evicts its newer half, because frequent
    pieces tend to be seen early.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int = CACHE_BYTES
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._pieces = pa.array([], pa.string())
        self._encoded = to_int_list_array([])

    def __call__(self, texts: pa.ListArray) -> pa.ListArray:
        dict_array = texts.flatten().dictionary_encode()
        encoded = self._look_up(dict_array.dictionary).take(dict_array.indices)
        return as_lists(
            encoded.values,
            encoded.offsets.to_numpy()[lengths_to_offsets(list_lengths(texts))],
        )

    def _look_up(self, distinct_pieces: pa.Array) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._pieces, value_set=distinct_pieces)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[hits]] = hits
        misses = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        new_entries = (
            self._encode(misses[i : i + ENCODE_BATCH_SIZE])
            for i in range(0, len(misses), ENCODE_BATCH_SIZE)
        )
        self._pieces, self._encoded = pa.concat_arrays(
            [self._pieces, misses]
        ), pa.concat_arrays([self._encoded, *new_entries])
        encoded = self._encoded.take(cache_indices)
        while (
            len(self._pieces)
            and self._pieces.nbytes + self._encoded.nbytes > self._max_bytes
        ):
            half = len(self._pieces) // 2
            self._pieces, self._encoded = self._pieces[:half], self._encoded[:half]
        return encoded
