"""A static range asymmetric numeral system (rANS) codec for blocks of token ids.

A block's ids are distributed round-robin across interleaved coders, which share one stream of 32-bit
words and advance together in vectorized NumPy steps. Their final states are the block's checkpoint:
given the checkpoint and the frequency table, each block can be decoded independently.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# A coder's state stays within [2^31, 2^63).
STATE_LOWER_BOUND = 1 << 31
# Each coder adds eight bytes to the checkpoint, about 1% of the encoded size of this many ids.
IDS_PER_CODER = 512


class CorruptBlockError(ValueError):
    """Raised when a stored block does not decode to the data that was written."""


@dataclass(frozen=True)
class FrequencyTable:
    """Distinct token ids in ascending order, with positive frequencies that sum to a power of two."""

    ids: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "FrequencyTable":
        counts = np.bincount(ids)
        unique_ids = np.flatnonzero(counts)
        total = 1 << max(16, len(unique_ids).bit_length() + 4)
        frequencies = 1 + counts[unique_ids] * (total - len(unique_ids)) // len(ids)
        frequencies[frequencies.argmax()] += total - frequencies.sum()
        return cls(unique_ids, frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        return cls(*np.frombuffer(data, "<u4").astype(np.int64).reshape(2, -1))

    def to_bytes(self) -> bytes:
        return np.array([self.ids, self.frequencies], "<u4").tobytes()

    @cached_property
    def precision(self) -> int:
        return int(self.frequencies.sum()).bit_length() - 1

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies

    @cached_property
    def entry_of_id(self) -> np.ndarray:
        entries = np.zeros(self.ids[-1] + 1, np.intp)
        entries[self.ids] = np.arange(len(self.ids))
        return entries

    @cached_property
    def entry_of_slot(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ids)), self.frequencies)


def encode(ids: np.ndarray, table: FrequencyTable) -> tuple[bytes, bytes]:
    """Encode a non-empty block and return its checkpoint and stream. Every id must be in `table`."""
    n_coders = -(-len(ids) // IDS_PER_CODER)
    entries = table.entry_of_id[ids]
    frequencies = table.frequencies.astype(np.uint64)[entries]
    starts = table.starts.astype(np.uint64)[entries]
    limits = frequencies << (63 - table.precision)
    complements = (1 << table.precision) - frequencies
    states = np.full(n_coders, STATE_LOWER_BOUND, np.uint64)
    words = []
    # rANS decoding is last-in, first-out, so encode the ids in reverse.
    for offset in reversed(range(0, len(ids), n_coders)):
        step = slice(offset, offset + n_coders)
        state = states[: len(ids) - offset]
        (renorm_idx,) = (state >= limits[step]).nonzero()
        words.append(state[renorm_idx])
        state[renorm_idx] = words[-1] >> 32
        state += state // frequencies[step] * complements[step] + starts[step]
    return (
        states.astype("<u8").tobytes(),
        np.concatenate(words[::-1]).astype("<u4").tobytes(),
    )


def decode(
    checkpoint: bytes, stream: bytes, n_ids: int, table: FrequencyTable
) -> np.ndarray:
    """Decode a block's token ids.

    Raises CorruptBlockError unless the coders consume the stream exactly and return to their initial state.
    """
    states = np.frombuffer(checkpoint, "<i8").astype(np.int64)
    words = np.frombuffer(stream, "<u4").astype(np.int64)
    entries, n_read = np.empty(n_ids, np.intp), 0
    for offset in range(0, n_ids, len(states)):
        state = states[: n_ids - offset]
        slot = state & ((1 << table.precision) - 1)
        entries[offset : offset + len(state)] = entry = table.entry_of_slot[slot]
        state >>= table.precision
        state *= table.frequencies[entry]
        state += slot - table.starts[entry]
        (renorm_idx,) = (state < STATE_LOWER_BOUND).nonzero()
        if n_read + len(renorm_idx) > len(words):
            raise CorruptBlockError("the stream ends too early")
        state[renorm_idx] = (
            state[renorm_idx] << 32 | words[n_read : n_read + len(renorm_idx)]
        )
        n_read += len(renorm_idx)
    if n_read < len(words) or (states != STATE_LOWER_BOUND).any():
        raise CorruptBlockError("the coders did not return to their initial state")
    return table.ids.astype("<i4")[entries]
