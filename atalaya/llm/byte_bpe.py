"""Byte-level BPE as a tree reduction, producing the same token ids as tiktoken for the same ranks and pattern.

Encodings form a monoid. `MergeTree.join` combines the encodings of two byte strings into the encoding
of their concatenation by re-encoding only a window around the boundary. A piece is therefore encoded
by recursively splitting it in half and joining the results. Pieces produced by the split pattern never
merge with each other, so joining them is plain concatenation, as is every level of decoding.

A window is sufficient because a token sequence is a valid encoding if and only if every adjacent pair
is unchanged when re-encoded in isolation: the first merge across a boundary would also occur with only
those two tokens present. Once re-encoding preserves a window's first and last tokens, every adjacent
pair lies within the left encoding, the window or the right encoding, so nothing outside can change.

Spark processes each row independently, with no shuffle. Null text is treated as empty and produces no
ids, and a null id array decodes to empty bytes. Special tokens are treated as ordinary text.
"""

import base64
from collections.abc import Iterator, Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from atalaya.llm.batches import (
    PieceCache,
    as_binary,
    as_lists,
    broadcast_with_code,
    to_int_list_array,
    list_lengths,
    lengths_to_offsets,
    get_bytes_and_offsets,
    text_slices,
)

# Standard byte-level BPE pre-tokenisation: contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Lookup table of bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

MAX_MEMO_ENTRIES = 1 << 17
MAX_MEMO_KEY_BYTES = 64
# Runs of a repeated character merge in powers of two, so an unaligned split would shift all subsequent tokens.
ALIGNMENT = 64

Tokens = tuple[int, ...]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class MergeTree:
    """Encodes individual pieces. Short halves and windows recur, so they are memoised in bounded caches."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._halves: dict[bytes, Tokens] = {}
        self._windows: dict[bytes, Tokens] = {}

    def encode(self, piece: bytes) -> Tokens:
        """Encode a piece. An exact vocabulary match becomes one token, even if no merge sequence produces it."""
        rank = self._ranks.get(piece)
        return self._reduce(piece) if rank is None else (rank,)

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Join two encodings by re-encoding a window at the boundary, doubling each side until it is stable."""
        if not left or not right:
            return left + right
        n_left = n_right = 1
        while True:
            old_tokens = left[-n_left:] + right[:n_right]
            window = b"".join([self._bytes[token] for token in old_tokens])
            new_tokens = self._windows.get(window) or _cache_tokens(
                self._windows, window, self._merge(window)
            )
            left_stable = n_left >= len(left) or new_tokens[0] == old_tokens[0]
            right_stable = n_right >= len(right) or new_tokens[-1] == old_tokens[-1]
            if left_stable and right_stable:
                return left[:-n_left] + new_tokens + right[n_right:]
            n_left *= 1 if left_stable else 2
            n_right *= 1 if right_stable else 2

    def _reduce(self, data: bytes) -> Tokens:
        if len(data) < 2:
            return self._merge(data)
        middle = len(data) // 2
        if middle > ALIGNMENT:
            middle -= middle % ALIGNMENT
        return self.join(self._half(data[:middle]), self._half(data[middle:]))

    def _half(self, data: bytes) -> Tokens:
        return self._halves.get(data) or _cache_tokens(
            self._halves, data, self._reduce(data)
        )

    def _merge(self, data: bytes) -> Tokens:
        """Encode a window by repeatedly merging the lowest-ranked adjacent pair, taking the leftmost on ties."""
        get_rank, size = self._ranks.get, len(data)
        # Token boundaries form a doubly linked list. A boundary removed by a merge has no successor.
        next_boundary = [*range(1, size + 1), None]
        prev_boundary = [None, *range(size)]
        merge_heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapify(merge_heap)
        while merge_heap:
            _, start, end = heappop(merge_heap)
            if (boundary := next_boundary[start]) is None or next_boundary[
                boundary
            ] != end:
                continue
            next_boundary[start], next_boundary[boundary], prev_boundary[end] = (
                end,
                None,
                start,
            )
            for left, right in (
                (prev_boundary[start], end),
                (start, next_boundary[end]),
            ):
                if (
                    left is not None
                    and right is not None
                    and (rank := get_rank(data[left:right])) is not None
                ):
                    heappush(merge_heap, (rank, left, right))
        return tuple(
            [
                self._ranks[data[start:end]]
                for start, end in enumerate(next_boundary)
                if end is not None
            ]
        )


def _cache_tokens(memo: dict[bytes, Tokens], data: bytes, tokens: Tokens) -> Tokens:
    if len(data) <= MAX_MEMO_KEY_BYTES:
        if len(memo) >= MAX_MEMO_ENTRIES:
            memo.clear()
        memo[data] = tokens
    return tokens


class BatchCodec:
    """Encodes and decodes Arrow arrays of texts, caching the encoding of each distinct text segment."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"the vocabulary has no token for the bytes {missing}")
        self._ranks, self._pattern = ranks, pattern

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._pattern == SPLIT_PATTERN and len(data):
            # With the default pattern, a space followed by non-whitespace always starts a new piece.
            is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[
                data[1:]
            ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return self._stretches(
            as_lists(
                as_binary(data, boundaries).view(pa.string()),
                np.searchsorted(boundaries, offsets),
            )
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode token ids to bytes. Concatenation is associative, so one gather covers all levels of the tree."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        data, offsets = get_bytes_and_offsets(tokens)
        return as_binary(data, offsets[lengths_to_offsets(list_lengths(ids))])

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    @cached_property
    def _stretches(self) -> PieceCache:
        encode = MergeTree(self._ranks).encode
        split = regex.compile(self._pattern).finditer

        def encode_segment(segment: bytes) -> list[int]:
            return [
                token
                for piece in split(segment.decode(errors="replace"))
                for token in encode(piece[0].encode())
            ]

        def encode_batch(segments: pa.Array) -> pa.ListArray:
            return to_int_list_array(
                list(
                    map(
                        encode_segment,
                        segments.view(pa.binary()).to_numpy(zero_copy_only=False),
                    )
                )
            )

        return PieceCache(encode_batch)


class ByteBpe:
    """BPE column functions. The vocabulary is read from a rank file on the driver and broadcast."""

    def __init__(
        self, spark: SparkSession, ranks_file: str, pattern: str = SPLIT_PATTERN
    ):
        self._codec = broadcast_with_code(
            spark, BatchCodec(read_ranks(ranks_file), pattern)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode each text as an array of token ids."""

        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._codec.value.encode, text_slices(batches))

        return arrow_udf(encode_texts, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token ids. Returns binary, not string, because a sequence may end mid-character."""

        def decode_ids(batch: pa.Array) -> pa.Array:
            return self._codec.value.decode(batch)

        return arrow_udf(decode_ids, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of `ids` (little-endian int32) and `decoded` bytes."""

        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = self._codec.value
            for ids in map(codec.encode, text_slices(batches)):
                packed_ids = as_binary(
                    ids.values.to_numpy().astype("<i4", copy=False),
                    ids.offsets.to_numpy(),
                )
                yield pa.StructArray.from_arrays(
                    [packed_ids, codec.decode(ids)], ["ids", "decoded"]
                )

        return arrow_udf(encode_and_decode, "ids binary, decoded binary")(text)
