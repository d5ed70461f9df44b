"""Word shingle sets and their SuperMinHash signatures (Ertl, 2017).

Classic MinHash gives an element an independent value in each slot. In SuperMinHash, each element draws
a random permutation of the slots, and its value for the slot at rank j is j + a uniform fraction. An
element that is the minimum in one slot is then unlikely to be the minimum in others, which lowers the
variance of similarity estimates. Ranks are drawn one at a time by a Fisher-Yates shuffle. A set exits
early once every slot has a value, since later ranks only give larger values. Large sets need one rank.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from atalaya.llm.batches import (
    as_lists,
    hash_strings,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    positions_in_runs,
    splitmix64_mix,
    spans,
    split_words,
)

# Number of elements whose permutations are held in memory at once.
_CHUNK_SIZE = 1 << 14
_FRACTION_BITS = 40
_UNSET = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, n_words: int) -> pa.ListArray:
    """Return each text's distinct shingles of `n_words` words as sorted 64-bit hashes.

    ASCII letters are lowercased. A text with fewer words yields one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = list_lengths(words)
    padded_hashes = np.zeros(lengths.sum() + (len(lengths) + 1) * n_words, np.uint64)
    padded_hashes[np.arange(lengths.sum()) + parent_indices(lengths) * n_words] = (
        hash_strings(words.flatten())
    )
    window_hashes = np.zeros(len(padded_hashes) - n_words, np.uint64)
    for i, factor in enumerate(
        splitmix64_mix(np.arange(1, n_words + 1, dtype=np.uint64)) | 1
    ):
        window_hashes += padded_hashes[i : i + len(window_hashes)] * factor
    counts = np.maximum(lengths - n_words + 1, lengths > 0)
    shingles = window_hashes[
        np.repeat(lengths_to_offsets(lengths + n_words)[:-1], counts)
        + positions_in_runs(counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return as_lists(shingles[is_first], lengths_to_offsets(is_first)[offsets])


def compute_signatures(sets: pa.ListArray, n_slots: int) -> np.ndarray:
    """Return a signature of `n_slots` values for each set.

    Two sets match in a given slot with probability equal to their Jaccard similarity.
    """
    sizes = list_lengths(sets)
    signatures = np.full((len(sets), n_slots), _UNSET)
    # Batch sets by size, since sets of similar size need a similar number of ranks.
    size_order = np.argsort(sizes)[np.count_nonzero(sizes == 0) :]
    for start, end in spans(sizes[size_order], _CHUNK_SIZE):
        chunk_indices = size_order[start:end]
        signatures[chunk_indices] = _draw_ranks(
            sets.take(chunk_indices).flatten().to_numpy(), sizes[chunk_indices], n_slots
        )
    return signatures


def _draw_ranks(elements: np.ndarray, sizes: np.ndarray, n_slots: int) -> np.ndarray:
    signatures = np.full((len(sizes), n_slots), _UNSET)
    active_sets = np.arange(len(sizes))
    slot_offsets = parent_indices(sizes) * n_slots
    permutations = perm_offsets = None
    for rank, salt in enumerate(splitmix64_mix(np.arange(n_slots, dtype=np.uint64))):
        hashes = splitmix64_mix(elements ^ salt)
        swap_idx = rank + (
            (hashes >> _FRACTION_BITS).view(np.int64) * (n_slots - rank)
            >> 64 - _FRACTION_BITS
        )
        slot = permutations[perm_offsets + swap_idx] if rank else swap_idx
        np.minimum.at(
            signatures.ravel(),
            slot_offsets + slot,
            hashes & (1 << _FRACTION_BITS) - 1 | rank << _FRACTION_BITS,
        )
        has_unset = signatures[active_sets].max(axis=1) == _UNSET
        if not has_unset.any():
            break
        mask = (
            slice(None) if has_unset.all() else np.repeat(has_unset, sizes[active_sets])
        )
        active_sets = active_sets[has_unset]
        elements = elements[mask]
        slot_offsets = slot_offsets[mask]
        swap_idx = swap_idx[mask]
        if rank:
            perm_offsets = perm_offsets[mask]
        else:
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1)), len(elements)
            )
            perm_offsets = np.arange(len(elements)) * n_slots
        permutations[perm_offsets + swap_idx] = permutations[perm_offsets + rank]
    return signatures
