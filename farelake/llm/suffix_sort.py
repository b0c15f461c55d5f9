"""Per-task steps of suffix array deduplication: select suffixes, sort a bucket, and compare adjacent suffixes.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the position within it where
the next ``prefix_length`` bytes have the smallest hash. This depends only on the window's content, so equal windows
have their anchor at the same offset, and only suffixes that start at anchors need sorting: a sparse suffix array.
Each suffix is truncated at the end of its last window, and is stored with its *left context* (the ``before``
column): the bytes from the start of its first window up to the anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from farelake.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    sliding_uint64,
    flatten_bytes,
    concat_ranges,
    run_offsets,
    splitmix64,
)

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def find_anchors(
    data: np.ndarray, starts: np.ndarray, window_size: int, prefix_length: int
) -> tuple[np.ndarray, ...]:
    """For the windows at ``starts``, return each anchor's position, prefix hash, and first and last window start."""
    chunk_hashes = splitmix64(sliding_uint64(data) << 8 * max(8 - prefix_length, 0))
    hashes = np.zeros(len(data) - prefix_length + 1, np.uint64)
    for offset in [*range(0, prefix_length - 8, 8), max(prefix_length - 8, 0)]:
        hashes += chunk_hashes[offset : offset + len(hashes)]
        hashes *= 0x9E3779B97F4A7C15

    # Sliding-window minimum by doubling. Packing the position into the low bits breaks ties by leftmost position.
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    n_candidates = window_size - prefix_length + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step
    minimizers = minima[starts]
    runs = run_offsets(minimizers)
    anchors = (minimizers[runs[:-1]] & _POSITION_MASK).astype(np.int64)
    return (
        anchors,
        hashes[anchors].view(np.int64),
        starts[runs[:-1]],
        starts[runs[1:] - 1],
    )


def extract_byte_slices(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Return each slice ``data[start:stop]`` as a value of an Arrow binary array."""
    return to_binary_array(
        data[concat_ranges(starts, stops - starts)], lengths_to_offsets(stops - starts)
    )


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Argsort a matrix's rows lexicographically with three-way radix quicksort (Bentley and Sedgewick, 1997).

    Each pass partitions all unsorted ranges at once into rows less than, equal to and greater than a random pivot.
    Only the equal partition advances to the next key column.
    """
    n_rows, n_cols = keys.shape
    ranks = np.zeros(n_rows, np.int64)
    rows = np.random.default_rng(0).permutation(n_rows)
    range_start = np.zeros_like(rows)
    depth = np.zeros_like(rows)
    pivots = np.empty(n_rows, keys.dtype)
    while len(rows):
        key = keys.take(rows * n_cols + depth)
        pivots[range_start] = key
        pivot = pivots[range_start]
        partition_ids = 3 * range_start + (key >= pivot) + (key > pivot)
        sizes = np.bincount(partition_ids, minlength=3 * n_rows)
        n_less = sizes[3 * range_start]
        n_equal = sizes[3 * range_start + 1]
        range_start = range_start + n_less * (key >= pivot) + n_equal * (key > pivot)
        depth = depth + (key == pivot)
        ranks[rows] = range_start
        unsorted = np.flatnonzero((sizes[partition_ids] > 1) & (depth < n_cols))
        rows = rows[unsorted]
        range_start = range_start[unsorted]
        depth = depth[unsorted]
    return np.argsort(ranks)


class SortedStrings:
    """Byte strings with their sort order and the longest common prefix (LCP) length of each adjacent pair."""

    def __init__(self, strings: pa.Array, backwards: bool = False):
        data, offsets = flatten_bytes(strings)
        self.lengths = np.diff(offsets)
        # Zero padding is safe: it can only extend a common prefix past the end of a string, which is never queried.
        self.bytes = np.zeros((len(strings), self.lengths.max() // 8 * 8 + 8), np.uint8)
        step = -1 if backwards else 1
        self.bytes[::step][
            np.arange(self.bytes.shape[1]) < self.lengths[::step, None]
        ] = data[::step]

        order = multikey_quicksort(self.bytes.view(">u8").astype(np.uint64))
        sorted_bytes = self.bytes[order]
        mismatches = sorted_bytes[1:] != sorted_bytes[:-1]
        mismatches[:, -1] = True
        self._shared = np.concatenate([[0], mismatches.argmax(axis=1)])
        self._places = np.argsort(order)

    def prefix_classes(self, length: int, rows: np.ndarray) -> np.ndarray:
        """Return a group id for each of ``rows`` based on its first ``length`` bytes. Ids increase in sort order."""
        return np.cumsum(self._shared < length)[self._places[rows]]


def find_duplicate_windows(
    suffixes: SortedStrings,
    left_contexts: SortedStrings,
    ranks: np.ndarray,
    window_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of the bucket's duplicate windows and of each distinct window's first occurrence.

    Rows must be sorted by ``ranks``, their order in the corpus. Both masks have one row per offset from window start
    to anchor, and one column per suffix. Windows are equal if they match on both sides of the anchor.
    """
    n_suffixes = len(ranks)
    is_duplicate, is_first = np.zeros(
        (2, left_contexts.lengths.max() + 1, n_suffixes), bool
    )
    for offset in range(len(is_duplicate)):
        rows = np.flatnonzero(
            (left_contexts.lengths >= offset)
            & (suffixes.lengths >= window_size - offset)
        )
        group_ids = suffixes.prefix_classes(window_size - offset, rows) * (
            n_suffixes + 1
        ) + left_contexts.prefix_classes(offset, rows)
        sorted_keys = np.sort(group_ids << n_suffixes.bit_length() | rows)
        rows = sorted_keys & ((1 << n_suffixes.bit_length()) - 1)
        runs = run_offsets(sorted_keys >> n_suffixes.bit_length())
        first_rows = rows[runs[:-1]]
        is_first[offset, first_rows] = True
        is_duplicate[offset, rows] = ranks[rows] > np.repeat(
            ranks[first_rows], np.diff(runs)
        )
    return is_duplicate, is_first
