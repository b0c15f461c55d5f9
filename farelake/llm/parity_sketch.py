"""Parity sketches of shingle sets, used to generate and prune candidate pairs in the Jaccard join.

Each shingle is XORed into one position of a sketch. Shingles common to two sets cancel out, so the Hamming distance
between their sketches is at most the size of their symmetric difference. Sets of sizes a and b with a Jaccard
similarity of at least t differ in at most (a + b)(1 - t) / (1 + t) shingles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from farelake.llm.ragged import run_offsets
from farelake.llm.shingles import intersection_size

# The low bits of a signature encode its size band.
BAND_MASK = 31

_MIN_BLOCKS = 256
_BITS_PER_SHINGLE = 8


def generate_band_signatures(
    shingles: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray, int]]:
    """Yield ``(band, signatures, num_prunable)`` for each size band in which the set could have a match.

    Band b covers pairs whose larger set has more than 4^(b-1) and at most 4^b shingles. Its sketches consist of
    64-bit blocks, and each non-empty block is a signature. If two sets differ in at most d blocks, then by the
    pigeonhole principle they share one of their first d + 1 signatures under any global ordering (prefix filtering).
    The remaining signatures can be pruned. Sets with at most d signatures might share only empty blocks, so they get
    an extra sentinel signature.
    """
    size = len(shingles)
    if not size:
        return
    max_match_size = size * 100 // percent
    for band in range(_get_size_band(size), _get_size_band(max_match_size) + 1):
        band_limit = 4**band
        max_diff = _max_symmetric_difference(
            size + min(max_match_size, band_limit), percent
        )
        block_bits = (
            max(
                _max_symmetric_difference(2 * band_limit, percent) * 3 // 2, _MIN_BLOCKS
            )
            - 1
        ).bit_length()
        blocks = np.bitwise_xor.reduceat(
            shingles, run_offsets(shingles >> (64 - block_bits))[:-1]
        ).view(np.int64)
        if len(blocks) <= max_diff:
            blocks = np.append(blocks, 0)
        yield band, blocks & ~BAND_MASK | band, max(len(blocks) - max_diff - 1, 0)


class ComparisonTile:
    """The shingle sets compared by one task. Pairs are pruned by sketch Hamming distance before exact verification."""

    def __init__(self, shingle_sets: Sequence[np.ndarray], percent: int):
        self._sets, self._percent = shingle_sets, percent
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        num_bits = 64 << int(self._sizes.mean() * _BITS_PER_SHINGLE // 128).bit_length()
        self._sketches = np.stack(
            [build_parity_sketch(shingles, num_bits) for shingles in shingle_sets]
        )

    def spanning_links(self, labels: np.ndarray) -> list[tuple[int, int]]:
        """Return a spanning forest over labels that connects all similar sets. Equal labels are already connected."""
        components = labels.copy()
        for i in range(1, len(components)):
            for j in self._candidates(
                i, np.flatnonzero(components[:i] != components[i])
            ):
                if components[j] != components[i] and self._are_linked(j, i):
                    min_label, max_label = sorted((components[j], components[i]))
                    components[components == max_label] = min_label
        return [
            (label, root)
            for label, root in set(zip(labels.tolist(), components.tolist()))
            if label != root
        ]

    def link_counts(
        self, labels: np.ndarray, sides: np.ndarray, copy_counts: np.ndarray
    ) -> list[tuple[int, int]]:
        """For each label, sum the copy counts of similar sets on the opposite side. Side 0 is compared with itself."""
        match_counts = np.zeros_like(copy_counts)
        for i in range(1, len(sides)):
            for j in self._candidates(i, np.flatnonzero(sides[:i] == -sides[i])):
                if self._are_linked(j, i):
                    match_counts[j] += copy_counts[i]
                    match_counts[i] += copy_counts[j]
        return list(zip(labels.tolist(), match_counts.tolist()))

    def _candidates(self, probe: int, indices: np.ndarray) -> list[int]:
        distances = np.bitwise_count(
            self._sketches[indices] ^ self._sketches[probe]
        ).sum(axis=1, dtype=np.int64)
        return indices[
            distances
            <= _max_symmetric_difference(
                self._sizes[indices] + self._sizes[probe], self._percent
            )
        ].tolist()

    def _are_linked(self, left: int, right: int) -> bool:
        overlap = intersection_size(self._sets[left], self._sets[right])
        return 100 * overlap >= self._percent * (
            self._sizes[left] + self._sizes[right] - overlap
        )


def build_parity_sketch(shingles: np.ndarray, num_bits: int) -> np.ndarray:
    """Build a sketch in which each shingle flips one bit. ``num_bits`` must be a power of two and at least 64."""
    flip_counts = np.bincount(
        shingles.view(np.int64) & (num_bits - 1), minlength=num_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.uint64)


def _get_size_band(size: int) -> int:
    return ((size - 1).bit_length() + 1) // 2


def _max_symmetric_difference(
    combined_size: int | np.ndarray, percent: int
) -> int | np.ndarray:
    return combined_size * (100 - percent) // (100 + percent)
