"""Compute 64-bit hashes of word shingles for a batch of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelake.llm.ragged import (
    lengths_to_offsets,
    sliding_uint64,
    flatten_bytes,
    concat_ranges,
    run_offsets,
    splitmix64,
)

SHINGLE_WORDS = 5
# Matches one character of a script that is written without spaces between words.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tai_Le}"
    r"\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}]"
)

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_NOT_PUNCTUATION = np.array(
    [byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)]
)


def hash_whitespace_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the token hashes and per-text offsets."""
    return _hash_tokens(pc.ascii_lower(texts), _NOT_SPACE)


def hash_alphanumeric_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and per-text offsets of lowercased alphanumeric tokens, ignoring punctuation.

    In scripts without spaces, an alphanumeric run would be a whole clause, so each character is its own token.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    return _hash_tokens(
        pc.replace_substring_regex(normalized, UNSPACED_SCRIPT_PATTERN, r" \0 "),
        _NOT_PUNCTUATION,
    )


def build_shingle_sets(
    token_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order.

    A text with fewer than ``width`` tokens produces a single shingle, or none if it has no tokens.
    """
    all_shingles = _shingles(token_hashes, width)
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start >= width:
            sorted_shingles = np.sort(all_shingles[start : end - width + 1])
            shingle_sets.append(sorted_shingles[run_offsets(sorted_shingles)[:-1]])
        else:
            shingle_sets.append(_shingles(token_hashes[start:end], max(end - start, 1)))
    return shingle_sets


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the shingles common to two sorted, non-empty sets."""
    return int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )


def _shingles(token_hashes: np.ndarray, width: int) -> np.ndarray:
    n_shingles = max(len(token_hashes) - width + 1, 0)
    combined = np.zeros(n_shingles, np.uint64)
    for i in range(width):
        combined *= _GOLDEN_RATIO
        combined += token_hashes[i : i + n_shingles]
    return splitmix64(combined)


def _hash_tokens(
    texts: pa.Array, is_token_byte: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    data, text_offsets = flatten_bytes(texts)
    data = np.insert(data, text_offsets, 0x20)
    boundaries = run_offsets(is_token_byte[data])[1:-1]
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Hash each token in 8-byte chunks, mixing in each chunk's distance from the end of the token.
    n_chunks = (lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(0, n_chunks)
    remaining = (np.repeat(lengths, n_chunks) - chunk_offsets).astype(np.uint64)
    chunks = sliding_uint64(data)[np.repeat(starts, n_chunks) + chunk_offsets] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    hashes = np.add.reduceat(
        splitmix64(chunks + remaining * _GOLDEN_RATIO),
        lengths_to_offsets(n_chunks)[:-1],
    )
    return hashes, np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
