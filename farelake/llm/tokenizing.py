"""Tokenize Arrow batches of texts with a pretrained vocabulary.

Texts are split into segments at safe boundaries: positions that no token can span, so that encoding the segments
gives the same ids as encoding the whole text. Segments are grouped into batches of similar byte size, regardless of
document length, and each distinct segment is encoded once per batch. If a vocabulary has no known safe boundaries,
texts are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from farelake.llm.ragged import (
    split_balanced_ranges,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)

BATCH_BYTES = 4 << 20

# The pre-tokenization regex that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SEPARATOR = "\uffff"


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def distribute_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a ``.model`` or ``.json`` vocabulary and return a function that loads its encoder in a task."""
    encoder_classes = {".model": SentencePieceEncoder, ".json": HuggingFaceEncoder}
    if Path(path).suffix not in encoder_classes:
        raise ValueError(
            f"{path} is neither a sentencepiece .model nor a tokenizers .json file."
        )
    encoder_cls = encoder_classes[Path(path).suffix]
    content = spark.sparkContext.broadcast(Path(path).read_bytes())
    return lambda: encoder_cls(content.value)


class Encoder:
    """Base encoder. Produces the underlying library's token ids, without adding tokens, truncating or padding."""

    splits_at_spaces = False
    # Whether the library prepends a space to its input, in which case a segment's leading space must be stripped.
    restores_space = False

    def count(self, texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> np.ndarray:
        """Return the number of tokens in each text."""
        counts = np.zeros(len(texts), np.int64)
        for text_indices, segments in self._batches(texts, batch_bytes):
            _, offsets = self._encode_parts(
                segments.dictionary.cast(pa.string()).to_pylist()
            )
            np.add.at(
                counts, text_indices, np.diff(offsets)[segments.indices.to_numpy()]
            )
        return counts

    def encode(
        self, texts: pa.Array, batch_bytes: int = BATCH_BYTES
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        id_chunks = [np.empty(0, np.uint32)]
        counts = np.zeros(len(texts), np.int64)
        for text_indices, segments in self._batches(texts, batch_bytes):
            ids, offsets = self._encode_parts(
                segments.dictionary.cast(pa.string()).to_pylist()
            )
            dictionary_indices = segments.indices.to_numpy()
            lengths = np.diff(offsets)[dictionary_indices]
            id_chunks.append(ids[concat_ranges(offsets[dictionary_indices], lengths)])
            np.add.at(counts, text_indices, lengths)
        return np.concatenate(id_chunks), lengths_to_offsets(counts)

    def _batches(
        self, texts: pa.Array, batch_bytes: int
    ) -> Iterator[tuple[np.ndarray, pa.DictionaryArray]]:
        data, text_offsets = flatten_bytes(texts)
        splits = (
            _find_safe_split_positions(data, text_offsets)
            if self.splits_at_spaces
            else np.empty(0, np.int64)
        )
        if self.restores_space:
            data = np.delete(data, splits)
            text_offsets = text_offsets - np.searchsorted(splits, text_offsets)
            splits = splits - np.arange(len(splits))
        insert_indices = np.searchsorted(splits, text_offsets)
        segment_offsets = np.insert(splits, insert_indices, text_offsets)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(insert_indices) + 1)
        segments = to_binary_array(data, segment_offsets)
        for start, end in split_balanced_ranges(segment_offsets, batch_bytes):
            yield text_indices[start:end], segments[start:end].dictionary_encode()

    def _encode_parts(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raise NotImplementedError


class SentencePieceEncoder(Encoder):
    """Encoder for a SentencePiece model.

    Texts are split only if the model adds a dummy prefix space, otherwise preserves the text, and has no piece that
    spans words.
    """

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        spans_words = any("▁" in piece.lstrip("▁") for piece in pieces)
        probe = "A  \x01ﬁ \n "
        preserves_text = self._model.normalize(probe) == f" {probe}".replace(" ", "▁")
        self.splits_at_spaces = self.restores_space = preserves_text and not spans_words

    def _encode_parts(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_token_ids(self._model.encode(segments, num_threads=1))


class HuggingFaceEncoder(Encoder):
    """Encoder for a Hugging Face tokenizers file.

    Texts are split only for plain byte-level BPE, which never merges a word with the following space. Latin-script
    segments then use tiktoken, which applies the same merges several times faster. The two libraries' Unicode tables
    may differ, so all other segments, and those containing special tokens, fall back to tokenizers.
    """

    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        config = json.loads(content)
        self.splits_at_spaces = _is_plain_byte_bpe(config)
        if self.splits_at_spaces:
            special_tokens = [token["content"] for token in config["added_tokens"]]
            self._unusual = re.compile(
                "|".join([r"[^\x00-\u024f]", *map(re.escape, special_tokens)])
            )
            self._separator_id = self._model.get_vocab_size()
            self._merger = tiktoken.Encoding(
                "byte_level",
                pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
                mergeable_ranks=_build_byte_ranks(
                    config["model"]["vocab"], special_tokens
                ),
                special_tokens={_SEPARATOR: self._separator_id},
            )

    def _encode_parts(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not self.splits_at_spaces:
            return self._by_tokenizers(segments)
        fallback_segments = {
            i: segment
            for i, segment in enumerate(segments)
            if self._unusual.search(segment)
        }
        for i in fallback_segments:
            segments[i] = ""
        ids = self._merger.encode_to_numpy(
            _SEPARATOR.join([*segments, ""]), allowed_special="all"
        )
        fallback_ids, fallback_offsets = self._by_tokenizers(
            list(fallback_segments.values())
        )
        insert_indices = np.flatnonzero(ids == self._separator_id)[
            list(fallback_segments)
        ]
        ids = np.insert(
            ids, np.repeat(insert_indices, np.diff(fallback_offsets)), fallback_ids
        )
        ends = np.flatnonzero(ids == self._separator_id)
        return np.delete(ids, ends), np.concatenate([[0], ends - np.arange(len(ends))])

    def _by_tokenizers(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_token_ids(
            [
                encoding.ids
                for encoding in self._model.encode_batch_fast(
                    segments, add_special_tokens=False
                )
            ]
        )


def _find_safe_split_positions(
    data: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the positions of interior spaces that follow a character known not to be whitespace."""
    is_space = np.append(data == 0x20, False)
    is_space[text_offsets] = is_space[text_offsets - 1] = False
    space_positions = np.flatnonzero(is_space)
    prev1, prev2, prev3 = (
        data.take(space_positions - distance, mode="clip") for distance in (1, 2, 3)
    )
    # In UTF-8, all non-ASCII whitespace and the SentencePiece space marker start with byte C2, E1, E2 or E3.
    is_safe_ascii = (prev1 > 0x20) & (prev1 < 0x7F)
    is_safe_two_byte = (prev2 >= 0xC3) & (prev2 <= 0xDF)
    is_safe_three_byte = (prev3 == 0xE0) | ((prev3 >= 0xE4) & (prev3 <= 0xED))
    return space_positions[is_safe_ascii | is_safe_two_byte | is_safe_three_byte]


def _flatten_token_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), np.uint32), lengths_to_offsets(
        np.fromiter(map(len, id_lists), np.int64)
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
    ):
        return False
    unsupported_options = [
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        ),
        *(" " in token["content"] for token in config["added_tokens"]),
    ]
    if any(unsupported_options):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)


def _build_byte_ranks(
    vocabulary: dict[str, int], special_tokens: list[str]
) -> dict[bytes, int]:
    """Map the raw bytes of each non-special token to its rank, for tiktoken.

    Byte-level vocabularies store printable bytes as themselves, and the space and all other bytes as U+0100 onwards.
    """
    escaped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(escaped_bytes, start=0x100))
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary.items()
        if token not in special_tokens
    }
