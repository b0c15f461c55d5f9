"""Tests that token counts and packed sequences match the reference tokenizer libraries run on unsplit text."""

import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    pack_sum_of_squares,
)
from farelake.llm.queries import (
    COUNTING_VOCABULARY,
    PACKING_VOCABULARY,
    packed_sequences,
    token_counts,
)
from farelake.llm.token_counts import count_tokens
from farelake.llm.tokenizing import (
    HuggingFaceEncoder,
    SentencePieceEncoder,
    get_vocabulary_path,
)
from tests.building import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, read_sample_rows

FRAGMENTS = [
    *" " * 6,
    *"\n\r\t\x1c\x85\u00a0\u2003\u3000▁\uffffaZ9.é中я\U0001f600'",
    "'s",
    "the",
    "<|endoftext|>",
    "<s>",
]


@cache
def library_encode(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=get_vocabulary_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(get_vocabulary_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name):
    return (SentencePieceEncoder if name.endswith(".model") else HuggingFaceEncoder)(
        Path(get_vocabulary_path(name)).read_bytes()
    )


def assert_gapless(packed_chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@pytest.mark.parametrize("name", [COUNTING_VOCABULARY, PACKING_VOCABULARY])
@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_splitting_at_safe_boundaries_preserves_token_ids(name, texts):
    assert encoder(name).splits_at_spaces
    ids, offsets = encoder(name).encode(pa.array(texts), batch_bytes=16)
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(library_encode(name), texts)
    )


def test_encoder_matches_library_for_every_vocabulary_entry():
    tokenizer = tokenizers.Tokenizer.from_file(get_vocabulary_path(PACKING_VOCABULARY))
    texts = tokenizer.decode_batch(
        [[token_id] for token_id in range(tokenizer.get_vocab_size())]
    )
    ids, _ = encoder(PACKING_VOCABULARY).encode(pa.array(texts))
    assert ids.tolist() == [
        token_id
        for text in texts
        for token_id in library_encode(PACKING_VOCABULARY)(text)
    ]


@pytest.mark.parametrize(
    "name", [COUNTING_VOCABULARY, PACKING_VOCABULARY, "word_bpe_49k.json"]
)
def test_token_counts_match_library_on_edge_cases(spark, name):
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_ROWS).coalesce(1),
        get_vocabulary_path(name),
        batch_bytes=10_000,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library_encode(name)(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(counts_df) == sort_rows(expected)


def test_token_counts_match_library_on_sample_corpus(spark, sample_dir):
    lengths = [
        (doc_id, len(library_encode(COUNTING_VOCABULARY)(text)))
        for doc_id, text in read_sample_rows(sample_dir)
    ]
    expected = [(doc_id, length, length > 4096) for doc_id, length in sorted(lengths)]
    assert (
        collect_sorted_rows(
            token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
        )
        == expected
    )


def test_packing_sample_corpus_is_lossless_and_near_optimal(spark, sample_dir):
    packed_chunks = packed_sequences(spark, sample_dir).collect()
    sequence_lengths = assert_gapless(packed_chunks, 2048)
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 2048 * 1.005 + 1

    expected = []
    for doc_id, text in read_sample_rows(sample_dir):
        ids = np.array([*library_encode(PACKING_VOCABULARY)(text), 0], "<u4")
        starts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048)]
        for chunk_index, (start, chunk) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append((doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)))
    assert sorted(chunk[:5] for chunk in packed_chunks) == sorted(expected)


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = EDGE_CASE_ROWS + [(1, "the same row")] * 300
    chunks_df = tokenize_and_chunk(
        documents(spark, rows).coalesce(1),
        get_vocabulary_path(PACKING_VOCABULARY),
        capacity=64,
    )
    packed_df = pack_chunks(chunks_df, capacity=64, shard_pieces=500)
    packed_chunks = packed_df.collect()
    assert_gapless(packed_chunks, 64)

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.piece):
        restored[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ].tolist()
    encoded = [[*library_encode(PACKING_VOCABULARY)(text or ""), 0] for _, text in rows]
    assert sum(map(len, sequences.values())) == sum(map(len, encoded))
    assert (restored[900], restored[-5], restored[1]) == (
        [0],
        encoded[len(EDGE_CASE_ROWS) - 1],
        encoded[-1] * 300,
    )


def test_sum_of_squares_prefers_common_gap_size_over_best_fit():
    bins, offsets = pack_sum_of_squares(np.array([7, 6, 6, 6, 2]), capacity=10)
    assert (bins[-1] != 0, offsets[-1]) == (True, 6)
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_sum_of_squares(np.array([11]), capacity=10)
