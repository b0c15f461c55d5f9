"""Tests that substring deduplication exactly matches a brute-force sliding-window scan of the corpus."""

import hashlib
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.queries import repeated_passages
from farelake.llm.suffix_dedup import SuffixDeduplicator
from farelake.llm.suffix_sort import multikey_quicksort
from tests.building import collect_sorted_rows
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    read_sample_rows,
)


def summary(result_df):
    rows = collect_sorted_rows(result_df)
    return [
        (
            doc_id,
            n_bytes,
            sum(end - start for start, end in spans),
            len(spans),
            kept_bytes,
        )
        for doc_id, n_bytes, spans, kept_bytes in rows
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = [
        (*counts, hashlib.sha256(kept_bytes).hexdigest())
        for *counts, kept_bytes in remove_duplicate_spans(read_sample_rows(sample_dir))
    ]
    assert collect_sorted_rows(repeated_passages(spark, sample_dir)) == expected


@pytest.mark.parametrize("bucket_suffixes", [50_000, 40])
def test_variable_length_duplicates_and_periodic_texts_match_brute_force(
    spark, bucket_suffixes
):
    rng = Random(1)
    passage = generate_text(1, 80, "cc")
    long_text = generate_text(2, 50_000)
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "ab" * 300,
        "\x00" * 150,
        "é" * 120,
    ]
    texts += [
        long_text,
        long_text[131_000:131_200] + long_text[-100:],
        passage * 3,
        apply_random_edits(passage, 3, 2),
    ]
    for seed in range(150):
        start = rng.randrange(40)
        texts.append(
            generate_text(seed + 10, 5)
            + passage[start : start + rng.randint(45, 90)]
            + generate_text(seed + 500, 5)
        )
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-20))
    result_df = SuffixDeduplicator(bucket_suffixes=bucket_suffixes).remove_repeats(
        documents(spark, rows)
    )
    assert summary(result_df) == remove_duplicate_spans(rows)


def test_short_window_on_binary_alphabet_matches_brute_force(spark):
    rng = Random(4)
    rows = [
        (doc_id, "".join(rng.choices("a\x00", k=rng.randrange(90))))
        for doc_id in range(120)
    ]
    result_df = SuffixDeduplicator(window=17, bucket_suffixes=64).remove_repeats(
        documents(spark, rows)
    )
    assert summary(result_df) == remove_duplicate_spans(rows, window=17)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = "x" + generate_text(5, 30)
    other_text = "y" + generate_text(6, 30)
    rows = [
        (None, text),
        (7, text),
        (7, text),
        (8, other_text + "1"),
        (8, other_text + "2"),
    ]
    actual = summary(SuffixDeduplicator().remove_repeats(documents(spark, rows)))
    assert [(doc_id, n_removed) for doc_id, _, n_removed, *_ in actual] == [
        (7, 0),
        (7, 0),
        (8, 0),
        (8, len(other_text)),
        (None, len(text)),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**64 - 1])] * 3), min_size=1))
def test_multikey_quicksort_matches_builtin_sort(rows):
    assert [rows[i] for i in multikey_quicksort(np.array(rows, np.uint64))] == sorted(
        rows
    )
