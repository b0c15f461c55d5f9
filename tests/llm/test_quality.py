"""Tests that quality counts match brute force and that distances separate synthetic low-quality text from prose."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from farelake.llm.quality import (
    QualityRules,
    jensen_shannon_distance,
    most_common_words,
)
from farelake.llm.queries import document_quality, read_corpus_table
from tests.building import collect_sorted_rows
from tests.llm.brute_force import quality_counts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_sample_rows,
    words,
)

REFERENCE_ROWS = [
    (1000 + seed, generate_text(seed, 200, language), language)
    for language in ("aa", "bb")
    for seed in range(40)
]


def test_sample_corpus_matches_brute_force_and_labels(spark, sample_dir):
    rows = collect_sorted_rows(document_quality(spark, sample_dir))
    assert [row[:7] for row in rows] == sorted(
        (doc_id, *quality_counts(text)) for doc_id, text in read_sample_rows(sample_dir)
    )

    labels = dict(
        read_corpus_table(spark, sample_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    high_quality_kept, low_quality_kept = (
        [
            kept
            for doc_id, *_, failed, kept, _, _ in rows
            if not failed and labels.get(doc_id) == label
        ]
        for label in (1, 0)
    )
    assert np.mean(high_quality_kept) > 0.98 and np.mean(low_quality_kept) < 0.1


def test_counts_match_brute_force_for_repetitive_and_edge_case_rows(spark):
    rng = Random(1)
    texts = ["a " * 8, "a " * 9, "x\n \nx\n \nx \nx\r\n\n", "<a> #1 & $2 | 3% *"]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randrange(70)))
        for _ in range(60)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = collect_sorted_rows(QualityRules().assess(documents(spark, rows)))
    assert [row[:7] for row in actual] == sort_rows(
        (doc_id, *quality_counts(text)) for doc_id, text in rows
    )
    assert not any(failed and kept for *_, failed, kept, _, _ in actual)


def test_drops_low_quality_text_and_keeps_text_without_reference_data(spark):
    cases = [
        (generate_text(100, 25), "aa", True),
        (generate_text(101, 19), "aa", False),
        (generate_text(102, 300).upper(), "aa", False),
        (" ".join(f"{word}$$$" for word in words(103, 40)), "aa", False),
        (" ".join(word for word in words(104, 600) if len(word) > 3), "aa", False),
        (generate_text(105, 300, "bb"), "aa", False),
        (generate_text(106, 300, "cc"), "cc", True),
        (generate_text(107, 300, "bb"), None, True),
    ]
    rows = [
        (doc_id, text, language) for doc_id, (text, language, _) in enumerate(cases)
    ]
    kept_flags = [
        kept
        for _, kept in collect_sorted_rows(
            QualityRules().assess(documents(spark, rows + REFERENCE_ROWS)),
            "doc_id",
            "kept",
        )
    ]
    assert kept_flags == [expected for *_, expected in cases] + [True] * len(
        REFERENCE_ROWS
    )


def test_most_common_words_match_exact_count_for_any_word_length(spark):
    texts = {
        language: generate_text(1, 20_000, language) for language in ("aa", "bb", "cc")
    }
    texts["mixed"] = generate_text(2, 9000) + " however, therefore" * 200
    texts |= {
        "tied": "b c d e f g h i j k l m n lengthy aaaaaa",
        "long": "nothing short",
    }
    common_words_df = most_common_words(
        spark.createDataFrame(list(texts.items()), "lang string, text string"), 12
    )
    word_counts = {
        language: Counter(sorted(text.split())) for language, text in texts.items()
    }
    assert dict(common_words_df.collect()) == {
        language: list(dict(counts.most_common(12)))
        for language, counts in word_counts.items()
    }


def test_common_words_may_contain_commas(spark):
    rows = [
        (doc_id, text.replace(" ka ", f" k{delimiter}a "), delimiter)
        for doc_id, text, _ in REFERENCE_ROWS[:12]
        for delimiter in ",;"
    ]
    actual = collect_sorted_rows(
        QualityRules().assess(documents(spark, rows)), "doc_id", "word_distance"
    )
    distances = [distance for _, distance in actual]
    assert min(distances) > 0 and distances[::2] == pytest.approx(distances[1::2])


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs))
        .first()
    )
    assert list(distances) == pytest.approx([0, 1, 0.557923], abs=1e-6)
