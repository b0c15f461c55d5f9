"""Tests for language identification on held-out documents and rejection of unknown languages."""

import zlib

import numpy as np
import pytest

from farelake.llm.language_id import fit_language_model
from farelake.llm.queries import document_languages, read_corpus_table
from tests.building import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, write_corpus

TRAINING_ROWS = [
    (seed, generate_text(seed, 4 + 3 * seed, language), language)
    for language in ("aa", "bb")
    for seed in range(60)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(
            spark,
            [*TRAINING_ROWS, (1, None, "aa"), (2, "12", "digits"), (3, "text", None)],
        )
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    rows = (
        document_languages(spark, sample_dir)
        .join(read_corpus_table(spark, sample_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.99
    assert np.mean([row.rejected for row in rows]) < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def get_label(doc_id):
        return "secret" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else "aa"

    corpus_dir = write_corpus(
        tmp_path,
        [
            (doc_id, generate_text(doc_id, 30), get_label(doc_id))
            for doc_id in range(40)
        ],
    )
    assert set(
        collect_sorted_rows(
            document_languages(spark, corpus_dir), "held_out", "lang_pred"
        )
    ) == {(True, "aa"), (False, "aa")}


def test_rejects_unknown_languages_but_accepts_short_and_uppercase_text(spark, model):
    rows = [
        (1, generate_text(100, 5, "aa")),
        (2, generate_text(101, 200, "bb").upper()),
        (3, generate_text(102, 200, "cc")),
        (4, "qxj wzzq jjx fqp xyq " * 20),
        (5, generate_text(103, 30, "aa") + generate_text(104, 5000, "bb")),
    ]
    actual = collect_sorted_rows(
        model.identify(documents(spark, rows)), "doc_id", "lang_pred", "rejected"
    )
    assert [rejected for *_, rejected in actual] == [False, False, True, True, False]
    assert [actual[i][1] for i in (0, 1, 4)] == ["aa", "bb", "bb"]
    assert collect_sorted_rows(
        model.accepted(documents(spark, rows)), "doc_id", "verdict"
    ) == [(n, "extra") for n in (1, 2, 5)]


def test_handles_edge_case_rows(spark, model):
    assert sorted(set(model.languages)) == ["aa", "bb"] and len(model.languages) > 2
    actual = collect_sorted_rows(
        model.identify(documents(spark, [*EDGE_CASE_ROWS, (1, "12 + 34 = ½")]))
    )
    assert len(actual) == len(EDGE_CASE_ROWS) + 1
    assert [
        doc_id for doc_id, *prediction in actual if prediction == ["und", 0, True]
    ] == [1, 900, 901, 902, 903, None]


def test_capped_training_sample_ignores_row_order_and_duplicates(spark):
    first_model, second_model = (
        fit_language_model(documents(spark, rows), texts_per_language=20)
        for rows in (TRAINING_ROWS, TRAINING_ROWS[::-1] + TRAINING_ROWS[:5] * 30)
    )
    assert np.array_equal(first_model.centroids, second_model.centroids)
    assert first_model.idf.max() == pytest.approx(1 + np.log(41))
