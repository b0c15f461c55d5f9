"""End-to-end pipeline tests and checks common to all queries. The credential is synthetic."""

import re

import pytest

import corpus_pipeline
from farelake.llm import queries
from farelake.llm.workspace import Workspace, persist_to_table
from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    write_corpus,
)

NATIVE_QUERIES = [
    queries.document_quality,
    queries.document_licenses,
    queries.personal_data,
    queries.leaked_secrets,
]
OTHER_QUERIES = [
    queries.near_duplicate_groups,
    queries.document_languages,
    queries.token_counts,
    queries.packed_sequences,
    queries.benchmark_leaks,
    queries.repeated_passages,
    corpus_pipeline.run,
]


def test_each_stage_takes_effect_and_preserves_schema(spark, tmp_path):
    benchmark_item = generate_text(777, 30)
    clean_rows = [
        (doc_id, generate_text(doc_id, 20 + 5 * doc_id)) for doc_id in range(40)
    ]
    dirty_rows = [
        (100, generate_text(100, 80, "cc"), None, None),
        (101, apply_random_edits(clean_rows[30][1], 1, 2)),
        (102, f"{generate_text(102, 90)} {benchmark_item}"),
        (103, f"{generate_text(103, 90)} secret=9f3b7c1d5e8a2046bd", None, None),
    ]
    edge_case_rows = [row for row in EDGE_CASE_ROWS if row[0] not in (904, 905)]
    corpus_dir = write_corpus(tmp_path, [], [(1, benchmark_item)])
    docs_df = documents(spark, clean_rows + dirty_rows + edge_case_rows)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = persist_to_table(stage(spark, docs_df, corpus_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df, ids_by_stage[name] = result_df, [
            doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")
        ]

    def build_expected_ids(*extra_ids):
        return [-5, *range(40), *extra_ids, 907, 907, None]

    assert ids_by_stage == {
        "language_id": build_expected_ids(101, 102, 103, 906, 906),
        "jaccard_join": build_expected_ids(102, 103, 906),
        "decontamination": build_expected_ids(103, 906),
        "secret_scan": build_expected_ids(103, 906),
    }
    [(text, length)] = collect_sorted_rows(
        docs_df.where("doc_id = 103"), "text", "n_chars"
    )
    assert text.endswith("secret=[SECRET]") and length == len(text)
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir)
    assert [
        doc_id
        for (doc_id,) in collect_sorted_rows(packed_df.where("piece = 0"), "doc_id")
    ] == ids_by_stage["secret_scan"]


def test_unlabeled_corpus_drops_only_texts_without_letters(spark):
    docs_df = documents(
        spark, [(1, "some text", None), (2, "12", None), (3, None, None)]
    )
    assert collect_sorted_rows(
        corpus_pipeline.keep_known_languages(spark, docs_df, ""), "doc_id"
    ) == [(1,)]


@pytest.mark.parametrize("query", OTHER_QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_queries_avoid_python_udfs_and_handle_empty_input(
    spark, tmp_path, monkeypatch, query
):
    intermediate_dfs = []
    original_table = Workspace.table
    monkeypatch.setattr(
        Workspace,
        "table",
        lambda workspace, df: intermediate_dfs.append(df)
        or original_table(workspace, df),
    )
    result_df = query(spark, write_corpus(tmp_path, []))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*intermediate_dfs, result_df]
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop|ExistingRDD", plans)
    assert result_df.collect() == []
