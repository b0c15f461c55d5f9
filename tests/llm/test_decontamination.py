"""Tests that the MinHash search finds exactly the same benchmark items as a brute-force comparison."""

from random import Random

import duckdb
import pytest

from corpus_pipeline import drop_benchmark_leaks
from farelake.llm.decontamination import ContaminationDetector
from farelake.llm.queries import BENCHMARK_LEAKS_SQL, benchmark_leaks
from tests.building import collect_sorted_rows
from tests.llm.brute_force import find_contained_items
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    benchmark,
    documents,
    apply_random_edits,
    sort_rows,
    generate_text,
    read_sample_rows,
    write_corpus,
)

ITEMS = [
    (size, generate_text(5000 + size, size))
    for size in (5, 6, 8, 12, 13, 20, 21, 37, 68, 69, 300)
]
EDGE_CASE_ITEMS = [
    (1, None),
    (2, ""),
    (3, "one"),
    (None, generate_text(906, 60)),
    ITEMS[0],
    (6, generate_text(907, 40)),
]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir))
    expected = find_contained_items(
        [text for _, text in rows], read_sample_rows(sample_dir, "benchmark")
    )
    actual = collect_sorted_rows(
        benchmark_leaks(spark, sample_dir), "doc_id", "contaminated", "item_ids"
    )
    assert actual == [
        (row[0], bool(leaks), ",".join(str(item_id) for item_id, _ in leaks))
        for row, leaks in zip(rows, expected)
    ]
    assert any(expected)


@pytest.mark.parametrize(
    "search",
    [ContaminationDetector(), ContaminationDetector(percent=50, block_shingles=250)],
)
def test_detects_edited_items_in_long_documents(spark, search):
    rng = Random(1)
    edited_items = [
        apply_random_edits(text, rng.random(), rng.randint(0, size // 12 + 1))
        for size, text in ITEMS * 15
    ]
    rows = [
        (n, f"{generate_text(n, rng.randrange(900))} {text} {generate_text(-n, 50)}")
        for n, text in enumerate(edited_items)
    ] + EDGE_CASE_ROWS
    items = [item for item in ITEMS + EDGE_CASE_ITEMS if item[0] is not None]
    leaks_df = search.leaks(
        documents(spark, rows), spark.createDataFrame(benchmark(items))
    )
    expected = find_contained_items([text for _, text in rows], items, search.percent)
    assert collect_sorted_rows(leaks_df) == sort_rows(
        (doc_id, leaks) for (doc_id, _), leaks in zip(rows, expected)
    )


def test_matching_ignores_case_and_punctuation(spark):
    reformatted_item = "“" + ITEMS[5][1].upper().replace(" ", ",\u00a0") + "”"
    docs_df = documents(spark, [(1, reformatted_item), *EDGE_CASE_ROWS])
    clean_df = ContaminationDetector().decontaminate(
        docs_df, spark.createDataFrame(benchmark(ITEMS + EDGE_CASE_ITEMS))
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
        row
        for row in EDGE_CASE_ROWS
        if row[1] not in ("one", generate_text(906, 60), generate_text(907, 40))
    )


def test_detects_short_items_and_cjk_text(spark, tmp_path):
    # The benchmark questions are synthetic.
    cjk_item = "哪一条河流经过这座古老的城市"
    items = [
        (1, "Who tamed the zorblat?"),
        (2, "Quibbleton"),
        (3, "blue fernlore"),
        (4, cjk_item),
        (5, "?!"),
    ]
    cases = [
        ("who tamed the zorblat", "1"),
        (
            f"{generate_text(1, 200)} WHO tamed,\nthe Zorblat {generate_text(2, 200)} blue fernlore",
            "1,3",
        ),
        ("Ask Quibbleton.", "2"),
        (f"老师问我们{cjk_item}但是没有人回答", "4"),
        ("who tamed the quibbletons, the zorblat or fernlore blue", ""),
        ("fernlore 这座古老的城市", ""),
        ("?!", ""),
    ]
    rows = [(n, text) for n, (text, _) in enumerate(cases)]
    corpus_dir = write_corpus(tmp_path, rows, items)
    actual = collect_sorted_rows(benchmark_leaks(spark, corpus_dir))
    assert [row[-1] for row in actual] == [item_ids for _, item_ids in cases]
    assert collect_sorted_rows(
        drop_benchmark_leaks(spark, documents(spark, rows), corpus_dir), "doc_id"
    ) == [(4,), (5,), (6,)]
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        assert actual == sorted(conn.sql(BENCHMARK_LEAKS_SQL).fetchall())
