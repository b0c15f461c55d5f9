"""Tests for the ingest job, backfill and monitoring cycle, including recovery from partial failures.

The error messages and malformed JSON are synthetic test data.
"""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from farelake.jobs.archive import backfill_archive
from farelake.jobs.cycle import collect_fares, run_cycle, ingest_fetched_entries
from farelake.jobs.fetch import archive_responses, fetch_and_archive
from farelake.jobs.ingest import ingest
from farelake.operators.quality import compute_route_totals
from farelake.sources.inputs import InputTables
from farelake.sources.store import FareStore
from farelake.sources.text_files import read_watchlist_files
from tests.building import (
    JUNE_1,
    MORNING,
    REQUEST,
    collect_column,
    config,
    make_df,
    money,
    make_priced_offer,
    make_response,
    route,
    collect_sorted_rows,
    make_snapshot,
    threshold,
    watchlist,
    write_tables,
)

MALFORMED_OFFER = {"price": None}
TWO_RUNS = [
    make_response(
        1, 0, [make_priced_offer(10), make_priced_offer(10), MALFORMED_OFFER]
    ),
    make_response(
        2,
        0,
        [make_priced_offer(30)],
        destination="DDD",
        collected_at=MORNING + timedelta(days=1),
    ),
]


def count_table_rows(store):
    table_names = (
        "routes",
        "search_configs",
        "fare_snapshots",
        "ingest_runs",
        "raw_archive",
        "rejected_offers",
    )
    return [getattr(store, name).read().count() for name in table_names]


def assert_two_runs_stored(store):
    assert count_table_rows(store) == [2, 2, 3, 2, 2, 1]
    assert store.fare_snapshots.read().select("snapshot_id").distinct().count() == 3
    assert collect_sorted_rows(store.ingest_runs.read(), "run_id", "rows_written") == [
        (1, 2),
        (2, 1),
    ]
    totals = collect_sorted_rows(
        compute_route_totals(store.history()), "destination_iata", "price_sum"
    )
    assert totals == [("CCC", money(20)), ("DDD", money(30))]


def inject_write_failure(monkeypatch, table):
    def failing_append(*args, **kwargs):
        raise OSError("a made-up write failure")

    monkeypatch.setattr(table, "append", failing_append)


def test_each_run_gets_an_independent_status(spark, store):
    def make_search_response(run_id, plan_pos, offers=None, **overrides):
        return make_response(
            run_id,
            plan_pos,
            offers,
            departure_date=JUNE_1 + timedelta(10 * run_id + plan_pos),
            **overrides,
        )

    responses = [
        *(
            make_search_response(1, 0, [make_priced_offer(1), make_priced_offer(2)]),
            make_search_response(1, 1, []),
            make_search_response(1, 2, [make_priced_offer(3), MALFORMED_OFFER]),
        ),
        *(make_search_response(2, 0, []), make_search_response(2, 1, body="{}")),
        make_search_response(3, 0, [MALFORMED_OFFER]),
        *(
            make_search_response(4, 0, [make_priced_offer(4), make_priced_offer(5)]),
            make_search_response(4, 1, error="refused"),
            make_search_response(4, 2, [make_priced_offer(6)]),
        ),
        *(
            make_search_response(5, 3, body="<html>"),
            make_search_response(5, 7, error="refused"),
            make_search_response(5, 9, [make_priced_offer(7)], origin="NEW"),
        ),
    ]
    report = ingest(
        make_df(spark, "search_responses", responses * 2),
        store,
        now=datetime(2020, 1, 1),
    )

    audit_columns = (
        "run_id",
        "status",
        "rows_inserted",
        "rows_written",
        "searches_archived",
        "error_message",
    )
    assert collect_sorted_rows(report.runs, *audit_columns) == [
        (1, "success", 3, 3, 2, None),
        (2, "no_data", 0, 0, 0, None),
        (3, "no_data", 0, 0, 1, None),
        (4, "error", 0, 2, 1, "refused"),
        (5, "error", 0, 0, 0, "unreadable response"),
    ]
    assert set(collect_sorted_rows(report.runs, "started_at", "finished_at")) == {
        (MORNING, MORNING)
    }
    assert collect_sorted_rows(report.failed_runs, "run_id") == [(4,), (5,)]
    assert count_table_rows(store) == [1, 4, 5, 5, 4, 2]


def test_new_ids_skip_orphaned_foreign_keys_and_existing_rows_are_preserved(
    spark, tmp_path
):
    existing_rows = {
        "routes": [route(1, "AAA", "CCC", is_active=False), route(2, "AAA", "CCC")],
        "search_configs": [config(5, 2), config(6, 2), config(7, route_id=9000)],
        "fare_snapshots": [make_snapshot(70_000, search_id=80_000, price=1)],
    }
    tables = InputTables(spark, write_tables(tmp_path / "old", **existing_rows))
    store = FareStore.over(tables, tmp_path / "store")
    ingest(make_df(spark, "search_responses", TWO_RUNS), store)

    added_rows = {}
    for name in existing_rows:
        before_df = tables.read(name)
        after_df = store.core_tables[name].read().select(*before_df.columns)
        assert before_df.exceptAll(after_df).isEmpty()
        added_rows[name] = after_df.exceptAll(before_df).collect()
    [new_route], [new_search] = added_rows["routes"], added_rows["search_configs"]
    assert new_route.route_id > 9000 and new_route.is_active
    assert new_search.search_id > 80_000 and new_search.route_id == new_route.route_id
    assert sorted(row.search_id for row in added_rows["fare_snapshots"]) == [
        5,
        5,
        new_search.search_id,
    ]
    assert (
        len(
            {
                row.snapshot_id
                for row in added_rows["fare_snapshots"]
                if row.snapshot_id > 70_000
            }
        )
        == 3
    )


@pytest.mark.parametrize(
    "failing", ["raw_archive", "search_configs", "fare_snapshots", "ingest_runs"]
)
def test_restart_recovers_from_write_failure(spark, store, monkeypatch, failing):
    responses_df = make_df(spark, "search_responses", TWO_RUNS)
    inject_write_failure(monkeypatch, getattr(store, failing))
    with pytest.raises(OSError, match="made-up"):
        ingest(responses_df, store)
    assert store.ingest_runs.read().isEmpty()

    reopened_store = FareStore(spark, store.location)
    ingest(responses_df, reopened_store)
    assert_two_runs_stored(reopened_store)
    assert collect_sorted_rows(
        reopened_store.ingest_attempts.read().drop("attempted_at")
    ) == [
        (1, "error", 0, True, "a made-up write failure"),
        (1, "success", 2, False, None),
        (2, "error", 0, True, "a made-up write failure"),
        (2, "success", 1, False, None),
    ]


def test_restart_completes_partial_append_and_rerun_is_noop(
    spark, store, monkeypatch, tmp_path
):
    responses_df = make_df(spark, "search_responses", TWO_RUNS)
    original_append = store.fare_snapshots.append

    def append_one_row_then_fail(df, **kwargs):
        original_append(df.where(col("offer_pos") == 1), **kwargs)
        raise OSError("a made-up write failure")

    monkeypatch.setattr(store.fare_snapshots, "append", append_one_row_then_fail)
    with pytest.raises(OSError, match="made-up"):
        ingest(responses_df, store)
    assert store.fare_snapshots.read().count() == 1

    reopened_store = FareStore(spark, store.location)
    ingest(responses_df, reopened_store)
    assert_two_runs_stored(reopened_store)

    files_before = set(tmp_path.rglob("*"))
    assert ingest(responses_df, reopened_store).runs.isEmpty()
    assert set(tmp_path.rglob("*")) == files_before


def test_archiving_is_idempotent_and_keeps_entries_with_same_file_name(spark, store):
    fetched_at = datetime(2026, 3, 29, 1, 30, 5, 999_999)
    rows = [
        make_response(1, 0, error="refused"),
        *(make_response(1, n, [None], fetched_at=fetched_at) for n in (1, 2, 2)),
    ]
    for _ in range(2):
        archive_responses(make_df(spark, "search_responses", rows), store.raw_archive)
    file_name = "AAA_CCC_2026-06-01_20260329_013005.json"
    entries = collect_sorted_rows(
        store.raw_archive.read(),
        "plan_pos",
        "file_name",
        "cabin",
        "collected_at",
        "content",
    )
    assert entries == [
        (plan_pos, file_name, "ECONOMY", MORNING, "[null]") for plan_pos in (1, 2)
    ]


def test_backfill_quarantines_invalid_files_and_is_idempotent(spark, store):
    # Synthetic files, three of which are intentionally invalid.
    contents = {
        "AAA_CCC_2026-06-01_20260120_070000.json": json.dumps(
            [make_priced_offer(5), make_priced_offer(5), MALFORMED_OFFER]
        ),
        "AAA_CCC_2026-06-01_20260120_070000.json.bak": json.dumps(
            [make_priced_offer(1)]
        ),
        "AAA_CCC_2026-06-01_20260121_070000.json": "[{",
        "AAA_CCC_2026-06-01_20260122_070000.json": "[]",
    }
    files_df = make_df(
        spark,
        "raw_archive",
        [{"file_name": name, "content": text} for name, text in contents.items()],
    )
    summary_columns = (
        "files",
        "snapshots_added",
        "first_collected",
        "new_route",
        "new_search",
    )
    assert collect_sorted_rows(backfill_archive(files_df, store), *summary_columns) == [
        (1, 2, datetime(2026, 1, 20, 7), True, True)
    ]
    assert collect_sorted_rows(backfill_archive(files_df, store), *summary_columns) == [
        (1, 0, None, False, False)
    ]
    assert count_table_rows(store) == [1, 1, 2, 0, 0, 1]
    assert collect_sorted_rows(store.unusable_files.read(), "problem") == [
        ("content",),
        ("empty",),
        ("name",),
    ]


@pytest.fixture
def watchlists(spark):
    route_pairs = [("AAA", "CCC"), ("AAA", "ZZZ")]
    return make_df(
        spark,
        "watchlists",
        [watchlist(1, route_pairs, ["2026-06-01"]), watchlist(2, None, None)],
    )


def feed(spark, *offers):
    rows = [
        {"feed_pos": feed_pos, **REQUEST, "offer": text}
        for feed_pos, text in enumerate(offers)
    ]
    return make_df(spark, "offer_feed", rows)


def test_refetch_adds_entries_only_for_new_timestamp(spark, store, watchlists):
    offers_df = feed(spark, '{"id": 1}', None, "1, 2", "{")
    for now, expected_count in [
        (MORNING, 1),
        (MORNING, 0),
        (MORNING + timedelta(seconds=1), 1),
    ]:
        assert (
            fetch_and_archive(watchlists, offers_df, store.raw_archive, now).count()
            == expected_count
        )
    assert (
        collect_column(store.raw_archive.read(), "content")
        == ['[{"id": 1},null,null,null]'] * 2
    )


def test_cycle_logs_every_watchlist_and_is_idempotent(spark, store, watchlists):
    thresholds_df = make_df(spark, "alert_thresholds", [threshold("AAA-CCC", 100)])

    def run_cycle_with_price(price, now):
        report = run_cycle(
            watchlists,
            feed(spark, json.dumps(make_priced_offer(price)), "{"),
            thresholds_df,
            store,
            now,
        )
        return collect_sorted_rows(report.runs, "status"), collect_sorted_rows(
            report.alerts, "cheapest_price", "is_new"
        )

    expected_statuses = [("no_data",), ("success",)]
    assert run_cycle_with_price(90, MORNING) == (expected_statuses, [(money(90), True)])
    assert run_cycle_with_price(90, MORNING) == ([], [(money(90), True)])
    assert (count_table_rows(store), store.outbox.read().count()) == (
        [1, 1, 1, 2, 1, 1],
        2,
    )

    assert run_cycle_with_price(80, MORNING + timedelta(hours=12)) == (
        expected_statuses,
        [(money(80), False)],
    )
    assert (count_table_rows(store), store.outbox.read().count()) == (
        [1, 1, 2, 4, 2, 2],
        4,
    )
    assert store.ingest_runs.read().select("run_id").distinct().count() == 4


def test_staged_fetch_and_ingest_matches_cycle(spark, tmp_path):
    settings = {"cabin": "BUSINESS", "currency": "EUR"}
    watchlists_df = make_df(
        spark,
        "watchlists",
        [watchlist(n, [("AAA", "CCC")], ["2026-06-01"], **settings) for n in (1, 2)],
    )
    offers_df = feed(spark, json.dumps(make_priced_offer(90)), "{").withColumns(
        {name: lit(value) for name, value in settings.items()}
    )
    staged_store = FareStore(spark, tmp_path / "staged")
    cycle_store = FareStore(spark, tmp_path / "cycled")
    fetch_and_archive(watchlists_df, offers_df, staged_store.raw_archive, MORNING)
    assert (
        collect_sorted_rows(
            ingest_fetched_entries(staged_store.raw_archive.read(), staged_store).runs,
            "status",
        )
        == [("success",)] * 2
    )
    collect_fares(watchlists_df, offers_df, cycle_store, MORNING)

    for store in (staged_store, cycle_store):
        assert ingest_fetched_entries(store.raw_archive.read(), store).runs.isEmpty()
        assert backfill_archive(
            store.raw_archive.read().select("file_name", "content"), store
        ).isEmpty()
        fares = collect_sorted_rows(
            store.history().fares(), "cabin", "currency", "price_total", "collected_at"
        )
        assert (fares, count_table_rows(store)) == (
            [("BUSINESS", "EUR", money(90), MORNING)] * 2,
            [1, 1, 2, 2, 2, 2],
        )


def test_same_named_watchlist_files_are_distinct_and_duplicate_ids_are_rejected(
    spark, store, tmp_path
):
    pytest.importorskip("yaml")
    for subdir in ("first", "second"):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "routes.yaml").write_text(
            "routes: [{origin: AAA, destination: CCC}]\ndeparture_dates: [2026-06-01]"
        )
    watchlists_df = read_watchlist_files(spark, tmp_path / "*/routes.yaml")
    offers_df = feed(spark, json.dumps(make_priced_offer(90)))
    collect_fares(watchlists_df, offers_df, store, MORNING)
    assert store.fare_snapshots.read().count() == 2
    with pytest.raises(ValueError, match="Several watchlists"):
        collect_fares(watchlists_df.union(watchlists_df), offers_df, store, MORNING)
