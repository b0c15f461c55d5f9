"""Tests that streaming results match batch results across restarts, replays and out-of-order data.

The error messages and malformed JSON are synthetic test data.
"""

import json
import os
import time
from datetime import timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farelake.functions.times import timestamp_literal, utc_now
from farelake.jobs.ingest import ingest
from farelake.operators.alerts import fare_alerts
from farelake.operators.archive import (
    summarize_file_outcomes,
    reprocess_files,
    valid_offers,
)
from farelake.operators.fares import cheapest_by_route, latest_fares
from farelake.operators.movements import get_latest_price_moves
from farelake.operators.quality import compute_route_totals, compute_run_totals
from farelake.operators.trends import chartable_trends
from farelake.sources.inputs import InputTables, stream_table
from farelake.sources.store import FareStore
from farelake.sources.text_files import read_archive_folder, stream_archive_folder
from farelake.streaming.archive import LiveArchiveOffers
from farelake.streaming.prices import (
    LiveFareAlerts,
    LiveLatestFares,
    LivePriceMoves,
    LivePriceTrend,
)
from farelake.streaming.responses import LiveSearchFailures, stream_ingest
from tests.building import (
    MORNING,
    make_arrow_table,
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
    write_tables,
)

NOON = MORNING + timedelta(hours=6)
EVENING = MORNING + timedelta(hours=12)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to a new landing file, then runs a stream from its checkpoint until caught up."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_run_stream(table_name, rows, start_query):
        if rows is not None:
            pq.write_table(
                make_arrow_table(table_name, rows),
                landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
            )
        start_query(stream_table(spark, table_name, landing_dir)).awaitTermination()

    return write_and_run_stream


@pytest.fixture
def awkward(spark, table_folders):
    return InputTables(spark, table_folders["awkward"])


@pytest.fixture
def two_routes(spark, tmp_path):
    folder = write_tables(
        tmp_path / "tables",
        routes=[route(1, "AAA", "BBB"), route(2, "AAA", "CCC")],
        search_configs=[config(1, 1), config(2, 2)],
        alert_thresholds=[threshold("AAA-BBB", 100), threshold("AAA-CCC", 100)],
    )
    return InputTables(spark, folder)


def split_into_shuffled_batches(tables, table_name):
    rows = pq.read_table(tables.path(table_name)).to_pylist()
    Random(7).shuffle(rows)
    return [rows[: len(rows) // 3], [], rows[len(rows) // 3 :]]


def fail_once_after(monkeypatch, target, method_name):
    original = getattr(target, method_name)

    def call_then_fail(*args):
        monkeypatch.setattr(target, method_name, original)
        original(*args)
        raise OSError("a made-up failure")

    monkeypatch.setattr(target, method_name, call_then_fail)


def test_price_streams_match_batch_results(spark, awkward, deliver, tmp_path):
    history = awkward.history()
    thresholds = awkward.read("alert_thresholds")
    trend = LivePriceTrend(awkward, tmp_path / "trend")
    latest = LiveLatestFares(awkward, tmp_path / "latest")
    moves = LivePriceMoves(spark, tmp_path / "moves")
    alerts = LiveFareAlerts(
        FareStore.over(awkward, tmp_path / "store"), thresholds, tmp_path / "alerts"
    )
    for rows in split_into_shuffled_batches(awkward, "fare_snapshots"):
        deliver("fare_snapshots", rows, trend.start)
        for table in (latest, moves, alerts):
            deliver("fare_snapshots", None, table.start)

    assert collect_sorted_rows(trend.read()) == collect_sorted_rows(
        chartable_trends(history, min_points=1)
    )
    assert collect_sorted_rows(
        latest.read().drop("snapshot_id")
    ) == collect_sorted_rows(latest_fares(history))
    assert collect_sorted_rows(moves.read()) == collect_sorted_rows(
        get_latest_price_moves(history.snapshots)
    )
    assert collect_sorted_rows(alerts.read()) == collect_sorted_rows(
        fare_alerts(cheapest_by_route(history), thresholds)
    )


@pytest.mark.parametrize("step", ["merge", "apply"])
def test_replayed_micro_batch_is_applied_exactly_once(
    two_routes, deliver, tmp_path, monkeypatch, step
):
    trend = LivePriceTrend(two_routes, tmp_path / "trend")
    deliver("fare_snapshots", [make_snapshot(1, 1, 10)], trend.start)
    fail_once_after(monkeypatch, trend, step)
    with pytest.raises(StreamingQueryException, match="made-up"):
        deliver("fare_snapshots", [make_snapshot(2, 1, 40)], trend.start)
    deliver("fare_snapshots", None, trend.start)
    assert collect_column(trend.read(), "avg_price") == [money(25)]


def test_backlog_is_processed_in_size_limited_micro_batches(
    spark, two_routes, tmp_path
):
    landing_dir = tmp_path / "backlog"
    trend = LivePriceTrend(two_routes, tmp_path / "trend")
    landing_dir.mkdir()
    for price in (10, 20, 60):
        pq.write_table(
            make_arrow_table("fare_snapshots", [make_snapshot(price, 1, price)]),
            landing_dir / f"{price}.parquet",
        )
    query = trend.start(
        stream_table(spark, "fare_snapshots", landing_dir, batch_bytes=1),
        every="100 milliseconds",
    )
    query.processAllAvailable()
    query.stop()
    assert (
        len(trend.output.versions()),
        collect_column(trend.read(), "avg_price"),
    ) == (3, [money(30)])


def test_latest_fares_ignores_late_rows_but_advances_on_newer_unmatched_rows(
    two_routes, deliver, tmp_path
):
    latest = LiveLatestFares(two_routes, tmp_path / "latest")
    deliver("fare_snapshots", [make_snapshot(1, 1, 10, NOON)], latest.start)
    deliver("fare_snapshots", [make_snapshot(2, 1, 10, MORNING)], latest.start)
    assert (
        collect_column(latest.read(), "snapshot_id"),
        len(latest.output.versions()),
    ) == ([1], 1)
    deliver("fare_snapshots", [make_snapshot(3, 99, 10, EVENING)], latest.start)
    deliver("fare_snapshots", [make_snapshot(4, 2, 10, NOON)], latest.start)
    assert latest.read().isEmpty()


def test_alerts_are_emitted_once_and_only_for_groups_with_new_rows(
    two_routes, deliver, tmp_path, monkeypatch
):
    store = FareStore.over(two_routes, tmp_path / "store")
    alerts = LiveFareAlerts(
        store,
        two_routes.read("alert_thresholds"),
        tmp_path / "alerts",
        {"sms": "{route} {price}"},
    )
    deliver(
        "fare_snapshots",
        [make_snapshot(1, 1, 90), make_snapshot(2, 2, 80)],
        alerts.start,
    )
    fail_once_after(monkeypatch, alerts, "merge")
    with pytest.raises(StreamingQueryException, match="made-up"):
        deliver("fare_snapshots", [make_snapshot(3, 1, 500, NOON)], alerts.start)
    deliver("fare_snapshots", None, alerts.start)
    assert collect_sorted_rows(store.outbox.read(), "message", "last_checked") == [
        ("AAA-BBB GBP 90.00", MORNING),
        ("AAA-BBB GBP 90.00", NOON),
        ("AAA-CCC GBP 80.00", MORNING),
    ]


def test_responses_are_deduplicated_across_micro_batches_regardless_of_lateness(
    spark, deliver, tmp_path
):
    window_start = MORNING.replace(minute=10, second=0)
    initial_rows = [
        make_response(1, 0, [1], fetched_at=window_start),
        make_response(1, 1, error="refused", fetched_at=window_start),
    ]
    late_rows = [
        make_response(2, 0, [], fetched_at=window_start - timedelta(microseconds=1)),
        make_response(2, 1, body="[", fetched_at=window_start),
    ]
    failures = LiveSearchFailures(spark, tmp_path / "windows")
    for rows in (initial_rows, late_rows + late_rows + initial_rows[:1], initial_rows):
        deliver("search_responses", rows, failures.start)
    assert collect_sorted_rows(failures.read()) == [
        (window_start.replace(minute=0), 1, 0, 0, 1),
        (window_start, 3, 2, 1, 0),
    ]


def test_streaming_ingest_matches_batch_ingest(awkward, deliver, tmp_path):
    streaming_store, batch_store = (
        FareStore.over(awkward, tmp_path / name) for name in ("streamed", "batch")
    )
    ingest(awkward.read("search_responses"), batch_store)
    rows = pq.read_table(awkward.path("search_responses")).to_pylist()
    for run_ids in (range(65, 100), range(70)):
        batch_rows = [row for row in rows if row["run_id"] in run_ids]
        deliver(
            "search_responses",
            batch_rows,
            lambda stream: stream_ingest(
                stream, streaming_store, tmp_path / "checkpoint"
            ),
        )

    def summarize_store(store):
        return [
            collect_sorted_rows(compute_route_totals(store.history())),
            collect_sorted_rows(
                compute_run_totals(
                    store.ingest_runs.read(), store.fare_snapshots.read()
                )
            ),
            collect_sorted_rows(store.raw_archive.read()),
            collect_sorted_rows(store.rejected_offers.read()),
            store.fare_snapshots.read().select("snapshot_id").distinct().count(),
        ]

    assert summarize_store(streaming_store) == summarize_store(batch_store)


def test_archive_entries_are_normalized_once(spark, awkward, deliver, tmp_path):
    offers = LiveArchiveOffers(spark, tmp_path / "offers")
    for rows in split_into_shuffled_batches(awkward, "raw_archive"):
        deliver("raw_archive", rows, offers.start)
    batch_result = reprocess_files(
        awkward.read("raw_archive"), timestamp_literal(MORNING)
    )
    assert collect_sorted_rows(
        offers.read().drop("collected_at")
    ) == collect_sorted_rows(batch_result.drop("collected_at"))


def test_archive_stream_picks_up_new_json_files_with_utc_timestamps(spark, tmp_path):
    folder = tmp_path / "raw"
    offers = LiveArchiveOffers(spark, tmp_path / "offers")
    folder.mkdir()
    tokyo_session = spark.newSession()
    started_at = utc_now() - timedelta(seconds=1)
    tokyo_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    # The first synthetic file is intentionally truncated.
    for name, text in [
        ("a.json", "[{"),
        ("b.json", json.dumps([make_priced_offer(5), None], indent=2)),
    ]:
        (folder / name).write_text(text)
        offers.start(stream_archive_folder(tokyo_session, folder)).awaitTermination()
    assert collect_sorted_rows(summarize_file_outcomes(offers.read())) == [
        ("a.json", False, 0, 0, None),
        ("b.json", True, 1, 1, money(5)),
    ]
    assert started_at <= valid_offers(offers.read()).first().collected_at <= utc_now()


def backdate_mtime(path):
    os.utime(path, (time.time() - 30 * 24 * 3600,) * 2)


def test_restored_snapshot_file_with_old_mtime_is_processed(
    two_routes, deliver, tmp_path
):
    trend = LivePriceTrend(two_routes, tmp_path / "trend")
    deliver("fare_snapshots", [make_snapshot(1, 1, 10)], trend.start)
    pq.write_table(
        make_arrow_table("fare_snapshots", [make_snapshot(2, 1, 40)]),
        tmp_path / "landing/restored.parquet",
    )
    backdate_mtime(tmp_path / "landing/restored.parquet")
    deliver("fare_snapshots", None, trend.start)
    assert collect_column(trend.read(), "avg_price") == [money(25)]


def test_old_empty_and_hidden_archive_files_are_processed(spark, tmp_path):
    folder = tmp_path / "raw"
    offers = LiveArchiveOffers(spark, tmp_path / "offers")
    folder.mkdir()
    offer_json = json.dumps([make_priced_offer(5)])
    for name, text in [
        ("a.json", offer_json),
        ("_b.json", offer_json),
        ("empty.json", ""),
    ]:
        (folder / name).write_text(text)
    offers.start_on_folder(folder).awaitTermination()
    for name, text in [("old.json", offer_json), (".c.json", "")]:
        (folder / name).write_text(text)
        backdate_mtime(folder / name)
    offers.start_on_folder(folder).awaitTermination()

    batch_result = reprocess_files(
        read_archive_folder(spark, folder), timestamp_literal(MORNING)
    )
    assert collect_sorted_rows(
        offers.read().drop("collected_at")
    ) == collect_sorted_rows(batch_result.drop("collected_at"))
    outcomes = dict(collect_sorted_rows(batch_result, "file_name", "outcome"))
    assert outcomes == {
        ".c.json": "unreadable",
        "_b.json": "valid",
        "a.json": "valid",
        "empty.json": "unreadable",
        "old.json": "valid",
    }


def test_stream_table_rejects_byte_limit_that_could_split_ingest_run(spark, tmp_path):
    with pytest.raises(ValueError, match="cut a run"):
        stream_table(spark, "search_responses", tmp_path, batch_bytes=1)


def test_micro_batch_rewrites_only_affected_partitions_and_read_uses_one_version_per_partition(
    spark, two_routes, tmp_path
):
    trend = LivePriceTrend(two_routes, tmp_path / "trend")
    next_day = MORNING + timedelta(days=1)
    for batch_id in range(20):
        trend.apply(
            make_df(
                spark,
                "fare_snapshots",
                [
                    make_snapshot(
                        batch_id, 1, batch_id, next_day if batch_id else MORNING
                    )
                ],
            ),
            batch_id,
        )
    versions_read = sorted(
        path.partition("version-")[2][:12] for path in trend.read().inputFiles()
    )
    assert list(map(int, versions_read)) == [0, 19]
    assert collect_sorted_rows(trend.read(), "min_price", "avg_price") == [
        (money(0), money(0)),
        (money(1), money(10)),
    ]
