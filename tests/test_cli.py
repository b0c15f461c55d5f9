"""End-to-end tests for the command-line interface."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farelake.cli import COMMANDS, main
from farelake.functions.times import utc_now
from farelake.sources.published import VersionedOutput
from farelake.sources.store import FareStore
from farelake.streaming.responses import LiveSearchFailures
from tests.building import (
    REQUEST,
    make_arrow_table,
    collect_column,
    config,
    money,
    make_priced_offer,
    make_response,
    route,
    make_snapshot,
    threshold,
    watchlist,
    write_tables,
)


@pytest.fixture
def farelake(spark, tmp_path, capsys):
    """Return a CLI runner that expands ~ to a temporary directory of small synthetic inputs."""
    write_tables(
        tmp_path / "in",
        routes=[route(1, "AAA", "CCC")],
        search_configs=[config(1, 1), config(2, 1)],
        fare_snapshots=[make_snapshot(1, 2, 120), make_snapshot(2, 2, 120)],
        watchlists=[watchlist(1, [("AAA", "CCC")], ["2026-06-01"])],
        offer_feed=[
            {"feed_pos": 1, **REQUEST, "offer": json.dumps(make_priced_offer(90))}
        ],
    )
    (tmp_path / "limits.csv").write_text("route_key,threshold\nAAA-CCC,100\n")
    for directory in ("raw", "landing"):
        (tmp_path / directory).mkdir()
    (tmp_path / "raw/AAA_CCC_2026-06-01_20260120_070000.json").write_text(
        json.dumps([make_priced_offer(70)], indent=2)
    )
    responses = [
        make_response(1, 0, [make_priced_offer(80)], origin="TOO LONG"),
        make_response(2, 0, error="refused"),
    ]
    pq.write_table(
        make_arrow_table("search_responses", responses), tmp_path / "landing/0.parquet"
    )

    def run_command(command, exit_code=0):
        assert (
            main([arg.replace("~", str(tmp_path)) for arg in command.split()], spark)
            == exit_code
        )
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: farelake {command}" in capsys.readouterr().out


def test_pipeline_from_watchlist_to_dashboard(spark, farelake, tmp_path):
    farelake("setup --store ~/store --history ~/in --in-place")
    assert "none_triggered" in farelake(
        "alerts --store ~/store --thresholds ~/limits.csv --channels chat"
    )
    search_args = "--watchlists ~/in/watchlists.parquet --feed ~/in/offer_feed.parquet --now 2026-03-02T06:00"
    farelake(f"fetch --store ~/fetched {search_args}")
    assert FareStore(spark, tmp_path / "fetched").raw_archive.read().count() == 1
    assert "success" in farelake(
        "backfill --store ~/fetched --archive ~/fetched/raw_archive.parquet"
    )
    assert "success" not in farelake("load --store ~/fetched")
    assert FareStore(spark, tmp_path / "fetched").fare_snapshots.read().count() == 1
    assert "AAA-CCC" in farelake(
        f"cycle --store ~/store {search_args} --thresholds ~/limits.csv"
    )
    assert "  Price:     GBP 90.00\n" in farelake(
        "alerts --store ~/store --thresholds ~/limits.csv"
    )
    assert "GBP 90.00" in farelake("dashboard --store ~/store --output ~/page")
    assert VersionedOutput(spark, tmp_path / "page/routes").read("trends").count() == 2
    watchlist_args = "--watchlists ~/in/watchlists.parquet --thresholds ~/limits.csv"
    assert "-30.00" in farelake(
        f"watchlist-reports --store ~/store {watchlist_args} --output ~/reports"
    )

    started_at = utc_now()
    thresholds = make_arrow_table("alert_thresholds", [threshold("AAA-CCC", 100)])
    pq.write_table(thresholds, tmp_path / "store/alert_thresholds.parquet")
    farelake("report --name alert_messages --tables ~/store --output ~/messages")
    [message] = collect_column(
        spark.read.parquet(str(tmp_path / "messages")).where("channel = 'console'"),
        "message",
    )
    assert (
        f"{started_at:%Y-%m-%d %H:%M:%S}"
        <= message[1:20]
        <= f"{utc_now():%Y-%m-%d %H:%M:%S}"
    )

    trip_params = "origin=AAA destination=CCC departure_date=2026-06-01"
    farelake(
        f"report --name price_trend --tables ~/store --using {trip_params} --output ~/trend"
    )
    assert sorted(
        collect_column(spark.read.parquet(str(tmp_path / "trend")), "min_price")
    ) == [money(90), money(120)]
    with pytest.raises(SystemExit, match="not airline"):
        farelake("report --name price_trend --tables ~/store --using airline=Q1")


def test_failed_runs_and_quality_violations_exit_nonzero(farelake):
    farelake("check --store ~/store")
    assert "refused" in farelake(
        "ingest --store ~/store --responses ~/landing", exit_code=1
    )
    assert "origin_iata" in farelake("check --store ~/store", exit_code=1)


def test_archive_and_maintenance_commands(spark, farelake, tmp_path):
    farelake("setup --store ~/store --history ~/in")
    assert "70.00" in farelake("normalize --archive ~/raw")
    assert "valid" in farelake("normalize --archive ~/raw --output ~/offers")
    assert "70.00" in farelake("backfill --store ~/store --archive ~/raw")
    farelake("repair --store ~/store --output ~/repaired")
    farelake("compact --store ~/repaired --output ~/compact")
    assert collect_column(
        VersionedOutput(spark, tmp_path / "compact").read("fare_snapshots"), "search_id"
    ) == [1, 1]
    assert "share_in_range" in farelake(
        "train --model forecast --store ~/store --cutoff 2026-03-02 --output ~/model"
    )


def test_summary_commands(spark, farelake, tmp_path):
    farelake("setup --store ~/store --history ~/in")
    assert "120.00" not in farelake(
        "lows --store ~/store --output ~/lows --since 2026-03-02"
    )
    assert "120.00" in farelake(
        "lows --store ~/store --output ~/lows --since 2026-03-01"
    )
    farelake("sketch --store ~/store --output ~/sketches")
    assert (
        "sketch"
        in VersionedOutput(spark, tmp_path / "sketches").read("weekly_flights").columns
    )
    assert "mean_move" in farelake("cluster --store ~/store --output ~/clusters")


@pytest.mark.parametrize("setup", ["--history ~/in", "--history ~/in --in-place"])
def test_stream_commands(spark, farelake, tmp_path, setup):
    farelake(f"setup --store ~/store {setup}")
    farelake("stream-ingest --landing ~/landing --store ~/store")
    farelake("stream-prices --store ~/store --thresholds ~/limits.csv --output ~/live")
    assert (
        VersionedOutput(spark, tmp_path / "live/latest/table").read("latest").count()
        == 3
    )

    farelake("stream-failures --landing ~/landing --output ~/failures")
    assert collect_column(
        LiveSearchFailures(spark, tmp_path / "failures").read(), "failed"
    ) == [1]
    farelake("stream-archive --landing ~/raw --output ~/offers")
    assert collect_column(
        spark.read.parquet(str(Path(tmp_path, "offers/table"))), "price_total"
    ) == [money(70)]
