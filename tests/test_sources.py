"""Tests for the fare store, versioned outputs, scratch storage and file readers."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from farelake.jobs.archive import reprocess_archive
from farelake.jobs.ingest import ingest
from farelake.jobs.loading import initialize_store
from farelake.jobs.maintenance import (
    compact_snapshots,
    merge_search_configs,
    move_departed_to_cold_storage,
)
from farelake.operators.archive import latest_raw_offers, raw_archive_scan
from farelake.operators.fares import latest_fares
from farelake.operators.search import build_search_plan
from farelake.schemas import STORE_TABLES
from farelake.sources.files import Folder
from farelake.sources.inputs import InputTables, read_table
from farelake.sources.scratch import ScratchFolder, shared_folder
from farelake.sources.store import FareStore
from farelake.sources.text_files import read_archive_folder, read_watchlist_files
from farelake.streaming.prices import LivePriceTrend
from tests.building import (
    JUNE_1,
    MORNING,
    collect_column,
    config,
    make_df,
    money,
    make_priced_offer,
    make_response,
    route,
    collect_sorted_rows,
    make_snapshot,
    write_tables,
)

NEXT_DAY = MORNING + timedelta(days=1)


@pytest.fixture
def tables(spark, tmp_path):
    folder = write_tables(
        tmp_path / "history",
        routes=[route(1, "AAA", "CCC")],
        search_configs=[config(1, 1), config(2, 1), config(3, 1, adults=2)],
        fare_snapshots=[
            make_snapshot(1, 1, 10),
            make_snapshot(2, 1, 10),
            make_snapshot(3, 2, 30, NEXT_DAY),
            make_snapshot(4, 9, None),
        ],
    )
    return InputTables(spark, folder)


def test_new_store_has_empty_tables_with_expected_schemas(store):
    initialize_store(store)
    for name, df in store.read_core_tables().items():
        assert df.isEmpty()
        assert df.select(*STORE_TABLES[name].names).schema == STORE_TABLES[name]


def test_initialize_store_is_idempotent_and_store_is_queryable(spark, store, tables):
    for history in (tables, tables, None):
        initialize_store(store, history)
    for name in STORE_TABLES:
        assert collect_sorted_rows(
            InputTables(spark, store.location).read(name)
        ) == collect_sorted_rows(tables.read(name))
    store.create_views()
    assert spark.sql("SELECT sum(price_total) FROM fare_snapshots").first()[0] == money(
        50
    )


def test_initialize_store_loads_csv_database_export(spark, store, tmp_path):
    csv_lines = {
        "routes": "1,AAA,CCC,t",
        "search_configs": "1,1,2026-06-01,1,ECONOMY,GBP,f",
        "fare_snapshots": "1,1,Q1,,2026-06-01 08:00:00,,0,95,412.30,GBP,2026-03-29 01:30:00.25",
        "ingest_runs": '1,2026-03-29 01:30:00.25,,error,0,"a made-up ""error"",\non two lines"',
    }
    for name, line in csv_lines.items():
        (tmp_path / f"{name}.csv").write_text(
            ",".join(STORE_TABLES[name].names) + f"\n{line}\n"
        )
    initialize_store(store, InputTables(spark, tmp_path, "csv"))
    fares = collect_sorted_rows(
        store.history().fares(),
        "is_active",
        "non_stop",
        "price_total",
        "arrival_time",
        "collected_at",
    )
    assert fares == [
        (True, False, money(412.30), None, datetime(2026, 3, 29, 1, 30, 0, 250_000))
    ]
    assert collect_column(store.ingest_runs.read(), "error_message") == [
        'a made-up "error",\non two lines'
    ]


def test_copying_store_preserves_run_id_lineage(spark, store, tmp_path):
    df = make_df(spark, "fare_snapshots", [make_snapshot(1, 1, 10)]).withColumn(
        "run_id", lit(7)
    )
    store.create().fare_snapshots.append(df)
    target_store = FareStore(spark, tmp_path / "copy")
    initialize_store(target_store, InputTables(spark, store.location))
    assert collect_sorted_rows(
        target_store.fare_snapshots.read(), "snapshot_id", "run_id"
    ) == [(1, 7)]


@pytest.mark.parametrize("many_days", [False, True])
def test_snapshot_files_are_sorted_by_search_id(spark, store, many_days):
    rows = [
        make_snapshot(i, i * 37 % 101, 10, MORNING + timedelta(days=i % 2))
        for i in range(200)
    ]
    store.fare_snapshots.append(
        make_df(spark, "fare_snapshots", rows), many_days=many_days
    )
    search_ids_per_file = [
        pq.read_table(path)["search_id"].to_pylist()
        for path in Path(store.location).rglob("part-*")
    ]
    assert sum(map(len, search_ids_per_file)) == 200
    assert all(ids == sorted(ids) for ids in search_ids_per_file)


def test_latest_fares_reads_only_latest_partition(spark, store, tables):
    initialize_store(store, tables)
    for old_file in Path(store.location).rglob(
        f"collected_date={MORNING.date()}/*.parquet"
    ):
        old_file.write_text(
            "corrupted on purpose, so that opening this file would fail the test"
        )
    for source in (store, InputTables(spark, store.location)):
        assert collect_column(latest_fares(source.history()), "price_total") == [
            money(30)
        ]


def test_store_persists_base_location_and_rejects_different_base(
    spark, tables, tmp_path
):
    FareStore.over(tables, tmp_path / "store")
    FareStore.over(tables, tmp_path / "store")
    assert FareStore(spark, tmp_path / "store").fare_snapshots.read().count() == 4
    with pytest.raises(ValueError, match="is in use"):
        FareStore.over(
            InputTables(spark, write_tables(tmp_path / "other")), tmp_path / "store"
        )


def test_highest_ids_includes_old_partitions_and_orphaned_foreign_keys(spark, store):
    assert store.highest_ids() == (0, 0, 0)
    store.search_configs.append(
        make_df(spark, "search_configs", [config(3, route_id=8)])
    )
    store.fare_snapshots.append(
        make_df(
            spark,
            "fare_snapshots",
            [make_snapshot(41, 7, 1), make_snapshot(2, 3, 1, NEXT_DAY)],
        )
    )
    assert store.highest_ids() == (8, 7, 41)


def test_failed_refresh_keeps_previous_version_current(spark, output):
    with pytest.raises(FileNotFoundError):
        output.read("numbers")
    with output.new_version() as version:
        version.write("numbers", spark.range(1))
    with pytest.raises(OSError), output.new_version() as version:
        version.write("numbers", spark.range(2))
        raise OSError("a made-up failure before the last table")
    assert output.read("numbers").count() == 1
    with output.new_version() as version:
        version.write("numbers", spark.range(3))
    assert (output.read("numbers").count(), output.current().number) == (3, 1)


def test_scratch_folder_uses_shared_folder_and_cleans_up_only_own_files(spark):
    with ScratchFolder(spark) as other_scratch:
        other_df = other_scratch.table(spark.range(3))
        with ScratchFolder(spark) as scratch:
            assert scratch.path.startswith(shared_folder(spark))
            scratch.table(spark.range(3))
        assert Folder(spark, scratch.path).is_empty()
        assert other_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_merge_search_configs_is_idempotent(spark, tables, tmp_path):
    original = FareStore.over(tables, tmp_path / "original")
    merged_once = FareStore(spark, tmp_path / "once")
    merged_twice = FareStore(spark, tmp_path / "twice")
    for _ in range(2):
        assert collect_sorted_rows(merge_search_configs(original, merged_once)) == [
            (1, 1, 1, 3),
            (3, 0, 0, 0),
        ]
    assert collect_sorted_rows(
        merged_once.fare_snapshots.read(), "snapshot_id", "search_id"
    ) == [(1, 1), (2, 1), (3, 1), (4, 9)]
    assert collect_sorted_rows(merge_search_configs(merged_once, merged_twice)) == [
        (1, 0, 0, 3),
        (3, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        merged_twice.fare_snapshots.read()
    ) == collect_sorted_rows(merged_once.fare_snapshots.read())


def test_cold_storage_move_is_resumable_and_visible_to_batch_reads_but_not_streams(
    spark, tmp_path, monkeypatch
):
    base_dir = write_tables(
        tmp_path / "old",
        routes=[route(1, "AAA", "CCC")],
        search_configs=[
            config(1, 1),
            config(2, 1, departure_date=JUNE_1 - timedelta(days=1)),
        ],
        fare_snapshots=[
            make_snapshot(1, 1, 10),
            make_snapshot(2, 9, 10),
            make_snapshot(5000, 2, 10, NEXT_DAY),
        ],
    )
    store = FareStore.over(InputTables(spark, base_dir), tmp_path / "store")
    reader = InputTables(spark, tmp_path / "store")
    with monkeypatch.context() as patch:
        patch.setattr(store.fare_snapshots, "keep_only", lambda df: None)
        move_departed_to_cold_storage(store, JUNE_1)
    move_departed_to_cold_storage(store, JUNE_1)
    assert collect_column(store.cold_snapshots.read(), "snapshot_id") == [5000]

    ingest(
        make_df(
            spark, "search_responses", [make_response(1, 0, [make_priced_offer(40)])]
        ),
        store,
    )
    for source in (store, reader):
        first_id, second_id, new_id = sorted(
            collect_column(source.history().latest().snapshots, "snapshot_id")
        )
        assert (first_id, second_id) == (1, 2) and new_id > 5000
    trend = LivePriceTrend(store, tmp_path / "trend")
    trend.start(reader.stream("fare_snapshots")).awaitTermination()
    assert sorted(collect_column(trend.read(), "avg_price")) == [money(10), money(25)]


def test_compacted_date_partition_can_be_read_directly(spark, tables, output):
    compact_snapshots(tables.read("fare_snapshots"), output)
    partition_df = spark.read.parquet(
        f"{output.current().path}/fare_snapshots/collected_date={MORNING.date()}"
    )
    assert collect_sorted_rows(partition_df, "snapshot_id", "copies") == [
        (1, 2),
        (4, 1),
    ]


@pytest.fixture
def archive(spark, tmp_path):
    # Synthetic files, several of them intentionally malformed.
    contents = {
        "AAA_CCC_2026-06-01_20260329_013000.json": json.dumps(
            [make_priced_offer(5), 7], indent=2
        ).encode(),
        "Z+É_A%41_2026-06-01_20260120_070000.json": json.dumps(
            [make_priced_offer(6)], indent=2
        ).encode(),
        "AAA_CCC_2026-02-30_20260120_070000.json": b"[]",
        "Cut off (copy).json": b'[\n  {"price": "\xff',
        "Empty.json": b"",
        "ZZZ.json.bak": b"[1]",
    }
    folder = tmp_path / "raw files"
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    return read_archive_folder(spark, folder)


def test_raw_archive_scan_lists_json_files_with_metadata(archive):
    assert collect_sorted_rows(raw_archive_scan(archive)) == [
        ("AAA_CCC_2026-02-30_20260120_070000.json", None, None, None, None, 0),
        (
            "AAA_CCC_2026-06-01_20260329_013000.json",
            "AAA",
            "CCC",
            JUNE_1,
            datetime(2026, 3, 29, 1, 30),
            2,
        ),
        ("Cut off (copy).json", None, None, None, None, None),
        ("Empty.json", None, None, None, None, None),
        (
            "Z+É_A%41_2026-06-01_20260120_070000.json",
            "Z+É",
            "A%41",
            JUNE_1,
            datetime(2026, 1, 20, 7),
            1,
        ),
    ]


def test_reprocess_archive_quarantines_invalid_offers_and_unreadable_files(
    archive, output
):
    reprocess_archive(archive, output, MORNING)
    assert collect_sorted_rows(
        output.read("offers"), "outcome", "price_total", "reject_reason", "raw"
    ) == [
        ("empty", None, None, None),
        ("rejected", None, "structure", "7"),
        ("unreadable", None, None, ""),
        ("unreadable", None, None, '[\n  {"price": "�'),
        ("valid", money(5), None, None),
        ("valid", money(6), None, None),
    ]


def test_latest_raw_offers_selects_file_by_name_or_fetch_time(archive):
    assert collect_column(latest_raw_offers(archive, MORNING), "price_total") == [
        money(6)
    ]
    assert collect_column(
        latest_raw_offers(archive, MORNING, by_fetch_time=True), "price_total"
    ) == [money(5)]


def test_reads_watchlists_from_yaml(spark, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "summer.yaml").write_text("""
        routes:
          - {origin: AAA, destination: BBB, label: "To the coast"}
        departure_dates: ["2026-06-01", 2026-06-15]
        max_offers: 5
        """)
    plan = build_search_plan(read_watchlist_files(spark, tmp_path / "*.yaml"))
    assert collect_sorted_rows(plan.drop("watchlist_id")) == [
        (0, "AAA", "BBB", JUNE_1, 1, "ECONOMY", "GBP", False, 5),
        (1, "AAA", "BBB", date(2026, 6, 15), 1, "ECONOMY", "GBP", False, 5),
    ]


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("limits.csv", "route_key,threshold\nAAA-BBB,9.50\n"),
        ("limits.jsonl", '{"route_key": "AAA-BBB", "threshold": 9.5}'),
    ],
)
def test_read_table_supports_csv_and_jsonl(spark, tmp_path, name, text):
    (tmp_path / name).write_text(text)
    assert collect_sorted_rows(
        read_table(spark, "alert_thresholds", tmp_path / name)
    ) == [("AAA-BBB", money(9.5))]
