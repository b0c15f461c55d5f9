"""Tests for data quality checks on tables that violate the store's constraints."""

from datetime import timedelta

from pyspark.sql.functions import col

from farelake.operators.quality import constraint_violations, reconcile_runs
from tests.building import (
    MORNING,
    config,
    make_df,
    route,
    collect_sorted_rows,
    make_snapshot,
)


def test_detects_violations_of_every_constraint_type(spark):
    routes = [
        route(1, "AAA", "BBB"),
        route(1, "AAA", "BBB"),
        route(2, "ÅÄÖ", "BBB "),
        route(None, None, "BBB"),
    ]
    snapshots = [
        make_snapshot(1, 1, 5),
        make_snapshot(2, 7, 5),
        make_snapshot(3, 7, 5),
        make_snapshot(None, None, 5),
        make_snapshot(None, 1, 5),
    ]
    wrong_precision_price = col("price_total").cast("decimal(14,4)")
    tables = {
        "routes": make_df(spark, "routes", routes),
        "search_configs": make_df(
            spark, "search_configs", [config(1, 1), config(2, 9), config(3, None)]
        ),
        "fare_snapshots": make_df(spark, "fare_snapshots", snapshots).withColumn(
            "price_total", wrong_precision_price
        ),
        "ingest_runs": make_df(
            spark, "ingest_runs", [{"run_id": 1, "started_at": MORNING}]
        ).drop("status"),
    }
    assert collect_sorted_rows(
        constraint_violations(tables).where("violations > 0")
    ) == [
        ("fare_snapshots", "foreign_key", "search_id", 2),
        ("fare_snapshots", "not_null", "search_id", 1),
        ("fare_snapshots", "not_null", "snapshot_id", 2),
        ("fare_snapshots", "type", "price_total", 5),
        ("ingest_runs", "not_null", "status", 1),
        ("ingest_runs", "type", "status", 1),
        ("routes", "length", "destination_iata", 1),
        ("routes", "not_null", "origin_iata", 1),
        ("routes", "not_null", "route_id", 1),
        ("routes", "primary_key", "route_id", 2),
        ("routes", "unique", "origin_iata,destination_iata", 2),
        ("search_configs", "foreign_key", "route_id", 1),
        ("search_configs", "not_null", "route_id", 1),
    ]


def test_reconciliation_reports_every_verdict(spark):
    timestamps = [MORNING + timedelta(microseconds=i) for i in range(5)]
    logged_runs = [
        (1, "success", 1),
        (2, "error", 0),
        (3, "success", None),
        (4, "error", 2),
    ]
    runs = [
        {"started_at": timestamps[i], "status": status, "rows_inserted": row_count}
        for i, status, row_count in logged_runs
    ]
    snapshots = [
        make_snapshot(i, 1, 5, timestamp) for i, timestamp in enumerate(timestamps)
    ]
    reconciliation_df = reconcile_runs(
        make_df(spark, "ingest_runs", runs), make_df(spark, "fare_snapshots", snapshots)
    )
    assert collect_sorted_rows(reconciliation_df, "collected_at", "verdict") == list(
        zip(timestamps, ["no_run", "ok", "partial_runs", "mismatch", "mismatch"])
    )
