"""Tests for fares, trends, the dashboard and alerts on a ten-snapshot golden dataset with hand-computed results."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit, localtimestamp, when

from farelake.jobs.alerts import check_alerts, publish_alerts
from farelake.jobs.dashboard import refresh_dashboard, refresh_route_pages
from farelake.jobs.maintenance import upsert_cheapest_fares
from farelake.operators import alerts, dashboard, fares, trends
from tests.building import (
    JUNE_1,
    collect_column,
    config,
    make_df,
    history,
    money,
    route,
    collect_sorted_rows,
    make_snapshot,
    threshold,
)

EARLY = datetime(2026, 3, 1, 6, 0, 10)
SAME_MINUTE = datetime(2026, 3, 1, 6, 0, 40)
LATEST = datetime(2026, 3, 2, 18, 0, 25)
JUNE_15 = date(2026, 6, 15)


@pytest.fixture(scope="module")
def golden(spark):
    routes = [
        route(1, "HUB", "FAR"),
        route(2, "HUB", "DRY"),
        route(3, "HUB", "SUN"),
        route(4, "SUN", "HUB", False),
    ]
    configs = [
        config(1, 1),
        config(2, 1, departure_date=JUNE_15),
        config(3, 2),
        config(4, 3),
        config(5, 1, cabin="BUSINESS"),
        config(6, 4, currency="EUR"),
        config(7, 1, currency="EUR"),
    ]
    snapshots = [
        make_snapshot(1, 1, 450, EARLY),
        make_snapshot(2, 1, 520.01, SAME_MINUTE),
        make_snapshot(3, 1, 610, LATEST),
        make_snapshot(4, 5, 1900, LATEST),
        make_snapshot(5, 2, 499.99, LATEST, currency="USD"),
        make_snapshot(6, 3, 300, EARLY),
        make_snapshot(7, 3, None, LATEST),
        make_snapshot(8, 4, 80, LATEST),
        make_snapshot(9, 6, 149.99, EARLY),
        make_snapshot(10, 7, 700, LATEST),
    ]
    return history(spark, snapshots, configs, routes)


@pytest.fixture(scope="module")
def cheapest(golden):
    return fares.cheapest_by_route(golden)


@pytest.fixture(scope="module")
def thresholds(spark):
    rows = [
        threshold("HUB-FAR", 500),
        threshold("HUB-DRY", 300),
        threshold("SUN-HUB", 150),
    ]
    return make_df(spark, "alert_thresholds", rows)


def test_cheapest_aggregates_across_cabins_and_uses_requested_currency(cheapest):
    assert collect_sorted_rows(cheapest) == [
        ("HUB", "DRY", JUNE_1, "GBP", money(300), LATEST),
        ("HUB", "FAR", JUNE_1, "EUR", money(700), LATEST),
        ("HUB", "FAR", JUNE_1, "GBP", money(450), LATEST),
        ("HUB", "FAR", JUNE_15, "GBP", money(499.99), LATEST),
        ("HUB", "SUN", JUNE_1, "GBP", money(80), LATEST),
        ("SUN", "HUB", JUNE_1, "EUR", money(149.99), EARLY),
    ]


def test_latest_fares_are_ordered_by_price_with_nulls_last(golden):
    assert collect_column(fares.latest_fares(golden), "price_total") == [
        *map(money, [80, 499.99, 610, 700, 1900, None])
    ]
    route_fares_df = fares.route_fares(golden, "HUB", "FAR")
    assert collect_column(route_fares_df, "price_total") == [
        *map(money, [499.99, 610, 700, 1900])
    ]
    assert fares.route_fares(golden, "SUN", "HUB").isEmpty()


def test_unmatched_snapshot_still_sets_latest_collection_time(spark):
    assert fares.latest_fares(
        history(
            spark, [make_snapshot(1, 1, 10, EARLY), make_snapshot(2, 99, 10, LATEST)]
        )
    ).isEmpty()


@pytest.mark.parametrize("filter_limit", [1000, 1])
def test_price_trend_groups_by_minute_regardless_of_filter_limit(
    golden, monkeypatch, filter_limit
):
    monkeypatch.setattr("farelake.history.MAX_FILTER_IDS", filter_limit)
    assert list(
        map(tuple, trends.price_trend(golden, "HUB", "FAR", "2026-06-01").collect())
    ) == [
        (datetime(2026, 3, 1, 6, 0), money(450), money(485.01)),
        (datetime(2026, 3, 2, 18, 0), money(610), money(1070)),
    ]


def test_chartable_trends_require_at_least_two_points(golden):
    assert collect_sorted_rows(
        trends.chartable_trends(golden), "destination_iata", "min_price"
    ) == [
        ("DRY", money(300)),
        ("DRY", None),
        ("FAR", money(450)),
        ("FAR", money(610)),
    ]


def test_daily_trend(golden):
    daily_df = trends.compute_daily_price_trend(golden).where(
        col("destination_iata") == "FAR"
    )
    assert collect_sorted_rows(
        daily_df, "collected_date", "min_price", "avg_price", "max_price"
    ) == [
        (date(2026, 3, 1), money(450), money(485.01), money(520.01)),
        (date(2026, 3, 2), money(499.99), money(927.50), money(1900)),
    ]


def test_mean_just_below_half_cent_rounds_down(spark):
    price = (
        when(col("id") < 1_500_000, money(100.01))
        .otherwise(money(100))
        .cast("decimal(12,2)")
    )
    base_history = history(spark, [make_snapshot(1, 1, 0)])
    snapshots_df = spark.range(3_000_001).select(
        lit(1).alias("search_id"),
        price.alias("price_total"),
        localtimestamp().alias("collected_at"),
    )
    daily_df = trends.compute_daily_price_trend(
        type(base_history)(snapshots_df, base_history.configs, base_history.routes)
    )
    assert collect_column(daily_df, "avg_price") == [money(100)]


def test_headline_uses_first_route_and_best_fare_uses_lowest_price(cheapest):
    assert collect_sorted_rows(dashboard.get_headline_fare(cheapest)) == [
        ("Best Fare HUB to DRY", "GBP 300.00")
    ]
    assert collect_sorted_rows(
        fares.get_best_fare(cheapest), "destination_iata", "cheapest_price"
    ) == [("SUN", money(80))]


def test_refresh_replaces_all_dashboard_tables(spark, golden, output):
    refresh_dashboard(history(spark, [make_snapshot(1, 1, 1234.5)]), output)
    assert collect_column(output.read("overview"), "headline_value") == ["GBP 1234.50"]

    refresh_dashboard(golden, output)
    assert collect_sorted_rows(output.read("overview")) == [
        (4, 10, LATEST, 6, 6, "Best Fare HUB to DRY", "GBP 300.00")
    ]
    cheapest_df = output.read("cheapest_by_route")
    latest_df = output.read("latest_fares")
    assert (cheapest_df.count(), latest_df.count()) == (6, 6)
    assert cheapest_df.columns == [
        "Origin",
        "Destination",
        "Departure",
        "Currency",
        "Cheapest",
        "Last Checked",
    ]
    assert latest_df.columns[3:] == [
        "Carrier",
        "Stops",
        "Duration min",
        "Price",
        "Currency",
        "Dep Time",
        "Arr Time",
    ]


def test_route_pages(golden, output):
    refresh_route_pages(golden, output)
    options = collect_sorted_rows(
        output.read("route_options"), "option_pos", "route_label"
    )
    assert options == [(1, "HUB to SUN"), (2, "HUB to FAR"), (3, "HUB to DRY")]
    dates_df = output.read("departure_dates").where(col("destination_iata") == "FAR")
    assert collect_sorted_rows(dates_df, "date_pos", "date_label") == [
        (1, "2026-06-01"),
        (2, "2026-06-15"),
    ]
    assert output.read("route_fares").count() == 6
    assert output.read("route_fares").columns[3:] == [
        "Carrier",
        "Stops",
        "Duration min",
        "Price",
        "Currency",
    ]
    assert set(collect_column(output.read("trends"), "route_label")) == {
        "HUB to FAR",
        "HUB to DRY",
    }


def test_out_of_order_and_replayed_upserts_match_full_recompute(
    golden, cheapest, output
):
    is_old = col("snapshot_id") < 4
    for batch_filter in (~is_old, is_old, ~is_old):
        merged_df = upsert_cheapest_fares(golden.where(batch_filter), output)
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(cheapest)


def test_thresholds_are_strict_directional_and_ignore_currency(cheapest, thresholds):
    assert collect_sorted_rows(
        alerts.fare_alerts(cheapest, thresholds), *alerts.ALERT_KEY
    ) == [
        ("HUB-FAR", JUNE_1, "GBP"),
        ("HUB-FAR", JUNE_15, "GBP"),
        ("SUN-HUB", JUNE_1, "EUR"),
    ]
    assert collect_sorted_rows(alerts.summarize_alerts(cheapest, thresholds)) == [
        (6, 3, "triggered")
    ]
    assert collect_sorted_rows(
        alerts.summarize_alerts(cheapest, thresholds.limit(0))
    ) == [(6, 0, "none_triggered")]


def test_current_alerts_only_include_fares_still_available(golden, thresholds):
    assert collect_column(
        alerts.current_fare_alerts(golden, thresholds), "snapshot_id"
    ) == [5]


def test_publish_alerts_is_idempotent_per_check_time(cheapest, thresholds, store):
    for now in (LATEST, LATEST.replace(tzinfo=UTC), LATEST + timedelta(hours=1)):
        assert (
            publish_alerts(cheapest, thresholds, store.outbox, now).messages.count()
            == 6
        )
    assert store.outbox.read().count() == 12


def test_custom_channel_only_requires_message_template(cheapest, thresholds):
    alerts_df = alerts.fare_alerts(cheapest, thresholds).where(col("currency") == "EUR")
    channels = {
        "sms": "{{{now:%H:%M}}} {route} on {departure_date}: {price} < {threshold}"
    }
    now = datetime(2026, 3, 3, 9, 30, tzinfo=timezone(timedelta(hours=2)))
    assert collect_sorted_rows(
        alerts.alert_messages(alerts_df, now, channels), "channel", "message"
    ) == [("sms", "{07:30} SUN-HUB on 2026-06-01: EUR 149.99 < EUR 150.00")]
    assert alerts.alert_messages(alerts_df, now, {}).isEmpty()
    with pytest.raises(ValueError, match="'airline'"):
        alerts.alert_messages(alerts_df, now, {"sms": "{airline}"})


def test_empty_store_reports_no_data(store, thresholds):
    report = check_alerts(store, thresholds, LATEST)
    assert collect_sorted_rows(report.summary) == [(0, 0, "no_data")]
    assert report.messages.isEmpty()
