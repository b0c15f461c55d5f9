"""Report tests on small tables with hand-computed expected rows. Airports, airlines and prices are synthetic."""

from datetime import datetime, timedelta

import pytest

from farelake.plans.catalog import all_plans
from tests.building import (
    FIRST_SEGMENT_PATH,
    JUNE_1,
    LAST_SEGMENT_PATH,
    MORNING,
    REQUEST,
    config,
    money,
    offer,
    make_response,
    route,
    collect_sorted_rows,
    make_snapshot,
    threshold,
    watchlist,
    write_tables,
)

PLANS = all_plans()
TRIP = ([("AAA", "CCC")], ["2026-06-01"])


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a plan on the given tables. By default, searches 1 and 2 are AAA to CCC on 1 June."""

    def run_plan(name, *columns, **tables):
        defaults = {
            "routes": [route(1, "AAA", "CCC")],
            "search_configs": [config(1, 1), config(2, 1)],
        }
        return collect_sorted_rows(
            PLANS[name](spark, write_tables(tmp_path, **defaults | tables)), *columns
        )

    return run_plan


def at(days):
    return MORNING + timedelta(days=days)


def june(day):
    return JUNE_1 + timedelta(days=day - 1)


def prices(*rows):
    """Build snapshots with IDs starting at 1 from (search ID, collection day, price[, field overrides]) tuples."""
    return [
        make_snapshot(n, search_id, price, at(day), **dict(*overrides))
        for n, (search_id, day, price, *overrides) in enumerate(rows, 1)
    ]


def make_price_series(search_id, *daily_prices):
    return [(search_id, day, price) for day, price in enumerate(daily_prices)]


def make_flight(carrier):
    return {
        "carrier_code": carrier,
        "departure_time": datetime(2026, 6, 1, 8),
        "arrival_time": datetime(2026, 6, 1, 9),
    }


def feed(*stop_counts):
    return [
        {"feed_pos": 10 * index, **REQUEST, "stops": stops}
        for index, stops in enumerate(stop_counts)
    ]


def test_watchlist_defaults(run):
    watchlists = [
        watchlist(1, None, None),
        watchlist(
            2, *TRIP, adults=0, cabin="", currency="eur", non_stop=True, max_offers=0
        ),
    ]
    assert run("watchlist_defaults", watchlists=watchlists) == [
        (1, 1, "ECONOMY", "GBP", False, 10),
        (2, 0, "", "eur", True, 0),
    ]


def test_search_requests(run):
    watchlists = [
        watchlist(
            1, [None, (" aa", "CCC")], ["2026-02-30", "2026-06-01"], non_stop=True
        ),
        watchlist(2, *TRIP),
    ]
    assert run("search_requests", watchlists=watchlists) == [
        (1, 3, " aa", "CCC", "2026-06-01", 1, "ECONOMY", "GBP", "true", 10),
        (2, 0, "AAA", "CCC", "2026-06-01", 1, "ECONOMY", "GBP", "false", 10),
    ]


def test_offer_cap(run):
    watchlists = [watchlist(n, *TRIP, max_offers=n) for n in (1, 2)] + [
        watchlist(3, *TRIP, non_stop=True, max_offers=1)
    ]
    actual = run(
        "offer_cap",
        "non_stop",
        "offer_pos",
        "feed_pos",
        watchlists=watchlists,
        offer_feed=feed(1, None, 0, 0),
    )
    assert actual == [(False, 0, 0), (False, 1, 10), (True, 0, 20)]


def test_offer_availability(run):
    settings = [
        {"max_offers": 2},
        {"max_offers": -1},
        {"non_stop": True},
        {"cabin": "economy"},
    ]
    watchlists = [
        watchlist(watchlist_id, *TRIP, **overrides)
        for watchlist_id, overrides in enumerate(settings)
    ]
    actual = run(
        "offer_availability", watchlists=watchlists, offer_feed=feed(0, 1, None)
    )
    assert actual == [
        (0, 0, 3, 2, 1),
        (1, 0, 3, 0, 3),
        (2, 0, 1, 1, 0),
        (3, 0, 0, 0, 0),
    ]


def test_watchlist_validation(run):
    watchlists = [
        watchlist(1, *TRIP, adults=1, max_offers=1, cabin="x" * 20),
        watchlist(2, [], None, adults=0, max_offers=0, cabin="x" * 21, currency="EURO"),
        watchlist(
            3,
            [("aaa", "CCC"), None, None, ("aaa", "CCC")],
            ["2026-6-1", "2026-06-01", "2026-6-1"],
        ),
    ]
    setting_errors = [
        "bad_adults",
        "bad_cabin",
        "bad_currency",
        "bad_max_offers",
        "no_dates",
        "no_routes",
    ]
    assert run("watchlist_validation", watchlists=watchlists) == [
        *((2, error, -1) for error in setting_errors),
        *((3, "bad_date", position) for position in (0, 2)),
        *((3, "bad_route", position) for position in range(4)),
        (3, "repeated_date", 2),
        (3, "repeated_route", 3),
    ]


def test_watchlist_coverage(run):
    actual = run(
        "watchlist_coverage",
        watchlists=[watchlist(1, TRIP[0], ["2026-06-01", "2026-06-02", "2026-06-03"])],
        search_configs=[
            config(1, 1),
            config(2, 1),
            config(3, 1, departure_date=june(2)),
        ],
        fare_snapshots=prices((1, 0, 10), (2, 1, None), (3, 0, 10)),
    )
    assert actual == [
        (1, 0, 2, at(1), "current"),
        (1, 1, 1, at(0), "stale"),
        (1, 2, 0, None, "never"),
    ]


def test_offer_request_mismatches(run):
    offers = [
        offer(
            {
                (*FIRST_SEGMENT_PATH, "departure", "iataCode"): "aaa",
                ("price", "currency"): "EUR",
            }
        ),
        offer(
            {
                (*LAST_SEGMENT_PATH, "arrival", "iataCode"): None,
                (*FIRST_SEGMENT_PATH, "departure", "at"): "2026-06-02T00:10+02:00",
            }
        ),
        {"price": None},
    ]
    nonstop_response = make_response(1, 1, [offer()], non_stop=True)
    actual = run(
        "offer_request_mismatches",
        search_responses=[
            make_response(1, 0, offers),
            nonstop_response,
            nonstop_response,
        ],
    )
    assert actual == [("AAA", "CCC", 3, 1, 0, 1, 1, 1)]


def test_run_health(run):
    def make_ingest_run(run_id, day, duration_seconds, status, row_count):
        finished_at = (
            None
            if duration_seconds is None
            else at(day) + timedelta(seconds=duration_seconds)
        )
        return {
            "run_id": run_id,
            "started_at": at(day),
            "finished_at": finished_at,
            "status": status,
            "rows_inserted": row_count,
        }

    runs = [
        make_ingest_run(1, 0, 0, "success", 5),
        make_ingest_run(2, 0, 2.5, "Error", None),
        make_ingest_run(3, 0, -1, "no_data", 0),
    ]
    assert run(
        "run_health", ingest_runs=[*runs, make_ingest_run(4, 1, None, "error", None)]
    ) == [
        (at(0).date(), 3, 1, 1, 0, 5, 1.25, 2.5),
        (at(1).date(), 1, 0, 0, 1, 0, None, None),
    ]


def test_fare_facts(run):
    actual = run(
        "fare_facts",
        *("snapshot_id", "origin_iata", "currency", "offer_currency", "price_total"),
        routes=[route(1, "AAA", "CCC", is_active=False)],
        search_configs=[config(1, 1), config(2, route_id=9)],
        fare_snapshots=prices(
            (1, 0, None, {"currency": "EUR"}),
            (1, 0, 5),
            (1, 0, 5),
            (2, 0, 5),
            (3, 0, 5),
        ),
    )
    assert actual == [
        (1, "AAA", "GBP", "EUR", None),
        (2, "AAA", "GBP", None, 5),
        (3, "AAA", "GBP", None, 5),
    ]


def test_threshold_lookup(run):
    actual = run(
        "threshold_lookup",
        routes=[route(1, "AAA", "CCC"), route(2, "CCC", "AAA")],
        search_configs=[
            config(1, 1),
            config(2, 1, currency="EUR"),
            config(3, 1, currency="USD"),
            config(4, 2),
        ],
        fare_snapshots=prices(
            *make_price_series(1, 99.99, 150), (2, 0, None), (3, 0, 100), (4, 0, 1)
        ),
        alert_thresholds=[threshold("AAA-CCC", 100), threshold("CCC-AAA", None)],
    )
    assert [row[2:] for row in actual] == [
        ("EUR", None, 100, None),
        ("GBP", money(99.99), 100, money(-0.01)),
        ("USD", 100, 100, 0),
    ]


def test_threshold_coverage(run):
    thresholds = [
        threshold(key, 1) for key in ("AAA-CCC", " aaa-ccc ", "CCC-AAA", "ccc-aaa")
    ] + [threshold("AAA-DDD", None)]
    routes = [route(1, "AAA", "CCC"), route(2, "AAA", "DDD"), route(3, "AAA", "EEE")]
    assert dict(
        run(
            "threshold_coverage",
            "route_key",
            "state",
            routes=routes,
            alert_thresholds=thresholds,
        )
    ) == {
        "AAA-CCC": "watched",
        "AAA-DDD": "unwatched",
        "AAA-EEE": "unwatched",
        " aaa-ccc ": "misspelt",
        "CCC-AAA": "reversed",
        "ccc-aaa": "unknown",
    }


def test_below_threshold_spells(run):
    snapshots = prices(*make_price_series(1, 90, None, 120, 100, 99), (2, 2, 80))
    actual = run(
        "below_threshold_spells",
        fare_snapshots=snapshots,
        alert_thresholds=[threshold("AAA-CCC", 100)],
    )
    assert [row[3:] for row in actual] == [
        (at(0), at(2), at(3), 2, 80, 100),
        (at(4), at(4), None, 1, 99, 100),
    ]


def test_record_lows(run):
    snapshots = prices(
        *reversed(make_price_series(1, 50, 60, 50, None, 40, 40)),
        (1, 5.25, 0),
        (2, 0, 1),
    )
    assert run("record_lows", fare_snapshots=snapshots) == [
        (1, at(4), 40, 50, at(0)),
        (1, at(5.25), 0, 40, at(4)),
    ]


def test_current_versus_lowest(run):
    tied_rows = [
        (1, 1, 10, make_flight("Q1")),
        (1, 0, 10, make_flight("Q3")),
        (1, 0, 10, make_flight("Q2")),
    ]
    snapshots = prices(*tied_rows, (1, 2, 30), (1, 2, 25), (1, 3, None), (2, 0, None))
    assert run("current_versus_lowest", fare_snapshots=snapshots) == [
        (1, at(2), 25, at(0), 10, "Q3", 15)
    ]


def test_biggest_price_drops(run):
    lows_by_search = {
        1: (100, None, 50),
        2: (1, 20, 10),
        3: (9, 40, 10),
        4: (9, 9, 0),
        5: (9, 9, 9),
        6: (9, 1, None),
    }
    actual = run(
        "biggest_price_drops",
        *("drop_rank", "search_id", "previous_price", "price_ratio"),
        search_configs=[config(search_id, 1) for search_id in lows_by_search],
        fare_snapshots=prices(
            *(
                row
                for search_id, daily_prices in lows_by_search.items()
                for row in make_price_series(search_id, *daily_prices)
            )
        ),
    )
    assert actual == [(1, 3, 40, 0.25), (2, 1, 100, 0.5), (3, 2, 20, 0.5)]


def test_filled_daily_lows(run):
    actual = run(
        "filled_daily_lows",
        fare_snapshots=prices(
            *make_price_series(1, None, 30, None, None, 40, None), (1, 1.5, 20)
        ),
    )
    assert actual == [
        (1, at(day).date(), *values)
        for day, values in enumerate([(20, 0), (20, 1), (20, 2), (40, 0)], 1)
    ]


def test_rolling_price_trend(run):
    actual = run(
        "rolling_price_trend",
        fare_snapshots=prices((1, 0, 10), (1, 0, 99), (1, 6, 10.01), (1, 7, 30)),
    )
    assert [row[3:] for row in actual] == [
        (1, 10, 10, 10),
        (2, 10, money(10.01), money(10.01)),
        (2, money(10.01), money(20.01), 30),
    ]


def test_price_outliers(run):
    snapshots = prices(
        *make_price_series(1, 29.99, 30, 270, 270.01, *[90] * 16),
        *make_price_series(2, 1, None, *[90] * 18),
    )
    actual = run(
        "price_outliers",
        "snapshot_id",
        "median_price",
        "direction",
        fare_snapshots=snapshots,
    )
    assert actual == [(1, 90, "low"), (4, 90, "high")]


def test_price_spells(run):
    observations = [
        (*row, make_flight("Q1"))
        for row in [*make_price_series(1, 10, None, 10, 20, 10), (1, 0, 99)]
    ]
    actual = run(
        "price_spells",
        fare_snapshots=prices(*observations, (1, 1, 5, make_flight(None))),
    )
    assert [row[4:] for row in actual] == [
        (at(0), at(3), at(2), 10, 2),
        (at(3), at(4), at(3), 20, 1),
        (at(4), None, at(4), 10, 1),
    ]


def test_flight_churn(run):
    offers_by_day = {
        0: {"A": 10, "B": 10, "C": 10, "D": 10},
        5: {"A": 9, "B": 11, "C": 10, "E": 10},
        6: {"D": 10, "A": None},
    }
    observations = [
        (1, day, price, make_flight(carrier))
        for day, offers in offers_by_day.items()
        for carrier, price in offers.items()
    ]
    actual = run("flight_churn", fare_snapshots=prices(*observations, *observations))
    assert actual == [
        (1, at(5), at(0), 1, 1, 1, 1, 1),
        (1, at(6), at(5), 1, 4, 0, 0, 0),
    ]


def test_cheapest_offers_per_search(run):
    latest_rows = [
        (1, 1, price, {"stops": stops})
        for price, stops in [(10, None), (10, 2), (10, 2), (9, 3), (None, 0)]
    ]
    snapshots = prices(
        *latest_rows, (1, 0, 1), *make_price_series(2, 5, None), (3, 0, 7)
    )
    actual = run(
        "cheapest_offers_per_search",
        "search_id",
        "offer_rank",
        "snapshot_id",
        fare_snapshots=snapshots,
    )
    assert actual == [(1, 1, 4), (1, 2, 2), (1, 3, 3), (3, 1, 9)]


def test_undominated_offers(run):
    offers = [
        (100, 60, 1),
        (100, 60, 1),
        (100, 61, 1),
        (100, 60, 2),
        (90, 90, 2),
        (200, 90, 0),
        (1, 0, 0),
        (1, 1, None),
    ]
    latest_rows = [
        (1, 1, price, {"duration_minutes": minutes, "stops": stops})
        for price, minutes, stops in offers
    ]
    snapshots = prices(*latest_rows, (1, 0, 1, {"duration_minutes": 1, "stops": 0}))
    assert run("undominated_offers", "snapshot_id", fare_snapshots=snapshots) == [
        (1,),
        (2,),
        (5,),
        (6,),
    ]


def test_flexible_date_fares(run):
    price_by_day = {1: 50, 3: 90, 4: 70, 5: 50, 8: 60, 9: 0, 12: 10}
    actual = run(
        "flexible_date_fares",
        *("departure_date", "best_date", "saving"),
        search_configs=[
            config(day, 1, departure_date=june(day)) for day in price_by_day
        ],
        fare_snapshots=prices(
            *((day, 0, price) for day, price in price_by_day.items())
        ),
    )
    expected = [(1, 1, 0), (3, 1, 40), (4, 5, 20), (5, 5, 0), (8, 5, 10), (12, 12, 0)]
    assert actual == [
        (june(day), june(best_day), saving) for day, best_day, saving in expected
    ]


def test_round_trip_fares(run):
    return_prices = {1: 1, 2: 40, 30: 30, 31: 30, 32: 2}
    actual = run(
        "round_trip_fares",
        *("origin_iata", "departure_date", "return_date", "total_price"),
        routes=[route(1, "AAA", "CCC"), route(2, "CCC", "AAA")],
        search_configs=[
            *(config(day, 2, departure_date=june(day)) for day in return_prices),
            *(config(100 + day, 1, departure_date=june(day)) for day in (1, 2)),
            config(200, 1, adults=2),
        ],
        fare_snapshots=prices(
            *((day, 0, price) for day, price in return_prices.items()),
            (101, 0, 100),
            (102, 0, 200),
            (200, 0, 5),
        ),
    )
    assert actual == [
        ("AAA", june(1), june(30), 130),
        ("AAA", june(2), june(32), 202),
        ("CCC", june(1), june(2), 201),
    ]


def test_booking_curve(run):
    actual = run(
        "booking_curve",
        search_configs=[
            config(1, 1, adults=2, departure_date=at(7).date()),
            config(2, 1, adults=0),
        ],
        fare_snapshots=prices(
            (1, 0, 100),
            (1, 0, 0),
            (1, 1, 50),
            (1, 1.5, 70),
            (1, 7, 81),
            (1, 8, 2),
            (2, 0, 9),
        ),
    )
    assert [row[4:] for row in actual] == [(0, 2, 25, 32.75), (1, 1, 50, 50)]


def test_carrier_comparison(run):
    offers = [
        (0, "A", 100),
        (0, "A", 300),
        (0, "a", 100),
        (1, "A", 150),
        (1, "a", 100),
        (2, "A", 7),
        (2, None, 1),
        (2, "a", 0),
    ]
    actual = run(
        "carrier_comparison",
        fare_snapshots=prices(
            *((1, day, price, make_flight(carrier)) for day, carrier, price in offers)
        ),
    )
    assert [row[2:] for row in actual] == [
        ("A", 3, 2, pytest.approx(3.5 / 3)),
        ("a", 2, 2, 1),
    ]


def test_nonstop_premium(run):
    offers = [
        (0, 0, 50),
        (0, 0, 70),
        (0, 2, 100),
        (1, 0, 80),
        (1, 1, 80),
        (2, 0, 9),
        (2, None, 9),
        (2, 1, 0),
    ]
    snapshots = prices(
        *((1, day, price, {"stops": stops}) for day, stops, price in offers)
    )
    assert run("nonstop_premium", fare_snapshots=snapshots) == [
        ("AAA", "CCC", "ECONOMY", 2, 1, 0.75)
    ]


def test_fare_index(run):
    actual = run(
        "fare_index",
        fare_snapshots=prices(
            *make_price_series(1, 10, 80, 0, 40, 10), *make_price_series(2, 100, 50)
        ),
    )
    assert [row[1:3] for row in actual] == [(at(1).date(), 2), (at(4).date(), 1)]
    assert [value for row in actual for value in row[3:]] == pytest.approx(
        [2, 200, 0.25, 50]
    )


def test_fare_rollup(run):
    actual = run(
        "fare_rollup",
        search_configs=[config(1, 1), config(2, 1, departure_date=june(31))],
        fare_snapshots=prices(
            (1, 0, 10, make_flight("A")),
            (1, 0, 10.01, make_flight("a")),
            (2, 0, None, make_flight("A")),
            (9, 0, 1),
        ),
    )
    price_stats = (10, money(10.01), money(10.01))
    assert actual == [
        ("currency", "GBP", "*", "*", "*", 3, 2, 2, *price_stats),
        ("month", "GBP", "AAA", "CCC", "2026-06", 2, 1, 2, *price_stats),
        ("month", "GBP", "AAA", "CCC", "2026-07", 1, 1, 1, None, None, None),
        ("origin", "GBP", "AAA", "*", "*", 3, 2, 2, *price_stats),
        ("route", "GBP", "AAA", "CCC", "*", 3, 2, 2, *price_stats),
    ]


def test_busiest_routes(run):
    actual = run(
        "busiest_routes",
        routes=[
            route(1, "AAA", "BBB"),
            route(2, "AAA", "CCC", is_active=False),
            route(3, "AAA", "DDD"),
        ],
        search_configs=[config(search_id, search_id) for search_id in (1, 2, 3)],
        fare_snapshots=prices(
            *[(1, 0, 5)] * 1995, *[(2, 0, None)] * 4, (3, 0, 5), (9, 0, 5)
        ),
    )
    assert actual == [("AAA", "BBB", 1995, 2000), ("AAA", "CCC", 4, 2000)]


def test_search_retry_plan(run):
    responses = [
        *(
            make_response(1, 0, [], adults=4),
            make_response(1, 1, error="refused"),
            make_response(1, 2, [], adults=2),
        ),
        *(
            make_response(1, 3, [], adults=3),
            make_response(2, 0, [], adults=3),
            make_response(3, 0, [], adults=2, collected_at=at(-1)),
        ),
        *[make_response(4, 0, body="<html>", collected_at=at(1), fetched_at=at(1))] * 2,
    ]
    columns = ("adults", "lost_searches", "failed_searches", "lost_since", "last_error")
    actual = run("search_retry_plan", *columns, search_responses=responses)
    assert actual == [(1, 2, 2, at(0), "unreadable response"), (2, 1, 0, at(0), None)]


def test_watchlist_report(run):
    actual = run(
        "watchlist_report",
        *(
            "plan_pos",
            "checked_at",
            "price_total",
            "carrier_code",
            "price_change",
            "lowest_price",
            "below_threshold",
        ),
        watchlists=[watchlist(1, TRIP[0], ["2026-06-01", "2026-06-02"])],
        fare_snapshots=prices(
            *make_price_series(1, 0, 120),
            (2, 2, 99, make_flight("B")),
            (1, 2, 99, make_flight("A")),
            (1, 3, None),
        ),
        alert_thresholds=[threshold("AAA-CCC", 100)],
    )
    assert actual == [
        (0, at(2), 99, "B", -21, 0, True),
        (1, None, None, None, None, None, False),
    ]
