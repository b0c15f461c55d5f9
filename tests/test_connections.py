"""Edge-case tests for self-transfers and multi-ticket chains."""

from datetime import datetime, timedelta

from farelake.operators.chains import find_cheapest_ticket_chains
from farelake.operators.transfers import self_transfer_fares
from tests.building import (
    config,
    history,
    money,
    route,
    collect_sorted_rows,
    make_snapshot,
)

MICROSECOND = timedelta(microseconds=1)


def make_route_network(spark, airport_pairs, snapshots):
    routes = [route(route_id, *pair) for route_id, pair in enumerate(airport_pairs)]
    return history(
        spark,
        snapshots,
        [config(route_id, route_id) for route_id in range(len(airport_pairs))],
        routes,
    )


def test_transfer_requires_2_to_24_hour_layover_for_any_arrival_time(spark):
    min_layover = timedelta(hours=2)
    max_layover = timedelta(hours=24)
    layover_cases = {
        min_layover - MICROSECOND: False,
        min_layover: True,
        max_layover: True,
        max_layover + MICROSECOND: False,
    }
    arrival_times = [
        datetime(2026, 3, 28) + timedelta(hours=hour) for hour in range(30)
    ] + [datetime(1969, 12, 31)]
    airport_pairs, snapshots, expected = [], [], []
    for arrival_time in arrival_times:
        for layover, is_valid in layover_cases.items():
            first_id = len(airport_pairs)
            origin, hub, destination = (f"{airport}{first_id}" for airport in "ABC")
            airport_pairs += [(origin, hub), (hub, destination), (origin, destination)]
            snapshots.append(
                make_snapshot(first_id, first_id, 10, arrival_time=arrival_time)
            )
            snapshots.append(
                make_snapshot(
                    first_id + 1, first_id + 1, 5, departure_time=arrival_time + layover
                )
            )
            expected += [(first_id, first_id + 1, money(15), None)] * is_valid

    transfers_df = self_transfer_fares(
        make_route_network(spark, airport_pairs, snapshots)
    )
    assert (
        collect_sorted_rows(
            transfers_df,
            "first_snapshot_id",
            "second_snapshot_id",
            "total_price",
            "through_price",
        )
        == expected
    )


def test_finds_long_chains_and_breaks_ties_by_fewest_tickets(spark):
    airports = "ABCDEFGHIJKL"
    prices = {
        **{pair: 1 for pair in zip(airports, airports[1:])},
        ("L", "A"): 1,
        ("A", "C"): 2,
        ("A", "K"): 50,
    }
    snapshots = [
        make_snapshot(index, index, price)
        for index, price in enumerate(prices.values())
    ]
    chains_df = find_cheapest_ticket_chains(
        make_route_network(spark, list(prices), snapshots), starts=1
    )
    assert collect_sorted_rows(chains_df) == [
        (
            "A",
            destination,
            money(price),
            max(price - 1, 1),
            money(prices.get(("A", destination))),
        )
        for price, destination in enumerate(airports[1:], start=1)
    ]
