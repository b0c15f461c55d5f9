"""Property-based and fuzz tests. The offers and response bodies are synthetic and randomly corrupted."""

import json
from datetime import timedelta
from random import Random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from farelake.operators.fares import cheapest_by_route, merge_cheapest
from farelake.operators.responses import parse_responses
from farelake.operators.trends import chartable_trends
from farelake.plans import offers
from farelake.plans.catalog import get_reference_sql
from tests.building import (
    BASE_OFFER,
    MISSING,
    MORNING,
    config,
    make_df,
    history,
    offer,
    make_response,
    collect_sorted_rows,
    make_snapshot,
    write_tables,
)
from tests.comparing import assert_matches_sql

EDGE_CASE_VALUES = [
    MISSING,
    None,
    True,
    0,
    -1.5,
    "",
    "7",
    "BBB",
    "PT1H",
    "2026-06-01T10:00",
    [],
    [None],
    ["Q1"],
    {},
]


def get_nested_paths(value, path=()):
    children = (
        value.items()
        if isinstance(value, dict)
        else enumerate(value) if isinstance(value, list) else ()
    )
    return [
        nested_path
        for key, child in children
        for nested_path in [(*path, key), *get_nested_paths(child, (*path, key))]
    ]


def test_mutated_offers_match_reference_sql(spark, tmp_path):
    mutated_offers = [
        offer({path: value})
        for path in get_nested_paths(BASE_OFFER)
        for value in EDGE_CASE_VALUES
    ]
    folder = write_tables(
        tmp_path, search_responses=[make_response(1, 0, mutated_offers)]
    )
    results = {}
    for plan in (
        offers.normalize_offers,
        offers.rejected_offers,
        offers.offer_layovers,
        offers.response_offers,
    ):
        results[plan] = plan(spark, folder)
        assert_matches_sql(results[plan], get_reference_sql(plan), folder)
    assert results[offers.normalize_offers].count() + results[
        offers.rejected_offers
    ].count() == len(mutated_offers)


def test_corrupted_body_parses_iff_it_is_a_valid_json_object(spark):
    rng = Random(5)
    valid_body = '{"meta": {"n": -1.5e2}, "data": [{"a": [10, null]}, "x\\n", true]}'

    def make_corrupted_body():
        start = rng.randrange(len(valid_body) + 1)
        noise = "".join(rng.choices("{}[]\",:0.\\' \n/\ufeff", k=rng.randrange(3)))
        return (
            valid_body[:start]
            + noise
            + valid_body[start + rng.choice([0, 0, 1, 2, 99]) :]
        )

    def get_expected_result(body):
        try:
            data = json.loads(body).get("data")
        except (ValueError, AttributeError):
            return "unreadable response", None
        return None, data if isinstance(data, list) and data else None

    bodies = [make_corrupted_body() for _ in range(4000)]
    parsed_df = parse_responses(
        make_df(
            spark,
            "search_responses",
            [make_response(1, n, body=b) for n, b in enumerate(bodies)],
        )
    )
    for body, (_, failure, content) in zip(
        bodies,
        collect_sorted_rows(parsed_df, "plan_pos", "failure", "content"),
        strict=True,
    ):
        assert (failure, content and json.loads(content)) == get_expected_result(
            body
        ), body


observation_strategy = st.tuples(
    st.integers(1, 3), st.none() | st.decimals(-5, 5, places=2), st.integers(0, 150)
)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(observation_strategy, min_size=10, max_size=60), st.integers(0, 10))
def test_incremental_min_matches_full_recompute_and_never_exceeds_avg(
    spark, observations, split_id
):
    rows = [
        make_snapshot(n, search_id, price, MORNING + timedelta(seconds=s))
        for n, (search_id, price, s) in enumerate(observations)
    ]
    full_history = history(spark, rows, [config(1, 1), config(2, 1, currency="EUR")])
    is_old = col("snapshot_id") < split_id
    merged_df = merge_cheapest(
        cheapest_by_route(full_history.where(is_old)),
        cheapest_by_route(full_history.where(~is_old)),
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        cheapest_by_route(full_history)
    )
    for min_price, avg_price in collect_sorted_rows(
        chartable_trends(full_history, min_points=1), "min_price", "avg_price"
    ):
        assert (min_price is None and avg_price is None) or min_price <= avg_price
