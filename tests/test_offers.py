"""Tests for raw offer normalization. The malformed JSON and edge-case values are synthetic test data."""

import json
from decimal import Decimal

import pytest

from farelake.jobs.fetch import quarantine_offers
from farelake.jobs.ingest import ingest
from farelake.operators import responses
from farelake.operators.offer_details import profile_offer_fields, offer_layovers
from tests.awkward import INVALID_JSON
from tests.building import (
    MORNING,
    collect_column,
    make_df,
    offer,
    make_response,
    collect_sorted_rows,
)
from tests.offer_cases import (
    BASE_FARE,
    RETURN_ITINERARY,
    OUTBOUND_ITINERARY,
    REJECTED_CASES,
    VALID_CASES,
)


def make_search_responses_df(spark, *rows):
    return make_df(spark, "search_responses", rows)


@pytest.fixture(scope="module")
def all_cases(spark):
    response = make_response(
        1, 0, [raw_offer for raw_offer, _ in VALID_CASES + REJECTED_CASES]
    )
    return make_search_responses_df(spark, response, response)


@pytest.fixture(scope="module")
def fares(all_cases):
    return {
        row.offer_pos: row.asDict()
        for row in responses.normalize_offers(all_cases).collect()
    }


@pytest.fixture(scope="module")
def rejects(all_cases):
    return {
        row.offer_pos: row for row in responses.rejected_offers(all_cases).collect()
    }


@pytest.mark.parametrize("place", range(len(VALID_CASES)))
def test_valid_edge_case_offer_is_normalized(fares, rejects, place):
    source_fields = {
        "run_id": 1,
        "plan_pos": 0,
        "offer_pos": place,
        "collected_at": MORNING,
    }
    assert place not in rejects
    assert fares[place] == {**source_fields, **BASE_FARE, **VALID_CASES[place][1]}


@pytest.mark.parametrize("case", range(len(REJECTED_CASES)))
def test_malformed_offer_is_rejected_with_reason(fares, rejects, case):
    offer_pos, (raw_offer, reason) = len(VALID_CASES) + case, REJECTED_CASES[case]
    assert offer_pos not in fares
    assert (rejects[offer_pos].reject_reason, json.loads(rejects[offer_pos].offer)) == (
        reason,
        raw_offer,
    )


def test_duplicate_response_is_counted_once(all_cases):
    counts = collect_sorted_rows(
        responses.search_row_counts(all_cases),
        "offer_count",
        "valid_rows",
        "rejected_rows",
    )
    assert counts == [
        (len(VALID_CASES) + len(REJECTED_CASES), len(VALID_CASES), len(REJECTED_CASES))
    ]


def test_quarantine_is_idempotent(all_cases, store):
    assert quarantine_offers(all_cases, store.rejected_offers).count() == len(
        REJECTED_CASES
    )
    assert quarantine_offers(all_cases, store.rejected_offers).count() == 0
    assert store.rejected_offers.read().count() == len(REJECTED_CASES)


def test_body_must_be_a_single_json_object(spark):
    bodies = [
        *INVALID_JSON,
        None,
        "[]",
        "null",
        '"{}"',
        '{"data": [1]}{"data": [2]}',
        '{"data": [1]},{}',
    ]
    parsed_df = responses.parse_responses(
        make_search_responses_df(
            spark, *(make_response(1, n, body=b) for n, b in enumerate(bodies))
        )
    )
    assert set(collect_sorted_rows(parsed_df, "failure", "offer_count", "content")) == {
        ("unreadable response", 0, None)
    }


def test_object_without_offers_is_not_a_failure(spark):
    bodies = [
        "{}",
        ' {"data": []}\n',
        '{"data": null}',
        '{"data": {"a": 1}}',
        '{"data": "[1]"}',
        '{"DATA": [1]}',
    ]
    parsed_df = responses.parse_responses(
        make_search_responses_df(
            spark, *(make_response(1, n, body=b) for n, b in enumerate(bodies))
        )
    )
    assert set(collect_sorted_rows(parsed_df, "failure", "offer_count", "content")) == {
        (None, 0, None)
    }


def test_error_takes_precedence_over_valid_body(spark):
    failed_df = make_search_responses_df(
        spark, make_response(1, 0, [offer()], error="timed out")
    )
    assert collect_sorted_rows(
        responses.parse_responses(failed_df), "failure", "offer_count"
    ) == [("timed out", 0)]
    assert responses.response_offers(failed_df).isEmpty()


def test_raw_json_is_preserved_verbatim(spark):
    elements = [
        *(
            "1e400",
            "1e-400",
            "12345678901234567891e-2",
            "7" * 50,
            "0.12345678901234567890123",
            "null",
            "[[1], 2]",
        ),
        *(r'"é\n,]\\"', r'{"data": [1, 2],  "\"}": {}}'),
    ]
    array = "[ " + " ,\n".join(elements) + "]"
    bodies = [
        f'{{"data":{array}}}',
        f' {{"meta": {{"data": [0]}}, "note": "\\"data\\": [", "d\\u0061ta" : {array}, "more": [[3]]}}\n',
        f'{{"data": [0], "data": {array}}}',
    ]
    responses_df = make_search_responses_df(
        spark,
        *(
            make_response(1, plan_pos, body=body)
            for plan_pos, body in enumerate(bodies)
        ),
    )
    assert collect_column(responses.parse_responses(responses_df), "content") == [
        array
    ] * len(bodies)
    assert [
        text
        for *_, text in collect_sorted_rows(
            responses.response_offers(responses_df), "plan_pos", "offer_pos", "offer"
        )
    ] == elements * 3


def test_pathological_offer_does_not_fail_other_offers_or_run(spark, store):
    valid_offer = json.dumps(offer())
    long_number = "9" * 1100
    nested_array = "[" * 1100 + "]" * 1100
    pathological_offers = [
        long_number,
        nested_array,
        valid_offer.replace('"412.30"', long_number),
        f'{{"id": 1, "id": 2, "fee": 0.{long_number}, "tree": {nested_array}, {valid_offer[1:]}',
    ]
    rows = [
        make_response(1, plan_pos, body=f'{{"data": [{raw_offer}, {valid_offer}]}}')
        for plan_pos, raw_offer in enumerate(pathological_offers)
    ]
    assert collect_sorted_rows(
        ingest(make_search_responses_df(spark, *rows), store).runs,
        "status",
        "rows_written",
    ) == [("success", 5)]
    assert collect_sorted_rows(
        store.rejected_offers.read(), "plan_pos", "reject_reason"
    ) == [
        (0, "structure"),
        (1, "structure"),
        (2, "price"),
    ]
    assert [
        text
        for _, text in collect_sorted_rows(
            store.raw_archive.read(), "plan_pos", "content"
        )
    ] == [f"[{raw_offer}, {valid_offer}]" for raw_offer in pathological_offers]


@pytest.mark.parametrize(
    "array",
    ['[0.12345678901234567890123, "\\u00e9\\n"]', "[[1]]", "[null]", '["a", 1.5e3]'],
)
def test_content_preserves_all_values(spark, array):
    parsed_df = responses.parse_responses(
        make_search_responses_df(
            spark, make_response(1, 0, body=f'{{"data": {array}}}')
        )
    )
    [content] = collect_column(parsed_df, "content")
    assert json.loads(content, parse_float=Decimal) == json.loads(
        array, parse_float=Decimal
    )


def test_layovers_include_all_itineraries(spark):
    round_trip_df = make_search_responses_df(
        spark,
        make_response(
            1, 0, [offer({("itineraries",): [OUTBOUND_ITINERARY, RETURN_ITINERARY]})]
        ),
    )
    assert collect_sorted_rows(
        offer_layovers(round_trip_df), "airport", "avg_minutes", "carrier_changes"
    ) == [
        ("BBB", 100.0, 1),
        ("DDD", 59.5, 0),
        ("EEE", 0.0, 0),
    ]


def test_field_profile_handles_deeply_nested_json(spark):
    nested_array = json.loads("[" * 40 + "true" + "]" * 40)
    offers = [{"a": [1, 2.5, None]}, {"a": "x", "\ud800": False}, nested_array]
    profile_df = profile_offer_fields(
        make_search_responses_df(spark, make_response(1, 0, offers))
    )
    actual = {
        (row.path, row.json_type): (row.occurrences, row.offers)
        for row in profile_df.collect()
    }
    assert actual == {
        ("$", "object"): (2, 2),
        ("$.?", "boolean"): (1, 1),
        ("$.a", "array"): (1, 1),
        ("$.a", "string"): (1, 1),
        ("$.a[]", "number"): (2, 1),
        ("$.a[]", "null"): (1, 1),
        **{("$" + "[]" * depth, "array"): (1, 1) for depth in range(40)},
        ("$" + "[]" * 40, "boolean"): (1, 1),
    }
