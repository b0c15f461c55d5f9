"""Parse raw JSON offers into typed fare fields and assign a reject reason to invalid ones."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    length,
    struct,
    to_json,
    try_variant_get,
    when,
)

from farelake.functions.documents import evaluate_once, is_string, variant_to_text
from farelake.functions.offer_fields import parse_duration, parse_price
from farelake.functions.times import parse_local_timestamp
from farelake.schemas import MAX_LENGTHS

FARE_FIELDS = (
    "origin_iata",
    "destination_iata",
    "departure_time",
    "arrival_time",
    "carrier_code",
    "validating_airline_code",
    "stops",
    "duration_minutes",
    "price_total",
    "currency",
)

# Schema of the parsed offer fields. Leaves stay variants to distinguish an explicit null from a missing key.
_FLIGHT_ENDPOINT_SCHEMA = "struct<iataCode: variant, at: variant>"
_SEGMENT_SCHEMA = f"struct<carrierCode: variant, departure: {_FLIGHT_ENDPOINT_SCHEMA}, arrival: {_FLIGHT_ENDPOINT_SCHEMA}>"
_OFFER_SCHEMA = f"""struct<
    itineraries: array<struct<duration: variant, segments: array<{_SEGMENT_SCHEMA}>>>,
    price: struct<grandTotal: variant, currency: variant>,
    validatingAirlineCodes: array<variant>
>"""

# SQL expressions that extract each fare field from the offer.
_SEGMENTS_EXPR = "get(_offer.itineraries, 0).segments"
_FIRST = f"try_element_at({_SEGMENTS_EXPR}, 1)"
_LAST = f"try_element_at({_SEGMENTS_EXPR}, -1)"
_FIELD_SOURCES = {
    "origin_iata": f"{_FIRST}.departure.iataCode",
    "destination_iata": f"{_LAST}.arrival.iataCode",
    "departure_time": f"{_FIRST}.departure.at",
    "arrival_time": f"{_LAST}.arrival.at",
    "carrier_code": f"{_FIRST}.carrierCode",
    "validating_airline_code": "get(_offer.validatingAirlineCodes, 0)",
    "duration_minutes": "get(_offer.itineraries, 0).duration",
    "price_total": "_offer.price.grandTotal",
    "currency": "_offer.price.currency",
}
# All other fields are required: the key must be present, though its value may be an explicit null.
_OPTIONAL_FIELDS = ("validating_airline_code", "duration_minutes")
_TIME_FIELDS = ("departure_time", "arrival_time")
_CODE_FIELDS = ("carrier_code", "validating_airline_code", "currency")


def parse_offers(offers_df: DataFrame) -> DataFrame:
    """Parse the variant column ``offer`` into ``fare``, ``reject_reason`` and ``itineraries``.

    ``fare`` is a struct of :data:`FARE_FIELDS`. It describes the first itinerary from its first departure to
    its last arrival, with the offer's total price. It is meaningful only where ``reject_reason`` is null.
    Otherwise ``reject_reason`` names the first validation check that failed:

    - ``structure``: the first itinerary has no segments, or a required key is missing;
    - ``price``: the total is not a plain number, or is too large to store;
    - ``duration``: the duration cannot be parsed;
    - ``time``: the first departure or the last arrival is not a valid ISO 8601 timestamp;
    - ``code``: an airline or currency code is not a string, or is too long to store.
    """
    variant_fields = struct(
        *(expr(f"{source} AS {name}") for name, source in _FIELD_SOURCES.items())
    )
    string_fields = struct(
        *(variant_to_text(_variant_field(name)).alias(name) for name in _FIELD_SOURCES)
    )
    return (
        offers_df.withColumn("_offer", try_variant_get("offer", "$", _OFFER_SCHEMA))
        .withColumn("_values", variant_fields)
        .withColumn("_texts", string_fields)
        .withColumns(
            {"fare": _build_fare_struct(), "itineraries": col("_offer.itineraries")}
        )
        .withColumn("reject_reason", evaluate_once(_reject_reason()))
        .drop("_offer", "_values", "_texts")
    )


def is_valid() -> Column:
    """Return a predicate for the rows of :func:`parse_offers` that passed validation."""
    return col("reject_reason").isNull()


def rejected_offer_json() -> Column:
    """Serialize a rejected offer to JSON for quarantine; null for a valid offer."""
    return when(~is_valid(), to_json("offer"))


def _variant_field(name: str) -> Column:
    return col(f"_values.{name}")


def _string_field(name: str) -> Column:
    return col(f"_texts.{name}")


def _build_fare_struct() -> Column:
    typed_fields = {
        **{name: parse_local_timestamp(_string_field(name)) for name in _TIME_FIELDS},
        "stops": expr(f"array_size({_SEGMENTS_EXPR}) - 1"),
        "duration_minutes": parse_duration(
            _string_field("duration_minutes"),
            is_string(_variant_field("duration_minutes")),
        ),
        "price_total": parse_price(
            _string_field("price_total"), is_string(_variant_field("price_total"))
        ),
    }
    return struct(
        *(
            (typed_fields[name] if name in typed_fields else _string_field(name)).alias(
                name
            )
            for name in FARE_FIELDS
        )
    )


def _reject_reason() -> Column:
    missing_key_checks = [
        _variant_field(name).isNull()
        for name in _FIELD_SOURCES
        if name not in _OPTIONAL_FIELDS
    ]
    invalid_time_checks = [
        _string_field(name).isNotNull() & isnull(f"fare.{name}")
        for name in _TIME_FIELDS
    ]
    invalid_code_checks = [
        _string_field(name).isNotNull()
        & (
            ~is_string(_variant_field(name))
            | (length(_string_field(name)) > MAX_LENGTHS[name])
        )
        for name in _CODE_FIELDS
    ]
    return (
        when(reduce(or_, missing_key_checks), "structure")
        .when(isnull("fare.price_total"), "price")
        .when(isnull("fare.duration_minutes"), "duration")
        .when(reduce(or_, invalid_time_checks), "time")
        .when(reduce(or_, invalid_code_checks), "code")
    )
