"""Reports on raw offer details that the flattened price history doesn't capture."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from types import NoneType

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    avg,
    col,
    count_if,
    flatten,
    greatest,
    inline,
    lit,
    struct,
    to_date,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema

from farelake.functions.documents import string_value, variant_to_text
from farelake.functions.times import seconds_between, parse_local_timestamp
from farelake.operators.offers import is_valid
from farelake.operators.responses import (
    deduplicate_responses,
    extract_offer_values,
    parse_responses,
)
from farelake.schemas import BIGINT, TEXT, TIME, columns

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    NoneType: "null",
}
_PATH_COUNTS_SCHEMA = columns(
    collected_at=TIME, path=TEXT, json_type=TEXT, occurrences=BIGINT, offers=BIGINT
)


def offer_request_mismatches(responses_df: DataFrame) -> DataFrame:
    """Count the valid offers that don't match their request, per requested route.

    Offers are stored under their request regardless of content, so mismatches are visible only in this report.
    """
    mismatch_conditions = {
        "other_origin": col("fare.origin_iata") != col("origin"),
        "other_destination": col("fare.destination_iata") != col("destination"),
        "other_date": to_date("fare.departure_time") != col("departure_date"),
        "other_currency": col("fare.currency") != col("currency"),
        "unwanted_stops": col("non_stop") & (col("fare.stops") > 0),
    }
    mismatch_flags = [
        condition.alias(name) for name, condition in mismatch_conditions.items()
    ]
    offers_df = extract_offer_values(
        responses_df, "origin", "destination", *mismatch_flags, where=is_valid()
    )
    mismatch_counts = [count_if(name).alias(name) for name in mismatch_conditions]
    return offers_df.groupBy("origin", "destination").agg(
        F.count("*").alias("offers"), *mismatch_counts
    )


def offer_layovers(responses_df: DataFrame) -> DataFrame:
    """Summarize layover counts, durations and carrier changes in valid offers, per airport.

    Includes all itineraries, not just the first.
    """

    def build_layover(inbound: Column, onward: Column) -> Column:
        arrival_time = variant_to_text(inbound["arrival"]["at"])
        departure_time = variant_to_text(onward["departure"]["at"])
        return struct(
            string_value(inbound["arrival"]["iataCode"]).alias("airport"),
            string_value(onward["departure"]["iataCode"]).alias("onward_airport"),
            (
                seconds_between(
                    parse_local_timestamp(arrival_time),
                    parse_local_timestamp(departure_time),
                ).cast("double")
                / 60
            ).alias("minutes"),
            (
                string_value(inbound["carrierCode"])
                != string_value(onward["carrierCode"])
            ).alias("changes_carrier"),
        )

    def extract_layovers(segments: Column) -> Column:
        num_stops = greatest(array_size(segments) - 1, lit(0))
        return zip_with(
            F.slice(segments, 1, num_stops),
            F.slice(segments, 2, num_stops),
            build_layover,
        )

    layovers = flatten(
        array_compact(transform("itineraries.segments", extract_layovers))
    )
    return (
        extract_offer_values(responses_df, layovers.alias("layovers"), where=is_valid())
        .select(inline("layovers"))
        .where((col("airport") == col("onward_airport")) & (col("minutes") >= 0))
        .groupBy("airport")
        .agg(
            F.count("*").alias("layovers"),
            F.min("minutes").alias("min_minutes"),
            avg("minutes").alias("avg_minutes"),
            F.max("minutes").alias("max_minutes"),
            count_if("changes_carrier").alias("carrier_changes"),
        )
    )


def profile_offer_fields(responses_df: DataFrame) -> DataFrame:
    """Profile every JSON path and type in raw offers, at any depth, with counts and first and last seen times.

    A path that appears or disappears indicates upstream schema drift. A response nested too deeply even for
    Python's JSON parser counts as one ``unreadable`` offer.
    """
    parsed_df = parse_responses(deduplicate_responses(responses_df)).where(
        col("offer_count") > 0
    )
    path_counts_df = parsed_df.select("collected_at", "content").mapInArrow(
        _make_path_counter(), _PATH_COUNTS_SCHEMA
    )
    return path_counts_df.groupBy("path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("offers").alias("offers"),
        F.min("collected_at").alias("first_seen"),
        F.max("collected_at").alias("last_seen"),
    )


def _make_path_counter() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Return a function that counts JSON paths per batch. It is a closure so executors don't need this package installed."""

    def extract_path_types(offer: object) -> list[tuple[str, type]]:
        nodes = [("$", offer)]
        # Append children while iterating (breadth-first) to handle any depth without recursion.
        for path, value in nodes:
            if isinstance(value, dict):
                nodes += [(f"{path}.{key}", member) for key, member in value.items()]
            elif isinstance(value, list):
                nodes += [(f"{path}[]", element) for element in value]
        return [(path, type(value)) for path, value in nodes]

    def load_offers(content: str) -> list[object]:
        try:
            return json.loads(content, parse_int=float)
        except (RecursionError, ValueError):
            return [...]

    def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrence_counts, offer_counts = defaultdict(Counter), defaultdict(Counter)
            for collected_at, content in zip(
                batch["collected_at"].to_pylist(), batch["content"].to_pylist()
            ):
                for path_types in map(extract_path_types, load_offers(content)):
                    occurrence_counts[collected_at].update(path_types)
                    offer_counts[collected_at].update(set(path_types))
            rows = [
                (
                    collected_at,
                    path.encode(errors="replace"),
                    _JSON_TYPES.get(value_type, "unreadable"),
                    count,
                    offer_counts[collected_at][path, value_type],
                )
                for collected_at, counts in occurrence_counts.items()
                for (path, value_type), count in counts.items()
            ]
            if rows:
                yield pa.record_batch(
                    list(zip(*rows)), schema=to_arrow_schema(_PATH_COUNTS_SCHEMA)
                )

    return count_paths
