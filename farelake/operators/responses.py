"""Parsing of landed responses from the offer service.

A response can be delivered more than once. Duplicates share ``run_id`` and ``plan_pos``, and are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from farelake.functions.documents import (
    array_elements,
    array_length,
    extract_array_json,
    split_json_array,
    is_object,
    parse_json_document,
)
from farelake.functions.times import floor_to_minutes
from farelake.operators.offers import is_valid, parse_offers, rejected_offer_json
from farelake.operators.skew import increase_scan_parallelism
from farelake.schemas import RESPONSE_KEY
from farelake.sources.scratch import materialize

OFFER_KEY = (*RESPONSE_KEY, "offer_pos")
UNREADABLE_RESPONSE_ERROR = "unreadable response"

_OFFERS_KEY = "data"
_OFFERS_PATH = f"$.{_OFFERS_KEY}"
_TRIP_COLUMNS = ("origin", "destination", "departure_date")


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses for jobs that keep the raw text. Other jobs parse first and deduplicate narrow rows.

    Duplicate keys are computed from the two key columns and materialized. As long as they are small enough for
    Spark to broadcast, only the duplicated responses are shuffled.
    """
    keys = list(RESPONSE_KEY)
    duplicate_keys = materialize(
        responses.groupBy(*keys).count().where(col("count") > 1).select(*keys)
    )
    duplicates = responses.join(duplicate_keys, keys, "left_semi")
    return (
        increase_scan_parallelism(responses, keys)
        .join(duplicate_keys, keys, "left_anti")
        .union(duplicates.dropDuplicates(keys))
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` and ``error`` with the parsed columns ``failure``, ``offer_count`` and ``content``.

    ``failure`` is the reason the search failed: its error, or a body that isn't a JSON object. ``offer_count`` is
    the number of offers (0 on failure), and ``content`` is their JSON array if there are any.
    """
    return _judged(responses).drop("document")


def parse_responses_with_offers(responses: DataFrame) -> DataFrame:
    """Parse responses and explode their offers as in :func:`explode_offers`, parsing each body only once."""
    return _explode_and_parse_offers(_judged(responses), _OFFERS_PATH)


def explode_offers(parsed_responses: DataFrame) -> DataFrame:
    """Return one row per offer, with its ``offer_pos``, ``fare``, ``reject_reason`` and, if rejected, ``offer`` JSON.

    The row at position 0 also represents the response. Only it has ``content``, and it exists even without offers.
    """
    return _explode_and_parse_offers(
        parsed_responses.withColumn("document", parse_json_document(col("content"))),
        "$",
    )


def classify_search_outcomes(responses: DataFrame) -> DataFrame:
    """Return each distinct response's ``outcome``: ``failed``, ``answered`` (has offers) or ``unanswered``."""
    outcome = (
        when(col("failure").isNotNull(), "failed")
        .when(col("offer_count") > 0, "answered")
        .otherwise("unanswered")
    )
    return (
        parse_responses(responses)
        .select(*RESPONSE_KEY, "fetched_at", outcome.alias("outcome"))
        .distinct()
    )


def count_outcomes_by_window(outcomes: DataFrame, minutes: int = 10) -> DataFrame:
    """Count searches, in total and by outcome, per tumbling window of fetch time."""
    counts = [
        count_if(col("outcome") == name).alias(name)
        for name in ("failed", "answered", "unanswered")
    ]
    by_window = outcomes.groupBy(
        floor_to_minutes(col("fetched_at"), minutes).alias("window_start")
    )
    return by_window.agg(count("*").alias("searches"), *counts)


def extract_offer_values(
    responses: DataFrame, *columns: str | Column, where: Column | None = None
) -> DataFrame:
    """Select the offer key and ``columns`` from :func:`parse_offers` for every offer in responses without an error.

    Bodies are parsed in the scan stage and deduplicated afterwards, so only the selected columns are shuffled.
    """
    successful = increase_scan_parallelism(
        responses.where(col("error").isNull()), RESPONSE_KEY
    )
    parsed = successful.withColumn("document", parse_json_document(col("body")))
    elements = posexplode(array_elements(col("document"), _OFFERS_PATH)).alias(
        "offer_pos", "offer"
    )
    offers = parse_offers(parsed.select("*", elements))
    return (
        (offers if where is None else offers.where(where))
        .select(*OFFER_KEY, *columns)
        .distinct()
    )


def response_offers(responses: DataFrame) -> DataFrame:
    """Return each offer's raw JSON as received, with its position in the response and the originating request."""
    non_empty_responses = parse_responses(deduplicate_responses(responses)).where(
        col("offer_count") > 0
    )
    offers = non_empty_responses.select(
        "*",
        posexplode_outer(split_json_array(col("content"))).alias("offer_pos", "offer"),
    )
    return offers.select(
        *OFFER_KEY,
        *_TRIP_COLUMNS,
        "collected_at",
        col("offer").startswith("{").alias("is_object"),
        "offer",
    )


def normalize_offers(responses: DataFrame) -> DataFrame:
    """Flatten each valid offer into a typed row."""
    return extract_offer_values(responses, "fare.*", "collected_at", where=is_valid())


def rejected_offers(responses: DataFrame) -> DataFrame:
    """Return each malformed offer with its JSON and reject reason."""
    return extract_offer_values(
        responses,
        "reject_reason",
        rejected_offer_json().alias("offer"),
        "collected_at",
        where=~is_valid(),
    )


def search_row_counts(responses: DataFrame) -> DataFrame:
    """Count the total, valid and rejected offers for each search that has offers."""
    return (
        extract_offer_values(responses, *_TRIP_COLUMNS, "reject_reason")
        .groupBy(*RESPONSE_KEY, *_TRIP_COLUMNS)
        .agg(
            count("*").alias("offer_count"),
            count_if(is_valid()).alias("valid_rows"),
            count_if(~is_valid()).alias("rejected_rows"),
        )
    )


def _judged(responses: DataFrame) -> DataFrame:
    document = col("document")
    offer_count = when(col("error").isNull(), array_length(document, _OFFERS_PATH))
    return (
        responses.withColumn("document", parse_json_document(col("body")))
        .withColumn(
            "failure",
            coalesce("error", when(~is_object(document), UNREADABLE_RESPONSE_ERROR)),
        )
        .withColumn("offer_count", coalesce(offer_count, lit(0)))
        .withColumn(
            "content",
            when(col("offer_count") > 0, extract_array_json(col("body"), _OFFERS_KEY)),
        )
        .drop("body", "error")
    )


def _explode_and_parse_offers(parsed_responses: DataFrame, json_path: str) -> DataFrame:
    elements = when(
        col("offer_count") > 0, array_elements(col("document"), json_path)
    ).otherwise(array())
    zipped = arrays_zip(elements.alias("offer"), array("content").alias("content"))
    other_columns = parsed_responses.drop("document", "content").columns
    exploded = parsed_responses.select(
        *other_columns, posexplode(zipped).alias("offer_pos", "pair")
    ).select(*other_columns, "offer_pos", "pair.*")
    return (
        parse_offers(exploded)
        .withColumn("offer", rejected_offer_json())
        .drop("itineraries")
    )
