"""Parse, normalize and profile the raw offers in landed responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farelake.jobs.fetch import quarantine_offers
from farelake.operators import offer_details, responses
from farelake.operators.search import parse_feed_fares
from farelake.plans.common import (
    RESPONSES_CTE,
    DEFAULT_CLOCK,
    FARE_COLUMNS,
    OFFERS_CTE,
    create_scratch_store,
)
from farelake.sources.inputs import InputTables


def response_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode responses into one row per raw offer, keeping the request columns."""
    return responses.response_offers(_read_search_responses(spark, data_dir))


RESPONSE_OFFERS_SQL = f"""
WITH {RESPONSES_CTE}, {OFFERS_CTE}
SELECT run_id, plan_pos, offer_pos, origin, destination, departure_date, collected_at,
       json_type(offer) = 'OBJECT' AS is_object, offer::VARCHAR AS offer
FROM raw_offers
"""


def normalize_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid offer into a typed row."""
    return responses.normalize_offers(_read_search_responses(spark, data_dir))


NORMALIZE_OFFERS_SQL = f"""
WITH {RESPONSES_CTE}, {OFFERS_CTE}
SELECT run_id, plan_pos, offer_pos, {FARE_COLUMNS}, collected_at FROM valid_offers
"""


def valid_offers(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Parse the valid offers directly from the feed, using ``now`` as the collection timestamp."""
    return parse_feed_fares(InputTables(spark, data_dir).read("offer_feed"), now)


VALID_OFFERS_SQL = f"""
WITH answers AS (
    SELECT feed_pos, CASE WHEN json_valid(offer) THEN offer::JSON END AS document, [document] AS elements
    FROM offer_feed
), {OFFERS_CTE}
SELECT feed_pos, {FARE_COLUMNS}, TIMESTAMP '{DEFAULT_CLOCK}' AS collected_at FROM valid_offers
"""


def rejected_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed offers and return the rejection reason for each."""
    quarantined_df = quarantine_offers(
        _read_search_responses(spark, data_dir),
        create_scratch_store(spark).rejected_offers,
    )
    return quarantined_df.select(*responses.OFFER_KEY, "reject_reason")


REJECTED_OFFERS_SQL = f"""
WITH {RESPONSES_CTE}, {OFFERS_CTE}
SELECT run_id, plan_pos, offer_pos, reject_reason FROM offers WHERE reject_reason IS NOT NULL
"""


def search_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, valid and rejected offers per search."""
    return responses.search_row_counts(_read_search_responses(spark, data_dir))


SEARCH_ROW_COUNTS_SQL = f"""
WITH {RESPONSES_CTE}, {OFFERS_CTE}
SELECT run_id, plan_pos, origin, destination, departure_date, count(*) AS offer_count,
       count(*) - count(reject_reason) AS valid_rows, count(reject_reason) AS rejected_rows
FROM offers GROUP BY ALL
"""


def offer_request_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers whose route, date, currency or number of stops does not match the request."""
    return offer_details.offer_request_mismatches(
        _read_search_responses(spark, data_dir)
    )


OFFER_REQUEST_MISMATCHES_SQL = f"""
WITH {RESPONSES_CTE}, {OFFERS_CTE}
SELECT origin, destination, count(*) AS offers,
       count(*) FILTER (origin_iata <> origin) AS other_origin,
       count(*) FILTER (destination_iata <> destination) AS other_destination,
       count(*) FILTER (departure_time::DATE <> departure_date) AS other_date,
       count(*) FILTER (offer_currency <> currency) AS other_currency,
       count(*) FILTER (non_stop AND stops > 0) AS unwanted_stops
FROM valid_offers GROUP BY ALL
"""


def offer_layovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate layover counts and durations per connecting airport."""
    return offer_details.offer_layovers(_read_search_responses(spark, data_dir))


OFFER_LAYOVERS_SQL = f"""
WITH {RESPONSES_CTE}, {OFFERS_CTE},
itineraries AS (
    SELECT iso_time, json_extract(unnest(json_extract(offer, '$.itineraries[*]')), '$.segments[*]') AS legs
    FROM valid_offers
),
pairs AS (SELECT iso_time, unnest(legs) AS inbound, unnest(legs[2:]) AS onward FROM itineraries),
stops AS (
    SELECT inbound ->> '$.arrival.iataCode' AS airport,
           date_diff('microsecond',
                     try_cast(regexp_extract(inbound ->> '$.arrival.at', iso_time, 1) AS TIMESTAMP),
                     try_cast(regexp_extract(onward ->> '$.departure.at', iso_time, 1) AS TIMESTAMP)
           ) / 60e6 AS minutes,
           json_type(inbound, '$.carrierCode') = 'VARCHAR' AND json_type(onward, '$.carrierCode') = 'VARCHAR'
               AND (inbound ->> '$.carrierCode') <> (onward ->> '$.carrierCode') AS changes_carrier
    FROM pairs
    WHERE json_type(inbound, '$.arrival.iataCode') = 'VARCHAR'
      AND json_type(onward, '$.departure.iataCode') = 'VARCHAR'
      AND airport = (onward ->> '$.departure.iataCode')
)
SELECT airport, count(*) AS layovers, min(minutes) AS min_minutes, avg(minutes) AS avg_minutes,
       max(minutes) AS max_minutes, count(*) FILTER (changes_carrier) AS carrier_changes
FROM stops WHERE minutes >= 0 GROUP BY ALL
"""


def offer_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field paths and JSON types in raw offers."""
    return offer_details.profile_offer_fields(_read_search_responses(spark, data_dir))


OFFER_FIELD_PROFILE_SQL = f"""
WITH RECURSIVE {RESPONSES_CTE}, {OFFERS_CTE},
nodes AS (
    SELECT (run_id, plan_pos, offer_pos) AS offer_id, collected_at, '$' AS path, offer AS node FROM raw_offers
    UNION ALL
    SELECT offer_id, collected_at,
           path || if(json_type(node) = 'ARRAY', '[]', '.' || key), child
    FROM (SELECT *, unnest(json_keys(node)) AS key,
                 unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child FROM nodes)
)
SELECT path,
       CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(node) = 'VARCHAR' THEN 'string' ELSE lower(json_type(node)) END AS json_type,
       count(*) AS occurrences, count(DISTINCT offer_id) AS offers,
       min(collected_at) AS first_seen, max(collected_at) AS last_seen
FROM nodes GROUP BY ALL
"""


def _read_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).read("search_responses")
