"""Defaults, scratch storage helpers and SQL fragments shared across plans."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from farelake.sources.inputs import InputTables
from farelake.sources.published import VersionedOutput
from farelake.sources.scratch import create_scratch_location
from farelake.sources.store import FareStore

# Fixed default for plans that timestamp their output, so that their results are reproducible.
DEFAULT_CLOCK = datetime(2025, 4, 6, 6, 0, 0)


def create_scratch_store(
    spark: SparkSession, base_tables: InputTables | None = None
) -> FareStore:
    """Create a temporary store for the application's lifetime, seeded with ``base_tables`` if given."""
    location = create_scratch_location(spark)
    return (
        FareStore.over(base_tables, location)
        if base_tables
        else FareStore(spark, location)
    )


def create_scratch_output(spark: SparkSession) -> VersionedOutput:
    """Create a temporary output location for the application's lifetime."""
    return VersionedOutput(spark, create_scratch_location(spark))


FARES_CTE = """
fares AS (
    SELECT s.* EXCLUDE (currency), s.currency AS offer_currency, c.* EXCLUDE (search_id),
           origin_iata, destination_iata, origin_iata || '-' || destination_iata AS route_key
    FROM fare_snapshots s JOIN search_configs c USING (search_id) JOIN routes USING (route_id)
),
latest AS (
    SELECT * FROM fares WHERE collected_at = (SELECT max(collected_at) FROM fare_snapshots)
),
cheapest AS (
    SELECT origin_iata, destination_iata, departure_date, currency,
           min(price_total) AS cheapest_price, max(collected_at) AS last_checked, route_key
    FROM fares GROUP BY ALL
)"""

# Compute the mean of price_total in integer cents, since DuckDB's avg uses floating point.
MEAN_PRICE_SQL = """CAST(
    sign(sum(price_total)) * ((CAST(abs(sum(price_total)) * 200 AS HUGEINT) + count(price_total))
    // nullif(2 * count(price_total), 0))::BIGINT * 0.01 AS DECIMAL(12,2))"""

RESPONSES_CTE = """
answers AS (
    SELECT * EXCLUDE (body),
           CASE WHEN json_valid(body) THEN body::JSON END AS document,
           coalesce(error, CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT'
                                THEN 'unreadable response' END) AS failure,
           CASE WHEN failure IS NULL AND json_type(document, '$.data') = 'ARRAY'
                THEN json_extract(document, '$.data[*]') ELSE [] END AS elements
    FROM (SELECT DISTINCT * FROM search_responses)
)"""

# Requires an "answers" relation whose "elements" column is a list of JSON values.
OFFERS_CTE = r"""
raw_offers AS (
    SELECT * EXCLUDE (elements, document), generate_subscripts(elements, 1)::INT - 1 AS offer_pos,
           unnest(elements) AS offer
    FROM answers
),
offer_parts AS (
    SELECT *,
           offer -> '$.itineraries[0].segments[0]' AS first_leg,
           offer -> '$.itineraries[0].segments[#-1]' AS last_leg,
           offer ->> '$.itineraries[0].duration' AS duration,
           offer ->> '$.price.grandTotal' AS total,
           '^((?:[1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d'
               || '(?::[0-5]\d(?:\.\d+)?)?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?$' AS iso_time
    FROM raw_offers
),
offer_fields AS (
    SELECT *,
           first_leg ->> '$.departure.iataCode' AS origin_iata,
           last_leg ->> '$.arrival.iataCode' AS destination_iata,
           try_cast(regexp_extract(first_leg ->> '$.departure.at', iso_time, 1) AS TIMESTAMP)
               AS departure_time,
           try_cast(regexp_extract(last_leg ->> '$.arrival.at', iso_time, 1) AS TIMESTAMP) AS arrival_time,
           first_leg ->> '$.carrierCode' AS carrier_code,
           offer ->> '$.validatingAirlineCodes[0]' AS validating_airline_code,
           json_array_length(offer, '$.itineraries[0].segments')::INT - 1 AS stops,
           try_cast(
               60 * if(contains(duration, 'H'), try_cast(regexp_extract(duration, '(\d+)H', 1) AS INT), 0)
                   ::BIGINT
               + if(contains(duration, 'M'), try_cast(regexp_extract(duration, '(\d+)M', 1) AS INT), 0)
               AS INT) AS duration_minutes,
           CASE WHEN json_type(offer, '$.price.grandTotal') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR regexp_full_match(total, '-?\d+(\.\d+)?')
                THEN try_cast(try_cast(total AS DECIMAL(18,2)) AS DECIMAL(12,2)) END AS price_total,
           offer ->> '$.price.currency' AS offer_currency
    FROM offer_parts
),
offers AS (
    SELECT *, CASE
        WHEN json_type(first_leg, '$.carrierCode') IS NULL
          OR json_type(first_leg, '$.departure.iataCode') IS NULL
          OR json_type(first_leg, '$.departure.at') IS NULL
          OR json_type(last_leg, '$.arrival.iataCode') IS NULL
          OR json_type(last_leg, '$.arrival.at') IS NULL
          OR json_type(offer, '$.price.grandTotal') IS NULL
          OR json_type(offer, '$.price.currency') IS NULL THEN 'structure'
        WHEN price_total IS NULL THEN 'price'
        WHEN json_type(offer, '$.itineraries[0].duration') NOT IN ('NULL', 'VARCHAR')
          OR duration_minutes IS NULL THEN 'duration'
        WHEN (json_type(first_leg, '$.departure.at') <> 'NULL' AND departure_time IS NULL)
          OR (json_type(last_leg, '$.arrival.at') <> 'NULL' AND arrival_time IS NULL) THEN 'time'
        WHEN json_type(first_leg, '$.carrierCode') NOT IN ('NULL', 'VARCHAR')
          OR json_type(offer, '$.validatingAirlineCodes[0]') NOT IN ('NULL', 'VARCHAR')
          OR json_type(offer, '$.price.currency') NOT IN ('NULL', 'VARCHAR')
          OR length(carrier_code) > 8 OR length(validating_airline_code) > 8
          OR length(offer_currency) > 3 THEN 'code'
    END AS reject_reason
    FROM offer_fields
),
valid_offers AS (SELECT * FROM offers WHERE reject_reason IS NULL)"""

FARE_COLUMNS = """origin_iata, destination_iata, departure_time, arrival_time, carrier_code,
       validating_airline_code, stops, duration_minutes, price_total, offer_currency AS currency"""

PLAN_CTE = r"""
listed_routes AS (
    SELECT watchlist_id, generate_subscripts(routes, 1) - 1 AS route_pos, unnest(routes) AS route
    FROM watchlists
),
listed_dates AS (
    SELECT *, CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001'
                   THEN try_cast(text AS DATE) END AS departure_date
    FROM (SELECT watchlist_id, generate_subscripts(departure_dates, 1) - 1 AS date_pos,
                 unnest(departure_dates) AS text FROM watchlists)
),
plan AS (
    SELECT watchlist_id, route_pos * len(departure_dates) + date_pos AS plan_pos,
           route.origin, route.destination, departure_date,
           coalesce(adults, 1) AS adults, coalesce(cabin, 'ECONOMY') AS cabin,
           coalesce(currency, 'GBP') AS currency, coalesce(non_stop, false) AS non_stop,
           coalesce(max_offers, 10) AS max_offers
    FROM watchlists JOIN listed_routes USING (watchlist_id) JOIN listed_dates USING (watchlist_id)
    WHERE route.origin IS NOT NULL AND route.destination IS NOT NULL AND departure_date IS NOT NULL
)"""

FEED_MATCHES_CTE = f"""{PLAN_CTE},
matches AS (
    SELECT plan.*, feed_pos, offer,
           (row_number() OVER (PARTITION BY watchlist_id, plan_pos ORDER BY feed_pos) - 1)::INT AS offer_pos
    FROM plan JOIN offer_feed USING (origin, destination, departure_date, adults, cabin, currency)
    WHERE NOT non_stop OR stops = 0
),
found AS (SELECT * FROM matches WHERE offer_pos < max_offers)"""
