"""Query plans for finding the best offers, travel dates and ticket combinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import chains, shopping, transfers
from farelake.plans.common import FARES_CTE
from farelake.sources.inputs import InputTables

_CURRENT_CTE = """
current_offers AS (
    SELECT * FROM fare_snapshots QUALIFY collected_at = max(collected_at) OVER (PARTITION BY search_id)
)"""

_TRIPS_CTE = f"""{FARES_CTE},
trips AS (
    SELECT origin_iata, destination_iata, departure_date, adults, cabin, currency, min(price_total) AS price
    FROM latest WHERE price_total > 0 GROUP BY ALL
)"""


def cheapest_offers_per_search(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return the ``top`` cheapest current offers for each search."""
    return shopping.cheapest_offers_per_search(
        InputTables(spark, data_dir).read("fare_snapshots"), top
    )


CHEAPEST_OFFERS_PER_SEARCH_SQL = f"""
WITH {_CURRENT_CTE}
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY price_total, stops NULLS LAST, snapshot_id)::INT
           AS offer_rank,
       snapshot_id, carrier_code, departure_time, stops, duration_minutes, price_total, collected_at
FROM current_offers WHERE price_total IS NOT NULL QUALIFY offer_rank <= 3
"""


def undominated_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's current offers that are Pareto-optimal on price, duration and stops."""
    return shopping.undominated_offers(
        InputTables(spark, data_dir).read("fare_snapshots")
    )


UNDOMINATED_OFFERS_SQL = f"""
WITH {_CURRENT_CTE},
candidates AS (
    SELECT snapshot_id, search_id, carrier_code, price_total, duration_minutes, stops, collected_at
    FROM current_offers WHERE price_total IS NOT NULL AND stops IS NOT NULL AND duration_minutes > 0
)
SELECT * FROM candidates own WHERE NOT EXISTS (
    FROM candidates rival
    WHERE rival.search_id = own.search_id AND rival.price_total <= own.price_total
      AND rival.duration_minutes <= own.duration_minutes AND rival.stops <= own.stops
      AND (rival.price_total < own.price_total OR rival.duration_minutes < own.duration_minutes
           OR rival.stops < own.stops))
"""


def flexible_date_fares(spark: SparkSession, data_dir: str, days: int = 3) -> DataFrame:
    """Return the cheapest departure date within ``days`` days of each trip, and the resulting saving."""
    return shopping.flexible_date_fares(InputTables(spark, data_dir).history(), days)


FLEXIBLE_DATE_FARES_SQL = f"""
WITH {_TRIPS_CTE}
SELECT own.*, other.departure_date AS best_date, other.price AS best_price,
       (own.price - other.price)::DECIMAL(12,2) AS saving
FROM trips own JOIN trips other USING (origin_iata, destination_iata, adults, cabin, currency)
WHERE abs(other.departure_date - own.departure_date) <= 3
QUALIFY row_number() OVER (
    PARTITION BY own ORDER BY best_price, abs(best_date - own.departure_date), best_date) = 1
"""


def round_trip_fares(
    spark: SparkSession, data_dir: str, max_days: int = 30
) -> DataFrame:
    """Pair each outbound trip with its cheapest tracked return trip within ``max_days`` days."""
    return shopping.round_trip_fares(
        InputTables(spark, data_dir).history(), max_days=max_days
    )


ROUND_TRIP_FARES_SQL = f"""
WITH {_TRIPS_CTE}
SELECT away.* EXCLUDE (price), back.departure_date AS return_date, away.price AS outbound_price,
       back.price AS return_price, away.price + back.price AS total_price
FROM trips away JOIN trips back USING (adults, cabin, currency)
WHERE back.origin_iata = away.destination_iata AND back.destination_iata = away.origin_iata
  AND back.departure_date - away.departure_date BETWEEN 1 AND 30
QUALIFY row_number() OVER (PARTITION BY away ORDER BY return_price, return_date) = 1
"""


def self_transfer_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest two-ticket itinerary for each tracked route, with the through fare for comparison."""
    return transfers.self_transfer_fares(InputTables(spark, data_dir).history())


SELF_TRANSFER_FARES_SQL = f"""
WITH {_TRIPS_CTE},
journeys AS (
    SELECT a.origin_iata, b.destination_iata, a.departure_date, a.adults, a.cabin, a.currency,
           a.destination_iata AS via_iata, a.snapshot_id AS first_snapshot_id,
           b.snapshot_id AS second_snapshot_id, a.price_total + b.price_total AS total_price
    FROM latest a JOIN latest b USING (adults, cabin, currency)
    WHERE b.origin_iata = a.destination_iata AND a.price_total > 0 AND b.price_total > 0
      AND list_unique([a.origin_iata, a.destination_iata, b.destination_iata]) = 3
      AND b.departure_time BETWEEN a.arrival_time + INTERVAL 2 HOUR AND a.arrival_time + INTERVAL 24 HOUR
)
SELECT journeys.*, price AS through_price
FROM journeys SEMI JOIN routes USING (origin_iata, destination_iata)
LEFT JOIN trips USING (origin_iata, destination_iata, departure_date, adults, cabin, currency)
QUALIFY row_number() OVER (PARTITION BY origin_iata, destination_iata, departure_date, adults, cabin, currency
                           ORDER BY total_price, first_snapshot_id, second_snapshot_id) = 1
"""


def cheapest_ticket_chains(
    spark: SparkSession, data_dir: str, starts: int = 10
) -> DataFrame:
    """Return the cheapest ticket chain from each of the top ``starts`` hubs to every reachable airport."""
    return chains.find_cheapest_ticket_chains(
        InputTables(spark, data_dir).history(), starts
    )


CHEAPEST_TICKET_CHAINS_SQL = f"""
WITH RECURSIVE {FARES_CTE},
legs AS (
    SELECT origin_iata, destination_iata, min(price_total) AS through_price FROM fares
    WHERE price_total > 0 AND adults = 1 AND cabin = 'ECONOMY' AND currency = 'GBP' GROUP BY ALL
),
hubs AS (SELECT origin_iata FROM legs GROUP BY ALL ORDER BY count(*) DESC, origin_iata LIMIT 10),
chains(origin_iata, destination_iata, total_price, tickets) AS (
    SELECT origin_iata, origin_iata, 0::DECIMAL(18,2), 0 FROM hubs
    UNION ALL
    SELECT chains.origin_iata, legs.destination_iata, min(total_price + through_price), tickets + 1
    FROM chains JOIN legs ON legs.origin_iata = chains.destination_iata
    WHERE tickets < (SELECT count(DISTINCT origin_iata) FROM legs) GROUP BY ALL
)
SELECT * FROM chains LEFT JOIN legs USING (origin_iata, destination_iata)
WHERE origin_iata <> destination_iata
QUALIFY row_number() OVER (PARTITION BY origin_iata, destination_iata ORDER BY total_price, tickets) = 1
"""
