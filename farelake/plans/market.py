"""Aggregations by route, carrier and booking lead time over the full fare history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.jobs.maintenance import publish_flight_sketches
from farelake.operators import market, sketches
from farelake.plans.common import FARES_CTE, MEAN_PRICE_SQL, create_scratch_output
from farelake.sources.inputs import InputTables

DAILY_LOWS_CTE = f"""{FARES_CTE},
days AS (
    SELECT search_id, origin_iata, destination_iata, departure_date, adults, cabin, currency,
           collected_at::DATE AS price_date, min(price_total) AS day_low
    FROM fares WHERE price_total > 0 GROUP BY ALL
)"""


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the price per adult by booking lead time in weeks."""
    return market.booking_curve(InputTables(spark, data_dir).history())


BOOKING_CURVE_SQL = f"""
WITH {DAILY_LOWS_CTE}
SELECT origin_iata, destination_iata, cabin, currency,
       ((departure_date - price_date) // 7)::INT AS weeks_ahead, count(*) AS observations,
       min(day_low / adults) AS min_price, median(day_low / adults) AS median_price
FROM days WHERE adults >= 1 AND price_date <= departure_date GROUP BY ALL
"""


def carrier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's prices with the cheapest offers on each route."""
    return market.carrier_comparison(InputTables(spark, data_dir).history())


CARRIER_COMPARISON_SQL = f"""
WITH {FARES_CTE},
bids AS (
    SELECT origin_iata, destination_iata, search_id, collected_at, carrier_code, min(price_total) AS bid
    FROM fares WHERE price_total > 0 AND carrier_code IS NOT NULL GROUP BY ALL
)
SELECT origin_iata, destination_iata, carrier_code, count(*) AS contests,
       count(*) FILTER (bid = lowest) AS wins, avg(bid / lowest) AS avg_price_ratio
FROM (SELECT *, min(bid) OVER (PARTITION BY search_id, collected_at) AS lowest FROM bids) GROUP BY ALL
"""


def nonstop_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price ratio of nonstop to connecting flights per route and cabin."""
    return market.nonstop_premium(InputTables(spark, data_dir).history())


NONSTOP_PREMIUM_SQL = f"""
WITH {FARES_CTE},
ratios AS (
    SELECT origin_iata, destination_iata, cabin, search_id, collected_at,
           min(price_total) FILTER (stops = 0) / min(price_total) FILTER (stops > 0) AS ratio
    FROM fares WHERE price_total > 0 GROUP BY ALL
)
SELECT origin_iata, destination_iata, cabin, count(*) AS comparisons,
       count(*) FILTER (ratio < 1) AS nonstop_cheaper, median(ratio) AS median_ratio
FROM ratios WHERE ratio IS NOT NULL GROUP BY ALL
"""


def fare_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained daily price index per origin airport from searches priced on consecutive days."""
    return market.fare_index(InputTables(spark, data_dir).history())


FARE_INDEX_SQL = f"""
WITH {DAILY_LOWS_CTE},
moves AS (
    SELECT today.origin_iata, today.price_date AS index_date, count(*) AS matched_searches,
           geomean(today.day_low / yesterday.day_low) AS day_ratio
    FROM days today JOIN days yesterday USING (search_id)
    WHERE yesterday.price_date = today.price_date - 1 GROUP BY ALL
)
SELECT *, 100 * product(day_ratio) OVER (PARTITION BY origin_iata ORDER BY index_date) AS index_value
FROM moves
"""


def fare_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the fare history at the currency, origin, route and departure month levels."""
    return market.fare_rollup(InputTables(spark, data_dir).history())


FARE_ROLLUP_SQL = f"""
WITH {FARES_CTE},
dated AS (SELECT *, strftime(departure_date, '%Y-%m') AS month FROM fares)
SELECT CASE grouping(dated.origin_iata, dated.destination_iata, month)
           WHEN 7 THEN 'currency' WHEN 3 THEN 'origin' WHEN 1 THEN 'route' ELSE 'month' END AS level,
       currency, coalesce(dated.origin_iata, '*') AS origin_iata,
       coalesce(dated.destination_iata, '*') AS destination_iata, coalesce(month, '*') AS departure_month,
       count(*) AS snapshots, count(DISTINCT search_id) AS searches, count(DISTINCT carrier_code) AS carriers,
       min(price_total) AS min_price, {MEAN_PRICE_SQL} AS avg_price, max(price_total) AS max_price
FROM dated GROUP BY currency, ROLLUP (dated.origin_iata, dated.destination_iata, month)
"""


def busiest_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all snapshots."""
    return market.busiest_routes(InputTables(spark, data_dir).history(), min_share)


BUSIEST_ROUTES_SQL = f"""
WITH {FARES_CTE}
SELECT origin_iata, destination_iata, count(*) AS snapshots, sum(count(*)) OVER ()::BIGINT AS total_snapshots
FROM fares GROUP BY origin_iata, destination_iata QUALIFY snapshots >= 0.002 * total_snapshots
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles as a guide for setting thresholds."""
    return sketches.approx_price_quantiles(InputTables(spark, data_dir).history())


def approx_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write weekly flight sketches and use them to estimate the distinct flight count per origin airport."""
    weekly_sketches_df = publish_flight_sketches(
        InputTables(spark, data_dir).history(), create_scratch_output(spark)
    )
    return sketches.approx_distinct_flights(weekly_sketches_df)
