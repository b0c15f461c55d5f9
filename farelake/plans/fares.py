"""Latest fares, cheapest fares and price trends."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.functions.times import timestamp_literal
from farelake.jobs.maintenance import upsert_cheapest_fares
from farelake.operators import fares, trends
from farelake.plans.common import FARES_CTE, MEAN_PRICE_SQL, create_scratch_output
from farelake.sources.inputs import InputTables


def fare_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fare snapshot to its search config and route."""
    return fares.fare_facts(InputTables(spark, data_dir).history())


FARE_FACTS_SQL = f"""
WITH {FARES_CTE}
SELECT snapshot_id, search_id, route_id, origin_iata, destination_iata, departure_date, adults, cabin,
       currency, non_stop, carrier_code, validating_airline_code, departure_time, arrival_time, stops,
       duration_minutes, price_total, offer_currency, collected_at
FROM fares
"""


def latest_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest collection timestamp."""
    return InputTables(spark, data_dir).history().latest_collection()


LATEST_COLLECTION_SQL = (
    "SELECT max(collected_at) AS latest_collected_at FROM fare_snapshots"
)


def latest_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fares from the latest collection, sorted by ascending price."""
    return fares.latest_fares(InputTables(spark, data_dir).history())


LATEST_FARES_SQL = f"""
WITH {FARES_CTE}
SELECT origin_iata, destination_iata, departure_date, carrier_code, stops, duration_minutes, price_total,
       currency, departure_time, arrival_time, collected_at
FROM latest ORDER BY price_total NULLS LAST
"""


def route_fares(
    spark: SparkSession, data_dir: str, origin: str = "QZV", destination: str = "XKW"
) -> DataFrame:
    """Return one route's fares from the latest collection, sorted by ascending price."""
    return fares.route_fares(
        InputTables(spark, data_dir).history(), origin, destination
    )


ROUTE_FARES_SQL = f"""
WITH {FARES_CTE}
SELECT carrier_code, stops, duration_minutes, price_total, currency
FROM latest WHERE origin_iata = 'QZV' AND destination_iata = 'XKW' ORDER BY price_total NULLS LAST
"""


def cheapest_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum price and latest collection time per route, date and currency, sorted by route."""
    return fares.cheapest_by_route(InputTables(spark, data_dir).history()).orderBy(
        *fares.FARE_GROUP_KEY
    )


CHEAPEST_BY_ROUTE_SQL = (
    f"WITH {FARES_CTE} SELECT * EXCLUDE (route_key) FROM cheapest ORDER BY ALL"
)


def best_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route and departure date with the lowest overall price."""
    return fares.get_best_fare(
        fares.cheapest_by_route(InputTables(spark, data_dir).history())
    )


BEST_FARE_SQL = f"""
WITH {FARES_CTE}
SELECT * EXCLUDE (route_key) FROM cheapest
ORDER BY cheapest_price NULLS LAST, origin_iata, destination_iata, departure_date, currency LIMIT 1
"""


def cheapest_merge(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 3, 28)
) -> DataFrame:
    """Upsert snapshots from ``since`` onwards into a table of earlier cheapest fares and return the diff.

    The upsert runs twice to simulate a retry. It is idempotent, so the second run leaves the table unchanged.
    """
    history = InputTables(spark, data_dir).history()
    output = create_scratch_output(spark)
    is_new = col("collected_at") >= timestamp_literal(since)
    before_df = upsert_cheapest_fares(history.where(~is_new), output)
    upsert_cheapest_fares(history.where(is_new), output)
    return fares.diff_cheapest(
        before_df, upsert_cheapest_fares(history.where(is_new), output)
    )


CHEAPEST_MERGE_SQL = f"""
WITH {FARES_CTE}
SELECT origin_iata, destination_iata, departure_date, currency,
       min(price_total) AS cheapest_price, max(collected_at) AS last_checked,
       min(price_total) FILTER (collected_at < '2025-03-28') AS previous_price,
       CASE WHEN min(collected_at) >= '2025-03-28' THEN 'inserted'
            WHEN max(collected_at) < '2025-03-28' THEN 'unchanged' ELSE 'updated' END AS action
FROM fares GROUP BY ALL
"""


def price_trend(
    spark: SparkSession,
    data_dir: str,
    origin: str = "QZV",
    destination: str = "XKW",
    departure_date: date = date(2025, 5, 17),
) -> DataFrame:
    """Compute the minimum and average price over time for one route and departure date."""
    return trends.price_trend(
        InputTables(spark, data_dir).history(), origin, destination, departure_date
    )


PRICE_TREND_SQL = f"""
WITH {FARES_CTE}
SELECT date_trunc('minute', collected_at) AS snapshot_time, min(price_total) AS min_price,
       {MEAN_PRICE_SQL} AS avg_price
FROM fares WHERE origin_iata = 'QZV' AND destination_iata = 'XKW' AND departure_date = '2025-05-17'
GROUP BY ALL ORDER BY snapshot_time
"""


def chartable_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price trend for each route and departure date with at least two data points."""
    return trends.chartable_trends(InputTables(spark, data_dir).history())


MINUTE_TRENDS_SQL = f"""
WITH {FARES_CTE}
SELECT origin_iata, destination_iata, departure_date, date_trunc('minute', collected_at) AS snapshot_time,
       min(price_total) AS min_price, {MEAN_PRICE_SQL} AS avg_price
FROM fares GROUP BY ALL
"""

CHARTABLE_TRENDS_SQL = f"""
SELECT * FROM ({MINUTE_TRENDS_SQL})
QUALIFY count(*) OVER (PARTITION BY origin_iata, destination_iata, departure_date) >= 2
"""


def daily_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, average and maximum price per route and day."""
    return trends.compute_daily_price_trend(InputTables(spark, data_dir).history())


DAILY_PRICE_TREND_SQL = f"""
WITH {FARES_CTE}
SELECT origin_iata, destination_iata, collected_at::DATE AS collected_date,
       min(price_total) AS min_price, {MEAN_PRICE_SQL} AS avg_price, max(price_total) AS max_price
FROM fares GROUP BY ALL
"""
