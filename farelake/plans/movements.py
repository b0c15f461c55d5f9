"""Time series analysis of price changes in the fare history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import movements
from farelake.plans.common import MEAN_PRICE_SQL
from farelake.sources.inputs import InputTables

LOWS_CTE = """
lows AS (
    SELECT search_id, collected_at, min(price_total) AS price,
           lag(collected_at) OVER timeline AS previous_at,
           lag(min(price_total)) OVER timeline AS previous_price
    FROM fare_snapshots WHERE price_total IS NOT NULL GROUP BY search_id, collected_at
    WINDOW timeline AS (PARTITION BY search_id ORDER BY collected_at)
)"""

_DAYS_CTE = """
days AS (
    SELECT search_id, collected_at::DATE AS price_date, min(price_total) AS day_low
    FROM fare_snapshots WHERE price_total IS NOT NULL GROUP BY ALL
)"""

_FLIGHTS_CTE = """
flights AS (
    SELECT search_id, carrier_code, departure_time, arrival_time, collected_at, min(price_total) AS price
    FROM fare_snapshots
    WHERE COLUMNS(['carrier_code', 'departure_time', 'arrival_time', 'price_total']) IS NOT NULL GROUP BY ALL
)"""


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes in each search's minimum price between consecutive collections."""
    return movements.price_changes(_read_snapshots(spark, data_dir))


PRICE_CHANGES_SQL = f"""
WITH {LOWS_CTE}
SELECT *, price - previous_price AS price_change, price / nullif(previous_price, 0) AS price_ratio
FROM lows WHERE price <> previous_price
"""


def record_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collections in which a search's price fell below its previous all-time low."""
    return movements.record_lows(_read_snapshots(spark, data_dir))


RECORD_LOWS_SQL = f"""
WITH {LOWS_CTE}
SELECT search_id, low.collected_at, low.price, min(earlier.price) AS previous_record,
       first(earlier.collected_at ORDER BY earlier.price, earlier.collected_at) AS previous_record_at
FROM lows low JOIN lows earlier USING (search_id) WHERE earlier.collected_at < low.collected_at
GROUP BY search_id, low.collected_at, low.price HAVING low.price < previous_record
"""


def current_versus_lowest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each search's latest price with its all-time low."""
    return movements.current_versus_lowest(_read_snapshots(spark, data_dir))


CURRENT_VERSUS_LOWEST_SQL = f"""
WITH {LOWS_CTE},
newest AS (SELECT * FROM lows QUALIFY collected_at = max(collected_at) OVER (PARTITION BY search_id)),
records AS (
    SELECT * FROM fare_snapshots WHERE price_total IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY price_total, collected_at, snapshot_id) = 1
)
SELECT search_id, newest.collected_at AS current_at, price AS current_price,
       records.collected_at AS lowest_at, price_total AS lowest_price, carrier_code AS lowest_carrier,
       price - price_total AS above_lowest
FROM newest JOIN records USING (search_id)
"""


def biggest_price_drops(
    spark: SparkSession, data_dir: str, top: int = 100
) -> DataFrame:
    """Return the ``top`` searches by relative price drop in the latest collection."""
    return movements.biggest_price_drops(InputTables(spark, data_dir).history(), top)


BIGGEST_PRICE_DROPS_SQL = f"""
WITH {LOWS_CTE},
drops AS (
    SELECT search_id, origin_iata, destination_iata, departure_date, currency, previous_price, price,
           (price * 100) / (previous_price * 100) AS price_ratio
    FROM lows JOIN search_configs USING (search_id) JOIN routes USING (route_id)
    WHERE collected_at = (SELECT max(collected_at) FROM fare_snapshots)
      AND price > 0 AND price < previous_price
)
SELECT row_number() OVER (ORDER BY price_ratio, search_id)::INT AS drop_rank, * FROM drops
QUALIFY drop_rank <= 100
"""


def filled_daily_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's daily minimum price, forward-filling days without a collection."""
    return movements.filled_daily_lows(_read_snapshots(spark, data_dir))


FILLED_DAILY_LOWS_SQL = f"""
WITH {_DAYS_CTE},
calendar AS (
    SELECT search_id, unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE AS day
    FROM days GROUP BY search_id
)
SELECT calendar.search_id, day AS price_date, day_low AS price, (day - days.price_date)::INT AS age_days
FROM calendar ASOF JOIN days ON calendar.search_id = days.search_id AND day >= days.price_date
"""


def rolling_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's daily minimum price with its rolling seven-day minimum, mean and maximum."""
    return movements.rolling_price_trend(_read_snapshots(spark, data_dir))


ROLLING_PRICE_TREND_SQL = f"""
WITH {_DAYS_CTE}
SELECT search_id, price_date, day_low, count(*)::INT AS window_days, min(price_total) AS min_7d,
       {MEAN_PRICE_SQL} AS avg_7d, max(price_total) AS max_7d
FROM days JOIN days AS week(search_id, seen_on, price_total) USING (search_id)
WHERE price_date - seen_on BETWEEN 0 AND 6 GROUP BY ALL
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers relative to each search's median price, such as mistake fares and price spikes."""
    return movements.price_outliers(_read_snapshots(spark, data_dir))


PRICE_OUTLIERS_SQL = """
WITH judged AS (
    SELECT search_id, median((price_total * 100)::BIGINT) AS median_cents
    FROM fare_snapshots GROUP BY ALL HAVING count(price_total) >= 20
)
SELECT snapshot_id, search_id, collected_at, price_total, median_cents / 100 AS median_price,
       CASE WHEN price_total * 300 < median_cents THEN 'low'
            WHEN price_total * 100 > 3 * median_cents THEN 'high' END AS direction
FROM fare_snapshots JOIN judged USING (search_id) WHERE direction IS NOT NULL
"""


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's price history as SCD Type 2 rows, one per interval of constant price."""
    return movements.price_spells(_read_snapshots(spark, data_dir))


PRICE_SPELLS_SQL = f"""
WITH {_FLIGHTS_CTE},
ended AS (
    SELECT seen.*, min(later.collected_at)
               FILTER (later.collected_at > seen.collected_at AND later.price <> seen.price) AS valid_to
    FROM flights seen JOIN flights later USING (search_id, carrier_code, departure_time, arrival_time)
    GROUP BY ALL
)
SELECT search_id, carrier_code, departure_time, arrival_time, min(collected_at) AS valid_from, valid_to,
       max(collected_at) AS last_seen, price, count(*) AS observations
FROM ended GROUP BY ALL
"""


def flight_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each search's added, removed, repriced and unchanged flights between consecutive collections."""
    return movements.flight_churn(_read_snapshots(spark, data_dir))


FLIGHT_CHURN_SQL = f"""
WITH {_FLIGHTS_CTE},
steps AS (
    SELECT *, lag(collected_at) OVER (PARTITION BY search_id ORDER BY collected_at) AS previous_at
    FROM (SELECT DISTINCT search_id, collected_at FROM flights) QUALIFY previous_at IS NOT NULL
),
present AS (SELECT * FROM steps NATURAL JOIN flights),
past AS (
    SELECT * FROM steps
    NATURAL JOIN (SELECT * RENAME (collected_at AS previous_at, price AS old_price) FROM flights)
)
SELECT search_id, collected_at, previous_at,
       count(*) FILTER (old_price IS NULL) AS appeared, count(*) FILTER (price IS NULL) AS vanished,
       count(*) FILTER (price < old_price) AS cheaper, count(*) FILTER (price > old_price) AS dearer,
       count(*) FILTER (price = old_price) AS same_price
FROM present NATURAL FULL JOIN past GROUP BY ALL
"""


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).read("fare_snapshots")
