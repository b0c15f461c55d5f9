"""Plans for alerting on fares below their price threshold."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farelake.jobs.alerts import check_alerts
from farelake.jobs.cycle import run_cycle
from farelake.operators import alerts
from farelake.operators.fares import cheapest_by_route
from farelake.plans.common import (
    DEFAULT_CLOCK,
    FARES_CTE,
    FEED_MATCHES_CTE,
    OFFERS_CTE,
    create_scratch_store,
)
from farelake.sources.inputs import InputTables


def fare_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watched routes and dates whose all-time lowest price is below their threshold."""
    tables = InputTables(spark, data_dir)
    triggered_alerts = alerts.fare_alerts(
        cheapest_by_route(tables.history()), tables.read("alert_thresholds")
    )
    return triggered_alerts.select(*alerts.ALERT_COLUMNS)


FARE_ALERTS_SQL = f"""
WITH {FARES_CTE}
SELECT route_key, departure_date, currency, cheapest_price, threshold
FROM cheapest JOIN alert_thresholds USING (route_key) WHERE cheapest_price < threshold
"""


def threshold_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap between the cheapest price and the threshold for each watched route and date."""
    tables = InputTables(spark, data_dir)
    return alerts.threshold_lookup(
        cheapest_by_route(tables.history()), tables.read("alert_thresholds")
    )


THRESHOLD_LOOKUP_SQL = f"""
WITH {FARES_CTE}
SELECT route_key, departure_date, currency, cheapest_price, threshold, cheapest_price - threshold AS gap
FROM cheapest JOIN alert_thresholds USING (route_key) WHERE threshold IS NOT NULL
"""


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of an alert check."""
    tables = InputTables(spark, data_dir)
    return alerts.summarize_alerts(
        cheapest_by_route(tables.history()), tables.read("alert_thresholds")
    )


ALERT_SUMMARY_SQL = f"""
WITH {FARES_CTE}
SELECT count(*) AS rows_checked, count(*) FILTER (cheapest_price < threshold) AS alerts_triggered,
       CASE WHEN rows_checked = 0 THEN 'no_data' WHEN alerts_triggered = 0 THEN 'none_triggered'
            ELSE 'triggered' END AS outcome
FROM cheapest LEFT JOIN alert_thresholds USING (route_key)
"""


def alert_messages(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Preview the messages that an alert check would post, without writing anything."""
    return alerts.alert_messages(fare_alerts(spark, data_dir), now).select(
        *alerts.MESSAGE_COLUMNS
    )


def alert_check(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Run the alert job and return its messages from the outbox."""
    tables = InputTables(spark, data_dir)
    report = check_alerts(
        create_scratch_store(spark, tables), tables.read("alert_thresholds"), now
    )
    return report.messages.select(*alerts.MESSAGE_COLUMNS)


ALERT_MESSAGES_SQL = f"""
SELECT route_key, departure_date, currency, channel, cheapest_price, threshold,
       CASE channel
           WHEN 'console' THEN concat_ws(chr(10),
               '[2025-04-06 06:00:00 UTC] FARE ALERT',
               '  Route:     ' || route_key,
               '  Price:     ' || currency || ' ' || cheapest_price,
               '  Threshold: ' || currency || ' ' || threshold,
               '  Status:    BELOW threshold — consider booking')
           ELSE concat_ws(chr(10),
               '✈️ *Fare Alert*',
               'Route: `' || route_key || '`',
               'Price: *' || currency || ' ' || cheapest_price || '*',
               'Threshold: ' || currency || ' ' || threshold,
               'Status: Below threshold — consider booking',
               '_2025-04-06 06:00 UTC_')
       END AS message
FROM (SELECT *, unnest(['console', 'chat']) AS channel FROM ({FARE_ALERTS_SQL}))
"""

ALERT_CHECK_SQL = ALERT_MESSAGES_SQL


def alert_outbox(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Run the alert job and return the outbox rows that a sender consumes, including each message's key."""
    tables = InputTables(spark, data_dir)
    store = create_scratch_store(spark, tables)
    check_alerts(store, tables.read("alert_thresholds"), now)
    return store.outbox.read().select(
        "check_id", "checked_at", *alerts.ALERT_KEY, "channel", "message"
    )


ALERT_OUTBOX_SQL = f"""
SELECT '{DEFAULT_CLOCK.isoformat()}' AS check_id, TIMESTAMP '{DEFAULT_CLOCK}' AS checked_at,
       route_key, departure_date, currency, channel, message
FROM ({ALERT_MESSAGES_SQL})
"""


def current_fare_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for fares in the latest collection, each with its cheapest offer."""
    tables = InputTables(spark, data_dir)
    return alerts.current_fare_alerts(tables.history(), tables.read("alert_thresholds"))


CURRENT_FARE_ALERTS_SQL = f"""
WITH {FARES_CTE}
SELECT route_key, departure_date, currency, snapshot_id, carrier_code, departure_time, price_total, threshold
FROM latest JOIN alert_thresholds USING (route_key) WHERE price_total < threshold
QUALIFY row_number() OVER (PARTITION BY origin_iata, destination_iata, departure_date, currency
                           ORDER BY price_total, snapshot_id) = 1
"""


def below_threshold_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each watched fare was below its threshold."""
    tables = InputTables(spark, data_dir)
    return alerts.below_threshold_spells(
        tables.history(), tables.read("alert_thresholds")
    )


BELOW_THRESHOLD_SPELLS_SQL = f"""
WITH {FARES_CTE},
lows AS (
    SELECT route_key, departure_date, currency, threshold, collected_at, min(price_total) AS price
    FROM fares JOIN alert_thresholds USING (route_key) WHERE price_total IS NOT NULL GROUP BY ALL
),
marked AS (
    SELECT *, min(collected_at) FILTER (price >= threshold) OVER (
                  PARTITION BY route_key, departure_date, currency ORDER BY collected_at DESC) AS ended_at
    FROM lows
)
SELECT route_key, departure_date, currency, min(collected_at) AS started_at,
       max(collected_at) AS last_below_at, ended_at, count(*) AS observations, min(price) AS lowest_price,
       threshold
FROM marked WHERE price < threshold GROUP BY ALL
"""


def threshold_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which routes have a threshold and which thresholds match no route."""
    tables = InputTables(spark, data_dir)
    return alerts.threshold_coverage(
        tables.read("routes"), tables.read("alert_thresholds")
    )


THRESHOLD_COVERAGE_SQL = """
WITH keys AS (
    SELECT origin_iata || '-' || destination_iata AS route_key, true AS is_route FROM routes
    UNION SELECT route_key, false FROM alert_thresholds
),
spellings AS (
    SELECT route_key, bool_or(is_route) AS is_route,
           translate(trim(route_key, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy
    FROM keys GROUP BY route_key
)
SELECT route_key, threshold,
       CASE WHEN is_route THEN if(threshold IS NULL, 'unwatched', 'watched')
            WHEN tidy IN (SELECT tidy FROM spellings WHERE is_route) THEN 'misspelt'
            WHEN route_key IN (SELECT destination_iata || '-' || origin_iata FROM routes) THEN 'reversed'
            ELSE 'unknown' END AS state
FROM spellings LEFT JOIN alert_thresholds USING (route_key)
"""


def watchlist_to_alerts(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Run a full monitoring cycle and return the resulting alerts, flagging the new ones."""
    tables = InputTables(spark, data_dir)
    inputs = (
        tables.read(name) for name in ("watchlists", "offer_feed", "alert_thresholds")
    )
    return run_cycle(*inputs, create_scratch_store(spark, tables), now).alerts


WATCHLIST_TO_ALERTS_SQL = f"""
WITH {FARES_CTE}, {FEED_MATCHES_CTE},
answers AS (
    SELECT origin || '-' || destination AS route_key, departure_date, currency,
           CASE WHEN json_valid(offer) THEN offer::JSON END AS document, [document] AS elements
    FROM found
), {OFFERS_CTE},
prices AS (
    SELECT route_key, departure_date, currency, price_total, collected_at, true AS is_old FROM fares
    UNION ALL
    SELECT route_key, departure_date, currency, price_total, TIMESTAMP '{DEFAULT_CLOCK}', false
    FROM valid_offers
)
SELECT route_key, departure_date, currency, min(price_total) AS cheapest_price, threshold,
       max(collected_at) AS last_checked, count(*) FILTER (is_old AND price_total < threshold) = 0 AS is_new
FROM prices JOIN alert_thresholds USING (route_key)
GROUP BY route_key, departure_date, currency, threshold HAVING cheapest_price < threshold
"""
