"""Expand watchlists into planned searches and match them against the offer feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farelake.jobs import fetch
from farelake.jobs.dashboard import publish_watchlist_reports
from farelake.operators import search, watchlists
from farelake.plans.common import (
    DEFAULT_CLOCK,
    FARES_CTE,
    FEED_MATCHES_CTE,
    PLAN_CTE,
    create_scratch_output,
    create_scratch_store,
)
from farelake.schemas import PLAN_KEY
from farelake.sources.inputs import InputTables


def watchlist_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist's search settings, with nulls replaced by defaults."""
    filled_df = search.watchlist_defaults(
        InputTables(spark, data_dir).read("watchlists")
    )
    return filled_df.select("watchlist_id", *search.DEFAULT_SETTINGS)


WATCHLIST_DEFAULTS_SQL = """
SELECT watchlist_id, coalesce(adults, 1) AS adults, coalesce(cabin, 'ECONOMY') AS cabin,
       coalesce(currency, 'GBP') AS currency, coalesce(non_stop, false) AS non_stop,
       coalesce(max_offers, 10) AS max_offers
FROM watchlists
"""


def search_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the watchlists into one row per planned search."""
    return search.build_search_plan(InputTables(spark, data_dir).read("watchlists"))


SEARCH_PLAN_SQL = f"WITH {PLAN_CTE} SELECT * FROM plan"


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the API request parameters for each planned search."""
    return search.search_requests(search_plan(spark, data_dir))


SEARCH_REQUESTS_SQL = f"""
WITH {PLAN_CTE}
SELECT watchlist_id, plan_pos, origin AS "originLocationCode", destination AS "destinationLocationCode",
       departure_date::VARCHAR AS "departureDate", adults, cabin AS "travelClass",
       currency AS "currencyCode", non_stop::VARCHAR AS "nonStop", max_offers AS "max"
FROM plan
"""


def offer_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per distinct request, the feed rows within at least one search's ``max_offers`` limit."""
    return search.offer_cap(
        search_plan(spark, data_dir), InputTables(spark, data_dir).read("offer_feed")
    )


OFFER_CAP_SQL = f"""
WITH {FEED_MATCHES_CTE}
SELECT DISTINCT origin, destination, departure_date, adults, cabin, currency, non_stop, offer_pos, feed_pos
FROM found
"""


def offer_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching feed offers for each planned search, up to its ``max_offers`` limit."""
    offers_df = search.offer_search(
        search_plan(spark, data_dir), InputTables(spark, data_dir).read("offer_feed")
    )
    return offers_df.select(*PLAN_KEY, "offer_pos", "feed_pos", "offer")


OFFER_SEARCH_SQL = f"WITH {FEED_MATCHES_CTE} SELECT watchlist_id, plan_pos, offer_pos, feed_pos, offer FROM found"


def offer_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers that match each planned search and how many its ``max_offers`` limit excludes."""
    feed_df = InputTables(spark, data_dir).read("offer_feed")
    counts_df = search.offer_availability(search_plan(spark, data_dir), feed_df)
    return counts_df.select(
        *PLAN_KEY, "matching_offers", "returned_offers", "hidden_offers"
    )


OFFER_AVAILABILITY_SQL = f"""
WITH {FEED_MATCHES_CTE}
SELECT watchlist_id, plan_pos, count(feed_pos) AS matching_offers,
       count(*) FILTER (offer_pos < plan.max_offers) AS returned_offers,
       matching_offers - returned_offers AS hidden_offers
FROM plan LEFT JOIN matches USING (watchlist_id, plan_pos) GROUP BY watchlist_id, plan_pos
"""


def fetch_and_archive(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Run the fetch stage and return the archive entries that it wrote."""
    tables = InputTables(spark, data_dir)
    archive = create_scratch_store(spark).raw_archive
    entries_df = fetch.fetch_and_archive(
        tables.read("watchlists"), tables.read("offer_feed"), archive, now
    )
    return entries_df.select(*PLAN_KEY, "file_name", "offer_count", "content")


FETCH_AND_ARCHIVE_SQL = f"""
WITH {FEED_MATCHES_CTE}
SELECT watchlist_id, plan_pos,
       concat_ws('_', origin, destination, departure_date, '{DEFAULT_CLOCK:%Y%m%d_%H%M%S}.json') AS file_name,
       count(*)::INT AS offer_count,
       '[' || string_agg(if(json_valid(offer), offer, 'null'), ',' ORDER BY feed_pos) || ']' AS content
FROM found GROUP BY ALL
"""


def watchlist_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the watchlists and return one row per validation error."""
    return watchlists.watchlist_validation(
        InputTables(spark, data_dir).read("watchlists")
    )


WATCHLIST_VALIDATION_SQL = f"""
WITH {PLAN_CTE},
findings AS (
    SELECT watchlist_id, unnest([
               if(coalesce(len(routes), 0) = 0, 'no_routes', NULL),
               if(coalesce(len(departure_dates), 0) = 0, 'no_dates', NULL),
               if(adults < 1, 'bad_adults', NULL),
               if(max_offers < 1, 'bad_max_offers', NULL),
               if(length(cabin) > 20, 'bad_cabin', NULL),
               if(length(currency) > 3, 'bad_currency', NULL)]) AS problem, -1 AS list_pos
    FROM watchlists
    UNION ALL
    SELECT watchlist_id, 'bad_route', route_pos FROM listed_routes
    WHERE (route.origin SIMILAR TO '[A-Z]{{3}}' AND route.destination SIMILAR TO '[A-Z]{{3}}') IS NOT TRUE
    UNION ALL
    SELECT watchlist_id, 'repeated_route', route_pos FROM listed_routes
    WHERE route.origin IS NOT NULL AND route.destination IS NOT NULL
    QUALIFY route_pos > min(route_pos) OVER (PARTITION BY watchlist_id, route.origin, route.destination)
    UNION ALL
    SELECT watchlist_id, 'bad_date', date_pos FROM listed_dates WHERE departure_date IS NULL
    UNION ALL
    SELECT watchlist_id, 'repeated_date', date_pos FROM listed_dates WHERE text IS NOT NULL
    QUALIFY date_pos > min(date_pos) OVER (PARTITION BY watchlist_id, text)
)
SELECT watchlist_id, problem, list_pos::INT AS list_pos FROM findings WHERE problem IS NOT NULL
"""


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the snapshot count and data freshness for each planned search."""
    return watchlists.watchlist_coverage(
        search_plan(spark, data_dir), InputTables(spark, data_dir).history()
    )


WATCHLIST_COVERAGE_SQL = f"""
WITH {FARES_CTE}, {PLAN_CTE}
SELECT watchlist_id, plan_pos, count(snapshot_id) AS snapshot_count, max(collected_at) AS last_collected,
       CASE WHEN count(snapshot_id) = 0 THEN 'never'
            WHEN max(collected_at) = (SELECT max(collected_at) FROM fare_snapshots) THEN 'current'
            ELSE 'stale' END AS state
FROM plan LEFT JOIN (SELECT *, origin_iata AS origin, destination_iata AS destination FROM fares)
     USING (origin, destination, departure_date, adults, cabin, currency, non_stop)
GROUP BY watchlist_id, plan_pos
"""


def watchlist_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish watchlist reports with each search's latest cheapest offer, price change and below-threshold flag."""
    tables = InputTables(spark, data_dir)
    watchlists_df = tables.read("watchlists")
    thresholds_df = tables.read("alert_thresholds")
    return publish_watchlist_reports(
        watchlists_df, thresholds_df, tables.history(), create_scratch_output(spark)
    )


WATCHLIST_REPORT_SQL = f"""
WITH {FARES_CTE}, {PLAN_CTE},
best AS (
    SELECT *, origin_iata AS origin, destination_iata AS destination FROM fares WHERE price_total IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY origin, destination, departure_date, adults, cabin, currency, non_stop, collected_at
        ORDER BY price_total, snapshot_id)
),
newest AS (
    SELECT * EXCLUDE (route_key), price_total - lag(price_total) OVER so_far AS price_change,
           min(price_total) OVER so_far AS lowest_price
    FROM best
    WINDOW so_far AS (
        PARTITION BY origin, destination, departure_date, adults, cabin, currency, non_stop ORDER BY collected_at)
    QUALIFY lead(collected_at) OVER so_far IS NULL
)
SELECT watchlist_id, plan_pos, route_key, departure_date, currency, collected_at AS checked_at, price_total,
       carrier_code, stops, duration_minutes, price_change, lowest_price, threshold,
       (price_total < threshold) IS TRUE AS below_threshold
FROM (SELECT *, origin || '-' || destination AS route_key FROM plan)
LEFT JOIN newest USING (origin, destination, departure_date, adults, cabin, currency, non_stop)
LEFT JOIN alert_thresholds USING (route_key)
"""
