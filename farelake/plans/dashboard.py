"""Plans for the dashboard's metrics, tables and filter options."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.jobs.dashboard import refresh_dashboard, refresh_route_pages
from farelake.operators import dashboard
from farelake.operators.fares import cheapest_by_route
from farelake.plans.common import FARES_CTE, create_scratch_output
from farelake.plans.fares import CHARTABLE_TRENDS_SQL
from farelake.sources.inputs import InputTables


def overview_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route count, snapshot count and latest collection time."""
    return dashboard.overview_counts(InputTables(spark, data_dir).history())


OVERVIEW_COUNTS_SQL = """
SELECT (SELECT count(*) FROM routes) AS routes_tracked, count(*) AS total_snapshots,
       max(collected_at) AS latest_collected_at
FROM fare_snapshots
"""


def headline_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and amount for the overview's fare card."""
    return dashboard.get_headline_fare(
        cheapest_by_route(InputTables(spark, data_dir).history())
    )


HEADLINE_FARE_SQL = f"""
WITH {FARES_CTE}
SELECT 'Best Fare ' || origin_iata || ' to ' || destination_iata AS headline_label,
       currency || ' ' || cheapest_price AS headline_value
FROM cheapest ORDER BY origin_iata, destination_iata, departure_date, currency LIMIT 1
"""


def cheapest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest fares table, formatted for the dashboard."""
    return dashboard.build_cheapest_report(InputTables(spark, data_dir).history())


CHEAPEST_REPORT_SQL = f"""
WITH {FARES_CTE}
SELECT origin_iata AS "Origin", destination_iata AS "Destination", departure_date AS "Departure",
       currency AS "Currency", cheapest_price AS "Cheapest", last_checked AS "Last Checked"
FROM cheapest ORDER BY ALL
"""


def latest_fares_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fares table, formatted for the dashboard."""
    return dashboard.build_latest_fares_report(InputTables(spark, data_dir).history())


LATEST_FARES_REPORT_SQL = f"""
WITH {FARES_CTE}
SELECT origin_iata AS "Origin", destination_iata AS "Destination", departure_date AS "Departure",
       carrier_code AS "Carrier", stops AS "Stops", duration_minutes AS "Duration min",
       price_total AS "Price", currency AS "Currency", departure_time AS "Dep Time",
       arrival_time AS "Arr Time"
FROM latest ORDER BY price_total NULLS LAST
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's main page and return its overview row."""
    return refresh_dashboard(
        InputTables(spark, data_dir).history(), create_scratch_output(spark)
    )


DASHBOARD_REFRESH_SQL = f"""
WITH {FARES_CTE}
SELECT counts.*, (SELECT count(*) FROM latest) AS latest_rows,
       (SELECT count(*) FROM cheapest) AS cheapest_rows, headline.*
FROM ({OVERVIEW_COUNTS_SQL}) counts LEFT JOIN ({HEADLINE_FARE_SQL}) headline ON true
"""


def route_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectable routes, ranked by lowest price."""
    return dashboard.route_options(
        dashboard.get_latest_search_lows(InputTables(spark, data_dir).history())
    )


ROUTE_OPTIONS_SQL = f"""
WITH {FARES_CTE}
SELECT origin_iata, destination_iata, origin_iata || ' to ' || destination_iata AS route_label,
       min(price_total) AS lowest_price,
       row_number() OVER (ORDER BY lowest_price NULLS LAST, origin_iata, destination_iata) AS option_pos
FROM latest GROUP BY origin_iata, destination_iata
"""


def departure_date_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectable departure dates for each route."""
    return dashboard.get_departure_date_options(
        dashboard.get_latest_search_lows(InputTables(spark, data_dir).history())
    )


DEPARTURE_DATE_OPTIONS_SQL = f"""
WITH {FARES_CTE}
SELECT *, strftime(departure_date, '%Y-%m-%d') AS date_label,
       row_number() OVER (PARTITION BY origin_iata, destination_iata ORDER BY departure_date)::INT AS date_pos
FROM (SELECT DISTINCT origin_iata, destination_iata, departure_date FROM latest)
"""


def route_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's route pages and return each page's default price trend."""
    return refresh_route_pages(
        InputTables(spark, data_dir).history(), create_scratch_output(spark)
    )


ROUTE_ANALYSIS_SQL = f"""
WITH {FARES_CTE},
preselected AS (
    SELECT origin_iata, destination_iata, min(departure_date) AS departure_date FROM latest GROUP BY ALL
)
SELECT origin_iata, destination_iata, origin_iata || ' to ' || destination_iata AS route_label,
       departure_date, snapshot_time, min_price, avg_price
FROM ({CHARTABLE_TRENDS_SQL}) JOIN preselected USING (origin_iata, destination_iata, departure_date)
"""
