"""Metrics, tables and filter options for the fare dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, row_number, struct

from farelake.functions.labels import route_label
from farelake.functions.money import format_money
from farelake.history import FareHistory
from farelake.operators.fares import FARE_GROUP_KEY, cheapest_by_route, latest_fares
from farelake.operators.skew import with_global_row_number
from farelake.operators.trends import chartable_trends
from farelake.schemas import ROUTE_KEY
from farelake.sources.scratch import materialize

# Display names for the columns of the dashboard's tables.
DISPLAY_NAMES = {
    "origin_iata": "Origin",
    "destination_iata": "Destination",
    "departure_date": "Departure",
    "carrier_code": "Carrier",
    "stops": "Stops",
    "duration_minutes": "Duration min",
    "price_total": "Price",
    "currency": "Currency",
    "departure_time": "Dep Time",
    "arrival_time": "Arr Time",
    "cheapest_price": "Cheapest",
    "last_checked": "Last Checked",
}


def build_cheapest_report(history: FareHistory) -> DataFrame:
    """Return the cheapest fares sorted by route, with columns renamed for display."""
    return (
        cheapest_by_route(history)
        .orderBy(*FARE_GROUP_KEY)
        .withColumnsRenamed(DISPLAY_NAMES)
    )


def build_latest_fares_report(history: FareHistory) -> DataFrame:
    """Return the latest fares, cheapest first, with columns renamed for display."""
    return latest_fares(history).drop("collected_at").withColumnsRenamed(DISPLAY_NAMES)


def restore_column_names(report: DataFrame) -> DataFrame:
    """Rename a report's display columns back to their original names."""
    return report.withColumnsRenamed(
        {display_name: name for name, display_name in DISPLAY_NAMES.items()}
    )


def overview_counts(history: FareHistory) -> DataFrame:
    """Return one row with route and snapshot counts, including unmatched rows, and the latest collection time."""
    totals = history.snapshots.agg(
        count("*").alias("total_snapshots"),
        F.max("collected_at").alias("latest_collected_at"),
    )
    return totals.select(_row_count(history.routes).alias("routes_tracked"), "*")


def get_headline_fare(cheapest: DataFrame) -> DataFrame:
    """Return the fare for the overview card: the first row of ``cheapest`` when sorted by route."""
    first_fare = cheapest.orderBy(*FARE_GROUP_KEY).limit(1)
    return first_fare.select(
        concat(lit("Best Fare "), route_label()).alias("headline_label"),
        format_money(col("currency"), col("cheapest_price")).alias("headline_value"),
    )


def overview(history: FareHistory, cheapest: DataFrame, latest: DataFrame) -> DataFrame:
    """Return one row of overview metrics, even if the history is empty."""
    metrics = overview_counts(history).select(
        "*",
        _row_count(latest).alias("latest_rows"),
        _row_count(cheapest).alias("cheapest_rows"),
        get_headline_fare(cheapest).select(struct("*")).scalar().alias("headline"),
    )
    return metrics.select("*", "headline.*").drop("headline")


def get_latest_search_lows(history: FareHistory) -> DataFrame:
    """Aggregate the latest fares to the lowest ``price_total`` per search, which is all the filter options need."""
    lows = (
        history.latest()
        .snapshots.groupBy("search_id")
        .agg(F.min("price_total").alias("price_total"))
    )
    return history.with_search(lows)


def route_options(latest: DataFrame) -> DataFrame:
    """Return the routes in the latest fares as labelled filter options, numbered by ascending price."""
    routes = latest.groupBy(*ROUTE_KEY).agg(F.min("price_total").alias("lowest_price"))
    options = routes.select(
        *ROUTE_KEY, route_label().alias("route_label"), "lowest_price"
    )
    return with_global_row_number(options, "option_pos", "lowest_price", ties=ROUTE_KEY)


def get_departure_date_options(latest: DataFrame) -> DataFrame:
    """Return each route's distinct departure dates in the latest fares, numbered chronologically."""
    dates = latest.select(*ROUTE_KEY, "departure_date").distinct()
    return dates.withColumns(
        {
            "date_label": col("departure_date").cast("string"),
            "date_pos": row_number().over(
                Window.partitionBy(*ROUTE_KEY).orderBy("departure_date")
            ),
        }
    )


def get_default_trends(history: FareHistory, date_options: DataFrame) -> DataFrame:
    """Return the chartable price trend for the earliest departure date of each selectable route.

    The selected searches are materialized first, so Spark knows their size and can filter snapshots during the scan.
    """
    default_dates = date_options.where(col("date_pos") == 1).join(
        history.routes, list(ROUTE_KEY)
    )
    join_keys = ["route_id", "departure_date"]
    configs = materialize(
        history.configs.select("search_id", *join_keys).join(
            default_dates, join_keys, "left_semi"
        )
    )
    snapshots = history.snapshots.join(configs, "search_id", "left_semi")
    return chartable_trends(FareHistory(snapshots, configs, history.routes)).select(
        *ROUTE_KEY,
        route_label().alias("route_label"),
        "departure_date",
        "snapshot_time",
        "min_price",
        "avg_price",
    )


def _row_count(df: DataFrame) -> Column:
    return df.agg(count("*")).scalar()
