"""Latest and cheapest fares.

Amounts are reported under the search's requested currency and are never converted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, when

from farelake.history import FareHistory, is_route
from farelake.schemas import (
    DATE,
    OFFER_DETAIL_COLUMNS,
    PRICE,
    ROUTE_KEY,
    SEARCH_SETTING_COLUMNS,
    TEXT,
    TIME,
    columns,
)

FARE_GROUP_KEY = (*ROUTE_KEY, "departure_date", "currency")
CHEAPEST_SCHEMA = columns(
    origin_iata=TEXT,
    destination_iata=TEXT,
    departure_date=DATE,
    currency=TEXT,
    cheapest_price=PRICE,
    last_checked=TIME,
)
OFFER_SUMMARY_COLUMNS = (
    "carrier_code",
    "stops",
    "duration_minutes",
    "price_total",
    "currency",
)
LATEST_FARE_COLUMNS = (
    *ROUTE_KEY,
    "departure_date",
    *OFFER_SUMMARY_COLUMNS,
    "departure_time",
    "arrival_time",
    "collected_at",
)


def fare_facts(history: FareHistory) -> DataFrame:
    """Join each snapshot to its search and route, dropping snapshots that are missing either."""
    id_columns = ("snapshot_id", "search_id", "route_id")
    snapshot_columns = (*OFFER_DETAIL_COLUMNS, "offer_currency", "collected_at")
    return history.fares().select(
        *id_columns, *ROUTE_KEY, *SEARCH_SETTING_COLUMNS, *snapshot_columns
    )


def latest_fares(history: FareHistory) -> DataFrame:
    """Return all fares in the latest collection, sorted by ascending price with nulls last."""
    return _sort_by_price(history.latest().fares()).select(*LATEST_FARE_COLUMNS)


def route_fares(history: FareHistory, origin: str, destination: str) -> DataFrame:
    """Return a route's fares in the latest collection across all departure dates, cheapest first."""
    fares_df = history.latest().fares().where(is_route(origin, destination))
    return _sort_by_price(fares_df).select(*OFFER_SUMMARY_COLUMNS)


def cheapest_by_route(history: FareHistory) -> DataFrame:
    """Return the all-time lowest price and last check time per route, departure date and currency.

    Aggregates across cabins and party sizes. ``last_checked`` is the group's latest collection time, not
    the time of its lowest price.
    """
    per_search_df = history.snapshots.groupBy("search_id").agg(
        F.min("price_total").alias("cheapest_price"),
        F.max("collected_at").alias("last_checked"),
    )
    return _aggregate_by_fare_group(history.with_search(per_search_df))


def merge_cheapest(*cheapest_dfs: DataFrame) -> DataFrame:
    """Merge results of :func:`cheapest_by_route`. The merge is idempotent."""
    return _aggregate_by_fare_group(reduce(DataFrame.unionByName, cheapest_dfs))


def diff_cheapest(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Add each group's ``previous_price`` and merge ``action`` to the merged cheapest-fares table."""
    before_df = before_df.withColumnsRenamed(
        {"cheapest_price": "previous_price", "last_checked": "previous_check"}
    )
    is_same_price = col("cheapest_price").eqNullSafe(col("previous_price"))
    action = (
        when(col("previous_check").isNull(), "inserted")
        .when(
            is_same_price & (col("last_checked") == col("previous_check")), "unchanged"
        )
        .otherwise("updated")
    )
    return (
        after_df.join(before_df, list(FARE_GROUP_KEY), "left")
        .withColumn("action", action)
        .drop("previous_check")
    )


def get_best_fare(cheapest_df: DataFrame) -> DataFrame:
    """Return the fare group with the lowest price, regardless of currency."""
    return cheapest_df.orderBy(asc_nulls_last("cheapest_price"), *FARE_GROUP_KEY).limit(
        1
    )


def _sort_by_price(fares_df: DataFrame) -> DataFrame:
    # The ID tiebreaker makes the order deterministic and lets the sort spread a skewed price across tasks.
    return fares_df.orderBy(asc_nulls_last("price_total"), "snapshot_id")


def _aggregate_by_fare_group(cheapest_df: DataFrame) -> DataFrame:
    return cheapest_df.groupBy(*FARE_GROUP_KEY).agg(
        F.min("cheapest_price").alias("cheapest_price"),
        F.max("last_checked").alias("last_checked"),
    )
