"""Minimum and average price trends.

Prices are aggregated across cabins, passenger counts and currencies. Gaps in a series are not filled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from farelake.functions.money import mean_price
from farelake.functions.times import floor_to_minutes
from farelake.history import FareHistory
from farelake.schemas import ROUTE_KEY

SERIES_KEY = (*ROUTE_KEY, "departure_date")
POINT_KEY = (*SERIES_KEY, "snapshot_time")


def price_trend(
    history: FareHistory, origin: str, destination: str, departure_date: date | str
) -> DataFrame:
    """Return the minimum and average price per collection minute for one route and date, oldest first."""
    snapshots = history.of_trip(origin, destination, departure_date).snapshots
    minute_totals = compute_price_totals(snapshots, [_snapshot_minute()])
    return minute_totals.select("snapshot_time", "min_price", average_price()).orderBy(
        "snapshot_time"
    )


def compute_minute_totals(history: FareHistory) -> DataFrame:
    """Compute price totals per route, departure date and collection minute."""
    search_totals = compute_price_totals(
        history.snapshots, ["search_id", "collected_at"]
    )
    return merge_totals(
        history.with_search(search_totals), [*SERIES_KEY, _snapshot_minute()]
    )


def to_trend_points(totals: DataFrame) -> DataFrame:
    """Convert per-minute totals to chart points with a minimum and average price."""
    return totals.select(*POINT_KEY, "min_price", average_price())


def chartable_trends(history: FareHistory, min_points: int = 2) -> DataFrame:
    """Return the per-minute trend of each route and departure date that has at least ``min_points`` points.

    A series has at most one point per minute, so its time span bounds the size of the window partition.
    """
    points = to_trend_points(compute_minute_totals(history))
    points_with_count = points.withColumn(
        "points", count("*").over(Window.partitionBy(*SERIES_KEY))
    )
    return points_with_count.where(col("points") >= min_points).drop("points")


def compute_daily_price_trend(history: FareHistory) -> DataFrame:
    """Compute the minimum, average and maximum price per route and collection date."""
    collected_date = to_date("collected_at").alias("collected_date")
    search_totals = compute_price_totals(
        history.snapshots, ["search_id", collected_date]
    )
    daily_totals = merge_totals(
        history.with_search(search_totals), [*ROUTE_KEY, "collected_date"]
    )
    return daily_totals.select(
        *ROUTE_KEY, "collected_date", "min_price", average_price(), "max_price"
    )


def compute_price_totals(
    snapshots: DataFrame, keys: Sequence[str | Column]
) -> DataFrame:
    """Compute price counts, sum, min and max per group. Unlike averages, these can be merged exactly."""
    return snapshots.groupBy(*keys).agg(
        count("*").alias("snapshots"),
        count("price_total").alias("prices"),
        F.sum("price_total").alias("price_sum"),
        F.min("price_total").alias("min_price"),
        F.max("price_total").alias("max_price"),
    )


def totals_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge rows from :func:`compute_price_totals`."""
    sums = [F.sum(name).alias(name) for name in ("snapshots", "prices", "price_sum")]
    return [
        *sums,
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]


def merge_totals(totals: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Roll up rows from :func:`compute_price_totals` into coarser groups."""
    return totals.groupBy(*keys).agg(*totals_merge_aggregates())


def average_price() -> Column:
    """Return the ``avg_price`` expression for a row of price totals."""
    return mean_price(col("price_sum"), col("prices")).alias("avg_price")


def _snapshot_minute() -> Column:
    return floor_to_minutes(col("collected_at")).alias("snapshot_time")
