"""Time series of each search's lowest price, used as the input to price movement analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, row_number, to_date, unix_date

from farelake.operators.timeline import with_previous


def get_collection_lows(snapshots_df: DataFrame) -> DataFrame:
    """Return each search's lowest ``price`` per ``collected_at``."""
    priced_df = snapshots_df.where(col("price_total").isNotNull())
    return priced_df.groupBy("search_id", "collected_at").agg(
        F.min("price_total").alias("price")
    )


def get_lows_with_previous(snapshots_df: DataFrame) -> DataFrame:
    """Return each collection low with ``previous_at`` and ``previous_price`` from the search's preceding low."""
    return with_previous(
        get_collection_lows(snapshots_df), ["search_id"], previous_price="price"
    )


def get_latest_lows(snapshots_df: DataFrame) -> DataFrame:
    """Return each search's latest :func:`get_lows_with_previous` row. Tasks emit only the two latest lows per search."""
    latest_first_window = Window.partitionBy("search_id").orderBy(desc("collected_at"))
    previous_exprs = {
        "previous_at": lead("collected_at"),
        "previous_price": lead("price"),
    }
    return (
        get_collection_lows(snapshots_df)
        .withColumn("age", row_number().over(latest_first_window))
        .where(col("age") <= 2)
        .withColumns(
            {
                name: expr.over(latest_first_window)
                for name, expr in previous_exprs.items()
            }
        )
        .where(col("age") == 1)
        .drop("age")
    )


def get_daily_lows(snapshots_df: DataFrame) -> DataFrame:
    """Return each search's lowest price (``day_low``) per collection date (``price_date``)."""
    priced_df = snapshots_df.where(col("price_total").isNotNull())
    grouped_by_day = priced_df.groupBy(
        "search_id", to_date("collected_at").alias("price_date")
    )
    return grouped_by_day.agg(F.min("price_total").alias("day_low"))


def search_date_window() -> WindowSpec:
    """Return a per-search window ordered by date, for range frames in days. Partitions hold at most one low per day."""
    return Window.partitionBy("search_id").orderBy(unix_date("price_date"))
