"""Approximate aggregations using mergeable sketches whose size is independent of group size."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    to_date,
    weekday,
    xxhash64,
)

from farelake.history import FareHistory
from farelake.operators.market import MARKET_KEY

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 1000
# 2 ** 14 HyperLogLog registers give a standard error below 1%.
SKETCH_LOG_REGISTERS = 14


def approx_price_quantiles(history: FareHistory) -> DataFrame:
    """Estimate the ``p10``, ``p50`` and ``p90`` price quantiles per route, cabin and currency."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    price_stats = (
        history.where(col("price_total").isNotNull())
        .fares()
        .groupBy(*MARKET_KEY)
        .agg(
            count("*").alias("prices"),
            percentile_approx(
                "price_total", list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("found"),
        )
    )
    quantile_columns = [
        col("found")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return price_stats.select(*MARKET_KEY, "prices", *quantile_columns)


def build_weekly_flight_sketches(history: FareHistory) -> DataFrame:
    """Build a snapshot count and a HyperLogLog sketch of flights per departure airport and ``week`` (its Monday).

    A flight is identified by its destination, carrier and departure time.
    """
    collection_date = to_date("collected_at")
    snapshot_counts = (
        history.snapshots.dropna(subset=["carrier_code", "departure_time"])
        .groupBy(
            "search_id",
            date_sub(collection_date, weekday(collection_date)).alias("week"),
            "carrier_code",
            "departure_time",
        )
        .count()
    )
    flight_hash = xxhash64("destination_iata", "carrier_code", "departure_time")
    return (
        history.with_search(snapshot_counts)
        .groupBy("origin_iata", "week")
        .agg(
            F.sum("count").alias("snapshots"),
            hll_sketch_agg(flight_hash, SKETCH_LOG_REGISTERS).alias("sketch"),
        )
    )


def estimate_flights_between(
    sketches: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Estimate distinct flights per departure airport over a range of weeks, using only the weekly sketches."""
    sketches_in_range = sketches.where(col("week").between(first_week, last_week))
    return sketches_in_range.groupBy("origin_iata").agg(*_sketch_merge_aggregates())


def approx_distinct_flights(sketches: DataFrame) -> DataFrame:
    """Estimate distinct flights per departure airport for each week, plus a rollup with ``period`` set to ``all``."""
    periods = explode(array(col("week").cast("string"), lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("origin_iata", "period")
        .agg(*_sketch_merge_aggregates())
    )


def _sketch_merge_aggregates() -> list[Column]:
    distinct_flights = hll_sketch_estimate(hll_union_agg("sketch"))
    return [F.sum("snapshots").alias("snapshots"), distinct_flights.alias("flights")]
