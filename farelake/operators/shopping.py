"""Queries over current fares: the best offers for a search and the best dates for a trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    datediff,
    greatest,
    least,
    lit,
    row_number,
    struct,
    transform,
    unix_date,
    when,
)

from farelake.history import FareHistory
from farelake.operators.skew import skew_join_aggregate
from farelake.schemas import PRICING_COLUMNS, PRICE, ROUTE_KEY
from farelake.sources.scratch import materialize

TRIP_KEY = (*ROUTE_KEY, "departure_date", *PRICING_COLUMNS)


def current_offers(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots from each search's latest collection.

    The latest timestamps are materialized first. As long as they can be broadcast, the join doesn't shuffle the history.
    """
    latest_times = snapshots.groupBy("search_id").agg(
        F.max("collected_at").alias("collected_at")
    )
    return snapshots.join(
        materialize(latest_times), ["search_id", "collected_at"], "left_semi"
    )


def cheapest_offers_per_search(snapshots: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` cheapest current offers per search, breaking ties by fewest stops.

    Spark applies the limit within each task before the shuffle, so even a skewed search shuffles few rows.
    """
    rank_window = Window.partitionBy("search_id").orderBy(
        "price_total", asc_nulls_last("stops"), "snapshot_id"
    )
    return (
        current_offers(snapshots)
        .where(col("price_total").isNotNull())
        .select(
            "search_id",
            row_number().over(rank_window).alias("offer_rank"),
            "snapshot_id",
            "carrier_code",
            "departure_time",
            "stops",
            "duration_minutes",
            "price_total",
            "collected_at",
        )
        .where(col("offer_rank") <= top_n)
    )


def undominated_offers(snapshots: DataFrame) -> DataFrame:
    """Return the current offers on each search's Pareto frontier of price, duration and stops.

    This avoids pairwise comparison. Only the lowest price per duration and stop count can be on the frontier.
    For each stop limit, the best offer per duration within that limit is scanned in order of duration and kept
    if it is cheaper than all preceding offers. Each window partition therefore has at most one row per minute
    of flight duration, however many offers the search has.
    """
    output_columns = [
        "snapshot_id",
        "search_id",
        "carrier_code",
        "price_total",
        "duration_minutes",
        "stops",
        "collected_at",
    ]
    comparable_offers = current_offers(snapshots).dropna(
        subset=["price_total", "stops"]
    )
    candidates = materialize(
        comparable_offers.where(col("duration_minutes") > 0).select(*output_columns)
    )

    group_key = ["search_id", "stops", "duration_minutes"]
    min_prices = candidates.groupBy(*group_key).agg(
        F.min("price_total").alias("price_total")
    )
    stop_limits = min_prices.select(
        "search_id", col("stops").alias("stops_allowed")
    ).distinct()
    duration_window = Window.partitionBy("search_id", "stops_allowed").orderBy(
        "duration_minutes"
    )
    preceding_min_price = F.min("price_total").over(
        duration_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    frontier = (
        skew_join_aggregate(min_prices, stop_limits, ["search_id"])
        .where(col("stops") <= col("stops_allowed"))
        .groupBy("search_id", "stops_allowed", "duration_minutes")
        .agg(F.min(struct("price_total", "stops")).alias("best"))
        .select("search_id", "stops_allowed", "duration_minutes", "best.*")
        .withColumn(
            "unbeaten", coalesce(col("price_total") < preceding_min_price, lit(True))
        )
        .where(col("unbeaten") & (col("stops") == col("stops_allowed")))
    )
    return skew_join_aggregate(
        candidates, frontier, [*group_key, "price_total"], "left_semi"
    ).select(*output_columns)


def get_trip_prices(history: FareHistory) -> DataFrame:
    """Return the lowest positive ``price`` in the latest collection per route, date, party size, cabin and currency."""
    snapshots = history.latest().with_positive_prices().snapshots
    per_search = snapshots.groupBy("search_id").agg(F.min("price_total").alias("price"))
    return (
        history.with_search(per_search)
        .groupBy(*TRIP_KEY)
        .agg(F.min("price").alias("price"))
    )


def flexible_date_fares(history: FareHistory, days: int = 3) -> DataFrame:
    """Find the cheapest date within ``days`` of each trip's departure date, breaking ties by nearest date."""
    date_window = (
        Window.partitionBy(*ROUTE_KEY, *PRICING_COLUMNS)
        .orderBy(unix_date("departure_date"))
        .rangeBetween(-days, days)
    )
    sortable_alternatives = transform(
        "alternatives",
        lambda alternative: struct(
            alternative["price"].alias("best_price"),
            F.abs(datediff(alternative["departure_date"], "departure_date")),
            alternative["departure_date"].alias("best_date"),
        ),
    )
    saving = (col("price") - col("best.best_price")).cast(PRICE)
    return (
        get_trip_prices(history)
        .withColumn(
            "alternatives",
            collect_list(struct("price", "departure_date")).over(date_window),
        )
        .withColumn("best", array_min(sortable_alternatives))
        .select(
            *TRIP_KEY,
            "price",
            "best.best_date",
            "best.best_price",
            saving.alias("saving"),
        )
    )


def round_trip_fares(
    history: FareHistory, min_days: int = 1, max_days: int = 30
) -> DataFrame:
    """Pair each trip with the cheapest tracked return that departs ``min_days`` to ``max_days`` later.

    Both directions of an airport pair share one window partition, which avoids a self-join.
    """
    origin, destination = (col(name) for name in ROUTE_KEY)
    airport_pair_window = Window.partitionBy(
        "first_airport", "second_airport", *PRICING_COLUMNS
    )
    return_window = airport_pair_window.orderBy(
        unix_date("departure_date")
    ).rangeBetween(min_days, max_days)
    return_option = struct(
        col("price").alias("return_price"), col("departure_date").alias("return_date")
    )
    best_ascending = F.min(when(origin <= destination, return_option)).over(
        return_window
    )
    best_descending = F.min(when(origin >= destination, return_option)).over(
        return_window
    )
    return (
        get_trip_prices(history)
        .withColumns(
            {"first_airport": least(*ROUTE_KEY), "second_airport": greatest(*ROUTE_KEY)}
        )
        .withColumn(
            "back",
            when(origin <= destination, best_descending).otherwise(best_ascending),
        )
        .where(col("back").isNotNull())
        .select(
            *TRIP_KEY,
            "back.return_date",
            col("price").alias("outbound_price"),
            "back.return_price",
            (col("price") + col("back.return_price")).alias("total_price"),
        )
    )
