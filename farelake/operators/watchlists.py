"""Validation of manually edited watchlists, and coverage and price reports for their searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    length,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from farelake.functions.times import strict_date
from farelake.history import FareHistory
from farelake.operators.alerts import with_threshold
from farelake.operators.skew import skew_join_aggregate
from farelake.schemas import (
    MAX_LENGTHS,
    PLAN_KEY,
    REQUEST_KEY,
    ROUTE_KEY,
    SEARCH_SETTING_COLUMNS,
)

_AIRPORT_CODE_PATTERN = r"\A[A-Z]{3}\z"
_WHOLE_LIST_POS = -1


def watchlist_validation(watchlists: DataFrame) -> DataFrame:
    """Return one row per validation error.

    ``list_pos`` is the index of the route or date, or -1 if the error applies to the whole watchlist.
    """
    setting_errors = _find_validation_errors(
        watchlists.withColumn("list_pos", lit(_WHOLE_LIST_POS)),
        no_routes=coalesce(array_size("routes"), lit(0)) == 0,
        no_dates=coalesce(array_size("departure_dates"), lit(0)) == 0,
        bad_adults=col("adults") < 1,
        bad_max_offers=col("max_offers") < 1,
        bad_cabin=length("cabin") > MAX_LENGTHS["cabin"],
        bad_currency=length("currency") > MAX_LENGTHS["currency"],
    )

    routes = watchlists.select(
        "watchlist_id", posexplode("routes").alias("list_pos", "route")
    )
    routes = routes.select(
        "watchlist_id", "list_pos", "route.origin", "route.destination"
    )
    codes_are_valid = col("origin").rlike(_AIRPORT_CODE_PATTERN) & col(
        "destination"
    ).rlike(_AIRPORT_CODE_PATTERN)
    route_errors = _find_validation_errors(
        _flag_duplicates(routes, "origin", "destination"),
        bad_route=~codes_are_valid.eqNullSafe(True),
        repeated_route=col("is_repeat"),
    )

    dates = watchlists.select(
        "watchlist_id", posexplode("departure_dates").alias("list_pos", "text")
    )
    date_errors = _find_validation_errors(
        _flag_duplicates(dates, "text"),
        bad_date=strict_date(col("text")).isNull(),
        repeated_date=col("is_repeat"),
    )
    return setting_errors.unionByName(route_errors).unionByName(date_errors)


def watchlist_coverage(plan: DataFrame, history: FareHistory) -> DataFrame:
    """Classify each planned search's stored prices as ``current``, ``stale`` or ``never`` collected."""
    search_stats = history.snapshots.groupBy("search_id").agg(
        count("*").alias("snapshot_count"),
        F.max("collected_at").alias("last_collected"),
    )
    request_stats = (
        history.with_search(search_stats)
        .groupBy(*ROUTE_KEY, *SEARCH_SETTING_COLUMNS)
        .agg(F.sum("snapshot_count"), F.max("last_collected"))
        .toDF(*REQUEST_KEY, "snapshot_count", "last_collected")
    )
    state = (
        when(col("last_collected").isNull(), "never")
        .when(col("last_collected") == history.latest_collection().scalar(), "current")
        .otherwise("stale")
    )
    coverage = skew_join_aggregate(plan, request_stats, REQUEST_KEY, "left").fillna(
        {"snapshot_count": 0}
    )
    return coverage.select(
        *PLAN_KEY, "snapshot_count", "last_collected", state.alias("state")
    )


def watchlist_report(
    plan: DataFrame, history: FareHistory, thresholds: DataFrame
) -> DataFrame:
    """Return each planned search with its best offer, price change, all-time low and alert threshold.

    The best offer is the cheapest in that search's most recent collection with prices, regardless of its age.
    """
    search_key = [*ROUTE_KEY, *SEARCH_SETTING_COLUMNS]
    offer = struct(
        "price_total", "snapshot_id", "carrier_code", "stops", "duration_minutes"
    )
    priced_snapshots = history.snapshots.where(col("price_total").isNotNull())
    best_offers = history.with_search(
        priced_snapshots.groupBy("search_id", "collected_at").agg(
            F.min(offer).alias("best")
        )
    )
    collections = best_offers.groupBy(*search_key, "collected_at").agg(
        F.min("best").alias("best")
    )

    # The rank filter lets each task shuffle only the two latest collections per search.
    recency_rank = row_number().over(
        Window.partitionBy(*search_key).orderBy(desc("collected_at"))
    )
    latest_collections = collections.withColumn("age", recency_rank).where(
        col("age") <= 2
    )
    price = col("best.price_total")
    summaries = (
        latest_collections.unionByName(collections, allowMissingColumns=True)
        .groupBy(*search_key)
        .agg(
            F.max("collected_at").alias("checked_at"),
            F.min(when(col("age") == 1, col("best"))).alias("best"),
            F.min(when(col("age") == 2, price)).alias("previous_price"),
            F.min(price).alias("lowest_price"),
        )
    )
    plan_with_prices = skew_join_aggregate(
        plan.select(*PLAN_KEY, *REQUEST_KEY).toDF(*PLAN_KEY, *search_key),
        summaries,
        search_key,
        "left",
    )
    return with_threshold(plan_with_prices, thresholds, "left").select(
        *PLAN_KEY,
        "route_key",
        "departure_date",
        "currency",
        "checked_at",
        price,
        "best.carrier_code",
        "best.stops",
        "best.duration_minutes",
        (price - col("previous_price")).alias("price_change"),
        "lowest_price",
        "threshold",
        (price < col("threshold")).eqNullSafe(True).alias("below_threshold"),
    )


def _flag_duplicates(df: DataFrame, *value_columns: str) -> DataFrame:
    """Flag values that duplicate an earlier entry in the same watchlist, ignoring those with a null field.

    Each window partition is bounded by the length of a single watchlist's array.
    """
    occurrence = row_number().over(
        Window.partitionBy("watchlist_id", *value_columns).orderBy("list_pos")
    )
    return df.withColumn(
        "is_repeat", concat(*value_columns).isNotNull() & (occurrence > 1)
    )


def _find_validation_errors(df: DataFrame, **error_conditions: Column) -> DataFrame:
    error_name = explode(
        array(*(when(condition, name) for name, condition in error_conditions.items()))
    )
    return df.select("watchlist_id", error_name.alias("problem"), "list_pos").where(
        col("problem").isNotNull()
    )
