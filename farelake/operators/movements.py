"""Price movements of searches and flights across collections.

Amounts are compared without currency conversion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    signum,
    struct,
    when,
)

from farelake.functions.money import mean_price, price_ratio
from farelake.history import FareHistory
from farelake.operators.lows import (
    get_collection_lows,
    get_lows_with_previous,
    get_daily_lows,
    get_latest_lows,
    search_date_window,
)
from farelake.operators.skew import compute_exact_medians, split_hot_keys
from farelake.operators.timeline import (
    TIME_CHUNK_COLUMN,
    with_time_chunks,
    with_earlier,
    with_previous,
)
from farelake.schemas import ROUTE_KEY
from farelake.sources.scratch import materialize

FLIGHT_KEY = ("search_id", "carrier_code", "departure_time", "arrival_time")


def price_changes(snapshots_df: DataFrame) -> DataFrame:
    """Return every change in a search's lowest price relative to its previous collection."""
    price = col("price")
    previous_price = col("previous_price")
    changes_df = get_lows_with_previous(snapshots_df).where(price != previous_price)
    return changes_df.withColumns(
        {
            "price_change": price - previous_price,
            "price_ratio": price_ratio(price, previous_price),
        }
    )


def record_lows(snapshots_df: DataFrame) -> DataFrame:
    """Return the collections in which a search reached a new all-time low, along with the previous record."""
    record_struct = struct(
        col("price").alias("previous_record"),
        col("collected_at").alias("previous_record_at"),
    )
    return (
        with_earlier(
            get_collection_lows(snapshots_df),
            ["search_id"],
            "record",
            F.min,
            record_struct,
        )
        .where(col("price") < col("record.previous_record"))
        .select("search_id", "collected_at", "price", "record.*")
    )


def get_latest_price_moves(snapshots_df: DataFrame) -> DataFrame:
    """Return each search's latest and previous lows, classifying the ``move`` as new, down, up or same."""
    price = col("price")
    previous_price = col("previous_price")
    move = (
        when(previous_price.isNull(), "new")
        .when(price < previous_price, "down")
        .when(price > previous_price, "up")
    )
    moves_df = get_latest_lows(snapshots_df).withColumn("move", move.otherwise("same"))
    return moves_df.withColumnsRenamed(
        {"collected_at": "current_at", "price": "current_price"}
    )


def current_versus_lowest(snapshots_df: DataFrame) -> DataFrame:
    """Compare each search's latest price with its all-time low, including when and by which carrier it was first offered."""
    latest_struct = struct("collected_at", (-col("price_total")).alias("negated_price"))
    lowest_struct = struct("price_total", "collected_at", "snapshot_id", "carrier_code")
    current_price = -col("newest.negated_price")
    return (
        snapshots_df.where(col("price_total").isNotNull())
        .groupBy("search_id")
        .agg(F.max(latest_struct).alias("newest"), F.min(lowest_struct).alias("lowest"))
        .select(
            "search_id",
            col("newest.collected_at").alias("current_at"),
            current_price.alias("current_price"),
            col("lowest.collected_at").alias("lowest_at"),
            col("lowest.price_total").alias("lowest_price"),
            col("lowest.carrier_code").alias("lowest_carrier"),
            (current_price - col("lowest.price_total")).alias("above_lowest"),
        )
    )


def biggest_price_drops(history: FareHistory, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` searches with the largest relative price drop in the latest collection."""
    price = col("price")
    previous_price = col("previous_price")
    is_latest = col("collected_at") == history.latest_collection().scalar()
    drops_df = get_latest_lows(history.snapshots).where(
        is_latest & (price > 0) & (price < previous_price)
    )
    sort_columns = ("price_ratio", "search_id")
    with_ratio_df = history.with_search(drops_df).withColumn(
        "price_ratio", price_ratio(price, previous_price)
    )
    return (
        with_ratio_df.orderBy(*sort_columns)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(*sort_columns)).alias("drop_rank"),
            "search_id",
            *ROUTE_KEY,
            "departure_date",
            "currency",
            "previous_price",
            "price",
            "price_ratio",
        )
    )


def filled_daily_lows(snapshots_df: DataFrame) -> DataFrame:
    """Forward-fill each search's daily lows over missing dates, adding each price's age in days."""
    next_date = lead("price_date").over(
        Window.partitionBy("search_id").orderBy("price_date")
    )
    return (
        get_daily_lows(snapshots_df)
        .withColumn("gap_days", coalesce(datediff(next_date, "price_date") - 1, lit(0)))
        .withColumn("age_days", explode(sequence(lit(0), "gap_days")))
        .select(
            "search_id",
            date_add("price_date", "age_days").alias("price_date"),
            col("day_low").alias("price"),
            "age_days",
        )
    )


def rolling_price_trend(snapshots_df: DataFrame) -> DataFrame:
    """Return each daily low with the minimum, mean and maximum over a trailing window of seven calendar days."""
    rolling_window = search_date_window().rangeBetween(-6, 0)
    return get_daily_lows(snapshots_df).withColumns(
        {
            "window_days": count("*").over(rolling_window).cast("int"),
            "min_7d": F.min("day_low").over(rolling_window),
            "avg_7d": mean_price(
                F.sum("day_low").over(rolling_window), count("*").over(rolling_window)
            ),
            "max_7d": F.max("day_low").over(rolling_window),
        }
    )


def price_outliers(
    snapshots_df: DataFrame, factor: int = 3, min_prices: int = 20
) -> DataFrame:
    """Return snapshots priced more than ``factor`` times below or above their search's median.

    Searches with fewer than ``min_prices`` prices are skipped.
    """
    median = col("median")
    price = col("price_total")
    outlier_searches_df = compute_exact_medians(
        snapshots_df, ["search_id"], price
    ).where(
        (col("size") >= min_prices)
        & ((col("lowest") * factor < median) | (col("highest") > median * factor))
    )
    direction = when(price * factor < median, "low").when(
        price > median * factor, "high"
    )
    return (
        snapshots_df.join(
            materialize(outlier_searches_df.select("search_id", "median")), "search_id"
        )
        .where(direction.isNotNull())
        .select(
            "snapshot_id",
            "search_id",
            "collected_at",
            "price_total",
            median.cast("double").alias("median_price"),
            direction.alias("direction"),
        )
    )


def price_spells(snapshots_df: DataFrame) -> DataFrame:
    """Build each flight's history as periods of constant price (SCD Type 2) for point-in-time lookups.

    A flight's absence from a collection doesn't end a period. The current period has a null ``valid_to``.
    """
    initial_period_exprs = {
        "valid_from": col("collected_at"),
        "valid_to": lit(None).cast(snapshots_df.schema["collected_at"].dataType),
        "last_seen": col("collected_at"),
        "observations": lit(1),
    }
    hot_df, regular_df = (
        df.withColumns(initial_period_exprs)
        for df in _split_flight_observations(snapshots_df)
    )
    # Only a flight's first and last periods in a time chunk can span chunks, so only those are reshuffled.
    chunk_periods_df = _merge_adjacent_periods(hot_df, [*FLIGHT_KEY, TIME_CHUNK_COLUMN])
    is_boundary = col("is_first") | col("valid_to").isNull()
    period_columns = (
        *FLIGHT_KEY,
        "valid_from",
        "valid_to",
        "last_seen",
        "price",
        "observations",
    )
    boundary_periods_df = _merge_adjacent_periods(
        chunk_periods_df.where(is_boundary).select(*period_columns), FLIGHT_KEY
    )
    hot_periods_df = (
        chunk_periods_df.where(~is_boundary)
        .select(*period_columns)
        .union(boundary_periods_df.select(*period_columns))
    )
    return hot_periods_df.union(
        _merge_adjacent_periods(regular_df, FLIGHT_KEY).select(*period_columns)
    )


def flight_churn(snapshots_df: DataFrame) -> DataFrame:
    """Count flights added, removed or repriced since the previous collection, per search and collection."""
    hot_df, regular_df = _split_flight_observations(snapshots_df)
    hot_moves_df = _get_flight_price_moves(hot_df)
    regular_moves_df = _get_flight_price_moves(regular_df, whole=True)
    # Only hot searches are reshuffled, so only their moves benefit from pre-aggregation.
    hot_churn_df = _aggregate_churn(hot_moves_df.groupBy(*hot_moves_df.columns).count())
    return hot_churn_df.union(
        _aggregate_churn(regular_moves_df.withColumn("count", lit(1)), whole=True)
    )


def _split_flight_observations(snapshots_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each flight's lowest ``price`` per collection, split into hot (skewed) and regular searches.

    Hot searches are deduplicated before the shuffle and split into time chunks to spread them across tasks.
    Each regular search stays in one partition, so later steps keyed by search or flight need no further shuffle.
    """
    hot_df, regular_df = split_hot_keys(snapshots_df, "search_id")
    # Downstream per-flight windows need this sort anyway, whereas an aggregation would buffer the rows again.
    cheapest_first_window = Window.partitionBy(*FLIGHT_KEY, "collected_at").orderBy(
        "price_total"
    )
    regular_lows_df = (
        regular_df.dropna(subset=[*FLIGHT_KEY, "price_total"])
        .repartition("search_id")
        .withColumn("place", row_number().over(cheapest_first_window))
        .where(col("place") == 1)
        .select(*FLIGHT_KEY, "collected_at", col("price_total").alias("price"))
    )
    return with_time_chunks(_get_flight_prices(hot_df)), regular_lows_df


def _get_flight_prices(snapshots_df: DataFrame) -> DataFrame:
    lows_df = (
        snapshots_df.dropna(subset=FLIGHT_KEY)
        .groupBy(*FLIGHT_KEY, "collected_at")
        .agg(F.min("price_total").alias("price"))
    )
    return lows_df.where(col("price").isNotNull())


def _get_flight_price_moves(
    observations_df: DataFrame, *, whole: bool = False
) -> DataFrame:
    """Add the flight's previous observation time (``seen_before``) and the sign of its price change (``move``)."""
    return (
        with_previous(observations_df, FLIGHT_KEY, whole=whole, previous_price="price")
        .withColumn("move", signum(col("price") - col("previous_price")).cast("int"))
        .withColumnRenamed("previous_at", "seen_before")
        .drop(
            "carrier_code", "departure_time", "arrival_time", "price", "previous_price"
        )
    )


def _aggregate_churn(flight_moves_df: DataFrame, *, whole: bool = False) -> DataFrame:
    """Aggregate price moves, each weighted by its ``count`` of flights, into :func:`flight_churn` rows."""
    move_signs = {"cheaper": -1, "dearer": 1, "same_price": 0}
    move_counts = {
        name: F.sum(when(col("move") == sign, col("count")).otherwise(0))
        for name, sign in move_signs.items()
    }

    # Only the most recently seen flights can have been in the previous collection. They sort first,
    # and the default range frame includes all tied rows in the running total.
    latest_first_window = Window.partitionBy("search_id", "collected_at").orderBy(
        desc("seen_before")
    )
    unbounded_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    per_collection_df = flight_moves_df.withColumns(
        {
            "place": row_number().over(latest_first_window),
            "flights": F.sum("count").over(unbounded_window),
            **{
                name: total.over(latest_first_window)
                for name, total in move_counts.items()
            },
        }
    ).where(col("place") == 1)
    in_previous_collection = col("seen_before") == col("previous_at")
    retained_count = col("cheaper") + col("dearer") + col("same_price")
    return (
        with_previous(
            per_collection_df, ["search_id"], whole=whole, previous_flights="flights"
        )
        .where(col("previous_at").isNotNull())
        .withColumns(
            {
                name: when(in_previous_collection, col(name)).otherwise(0)
                for name in move_signs
            }
        )
        .select(
            "search_id",
            "collected_at",
            "previous_at",
            (col("flights") - retained_count).alias("appeared"),
            (col("previous_flights") - retained_count).alias("vanished"),
            *move_signs,
        )
    )


def _merge_adjacent_periods(
    periods_df: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Merge each open-ended period with the next in its partition if the price matches, else close it at the next one's start."""
    window = Window.partitionBy(*partition_columns).orderBy("last_seen")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    price = col("price")
    is_period_start = col("opens")
    running_total = col("total")
    flagged_df = periods_df.withColumns(
        {
            "opens": lag("valid_to").over(window).isNotNull()
            | ~price.eqNullSafe(lag(price).over(window)),
            "closes": col("valid_to").isNotNull()
            | ~price.eqNullSafe(lead(price).over(window)),
            "valid_to": coalesce("valid_to", lead("valid_from").over(window)),
            "total": F.sum("observations").over(cumulative_window),
        }
    )
    prior_observations = F.max(
        when(is_period_start, running_total - col("observations"))
    ).over(cumulative_window)
    merged_df = flagged_df.withColumns(
        {
            "valid_from": F.max(when(is_period_start, col("valid_from"))).over(
                cumulative_window
            ),
            "observations": running_total - prior_observations,
        }
    )
    return merged_df.where("closes").withColumn(
        "is_first", col("observations") == running_total
    )
