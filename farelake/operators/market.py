"""Market analytics over the full fare history: routes, carriers and the best time to book."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    element_at,
    exp,
    floor,
    grouping_id,
    lit,
    log,
    row_number,
    substring_index,
    try_divide,
    when,
)

from farelake.functions.money import price_ratio
from farelake.history import FareHistory
from farelake.operators.lows import get_daily_lows, search_date_window
from farelake.operators.skew import compute_exact_medians
from farelake.operators.trends import (
    average_price,
    totals_merge_aggregates,
    compute_price_totals,
)
from farelake.schemas import ROUTE_KEY

MARKET_KEY = (*ROUTE_KEY, "cabin", "currency")
SEARCH_COLLECTION_KEY = ("search_id", "collected_at")

# Maps each rollup level to the grouping column it adds.
_ROLLUP_LEVELS = {
    "currency": "currency",
    "origin": "origin_iata",
    "route": "destination_iata",
    "month": "departure_month",
}


def booking_curve(history: FareHistory) -> DataFrame:
    """Compute the minimum and median price per adult by full weeks until departure.

    Each search contributes its lowest positive price once per collection date.
    """
    days_ahead = datediff("departure_date", "price_date")
    observations_df = (
        history.with_search(get_daily_lows(history.with_positive_prices().snapshots))
        .where((col("adults") >= 1) & (days_ahead >= 0))
        .withColumn("weeks_ahead", floor(days_ahead / 7).cast("int"))
    )
    price_per_adult = try_divide(col("day_low").cast("double"), "adults")
    return compute_exact_medians(
        observations_df, [*MARKET_KEY, "weeks_ahead"], price_per_adult
    ).select(
        *MARKET_KEY,
        "weeks_ahead",
        col("size").alias("observations"),
        col("lowest").alias("min_price"),
        col("median").alias("median_price"),
    )


def get_carrier_lows(snapshots_df: DataFrame) -> DataFrame:
    """Return each carrier's lowest positive price (``bid``) per search and collection."""
    valid_df = snapshots_df.where(
        (col("price_total") > 0) & col("carrier_code").isNotNull()
    )
    return valid_df.groupBy(*SEARCH_COLLECTION_KEY, "carrier_code").agg(
        F.min("price_total").alias("bid")
    )


def carrier_comparison(history: FareHistory) -> DataFrame:
    """Compute, per route, how often each carrier was cheapest and its mean ratio to the lowest price."""
    carrier_price = col("bid")
    lowest_price = col("lowest_bid")
    per_search_df = (
        get_carrier_lows(history.snapshots)
        .withColumn(
            "lowest_bid", F.min("bid").over(Window.partitionBy(*SEARCH_COLLECTION_KEY))
        )
        .groupBy("search_id", "carrier_code")
        .agg(
            count("*").alias("contests"),
            count_if(carrier_price == lowest_price).alias("wins"),
            F.sum(carrier_price.cast("double") / lowest_price.cast("double")).alias(
                "ratio_sum"
            ),
        )
    )
    return (
        history.with_search(per_search_df)
        .groupBy(*ROUTE_KEY, "carrier_code")
        .agg(
            F.sum("contests").alias("contests"),
            F.sum("wins").alias("wins"),
            (F.sum("ratio_sum") / F.sum("contests")).alias("avg_price_ratio"),
        )
    )


def nonstop_premium(history: FareHistory) -> DataFrame:
    """Compare the cheapest nonstop fare with the cheapest connecting fare, per route and cabin.

    Fares are compared only within the same search and collection.
    """
    stops = col("stops")
    price = col("price_total")
    lows_df = (
        history.with_positive_prices()
        .snapshots.groupBy(*SEARCH_COLLECTION_KEY)
        .agg(
            F.min(when(stops == 0, price)).alias("direct"),
            F.min(when(stops > 0, price)).alias("connecting"),
        )
    )
    comparisons_df = history.with_search(
        lows_df.dropna(subset=["direct", "connecting"])
    )
    group_columns = [*ROUTE_KEY, "cabin"]
    counts_df = comparisons_df.groupBy(*group_columns).agg(
        count("*").alias("comparisons"),
        count_if(col("direct") < col("connecting")).alias("nonstop_cheaper"),
    )
    medians_df = compute_exact_medians(
        comparisons_df, group_columns, price_ratio(col("direct"), col("connecting"))
    )
    return counts_df.join(
        medians_df.select(*group_columns, col("median").alias("median_ratio")),
        group_columns,
    )


def fare_index(history: FareHistory) -> DataFrame:
    """Compute a chained daily price index per origin airport, with a base of 100.

    Each daily ratio is the geometric mean over searches priced on both that day and the previous day, so
    adding or removing searches doesn't affect the index.
    """
    previous_day_low = F.min("day_low").over(search_date_window().rangeBetween(-1, -1))
    log_ratios_df = (
        get_daily_lows(history.with_positive_prices().snapshots)
        .withColumn(
            "log_move",
            log(col("day_low").cast("double") / previous_day_low.cast("double")),
        )
        .where(col("log_move").isNotNull())
    )
    grouped_by_day = history.with_search(log_ratios_df).groupBy(
        "origin_iata", col("price_date").alias("index_date")
    )
    cumulative_window = Window.partitionBy("origin_iata").orderBy("index_date")
    return grouped_by_day.agg(
        count("*").alias("matched_searches"), avg("log_move").alias("log_move")
    ).select(
        "origin_iata",
        "index_date",
        "matched_searches",
        exp("log_move").alias("day_ratio"),
        (100 * exp(F.sum("log_move").over(cumulative_window))).alias("index_value"),
    )


def fare_rollup(history: FareHistory) -> DataFrame:
    """Roll up fare counts and prices by currency, then by origin airport, route and departure month.

    Grouping columns that a ``level`` doesn't use are filled with ``*``.
    """
    group_columns = list(_ROLLUP_LEVELS.values())
    # Each search belongs to one group per level, so flagging one row per search makes the search count additive.
    is_first = (
        row_number().over(Window.partitionBy("search_id").orderBy("carrier_code")) == 1
    )
    per_search_df = compute_price_totals(
        history.snapshots, ["search_id", "carrier_code"]
    )
    agg_exprs = [*totals_merge_aggregates(), F.sum("searches").alias("searches")]
    per_carrier_df = (
        history.with_search(per_search_df.withColumn("searches", is_first.cast("int")))
        .withColumn(
            "departure_month",
            substring_index(col("departure_date").cast("string"), "-", 2),
        )
        .groupBy(*group_columns, "carrier_code")
        .agg(*agg_exprs)
    )
    rollup_df = per_carrier_df.groupingSets(
        [group_columns[:depth] for depth in range(1, len(group_columns) + 1)],
        *group_columns,
    ).agg(
        *agg_exprs,
        count_distinct("carrier_code").alias("carriers"),
        (len(group_columns) - bit_count(grouping_id())).alias("depth"),
    )
    return rollup_df.fillna("*", group_columns).select(
        element_at(lit(list(_ROLLUP_LEVELS)), col("depth")).alias("level"),
        *group_columns,
        "snapshots",
        "searches",
        "carriers",
        "min_price",
        average_price(),
        "max_price",
    )


def busiest_routes(history: FareHistory, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all fares.

    Counts are partially aggregated before the shuffle, so exact counts cost no more than an approximate sketch.
    """
    search_counts_df = history.with_search(
        history.snapshots.groupBy("search_id").count()
    )
    route_counts_df = search_counts_df.groupBy(*ROUTE_KEY).agg(
        F.sum("count").alias("snapshots")
    )
    with_total_df = route_counts_df.withColumn(
        "total_snapshots", route_counts_df.agg(F.sum("snapshots")).scalar()
    )
    return with_total_df.where(col("snapshots") / col("total_snapshots") >= min_share)
