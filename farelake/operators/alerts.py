"""Generate alerts by comparing fares with price thresholds.

A threshold applies to one direction of a route and has no currency. A fare triggers an alert only when it is
strictly below the threshold.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from string import Formatter, ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    count_if,
    create_map,
    explode,
    lit,
    struct,
    translate,
    trim,
    when,
)

from farelake.functions.labels import route_key
from farelake.functions.money import format_money
from farelake.functions.times import to_naive_utc
from farelake.history import FareHistory
from farelake.operators.fares import FARE_GROUP_KEY
from farelake.operators.lows import get_collection_lows
from farelake.operators.timeline import with_later

ALERT_KEY = ("route_key", "departure_date", "currency")
ALERT_COLUMNS = (*ALERT_KEY, "cheapest_price", "threshold")
MESSAGE_COLUMNS = (*ALERT_KEY, "channel", "cheapest_price", "threshold", "message")

# Message template per channel. Supported placeholders: route, departure_date, price, threshold and now.
CHANNEL_TEMPLATES = {
    "console": (
        "[{now:%Y-%m-%d %H:%M:%S} UTC] FARE ALERT\n"
        "  Route:     {route}\n"
        "  Price:     {price}\n"
        "  Threshold: {threshold}\n"
        "  Status:    BELOW threshold — consider booking"
    ),
    "chat": (
        "✈️ *Fare Alert*\n"
        "Route: `{route}`\n"
        "Price: *{price}*\n"
        "Threshold: {threshold}\n"
        "Status: Below threshold — consider booking\n"
        "_{now:%Y-%m-%d %H:%M} UTC_"
    ),
}


def with_threshold(
    df: DataFrame, thresholds: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``route_key`` and join each route's ``threshold``. Null thresholds are treated as missing."""
    active_thresholds = thresholds.where(F.col("threshold").isNotNull())
    return df.withColumn("route_key", route_key()).join(
        active_thresholds, "route_key", how
    )


def threshold_lookup(cheapest: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the cheapest fares of watched routes with the ``gap`` to their threshold, negative for alerts."""
    gap = F.col("cheapest_price") - F.col("threshold")
    return with_threshold(cheapest, thresholds).select(*ALERT_COLUMNS, gap.alias("gap"))


def fare_alerts(cheapest: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the fare groups whose all-time lowest price is below the threshold, even if that price is stale."""
    return (
        with_threshold(cheapest, thresholds)
        .where(_is_alert())
        .select(*ALERT_COLUMNS, "last_checked")
    )


def summarize_alerts(cheapest: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return one row with the count of fare groups checked (watched or not), the alert count and the outcome."""
    counts = with_threshold(cheapest, thresholds, "left").agg(
        count("*").alias("rows_checked"),
        count_if(_is_alert()).alias("alerts_triggered"),
    )
    outcome = (
        when(F.col("rows_checked") == 0, "no_data")
        .when(F.col("alerts_triggered") == 0, "none_triggered")
        .otherwise("triggered")
    )
    return counts.withColumn("outcome", outcome)


def alert_messages(
    alerts: DataFrame, now: datetime, templates: Mapping[str, str] = CHANNEL_TEMPLATES
) -> DataFrame:
    """Return one row per alert and ``channel``, with the ``message`` rendered from that channel's template."""
    pairs = [
        col
        for name, text in templates.items()
        for col in (lit(name), _render_message(text, to_naive_utc(now)))
    ]
    messages = create_map(*pairs).cast("map<string,string>")
    return alerts.select("*", explode(messages).alias("channel", "message"))


def current_fare_alerts(history: FareHistory, thresholds: DataFrame) -> DataFrame:
    """Return alerts for fares available in the latest collection, each with its cheapest offer."""
    offer = struct("price_total", "snapshot_id", "carrier_code", "departure_time")
    priced_snapshots = history.latest().snapshots.where(
        F.col("price_total").isNotNull()
    )
    search_lows = history.with_search(
        priced_snapshots.groupBy("search_id").agg(F.min(offer).alias("best"))
    )
    below_threshold = with_threshold(search_lows, thresholds).where(
        F.col("best.price_total") < F.col("threshold")
    )
    best_offers = below_threshold.groupBy(
        *FARE_GROUP_KEY, "route_key", "threshold"
    ).agg(F.min("best").alias("best"))
    return best_offers.select(
        *ALERT_KEY,
        "best.snapshot_id",
        "best.carrier_code",
        "best.departure_time",
        "best.price_total",
        "threshold",
    )


def below_threshold_spells(history: FareHistory, thresholds: DataFrame) -> DataFrame:
    """Return each run of consecutive collections in which a fare group's lowest price was below its threshold."""
    watched_lows = with_threshold(
        history.with_search(get_collection_lows(history.snapshots)), thresholds
    )
    series_keys = [*FARE_GROUP_KEY, "route_key", "threshold"]
    observations = watched_lows.groupBy(*series_keys, "collected_at").agg(
        F.min("price").alias("price")
    )

    is_below = F.col("price") < F.col("threshold")
    interval_columns = (
        "started_at",
        "last_below_at",
        "ended_at",
        "observations",
        "lowest_price",
    )
    return (
        with_later(
            observations,
            series_keys,
            "ended_at",
            F.min,
            when(~is_below, F.col("collected_at")),
        )
        .where(is_below)
        .groupBy(*series_keys, "ended_at")
        .agg(
            F.min("collected_at").alias("started_at"),
            F.max("collected_at").alias("last_below_at"),
            count("*").alias("observations"),
            F.min("price").alias("lowest_price"),
        )
        .select(*ALERT_KEY, *interval_columns, "threshold")
    )


def threshold_coverage(routes: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the ``state`` of every route key: watched, unwatched, misspelt, reversed or unknown.

    A threshold in one of the last three states can never trigger an alert.
    """
    normalized_key = translate(trim("route_key"), ascii_lowercase, ascii_uppercase)
    route_keys = routes.select(route_key().alias("route_key"))

    def distinct_with_flag(df: DataFrame, flag_col: str) -> DataFrame:
        return df.distinct().withColumn(flag_col, lit(True))

    exact_keys = distinct_with_flag(route_keys, "is_route")
    normalized_keys = distinct_with_flag(
        route_keys.select(normalized_key.alias("tidy_key")), "is_misspelt"
    )
    reversed_keys = routes.select(
        route_key("destination_iata", "origin_iata").alias("route_key")
    )
    state = (
        when(F.col("is_route") & F.col("threshold").isNotNull(), "watched")
        .when(F.col("is_route"), "unwatched")
        .when(F.col("is_misspelt"), "misspelt")
        .when(F.col("is_reversed"), "reversed")
        .otherwise("unknown")
    )
    return (
        thresholds.join(
            distinct_with_flag(reversed_keys, "is_reversed"), "route_key", "left"
        )
        .withColumn("tidy_key", normalized_key)
        .join(normalized_keys, "tidy_key", "left")
        .join(exact_keys, "route_key", "full")
        .select("route_key", "threshold", state.alias("state"))
    )


def _is_alert() -> Column:
    return F.col("cheapest_price") < F.col("threshold")


def _render_message(template: str, now: datetime) -> Column:
    fields = {
        "route": F.col("route_key"),
        "departure_date": F.col("departure_date").cast("string"),
        "price": format_money(F.col("currency"), F.col("cheapest_price")),
        "threshold": format_money(F.col("currency"), F.col("threshold")),
    }
    parts = []
    for text, field, spec, _ in Formatter().parse(template):
        parts.append(lit(text))
        if field == "now":
            parts.append(lit(format(now, spec)))
        elif field in fields:
            parts.append(fields[field])
        elif field is not None:
            raise ValueError(
                f"A message format can use now, {', '.join(fields)}, but not {field!r}."
            )
    return concat(*parts)
