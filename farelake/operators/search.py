"""Expansion of watchlists into search plans, and matching of searches against the offer feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from farelake.functions.documents import (
    document_get,
    is_valid_json,
    parse_json_document,
)
from farelake.functions.times import strict_date, timestamp_literal
from farelake.operators.offers import is_valid, parse_offers
from farelake.operators.skew import (
    skew_join_aggregate,
    repartition_for_fanout,
    exclusive_running_sum,
)
from farelake.schemas import PLAN_KEY, REQUEST_KEY

# Defaults for null watchlist settings.
DEFAULT_SETTINGS = {
    "adults": 1,
    "cabin": "ECONOMY",
    "currency": "GBP",
    "non_stop": False,
    "max_offers": 10,
}

# Feed positions are unique, so each block holds at most 2 ** FEED_BLOCK_BITS offers.
FEED_BLOCK_BITS = 14


def watchlist_defaults(watchlists: DataFrame) -> DataFrame:
    """Fill null watchlist settings with their defaults."""
    return watchlists.fillna(DEFAULT_SETTINGS)


def build_search_plan(watchlists: DataFrame) -> DataFrame:
    """Explode each watchlist into one search per route and departure date.

    ``plan_pos`` is the search's position in its run, ordered by route and then date. Routes missing an airport
    code and invalid ``yyyy-MM-dd`` dates are dropped, leaving gaps in the positions. Duplicates are kept, and
    values are not trimmed or corrected.
    """
    routes = (
        watchlist_defaults(watchlists)
        .withColumn("dates", transform("departure_dates", strict_date))
        .select(
            "watchlist_id",
            "dates",
            *DEFAULT_SETTINGS,
            posexplode("routes").alias("route_pos", "route"),
        )
        .where(col("route.origin").isNotNull() & col("route.destination").isNotNull())
    )
    plan_pos = col("route_pos").cast("bigint") * col("date_count") + col("date_pos")
    # Repartition so that a large watchlist is exploded by many tasks, not just the one that read it.
    return (
        repartition_for_fanout(routes, ["watchlist_id", "route_pos"])
        .withColumn("date_count", array_size("dates"))
        .select(
            "*",
            "route.*",
            posexplode_outer("dates").alias("date_pos", "departure_date"),
        )
        .where(col("departure_date").isNotNull())
        .select("watchlist_id", plan_pos.alias("plan_pos"), *REQUEST_KEY, "max_offers")
    )


def search_requests(plan: DataFrame) -> DataFrame:
    """Map each search to request parameters for the offer service."""
    # These parameter names are defined by the service's API.
    parameters = {
        "originLocationCode": col("origin"),
        "destinationLocationCode": col("destination"),
        "departureDate": col("departure_date").cast("string"),
        "adults": col("adults"),
        "travelClass": col("cabin"),
        "currencyCode": col("currency"),
        "nonStop": col("non_stop").cast("string"),
        "max": col("max_offers"),
    }
    return plan.select(
        *PLAN_KEY, *(value.alias(name) for name, value in parameters.items())
    )


def offer_availability(plan: DataFrame, feed: DataFrame) -> DataFrame:
    """Add each search's counts of matching offers, returned offers and offers cut off by ``max_offers``."""
    match_counts = (
        _count_matches_per_block(feed)
        .groupBy(*REQUEST_KEY)
        .agg(F.sum("count").alias("matching_offers"))
    )
    return (
        skew_join_aggregate(plan, match_counts, REQUEST_KEY, "left")
        .fillna({"matching_offers": 0})
        .withColumn(
            "returned_offers", greatest(least("matching_offers", "max_offers"), lit(0))
        )
        .withColumn("hidden_offers", col("matching_offers") - col("returned_offers"))
    )


def offer_cap(plan: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the matching feed rows for each distinct request, up to the largest ``max_offers`` of its searches.

    ``offer_pos`` is the zero-based rank in feed order. Offers are ranked within feed blocks and offset by
    the row counts of the preceding blocks, so a request with many offers is never sorted in a single task.
    """
    caps = plan.groupBy(*REQUEST_KEY).agg(F.max("max_offers").alias("cap"))
    needed_blocks = (
        _count_matches_per_block(feed)
        .withColumn(
            "before",
            exclusive_running_sum(
                "count", Window.partitionBy(*REQUEST_KEY).orderBy("block")
            ),
        )
        # Force a sort-merge join: Spark would estimate the caps' size from the small, unexploded watchlists and broadcast them.
        .join(caps.hint("merge"), list(REQUEST_KEY))
        .where(col("before") < col("cap"))
    )
    rank_in_block = row_number().over(
        Window.partitionBy(*REQUEST_KEY, "block").orderBy("feed_pos")
    )
    return (
        _matches(feed)
        .join(needed_blocks, [*REQUEST_KEY, "block"])
        .withColumn("offer_pos", col("before") + rank_in_block - 1)
        .where(col("offer_pos") < col("cap"))
        .select(*REQUEST_KEY, col("offer_pos").cast("int"), "feed_pos")
    )


def offer_search(plan: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each search's first ``max_offers`` matching offers in feed order, with their raw text unchanged.

    Each search is exploded into one row per offer position, which makes the match an equi-join no larger than
    its result. The offer text is joined last, so it is shuffled only once. Neither the positions nor the text are
    broadcast, since both are far larger in memory than their file sizes suggest.
    """
    offer_positions = (
        offer_availability(plan, feed)
        .where(col("returned_offers") > 0)
        .withColumn(
            "offer_pos",
            explode(sequence(lit(0), col("returned_offers").cast("int") - 1)),
        )
    )
    return (
        offer_positions.hint("merge")
        .join(offer_cap(plan, feed), [*REQUEST_KEY, "offer_pos"])
        .join(feed.select("feed_pos", "offer").hint("merge"), "feed_pos")
        .select(*plan.columns, "offer_pos", "feed_pos", "offer")
    )


def match_searches_to_feed(plan: DataFrame, feed: DataFrame) -> DataFrame:
    """Add each search's ``offer_count`` and, if it has offers, their JSON array as ``content``.

    Offer text that isn't valid JSON becomes a JSON null. Identical searches share one array, which is built once
    and has at most ``max_offers`` elements.
    """
    search_key = [*REQUEST_KEY, "max_offers"]
    offers = offer_search(plan.select(*search_key).distinct(), feed)
    offer_json = when(is_valid_json(col("document")), col("offer")).otherwise("null")
    sorted_offers = sort_array(
        collect_list(struct("offer_pos", offer_json.alias("text")))
    )
    offer_arrays = (
        offers.withColumn("document", parse_json_document(col("offer")))
        .groupBy(*search_key)
        .agg(
            count("*").cast("int").alias("offer_count"),
            concat(lit("["), array_join(sorted_offers["text"], ","), lit("]")).alias(
                "content"
            ),
        )
    )
    return skew_join_aggregate(plan, offer_arrays, search_key, "left").fillna(
        {"offer_count": 0}
    )


def parse_feed_fares(feed: DataFrame, now: datetime) -> DataFrame:
    """Parse every valid feed offer into a typed row with ``now`` as its ``collected_at``, regardless of watchlists."""
    parsed = feed.select(
        "feed_pos", parse_json_document(col("offer")).alias("document")
    )
    offers = parsed.withColumn("offer", document_get(col("document"), "$", "variant"))
    return (
        parse_offers(offers)
        .where(is_valid())
        .select("feed_pos", "fare.*", timestamp_literal(now).alias("collected_at"))
    )


def _matches(feed: DataFrame) -> DataFrame:
    """Explode the feed into one row per matching request key. A direct flight matches both ``non_stop`` values."""
    non_stop_values = when(col("stops") == 0, lit([False, True])).otherwise(
        lit([False])
    )
    block = shiftright("feed_pos", FEED_BLOCK_BITS).alias("block")
    return feed.withColumn("non_stop", explode(non_stop_values)).select(
        *REQUEST_KEY, "feed_pos", block
    )


def _count_matches_per_block(feed: DataFrame) -> DataFrame:
    """Count matches per request and block. Counting and ranking both use this, so they share one scan and shuffle."""
    return _matches(feed).groupBy(*REQUEST_KEY, "block").count()
