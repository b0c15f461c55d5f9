"""Self-transfer itineraries made of two separately booked tickets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    call_function,
    col,
    collect_set,
    count,
    inline,
    isnull,
    lead,
    lit,
    pmod,
    struct,
)

from farelake.functions.times import EPOCH, seconds_between, timestamp_literal
from farelake.history import FareHistory
from farelake.operators.shopping import TRIP_KEY
from farelake.operators.skew import skew_join_aggregate, repartition_for_fanout
from farelake.schemas import PRICING_COLUMNS, ROUTE_KEY
from farelake.sources.scratch import materialize

_MICROSECOND = timedelta(microseconds=1)
_ONWARD_KEY = ("via_iata", "destination_iata", *PRICING_COLUMNS)
_HALF_BLOCK_KEY = (*_ONWARD_KEY, "side", "block")


def self_transfer_fares(
    history: FareHistory,
    min_wait: timedelta = timedelta(hours=2),
    max_wait: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return the cheapest two-ticket itinerary via a third airport for each tracked route and date.

    Both tickets are latest fares with the same passenger count, cabin and currency, and a layover between
    ``min_wait`` and ``max_wait``. ``through_price`` is the cheapest single ticket, for comparison.

    To avoid a pairwise range join of arrivals and departures, time is bucketed into blocks the same length
    as the connection window. Each window then covers the tail of one block and the head of the next, and
    the cheapest ticket in either part is a running minimum.
    """
    if max_wait <= min_wait:
        raise ValueError("max_wait must be longer than min_wait.")
    block_micros = (max_wait - min_wait) // _MICROSECOND
    legs = materialize(_get_cheapest_legs(history))
    arrivals = (
        legs.where(col("arrival_time").isNotNull())
        .withColumnRenamed("destination_iata", "via_iata")
        .groupBy(
            "origin_iata",
            "via_iata",
            "departure_date",
            *PRICING_COLUMNS,
            *_block_and_offset("arrival_time", block_micros, min_wait),
        )
        .agg(F.min("ticket").alias("first"))
    )
    departures = (
        legs.where(col("departure_time").isNotNull())
        .withColumnRenamed("origin_iata", "via_iata")
        .groupBy(*_ONWARD_KEY, *_block_and_offset("departure_time", block_micros))
        .agg(F.min("ticket").alias("second"))
    )
    candidates = _with_destinations(
        arrivals, departures, _find_connecting_airports(history.routes, legs)
    )

    itinerary = struct(
        (col("first.price") + col("second.price")).alias("total_price"),
        col("first.snapshot_id").alias("first_snapshot_id"),
        col("second.snapshot_id").alias("second_snapshot_id"),
        "via_iata",
    )
    cheapest_itineraries = (
        _join_cheapest_onward(candidates, departures)
        .groupBy(*TRIP_KEY)
        .agg(F.min(itinerary).alias("best"))
    )
    through_fares = legs.groupBy(*TRIP_KEY).agg(
        F.min("ticket.price").alias("through_price")
    )
    ticket_columns = (
        "best.first_snapshot_id",
        "best.second_snapshot_id",
        "best.total_price",
    )
    return cheapest_itineraries.join(through_fares, list(TRIP_KEY), "left").select(
        *TRIP_KEY, "best.via_iata", *ticket_columns, "through_price"
    )


def _get_cheapest_legs(history: FareHistory) -> DataFrame:
    """Return the cheapest ``ticket`` in the latest collection per search, departure time and arrival time."""
    ticket = struct(col("price_total").alias("price"), "snapshot_id")
    snapshots = history.latest().with_positive_prices().snapshots
    flights = snapshots.groupBy("search_id", "departure_time", "arrival_time").agg(
        F.min(ticket).alias("ticket")
    )
    return history.with_search(flights).select(
        *TRIP_KEY, "departure_time", "arrival_time", "ticket"
    )


def _block_and_offset(
    time_column: str, block_micros: int, delay: timedelta = timedelta(0)
) -> list[Column]:
    """Bucket ``time_column`` plus ``delay`` into a ``block`` index and a microsecond ``offset`` within the block."""
    epoch_seconds = seconds_between(timestamp_literal(EPOCH - delay), col(time_column))
    epoch_micros = (epoch_seconds * 1_000_000).cast("bigint")
    offset = pmod(epoch_micros, lit(block_micros))
    return [
        call_function("div", epoch_micros - offset, lit(block_micros)).alias("block"),
        offset.alias("offset"),
    ]


def _find_connecting_airports(routes: DataFrame, legs: DataFrame) -> DataFrame:
    """Pair each route with every third airport that has legs from its origin and to its destination.

    Joining a hub's inbound legs to its outbound legs would be quadratic. Instead, each route expands to the
    neighbours of its lower-degree endpoint, and a semi join checks that the remaining leg exists.
    """
    endpoints_differ = col("origin_iata") != col("destination_iata")
    tracked_routes, leg_routes = (
        df.select(*ROUTE_KEY).where(endpoints_differ).distinct()
        for df in (routes, legs)
    )
    first_legs = leg_routes.toDF("origin_iata", "via_iata")
    second_legs = leg_routes.toDF("via_iata", "destination_iata")
    out_degrees = leg_routes.groupBy("origin_iata").agg(count("*").alias("ways_out"))
    in_degrees = leg_routes.groupBy("destination_iata").agg(count("*").alias("ways_in"))
    routes_with_degrees = skew_join_aggregate(
        skew_join_aggregate(tracked_routes, out_degrees, ["origin_iata"]),
        in_degrees,
        ["destination_iata"],
    )

    origin_has_lower_degree = col("ways_out") <= col("ways_in")
    from_origin = routes_with_degrees.where(origin_has_lower_degree).join(
        first_legs, "origin_iata"
    )
    from_destination = routes_with_degrees.where(~origin_has_lower_degree).join(
        second_legs, "destination_iata"
    )
    return (
        from_origin.join(second_legs, second_legs.columns, "left_semi")
        .unionByName(from_destination.join(first_legs, first_legs.columns, "left_semi"))
        .select("origin_iata", "via_iata", "destination_iata")
    )


def _with_destinations(
    arrivals: DataFrame, departures: DataFrame, connections: DataFrame
) -> DataFrame:
    """Expand each arrival to one row per destination with a departure in the same or the next block."""
    departure_blocks = departures.groupBy(*_ONWARD_KEY).agg(
        collect_set("block").alias("blocks")
    )
    onward_options = connections.join(
        departure_blocks, ["via_iata", "destination_iata"]
    )
    has_onward_departure = arrays_overlap("blocks", array("block", col("block") + 1))
    # Spark may broadcast either side of this join, so repartition both to keep the fan-out parallel.
    return (
        repartition_for_fanout(arrivals, arrivals.drop("first").columns)
        .join(
            repartition_for_fanout(onward_options, ["origin_iata", *_ONWARD_KEY]),
            ["origin_iata", "via_iata", *PRICING_COLUMNS],
        )
        .where(has_onward_departure)
        .drop("blocks")
    )


def _join_cheapest_onward(candidates: DataFrame, departures: DataFrame) -> DataFrame:
    """Join each candidate to the cheapest ``second`` ticket, if any, in each half of its connection window.

    Candidates only look up a precomputed price step, using a join that Spark can split when a busy hub
    causes skew.
    """
    window_halves = candidates.select(
        *TRIP_KEY,
        "via_iata",
        "first",
        _explode_window_halves(head_block=col("block") + 1),
    )
    in_step_range = (col("reach") >= col("step_from")) & (
        isnull("step_until") | (col("reach") < col("step_until"))
    )
    return skew_join_aggregate(
        window_halves, _build_price_steps(departures), _HALF_BLOCK_KEY
    ).where(in_step_range)


def _build_price_steps(departures: DataFrame) -> DataFrame:
    """Return the tickets that lower a half block's running minimum, with the ``reach`` range where each is cheapest."""
    reach_window = Window.partitionBy(*_HALF_BLOCK_KEY).orderBy("step_from")
    return (
        departures.select(
            *_ONWARD_KEY, "second", _explode_window_halves(head_block=col("block"))
        )
        .withColumnRenamed("reach", "step_from")
        .withColumn("is_lowest", col("second") == F.min("second").over(reach_window))
        .where("is_lowest")
        .select(
            *_HALF_BLOCK_KEY,
            "second",
            "step_from",
            lead("step_from").over(reach_window).alias("step_until"),
        )
    )


def _explode_window_halves(head_block: Column) -> Column:
    """Explode each row into a tail row and a head row of ``side``, ``block`` and ``reach``.

    ``reach`` increases backward from the block's end for a tail, and forward from its start for a head.
    """
    offset = col("offset")
    tail = struct(lit("tail").alias("side"), "block", (-offset).alias("reach"))
    head = struct(
        lit("head").alias("side"), head_block.alias("block"), offset.alias("reach")
    )
    return inline(array(tail, head))
