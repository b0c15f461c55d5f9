"""Find the cheapest multi-ticket itineraries (chains) as shortest paths over the route graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from farelake.history import FareHistory
from farelake.schemas import ROUTE_KEY
from farelake.sources.scratch import ScratchFolder, materialize


def find_cheapest_ticket_chains(
    history: FareHistory,
    starts: int = 10,
    adults: int = 1,
    cabin: str = "ECONOMY",
    currency: str = "GBP",
) -> DataFrame:
    """Find the cheapest ticket chain from the top ``starts`` airports by out-degree to every reachable airport.

    Each edge is weighted by the lowest positive price ever seen on its route for the given adults, cabin and
    currency; dates are ignored. Ties are broken by fewest tickets. Each iteration extends only the chains that
    the previous one improved and the search runs until convergence, so there is no limit on chain length.
    """
    search_filter = (
        (col("adults") == adults)
        & (col("cabin") == cabin)
        & (col("currency") == currency)
    )
    snapshots = history.with_positive_prices().snapshots
    lows = history.with_search(
        snapshots.groupBy("search_id").agg(F.min("price_total").alias("price"))
    )

    with ScratchFolder(snapshots.sparkSession) as scratch:
        edges = scratch.table(
            lows.where(search_filter)
            .groupBy(*ROUTE_KEY)
            .agg(F.min("price").alias("through_price"))
        )
        hubs = (
            edges.groupBy("origin_iata")
            .count()
            .orderBy(desc("count"), "origin_iata")
            .limit(starts)
        )
        chains = edges.join(hubs, "origin_iata", "left_semi").select(
            *ROUTE_KEY,
            _chain_struct(col("through_price"), lit(1)),
            lit(True).alias("improved"),
        )
        converged = False
        while not converged:
            # Materializing every second iteration halves the writes and still keeps the lineage short.
            chains = scratch.table(_extend_chains(_extend_chains(chains, edges), edges))
            converged = chains.where("improved").isEmpty()

        non_loops = chains.where(col("origin_iata") != col("destination_iata"))
        return materialize(
            non_loops.join(edges, list(ROUTE_KEY), "left").select(
                *ROUTE_KEY, "chain.*", "through_price"
            )
        )


def _chain_struct(total_price: Column, num_tickets: Column) -> Column:
    return struct(
        total_price.cast("decimal(18,2)").alias("total_price"),
        num_tickets.alias("tickets"),
    ).alias("chain")


def _extend_chains(chains: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each improved chain by one ticket and keep the cheapest chain per origin and destination."""
    next_edges = edges.withColumnRenamed("origin_iata", "via_iata")
    extended_chain = _chain_struct(
        col("chain.total_price") + col("through_price"), col("chain.tickets") + 1
    )
    new_chains = (
        chains.where("improved")
        .withColumnRenamed("destination_iata", "via_iata")
        .join(next_edges, "via_iata")
        .select(*ROUTE_KEY, extended_chain, "improved")
    )
    # False sorts first, so an existing chain is kept on a tie and is not extended again.
    candidates = chains.withColumn("improved", lit(False)).unionByName(new_chains)
    best_chains = candidates.groupBy(*ROUTE_KEY).agg(
        F.min(struct("chain", "improved")).alias("best")
    )
    return best_chains.select(*ROUTE_KEY, "best.*")
