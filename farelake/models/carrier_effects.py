"""Estimate each carrier's relative price level, controlling for search and collection time.

A carrier's log lowest price is modelled as a fixed effect for its group (one collection of one search) plus a
carrier effect, with a unit ridge penalty on the carrier effects. The optimal group effect is the group's mean
residual, so demeaning within each group eliminates it. This leaves one linear equation per carrier::

    effect + sum over its prices of (effect - group mean of effects)
        = sum over its prices of (log price - group mean of log prices)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    exp,
    inline,
    lit,
    log,
    sha2,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
)

from farelake.operators.market import SEARCH_COLLECTION_KEY, get_carrier_lows
from farelake.sources.scratch import ScratchFolder, materialize

# The ridge penalty keeps every eigenvalue at least 1, so the residual norm bounds the error of each effect.
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 1000


def estimate_carrier_price_effects(snapshots: DataFrame) -> DataFrame:
    """Return each carrier's ``price_factor`` (1 is average) and its count of prices with a competitor (``bids``).

    The snapshots are scanned once. The solver is distributed, so it scales to any number of carriers.
    """
    with ScratchFolder(snapshots.sparkSession) as scratch:
        return materialize(
            _solve_conjugate_gradient(
                scratch.table(_aggregate_competitor_sets(snapshots)), scratch
            )
        )


def _aggregate_competitor_sets(snapshots: DataFrame) -> DataFrame:
    """Return the group count and the sum of demeaned log prices per carrier and set of competing carriers."""
    log_price = log(col("bid").cast("double"))
    carrier_prices = sort_array(
        collect_list(struct("carrier_code", log_price.alias("log_bid")))
    )
    return (
        get_carrier_lows(snapshots)
        .groupBy(*SEARCH_COLLECTION_KEY)
        .agg(carrier_prices.alias("entries"), avg(log_price).alias("level"))
        .where(size("entries") > 1)
        .select(
            sha2(to_json("entries.carrier_code"), 256).alias("line_up"),
            "level",
            inline("entries"),
        )
        .groupBy("line_up", "carrier_code")
        .agg(
            count("*").alias("contests"),
            F.sum(col("log_bid") - col("level")).alias("excess"),
        )
    )


def _solve_conjugate_gradient(sets_df: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Solve by preconditioned conjugate gradient, storing each vector as a column of the per-carrier state."""
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    preconditioned = residual / (1 + col("bids"))
    matvec_term = col("contests") * (
        direction - avg(direction).over(Window.partitionBy("line_up"))
    )
    carriers = sets_df.groupBy("carrier_code").agg(
        F.sum("contests").alias("bids"), F.sum("excess").alias("residual")
    )
    state = carriers.withColumns({"effect": lit(0.0), "direction": lit(0.0)})
    previous_rho = float("inf")
    for _ in range(_MAX_ITERATIONS):
        rho, residual_norm = state.agg(
            F.sum(residual * preconditioned), sqrt(F.sum(residual * residual))
        ).first()
        if residual_norm is None or residual_norm <= _TOLERANCE:
            return state.select(
                "carrier_code", "bids", exp("effect").alias("price_factor")
            )
        state = state.withColumn(
            "direction", preconditioned + rho / previous_rho * direction
        )
        matvec_sums = (
            sets_df.join(state.select("carrier_code", "direction"), "carrier_code")
            .select("carrier_code", matvec_term.alias("pull"))
            .groupBy("carrier_code")
            .agg(F.sum("pull").alias("pull"))
        )
        state = state.join(matvec_sums, "carrier_code").withColumn(
            "image", direction + col("pull")
        )
        state = scratch.table(state.drop("pull"))
        step = rho / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "effect": col("effect") + step * direction,
                "residual": residual - step * matvec,
            }
        )
        previous_rho = rho
    raise RuntimeError(
        f"The airline effects did not converge in {_MAX_ITERATIONS} steps."
    )
