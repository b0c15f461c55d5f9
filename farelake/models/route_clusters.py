"""Cluster routes by price volatility to identify which need frequent polling and which are stable."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    stddev_pop,
)

from farelake.history import FareHistory
from farelake.operators.lows import get_lows_with_previous
from farelake.parallel import run_in_parallel
from farelake.schemas import ROUTE_KEY

FEATURE_COLUMNS = ("move_share", "drop_share", "mean_move")

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)
# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12


def compute_route_features(history: FareHistory, min_steps: int = 20) -> DataFrame:
    """Compute price change frequency and magnitude per route with at least ``min_steps`` pairs of consecutive lows."""
    price = col("price").cast("double")
    previous_price = col("previous_price").cast("double")
    relative_change = (price - previous_price) / greatest(price, previous_price)
    lows = get_lows_with_previous(history.with_positive_prices().snapshots)
    search_stats = lows.groupBy("search_id").agg(
        count(relative_change).alias("steps"),
        count_if(relative_change != 0).alias("moves"),
        count_if(relative_change < 0).alias("drops"),
        F.sum(F.abs(relative_change)).alias("distance"),
    )
    sums = [F.sum(name).alias(name) for name in ("steps", "moves", "drops", "distance")]
    route_stats = history.with_search(search_stats).groupBy(*ROUTE_KEY).agg(*sums)
    step_count = col("steps")
    return route_stats.where(step_count >= max(min_steps, 1)).select(
        *ROUTE_KEY,
        (col("moves") / step_count).alias("move_share"),
        (col("drops") / step_count).alias("drop_share"),
        (col("distance") / step_count).alias("mean_move"),
    )


def cluster_routes(features: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a ``cluster`` column by running k-means on the feature columns, each scaled to unit variance."""
    num_routes, *stddevs = features.agg(
        count("*"), *(stddev_pop(name) for name in FEATURE_COLUMNS)
    ).first()
    scaled = [
        col(name) / std
        for name, std in zip(FEATURE_COLUMNS, stddevs)
        if num_routes and std > _MIN_STDDEV
    ]
    if not scaled:
        return features.withColumn("cluster", lit(0))

    vectors = features.withColumn("features", array_to_vector(array(*scaled)))
    estimators = [
        KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-2, predictionCol="cluster"
        )
        for seed in _SEEDS
    ]
    models = run_in_parallel(
        features.sparkSession,
        *(partial(estimator.fit, vectors) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return the route count and mean feature values of each cluster."""
    means = [avg(name).alias(name) for name in FEATURE_COLUMNS]
    return clustered.groupBy("cluster").agg(count("*").alias("routes"), *means)
