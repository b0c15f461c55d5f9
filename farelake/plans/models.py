"""Models trained on the price history. They have no reference SQL, so their tests measure accuracy instead."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.jobs import training
from farelake.models import carrier_effects
from farelake.plans.common import create_scratch_output
from farelake.sources.inputs import InputTables


def carrier_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's price premium or discount relative to other carriers on the same searches."""
    return carrier_effects.estimate_carrier_price_effects(
        InputTables(spark, data_dir).read("fare_snapshots")
    )


def fare_price_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 21)
) -> DataFrame:
    """Train on fares before ``cutoff`` and predict the price of each fare from ``cutoff`` onwards."""
    report = training.train_fare_prices(
        InputTables(spark, data_dir).history(), cutoff, create_scratch_output(spark)
    )
    return report.predictions.select("snapshot_id", "price_total", "predicted_price")


def price_drop_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 21)
) -> DataFrame:
    """Predict the probability of a price drop within a week for each search and day from ``cutoff`` onwards."""
    history = InputTables(spark, data_dir).history()
    return training.train_price_drops(
        history, cutoff, create_scratch_output(spark)
    ).predictions


def price_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 3, 28)
) -> DataFrame:
    """Forecast each active search's minimum price, with a prediction interval, for the week from ``start``."""
    history = InputTables(spark, data_dir).history()
    return training.publish_forecast(
        history, start, create_scratch_output(spark)
    ).predictions


def route_price_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster routes by the frequency and magnitude of their price changes."""
    history = InputTables(spark, data_dir).history()
    return training.publish_route_clusters(
        history, create_scratch_output(spark), clusters
    ).predictions
