"""Jobs that train a model and publish its predictions with evaluation metrics."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from farelake.history import FareHistory
from farelake.models.fare_price import (
    PREDICTION_SCHEMA,
    FarePriceModel,
    fit_fare_prices,
    evaluate_fare_predictions,
)
from farelake.models.forecast import evaluate_forecast, forecast_prices
from farelake.models.price_drop import (
    evaluate_drop_predictions,
    build_drop_examples,
    fit_drop_model,
    predict_drops,
)
from farelake.models.route_clusters import (
    cluster_routes,
    summarize_clusters,
    compute_route_features,
)
from farelake.schemas import TIME
from farelake.sources.inputs import create_empty_table
from farelake.sources.published import VersionedOutput
from farelake.sources.scratch import ScratchFolder


@dataclass(frozen=True)
class ModelReport:
    """The two tables published by a model job, read back from storage."""

    predictions: DataFrame
    summary: DataFrame


def train_fare_prices(
    history: FareHistory, cutoff: date, output: VersionedOutput
) -> ModelReport:
    """Train and save a price model on the fares collected before ``cutoff``, then score the remaining fares."""
    is_training = col("collected_at") < lit(cutoff).cast(TIME)
    training_history = history.where(is_training)
    with output.new_version() as version:
        if fit_fare_prices(training_history, version):
            scored = FarePriceModel.load(version).predict(history.where(~is_training))
        else:
            scored = create_empty_table(output.spark, PREDICTION_SCHEMA)
        predictions = version.write("predictions", scored)
        return ModelReport(
            predictions,
            version.write(
                "summary", evaluate_fare_predictions(predictions, training_history)
            ),
        )


def train_price_drops(
    history: FareHistory, cutoff: date, output: VersionedOutput
) -> ModelReport:
    """Train and save a price drop classifier on the days before ``cutoff``, then score the remaining days."""
    with ScratchFolder(output.spark) as scratch, output.new_version() as version:
        examples = scratch.table(build_drop_examples(history))
        fit_drop_model(examples, cutoff).save(f"{version.path}/model")
        model = LogisticRegressionModel.load(f"{version.path}/model")
        test_examples = examples.where(col("price_date") >= cutoff)
        predictions = version.write("predictions", predict_drops(model, test_examples))
        return ModelReport(
            predictions,
            version.write("summary", evaluate_drop_predictions(predictions)),
        )


def publish_forecast(
    history: FareHistory, start: date, output: VersionedOutput
) -> ModelReport:
    """Forecast prices for the week beginning at ``start``, and evaluate against any actuals collected since."""
    with output.new_version() as version:
        predictions = version.write("predictions", forecast_prices(history, start))
        return ModelReport(
            predictions, version.write("summary", evaluate_forecast(predictions))
        )


def publish_route_clusters(
    history: FareHistory, output: VersionedOutput, num_clusters: int = 4
) -> ModelReport:
    """Cluster routes by price behaviour, and summarize each cluster's size and mean."""
    with ScratchFolder(output.spark) as scratch, output.new_version() as version:
        clustered_routes = version.write(
            "predictions",
            cluster_routes(
                scratch.table(compute_route_features(history)), num_clusters
            ),
        )
        return ModelReport(
            clustered_routes,
            version.write("summary", summarize_clusters(clustered_routes)),
        )
