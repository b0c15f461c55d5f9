"""Predict the expected price of an offer, to identify underpriced fares.

The log price per adult is a sum of effects for currency, cabin, route, stops, carrier, dates, the route-carrier
interaction and the search. Each is the regularized group mean of the residuals from the preceding effects.
Their cardinality can grow with the data, so the model is stored as tables and applied with joins.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    floor,
    least,
    lit,
    log,
    percentile_approx,
    to_date,
    unix_date,
    weekday,
    zeroifnull,
)
from pyspark.sql.types import DoubleType

from farelake.history import FareHistory
from farelake.schemas import BIGINT, INT, PRICE, TEXT, columns
from farelake.sources.published import Version
from farelake.sources.scratch import ScratchFolder, materialize

PREDICTION_SCHEMA = columns(
    snapshot_id=BIGINT,
    adults=INT,
    cabin=TEXT,
    currency=TEXT,
    price_total=PRICE,
    predicted_price=DoubleType(),
)

_MAX_LEAD_WEEKS = 12
_OFFER_FEATURES = ("carrier_code", "stops", "weeks_ahead")
# Grouping keys of each effect table, in fitting order: the strongest and coarsest effects first.
_EFFECT_GROUPS = {
    "overall_effect": (),
    "currency_effects": ("currency",),
    "cabin_effects": ("cabin",),
    "route_effects": ("route_id",),
    "stop_effects": ("stops",),
    "airline_effects": ("carrier_code",),
    "lead_time_effects": ("weeks_ahead",),
    "weekday_effects": ("weekday",),
    "flight_effects": ("route_id", "carrier_code", "stops"),
    "search_effects": ("search_id",),
}
# Number of zero-residual pseudo-observations added to each group to shrink its effect towards zero.
_PRIOR_OBSERVATIONS = 1
_MEDIAN_ACCURACY = 1000


@dataclass(frozen=True)
class FarePriceModel:
    """A fitted model, backed by the effect tables saved by :func:`fit_fare_prices`."""

    effects: Mapping[str, DataFrame]

    @classmethod
    def load(cls, version: Version) -> FarePriceModel:
        """Load a saved model."""
        return cls({name: version.read(name) for name in _EFFECT_GROUPS})

    def predict(self, history: FareHistory) -> DataFrame:
        """Return the fares that have a positive price and adult count, with their ``predicted_price``.

        A null or unseen feature value, route or search contributes zero effect. Search-level effects are
        summed before the join with the snapshots.
        """
        searches = history.configs.where(col("adults") > 0).join(
            history.routes, "route_id", "left_semi"
        )
        searches = _with_weekday(searches).withColumn("estimate", lit(0.0))
        offer_effects = [
            name
            for name, keys in _EFFECT_GROUPS.items()
            if set(keys) & set(_OFFER_FEATURES)
        ]
        for name in _EFFECT_GROUPS:
            if name not in offer_effects:
                searches = _add_effects(searches, self.effects[name])

        snapshots = history.with_positive_prices().snapshots.drop("currency")
        fares = _with_lead_time(snapshots.join(materialize(searches), "search_id"))
        for name in offer_effects:
            fares = _add_effects(fares, self.effects[name])
        return fares.withColumn(
            "predicted_price", exp("estimate") * col("adults")
        ).select(*PREDICTION_SCHEMA.names)


def fit_fare_prices(training: FareHistory, version: Version) -> bool:
    """Fit and save the model. Return ``False`` without saving if there are no usable training fares."""
    with ScratchFolder(version.spark) as scratch:
        observations = scratch.table(_aggregate_observations(training))
        if observations.isEmpty():
            return False
        observations = observations.withColumn("estimate", lit(0.0))
        for name, keys in _EFFECT_GROUPS.items():
            smoothed_count = count("*") + (_PRIOR_OBSERVATIONS if keys else 0)
            effect = (F.sum(col("label") - col("estimate")) / smoothed_count).alias(
                "effect"
            )
            observations = _add_effects(
                observations,
                version.write(name, observations.groupBy(*keys).agg(effect)),
            )
            # Materialize so that later steps don't recompute a join that may need a shuffle.
            if "route_id" in keys:
                observations = scratch.table(observations)
    return True


def evaluate_fare_predictions(
    predictions: DataFrame, training: FareHistory
) -> DataFrame:
    """Return one row with the median relative error of the model and of a baseline.

    The baseline predicts the median training price per adult for the same cabin and currency.
    """
    training_fares = training.with_positive_prices().fares().where(col("adults") > 0)
    median_price = _approx_median(
        col("price_total").cast("double") / col("adults")
    ).alias("typical")
    market_medians = materialize(
        training_fares.groupBy("cabin", "currency").agg(median_price)
    )
    baseline = col("adults") * coalesce(
        "typical", training_fares.agg(median_price).scalar()
    )
    comparison = predictions.join(
        market_medians, ["cabin", "currency"], "left"
    ).withColumn("baseline", baseline)

    def median_relative_error(prediction_col: str) -> Column:
        return _approx_median(F.abs(col(prediction_col) / col("price_total") - 1))

    return comparison.agg(
        count("*").alias("fares"),
        median_relative_error("predicted_price").alias("model_error"),
        median_relative_error("baseline").alias("baseline_error"),
    )


def _approx_median(value: Column) -> Column:
    return percentile_approx(value, 0.5, _MEDIAN_ACCURACY)


def _aggregate_observations(training: FareHistory) -> DataFrame:
    """Average log prices by search, carrier, stops and week, so high-volume searches are not overweighted."""
    week = floor(unix_date(to_date("collected_at")) / 7)
    weekly_prices = (
        training.with_positive_prices()
        .snapshots.groupBy("search_id", "carrier_code", "stops", week)
        .agg(
            avg(log("price_total")).alias("log_price"),
            F.max("collected_at").alias("collected_at"),
        )
    )
    fares = _with_lead_time(
        _with_weekday(training.with_search(weekly_prices).where(col("adults") > 0))
    )
    label = (col("log_price") - log("adults")).alias("label")
    return fares.select(
        "route_id", "search_id", "currency", "cabin", "weekday", *_OFFER_FEATURES, label
    )


def _with_weekday(searches: DataFrame) -> DataFrame:
    return searches.withColumn("weekday", weekday("departure_date"))


def _with_lead_time(fares: DataFrame) -> DataFrame:
    weeks_ahead = floor(datediff("departure_date", to_date("collected_at")) / 7)
    return fares.withColumn("weeks_ahead", least(weeks_ahead, lit(_MAX_LEAD_WEEKS)))


def _add_effects(df: DataFrame, effects: DataFrame) -> DataFrame:
    """Add the matching ``effect`` to each row's ``estimate``, joining on all other columns of ``effects``."""
    join_keys = [name for name in effects.columns if name != "effect"]
    joined = (
        df.join(effects, join_keys, "left")
        if join_keys
        else df.withColumn("effect", effects.scalar())
    )
    return joined.withColumn("estimate", col("estimate") + zeroifnull("effect")).drop(
        "effect"
    )
