"""Logistic regression model of the probability that a search's lowest price drops within a week."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    datediff,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    try_divide,
    zeroifnull,
)

from farelake.history import FareHistory
from farelake.operators.lows import get_daily_lows, search_date_window
from farelake.operators.skew import exclusive_running_sum

LABEL_HORIZON_DAYS = 7

# Log price ratios are clipped to this magnitude, so that outlier fares don't dominate the fit.
_MAX_PRICE_MOVE = 0.5
_NUM_FEATURES = 7
_ROC_BINS = 10_000


def build_drop_examples(history: FareHistory) -> DataFrame:
    """Return each search's daily lows with point-in-time features (``signals``) and a ``dropped`` label.

    ``dropped`` is null if the search has no price in the following week.
    """
    window = search_date_window()
    day_low = col("day_low")
    trailing_week = window.rangeBetween(-6, 0)
    expanding_window = window.rangeBetween(Window.unboundedPreceding, 0)
    days_ahead = greatest(datediff("departure_date", "price_date"), lit(0))

    def clipped_log_ratio(log_reference: Column) -> Column:
        log_ratio = coalesce(col("log_low") - log_reference, lit(0.0))
        return greatest(least(log_ratio, lit(_MAX_PRICE_MOVE)), lit(-_MAX_PRICE_MOVE))

    price_features = array(
        clipped_log_ratio(lag("log_low").over(window)),
        clipped_log_ratio(F.min("log_low").over(trailing_week)),
        clipped_log_ratio(F.max("log_low").over(trailing_week)),
        clipped_log_ratio(avg("log_low").over(expanding_window)),
        count("*").over(trailing_week) / 7,
    )
    date_features = array(
        least(days_ahead, lit(LABEL_HORIZON_DAYS)) / LABEL_HORIZON_DAYS,
        log1p(days_ahead),
    )
    daily_lows = (
        get_daily_lows(history.with_positive_prices().snapshots)
        .withColumn("log_low", log(day_low.cast("double")))
        .withColumns(
            {
                "signals": price_features,
                "dropped": F.min(day_low).over(
                    window.rangeBetween(1, LABEL_HORIZON_DAYS)
                )
                < day_low,
            }
        )
    )
    features = concat("signals", date_features).alias("signals")
    return history.with_search(daily_lows).select(
        "search_id", "price_date", "day_low", "dropped", features
    )


def fit_drop_model(examples: DataFrame, cutoff: date) -> LogisticRegressionModel:
    """Fit on the examples whose label window ends before ``cutoff``, to avoid leaking future prices."""
    has_final_label = (date_add("price_date", LABEL_HORIZON_DAYS) < lit(cutoff)) & col(
        "dropped"
    ).isNotNull()
    training = examples.where(has_final_label).select(
        "signals", col("dropped").cast("double").alias("label")
    )
    # Laplace smoothing: one pseudo-example per class keeps the odds finite, and 1:1 when there is no history.
    zero_features = array_repeat(lit(0.0), _NUM_FEATURES)
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        zero_features, col("id").cast("double")
    )
    return LogisticRegression(regParam=1e-4, tol=1e-4).fit(
        _with_features(training.union(prior))
    )


def predict_drops(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Return the examples with their predicted ``drop_probability``."""
    probability = vector_to_array(col("probability"))[1].alias("drop_probability")
    scored = model.transform(_with_features(examples))
    return scored.select("search_id", "price_date", "day_low", "dropped", probability)


def evaluate_drop_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the ``area_under_roc`` of the labelled examples, null unless both classes are present."""
    bins = predictions.groupBy(
        floor(col("drop_probability") * _ROC_BINS).alias("step")
    ).agg(
        count_if("dropped").cast("double").alias("drops"),
        count_if(~col("dropped")).cast("double").alias("holds"),
    )
    negatives_below = (
        exclusive_running_sum("holds", Window.orderBy("step")) + col("holds") / 2
    )
    return bins.withColumn("wins", col("drops") * negatives_below).agg(
        zeroifnull(F.sum("drops") + F.sum("holds")).cast("bigint").alias("days"),
        try_divide(F.sum("wins"), F.sum("drops") * F.sum("holds")).alias(
            "area_under_roc"
        ),
    )


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(col("signals")))
