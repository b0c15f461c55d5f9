"""Seven-day forecasts of each search's lowest price, with prediction intervals.

A forecast starts at the last observed low and partially reverts to the search's rolling median. The interval
scales with the search's volatility. The mean reversion rate and interval width are calibrated per horizon by
backtesting the same forecast from the start of every earlier week.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    date_add,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    percentile,
    percentile_approx,
    struct,
    tanh,
    zeroifnull,
)

from farelake.history import FareHistory
from farelake.operators.lows import get_daily_lows, search_date_window
from farelake.sources.scratch import materialize

DAYS_PER_WEEK = 7

_LOOKBACK_DAYS = 21
_MEAN_REVERSION_GRID = [step / 10 for step in range(11)]
# Volatility prior: each search gets one pseudo-observation of a log price change of this size.
_PRIOR_STEP = 0.1
# Minimum and maximum width of each side of the interval, in units of volatility (``usual_step``).
_NARROWEST, _WIDEST = 0.01, 100.0
# Fallback for horizons with no backtest data.
_DEFAULT_CALIBRATION = {"pull": 0.0, "below": -2.0, "above": 2.0}


def forecast_prices(
    history: FareHistory, start: date, coverage: float = 0.8
) -> DataFrame:
    """Forecast the seven days from ``start``, using only prices collected before it.

    Every search priced in the previous week gets one row per day up to its departure. About ``coverage`` of
    the actual lows fall between ``lower_price`` and ``upper_price``. ``actual_low`` is included for evaluation.
    """
    features = materialize(_build_daily_features(history, start))
    actuals = features.select(
        "search_id", "week", col("price_date").alias("forecast_date"), "day_low"
    ).hint("merge")
    forecast_origins = (
        features.where("ends_week").withColumn("week", col("week") + 1).drop("day_low")
    )

    backtests = _with_horizon(
        forecast_origins.join(actuals.where(col("week") < 0), ["search_id", "week"])
    )
    calibration = materialize(_calibrate(backtests, coverage))

    forecast_days = (
        forecast_origins.where(col("week") == 0)
        .withColumn(
            "forecast_date",
            explode(array(*(date_add(lit(start), n) for n in range(DAYS_PER_WEEK)))),
        )
        .where(col("forecast_date") <= col("departure_date"))
        .join(actuals, ["search_id", "week", "forecast_date"], "left")
    )
    log_forecast = _point_forecast(col("pull"))
    return (
        _with_horizon(forecast_days)
        .join(calibration, "horizon", "left")
        .fillna(_DEFAULT_CALIBRATION)
        .select(
            "search_id",
            "forecast_date",
            col("day_low").alias("actual_low"),
            exp(log_forecast).alias("forecast_price"),
            exp(log_forecast + col("below") * col("usual_step")).alias("lower_price"),
            exp(log_forecast + col("above") * col("usual_step")).alias("upper_price"),
        )
    )


def evaluate_forecast(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error and the empirical coverage of the prediction intervals."""
    actual = col("actual_low").cast("double")
    return forecasts.agg(
        count(actual).alias("days"),
        avg(F.abs(log(col("forecast_price") / actual))).alias("mean_log_error"),
        avg(actual.between(col("lower_price"), col("upper_price")).cast("int")).alias(
            "share_in_range"
        ),
    )


def _build_daily_features(history: FareHistory, start: date) -> DataFrame:
    """Build point-in-time features for each search and price date. ``week`` 0 begins on ``start``."""
    date_window = search_date_window()
    lookback = date_window.rangeBetween(1 - _LOOKBACK_DAYS, 0)
    abs_change = F.abs(col("level") - lag("level").over(date_window))
    volatility = (zeroifnull(F.sum("step").over(lookback)) + _PRIOR_STEP) / (
        count("step").over(lookback) + 1
    )
    features = (
        get_daily_lows(history.with_positive_prices().snapshots)
        .withColumn("level", log(col("day_low").cast("double")))
        .withColumn("week", floor(datediff("price_date", lit(start)) / DAYS_PER_WEEK))
        # tanh barely affects small changes but stops one outlier fare from widening the interval for weeks.
        .withColumn("step", tanh(abs_change))
        .withColumns(
            {
                "median_level": percentile("level", 0.5).over(lookback),
                "usual_step": volatility,
                "ends_week": ~lead("week").over(date_window).eqNullSafe(col("week")),
            }
        )
    )
    return history.with_search(features).select(
        *features.drop("step").columns, "departure_date"
    )


def _with_horizon(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "horizon", least(datediff("forecast_date", "price_date"), lit(DAYS_PER_WEEK))
    )


def _point_forecast(reversion_rate: Column) -> Column:
    return col("level") + reversion_rate * (col("median_level") - col("level"))


def _calibrate(backtests: DataFrame, coverage: float) -> DataFrame:
    """Per horizon, find the lowest-error reversion rate (``pull``) and its volatility-scaled residual quantiles."""
    residual = log(col("day_low").cast("double")) - _point_forecast(col("pull"))
    best_rates = (
        backtests.withColumn("pull", explode(lit(_MEAN_REVERSION_GRID)))
        .groupBy("horizon", "pull")
        .agg(F.sum(F.abs(residual)).alias("error"))
        .groupBy("horizon")
        .agg(F.min(struct("error", "pull"))["pull"].alias("pull"))
    )
    tail_probability = (1 - coverage) / 2
    bounds = percentile_approx(
        residual / col("usual_step"), [tail_probability, 1 - tail_probability]
    )
    # Safe to broadcast: best_rates has one row per horizon, so at most seven.
    return (
        backtests.join(broadcast(best_rates), "horizon")
        .groupBy("horizon", "pull")
        .agg(
            least(greatest(bounds[0], lit(-_WIDEST)), lit(-_NARROWEST)).alias("below"),
            greatest(least(bounds[1], lit(_WIDEST)), lit(_NARROWEST)).alias("above"),
        )
    )
