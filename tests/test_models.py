"""Tests that validate models and estimates against brute-force results or held-out data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, to_date, when

from farelake.history import FareHistory
from farelake.jobs import training
from farelake.jobs.maintenance import publish_flight_sketches
from farelake.models.carrier_effects import estimate_carrier_price_effects
from farelake.operators.sketches import (
    approx_distinct_flights,
    approx_price_quantiles,
    estimate_flights_between,
)
from farelake.plans import models
from farelake.plans.market import DAILY_LOWS_CTE
from farelake.sources.inputs import InputTables
from tests.building import (
    MORNING,
    config,
    make_df,
    history,
    route,
    make_snapshot,
    write_tables,
)
from tests.comparing import run_sql

CUTOFF = date(2025, 3, 21)
START = date(2025, 3, 28)


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return InputTables(spark, sample_dir).history()


@pytest.fixture(params=["sample", "awkward"])
def folder(request, table_folders):
    return table_folders[request.param]


def run_reference_sql(sql, folder):
    return run_sql(f"WITH {DAILY_LOWS_CTE} {sql}", folder)


def with_prices_changed(fare_history, start_date):
    price = col("price_total")
    perturbed_price = when(
        to_date("collected_at") >= start_date, price + col("snapshot_id")
    ).otherwise(price)
    snapshots_df = fare_history.snapshots.withColumn(
        "price_total", perturbed_price.cast("decimal(12,2)")
    )
    return FareHistory(snapshots_df, fare_history.configs, fare_history.routes)


def fit_reference_ridge_factors(snapshots):
    """Fit a reference ridge regression with one-hot encoded carriers and (search_id, collected_at) groups."""
    prices = (
        pd.DataFrame(snapshots)
        .dropna()
        .astype({"price_total": float})
        .query("price_total > 0")
    )
    min_prices = prices.groupby(
        ["search_id", "collected_at", "carrier_code"], as_index=False
    ).price_total.min()
    min_prices["contest"] = min_prices.groupby(["search_id", "collected_at"]).ngroup()
    min_prices = min_prices[min_prices.groupby("contest").contest.transform("size") > 1]
    carrier_dummies, group_dummies = (
        pd.get_dummies(min_prices[name], dtype=float)
        for name in ("carrier_code", "contest")
    )
    design_matrix = np.hstack([carrier_dummies, group_dummies])
    num_carriers = carrier_dummies.shape[1]
    targets = np.concatenate([np.log(min_prices.price_total), np.zeros(num_carriers)])
    effects = np.linalg.lstsq(
        np.vstack([design_matrix, np.eye(num_carriers, design_matrix.shape[1])]),
        targets,
    )[0]
    return dict(carrier_dummies.sum()), dict(
        zip(carrier_dummies.columns, np.exp(effects))
    )


def test_carrier_effects_match_least_squares_solution(spark):
    rng = Random(3)
    carriers_by_market = [
        ["A", "B", "C", "a"],
        ["C", "D", ""],
        ["X", "Y", None],
        ["alone"],
    ]
    rows = [
        make_snapshot(
            i,
            i % 8,
            rng.choice([None, 0, *[rng.uniform(50, 90) * (1 + i % 8)] * 8]),
            MORNING + timedelta(days=rng.randrange(9)),
            carrier_code=rng.choice(carriers_by_market[i % 4]),
        )
        for i in range(400)
    ]
    actual = estimate_carrier_price_effects(
        make_df(spark, "fare_snapshots", rows)
    ).collect()
    expected_counts, expected_factors = fit_reference_ridge_factors(rows)
    assert {row.carrier_code: row.bids for row in actual} == expected_counts
    assert {row.carrier_code: row.price_factor for row in actual} == pytest.approx(
        expected_factors, rel=1e-3
    )


def test_price_model_beats_baseline_without_data_leakage(sample, sample_dir, output):
    report = training.train_fare_prices(sample, CUTOFF, output)
    predicted = (
        report.predictions.toPandas()
        .set_index("snapshot_id")
        .predicted_price.sort_index()
    )
    holdout = run_reference_sql(
        f""", usable AS (FROM fares WHERE price_total > 0 AND adults > 0),
        known AS (SELECT cabin, currency, price_total / adults AS each FROM usable WHERE collected_at < '{CUTOFF}')
        SELECT snapshot_id, price_total::DOUBLE AS price,
               adults * coalesce(typical, (SELECT median(each) FROM known)) AS baseline
        FROM usable NATURAL LEFT JOIN (SELECT cabin, currency, median(each) AS typical FROM known GROUP BY ALL)
        WHERE collected_at >= '{CUTOFF}' ORDER BY snapshot_id""",
        sample_dir,
    ).df()
    assert list(predicted.index) == list(holdout.snapshot_id)
    model_error, baseline_error = (
        np.median(abs(x / holdout.price - 1))
        for x in (predicted.values, holdout.baseline)
    )
    assert model_error < 0.5 * baseline_error
    assert report.summary.first()[1:] == pytest.approx(
        (model_error, baseline_error), rel=0.02
    )

    perturbed_predictions = training.train_fare_prices(
        with_prices_changed(sample, CUTOFF), CUTOFF, output
    ).predictions.toPandas()
    assert np.allclose(
        perturbed_predictions.set_index("snapshot_id").predicted_price[predicted.index],
        predicted,
    )


def test_every_carrier_gets_an_effect_at_high_cardinality(spark, output):
    rows = [make_snapshot(i, 1, 100 + i, carrier_code=f"C{i}") for i in range(2300)]
    training.train_fare_prices(
        history(spark, rows), MORNING.date() + timedelta(days=1), output
    )
    effects = dict(output.read("airline_effects").collect())
    assert sorted(effects, key=effects.get) == [row["carrier_code"] for row in rows]


def test_drop_model_ranks_actual_drops_higher_without_data_leakage(
    sample, sample_dir, output
):
    report = training.train_price_drops(sample, CUTOFF, output)
    expected_labels = run_reference_sql(
        f"""SELECT search_id, price_date, day_low,
               (SELECT min(day_low) FROM days WHERE search_id = today.search_id
                  AND price_date - today.price_date BETWEEN 1 AND 7) < day_low
        FROM days today WHERE price_date >= '{CUTOFF}' ORDER BY ALL""",
        sample_dir,
    )
    rows = sorted(report.predictions.collect())
    assert [row[:4] for row in rows] == expected_labels.fetchall()
    positive_scores, negative_scores = (
        np.array([row.drop_probability for row in rows if row.dropped is label])
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc > 0.62
    assert report.summary.first().area_under_roc == pytest.approx(auc, abs=1e-3)

    change_date = CUTOFF + timedelta(days=1)
    perturbed_rows = training.train_price_drops(
        with_prices_changed(sample, change_date), CUTOFF, output
    ).predictions.collect()
    original_scores, perturbed_scores = (
        [r.drop_probability for r in sorted(predictions) if r.price_date < change_date]
        for predictions in (rows, perturbed_rows)
    )
    assert original_scores and perturbed_scores == pytest.approx(
        original_scores, abs=1e-6
    )


def test_forecast_beats_naive_baseline_without_data_leakage(sample, sample_dir, output):
    report = training.publish_forecast(sample, START, output)
    expected = run_reference_sql(
        f""", active AS (
            SELECT search_id, departure_date, arg_max(day_low, price_date) AS last_low,
                   DATE '{START}' + unnest(range(7))::INT AS price_date
            FROM days WHERE DATE '{START}' - days.price_date BETWEEN 1 AND 7 GROUP BY search_id, departure_date)
        SELECT search_id, price_date, day_low, last_low FROM active LEFT JOIN days USING (search_id, price_date)
        WHERE price_date <= active.departure_date ORDER BY ALL""",
        sample_dir,
    ).fetchall()
    rows = sorted(report.predictions.collect())
    assert [row[:3] for row in rows] == [row[:3] for row in expected]

    observed = np.array(
        [[*row[2:], naive[3]] for row, naive in zip(rows, expected) if row.actual_low],
        float,
    )
    actual, forecast, lower, upper, last_low = observed.T
    error = np.abs(np.log(forecast / actual)).mean()
    coverage = ((lower <= actual) & (actual <= upper)).mean()
    assert error < np.abs(np.log(last_low / actual)).mean()
    assert 0.75 < coverage < 0.86
    assert report.summary.first()[1:] == pytest.approx((error, coverage))

    perturbed_rows = training.publish_forecast(
        with_prices_changed(sample, START), START, output
    ).predictions.collect()
    assert np.allclose(
        [row[3:] for row in sorted(perturbed_rows)], [row[3:] for row in rows]
    )


def test_route_clusters_have_low_within_cluster_variance(sample, sample_dir, output):
    report = training.publish_route_clusters(sample, output)
    expected = run_reference_sql(
        """, lows AS (
            SELECT origin_iata, destination_iata, min(price_total) AS low,
                   lag(min(price_total)) OVER (PARTITION BY search_id ORDER BY collected_at) AS earlier
            FROM fares WHERE price_total > 0 GROUP BY origin_iata, destination_iata, search_id, collected_at)
        SELECT origin_iata, destination_iata, avg((low <> earlier)::INT), avg((low < earlier)::INT),
               avg(abs(low - earlier) / greatest(low, earlier))
        FROM lows WHERE earlier IS NOT NULL GROUP BY ALL HAVING count(*) >= 20 ORDER BY ALL""",
        sample_dir,
    ).fetchall()
    rows = sorted(report.predictions.collect())
    features = np.array([row[2:5] for row in rows])
    labels = np.array([row.cluster for row in rows])
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    assert np.allclose(features, [row[2:] for row in expected])

    centroids = np.array(
        [features[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = (((features[:, None] - centroids) / features.std(axis=0)) ** 2).sum(
        axis=2
    )
    assert distances[range(len(rows)), labels].sum() < 0.4 * features.size
    assert (distances.argmin(axis=1) == labels).mean() > 0.97
    assert np.allclose(
        sorted(report.summary.collect()),
        np.column_stack([range(4), np.bincount(labels), centroids]),
    )


@pytest.fixture(
    params=["awkward", "empty", "one fare before", "one fare after", "constant"]
)
def thin_folder(request, table_folders, tmp_path):
    cutoff = MORNING.replace(year=2025, day=21)
    day_offsets = {
        "one fare before": [-1],
        "one fare after": [1],
        "constant": range(-20, 12),
    }.get(request.param)
    if day_offsets is None:
        return table_folders[request.param]
    snapshots = [
        make_snapshot(offset, 1, 100, cutoff + timedelta(days=offset))
        for offset in day_offsets
    ]
    routes = [route(1, "AAA", "BBB")]
    configs = [config(1, 1)]
    return write_tables(
        tmp_path, routes=routes, search_configs=configs, fare_snapshots=snapshots
    )


def test_models_return_valid_output_on_sparse_or_edge_case_data(spark, thin_folder):
    plans = (
        models.fare_price_model,
        models.price_drop_prediction,
        models.price_forecast,
        models.route_price_clusters,
        models.carrier_price_effects,
    )
    with ThreadPoolExecutor() as pool:
        prices, drops, forecasts, route_clusters, carrier_effects = pool.map(
            lambda plan: plan(spark, thin_folder).collect(), plans
        )

    [(train_count, holdout_count)] = run_reference_sql(
        f"""SELECT count(*) FILTER (collected_at < '{CUTOFF}'), count(*) FILTER (collected_at >= '{CUTOFF}')
        FROM fares WHERE price_total > 0 AND adults > 0""",
        thin_folder,
    ).fetchall()
    assert len(prices) == (holdout_count if train_count else 0)
    assert all(0 < row.predicted_price < np.inf for row in prices)
    assert all(0 <= row.drop_probability <= 1 for row in drops)
    assert all(
        0 < row.lower_price <= row.forecast_price <= row.upper_price < np.inf
        for row in forecasts
    )
    assert all(row.cluster in range(4) for row in route_clusters)
    assert sum(np.log(row.price_factor) for row in carrier_effects) == pytest.approx(
        0, abs=1e-6
    )


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, folder):
    groups = run_reference_sql(
        """SELECT origin_iata, destination_iata, cabin, currency, list(price_total ORDER BY price_total)
        FROM fares WHERE price_total IS NOT NULL GROUP BY ALL ORDER BY ALL""",
        folder,
    ).fetchall()
    rows = sorted(
        approx_price_quantiles(InputTables(spark, folder).history()).collect()
    )
    assert [row[:5] for row in rows] == [
        (*group_key, len(prices)) for *group_key, prices in groups
    ]
    for row, (*_, prices) in zip(rows, groups):
        rank_tolerance = 0.01 * len(prices) + 1
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[5:]):
            assert estimate in [
                p
                for rank, p in enumerate(prices, 1)
                if abs(rank - quantile * len(prices)) <= rank_tolerance
            ]


def test_stored_sketches_estimate_distinct_flights_over_week_ranges(
    spark, folder, output
):
    publish_flight_sketches(InputTables(spark, folder).history(), output)
    sketches_df = output.read("weekly_flights")
    count_sql_template = """, seen AS (
            SELECT *, date_trunc('week', collected_at)::DATE::VARCHAR AS week, unnest([week, 'all']) AS period
            FROM fares WHERE carrier_code IS NOT NULL AND departure_time IS NOT NULL)
        SELECT origin_iata, {} count(*), count(DISTINCT (destination_iata, carrier_code, departure_time))
        FROM seen WHERE {} GROUP BY ALL ORDER BY ALL"""
    range_estimates_df = estimate_flights_between(
        sketches_df, date(2025, 3, 10), date(2025, 3, 24)
    )
    for estimates_df, sql in [
        (
            approx_distinct_flights(sketches_df),
            count_sql_template.format("period,", "true"),
        ),
        (
            range_estimates_df,
            count_sql_template.format(
                "", "period BETWEEN '2025-03-10' AND '2025-03-24'"
            ),
        ),
    ]:
        rows, expected = (
            sorted(estimates_df.collect()),
            run_reference_sql(sql, folder).fetchall(),
        )
        assert [row[:-1] for row in rows] == [row[:-1] for row in expected]
        assert [row[-1] for row in rows] == pytest.approx(
            [row[-1] for row in expected], rel=0.03, abs=1
        )
