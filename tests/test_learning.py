"""Tests for the ML models: holdout accuracy, data leakage, and degenerate inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.rows import PICKUP_AT, fact, trip
from tripmart.functions.times import timestamp_ntz_lit
from tripmart.learning.anomalies import anomaly_scores
from tripmart.learning.clusters import demand_clusters
from tripmart.learning.durations import predict_durations
from tripmart.learning.forecast import forecast_demand
from tripmart.learning.tariffs import monthly_tariffs
from tripmart.learning.tips import estimate_cash_tips
from tripmart.queries import learning
from tripmart.queries.inputs import Inputs
from tripmart.queries.learning import HOLDOUT_START, HORIZON_START
from tripmart.sources.scratch import materialize


@pytest.fixture(scope="module")
def stored(spark, medium_dir):
    return materialize(Inputs(spark, medium_dir).fact())


@pytest.fixture(scope="module")
def trips(stored) -> pd.DataFrame:
    return to_pandas(stored)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def double_column_from(df, start, column):
    is_on_or_after_start = F.col("pickup_at") >= timestamp_ntz_lit(start)
    return df.withColumn(
        column, F.col(column) * F.when(is_on_or_after_start, 2).otherwise(1)
    )


def test_tariffs_match_numpy_least_squares(spark, medium_dir, trips):
    valid_trips = trips.query(
        "rate_code_id == 1 and 0 < fare_amount <= 500 and 0 < trip_distance_miles <= 100"
    )
    expected = []
    for month, group in valid_trips.groupby(valid_trips.pickup_at.dt.strftime("%Y-%m")):
        features = np.c_[
            np.ones(len(group)), group.trip_distance_miles, group.trip_duration_minutes
        ]
        coefficients, (rss,), *_ = np.linalg.lstsq(features, group.fare_amount)
        fit = (*coefficients, np.sqrt(rss / len(group)))
        expected.append(
            (month, len(group), *(pytest.approx(value, rel=1e-9) for value in fit))
        )
    assert collect_sorted_rows(learning.fare_formula_fit(spark, medium_dir)) == expected


@pytest.mark.parametrize(
    "miles", [lambda n: 0.1, lambda n: n * 0.3], ids=["constant", "collinear"]
)
def test_tariff_is_null_for_rank_deficient_features(spark, miles):
    rows = [
        trip(seconds=60 * n, trip_distance=miles(n), fare_amount=3.0 + n)
        for n in range(1, 41)
    ]
    tariffs = monthly_tariffs(fact(spark, *rows).repartition(3))
    assert collect_sorted_rows(tariffs) == [("2024-01", 40, None, None, None, None)]


def test_tip_model_beats_mean_baseline_on_holdout(spark, medium_dir, trips):
    valid_trips = trips.query("0 < fare_amount <= 500")
    card = valid_trips.query("payment_type_id == 1 and tip_amount >= 0")
    train = card.query("pickup_at < '2024-11-01'")
    test = card.query("pickup_at >= '2024-11-01'")
    result = to_pandas(learning.cash_tip_estimate(spark, medium_dir))
    holdout = result.query("trip_set == 'holdout'")
    cash = result.query("trip_set == 'cash'")
    assert sorted(holdout.trip_id) == sorted(test.trip_id)
    assert sorted(cash.trip_id) == sorted(
        valid_trips.query("payment_type_id == 2").trip_id
    )
    assert cash.recorded_tip.isna().all()
    baseline_mae = (test.tip_amount - train.tip_amount.mean()).abs().mean()
    assert (
        holdout.estimated_tip - holdout.recorded_tip
    ).abs().mean() <= 0.75 * baseline_mae


def test_duration_model_beats_median_baseline_on_holdout(spark, medium_dir, trips):
    valid_trips = trips.query("0 < trip_distance_miles <= 100")
    median = valid_trips.query(
        "pickup_at < '2024-11-01'"
    ).trip_duration_minutes.median()
    result = to_pandas(learning.trip_duration_model(spark, medium_dir))
    assert sorted(result.trip_id) == sorted(
        valid_trips.query("pickup_at >= '2024-11-01'").trip_id
    )
    baseline_mae = (result.actual_minutes - median).abs().mean()
    assert (
        result.predicted_minutes - result.actual_minutes
    ).abs().mean() <= 0.4 * baseline_mae


@pytest.mark.parametrize(
    ("model", "target", "prediction"),
    [
        (estimate_cash_tips, "tip_amount", "estimated_tip"),
        (predict_durations, "trip_duration_minutes", "predicted_minutes"),
    ],
)
def test_holdout_labels_affect_error_but_not_predictions(
    stored, model, target, prediction
):
    original = model(stored, HOLDOUT_START)
    perturbed = model(double_column_from(stored, HOLDOUT_START, target), HOLDOUT_START)
    assert_same_rows(
        *(
            run.predictions.select("trip_id", prediction)
            for run in (original, perturbed)
        )
    )
    assert original.error < min(original.baseline_error, perturbed.error)


def test_forecast_rmse_is_comparable_to_weekday_mean_baseline(spark, medium_dir, trips):
    days = pd.date_range("2024-01-01", "2024-12-31")
    daily_counts = pd.crosstab(trips.pickup_at.dt.normalize(), trips.pickup_location_id)
    daily_counts = daily_counts.reindex(days, fill_value=0)
    train = daily_counts[:"2024-11-30"]
    weekday_mean = train.groupby(train.index.weekday).mean()

    result = to_pandas(learning.zone_demand_forecast(spark, medium_dir))
    assert len(result) == 31 * (train.sum() > 0).sum()
    day_zone_pairs = list(
        zip(pd.to_datetime(result.date_id), result.pickup_location_id)
    )
    assert list(result.actual_trips) == [
        daily_counts.at[day, zone] for day, zone in day_zone_pairs
    ]
    baseline = [weekday_mean.at[day.weekday(), zone] for day, zone in day_zone_pairs]
    assert list(result.baseline_trips) == pytest.approx(baseline)
    rmse, baseline_rmse = (
        np.sqrt(((result[name] - result.actual_trips) ** 2).mean())
        for name in ("forecast_trips", "baseline_trips")
    )
    assert rmse <= 1.1 * baseline_rmse


def test_horizon_data_does_not_leak_into_forecast(stored):
    train_df = stored.where(F.col("pickup_date_id") < HORIZON_START)
    forecasts = (
        forecast_demand(df, HORIZON_START).predictions for df in (stored, train_df)
    )
    assert_same_rows(*(df.drop("actual_trips") for df in forecasts))


def test_each_zone_is_assigned_to_nearest_centroid(spark, medium_dir, trips):
    counts = pd.crosstab(trips.pickup_location_id, trips.pickup_at.dt.hour)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    result = to_pandas(
        learning.zone_demand_clusters(spark, medium_dir).sort("pickup_location_id")
    )
    assert list(result.pickup_location_id) == list(counts.index)
    assert list(result.trip_count) == list(counts.sum(axis=1))
    assert list(result.peak_hour) == list(counts.idxmax(axis=1))
    assert list(result.cluster_id.unique()) == [1, 2, 3, 4]

    centroids = np.array(
        [profiles[result.cluster_id == n].mean(axis=0) for n in (1, 2, 3, 4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), result.cluster_id - 1]
    assert list(result.centre_distance) == pytest.approx(assigned_distances)
    assert assigned_distances == pytest.approx(distances.min(axis=1))


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    hours = {1: 5, 2: 0, 3: 5, 4: 0, 5: 0}
    rows = [
        trip(PICKUP_AT.replace(hour=hour), pulocationid=zone)
        for zone, hour in hours.items()
    ]
    clusters = demand_clusters(fact(spark, *rows), min_trips=1)
    actual = collect_sorted_rows(
        clusters, "pickup_location_id", "cluster_id", "centre_distance"
    )
    assert actual == [(1, 1, 0.0), (2, 2, 0.0), (3, 1, 0.0), (4, 2, 0.0), (5, 2, 0.0)]


@pytest.mark.parametrize(
    ("signal", "fault"),
    [
        (
            "fare",
            {
                "fare_amount": "fare_amount * 3",
                "total_amount": "total_amount + fare_amount * 2",
            },
        ),
        ("distance", {"trip_distance_miles": "trip_distance_miles * 10"}),
        ("unitemised_charge", {"total_amount": "total_amount + 8"}),
    ],
)
def test_injected_meter_faults_that_pass_validation_score_as_anomalies(
    stored, signal, fault
):
    is_faulty = "trip_id < '01'"
    changes = {
        name: F.expr(f"if({is_faulty}, {sql}, {name})") for name, sql in fault.items()
    }
    scores = to_pandas(anomaly_scores(stored.withColumns(changes)))
    faulty = scores.query(is_faulty)
    assert len(faulty) > 50
    assert (faulty.anomaly_score > scores.anomaly_score.quantile(0.95)).mean() > 0.9
    assert (faulty.main_signal == signal).mean() > 0.8


@pytest.mark.parametrize(
    ("query", "column", "greatest"),
    [
        (learning.cash_tip_estimate, "estimated_tip", 500),
        (learning.trip_duration_model, "predicted_minutes", 180),
        (learning.zone_demand_forecast, "forecast_trips", 100),
        (learning.zone_demand_clusters, "centre_distance", 2),
        (learning.trip_anomaly_scores, "anomaly_score", 1e5),
    ],
)
def test_edge_case_inputs_produce_bounded_values(
    spark, awkward_dir, query, column, greatest
):
    values = to_pandas(query(spark, awkward_dir))[column]
    assert len(values)
    assert values.between(0, greatest).all()
