"""Multivariate anomaly scoring for trips."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.models.fact import CHARGE_COLUMNS

_SURCHARGES = " + ".join(
    f"nvl({name}, 0)" for name in CHARGE_COLUMNS if name != "fare_amount"
)
_TIME_OF_DAY_ANGLE = "radians((hour(pickup_at) * 60 + minute(pickup_at)) / 4)"

# The data tests already report refunds and missing amounts. To keep them from masking other
# anomalies, refunds are sign-flipped and missing amounts are imputed from the other charges.
_FARE = f"coalesce(fare_amount, total_amount - ({_SURCHARGES}), 0)"
_TOTAL = f"coalesce(total_amount, {_FARE} + {_SURCHARGES})"
_AMOUNTS = {
    "fare_amount": _FARE,
    "total_amount": _TOTAL,
    "surcharges": _SURCHARGES,
    "sign": f"if({_TOTAL} < 0, -1, 1)",
}

# Features sensitive to meter faults. asinh acts like a logarithm but accepts zero and negatives.
_SIGNAL_FEATURES = {
    "distance": "asinh(trip_distance_miles)",
    "duration": "asinh(trip_duration_minutes)",
    "fare": "asinh(sign * fare_amount)",
    "tip": "asinh(sign * nvl(tip_amount, 0))",
    "surcharges": "asinh(sign * (surcharges - nvl(tip_amount, 0)))",
    "unitemised_charge": "asinh(sign * (total_amount - fare_amount - surcharges) / 10)",
}

# Time-of-day covariates, not scored themselves. The second harmonic captures the two rush hours.
_CONTEXT_FEATURES = {
    f"{trig_func}_{harmonic}": f"{trig_func}({harmonic} * {_TIME_OF_DAY_ANGLE})"
    for harmonic in (1, 2)
    for trig_func in ("sin", "cos")
}
_FEATURES = _SIGNAL_FEATURES | _CONTEXT_FEATURES

# Added to every variance so that near-constant features do not amplify differences of a few cents.
_VARIANCE_FLOOR = 1e-3

# Trips scoring above this threshold in the initial fit are excluded from the refit.
_TRIM_THRESHOLD = 5.0


def anomaly_scores(fact: DataFrame) -> DataFrame:
    """Return each trip's `anomaly_score` and `main_signal` (largest absolute standardised residual).

    The score is the Mahalanobis distance of distance, duration and charges conditional on time of
    day, so an otherwise typical fare scores high if the trip is too short for it. A typical trip
    scores about 2. The model is refitted without extreme outliers, which inflate the covariance.
    """
    # Clamp the features, because summing extreme charges can overflow to infinity.
    features = (
        f"greatest(least({sql}, 1000), -1000) AS {name}"
        for name, sql in _FEATURES.items()
    )
    trips = fact.withColumns({name: F.expr(sql) for name, sql in _AMOUNTS.items()})
    trips = trips.selectExpr("trip_id", "pickup_at", *features)
    model = _fit_gaussian(trips, trim_by=_fit_gaussian(trips))
    mean = model.mean
    whitening = model.whitening
    residuals = model.residuals
    signal_names = np.array(list(_SIGNAL_FEATURES), object)

    @F.pandas_udf("anomaly_score double, main_signal string")
    def score_batch(features: pd.DataFrame) -> pd.DataFrame:
        centred = features.to_numpy() - mean
        return pd.DataFrame(
            {
                "anomaly_score": np.linalg.norm(centred @ whitening, axis=1),
                "main_signal": signal_names[np.abs(centred @ residuals).argmax(axis=1)],
            }
        )

    scored_trips = trips.withColumn("assessment", score_batch(F.struct(*_FEATURES)))
    return scored_trips.select("trip_id", "pickup_at", "assessment.*")


@dataclass(frozen=True)
class _GaussianModel:
    """Multivariate Gaussian defined by its mean and precision (inverse covariance) matrix."""

    mean: np.ndarray
    precision: np.ndarray

    @property
    def whitening(self) -> np.ndarray:
        """Whitening matrix for the signals given the context features, which must come last."""
        return np.linalg.cholesky(self.precision)[:, : len(_SIGNAL_FEATURES)]

    @property
    def residuals(self) -> np.ndarray:
        """Matrix whose columns give each signal's standardised residual on all other features."""
        return (self.precision / np.sqrt(self.precision.diagonal()))[
            :, : len(_SIGNAL_FEATURES)
        ]


def _fit_gaussian(
    trips: DataFrame, trim_by: _GaussianModel | None = None
) -> _GaussianModel:
    """Fit a Gaussian in a single pass by reducing each partition to a small Gram matrix."""
    num_features = len(_FEATURES)
    centre, whitening = (
        (trim_by.mean, trim_by.whitening)
        if trim_by
        else (0, np.zeros((num_features, 1)))
    )

    def compute_gram_matrix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((num_features + 1, num_features + 1))
        for batch in batches:
            values = batch.to_numpy()
            inliers = values[
                np.linalg.norm((values - centre) @ whitening, axis=1) <= _TRIM_THRESHOLD
            ]
            design_matrix = np.column_stack([np.ones(len(inliers)), inliers])
            gram += design_matrix.T @ design_matrix
        yield pd.DataFrame({"cell": range(gram.size), "total": gram.ravel()})

    partial_sums = trips.select(*_FEATURES).mapInPandas(
        compute_gram_matrix, "cell int, total double"
    )
    gram = np.zeros((num_features + 1, num_features + 1))
    for index, total in partial_sums.groupBy("cell").agg(F.sum("total")).collect():
        gram.flat[index] = total
    moments = gram / max(gram[0, 0], 1)
    mean = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(mean, mean)
    return _GaussianModel(
        mean, np.linalg.inv(covariance + _VARIANCE_FLOOR * np.eye(num_features))
    )
