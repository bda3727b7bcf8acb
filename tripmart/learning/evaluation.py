"""Model evaluation on holdout data."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_METRICS = {
    "mae": lambda error: F.avg(F.abs(error)),
    "rmse": lambda error: F.sqrt(F.avg(error * error)),
}


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions with model and baseline holdout errors, which are None without holdout data."""

    predictions: DataFrame
    metric: str
    error: float | None
    baseline_error: float | None


def evaluate(
    predictions: DataFrame,
    metric: str,
    label_col: str,
    prediction_col: str,
    baseline: Column,
) -> EvaluationResult:
    """Compute and log "mae" or "rmse" for the model and baseline on rows with a non-null label."""
    metric_exprs = (
        _METRICS[metric](prediction - F.col(label_col))
        for prediction in (F.col(prediction_col), baseline)
    )
    error, baseline_error = predictions.agg(*metric_exprs).first()
    log.info(
        "%s: held-out %s %s, baseline %s", prediction_col, metric, error, baseline_error
    )
    return EvaluationResult(predictions, metric, error, baseline_error)
