"""Model evaluation against a naive baseline on held-out data."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from stormcell.jobs.reporting import report


class EvaluationResult(NamedTuple):
    """Held-out predictions with the model and baseline errors, which are None if there is no data to evaluate."""

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None


def evaluate(
    predictions: DataFrame,
    metric_name: str,
    model_error: Column,
    baseline_error: Column,
) -> EvaluationResult:
    """Compute and report the model and baseline errors over held-out predictions."""
    errors = predictions.agg(model_error, baseline_error).first()
    report(
        f"held-out {metric_name}: {errors[0]} for the model, {errors[1]} for the baseline"
    )
    return EvaluationResult(predictions, *errors)
