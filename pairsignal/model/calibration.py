"""Calibrate a model on recent outcomes with Platt scaling, without retraining its trees."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsignal.functions.risk import probability
from pairsignal.settings import TOLERANCE
from pairsignal.sources.scratch import materialize_measured

MAX_PASSES = 200
CONVERGED_STEP = 1e-9


@dataclass(frozen=True)
class PlattScaling:
    """Coefficients of the calibrated log-odds, ``slope * margin + intercept``. Both are ``None`` if no optimum exists."""

    slope: float | None = None
    intercept: float | None = None


def fit_platt_scaling(scored: DataFrame) -> PlattScaling:
    """Minimize the unregularized log loss of the labelled rows using Newton's method with step halving.

    Rows are pre-aggregated by margin, and each iteration runs one aggregation that returns six values.
    No finite optimum exists if a class is missing or the classes are separable by margin.
    """
    by_margin = scored.filter("label IS NOT NULL").groupBy("margin")
    label_counts, metrics = materialize_measured(
        by_margin.agg(F.expr("count(*) AS n"), F.expr("sum(label) AS positives")),
        classes_overlap=F.expr(
            """
            min(if(positives > 0, margin, NULL)) < max(if(positives < n, margin, NULL))
            AND min(if(positives < n, margin, NULL)) < max(if(positives > 0, margin, NULL))"""
        ),
        centre=F.expr("sum(n * margin) / sum(n)"),
        base_rate=F.expr("sum(positives) / sum(n)"),
    )
    if not metrics["classes_overlap"]:
        return PlattScaling()
    # Centre the margins to decouple slope and intercept. Initialize at the base rate to avoid extreme log-odds.
    centred = label_counts.withColumn("x", F.col("margin") - metrics["centre"])
    slope, offset = _minimize_log_loss(
        centred,
        np.array([0, np.log(metrics["base_rate"] / (1 - metrics["base_rate"]))]),
    )
    return PlattScaling(float(slope), float(offset - slope * metrics["centre"]))


def with_calibrated_risk(scored: DataFrame, scaling: PlattScaling) -> DataFrame:
    """Add ``calibrated_risk``, ``slope`` and ``intercept`` to scored rows."""
    slope = F.lit(scaling.slope).cast("double")
    intercept = F.lit(scaling.intercept).cast("double")
    risk = probability(slope * F.col("margin") + intercept)
    return scored.withColumns(
        {"calibrated_risk": risk, "slope": slope, "intercept": intercept}
    )


def _minimize_log_loss(
    label_counts: DataFrame, initial_params: np.ndarray
) -> np.ndarray:
    params = initial_params
    best_loss = np.inf
    step = np.zeros(2)
    for _ in range(MAX_PASSES):
        loss, gradient, hessian = _compute_loss_and_derivatives(
            label_counts, *(params + step)
        )
        if loss > best_loss * (1 + TOLERANCE):
            step /= 2
            continue
        params = params + step
        best_loss = loss
        step = -np.linalg.solve(hessian, gradient)
        if np.all(np.abs(step) <= CONVERGED_STEP * np.maximum(np.abs(params), 1)):
            return params + step
    raise ArithmeticError(f"The calibration didn't converge in {MAX_PASSES} passes.")


def _compute_loss_and_derivatives(
    label_counts: DataFrame, slope: float, offset: float
) -> tuple[float, np.ndarray, np.ndarray]:
    fitted = label_counts.selectExpr("*", f"{slope}D * x + {offset}D AS z").selectExpr(
        "*",
        "n / (1 + exp(-z)) - positives AS excess",
        "n / (2 + exp(z) + exp(-z)) AS variance",
    )
    loss, *gradient, hess_slope, hess_cross, hess_offset = fitted.selectExpr(
        "sum(n * log1p(exp(-abs(z))) + abs(z) * if(z > 0, n - positives, positives))",
        "sum(excess * x)",
        "sum(excess)",
        "sum(variance * x * x)",
        "sum(variance * x)",
        "sum(variance)",
    ).first()
    return (
        loss,
        np.array(gradient),
        np.array([[hess_slope, hess_cross], [hess_cross, hess_offset]]),
    )
