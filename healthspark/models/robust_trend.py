"""Per-subject Huber regression of weight change on net calories, robust to outlier weigh-ins."""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_PAIRS = 10
# The loss is quadratic for residuals up to this many pounds and linear beyond it.
HUBER_THRESHOLD_LB = 1.0
RELATIVE_TOLERANCE = 1e-5
LOSS_EPSILON = 1e-9
REWEIGHTING_PASSES = 500


def fit_robust_weight_trend(
    changes: DataFrame, threshold: float = HUBER_THRESHOLD_LB
) -> DataFrame:
    """Fit a Huber regression line for each subject with enough pairs and non-constant calories.

    A subject has at most one pair per day, so its pairs can safely be collected into one row.
    Fitting is vectorized over each Arrow batch of subjects.
    """

    def fit_batch(pairs: pa.Array) -> pa.Array:
        x, y = (values.to_numpy().astype(float) for values in pairs.flatten().flatten())
        fits = fit_huber_lines(x, y, pairs.value_lengths().to_numpy(), threshold)
        return pa.StructArray.from_arrays(list(fits), ["slope", "intercept", "loss"])

    fit_udf = F.arrow_udf(fit_batch, "slope double, intercept double, loss double")
    return (
        changes.groupBy("subject_id")
        .agg(
            F.count("*").alias("pair_count"),
            (F.min("net_calories") < F.max("net_calories")).alias("calories_vary"),
            F.sort_array(
                F.collect_list(F.struct("net_calories", "weight_change"))
            ).alias("pairs"),
        )
        .filter((F.col("pair_count") >= MIN_PAIRS) & F.col("calories_vary"))
        .withColumn("line", fit_udf("pairs"))
        .select("subject_id", "pair_count", "line.*")
    )


def fit_huber_lines(
    x: np.ndarray, y: np.ndarray, sizes: np.ndarray, threshold: float
) -> np.ndarray:
    """Return rows of slopes, intercepts and losses for contiguous groups of the given sizes.

    Uses iteratively reweighted least squares (IRLS). A group has converged when its loss is within
    the tolerance of the dual lower bound. The few groups that converge too slowly fall back to
    bisection, so every returned line minimizes the loss.
    """
    fits = np.empty((3, len(sizes)))
    active_groups = np.arange(len(sizes))
    weights = np.ones_like(x)
    for _ in range(REWEIGHTING_PASSES):
        if not len(active_groups):
            break
        starts = np.cumsum(sizes) - sizes
        slope, intercept = _fit_weighted_lines(x, y, weights, starts, sizes)
        residual = y - slope.repeat(sizes) * x - intercept.repeat(sizes)

        loss = _huber_losses(residual, starts, threshold)
        fits[:, active_groups] = slope, intercept, loss

        # Weighted residuals are orthogonal to the design matrix, so scaling them to within the
        # threshold makes them dual-feasible.
        dual = weights * residual
        dual /= np.maximum(
            np.maximum.reduceat(abs(dual), starts) / threshold, 1
        ).repeat(sizes)
        lower_bound = np.add.reduceat(dual * (residual - dual / 2), starts).clip(0)

        unconverged = loss > lower_bound * (1 + RELATIVE_TOLERANCE)
        row_mask = unconverged.repeat(sizes)
        weights = threshold / np.maximum(abs(residual[row_mask]), threshold)
        x = x[row_mask]
        y = y[row_mask]
        sizes = sizes[unconverged]
        active_groups = active_groups[unconverged]
    split_indices = np.cumsum(sizes)[:-1]
    for group, group_x, group_y in zip(
        active_groups, np.split(x, split_indices), np.split(y, split_indices)
    ):
        fits[:, group] = _fit_line_by_bisection(group_x, group_y, threshold)
    return fits


def _huber_losses(
    residual: np.ndarray, starts: np.ndarray, threshold: float
) -> np.ndarray:
    clipped = residual.clip(-threshold, threshold)
    loss = np.add.reduceat(clipped * (residual - clipped / 2), starts)
    return np.where(loss < LOSS_EPSILON, 0, loss)


def _fit_line_by_bisection(
    x: np.ndarray, y: np.ndarray, threshold: float
) -> tuple[float, float, float]:
    """Return one group's slope, intercept and loss.

    Bisection applies because the loss is convex, so its derivatives are non-decreasing.
    """
    x_centered = x - x.mean()

    def huber_derivative(residual: np.ndarray) -> np.ndarray:
        return residual.clip(-threshold, threshold)

    def fit_centered_intercept(slope: float) -> float:
        detrended = y - slope * x_centered
        return _bisect_root(
            lambda candidate: huber_derivative(detrended - candidate).sum(),
            detrended.min(),
            detrended.max(),
        )

    def negative_gradient(slope: float) -> float:
        return (
            huber_derivative(y - slope * x_centered - fit_centered_intercept(slope))
            @ x_centered
        )

    max_slope = np.ptp(y) / np.diff(np.unique(x)).min()
    slope = _bisect_root(negative_gradient, -max_slope, max_slope)
    intercept = fit_centered_intercept(slope) - slope * x.mean()
    return (
        slope,
        intercept,
        _huber_losses(y - slope * x - intercept, np.array([0]), threshold)[0],
    )


def _bisect_root(func: Callable[[float], float], low: float, high: float) -> float:
    """Find a root of a non-increasing function by bisecting to floating-point precision."""
    while low < (midpoint := low / 2 + high / 2) < high and (value := func(midpoint)):
        low, high = (midpoint, high) if value > 0 else (low, midpoint)
    return midpoint


def _fit_weighted_lines(
    x: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    def weighted_mean(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights * values, starts) / np.add.reduceat(
            weights, starts
        )

    x_mean = weighted_mean(x)
    y_mean = weighted_mean(y)
    x_centered = x - x_mean.repeat(sizes)
    slope = weighted_mean(x_centered * (y - y_mean.repeat(sizes))) / weighted_mean(
        x_centered**2
    )
    return slope, y_mean - slope * x_mean
