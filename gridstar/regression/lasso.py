"""Lasso regression on high-cardinality categorical features, using a working set method.

The Lasso is solved exactly on the working set's moments. Spark then sums the residuals by level to check the KKT
conditions: a level whose absolute gradient is below the penalty has a zero coefficient at that solution. The largest
violators are added to the working set and inactive levels are dropped. Once no violators remain, the solution is
optimal over all features, without ever materializing the full one-hot encoding.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gridstar.regression.design import (
    Design,
    Feature,
    compute_residual,
    unpivot_text_columns,
)
from gridstar.regression.moments import Moments

# Smaller coefficients are treated as zero.
SELECTION_THRESHOLD = 1e-8

# A level's gradient ratio (the ``pull`` column) is its absolute mean product with the residuals over the penalty.
# It can enter the model at 1. Levels join the working set well below that, which nearly always saves a pass.
_ENTRY_GRADIENT_RATIO = 1 - 1e-6
_CANDIDATE_GRADIENT_RATIO = 0.35
_RETENTION_GRADIENT_RATIO = 0.8

# Each pass hashes a column's levels into _HEATS buckets and takes the top candidate from each. At most
# _LEVELS_PER_PASS candidates across all columns join the working set; the rest are deferred to a later pass.
_HEATS = 2000
_LEVELS_PER_PASS = 400


@dataclass(frozen=True)
class LassoFit:
    """The minimizer of RSS / 2n + ``penalty`` * L1, on unscaled features and with an unpenalized intercept."""

    penalty: float
    intercept: float
    coefficients: dict[Feature, float]
    mean_squared_error: float
    moments: Moments

    @property
    def selected(self) -> dict[Feature, float]:
        return {
            feature: value
            for feature, value in self.coefficients.items()
            if abs(value) > SELECTION_THRESHOLD
        }

    @property
    def l1_norm(self) -> float:
        return math.fsum(map(abs, self.coefficients.values()))

    @property
    def objective(self) -> float:
        return self.mean_squared_error / 2 + self.penalty * self.l1_norm


def fit_lasso(
    df: DataFrame, design: Design, penalties: Sequence[float]
) -> list[LassoFit]:
    """Fit one model per penalty, sharing a few passes over ``df``. Return an empty list if ``df`` is empty."""
    if min(penalties) <= 0:
        raise ValueError("the Lasso penalty must be positive")
    working_set, baselines, columns = (
        [Feature(name) for name in design.numeric],
        set(),
        list(design.text),
    )
    objective = math.inf
    while True:
        working_set.sort(key=lambda feature: feature.name)
        moments = Moments.of(df, [*working_set, Feature(design.target)])
        if moments is None:
            return []
        fits = [_solve_lasso(moments, penalty) for penalty in penalties]
        column_stats = (
            _compute_level_gradients(
                df, design.target, columns, fits, {*working_set, *baselines}
            )
            if columns
            else []
        )
        gradient_ratios = {
            Feature(columns[row.place], level): ratio
            for row in column_stats
            for ratio, level in row.promising
        }
        if max(gradient_ratios.values(), default=0) < _ENTRY_GRADIENT_RATIO:
            return fits
        baselines |= {Feature(columns[row.place], row.baseline) for row in column_stats}
        # Drop levels only after the objective has decreased, so the working set cannot cycle.
        objective, prev_objective = sum(fit.objective for fit in fits), objective
        if objective < prev_objective * (1 - 1e-9):
            working_set = _select_working_set(fits)
        top_levels = sorted(
            gradient_ratios.keys() - baselines,
            key=lambda level: (-gradient_ratios[level], level),
        )[:_LEVELS_PER_PASS]
        working_set += [
            level
            for level in top_levels
            if gradient_ratios[level] >= _CANDIDATE_GRADIENT_RATIO
        ]
        # By Cauchy-Schwarz a level with fewer rows can never enter, so near-unique columns are scanned only once.
        min_level_rows = moments.count * min(
            fit.penalty**2 / (2 * fit.objective) for fit in fits
        )
        columns = [
            columns[row.place] for row in column_stats if row.largest >= min_level_rows
        ]


def _select_working_set(fits: Sequence[LassoFit]) -> list[Feature]:
    """Keep all numeric features, plus the levels that are active in a model or close to entering one."""
    moments = fits[0].moments
    features = moments.features[:-1]
    weights = np.array(
        [[fit.coefficients.get(feature, 0.0) for fit in fits] for feature in features]
    )
    residual_products = moments.scatter[:-1, -1:] - moments.scatter[
        :-1, :-1
    ] @ weights.reshape(len(features), len(fits))
    gradient_ratios = np.abs(
        residual_products / moments.count / [fit.penalty for fit in fits]
    ).max(axis=1)
    return [
        feature
        for feature, ratio in zip(features, gradient_ratios)
        if feature.level is None or ratio >= _RETENTION_GRADIENT_RATIO
    ]


def _compute_level_gradients(
    df: DataFrame,
    target: str,
    columns: Sequence[str],
    fits: Sequence[LassoFit],
    excluded: set[Feature],
) -> list[Row]:
    """Collect each text column's baseline, largest level size, and top-gradient levels not in ``excluded``."""
    scaled_residuals = {
        f"_share_{i}": compute_residual(target, fit.intercept, fit.coefficients)
        / (fit.moments.count * fit.penalty)
        for i, fit in enumerate(fits)
    }
    excluded_levels = [
        f"{columns.index(name)}={level}" for name, level in excluded if name in columns
    ]
    is_new = ~F.expr("concat(place, '=', level)").isin(excluded_levels)
    return (
        unpivot_text_columns(
            df.withColumns(scaled_residuals), columns, *scaled_residuals
        )
        .groupBy("place", "level")
        .agg(
            F.expr("count(*) AS size"),
            F.expr(
                f"greatest(0, {', '.join(f'abs(sum({c}))' for c in scaled_residuals)}) AS pull"
            ),
        )
        .withColumn("candidate", F.when(is_new, F.struct("pull", "level")))
        .groupBy("place", F.pmod(F.xxhash64("level"), F.lit(_HEATS)))
        .agg(
            F.min("level").alias("level"),
            F.max("size").alias("size"),
            F.max("candidate").alias("candidate"),
        )
        .groupBy("place")
        .agg(
            F.expr("min(level) AS baseline"),
            F.expr("max(size) AS largest"),
            F.expr(
                f"collect_list(candidate) FILTER (WHERE candidate.pull >= {_CANDIDATE_GRADIENT_RATIO}) AS promising"
            ),
        )
        .collect()
    )


def _solve_lasso(moments: Moments, penalty: float) -> LassoFit:
    """Solve the Lasso using coordinate descent to find the active set and Newton steps for the exact weights."""
    covariance = moments.scatter / moments.count
    indices = _distinct_feature_indices(covariance[:-1, :-1])
    cov_xx = covariance[np.ix_(indices, indices)]
    cov_xy = covariance[indices, -1]
    std_devs = np.sqrt(np.diag(cov_xx))
    weights = np.zeros(len(indices))
    for _ in range(10_000):
        for j, row in enumerate(cov_xx):
            partial_cov = cov_xy[j] - row @ weights + row[j] * weights[j]
            weights[j] = (
                np.sign(partial_cov) * max(abs(partial_cov) - penalty, 0) / row[j]
            )
        _optimize_active_weights(cov_xx, cov_xy, penalty, weights)
        neg_gradient = cov_xy - cov_xx @ weights
        tolerance = 1e-12 * (
            penalty
            + std_devs * (np.sqrt(covariance[-1, -1]) + std_devs @ np.abs(weights))
        )
        if np.all(
            np.abs(neg_gradient - penalty * np.sign(weights))
            <= penalty * (weights == 0) + tolerance
        ):
            return LassoFit(
                penalty,
                float(moments.means[-1] - moments.means[indices] @ weights),
                {
                    moments.features[j]: float(weight)
                    for j, weight in zip(indices, weights)
                    if weight
                },
                max(float(covariance[-1, -1] - weights @ (cov_xy + neg_gradient)), 0.0),
                moments,
            )
    raise ArithmeticError(f"the Lasso did not converge at the penalty {penalty}")


def _optimize_active_weights(
    cov_xx: np.ndarray, cov_xy: np.ndarray, penalty: float, weights: np.ndarray
) -> None:
    """Jointly optimize the non-zero weights in place, dropping any that reach zero from the active set."""
    while (active := np.flatnonzero(weights)).size:
        hessian = cov_xx[np.ix_(active, active)]
        neg_gradient = (
            cov_xy[active]
            - hessian @ weights[active]
            - penalty * np.sign(weights[active])
        )
        # A small ridge term keeps the system solvable when features are linearly dependent.
        step = np.linalg.solve(
            hessian + 1e-11 * np.diag(np.diag(hessian)), neg_gradient
        )
        shrinkage = -step / weights[active]
        if shrinkage.max() < 1:
            weights[active] += step
            return
        weights[active] += step / shrinkage.max()
        weights[active[shrinkage.argmax()]] = 0


def _distinct_feature_indices(covariance: np.ndarray) -> np.ndarray:
    """Return the indices of non-constant features that do not duplicate an earlier one up to offset or sign."""
    variance = np.diag(covariance)
    variance_sums = np.add.outer(variance, variance)
    is_duplicate = variance_sums - 2 * np.abs(covariance) <= 1e-13 * variance_sums
    return np.flatnonzero((variance > 0) & ~np.tril(is_duplicate, -1).any(axis=1))
