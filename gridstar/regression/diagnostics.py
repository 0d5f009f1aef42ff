"""Normality and autocorrelation diagnostics for regression residuals."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.regression.design import compute_residual
from gridstar.regression.distributions import to_reported_p_value
from gridstar.regression.least_squares import LinearFit

DIAGNOSTIC_COLUMNS = (
    "row_count bigint, skewness double, kurtosis double, jarque_bera double, jarque_bera_p double, omnibus double, "
    "omnibus_p double, durbin_watson double, condition_number double"
)


def compute_residual_diagnostics(
    df: DataFrame, target: str, fit: LinearFit, order_by: str
) -> tuple:
    """Return the ``DIAGNOSTIC_COLUMNS`` values. Durbin-Watson sorts all rows by ``order_by`` and then residual.

    Each range partition is reduced to its sums and its first and last residuals, which are merged on the driver.
    """
    if fit.weights is None or not fit.residual_squares:
        return (fit.count, *[None] * 7, fit.condition_number)
    residual = compute_residual(
        target, fit.weights[0], dict(zip(fit.features, fit.weights[1:]))
    )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints, sums = [], np.zeros(4)
        for batch in batches:
            residuals, counts = batch["error"].to_numpy(), batch["count"].to_numpy()
            sums += [
                np.sum(np.diff(residuals, prepend=endpoints[1:]) ** 2),
                *(counts @ residuals**power for power in (2, 3, 4)),
            ]
            endpoints = [endpoints[0] if endpoints else residuals[0], residuals[-1]]
        if endpoints:
            yield pa.record_batch({"ends": [endpoints], "sums": [sums]})

    partition_stats = (
        df.groupBy(F.col(order_by).alias("position"), residual.alias("error"))
        .count()
        .orderBy("position", "error")
        .select("error", "count")
        .mapInArrow(summarize_partition, "ends array<double>, sums array<double>")
        .collect()
    )
    n = fit.count
    # The residuals of a fit with an intercept have mean zero, so these are central moments.
    sum_sq_diffs, m2, m3, m4 = (
        np.sum([stats.sums for stats in partition_stats], axis=0) / [1, n, n, n]
    ).tolist()
    skewness, kurtosis = m3 / m2**1.5, m4 / m2**2
    sum_sq_diffs += sum(
        (curr.ends[0] - prev.ends[1]) ** 2 for prev, curr in pairwise(partition_stats)
    )
    jarque_bera = n / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4)
    omnibus = (
        _skewness_z_score(skewness, n) ** 2 + _kurtosis_z_score(kurtosis, n) ** 2
        if n >= 8
        else None
    )
    return (
        n,
        skewness,
        kurtosis,
        jarque_bera,
        to_reported_p_value(math.exp(-jarque_bera / 2)),
        omnibus,
        None if omnibus is None else to_reported_p_value(math.exp(-omnibus / 2)),
        sum_sq_diffs / (n * m2),
        fit.condition_number,
    )


def _skewness_z_score(skewness: float, n: int) -> float:
    """Convert sample skewness to a z-score (D'Agostino, 1970)."""
    standardized = skewness * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    excess_kurtosis = (
        36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2_minus_1 = 2 * excess_kurtosis / (math.sqrt(2 * excess_kurtosis + 4) + 2)
    return math.asinh(standardized * math.sqrt(w2_minus_1 / 2)) / math.sqrt(
        math.log1p(w2_minus_1) / 2
    )


def _kurtosis_z_score(kurtosis: float, n: int) -> float:
    """Convert sample kurtosis to a z-score (Anscombe and Glynn, 1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardized = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    skew = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    dof = 6 + 8 / skew * (2 / skew + math.sqrt(1 + 4 / skew**2))
    cube_root = math.cbrt((1 - 2 / dof) / (1 + standardized * math.sqrt(2 / (dof - 4))))
    return (1 - 2 / (9 * dof) - cube_root) * math.sqrt(9 * dof / 2)
