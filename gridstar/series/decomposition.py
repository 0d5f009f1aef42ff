"""Seasonal decomposition and stationarity tests for regular time series. All windows share one partitioning by key."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstar.functions.values import ZERO_TOLERANCE, snap_to_zero
from gridstar.series.monthly import PERIOD

# Seasonal differencing is applied when the seasonal strength exceeds this.
SEASONAL_STRENGTH_THRESHOLD = 0.64
# The 5% critical value of the KPSS test for level stationarity.
KPSS_CRITICAL_VALUE = 0.463


def decompose(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decompose ``points`` into trend (a centered yearly moving average), zero-sum seasonal component and remainder."""
    partition_spec = f"PARTITION BY {', '.join(keys)}"
    ordered_spec = f"{partition_spec} ORDER BY month_start"
    half_period = PERIOD // 2
    inner_sum = f"sum(points) OVER ({ordered_spec} ROWS BETWEEN {half_period - 1} PRECEDING AND {half_period - 1} FOLLOWING)"
    endpoint_sum = f"lag(points, {half_period}) OVER ({ordered_spec}) + lead(points, {half_period}) OVER ({ordered_spec})"
    components = (
        series.selectExpr(
            *keys,
            f"row_number() OVER ({ordered_spec}) AS time_index",
            "month_start",
            "points",
            f"({inner_sum} + ({endpoint_sum}) / 2) / {PERIOD} AS trend",
        )
        .withColumn(
            "seasonal",
            F.expr(
                f"avg(points - trend) OVER ({partition_spec}, time_index % {PERIOD})"
            ),
        )
        .withColumn(
            "seasonal",
            F.expr(
                f"seasonal - avg(if(time_index <= {PERIOD}, seasonal, NULL)) OVER ({partition_spec})"
            ),
        )
        .withColumn("remainder", F.expr("points - trend - seasonal"))
    )
    return components.withColumns(
        {name: snap_to_zero(F.col(name)) for name in ("trend", "seasonal", "remainder")}
    )


def select_differencing_orders(
    series: DataFrame, keys: Sequence[str], num_months: int, *extra_aggs: Column
) -> DataFrame:
    """Select the seasonal and ordinary differencing orders that make each series of ``num_months`` months stationary.

    One seasonal difference is applied if seasonality is strong, followed by up to two ordinary differences as
    indicated by the KPSS test. ``extra_aggs`` are additional per-series aggregates computed in the same pass.
    """
    partition_spec = f"PARTITION BY {', '.join(keys)}"
    series_window = f"OVER ({partition_spec})"
    ordered_window = f"OVER ({partition_spec} ORDER BY time_index)"
    detrended_variance = f"var_samp(seasonal + remainder) {series_window}"
    strength = f"if({detrended_variance} >= 1e-12, greatest(0D, 1 - var_samp(remainder) {series_window} / {detrended_variance}), 0D)"
    kpss_cols = ("level", "change")
    lags = range(1, math.floor(3 * math.sqrt(num_months) / 13) + 1)
    return (
        decompose(series, keys)
        .selectExpr(*keys, "time_index", "points", f"{strength} AS strength")
        .selectExpr(
            "*",
            f"if(strength > {SEASONAL_STRENGTH_THRESHOLD}, points - lag(points, {PERIOD}) {ordered_window}, points) AS level",
        )
        .selectExpr("*", f"level - lag(level) {ordered_window} AS change")
        .withColumns(
            {
                name: F.expr(f"{name} - avg({name}) {series_window}")
                for name in kpss_cols
            }
        )
        .selectExpr(
            "*",
            *(f"sum({name}) {ordered_window} AS {name}_so_far" for name in kpss_cols),
            *(
                f"lag({name}, {lag}) {ordered_window} AS {name}_{lag}"
                for name in kpss_cols
                for lag in lags
            ),
        )
        .groupBy(*keys)
        .agg(
            F.expr("max(strength) AS seasonal_strength"),
            F.expr(
                f"int(max(strength) > {SEASONAL_STRENGTH_THRESHOLD}) AS seasonal_diffs"
            ),
            F.expr(f"{_kpss_statistic_sql('level', lags)} AS kpss_statistic"),
            F.expr(f"""
                CASE WHEN {_kpss_statistic_sql("level", lags)} <= {KPSS_CRITICAL_VALUE} THEN 0
                     WHEN {_kpss_statistic_sql("change", lags)} <= {KPSS_CRITICAL_VALUE} THEN 1
                     ELSE 2 END AS ordinary_diffs"""),
            *extra_aggs,
        )
    )


def _kpss_statistic_sql(demeaned_col: str, lags: Sequence[int]) -> str:
    """Build the SQL for the KPSS statistic, using a Bartlett long-run variance; it is 0 for a constant series."""
    n = f"count({demeaned_col})"
    bandwidth = f"(floor(3 * sqrt({n}) / 13) + 1)"
    autocov_terms = "".join(
        f" + 2 * greatest(0, 1 - {lag} / {bandwidth}) * sum({demeaned_col} * {demeaned_col}_{lag})"
        for lag in lags
    )
    statistic = f"try_divide(sum(pow({demeaned_col}_so_far, 2)), {n} * (sum(pow({demeaned_col}, 2)){autocov_terms}))"
    return f"if(max({demeaned_col}) - min({demeaned_col}) < {ZERO_TOLERANCE}, 0D, {statistic})"
