"""Correlations and simple linear regressions, computed with built-in aggregate functions."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.functions.values import quoted


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for each ordered column pair, over rows where both are non-null; null if one is constant."""
    cells = []
    for column_a, column_b in product(columns, repeat=2):
        a, b = sorted(map(quoted, (column_a, column_b)))
        pearson = f"try_divide(regr_sxy({a}, {b}), sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})))"
        coefficient = "1D" if a == b else f"greatest(-1D, least(1D, {pearson}))"
        is_defined = f"{_is_non_constant_sql(a, b)} AND {_is_non_constant_sql(b, a)}"
        stats = (
            F.expr(f"count({a}, {b})"),
            F.expr(f"if({is_defined}, {coefficient}, NULL)"),
        )
        cells.append(F.struct(F.lit(column_a), F.lit(column_b), *stats))
    return df.select(
        F.inline(F.array(*cells)).alias(
            "column_a", "column_b", "pair_rows", "correlation"
        )
    )


def fit_simple_regressions(
    df: DataFrame, target: str, predictors: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Regress ``target`` on each predictor separately, per group. Estimates are null for a constant predictor."""
    fits, y = [], quoted(target)
    for predictor in predictors:
        x = quoted(predictor)
        stats = (
            f"count({y}, {x}) AS row_count",
            f"if({_is_non_constant_sql(x, y)}, regr_intercept({y}, {x}), NULL) AS intercept",
            f"if({_is_non_constant_sql(x, y)}, regr_slope({y}, {x}), NULL) AS slope",
            f"if({_is_non_constant_sql(x, y)} AND {_is_non_constant_sql(y, x)}, regr_r2({y}, {x}), NULL) AS r2",
        )
        fits.append(F.struct(F.lit(predictor).alias("predictor"), *map(F.expr, stats)))
    return (
        df.groupBy(*by)
        .agg(F.array(*fits).alias("_lines"))
        .select(*by, F.inline("_lines"))
    )


def with_fitted_values(
    df: DataFrame, target: str, predictor_by_output: Mapping[str, str]
) -> DataFrame:
    """Add each output column with the fitted values of its predictor's regression, or null if the fit is undefined."""
    fits = {
        fit.predictor: fit
        for fit in fit_simple_regressions(
            df, target, list(predictor_by_output.values())
        ).collect()
    }
    return df.withColumns(
        {
            name: F.col(predictor).cast("double") * fits[predictor].slope
            + fits[predictor].intercept
            for name, predictor in predictor_by_output.items()
        }
    )


def _is_non_constant_sql(column: str, other_column: str) -> str:
    # Comparing min and max detects a constant exactly; variance merged across partitions can be slightly above zero.
    paired_value = f"nvl2({other_column}, {column}, NULL)"
    return f"min({paired_value}) < max({paired_value})"
