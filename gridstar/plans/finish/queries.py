"""Correlations and regressions over the joined star schema. The regressions use complete cases only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.functions.values import snap_to_zero
from gridstar.operators.cleaning import filter_complete_cases
from gridstar.operators.profiling import profile_nulls
from gridstar.plans.finish.model import (
    CORRELATION_COLUMNS,
    LASSO_PENALTY,
    NON_PREDICTOR_COLUMNS,
    ROW_ORDER_COLUMN,
    UNIVARIATE_PREDICTORS,
    TARGET,
    VIF_LIMIT,
    FinishModel,
    prepare_regression_data,
)
from gridstar.plans.model.star import Star
from gridstar.regression.design import INTERCEPT, Design, Feature, describe_features
from gridstar.regression.lasso import LassoFit, fit_lasso
from gridstar.regression.least_squares import (
    ESTIMATE_COLUMNS,
    NULL_ESTIMATE,
    LinearFit,
    compute_vif,
    is_within_vif_limit,
)
from gridstar.regression.lines import (
    correlation_matrix,
    fit_simple_regressions,
    with_fitted_values,
)
from gridstar.regression.moments import Moments
from gridstar.sources.literals import create_literal_df
from gridstar.storage import Scratch, materialize

LASSO_PATH_PENALTIES = (0.1, 0.3, 1.0, 3.0, 10.0)


def complete_case_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows excluded from the regressions because of nulls, by column."""
    return profile_nulls(Star.in_folder(spark, folder).joined())


def weather_pitstop_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation matrix of humidity, pit stops and track temperature, including incomplete rows."""
    return correlation_matrix(
        Star.in_folder(spark, folder).joined(CORRELATION_COLUMNS), CORRELATION_COLUMNS
    )


def grid_pitstop_fits(spark: SparkSession, folder: str) -> DataFrame:
    """Regress finishing position separately on grid position and on pit stop count."""
    return fit_simple_regressions(
        _load_complete_cases(spark, folder), TARGET, UNIVARIATE_PREDICTORS
    )


def fitted_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's finishing position with fitted values from the grid and pit stop regressions."""
    df = materialize(
        _load_complete_cases(spark, folder).select(
            "performance_key", TARGET, *UNIVARIATE_PREDICTORS
        )
    )
    return with_fitted_values(
        df,
        TARGET,
        {"fitted_by_grid": "grid_position", "fitted_by_pitstops": "pitstop_count"},
    )


def grid_effect_by_venue(spark: SparkSession, folder: str) -> DataFrame:
    """Regress finishing position on grid position per venue. A steeper slope means grid position matters more."""
    fits_df = fit_simple_regressions(
        _load_complete_cases(spark, folder),
        TARGET,
        ["grid_position"],
        by=["venue_key", "venue_name"],
    )
    snapped_columns = {
        name: snap_to_zero(F.col(name)) for name in ("intercept", "slope", "r2")
    }
    return fits_df.withColumns(snapped_columns).drop("predictor")


def design_features(spark: SparkSession, folder: str) -> DataFrame:
    """List the Lasso's candidate features: the numeric predictors and one indicator per categorical level."""
    return describe_features(
        *prepare_regression_data(Star.in_folder(spark, folder).joined(), Scratch(spark))
    )


def lasso_selection(
    spark: SparkSession, folder: str, penalty: float = LASSO_PENALTY
) -> DataFrame:
    """Return the intercept and the coefficients of the features that the Lasso selects for finishing position."""
    rows = []
    for fit in _fit_lasso_path(spark, folder, [penalty]):
        rows += [
            (INTERCEPT, fit.intercept),
            *((feature.name, coef) for feature, coef in fit.selected.items()),
        ]
    return create_literal_df(spark, rows, "feature string, coefficient double")


def lasso_path(
    spark: SparkSession, folder: str, penalties: Sequence[float] = LASSO_PATH_PENALTIES
) -> DataFrame:
    """Return fit and sparsity metrics for each penalty on the Lasso regularization path."""
    fits = _fit_lasso_path(spark, folder, penalties)
    return create_literal_df(
        spark,
        [
            (
                fit.penalty,
                len(fit.selected),
                fit.l1_norm,
                fit.mean_squared_error,
                fit.objective,
            )
            for fit in fits
        ],
        "alpha double, selected_count bigint, l1_norm double, mean_squared_error double, objective double",
    )


def numeric_vif(
    spark: SparkSession, folder: str, vif_limit: float = VIF_LIMIT
) -> DataFrame:
    """Return each numeric predictor's uncentered and centered VIF, and whether pruning would retain it."""
    features, moments = _compute_numeric_moments(spark, folder)
    rows = []
    if moments:
        predictor_moments = moments.restricted(features)
        feature_vifs = zip(
            features,
            compute_vif(predictor_moments),
            compute_vif(predictor_moments, True),
        )
        rows = [
            (feature.name, vif, centered_vif, is_within_vif_limit(vif, vif_limit))
            for feature, vif, centered_vif in feature_vifs
        ]
    return create_literal_df(
        spark, rows, "feature string, vif double, vif_centered double, kept boolean"
    )


def ols_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Regress finishing position on all numeric predictors. All estimates are null unless every term is estimable."""
    features, moments = _compute_numeric_moments(spark, folder)
    estimates = dict.fromkeys(
        [INTERCEPT, *(feature.name for feature in features)], NULL_ESTIMATE
    )
    if moments and moments.count > len(estimates):
        estimates = LinearFit.of(moments, features, TARGET).estimates()
    rows = [(name, *estimate) for name, estimate in estimates.items()]
    return create_literal_df(spark, rows, f"feature string, {ESTIMATE_COLUMNS}")


def finish_regression(
    spark: SparkSession,
    folder: str,
    penalty: float = LASSO_PENALTY,
    vif_limit: float = VIF_LIMIT,
) -> DataFrame:
    """Return the finishing-position model's coefficients and their significance."""
    with Scratch(spark) as scratch:
        df, design = prepare_regression_data(
            Star.in_folder(spark, folder).joined(), scratch
        )
        return FinishModel.of(df, design, penalty, vif_limit).coefficients()


def ols_fit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return goodness-of-fit statistics for the finishing-position model."""
    with Scratch(spark) as scratch:
        return FinishModel.of(
            *prepare_regression_data(Star.in_folder(spark, folder).joined(), scratch)
        ).summary()


def ols_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Return residual normality, serial correlation and conditioning diagnostics for the finishing-position model."""
    with Scratch(spark) as scratch:
        df, design = prepare_regression_data(
            Star.in_folder(spark, folder).joined(), scratch, carried=[ROW_ORDER_COLUMN]
        )
        return FinishModel.of(df, design).diagnostics()


def _load_complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    return filter_complete_cases(Star.in_folder(spark, folder).joined())


def _compute_numeric_moments(
    spark: SparkSession, folder: str
) -> tuple[list[Feature], Moments | None]:
    df = _load_complete_cases(spark, folder)
    numeric_columns = Design.of(df, TARGET, NON_PREDICTOR_COLUMNS).numeric
    features = list(map(Feature, numeric_columns))
    with Scratch(spark) as scratch:
        return features, Moments.of(
            scratch.keep(df.selectExpr(*numeric_columns, TARGET)),
            [*features, Feature(TARGET)],
        )


def _fit_lasso_path(
    spark: SparkSession, folder: str, penalties: Sequence[float]
) -> list[LassoFit]:
    with Scratch(spark) as scratch:
        return fit_lasso(
            *prepare_regression_data(Star.in_folder(spark, folder).joined(), scratch),
            penalties,
        )
