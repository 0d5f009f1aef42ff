"""Finishing-position model: Lasso feature selection, VIF pruning of collinear features, then an OLS fit.

The model is for inference, not prediction, so all three steps use the same rows and there is no holdout set.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridstar.operators.cleaning import filter_complete_cases
from gridstar.plans.model.dimensions import DIMENSIONS
from gridstar.regression.design import INTERCEPT, Design
from gridstar.regression.diagnostics import (
    DIAGNOSTIC_COLUMNS,
    compute_residual_diagnostics,
)
from gridstar.regression.lasso import fit_lasso
from gridstar.regression.least_squares import (
    ESTIMATE_COLUMNS,
    NULL_ESTIMATE,
    SUMMARY_COLUMNS,
    LinearFit,
    compute_vif,
    is_within_vif_limit,
)
from gridstar.sources.literals import create_literal_df
from gridstar.storage import Scratch

TARGET = "final_position"

# Sort key used when testing residuals for serial correlation.
ROW_ORDER_COLUMN = "performance_key"

# L1 penalty for feature selection, and the variance inflation factor (VIF) above which a selected feature is dropped.
LASSO_PENALTY = 0.3
VIF_LIMIT = 7.0

# Points are derived from the target, and keys have no explanatory value.
NON_PREDICTOR_COLUMNS = (
    "points",
    ROW_ORDER_COLUMN,
    *(dimension.key for dimension in DIMENSIONS),
)

# Columns of the correlation matrix, and predictors that are also fitted in univariate regressions.
CORRELATION_COLUMNS = ("humidity", "pitstop_count", "track_temperature")
UNIVARIATE_PREDICTORS = ("grid_position", "pitstop_count")


def prepare_regression_data(
    joined_df: DataFrame, scratch: Scratch, carried: Sequence[str] = ()
) -> tuple[DataFrame, Design]:
    """Return the complete cases of the joined star schema, materialized for reuse, and their regression design."""
    design = Design.of(joined_df, TARGET, NON_PREDICTOR_COLUMNS)
    return (
        scratch.keep(
            filter_complete_cases(joined_df).selectExpr(
                TARGET, *design.numeric, *design.text, *carried
            )
        ),
        design,
    )


@dataclass(frozen=True)
class FinishModel:
    """Fitted finishing-position model.

    ``inflation`` holds the VIF of every selected feature. ``fit`` covers only the features retained after pruning,
    and is None for empty input.
    """

    rows: DataFrame
    inflation: dict[str, float | None]
    fit: LinearFit | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        design: Design,
        penalty: float = LASSO_PENALTY,
        vif_limit: float = VIF_LIMIT,
    ) -> "FinishModel":
        """Select features, prune by VIF and fit OLS. The last two steps reuse the Lasso's moments and scan no data."""
        lasso_fits = fit_lasso(df, design, [penalty])
        if not lasso_fits:
            return cls(df, {}, None)
        moments = lasso_fits[0].moments
        selected_features = list(lasso_fits[0].selected)
        vif_by_feature = dict(
            zip(selected_features, compute_vif(moments.restricted(selected_features)))
        )
        retained_features = [
            feature
            for feature in selected_features
            if is_within_vif_limit(vif_by_feature[feature], vif_limit)
        ]
        vif_by_name = {
            INTERCEPT: None,
            **{feature.name: vif for feature, vif in vif_by_feature.items()},
        }
        return cls(
            df, vif_by_name, LinearFit.of(moments, retained_features, design.target)
        )

    def coefficients(self) -> DataFrame:
        """Return each selected feature with its VIF and, if it was retained, its OLS estimate."""
        estimates = self.fit.estimates() if self.fit else {}
        rows = [
            (name, vif, name in estimates, *estimates.get(name, NULL_ESTIMATE))
            for name, vif in self.inflation.items()
        ]
        return self._table(
            rows, f"feature string, vif double, kept boolean, {ESTIMATE_COLUMNS}"
        )

    def summary(self) -> DataFrame:
        """Return goodness-of-fit statistics."""
        return self._table([self.fit.summary()] if self.fit else [], SUMMARY_COLUMNS)

    def diagnostics(self) -> DataFrame:
        """Return residual diagnostics. ``rows`` must include ``ROW_ORDER_COLUMN``."""
        return self._table(
            (
                [
                    compute_residual_diagnostics(
                        self.rows, TARGET, self.fit, ROW_ORDER_COLUMN
                    )
                ]
                if self.fit
                else []
            ),
            DIAGNOSTIC_COLUMNS,
        )

    def _table(self, rows: list[tuple], schema: str) -> DataFrame:
        return create_literal_df(self.rows.sparkSession, rows, schema)
