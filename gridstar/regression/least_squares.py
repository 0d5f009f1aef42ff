"""OLS with an intercept and variance inflation factors (VIF), computed from moments. Undefined statistics are None."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from gridstar.regression.design import INTERCEPT, Feature
from gridstar.regression.distributions import (
    f_upper_tail_probability,
    to_reported_p_value,
    t_critical_value,
    t_two_tailed_probability,
)
from gridstar.regression.moments import Moments

ESTIMATE_COLUMNS = "coefficient double, std_error double, t_value double, p_value double, ci_low double, ci_high double"
NULL_ESTIMATE = (None,) * 6
SUMMARY_COLUMNS = (
    "row_count bigint, df_model bigint, df_resid bigint, r2 double, adj_r2 double, f_value double, f_p_value double, "
    "log_likelihood double, aic double, bic double"
)

# A feature is perfectly collinear if the others leave at most this fraction of its sum of squares unexplained.
_COLLINEARITY_TOLERANCE = 1e-10
# A fit is perfect if it leaves at most this fraction of the total sum of squares unexplained.
_PERFECT_FIT_TOLERANCE = 1e-13


def compute_vif(moments: Moments, centered: bool = False) -> list[float | None]:
    """Return each feature's VIF: its sum of squares over its residual sum of squares when regressed on the others.

    The uncentered VIF omits the intercept, so a large mean alone inflates it. Perfect collinearity gives infinity.
    """
    matrix = moments.stand_in()[int(centered) :, 1:]
    norms = np.linalg.norm(matrix, axis=0)
    matrix = matrix / np.where(norms > 0, norms, 1)

    def compute_feature_vif(index: int) -> float:
        others = np.delete(matrix, index, axis=1)
        residual = (
            matrix[:, index]
            - others @ np.linalg.lstsq(others, matrix[:, index], rcond=1e-9)[0]
        )
        return (
            1 / float(residual @ residual)
            if residual @ residual > _COLLINEARITY_TOLERANCE
            else math.inf
        )

    return [
        compute_feature_vif(index) if norm > 0 else None
        for index, norm in enumerate(norms)
    ]


def is_within_vif_limit(vif: float | None, limit: float) -> bool:
    """Return whether VIF pruning keeps a feature. Pruning is single-pass, so it drops both of a collinear pair."""
    return vif is None or vif <= limit


@dataclass(frozen=True)
class LinearFit:
    """An OLS fit. ``weights`` starts with the intercept, and is None if the design matrix is rank-deficient."""

    features: list[Feature]
    count: int
    weights: np.ndarray | None
    unit_variances: np.ndarray | None
    residual_squares: float
    total_squares: float
    condition_number: float | None

    @classmethod
    def of(
        cls, moments: Moments, features: Sequence[Feature], target: str
    ) -> "LinearFit":
        """Regress ``target`` on ``features``; the moments must cover both."""
        matrix = moments.restricted([*features, Feature(target)]).stand_in()
        design, response = matrix[:, :-1], matrix[:, -1]
        norms = np.linalg.norm(design, axis=0).clip(np.finfo(float).tiny)
        pseudoinverse = np.linalg.pinv(design / norms, rcond=1e-12) / norms[:, None]
        weights = pseudoinverse @ response
        tss = float(np.sum(response[1:] ** 2))
        rss = float(np.sum((response - design @ weights) ** 2))
        rss = min(rss, tss) if rss > _PERFECT_FIT_TOLERANCE * tss else 0.0
        if {None, math.inf} & set(
            compute_vif(moments.restricted(features), centered=True)
        ):
            return cls(list(features), moments.count, None, None, rss, tss, None)
        condition_number = float(np.linalg.cond(design))
        return cls(
            list(features),
            moments.count,
            weights,
            np.sum(pseudoinverse**2, axis=1),
            rss,
            tss,
            condition_number,
        )

    @property
    def spare_rows(self) -> int:
        """The residual degrees of freedom."""
        return self.count - len(self.features) - 1

    def estimates(self) -> dict[str, tuple]:
        """Return the ``ESTIMATE_COLUMNS`` values by feature name, with classical standard errors and 95% intervals."""
        names = [INTERCEPT, *(feature.name for feature in self.features)]
        if self.weights is None:
            return dict.fromkeys(names, NULL_ESTIMATE)
        if self.spare_rows <= 0:
            return {
                name: (weight, *NULL_ESTIMATE[1:])
                for name, weight in zip(names, self.weights)
            }
        std_errors = np.sqrt(
            self.unit_variances * self.residual_squares / self.spare_rows
        )
        t_critical = t_critical_value(0.05, self.spare_rows)
        estimates = {}
        for name, weight, std_error in zip(names, self.weights, std_errors):
            t_value = weight / std_error if std_error else None
            p_value = (
                to_reported_p_value(t_two_tailed_probability(t_value, self.spare_rows))
                if std_error
                else None
            )
            estimates[name] = (
                weight,
                std_error,
                t_value,
                p_value,
                weight - t_critical * std_error,
                weight + t_critical * std_error,
            )
        return estimates

    def summary(self) -> tuple:
        """Return the ``SUMMARY_COLUMNS`` values."""
        n = self.count
        k = len(self.features)
        residual_dof = self.spare_rows
        rss = self.residual_squares
        tss = self.total_squares
        r2 = 1 - rss / tss if tss else None
        adj_r2 = (
            1 - (1 - r2) * (n - 1) / residual_dof if tss and residual_dof > 0 else None
        )
        f_value = (
            (tss - rss) / k / (rss / residual_dof)
            if k and rss and residual_dof > 0
            else None
        )
        f_p_value = (
            None
            if f_value is None
            else to_reported_p_value(f_upper_tail_probability(f_value, k, residual_dof))
        )
        criteria = (None, None, None)
        if rss:
            log_likelihood = -n / 2 * (math.log(2 * math.pi * rss / n) + 1)
            criteria = (
                log_likelihood,
                2 * (k + 1) - 2 * log_likelihood,
                math.log(n) * (k + 1) - 2 * log_likelihood,
            )
        return (n, k, residual_dof, r2, adj_r2, f_value, f_p_value, *criteria)
