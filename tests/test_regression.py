"""Tests for the regression models against dense NumPy reference computations over all features."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridstar.plans import definitions
from gridstar.plans.finish import queries
from gridstar.regression.design import Design, Feature, describe_features
from gridstar.regression.diagnostics import compute_residual_diagnostics
from gridstar.regression.distributions import (
    f_upper_tail_probability,
    t_critical_value,
    t_two_tailed_probability,
)
from gridstar.regression.lasso import fit_lasso
from gridstar.regression.least_squares import NULL_ESTIMATE, LinearFit, compute_vif
from gridstar.regression.lines import (
    correlation_matrix,
    fit_simple_regressions,
    with_fitted_values,
)
from gridstar.regression.moments import Moments
from gridstar.session import settings
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

COMPLETE_ROWS_SQL = definitions.load(definitions.DEFINITIONS_DIR)["complete_star_rows"]


def encode(predictors: pd.DataFrame) -> pd.DataFrame:
    return pd.get_dummies(predictors, prefix_sep="=", drop_first=True).astype(float)


def build_dense_design(input_dir: str) -> tuple[pd.DataFrame, np.ndarray, pd.Series]:
    """Return the dummy-encoded features, the target and the row keys for the complete cases."""
    complete_cases = run_sql(COMPLETE_ROWS_SQL, input_dir).df()
    excluded_columns = [
        "final_position",
        "points",
        *complete_cases.filter(like="_key"),
        *complete_cases.select_dtypes("datetime"),
    ]
    return (
        encode(complete_cases.drop(columns=excluded_columns)),
        complete_cases.final_position.to_numpy(float),
        complete_cases.performance_key,
    )


def add_intercept(features: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def residuals(design: np.ndarray, target: np.ndarray) -> np.ndarray:
    return target - design @ np.linalg.lstsq(design, target)[0]


def dense_vif(features: pd.DataFrame, name: str, centered: bool = False) -> float:
    values = features[name].to_numpy()
    other_features = features.drop(columns=name)
    resid = residuals(
        add_intercept(other_features) if centered else other_features.to_numpy(), values
    )
    return float(np.sum((values - centered * values.mean()) ** 2) / (resid @ resid))


def dense_estimates(features: pd.DataFrame, target: np.ndarray) -> dict[str, tuple]:
    design = add_intercept(features)
    residual_dof = len(design) - design.shape[1]
    pseudoinverse = np.linalg.pinv(design)
    std_errors = np.sqrt(
        np.sum(pseudoinverse**2, axis=1)
        * np.sum(residuals(design, target) ** 2)
        / residual_dof
    )
    coefficients = pseudoinverse @ target
    margins = t_critical_value(0.05, residual_dof) * std_errors
    p_values = [
        t_two_tailed_probability(t_value, residual_dof)
        for t_value in coefficients / std_errors
    ]
    estimates = zip(
        coefficients,
        std_errors,
        coefficients / std_errors,
        p_values,
        coefficients - margins,
        coefficients + margins,
    )
    return dict(zip(["const", *features], estimates))


def assert_lasso_optimum(
    features: pd.DataFrame,
    target: np.ndarray,
    coefficients: dict[str, float],
    penalty: float,
):
    """Assert the KKT conditions, which are necessary and sufficient for a lasso minimum.

    Also check the tie-break: among identical features, only the first by name may be selected.
    """
    slopes = pd.Series(coefficients).drop("const")
    resid = target - coefficients["const"] - features[slopes.index] @ slopes
    neg_gradient = features.T @ resid / len(target)
    tolerance = 1e-9 * (1 + target.std() * features.abs().max())
    assert abs(resid.mean()) < 1e-9 * (1 + target.std())
    assert (neg_gradient.abs() <= penalty + tolerance).all()
    assert (
        (neg_gradient[slopes.index] - penalty * np.sign(slopes)).abs()
        <= tolerance[slopes.index]
    ).all()
    for name in slopes.index:
        assert name == min(features.columns[features.eq(features[name], axis=0).all()])


def named(fit) -> dict[str, float]:
    return {
        "const": fit.intercept,
        **{feature.name: coefficient for feature, coefficient in fit.selected.items()},
    }


def test_design_features_match_dense_encoding(spark, folder):
    features, _, _ = build_dense_design(folder)
    expected = [
        (
            name,
            *(name.split("=", 1) if "=" in name else (name, None)),
            int((values != 0).sum()),
            values.mean(),
        )
        for name, values in features.items()
    ]
    assert_same_rows(
        collect_sorted_rows(queries.design_features(spark, folder)), expected
    )


def test_lasso_reaches_optimum_with_thousands_of_candidate_levels(spark):
    rng = np.random.default_rng(3)
    categoricals = pd.DataFrame(
        {
            f"t{i}": rng.permutation(np.arange(2400) % 120).astype(str)
            for i in range(100)
        }
    )
    target = rng.normal(size=2400) + 3 * (categoricals.t0 == "7").to_numpy()
    features, penalty = encode(categoricals), 0.0046
    assert (
        np.abs(features.T @ (target - target.mean())) / 2400 > 0.35 * penalty
    ).sum() > 4096
    df = spark.createDataFrame(categoricals.assign(y=target))
    (fit,) = fit_lasso(df, Design.of(df, "y"), [penalty])
    assert_lasso_optimum(features, target, named(fit), penalty)
    assert len(fit.moments.features) < 1000


def test_lasso_selection_and_final_model_match_dense_reference(spark, folder):
    features, target, keys = build_dense_design(folder)
    coefficients = dict(collect_sorted_rows(queries.lasso_selection(spark, folder)))
    assert_lasso_optimum(features, target, coefficients, 0.3)

    selected_features = features[[name for name in coefficients if name != "const"]]
    vif = {name: dense_vif(selected_features, name) for name in selected_features}
    final_features = selected_features[
        [name for name in selected_features if vif[name] <= 7]
    ]
    estimates = dense_estimates(final_features, target)
    expected = [
        (name, vif.get(name), name in estimates, *estimates.get(name, NULL_ESTIMATE))
        for name in coefficients
    ]
    assert_same_rows(
        collect_sorted_rows(queries.finish_regression(spark, folder)), expected, 1e-7
    )

    resid = residuals(add_intercept(final_features), target)
    (n, k), rss, tss = (
        final_features.shape,
        resid @ resid,
        np.sum((target - target.mean()) ** 2),
    )
    f_value = (tss - rss) / k / (rss / (n - k - 1))
    log_likelihood = -n / 2 * (math.log(2 * math.pi * rss / n) + 1)
    residual_dof = n - k - 1
    fit_stats = (
        n,
        k,
        residual_dof,
        1 - rss / tss,
        1 - rss / tss * (n - 1) / residual_dof,
        f_value,
        f_upper_tail_probability(f_value, k, residual_dof),
    )
    criteria = (
        log_likelihood,
        2 * (k + 1) - 2 * log_likelihood,
        math.log(n) * (k + 1) - 2 * log_likelihood,
    )
    assert_same_rows(
        collect_sorted_rows(queries.ols_fit_summary(spark, folder)),
        [fit_stats + criteria],
        1e-8,
    )

    diagnostics = queries.ols_diagnostics(spark, folder).first()
    ordered_resid = [residual for _, residual in sorted(zip(keys, resid))]
    skewness = np.mean(resid**3) / resid.std() ** 3
    kurtosis = np.mean(resid**4) / resid.std() ** 4
    assert (
        diagnostics.row_count,
        diagnostics.skewness,
        diagnostics.kurtosis,
    ) == pytest.approx((n, skewness, kurtosis))
    assert diagnostics.jarque_bera_p == pytest.approx(
        math.exp(-n / 12 * (skewness**2 + (kurtosis - 3) ** 2 / 4)), abs=1e-9
    )
    assert diagnostics.jarque_bera == pytest.approx(
        n / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4)
    )
    assert diagnostics.durbin_watson == pytest.approx(
        np.sum(np.diff(ordered_resid) ** 2) / rss
    )
    assert diagnostics.condition_number == pytest.approx(
        np.linalg.cond(add_intercept(final_features))
    )


def test_lasso_path_trades_fit_for_sparsity(spark, awkward):
    features, target, _ = build_dense_design(awkward)
    path = queries.lasso_path(spark, awkward).toPandas().set_index("alpha")
    assert list(path.index) == [0.1, 0.3, 1, 3, 10]
    assert (
        path.l1_norm.is_monotonic_decreasing
        and path.mean_squared_error.is_monotonic_increasing
    )
    coefficients = pd.Series(
        dict(collect_sorted_rows(queries.lasso_selection(spark, awkward)))
    )
    slopes = coefficients.drop("const")
    mse = np.mean(
        (target - coefficients["const"] - features[slopes.index] @ slopes) ** 2
    )
    l1_norm = slopes.abs().sum()
    assert tuple(path.loc[0.3]) == pytest.approx(
        (len(slopes), l1_norm, mse, mse / 2 + 0.3 * l1_norm)
    )


def test_numeric_vif_and_ols_coefficients_match_dense_reference(spark, folder):
    features, target, _ = build_dense_design(folder)
    numeric_features = features[[name for name in features if "=" not in name]]
    assert numeric_features.shape[1] == 11
    uncentered_vif = {
        name: dense_vif(numeric_features, name) for name in numeric_features
    }
    expected_vif = [
        (name, value, dense_vif(numeric_features, name, True), value <= 7)
        for name, value in uncentered_vif.items()
    ]
    assert_same_rows(
        collect_sorted_rows(queries.numeric_vif(spark, folder)), expected_vif, 1e-7
    )
    expected_estimates = [
        (name, *stats)
        for name, stats in dense_estimates(numeric_features, target).items()
    ]
    assert_same_rows(
        collect_sorted_rows(queries.ols_coefficients(spark, folder)),
        expected_estimates,
        1e-7,
    )


def generate_collinear_data(seed: int, size: int) -> pd.DataFrame:
    """Generate regression data with collinear and degenerate predictors.

    Includes nearly collinear numeric columns, equivalent and nested categorical columns,
    a categorical column unique to each row, and a constant column of each type.
    """
    rng = np.random.default_rng(seed)
    town = rng.integers(0, 9, size)
    base = rng.normal(50, 10, size)
    return pd.DataFrame(
        {
            "y": 0.5 * base
            + 6 * (town == 4)
            - 5 * (town // 3 == 2)
            + rng.normal(size=size),
            "b": base,
            "a": base,
            "near": base + rng.normal(0, 0.01, size),
            "large": rng.normal(5e6, 1e3, size),
            "fixed": 0.1,
            "town": [f"t'{town_id}\\" for town_id in town],
            "code": [f"${{c{8 - town_id}}}" for town_id in town],
            "land": [f"é{town_id // 3}" for town_id in town],
            "serial": [str(i) for i in range(size)],
            "same": "x",
        }
    )


@pytest.mark.parametrize(
    ("size", "outlier"), [(1, 0), (2, 0), (7, 0), (40, 0), (600, 0), (600, 1e6)]
)
def test_lasso_reaches_optimum_on_collinear_data(spark, size, outlier):
    data = generate_collinear_data(size, size)
    data.loc[size // 2, "y"] += outlier
    df = spark.createDataFrame(data)
    penalties = [0.02, 0.3, 5]
    for fit in fit_lasso(df, Design.of(df, "y"), penalties):
        assert_lasso_optimum(
            encode(data.drop(columns="y")), data.y.to_numpy(), named(fit), fit.penalty
        )


def test_lasso_selects_suppressor_level_with_zero_marginal_correlation(spark):
    first = ["a"] * 200 + ["b"] * 200
    second = ["a"] * 180 + ["b"] * 20 + ["a"] * 20 + ["b"] * 180
    data = pd.DataFrame({"first": first, "second": second})
    data["y"] = 50.0 * (data["first"] == "b") - 40.0 * (data.second == "b")
    assert np.cov(data.y, data.second == "b")[0, 1] == pytest.approx(0)
    df = spark.createDataFrame(data)
    (fit,) = fit_lasso(df, Design.of(df, "y"), [0.3])
    assert set(named(fit)) == {"const", "first=b", "second=b"}


def test_baseline_level_is_first_in_code_point_order(spark):
    df = spark.createDataFrame(
        [(1, level) for level in ("😀", "￮", "😀", "😀")], "y bigint, t string"
    )
    assert collect_sorted_rows(describe_features(df, Design.of(df, "y"))) == [
        ("t=😀", "t", "😀", 3, 0.75)
    ]


def compute_moments(spark, **columns) -> Moments:
    return Moments.of(
        spark.createDataFrame(pd.DataFrame(columns)),
        [Feature(name) for name in columns],
    )


def test_linear_dependence_gives_infinite_vif_and_null_estimates(spark):
    a, b, c = np.random.default_rng(0).normal(100, 7, (3, 50))
    moments = compute_moments(
        spark, a=a, b=b, both=a + b, free=c, zero=0.0, fixed=0.3, y=a * b
    )
    predictor_moments = moments.restricted(moments.features[:-1])
    uncentered_vif = compute_vif(predictor_moments)
    centered_vif = compute_vif(predictor_moments, centered=True)
    assert uncentered_vif[:3] == centered_vif[:3] == [math.inf] * 3
    assert 1 < centered_vif[3] < 2 < uncentered_vif[3] < math.inf
    assert (
        uncentered_vif[4] is None
        and 1 < uncentered_vif[5] < math.inf
        and centered_vif[4:] == [None, None]
    )
    assert set(
        LinearFit.of(moments, moments.features[:3], "y").estimates().values()
    ) == {NULL_ESTIMATE}


def test_perfect_fit_and_intercept_only_model(spark):
    moments = compute_moments(spark, x=[1.0, 2.0, 4.0, 9.0], y=[5.0, 7.0, 11.0, 21.0])
    perfect_fit = LinearFit.of(moments, [Feature("x")], "y")
    assert perfect_fit.estimates()["x"] == pytest.approx((2, 0, None, None, 2, 2))
    assert perfect_fit.summary() == (4, 1, 2, 1, 1, None, None, None, None, None)
    intercept_only_fit = LinearFit.of(moments, [], "y")
    assert intercept_only_fit.estimates()["const"][:2] == pytest.approx(
        (11, np.std([5, 7, 11, 21], ddof=1) / 2)
    )
    assert intercept_only_fit.summary()[:7] == (4, 0, 3, 0, 0, None, None)
    assert compute_vif(moments.restricted([Feature("x")])) == pytest.approx([1])


def test_diagnostics_handle_partition_boundaries_and_duplicate_rows(spark):
    rng = np.random.default_rng(3)
    data = pd.DataFrame(
        {
            "key": [f"k{i}" for i in rng.integers(0, 90, 300)],
            "y": rng.gamma(3, size=300),
        }
    )
    data.iloc[:100] = data.iloc[0]
    df = spark.createDataFrame(data)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        diagnostics = compute_residual_diagnostics(
            df, "y", LinearFit.of(Moments.of(df, [Feature("y")]), [], "y"), "key"
        )
    resid = data.sort_values(["key", "y"]).y.to_numpy() - data.y.mean()
    assert diagnostics[1] == pytest.approx(np.mean(resid**3) / resid.std() ** 3)
    assert diagnostics[7] == pytest.approx(
        np.sum(np.diff(resid) ** 2) / (resid @ resid)
    )


def test_omnibus_statistic_on_published_sample(spark):
    """Check the omnibus normality test on the eleven body weights from Shapiro and Wilk (1965)."""
    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    df = spark.createDataFrame(
        [("k", float(weight)) for weight in weights], "key string, y double"
    )
    diagnostics = compute_residual_diagnostics(
        df, "y", LinearFit.of(Moments.of(df, [Feature("y")]), [], "y"), "key"
    )
    assert diagnostics[5:7] == pytest.approx(
        (13.034263121192582, 0.0014779023013100172)
    )


def test_constant_columns_give_null_correlations_and_fits(spark):
    df = spark.range(0, 999, 1, 7).selectExpr(
        "id AS x", "0.1D AS fixed", "if(id = 5, 3, NULL) AS rare"
    )
    correlations = {
        (a, b): (n, r)
        for a, b, n, r in collect_sorted_rows(correlation_matrix(df, df.columns))
    }
    assert correlations["x", "x"] == (999, 1)
    assert correlations["x", "fixed"] == correlations["fixed", "fixed"] == (999, None)
    assert correlations["rare", "x"] == (1, None)
    fits = collect_sorted_rows(fit_simple_regressions(df, "fixed", ["x", "rare"]))
    assert_same_rows(fits, [("x", 999, 0.1, 0.0, None), ("rare", 1, None, None, None)])
    assert (
        with_fitted_values(df, "x", {"fitted": "fixed"})
        .where("fitted IS NOT NULL")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("degrees", "value"),
    [(1, 12.7062047), (2, 4.3026527), (10, 2.2281389), (10**12, 1.9599640)],
)
def test_t_critical_values(degrees, value):
    assert t_critical_value(0.05, degrees) == pytest.approx(value, abs=2e-7)


@given(st.floats(0, 1e3), st.integers(1, 10**6))
def test_tail_probabilities_match_closed_forms(statistic, dof):
    assert t_two_tailed_probability(statistic, 1) == pytest.approx(
        1 - 2 * math.atan(statistic) / math.pi
    )
    assert f_upper_tail_probability(statistic, 2, dof) == pytest.approx(
        (1 + 2 * statistic / dof) ** (-dof / 2), rel=1e-7, abs=1e-300
    )
