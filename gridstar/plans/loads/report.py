"""Run the full analysis as one job against a single warehouse snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.operators.joins import union_by_name
from gridstar.operators.measures import build_measure_map
from gridstar.plans.finish.model import (
    CORRELATION_COLUMNS,
    NON_PREDICTOR_COLUMNS,
    UNIVARIATE_PREDICTORS,
    TARGET,
    FinishModel,
)
from gridstar.plans.model.star import Star
from gridstar.plans.points import team_series
from gridstar.plans.points.team_series import SeriesChoices
from gridstar.regression.design import Design
from gridstar.regression.lines import correlation_matrix, fit_simple_regressions
from gridstar.session import run_concurrently
from gridstar.storage import Scratch
from gridstar.warehouse.tables import Warehouse

REPORT_TABLE = "analysis_report"


def publish_analysis(
    star: Star,
    corrections_df: DataFrame,
    output: Warehouse,
    config: SeriesChoices = SeriesChoices(),
) -> DataFrame:
    """Export the series, then publish and return a long-format table of correlations, regressions and monthly totals.

    The star schema is joined and materialized once. Only the regressions drop incomplete rows.
    """
    with Scratch(output.spark) as scratch:
        joined_df = star.joined(mark_complete=True)
        design = Design.of(joined_df, TARGET, NON_PREDICTOR_COLUMNS)
        required_columns = (
            TARGET,
            *design.numeric,
            *design.text,
            "points",
            "scheduled_start",
        )
        joined_df = scratch.keep(joined_df.select(*required_columns, "complete"))
        complete_df = joined_df.where("complete")
        section_dfs = run_concurrently(
            output.spark,
            lambda: _build_model_sections(FinishModel.of(complete_df, design)),
            lambda: scratch.keep(_build_pairwise_sections(joined_df, complete_df)),
            lambda: scratch.keep(
                _build_series_section(joined_df, corrections_df, output, config)
            ),
        )
        return output.publish(REPORT_TABLE, union_by_name(section_dfs))


def _build_model_sections(model: FinishModel) -> DataFrame:
    retained_df = model.coefficients().where("kept")
    return _build_section(
        "finish_regression",
        retained_df,
        "feature",
        ["coefficient", "std_error", "p_value"],
    ).union(
        _build_section(
            "ols_fit_summary", model.summary(), "'model'", ["row_count", "r2", "adj_r2"]
        )
    )


def _build_pairwise_sections(joined_df: DataFrame, complete_df: DataFrame) -> DataFrame:
    correlation_df = correlation_matrix(joined_df, CORRELATION_COLUMNS)
    fits_df = fit_simple_regressions(complete_df, TARGET, UNIVARIATE_PREDICTORS)
    return _build_section(
        "weather_pitstop_correlation",
        correlation_df,
        "concat(column_a, ':', column_b)",
        ["correlation"],
    ).union(
        _build_section(
            "grid_pitstop_fits", fits_df, "predictor", ["intercept", "slope"]
        )
    )


def _build_series_section(
    joined_df: DataFrame,
    corrections_df: DataFrame,
    output: Warehouse,
    config: SeriesChoices,
) -> DataFrame:
    team_series.report_invalid_corrections(corrections_df, output)
    series_df = team_series.build_regular_series(
        team_series.aggregate_monthly_points(joined_df), corrections_df, config
    )
    exported_df = team_series.read_export(
        output.spark, team_series.export_series(series_df, str(output.folder))
    )
    totals_df = exported_df.groupBy("year_month").agg(F.expr("sum(points) AS points"))
    return _build_section("monthly_points_export", totals_df, "year_month", ["points"])


def _build_section(
    name: str, df: DataFrame, item_sql: str, stat_columns: Sequence[str]
) -> DataFrame:
    exploded_stats = F.explode(
        build_measure_map(zip(stat_columns, stat_columns))
    ).alias("statistic", "figure")
    return df.select(
        F.lit(name).alias("section"), F.expr(item_sql).alias("item"), exploded_stats
    )
