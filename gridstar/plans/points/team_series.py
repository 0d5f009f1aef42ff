"""Build and forecast a regular monthly points series per team from the star schema and manual corrections."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.functions.times import MONTH_FORMAT, truncate_to_month, parse_month
from gridstar.operators.joins import union_by_name
from gridstar.plans.model.star import Star
from gridstar.series.forecast import auto_arima, explode_forecasts, mask_months
from gridstar.series.monthly import (
    PERIOD,
    Calendar,
    fill_gaps,
    monthly_totals,
    override_years,
    require_regular,
)
from gridstar.sources.csv_files import READ_OPTIONS, export_csv
from gridstar.sources.literals import create_literal_df
from gridstar.sources.schemas import NUMBER, SCHEMAS, TEXT, columns
from gridstar.storage import Scratch
from gridstar.warehouse.tables import Warehouse

logger = logging.getLogger(__name__)

SERIES_KEYS = ["team_name"]

CALENDAR = Calendar(2005, 2023)
# The stored facts begin and end in the middle of these years.
INCOMPLETE_YEARS = (2007, 2021)
# No races are held in these months, so their forecasts are set to 0 regardless of the model.
OFF_SEASON_MONTHS = (1, 2)
# Months of history to include when forecasting from an export.
DISPLAY_MONTHS = 36

EXPORT_NAME = "monthly_points"
EXPORT_SCHEMA = columns(team_name=TEXT, year_month=TEXT, points=NUMBER)
MODEL_TABLE = "arima_models"
FORECAST_TABLE = "points_forecast"
IGNORED_TABLE = "ignored_corrections"

_SERIES_ROW_FILTER = "team_name IS NOT NULL AND scheduled_start IS NOT NULL"


@dataclass(frozen=True)
class SeriesChoices:
    """Series settings: the date range to cover, the years whose facts are excluded, the off-season months that are
    forecast as 0, and the teams to include (all if empty).
    """

    calendar: Calendar = CALENDAR
    dropped_years: Sequence[int] = INCOMPLETE_YEARS
    off_season: Sequence[int] = OFF_SEASON_MONTHS
    teams: Sequence[str] = ()

    def of_teams(self, df: DataFrame) -> DataFrame:
        return df.where(F.col("team_name").isin(*self.teams)) if self.teams else df


def monthly_points(star: Star) -> DataFrame:
    """Sum points by non-null team name and race start month, over the facts that match all five dimensions."""
    return aggregate_monthly_points(star.joined(["team_name", "scheduled_start"]))


def aggregate_monthly_points(joined_df: DataFrame) -> DataFrame:
    """Compute ``monthly_points`` from facts that are already joined to their dimensions."""
    return monthly_totals(
        joined_df.where(_SERIES_ROW_FILTER), SERIES_KEYS, "scheduled_start"
    )


def summarize_completeness(joined_df: DataFrame) -> DataFrame:
    """Return total points, points from rows flagged ``complete``, and their difference, per team and month."""
    return (
        joined_df.where(_SERIES_ROW_FILTER)
        .groupBy(
            *SERIES_KEYS,
            truncate_to_month(F.col("scheduled_start")).alias("month_start"),
        )
        .agg(
            F.expr("coalesce(sum(points), 0D) AS points"),
            F.sum(F.when(F.col("complete"), F.col("points")).otherwise(0.0)).alias(
                "complete_points"
            ),
        )
        .withColumn("lost_points", F.expr("points - complete_points"))
    )


def apply_corrections(
    monthly_df: DataFrame,
    corrections: DataFrame,
    dropped_years: Sequence[int] = INCOMPLETE_YEARS,
) -> DataFrame:
    """Remove ``dropped_years`` from the monthly points and add valid corrections, tagging rows with ``origin``."""
    correction_points = (
        corrections.where(_rejection_reason().isNull())
        .groupBy(
            *SERIES_KEYS,
            parse_month(F.col("points_month")).alias("month_start"),
            F.lit("corrections").alias("origin"),
        )
        .agg(F.expr("coalesce(sum(nanvl(points, NULL)), 0D) AS points"))
    )
    fact_points = monthly_df.selectExpr(
        *SERIES_KEYS, "month_start", "'facts' AS origin", "points"
    )
    return override_years(fact_points, dropped_years, correction_points)


def find_invalid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the invalid corrections with their rejection ``reason``."""
    return corrections.withColumn("reason", _rejection_reason()).where(
        "reason IS NOT NULL"
    )


def report_invalid_corrections(corrections: DataFrame, warehouse: Warehouse) -> None:
    """Store the invalid corrections and log a warning if there are any."""
    if count := warehouse.publish(
        IGNORED_TABLE, find_invalid_corrections(corrections)
    ).count():
        logger.warning(
            "%d corrections were ignored; see %s",
            count,
            warehouse.folder / IGNORED_TABLE,
        )


def build_regular_series(
    monthly_df: DataFrame,
    corrections: DataFrame,
    config: SeriesChoices = SeriesChoices(),
) -> DataFrame:
    """Return corrected points for each selected team, gap-filled to cover every month of the calendar."""
    return fill_gaps(
        config.of_teams(
            apply_corrections(monthly_df, corrections, config.dropped_years)
        ),
        SERIES_KEYS,
        config.calendar,
    )


def export_series(series: DataFrame, folder: str) -> str:
    """Write the series to ``folder`` as CSV sorted by team and month, and return the export's path."""
    export_df = series.select(
        *SERIES_KEYS,
        F.date_format("month_start", MONTH_FORMAT).alias("year_month"),
        "points",
    )
    return export_csv(export_df, folder, EXPORT_NAME, [*SERIES_KEYS, "year_month"])


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export written by ``export_series``."""
    return spark.read.options(**READ_OPTIONS).csv(path, schema=EXPORT_SCHEMA)


def forecast_from_export(
    path: str, warehouse: Warehouse, config: SeriesChoices = SeriesChoices()
) -> DataFrame:
    """Fit and store a model for each exported series, then publish recent actuals and a one-year forecast."""
    export_df = read_export(warehouse.spark, path).withColumn(
        "month_start", parse_month(F.col("year_month"))
    )
    with Scratch(warehouse.spark) as scratch:
        series = scratch.keep(config.of_teams(export_df))
        require_regular(series, SERIES_KEYS, config.calendar)
        return _publish_forecast(series, warehouse, config, DISPLAY_MONTHS)


def publish_forecast(
    warehouse: Warehouse, config: SeriesChoices, corrections: DataFrame | None = None
) -> DataFrame:
    """Build the series from the stored star schema, then publish the models, full history and a one-year forecast."""
    if corrections is None:
        corrections = create_literal_df(
            warehouse.spark, [], SCHEMAS["points_corrections"]
        )
    with Scratch(warehouse.spark) as scratch:
        series = scratch.keep(
            build_regular_series(
                monthly_points(Star.stored(warehouse)), corrections, config
            )
        )
        return _publish_forecast(series, warehouse, config, len(config.calendar))


def backtest(series: DataFrame, config: SeriesChoices = SeriesChoices()) -> DataFrame:
    """Hold out the final year and return its actuals, a seasonal naive baseline and the out-of-sample forecast."""
    train_calendar = replace(config.calendar, last_year=config.calendar.last_year - 1)
    forecast_df = mask_months(
        explode_forecasts(
            auto_arima(series, SERIES_KEYS, train_calendar), SERIES_KEYS, train_calendar
        ),
        config.off_season,
    )
    naive_forecast_sql = f"lag(points, {PERIOD}) OVER (PARTITION BY team_name ORDER BY month_start) AS naive_forecast"
    actual_df = series.where(config.calendar.in_final(2 * PERIOD)).selectExpr(
        "*", "points AS actual", naive_forecast_sql
    )
    comparison_df = forecast_df.join(actual_df, [*SERIES_KEYS, "month_start"])
    return comparison_df.select(
        *SERIES_KEYS, "month_start", "actual", "naive_forecast", "forecast"
    )


def _publish_forecast(
    series: DataFrame, warehouse: Warehouse, config: SeriesChoices, history_months: int
) -> DataFrame:
    models = warehouse.publish(
        MODEL_TABLE, auto_arima(series, SERIES_KEYS, config.calendar)
    )
    actual_df = series.where(config.calendar.in_final(history_months))
    forecast_df = mask_months(
        explode_forecasts(models, SERIES_KEYS, config.calendar), config.off_season
    )
    output_dfs = [
        actual_df.selectExpr(
            *SERIES_KEYS, "month_start", "'actual' AS kind", "points AS actual"
        ),
        forecast_df.selectExpr(
            *SERIES_KEYS, "month_start", "'forecast' AS kind", "forecast"
        ),
    ]
    return warehouse.publish(FORECAST_TABLE, union_by_name(output_dfs))


def _rejection_reason() -> Column:
    return F.when(F.isnull("team_name"), "no_team").when(
        parse_month(F.col("points_month")).isNull(), "bad_month"
    )
