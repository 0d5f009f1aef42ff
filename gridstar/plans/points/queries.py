"""Queries from the stored facts to the points forecast. Writes go to ``warehouse``, or a new one if omitted."""

from pyspark.sql import DataFrame, SparkSession

from gridstar.plans.model.star import Star
from gridstar.plans.points import team_series
from gridstar.plans.points.team_series import (
    CALENDAR,
    SERIES_KEYS,
    MODEL_TABLE,
    OFF_SEASON_MONTHS,
)
from gridstar.series.decomposition import decompose, select_differencing_orders
from gridstar.series.forecast import (
    auto_arima,
    fit_ar1_sma1,
    mask_months,
    seasonal_ar1_forecast,
)
from gridstar.series.monthly import summarize_regularity
from gridstar.sources.manifest import InputFolder
from gridstar.storage import materialize, new_scratch_folder
from gridstar.warehouse.tables import Warehouse


def monthly_team_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact count and total points per team and calendar month."""
    return team_series.monthly_points(Star.in_folder(spark, folder))


def complete_case_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's monthly points and the points lost by using only the regressions' complete cases."""
    joined_df = Star.in_folder(spark, folder).joined(
        ["team_name", "scheduled_start"], mark_complete=True
    )
    return team_series.summarize_completeness(joined_df)


def ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manual corrections with a missing team or an invalid month."""
    return team_series.find_invalid_corrections(_load_corrections(spark, folder))


def corrected_monthly_points(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Correct the monthly points for incomplete and missing years, and store any invalid manual corrections."""
    corrections = _load_corrections(spark, folder)
    team_series.report_invalid_corrections(
        corrections, warehouse or Warehouse.empty(spark)
    )
    return team_series.apply_corrections(
        monthly_team_points(spark, folder), corrections
    )


def series_regularity(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing and duplicate months in each team's corrected series."""
    return summarize_regularity(
        team_series.apply_corrections(
            monthly_team_points(spark, folder), _load_corrections(spark, folder)
        ),
        SERIES_KEYS,
    )


def monthly_points_export(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export every team's corrected, gap-filled series as sorted CSV, and read it back."""
    output_folder = warehouse.folder if warehouse else new_scratch_folder(spark)
    return team_series.read_export(
        spark,
        team_series.export_series(_load_team_series(spark, folder), str(output_folder)),
    )


def seasonal_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each team's monthly points into trend, seasonal and remainder components."""
    return decompose(_load_team_series(spark, folder), SERIES_KEYS)


def differencing_order(spark: SparkSession, folder: str) -> DataFrame:
    """Select the seasonal and non-seasonal differencing orders for each team's series."""
    return select_differencing_orders(
        _load_team_series(spark, folder), SERIES_KEYS, len(CALENDAR)
    )


def arima_model_selection(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Select and store one seasonal ARIMA model per team, and read back its orders and coefficients."""
    models = auto_arima(_load_team_series(spark, folder), SERIES_KEYS, CALENDAR)
    return (
        (warehouse or Warehouse.empty(spark))
        .publish(MODEL_TABLE, models)
        .drop("forecasts")
    )


def fixed_order_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit ARIMA(1,0,0)(0,1,1) to each team's series."""
    return fit_ar1_sma1(_load_team_series(spark, folder), SERIES_KEYS)


def fixed_order_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each team's next year using ARIMA(0,0,0)(1,1,0) with drift, setting off-season months to 0."""
    return mask_months(
        seasonal_ar1_forecast(_load_team_series(spark, folder), SERIES_KEYS, CALENDAR),
        OFF_SEASON_MONTHS,
    )


def points_forecast(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit and store a seasonal ARIMA model per team, and return the last 36 months plus a 12-month forecast."""
    warehouse = warehouse or Warehouse.empty(spark)
    return team_series.forecast_from_export(
        team_series.export_series(
            _load_team_series(spark, folder), str(warehouse.folder)
        ),
        warehouse,
    )


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the auto-ARIMA forecast for each team's held-out final year with actuals and the previous year."""
    return team_series.backtest(materialize(_load_team_series(spark, folder)))


def _load_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return InputFolder(spark, folder)["points_corrections"]


def _load_team_series(spark: SparkSession, folder: str) -> DataFrame:
    return team_series.build_regular_series(
        monthly_team_points(spark, folder), _load_corrections(spark, folder)
    )
