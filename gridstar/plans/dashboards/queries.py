"""Dashboard and sheet queries over the stored fact table."""

from pyspark.sql import DataFrame, SparkSession

from gridstar.plans.dashboards import sheets, summaries
from gridstar.plans.model.star import Star
from gridstar.warehouse.tables import Warehouse

# Default dashboard filter values.
DEFAULT_TEAM = "Zorvane Works"
TEAM_DASHBOARD_SEASON = "Season 2019"
DRIVER_DASHBOARD_SEASON = "Season 2021"


def team_points_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return total points per team and season end year."""
    return sheets.POINTS_BY_YEAR.for_all_teams(Star.in_folder(spark, folder))


def team_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Return total points and average finishing position, grid position and pit stops per team and season."""
    return sheets.TEAM_KPI.for_all_teams(Star.in_folder(spark, folder))


def team_kpi_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the team KPIs to one row per measure, with its display name and display order."""
    return sheets.unpivot_measures(
        team_kpi(spark, folder), ["team_name", "season"], sheets.KPI_CAPTIONS
    )


def driver_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Return driver KPIs per team and season, ranked by mean fastest-lap speed."""
    return sheets.DRIVER_KPI.for_all_teams(Star.in_folder(spark, folder))


def driver_kpi_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the driver KPIs to one row per measure, with driver rank and measure order as sort keys."""
    id_columns = ["team_name", "season", *sheets.DRIVER_KPI.fields, "speed_rank"]
    return sheets.unpivot_measures(
        driver_kpi(spark, folder), id_columns, sheets.DRIVER_KPI_CAPTIONS
    )


def points_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return total points per team, season and calendar month."""
    return sheets.POINTS_BY_MONTH.for_all_teams(Star.in_folder(spark, folder))


def points_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return total points per team, season and venue country."""
    return sheets.POINTS_BY_COUNTRY.for_all_teams(Star.in_folder(spark, folder))


def monthly_best_finish(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's best finish per team, season and calendar month, excluding null driver names."""
    return sheets.BEST_FINISH.for_all_teams(Star.in_folder(spark, folder))


def lap_speed_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's minimum fastest-lap speed per team, season and venue country."""
    return sheets.LAP_SPEED.for_all_teams(Star.in_folder(spark, folder))


def team_dashboard(
    spark: SparkSession,
    folder: str,
    team: str = DEFAULT_TEAM,
    season: str = TEAM_DASHBOARD_SEASON,
) -> DataFrame:
    """Build the four team sheets for one team and season. Points by year ignores the season filter."""
    return sheets.build_dashboard(
        Star.in_folder(spark, folder), sheets.TEAM_DASHBOARD, team, season
    )


def driver_dashboard(
    spark: SparkSession,
    folder: str,
    team: str = DEFAULT_TEAM,
    season: str = DRIVER_DASHBOARD_SEASON,
) -> DataFrame:
    """Build the three driver sheets for one team and season."""
    return sheets.build_dashboard(
        Star.in_folder(spark, folder), sheets.DRIVER_DASHBOARD, team, season
    )


def filter_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the team and season filter options, with the fact row count for each."""
    return summaries.get_filter_members(Star.in_folder(spark, folder))


def race_time_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact per-season counts of fact rows, distinct race times and referenced members of each dimension."""
    return summaries.compute_season_counts(Star.in_folder(spark, folder))


def race_time_counts_approx(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish per-season sketches and use them to estimate distinct race times and drivers, per season and overall."""
    sketches_df = summaries.season_sketches(Star.in_folder(spark, folder))
    return summaries.estimate_distinct_counts(
        (warehouse or Warehouse.empty(spark)).publish("season_sketches", sketches_df)
    )


def lap_speed_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate fastest-lap speed percentiles per venue country and season."""
    return summaries.compute_speed_percentiles(Star.in_folder(spark, folder))
