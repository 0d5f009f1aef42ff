"""Queries for each step from the raw feeds to the joined star schema."""

from pyspark.sql import DataFrame, SparkSession
from gridstar.operators.joins import union_by_name
from gridstar.plans.model import linking, results
from gridstar.plans.model.dimensions import (
    DRIVER,
    RACE_EVENT,
    SEASON,
    TEAM,
    VENUE,
    get_max_key_number,
    build_missing_teams,
)
from gridstar.plans.model.star import Star
from gridstar.sources.manifest import InputFolder
from gridstar.storage import Scratch
from gridstar.warehouse.tables import Warehouse


def driver_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Build the driver dimension from each driver's first entry in any type of session."""
    return DRIVER.build(InputFolder(spark, folder))


def team_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Build the team dimension from each team's first row, plus the ten early teams missing from the event feed."""
    return TEAM.build(InputFolder(spark, folder))


def venue_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Build the venue dimension from the first race listed at each venue."""
    return VENUE.build(InputFolder(spark, folder))


def season_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Build the season dimension, with start and end dates as wall-clock times."""
    return SEASON.build(InputFolder(spark, folder))


def race_event_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Build the race event dimension from the schedule and weather of each race's first race session."""
    return RACE_EVENT.build(InputFolder(spark, folder))


def register_missing_teams(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Add missing constructors to the stored team dimension, creating it if needed, and return the new teams."""
    inputs = InputFolder(spark, folder)
    table = (warehouse or Warehouse.empty(spark)).table(TEAM.name)
    with Scratch(spark) as scratch:
        teams = table.read() if table.exists() else scratch.keep(TEAM.build(inputs))
        new_teams = build_missing_teams(
            inputs["constructors"],
            teams,
            get_max_key_number(teams, TEAM.key).first().highest,
        )
        table.replace(union_by_name([teams, new_teams.drop("constructor_id")]))
    return new_teams


def clean_results(spark: SparkSession, folder: str) -> DataFrame:
    """Replace missing-value markers with null, parse numeric strings, and list the columns that failed to parse."""
    return results.clean(InputFolder(spark, folder)["race_results"])


def absolute_race_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each car's total race time from its gap to the winner."""
    race_times = results.parse_race_times(InputFolder(spark, folder)["race_results"])
    return results.resolve_time_gaps(race_times).select(*results.RACE_TIME_COLUMNS)


def results_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each result with its constructor, driver name, and the event feed team matched by constructor name."""
    inputs = InputFolder(spark, folder)
    return linking.enrich_results(
        inputs["race_results"],
        inputs["drivers"],
        linking.map_constructors_to_teams(inputs),
    ).select(
        "result_row_no",
        "team_key",
        "race_id",
        "driver_id",
        "constructor_id",
        "constructor_name",
        "driver_name",
    )


def entries_scheduled(spark: SparkSession, folder: str) -> DataFrame:
    """Join each session entry to its race, season and weekend."""
    inputs = InputFolder(spark, folder)
    weekends = linking.build_race_weekends(inputs)
    scheduled_df = linking.join_entries_to_calendar(
        inputs["session_entries"], linking.build_race_calendar(inputs, weekends)
    )
    return scheduled_df.select("entry_row_no", "session_row_no", *weekends.columns)


def race_date_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match each race weekend to the first race in the results feed dated within one day of it."""
    matched_df = linking.match_weekends_to_races(InputFolder(spark, folder))
    return matched_df.drop("season_key", "series_code", "weekend_start", "weekend_end")


def linked_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Join each entry to the result for the same car, keeping the values from both feeds."""
    overlapping_cols = ("team_key", "finish_position", "grid", "laps", "race_time")
    return linking.link_feeds(InputFolder(spark, folder)).selectExpr(
        *(f"{source}_row_no" for source in ("entry", "session", "schedule", "result")),
        *(
            "race_key",
            "season_key",
            "race_id",
            "driver_key",
            "driver_name",
            "driver_id",
        ),
        *(name + suffix for name in overlapping_cols for suffix in ("_x", "_y")),
    )


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join the stored facts to all five dimensions to build the wide table used by the analyses."""
    return Star.in_folder(spark, folder).joined()
