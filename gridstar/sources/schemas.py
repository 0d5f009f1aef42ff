"""Schemas for all inputs. ``row_no`` is a row's position in its source's file order."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
WHOLE = LongType()
NUMBER = DoubleType()
DAY = DateType()


class SourceError(Exception):
    """Raised when an input is missing, unreadable or lacks a declared column."""


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same column names, all typed as strings."""
    return columns(**dict.fromkeys(schema.names, TEXT))


def require_columns(
    actual_columns: list[str], schema: StructType, location: str
) -> None:
    """Raise ``SourceError`` if any column in ``schema`` is missing from ``actual_columns``."""
    missing = [name for name in schema.names if name not in actual_columns]
    if missing:
        raise SourceError(f"{location} lacks the columns {', '.join(missing)}")


RESULTS_FEED_SCHEMAS = {
    "constructors": columns(
        constructor_id=WHOLE,
        constructor_ref=TEXT,
        constructor_name=TEXT,
        nationality=TEXT,
        url=TEXT,
    ),
    "drivers": columns(driver_id=WHOLE, forename=TEXT, surname=TEXT),
    "races": columns(row_no=WHOLE, race_id=WHOLE, series_code=TEXT, race_date=TEXT),
    "race_results": columns(
        row_no=WHOLE,
        race_id=WHOLE,
        driver_id=WHOLE,
        constructor_id=WHOLE,
        grid=WHOLE,
        finish_position=TEXT,
        points=NUMBER,
        laps=WHOLE,
        race_time=TEXT,
        fastest_lap=TEXT,
        fastest_lap_speed=TEXT,
        drop_date=DAY,
    ),
}

EVENT_FEED_SCHEMAS = {
    "seasons": columns(
        row_no=WHOLE,
        season_key=TEXT,
        description=TEXT,
        scheduled=TEXT,
        scheduled_end=TEXT,
    ),
    "season_races": columns(
        row_no=WHOLE,
        race_key=TEXT,
        season_key=TEXT,
        series_code=TEXT,
        scheduled=TEXT,
        scheduled_end=TEXT,
    ),
    "race_sessions": columns(
        row_no=WHOLE,
        event_key=TEXT,
        race_key=TEXT,
        description=TEXT,
        scheduled=TEXT,
        scheduled_end=TEXT,
        status=TEXT,
        air_temperature=WHOLE,
        track_temperature=WHOLE,
        humidity=WHOLE,
        weather=TEXT,
    ),
    "race_venues": columns(
        row_no=WHOLE,
        race_key=TEXT,
        venue_key=TEXT,
        venue_name=TEXT,
        city=TEXT,
        country=TEXT,
        country_code=TEXT,
        venue_length=NUMBER,
        curves_left=WHOLE,
        curves_right=WHOLE,
        coordinates=TEXT,
        laps=WHOLE,
    ),
    "race_teams": columns(
        row_no=WHOLE,
        race_key=TEXT,
        team_key=TEXT,
        team_name=TEXT,
        team_gender=TEXT,
        team_nationality=TEXT,
        team_country_code=TEXT,
    ),
    "session_entries": columns(
        row_no=WHOLE,
        event_key=TEXT,
        driver_key=TEXT,
        driver_name=TEXT,
        driver_gender=TEXT,
        driver_nationality=TEXT,
        driver_country_code=TEXT,
        team_key=TEXT,
        finish_position=WHOLE,
        grid=WHOLE,
        laps=WHOLE,
        race_time=TEXT,
        fastest_lap_time=TEXT,
        pitstop_count=WHOLE,
        status=TEXT,
        drop_date=DAY,
    ),
}

FACT_SCHEMA = columns(
    performance_key=TEXT,
    race_key=TEXT,
    driver_key=TEXT,
    team_key=TEXT,
    venue_key=TEXT,
    season_key=TEXT,
    fastest_lap=TEXT,
    fastest_lap_time=TEXT,
    fastest_lap_speed=NUMBER,
    total_laps=WHOLE,
    final_position=WHOLE,
    grid_position=WHOLE,
    points=NUMBER,
    pitstop_count=WHOLE,
    total_race_time=TEXT,
    status=TEXT,
)

RAW_INPUT_SCHEMAS = {**RESULTS_FEED_SCHEMAS, **EVENT_FEED_SCHEMAS}

# String columns that contain dates or timestamps, by input.
TIME_COLUMNS = {
    "races": ("race_date",),
    **dict.fromkeys(
        ["seasons", "season_races", "race_sessions"], ("scheduled", "scheduled_end")
    ),
}

# Optional, manually maintained input listing the teams missing from the event feed.
LISTED_TEAMS = "listed_teams"

SCHEMAS = {
    **RAW_INPUT_SCHEMAS,
    "stored_facts": FACT_SCHEMA,
    "points_corrections": columns(
        team_name=TEXT, series_code=TEXT, points_month=TEXT, points=NUMBER
    ),
    LISTED_TEAMS: columns(
        row_no=WHOLE, team_name=TEXT, team_nationality=TEXT, team_country_code=TEXT
    ),
    "result_files": columns(
        file_id=WHOLE, drop_date=DAY, file_name=TEXT, content=BinaryType()
    ),
    "schedule_workbooks": columns(
        file_id=WHOLE,
        series_code=TEXT,
        drop_date=DAY,
        file_name=TEXT,
        content=BinaryType(),
    ),
}
