"""Link two feeds that share no ids, matching races by championship and date, and drivers and teams by name.

The small race and constructor tables are joined first, so that entries and results each go through as few joins as
possible. Null join keys never match, and duplicate source rows fan out in the joins.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.functions.identifiers import display_name
from gridstar.functions.times import clock_time
from gridstar.operators.intervals import interval_first_match
from gridstar.operators.joins import (
    union_by_name,
    left_join,
    left_join_stored,
    lookup_join,
    split_by_key_bitmap,
    suffix_overlapping_columns,
)
from gridstar.plans.model.dimensions import IS_RACE_SESSION, TEAM
from gridstar.sources.manifest import Inputs
from gridstar.storage import materialize

# How far a race date in the results feed may fall outside the race weekend and still match.
DATE_TOLERANCE = "INTERVAL 1 DAY"

# Join keys that match an entry to the result for the same car.
FEED_JOIN_KEYS = ["race_id", "driver_name"]

LeftJoin = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def build_race_weekends(inputs: Inputs) -> DataFrame:
    """Return the event feed's races with their season, championship, and weekend start and end."""
    return inputs["season_races"].select(
        F.expr("row_no AS schedule_row_no"),
        "race_key",
        "season_key",
        "series_code",
        clock_time(F.col("scheduled")).alias("weekend_start"),
        clock_time(F.col("scheduled_end")).alias("weekend_end"),
    )


def match_weekends_to_races(inputs: Inputs) -> DataFrame:
    """Add to each weekend the ``race_id`` of the first listed race in the same championship and date window."""
    windows = build_race_weekends(inputs).selectExpr(
        "*",
        f"weekend_start - {DATE_TOLERANCE} AS window_start",
        f"weekend_end + {DATE_TOLERANCE} AS window_end",
    )
    races = inputs["races"].withColumn("race_date", clock_time(F.col("race_date")))
    return interval_first_match(
        windows,
        races,
        ["series_code"],
        start="window_start",
        end="window_end",
        at="race_date",
        order_by="row_no",
        value="race_id",
    )


def build_race_calendar(
    inputs: Inputs, schedule: DataFrame | None = None, join_fn: LeftJoin = left_join
) -> DataFrame:
    """Left join race sessions to ``schedule``, which defaults to the matched weekends."""
    sessions = inputs["race_sessions"].where(IS_RACE_SESSION)
    schedule = match_weekends_to_races(inputs) if schedule is None else schedule
    return join_fn(
        sessions.selectExpr("event_key", "race_key", "row_no AS session_row_no"),
        schedule,
        ["race_key"],
    )


def join_entries_to_calendar(
    entries: DataFrame, calendar: DataFrame, join_fn: LeftJoin = left_join
) -> DataFrame:
    """Left join entries to the calendar by session. Practice, qualifying and unknown sessions get nulls."""
    return join_fn(
        entries.withColumnRenamed("row_no", "entry_row_no"), calendar, ["event_key"]
    )


def add_driver_names(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Add the driver's name to each result, in the event feed's format."""
    driver_names = drivers.select(
        "driver_id", display_name("surname", "forename").alias("driver_name")
    )
    return lookup_join(
        results.withColumnRenamed("row_no", "result_row_no"),
        driver_names,
        ["driver_id"],
    )


def map_constructors_to_teams(inputs: Inputs) -> DataFrame:
    """Map each constructor to the ``team_key`` of every team with exactly the same name."""
    teams = TEAM.build(inputs, ["team_name"]).toDF("team_key", "constructor_name")
    return left_join(
        inputs["constructors"].select("constructor_id", "constructor_name"),
        teams,
        ["constructor_name"],
    )


def enrich_results(
    results: DataFrame, drivers: DataFrame, constructor_teams: DataFrame
) -> DataFrame:
    """Add driver names to the results and left join them to the output of ``map_constructors_to_teams``."""
    return left_join(
        add_driver_names(results, drivers), constructor_teams, ["constructor_id"]
    )


def link_entries(
    entries: DataFrame, results: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Left join entries to the calendar by session, then to the results by race and driver name.

    Nearly all entries whose session is not in the calendar bypass the joins and get nulls without a shuffle.
    """
    candidate_df, unmatched_df = split_by_key_bitmap(entries, calendar, ["event_key"])
    linked_df = left_join_stored(
        join_entries_to_calendar(candidate_df, calendar, left_join_stored),
        results,
        FEED_JOIN_KEYS,
    )
    return union_by_name(
        [linked_df, unmatched_df.withColumnRenamed("row_no", "entry_row_no")]
    )


def link_feeds(inputs: Inputs) -> DataFrame:
    """Left join entries to their results. Overlapping columns are suffixed _x for entries and _y for results."""
    calendar = materialize(build_race_calendar(inputs))
    results = materialize(
        enrich_results(
            inputs["race_results"], inputs["drivers"], map_constructors_to_teams(inputs)
        )
    )
    return link_entries(
        *suffix_overlapping_columns(inputs["session_entries"], results, FEED_JOIN_KEYS),
        calendar,
    )
