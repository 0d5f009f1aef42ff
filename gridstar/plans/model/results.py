"""Cleaning and race time calculations for the results feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstar.functions.durations import format_duration, parse_duration
from gridstar.functions.values import to_number, to_whole_number
from gridstar.operators.cleaning import (
    convert_columns,
    failed_columns,
    normalize_missing,
)
from gridstar.operators.firsts import get_first_non_null_values
from gridstar.operators.joins import lookup_join

NUMERIC_TEXT_CONVERTERS = {
    "finish_position": to_whole_number,
    "fastest_lap": to_whole_number,
    "fastest_lap_speed": to_number,
}
RACE_TIME_COLUMNS = (
    "row_no",
    "race_id",
    "own_micros",
    "winner_micros",
    "total_micros",
    "total_race_time",
)


def clean(results: DataFrame) -> DataFrame:
    """Replace missing-value markers with null and parse numeric strings, listing failures in ``failed_columns``."""
    validated_df = normalize_missing(results).withColumn(
        "failed_columns", failed_columns(NUMERIC_TEXT_CONVERTERS)
    )
    return convert_columns(validated_df, NUMERIC_TEXT_CONVERTERS)


def parse_race_times(results: DataFrame) -> DataFrame:
    """Parse each result's reported race time into microseconds and flag winners in ``won``."""
    is_winner = F.expr("finish_position <=> '1' AS won")
    return results.select(
        "row_no",
        "race_id",
        is_winner,
        parse_duration(F.col("race_time")).alias("own_micros"),
    )


def get_winner_times(
    winners: DataFrame, race_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the first non-null ``own_micros`` among each race's winners as ``winner_micros``."""
    return get_first_non_null_values(winners, [race_col], order_by, "own_micros").toDF(
        race_col, "winner_micros"
    )


def with_total_time(df: DataFrame, is_winner: Column) -> DataFrame:
    """Add the total race time. A winner's reported time is already a total; all others are gaps to the winner."""
    total_micros = F.when(is_winner, F.col("own_micros")).otherwise(
        F.expr("winner_micros + own_micros")
    )
    return df.withColumn("total_micros", total_micros).withColumn(
        "total_race_time", format_duration(F.col("total_micros"))
    )


def resolve_time_gaps(race_times: DataFrame) -> DataFrame:
    """Add the winner's time and the total time to ``parse_race_times`` output, which must contain complete races."""
    winner_times = get_winner_times(race_times.where("won"), "race_id", ["row_no"])
    return with_total_time(
        lookup_join(race_times, winner_times, ["race_id"]), F.col("won")
    )
