"""The five dimension tables. Each keeps the first source row per key, in file order."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.functions.identifiers import extract_id_number, build_prefixed_id
from gridstar.functions.times import clock_time
from gridstar.functions.values import NULL_MARKER, nullify_markers, without_nan
from gridstar.operators.cleaning import Converter
from gridstar.operators.firsts import deduplicate_rows, get_first_rows
from gridstar.operators.joins import lookup_join
from gridstar.operators.ordering import number_rows
from gridstar.sources.literals import create_literal_df
from gridstar.sources.manifest import Inputs
from gridstar.sources.schemas import LISTED_TEAMS, SCHEMAS

IS_RACE_SESSION = "description = 'Race'"
TEAM_KEY_PREFIX = "ev:team:"

# Teams missing from the event feed, as (name, nationality, country code). Used unless the inputs provide a list.
EARLY_TEAMS = tuple(
    (name, "Balbevia", "XAA")
    for name in "Aldrevo Brimwex Corvalix Dunmarro Elstrake Fennivar Garrowex Halcyrn Istrevo Jorvalle".split()
)


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension built from one input. Set ``repetitive`` if the input has many duplicates per key."""

    name: str
    source: str
    key: str
    attributes: tuple[str, ...]
    renamed_from: Mapping[str, str] = field(default_factory=dict)
    converters: Mapping[str, Converter] = field(default_factory=dict)
    condition: str | None = None
    repetitive: bool = False

    def build(
        self, inputs: Inputs, attributes: Sequence[str] | None = None
    ) -> DataFrame:
        """Build the dimension with the requested attributes (all by default), dropping all-null rows."""
        attributes = self.attributes if attributes is None else attributes
        source_df = (
            inputs[self.source].where(self.condition)
            if self.condition
            else inputs[self.source]
        )
        source_cols = [self.renamed_from.get(name, name) for name in attributes]
        if self.repetitive and source_cols:
            source_df = deduplicate_rows(source_df, [self.key, *source_cols], "row_no")
        dim_df = get_first_rows(source_df, [self.key], "row_no", source_cols)
        if self.renamed_from:
            dim_df = dim_df.toDF(self.key, *attributes)
        converted_cols = {
            name: self.converters[name](F.col(name))
            for name in attributes
            if name in self.converters
        }
        return (
            dim_df.withColumns(converted_cols) if converted_cols else dim_df
        ).dropna(how="all")


class TeamDimension(Dimension):
    """The event feed's teams plus the manually listed teams, which get the next available keys in list order."""

    def build(
        self, inputs: Inputs, attributes: Sequence[str] | None = None
    ) -> DataFrame:
        teams = super().build(inputs, attributes)
        sorted_teams = F.sort_array(
            F.collect_list(F.struct("row_no", *self.attributes))
        ).alias("teams")
        listed_teams = (
            _get_listed_teams(inputs, teams.sparkSession)
            .agg(sorted_teams)
            .select(F.posexplode("teams"))
        )
        key_number = (
            get_max_key_number(inputs[self.source], self.key).scalar()
            + F.col("pos")
            + 1
        )
        listed_teams = listed_teams.select(
            build_prefixed_id(TEAM_KEY_PREFIX, key_number).alias(self.key), "col.*"
        )
        return teams.union(listed_teams.select(*teams.columns))


def _get_listed_teams(inputs: Inputs, spark: SparkSession) -> DataFrame:
    if (listed_teams := inputs.get(LISTED_TEAMS)) is not None:
        return listed_teams
    return create_literal_df(
        spark,
        [(row_no, *team) for row_no, team in enumerate(EARLY_TEAMS)],
        SCHEMAS[LISTED_TEAMS],
    )


DRIVER = Dimension(
    "driver_dim",
    source="session_entries",
    key="driver_key",
    attributes=(
        "driver_name",
        "driver_gender",
        "driver_nationality",
        "driver_country_code",
    ),
    repetitive=True,
)
VENUE = Dimension(
    "venue_dim",
    source="race_venues",
    key="venue_key",
    attributes=(
        "venue_name",
        "city",
        "country",
        "country_code",
        "venue_length",
        "curves_left",
        "curves_right",
        "coordinates",
        "venue_laps",
    ),
    renamed_from={"venue_laps": "laps"},
    converters={"venue_length": without_nan},
)
TEAM = TeamDimension(
    "team_dim",
    source="race_teams",
    key="team_key",
    attributes=("team_name", "team_nationality", "team_country_code"),
)
SEASON = Dimension(
    "season_dim",
    source="seasons",
    key="season_key",
    attributes=("season", "start_date", "end_date"),
    renamed_from={
        "season": "description",
        "start_date": "scheduled",
        "end_date": "scheduled_end",
    },
    converters={"start_date": clock_time, "end_date": clock_time},
)
RACE_EVENT = Dimension(
    "race_event_dim",
    source="race_sessions",
    key="race_key",
    attributes=(
        "race_description",
        "scheduled_start",
        "scheduled_end",
        "race_status",
        "air_temperature",
        "track_temperature",
        "humidity",
        "weather",
    ),
    renamed_from={
        "race_description": "description",
        "scheduled_start": "scheduled",
        "race_status": "status",
    },
    converters={"scheduled_start": clock_time, "scheduled_end": clock_time},
    condition=IS_RACE_SESSION,
)

# This order determines the column order of the joined star schema.
DIMENSIONS = (DRIVER, TEAM, RACE_EVENT, SEASON, VENUE)


def get_max_key_number(df: DataFrame, key_col: str) -> DataFrame:
    """Return one row with the ``highest`` key number, or 0 if there is none. New keys continue from this value."""
    return df.agg(
        F.coalesce(F.max(extract_id_number(key_col)), F.lit(0)).alias("highest")
    )


def build_missing_teams(
    constructors: DataFrame, teams: DataFrame, max_key_number: int
) -> DataFrame:
    """Create a team for each constructor name not in ``teams``, assigning keys in order of each name's lowest id."""
    named_df = constructors.where("constructor_name IS NOT NULL").withColumnRenamed(
        "constructor_name", "team_name"
    )
    deduplicated_df = get_first_rows(
        named_df, ["team_name"], "constructor_id", ["constructor_id", "nationality"]
    )
    missing_df = lookup_join(
        deduplicated_df,
        teams.select("team_name").distinct(),
        ["team_name"],
        "left_anti",
    )
    return number_rows(missing_df, "number", ["constructor_id"]).select(
        build_prefixed_id(TEAM_KEY_PREFIX, F.col("number") + max_key_number).alias(
            "team_key"
        ),
        "team_name",
        "constructor_id",
        nullify_markers(F.col("nationality"), [NULL_MARKER]).alias("team_nationality"),
    )
