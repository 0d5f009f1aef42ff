"""Audits of link failures between the feeds, and of the links that could be recovered.

None of these audits materializes the full linked rows. Each side is aggregated or deduplicated before the join,
so duplicate rows and drivers with the same name fan out only where every pair belongs in the output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.functions.identifiers import folded_name
from gridstar.functions.values import to_whole_number
from gridstar.operators.components import connected_components
from gridstar.operators.joins import union_by_name, lookup_join
from gridstar.plans.model.linking import (
    FEED_JOIN_KEYS,
    map_constructors_to_teams,
    add_driver_names,
    join_entries_to_calendar,
    build_race_calendar,
)
from gridstar.sources.manifest import Inputs
from gridstar.storage import Scratch, materialize

COMPARED_FIELDS = ("finish_position", "grid", "laps")


def match_entries_to_races(inputs: Inputs) -> DataFrame:
    """Return one row per entry and distinct ``race_id`` matched to its session."""
    races = (
        build_race_calendar(inputs)
        .select("event_key", "race_id")
        .where("race_id IS NOT NULL")
        .distinct()
    )
    return lookup_join(
        inputs["session_entries"].withColumnRenamed("row_no", "entry_row_no"),
        races,
        ["event_key"],
        "inner",
    )


def summarize_link_outcomes(inputs: Inputs) -> DataFrame:
    """Count link rows and distinct entries per championship and link outcome.

    An entry contributes its calendar row count times its car's result count, split by whether the result has a team.
    """
    teams = map_constructors_to_teams(inputs).groupBy("constructor_id")
    teams = teams.agg(
        F.expr("count(team_key) AS teamed"),
        F.expr("count_if(team_key IS NULL) AS teamless"),
    )
    result_counts = (
        lookup_join(_results_with_driver_names(inputs), teams, ["constructor_id"])
        .groupBy(*FEED_JOIN_KEYS)
        .agg(
            F.expr("sum(teamed) AS teamed"),
            F.expr("sum(coalesce(teamless, 1)) AS teamless"),
        )
    )
    is_scheduled = F.expr("schedule_row_no IS NOT NULL AS scheduled")
    calendar = build_race_calendar(inputs).groupBy(
        "event_key", "series_code", "race_id", is_scheduled
    )
    calendar = materialize(calendar.agg(F.expr("count(*) AS calendar_rows")))
    entries = join_entries_to_calendar(inputs["session_entries"], calendar)
    failure_reason = """
        CASE WHEN scheduled IS NULL THEN 'no_race_session'
             WHEN NOT scheduled THEN 'no_schedule'
             WHEN race_id IS NULL THEN 'no_date_match'
             WHEN teamless IS NULL THEN 'no_name_match'
             ELSE 'no_team' END"""
    return (
        lookup_join(entries, result_counts, FEED_JOIN_KEYS)
        .selectExpr(
            "*",
            f"stack(2, 'linked', teamed, {failure_reason}, coalesce(teamless, 1)) AS (outcome, results)",
        )
        .where("results > 0")
        .groupBy("series_code", "outcome")
        .agg(
            F.expr("sum(coalesce(calendar_rows, 1) * results) AS link_rows"),
            F.expr("count(DISTINCT entry_row_no) AS entry_count"),
        )
    )


def find_unlinked_results(inputs: Inputs) -> DataFrame:
    """Return the results that have no matching entry, each with a ``reason``."""
    entry_keys = materialize(
        match_entries_to_races(inputs).select(*FEED_JOIN_KEYS).distinct()
    )
    races = entry_keys.selectExpr("race_id", "true AS entered").distinct()
    return lookup_join(
        lookup_join(
            _results_with_driver_names(inputs), entry_keys, FEED_JOIN_KEYS, "left_anti"
        ),
        races,
        ["race_id"],
    ).selectExpr(
        "result_row_no",
        "race_id",
        "driver_id",
        "driver_name",
        "nanvl(points, NULL) AS points",
        """CASE WHEN entered IS NULL THEN 'race_unmatched'
                WHEN driver_name IS NULL THEN 'no_name'
                ELSE 'name_unmatched' END AS reason""",
    )


def find_field_mismatches(inputs: Inputs) -> DataFrame:
    """Return one row per linked entry, result and compared field whose two values are non-null and differ.

    Entries are joined to the distinct result values first, so only mismatches fan out to individual result rows.
    """

    def unpivot_fields(df: DataFrame, row_no_col: str, value_col: str) -> DataFrame:
        return df.unpivot(
            [row_no_col, *FEED_JOIN_KEYS],
            list(COMPARED_FIELDS),
            "field_name",
            value_col,
        ).dropna()

    results = _results_with_driver_names(inputs).withColumn(
        "finish_position", to_whole_number(F.col("finish_position"))
    )
    results = unpivot_fields(results, "result_row_no", "result_value")
    join_keys = [*FEED_JOIN_KEYS, "field_name"]
    entries = unpivot_fields(
        match_entries_to_races(inputs), "entry_row_no", "event_value"
    )
    value_pairs = lookup_join(
        entries, results.drop("result_row_no").distinct(), join_keys, "inner"
    )
    mismatches = lookup_join(
        value_pairs.where("event_value != result_value"),
        results,
        [*join_keys, "result_value"],
        "inner",
    )
    return mismatches.select(
        "entry_row_no", "result_row_no", "field_name", "event_value", "result_value"
    )


def match_by_normalized_name(inputs: Inputs) -> DataFrame:
    """Join unlinked entries to unlinked results on race and normalized driver name."""
    entries = materialize(
        match_entries_to_races(inputs).select("entry_row_no", *FEED_JOIN_KEYS)
    )
    results = _results_with_driver_names(inputs).select(
        "result_row_no", *FEED_JOIN_KEYS
    )

    def select_unmatched(
        df: DataFrame, other_df: DataFrame, name_col: str
    ) -> DataFrame:
        df = lookup_join(
            df, other_df.select(*FEED_JOIN_KEYS).distinct(), FEED_JOIN_KEYS, "left_anti"
        )
        return df.withColumn(
            "folded_name", folded_name("driver_name")
        ).withColumnRenamed("driver_name", name_col)

    return (
        select_unmatched(entries, results, "entry_name")
        .join(
            select_unmatched(results, entries, "result_name"),
            ["race_id", "folded_name"],
        )
        .select(
            "entry_row_no",
            "result_row_no",
            "race_id",
            "entry_name",
            "result_name",
            "folded_name",
        )
    )


def resolve_driver_identities(inputs: Inputs) -> DataFrame:
    """Map each linked driver key to the smallest driver id in its connected component, with key and id counts.

    All keys and ids that share a join key are linked to its smallest id, which connects them without a pairwise join.
    """
    driver_keys = (
        match_entries_to_races(inputs).select(*FEED_JOIN_KEYS, "driver_key").dropna()
    )
    driver_ids = (
        _results_with_driver_names(inputs).select(*FEED_JOIN_KEYS, "driver_id").dropna()
    )
    with Scratch(driver_keys.sparkSession) as scratch:
        identifiers = scratch.keep(union_by_name([driver_keys, driver_ids]))
        anchors = identifiers.groupBy(*FEED_JOIN_KEYS)
        anchors = anchors.agg(
            F.min("driver_id").alias("anchor"), F.count("driver_key").alias("keys")
        )
        links = lookup_join(
            identifiers,
            anchors.where("keys > 0 AND anchor IS NOT NULL"),
            FEED_JOIN_KEYS,
            "inner",
        )
        links = materialize(
            links.select("driver_key", "driver_id", "anchor").distinct()
        )

    # Represent each driver key in the graph by the smallest driver id it is linked to.
    key_nodes = (
        links.where("driver_key IS NOT NULL")
        .groupBy("driver_key")
        .agg(F.expr("min(anchor) AS node"))
    )
    edges = lookup_join(links, key_nodes, ["driver_key"]).withColumn(
        "node", F.coalesce("node", "driver_id")
    )
    components = connected_components(edges, "node", "anchor")

    def add_person_id(df: DataFrame) -> DataFrame:
        return lookup_join(df, components, ["node"]).withColumn(
            "person_id", F.coalesce("component", "node")
        )

    id_nodes = (
        links.where("driver_id IS NOT NULL").selectExpr("driver_id AS node").distinct()
    )
    counts = add_person_id(union_by_name([key_nodes, id_nodes])).groupBy("person_id")
    counts = counts.agg(
        F.expr("count(driver_key) AS key_count"),
        F.expr("count_if(driver_key IS NULL) AS id_count"),
    )
    return lookup_join(add_person_id(key_nodes), counts, ["person_id"]).select(
        "driver_key", *counts.columns
    )


def _results_with_driver_names(inputs: Inputs) -> DataFrame:
    return add_driver_names(inputs["race_results"], inputs["drivers"])
