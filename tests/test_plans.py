"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from inspect import signature

import pytest

from gridstar.plans import definitions
from gridstar.plans.dashboards import queries as dashboards
from gridstar.plans.finish import queries as finish
from gridstar.plans.model import queries as model
from gridstar.plans.points import queries as points
from gridstar.plans.quality import queries as quality
from gridstar.session import settings
from gridstar.storage import Location, Scratch
from tests.awkward import generate_edge_case_inputs
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    get_executed_plan,
    collect_plan_metrics,
    write_inputs,
)


@pytest.fixture(scope="module")
def hot(tmp_path_factory):
    """Write skewed inputs in which a single hot key dominates the fact, entry and result tables."""
    tables = generate_edge_case_inputs(seed=1)
    hot_keys = dict.fromkeys(
        ["race_key", "driver_key", "team_key", "venue_key", "season_key", "event_key"],
        "hot",
    )
    hot_keys.update(
        race_id=-9,
        driver_id=-9,
        constructor_id=-9,
        performance_key="hot",
        series_code="hot",
    )
    hot_keys.update(
        dict.fromkeys(["race_date", "scheduled", "scheduled_end"], "2019-06-02")
    )
    hot_row = dict(
        hot_keys,
        description="Race",
        team_name="Hot",
        driver_name="Hot, Al",
        surname="Hot",
        forename="Al",
    )
    for name, rows in tables.items():
        num_copies = (
            20_000 if name in ("stored_facts", "session_entries", "race_results") else 1
        )
        template_row = next(row for row in rows if None not in row.values())
        template_row = {
            **template_row,
            "grid": 1,
            "laps": 9,
            "finish_position": "1" if name == "race_results" else 1,
        }
        rows += [
            {**template_row, **hot_row, "row_no": i, "points": i, "final_position": i}
            for i in range(-num_copies, 0)
        ]
    return write_inputs(tmp_path_factory.mktemp("hot"), **tables)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("query", "joins"),
    [
        (model.star_join, 2),
        (finish.grid_effect_by_venue, 2),
        (points.monthly_team_points, 2),
        (dashboards.monthly_best_finish, 4),
        (model.absolute_race_times, 1),
        (model.entries_scheduled, 2),
        (model.results_enriched, 3),
        (quality.fact_key_collisions, 1),
    ],
)
def test_joins_on_hot_keys_use_skew_join_optimization(spark, hot, query, joins):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert get_executed_plan(query(spark, hot)).count("skew=true") == joins


@pytest.mark.parametrize("query", [model.linked_entries])
def test_linking_matches_sql_with_shuffle_and_skew_joins(spark, awkward, query):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_matches_sql(
            query(spark, awkward),
            definitions.load(definitions.DEFINITIONS_DIR)[query.__name__],
            awkward,
        )


@pytest.mark.parametrize("keys_in_a_filter", [1000, 0])
@pytest.mark.parametrize(
    "query", [dashboards.team_dashboard, dashboards.driver_dashboard]
)
def test_dashboard_does_not_shuffle_facts_of_other_teams(
    spark, hot, monkeypatch, query, keys_in_a_filter
):
    monkeypatch.setattr("gridstar.plans.model.star._KEYS_IN_A_FILTER", keys_in_a_filter)
    monkeypatch.setattr(Scratch, "keep", lambda _, df: df)
    with settings(spark, LARGE_DATA_SETTINGS):
        assert (
            0
            < max(
                collect_plan_metrics(
                    query(spark, hot), "Exchange", "shuffleRecordsWritten"
                )
            )
            < 5000
        )


@pytest.mark.parametrize(
    "query",
    [model.register_missing_teams, quality.driver_crosswalk, points.points_forecast],
)
def test_no_unreferenced_scratch_directories_remain(
    spark, warehouse, awkward, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(
        "gridstar.storage._shared_folder", lambda _: Location(spark, tmp_path)
    )
    input_files = " ".join(
        query(
            spark, awkward, *[warehouse][: "warehouse" in signature(query).parameters]
        ).inputFiles()
    )
    assert [
        scratch_dir.name
        for scratch_dir in tmp_path.glob("gridstar-*")
        if scratch_dir.name not in input_files
    ] == []


def test_audits_count_duplicates_on_both_sides_without_join_explosion(spark, hot):
    assert (
        quality.link_audit(spark, hot).where("link_rows = 20000 * 20000").count() == 1
    )
    assert quality.driver_crosswalk(spark, hot).count() > 0
    assert (
        max(
            collect_plan_metrics(
                quality.feed_disagreements(spark, hot),
                "BroadcastHashJoin",
                "numOutputRows",
            )
        )
        < 100_000
    )


@pytest.mark.parametrize(
    "query", [model.linked_entries, model.star_join, points.differencing_order]
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, awkward, query):
    assert not re.search(
        "NestedLoop|Cartesian|Python|Arrow|Pandas",
        get_physical_plan(query(spark, awkward)),
    )


def test_dashboard_query_prunes_unused_dimensions_and_columns(spark, awkward):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(dashboards.team_points_by_year(spark, awkward)),
    )
    assert {re.sub(r":\w+", "", schema) for schema in read_schemas} == {
        "team_key,season_key,points",
        "row_no,team_key,team_name",
        "team_key",
        "row_no,season_key,scheduled_end",
    }


def test_complete_case_filter_is_pushed_down_to_fact_scan(spark, awkward):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        assert "IsNotNull(total_race_time)" in get_physical_plan(
            finish.grid_pitstop_fits(spark, awkward)
        )


def test_decomposition_and_stationarity_tests_add_no_shuffle(spark, awkward):
    plan = get_physical_plan(points.differencing_order(spark, awkward))
    assert "Window" in plan and "Exchange" not in plan[: plan.rindex("Window")]
