"""Tests for dashboard filters and the error bounds of approximate metrics."""

import numpy as np
import pytest

from gridstar.plans import definitions
from gridstar.plans.dashboards import queries
from tests.support import assert_matches_sql, run_sql, write_inputs

STATEMENTS = definitions.load(definitions.DEFINITIONS_DIR)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write inputs with groups too large for a sketch to represent exactly."""
    speeds = np.random.default_rng(0).gamma(9, 20, 60_000)
    facts = [
        {
            "season_key": f"s{i % 3}",
            "total_race_time": str(i % 50_000),
            "driver_key": str(i % 5000),
            "fastest_lap_speed": speed,
        }
        for i, speed in enumerate(speeds)
    ]
    seasons = [{"season_key": "s0", "description": "S"}]
    return write_inputs(
        tmp_path_factory.mktemp("crowded"), stored_facts=facts, seasons=seasons
    )


@pytest.mark.parametrize("name", ["team_dashboard", "driver_dashboard"])
@pytest.mark.parametrize(
    ("team", "season"),
    [('Tal, "Ltd."', "Season 2012"), ("Rev", "no season"), ("rev", "Season 2019")],
)
def test_team_and_season_filters_apply_across_sheets(
    spark, awkward, name, team, season
):
    statement = (
        STATEMENTS[name]
        .replace("Season 2021", "Season 2019")
        .replace("Season 2019", season)
    )
    dashboard_df = getattr(queries, name)(spark, awkward, team, season)
    assert_matches_sql(dashboard_df, statement.replace("Zorvane Works", team), awkward)


def test_dashboards_match_hand_computed_metrics(spark, tmp_path):
    columns = [
        "team_key",
        "season_key",
        "driver_key",
        "points",
        "final_position",
        "grid_position",
        "fastest_lap_speed",
    ]
    facts = [
        ("t1", "s1", "ann", 10.0, 1, 2, 200.0),
        ("t1", "s1", "ann", 4.0, 3, None, 190.0),
        ("t1", "s1", "bob", 1.0, 8, 6, 199.0),
        ("t1", "s2", "ann", 7.0, 2, 1, 250.0),
        ("t2", "s1", "bob", 99.0, 1, 1, 300.0),
    ]
    input_dir = write_inputs(
        tmp_path,
        stored_facts=[
            dict(zip(columns, fact), race_key="r", venue_key="v", pitstop_count=2)
            for fact in facts
        ],
        race_teams=[
            dict(team_key="t1", team_name="Ours"),
            dict(team_key="t2", team_name="Theirs"),
        ],
        seasons=[
            dict(season_key=f"s{i}", description=f"S{i}", scheduled_end=f"201{i}-12-01")
            for i in (1, 2)
        ],
        session_entries=[
            dict(driver_key=name, driver_name=name, driver_nationality="N")
            for name in ("ann", "bob")
        ],
        race_sessions=[dict(race_key="r", description="Race", scheduled="2011-05-08")],
        race_venues=[dict(venue_key="v", country="C")],
    )

    def collect_metrics(query) -> dict:
        return {
            row[:-1]: row[-1] for row in query(spark, input_dir, "Ours", "S1").collect()
        }

    kpis = [
        "total_points",
        "avg_finish",
        "avg_grid",
        "avg_pitstops",
        "max_lap_speed",
        "speed_rank",
    ]
    assert collect_metrics(queries.team_dashboard) == {
        ("team_points_by_year", "2011", "points"): 15,
        ("team_points_by_year", "2012", "points"): 7,
        ("points_by_month", "5", "points"): 15,
        ("points_by_country", "C", "points"): 15,
        **{("team_kpi", None, name): value for name, value in zip(kpis, [15, 4, 4, 2])},
    }
    assert collect_metrics(queries.driver_dashboard) == {
        ("monthly_best_finish", "ann", "5", "best_finish"): 1,
        ("monthly_best_finish", "bob", "5", "best_finish"): 8,
        ("lap_speed_by_country", "ann", "C", "min_lap_speed"): 190,
        ("lap_speed_by_country", "bob", "C", "min_lap_speed"): 199,
        **{
            ("driver_kpi", "ann", "N", name): value
            for name, value in zip(kpis, [14, 2, 2, 2, 200, 2])
        },
        **{
            ("driver_kpi", "bob", "N", name): value
            for name, value in zip(kpis, [1, 8, 6, 2, 199, 1])
        },
    }


@pytest.mark.parametrize("inputs", ["awkward", "crowded"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, inputs):
    input_dir = request.getfixturevalue(inputs)
    counts_sql = f"""
        SELECT if(grouping(season) = 1, 'all', 'season'), season,
               count(*), count(DISTINCT total_race_time), count(DISTINCT driver_key)
        FROM ({STATEMENTS["described_facts"]}) GROUP BY ROLLUP (season)"""
    exact = {row[:2]: row[2:] for row in run_sql(counts_sql, input_dir).fetchall()}
    estimated = {
        row[:2]: row[2:]
        for row in queries.race_time_counts_approx(spark, input_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for group, (row_count, *distinct_counts) in exact.items():
        assert estimated[group][0] == row_count
        assert estimated[group][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


@pytest.mark.parametrize("inputs", ["awkward", "crowded"])
def test_approx_percentiles_are_observed_speeds_within_one_percent_rank_error(
    spark, request, inputs
):
    input_dir = request.getfixturevalue(inputs)
    speeds_sql = f"""
        SELECT country, season, list_sort(list(fastest_lap_speed))
        FROM ({STATEMENTS["described_facts"]}) WHERE fastest_lap_speed IS NOT NULL GROUP BY ALL"""
    exact = {
        row[:2]: np.array(row[2]) for row in run_sql(speeds_sql, input_dir).fetchall()
    }
    estimated = {
        row[:2]: row
        for row in queries.lap_speed_quantiles_approx(spark, input_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for group, speeds in exact.items():
        row = estimated[group]
        assert (row.speed_count, row.min_speed, row.max_speed) == (
            len(speeds),
            speeds[0],
            speeds[-1],
        )
        for quantile, speed in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert (
                np.abs(
                    np.flatnonzero(speeds == speed) + 1 - quantile * len(speeds)
                ).min()
                <= 0.01 * len(speeds) + 1
            )
