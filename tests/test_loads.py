"""Tests for batch job guarantees: failing fast, reruns and restarts."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from gridstar.cli import main
from gridstar.plans import definitions
from gridstar.plans.finish import queries as finish
from gridstar.plans.loads import queries
from gridstar.plans.model.queries import register_missing_teams, team_dim
from gridstar.warehouse.plain import Table
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)

STATEMENTS = definitions.load(definitions.DEFINITIONS_DIR)


def test_conformed_results_keeps_column_as_string_if_any_value_fails_to_cast(
    spark, tmp_path
):
    results = [
        dict(finish_position="1", fastest_lap="4.0"),
        dict(finish_position="DSQ", fastest_lap="\\N"),
    ]
    conformed_df = queries.conformed_results(
        spark, write_inputs(tmp_path, race_results=results)
    )
    assert {dtype for _, dtype in conformed_df.dtypes} == {
        "bigint",
        "double",
        "string",
        "timestamp_ntz",
    }
    assert collect_sorted_rows(
        conformed_df.select("finish_position", "fastest_lap")
    ) == [("1", 4), ("DSQ", None)]


def test_analysis_report_matches_its_five_source_queries(spark, awkward):
    def run_reference_sql(name):
        return run_sql(STATEMENTS[name], awkward).df()

    correlations = run_reference_sql("weather_pitstop_correlation")
    column_pairs = correlations.column_a + ":" + correlations.column_b
    model = finish.finish_regression(spark, awkward).where("kept").toPandas()
    summary = finish.ols_fit_summary(spark, awkward).toPandas()
    sections = {
        "weather_pitstop_correlation": correlations.set_index(column_pairs)[
            ["correlation"]
        ],
        "finish_regression": model.set_index("feature")[
            ["coefficient", "std_error", "p_value"]
        ],
        "ols_fit_summary": summary.set_axis(["model"])[["row_count", "r2", "adj_r2"]],
        "grid_pitstop_fits": run_reference_sql("grid_pitstop_fits").set_index(
            "predictor"
        )[["intercept", "slope"]],
        "monthly_points_export": run_reference_sql("monthly_points_export")
        .groupby("year_month")[["points"]]
        .sum(),
    }
    expected = [
        (section, item, statistic, float(value))
        for section, table in sections.items()
        for statistic in table
        for item, value in table[statistic].items()
    ]
    assert_same_rows(
        collect_sorted_rows(queries.analysis_report(spark, awkward)), expected
    )


def test_cli_reports_missing_table(warehouse, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["--warehouse", str(warehouse.folder), "regress"])
    assert "has no table fact_table" in capsys.readouterr().err
