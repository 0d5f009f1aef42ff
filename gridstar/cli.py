"""Command-line interface: run ``gridstar --warehouse FOLDER JOB ...`` locally or with ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from typing import get_args

from pyspark.sql import DataFrame

from gridstar.plans.dashboards import sheets
from gridstar.plans.finish.model import (
    LASSO_PENALTY,
    ROW_ORDER_COLUMN,
    VIF_LIMIT,
    FinishModel,
    prepare_regression_data,
)
from gridstar.plans.loads import delivered_load, results_ingest, star_load
from gridstar.plans.loads.report import publish_analysis
from gridstar.plans.model.dimensions import DIMENSIONS, RACE_EVENT, SEASON, TEAM, VENUE
from gridstar.plans.model.facts import FactBuilder, build_facts
from gridstar.plans.model.star import FACT_TABLE, Star
from gridstar.plans.points import team_series
from gridstar.plans.points.team_series import (
    CALENDAR,
    INCOMPLETE_YEARS,
    OFF_SEASON_MONTHS,
    SeriesChoices,
)
from gridstar.series.monthly import Calendar, IrregularSeries
from gridstar.session import build_session
from gridstar.sources.manifest import InputFolder
from gridstar.sources.schemas import SourceError
from gridstar.storage import Scratch, releasing_scratch
from gridstar.streaming import drivers, results
from gridstar.streaming.deliveries import quarantine_invalid_records
from gridstar.streaming.facts import DailyFactLoad
from gridstar.warehouse.keyed import FILE_BYTES, KeyedTable
from gridstar.warehouse.plain import MissingTable, SchemaMismatch
from gridstar.warehouse.tables import Warehouse

_FIRST_MONTH = f"{CALENDAR.first:%Y-%m}"
_LAST_MONTH = f"{CALENDAR.last:%Y-%m}"


def load(warehouse: Warehouse, inputs: str) -> DataFrame:
    """Build the star schema from the ten raw inputs, overwriting any previous load, and show failed conversions."""
    star_load.load_star(inputs, warehouse)
    return warehouse.read(star_load.CONVERSION_REPORT)


def load_delivered(warehouse: Warehouse, inputs: str) -> DataFrame:
    """Build the star schema with results and schedules from tables of delivered files, and show rejected files."""
    delivered_load.load_delivered(inputs, warehouse)
    return warehouse.read(delivered_load.REJECTED_FILES_TABLE)


def resume(warehouse: Warehouse, inputs: str, load_id: str) -> None:
    """Build the star schema table by table, skipping tables already completed for this load id."""
    star_load.resume_star_load(inputs, warehouse, load_id)


def adopt(warehouse: Warehouse, inputs: str) -> None:
    """Initialize the fact table with a copy of the stored_facts input."""
    star_load.adopt_facts(
        InputFolder(warehouse.spark, inputs)["stored_facts"], warehouse
    )


def append(warehouse: Warehouse, inputs: str) -> None:
    """Build facts from the inputs and append them to the fact table."""
    with Scratch(warehouse.spark) as scratch:
        star_load.append_facts(
            build_facts(star_load.raw_inputs(inputs, warehouse, scratch), scratch),
            warehouse,
        )


def refresh(warehouse: Warehouse, inputs: str) -> DataFrame:
    """Build facts from the inputs, merge them into the fact table by race, and publish the team KPIs."""
    with Scratch(warehouse.spark) as scratch:
        feeds = star_load.raw_inputs(inputs, warehouse, scratch)
        return star_load.refresh_team_kpis(
            build_facts(feeds, scratch), feeds, warehouse
        )


def compact(warehouse: Warehouse, file_bytes: int = FILE_BYTES) -> None:
    """Remove superseded rows and compact small files in every table that receives merges or appends."""
    for table in map(warehouse.table, warehouse.folder.names()):
        if table.name == FACT_TABLE:
            star_load.compact_facts(warehouse, file_bytes)
        elif isinstance(table, KeyedTable) and table.exists():
            table.compact(file_bytes)


def ingest_results(warehouse: Warehouse, files: str) -> DataFrame:
    """Ingest result CSV files into a typed table and show the quarantined rows."""
    results_ingest.ingest_results(files, warehouse)
    return warehouse.read(results_ingest.QUARANTINE_TABLE)


def team_dashboard(warehouse: Warehouse, team: str, season: str) -> DataFrame:
    """Show the four sheets of the team dashboard."""
    return sheets.build_dashboard(
        Star.stored(warehouse), sheets.TEAM_DASHBOARD, team, season
    )


def driver_dashboard(warehouse: Warehouse, team: str, season: str) -> DataFrame:
    """Show the three sheets of the driver dashboard."""
    return sheets.build_dashboard(
        Star.stored(warehouse), sheets.DRIVER_DASHBOARD, team, season
    )


def regress(
    warehouse: Warehouse, penalty: float = LASSO_PENALTY, vif_limit: float = VIF_LIMIT
) -> DataFrame:
    """Fit the finishing position regression and publish its coefficients, summary and diagnostics."""
    with Scratch(warehouse.spark) as scratch:
        df, design = prepare_regression_data(
            Star.stored(warehouse).joined(), scratch, carried=[ROW_ORDER_COLUMN]
        )
        model = FinishModel.of(df, design, penalty, vif_limit)
        warehouse.publish("finish_summary", model.summary())
        warehouse.publish("finish_diagnostics", model.diagnostics())
        return warehouse.publish("finish_coefficients", model.coefficients())


def report(
    warehouse: Warehouse,
    inputs: str,
    output: str,
    first_month: str = _FIRST_MONTH,
    last_month: str = _LAST_MONTH,
    dropped_years: Sequence[int] = INCOMPLETE_YEARS,
    teams: Sequence[str] = (),
) -> DataFrame:
    """Write the analysis report and the monthly series to an output folder, using the points_corrections input."""
    corrections_df = InputFolder(warehouse.spark, inputs)["points_corrections"]
    config = SeriesChoices(
        Calendar.between(first_month, last_month), dropped_years, teams=teams
    )
    return publish_analysis(
        Star.stored(warehouse),
        corrections_df,
        Warehouse(warehouse.spark, output),
        config,
    )


def forecast(
    warehouse: Warehouse,
    export: str,
    first_month: str = _FIRST_MONTH,
    last_month: str = _LAST_MONTH,
    off_season: Sequence[int] = OFF_SEASON_MONTHS,
    teams: Sequence[str] = (),
) -> DataFrame:
    """Forecast the series that the report exported for these months, and store the models and their forecasts."""
    config = SeriesChoices(
        Calendar.between(first_month, last_month), off_season=off_season, teams=teams
    )
    return team_series.forecast_from_export(export, warehouse, config)


def refresh_forecast(
    warehouse: Warehouse,
    inputs: str,
    first_month: str = _FIRST_MONTH,
    last_month: str = _LAST_MONTH,
    dropped_years: Sequence[int] = (),
    off_season: Sequence[int] = OFF_SEASON_MONTHS,
    teams: Sequence[str] = (),
    corrections: str = "",
) -> DataFrame:
    """Merge facts from the inputs and publish the forecast, using points_corrections from the --corrections folder."""
    config = SeriesChoices(
        Calendar.between(first_month, last_month), dropped_years, off_season, teams
    )
    corrections_df = (
        InputFolder(warehouse.spark, corrections)["points_corrections"]
        if corrections
        else None
    )
    with Scratch(warehouse.spark) as scratch:
        feeds = star_load.raw_inputs(inputs, warehouse, scratch)
        star_load.refresh_star(
            build_facts(feeds, scratch), feeds, warehouse, DIMENSIONS
        )
    return team_series.publish_forecast(warehouse, config, corrections_df)


def follow_star(
    warehouse: Warehouse, inputs: str, entries_inbox: str, results_inbox: str
) -> None:
    """Incrementally update the facts and drivers from the inboxes, and rebuild the other dimensions from the inputs."""
    feeds = InputFolder(warehouse.spark, inputs)
    for dimension in (TEAM, RACE_EVENT, SEASON, VENUE):
        star_load.write_dimension(dimension, feeds, warehouse)
    valid_entries = quarantine_invalid_records(
        entries_inbox, "session_entries", warehouse
    )
    valid_results = quarantine_invalid_records(results_inbox, "race_results", warehouse)
    drivers.update_driver_dim(valid_entries, warehouse)
    with Scratch(warehouse.spark) as scratch:
        DailyFactLoad(warehouse, FactBuilder.prepare(feeds, scratch)).run(
            valid_entries, valid_results
        )


def follow_results(warehouse: Warehouse, inputs: str, results_inbox: str) -> None:
    """Incrementally update the cleaned results, race times and constructor points from the results inbox."""
    valid_results = quarantine_invalid_records(results_inbox, "race_results", warehouse)
    results.load_results(valid_results, warehouse)
    results.update_race_times(valid_results, warehouse)
    results.update_monthly_points(
        valid_results, InputFolder(warehouse.spark, inputs)["races"], warehouse
    )


JOBS = (
    load,
    load_delivered,
    resume,
    adopt,
    append,
    refresh,
    compact,
    ingest_results,
    team_dashboard,
    driver_dashboard,
    regress,
    report,
    forecast,
    refresh_forecast,
    follow_star,
    follow_results,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Its required parameters become positional arguments, and those with defaults become options."""
    parser = argparse.ArgumentParser(prog="gridstar")
    parser.add_argument("--warehouse", required=True, help="the warehouse's folder")
    parser.add_argument(
        "--database", help="the name of the warehouse in the Spark catalog"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            option = "--" + name.replace("_", "-")
            if parameter.default is parameter.empty:
                subparser.add_argument(name)
            elif type_args := get_args(parameter.annotation):
                subparser.add_argument(
                    option, type=type_args[0], nargs="*", default=parameter.default
                )
            else:
                subparser.add_argument(
                    option, type=parameter.annotation, default=parameter.default
                )

    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridstar").setLevel(logging.INFO)
    job, num_rows = args.pop("job"), args.pop("show")
    warehouse = Warehouse(build_session(), args.pop("warehouse"), args.pop("database"))
    try:
        with releasing_scratch(warehouse.spark):
            if (result_df := job(warehouse, **args)) is not None:
                result_df.show(num_rows, truncate=False)
    except (SourceError, SchemaMismatch, MissingTable, IrregularSeries) as error:
        parser.exit(1, f"gridstar: {error}\n")
