"""Load the star schema from delivered result and schedule files, tolerating malformed values, records and files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from gridstar.functions.values import to_number, to_whole_number
from gridstar.operators.cleaning import convert_columns, normalize_missing
from gridstar.operators.joins import union_by_name
from gridstar.operators.profiling import count_conversion_failures
from gridstar.plans.loads.star_load import publish_star
from gridstar.session import run_concurrently
from gridstar.sources.delivered import DeliverySpec, parse_csv, make_workbook_parser
from gridstar.sources.manifest import LoadIssues, InputFolder, Inputs, load_sources
from gridstar.sources.schemas import (
    LISTED_TEAMS,
    RAW_INPUT_SCHEMAS,
    SCHEMAS,
    TIME_COLUMNS,
)
from gridstar.storage import Scratch
from gridstar.warehouse.tables import Warehouse

REJECTED_FILES_TABLE = "files_set_aside"

RESULT_FILES = DeliverySpec(
    "result_files",
    [
        name
        for name in SCHEMAS["race_results"].names
        if name not in ("row_no", "drop_date")
    ],
    parse_csv,
)
SCHEDULE_WORKBOOKS = DeliverySpec(
    "schedule_workbooks",
    ["race_key", "season_key", *TIME_COLUMNS["season_races"]],
    make_workbook_parser(TIME_COLUMNS["season_races"]),
)

_RESULT_NUMERIC_CONVERTERS = {
    **dict.fromkeys(
        ["race_id", "driver_id", "constructor_id", "grid", "laps"], to_whole_number
    ),
    "points": to_number,
}


def store_records(
    specs: Sequence[DeliverySpec], inputs: Inputs, warehouse: Warehouse
) -> list[DataFrame]:
    """Publish the rejected files and each source's numbered records (``<name>_records``), and return the records."""
    with Scratch(warehouse.spark) as scratch:
        file_dfs = [inputs[spec.name] for spec in specs]
        parse_results = run_concurrently(
            warehouse.spark,
            *(partial(spec.read, df, scratch) for spec, df in zip(specs, file_dfs)),
        )
        return run_concurrently(
            warehouse.spark,
            partial(
                warehouse.publish,
                REJECTED_FILES_TABLE,
                union_by_name(parsed.set_aside for parsed in parse_results),
            ),
            *(
                partial(warehouse.publish, f"{spec.name}_records", parsed.rows)
                for spec, parsed in zip(specs, parse_results)
            ),
        )[1:]


def load_delivered(
    folder: str, warehouse: Warehouse, listed_teams_df: DataFrame | None = None
) -> None:
    """Overwrite all six tables, reading race_results and season_races from the delivered files in ``folder``.

    Records with the wrong field count are quarantined, and invalid numbers are set to null and counted.
    ``listed_teams_df`` overrides the folder's or the default list of teams missing from the event feed.
    """
    spark = warehouse.spark
    input_folder = InputFolder(warehouse.spark, folder)
    issues = LoadIssues()
    with Scratch(spark) as scratch:
        other_source_names = [
            name
            for name in RAW_INPUT_SCHEMAS
            if name not in ("race_results", "season_races")
        ]
        inputs = load_sources(
            spark, map(input_folder.source, other_source_names), scratch, issues
        )
        inputs[LISTED_TEAMS] = (
            input_folder.get(LISTED_TEAMS)
            if listed_teams_df is None
            else listed_teams_df
        )
        results_df, schedule_df = store_records(
            [RESULT_FILES, SCHEDULE_WORKBOOKS], input_folder, warehouse
        )

        untyped_df = normalize_missing(
            results_df.where("raw_record IS NULL").select(
                *SCHEMAS["race_results"].names
            )
        )
        issues.misfits.append(
            count_conversion_failures(
                {"race_results": untyped_df},
                {"race_results": _RESULT_NUMERIC_CONVERTERS},
            )
        )
        issues.quarantine(RESULT_FILES.name, results_df)
        inputs["race_results"] = convert_columns(untyped_df, _RESULT_NUMERIC_CONVERTERS)
        inputs["season_races"] = schedule_df.select(*SCHEMAS["season_races"].names)
        publish_star(inputs, issues, warehouse, scratch)
