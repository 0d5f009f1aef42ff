"""Batch job entry points. Each writes to a given or new warehouse and builds its result from the stored tables.

Jobs that modify the fact table initialize it from the ``stored_facts`` input if it does not exist yet.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.operators.cleaning import (
    cast_to_warehouse_types,
    convert_columns_if_all_valid,
    normalize_missing,
)
from gridstar.operators.joins import union_by_name
from gridstar.operators.profiling import count_conversion_failures, count_values
from gridstar.plans.loads.delivered_load import (
    RESULT_FILES,
    SCHEDULE_WORKBOOKS,
    load_delivered,
    store_records,
)
from gridstar.plans.loads.report import publish_analysis
from gridstar.plans.model.dimensions import DIMENSIONS
from gridstar.plans.model.linking import match_weekends_to_races
from gridstar.plans.model.results import NUMERIC_TEXT_CONVERTERS
from gridstar.plans.model.star import FACT_TABLE, Star
from gridstar.plans.points.team_series import SeriesChoices, publish_forecast
from gridstar.series.monthly import Calendar
from gridstar.session import run_concurrently
from gridstar.sources.manifest import InputFolder, Inputs
from gridstar.sources.schemas import FACT_SCHEMA
from gridstar.storage import Scratch
from gridstar.warehouse.tables import Warehouse


def conformed_results(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Losslessly cast and publish the results in the four warehouse types. Columns with invalid values stay strings."""
    results_df = convert_columns_if_all_valid(
        normalize_missing(InputFolder(spark, folder)["race_results"]),
        NUMERIC_TEXT_CONVERTERS,
    )
    return (warehouse or Warehouse.empty(spark)).publish(
        "conformed_results", cast_to_warehouse_types(results_df)
    )


def file_order_numbering(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the records of all delivered files with row numbers in delivery order, and return their identifiers."""
    inputs = InputFolder(spark, folder)
    warehouse = warehouse or Warehouse.empty(spark)
    results_df, schedule_df = store_records(
        [RESULT_FILES, SCHEDULE_WORKBOOKS], inputs, warehouse
    )

    def select_identifiers(
        records_df: DataFrame, source_name: str, *key_exprs: str
    ) -> DataFrame:
        return records_df.selectExpr(
            f"'{source_name}' AS source_name",
            "row_no",
            "file_id",
            "record_no",
            *key_exprs,
        )

    return union_by_name(
        [
            select_identifiers(
                results_df,
                RESULT_FILES.name,
                "race_id AS race_ref",
                "driver_id AS driver_ref",
            ),
            select_identifiers(
                schedule_df, SCHEDULE_WORKBOOKS.name, "race_key AS race_ref"
            ),
        ]
    )


def delivered_files_load(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    listed_teams_df: DataFrame | None = None,
) -> DataFrame:
    """Load the star schema from delivered result and schedule files, and return the stored fact table."""
    warehouse = warehouse or Warehouse.empty(spark)
    load_delivered(folder, warehouse, listed_teams_df)
    return warehouse.read(FACT_TABLE)


def analysis_report(
    spark: SparkSession, folder: str, output: Warehouse | None = None
) -> DataFrame:
    """Run the correlations, regressions and series export in one job, and publish the metrics as one table."""
    inputs = InputFolder(spark, folder)
    return publish_analysis(
        Star.from_inputs(inputs),
        inputs["points_corrections"],
        output or Warehouse.empty(spark),
    )
