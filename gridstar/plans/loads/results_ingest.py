"""Ingest the results feed's CSV files into a typed table, quarantining invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.operators.cleaning import (
    convert_columns,
    failed_columns,
    normalize_missing,
)
from gridstar.plans.model.results import NUMERIC_TEXT_CONVERTERS
from gridstar.session import run_concurrently
from gridstar.sources.csv_files import RAW_RECORD, converters, read_records
from gridstar.sources.schemas import SCHEMAS
from gridstar.storage import Scratch
from gridstar.warehouse.tables import Warehouse

ACCEPTED_TABLE = "race_results"
QUARANTINE_TABLE = "race_results_quarantine"

_SCHEMA = SCHEMAS["race_results"]
_CONVERTERS = dict(
    sorted(
        (converters(_SCHEMA) | NUMERIC_TEXT_CONVERTERS).items(),
        key=lambda item: _SCHEMA.names.index(item[0]),
    )
)


def split_valid_results(records_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split CSV records into typed valid rows and raw invalid rows annotated with ``failed_columns``."""
    validated_df = records_df.withColumn("failed_columns", failed_columns(_CONVERTERS))
    is_valid = F.isnull(RAW_RECORD) & (F.col("failed_columns") == "")
    accepted_df = convert_columns(
        validated_df.where(is_valid).select(*_SCHEMA.names), _CONVERTERS
    )
    return normalize_missing(accepted_df), validated_df.where(~is_valid)


def ingest_results(path: str, warehouse: Warehouse) -> None:
    """Load the CSV files under ``path``, writing each record to exactly one of the accepted and quarantine tables."""
    with Scratch(warehouse.spark) as scratch:
        accepted_df, rejected_df = split_valid_results(
            scratch.keep(read_records(warehouse.spark, path, _SCHEMA))
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.publish(ACCEPTED_TABLE, accepted_df),
            lambda: warehouse.publish(QUARANTINE_TABLE, rejected_df),
        )
