"""Shared helpers for the streaming jobs: file sources, quarantine, query execution and exactly-once appends."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridstar.functions.values import nullify_markers
from gridstar.operators.cleaning import convert_columns, failed_columns
from gridstar.operators.joins import union_by_name
from gridstar.session import settings
from gridstar.sources import csv_files
from gridstar.sources.schemas import SCHEMAS, TEXT, to_string_schema
from gridstar.storage import Scratch
from gridstar.warehouse.keyed import KeyedTable
from gridstar.warehouse.tables import Warehouse

# Maximum bytes of CSV per micro-batch when processing a backlog.
BATCH_BYTES = 512 * 2**30

_VALID_RECORD_FILTER = f"{csv_files.RAW_RECORD} IS NULL AND failed_columns = ''"
_SOURCE_FILE_COLUMN = "_delivered_in"


@dataclass(frozen=True)
class ValidatedInbox:
    """An inbox whose invalid records are written to ``quarantine``, so that jobs can safely skip them."""

    path: str
    quarantine: KeyedTable


Inbox = str | ValidatedInbox


def quarantine_invalid_records(
    inbox: str, source: str, warehouse: Warehouse
) -> ValidatedInbox:
    """Quarantine newly delivered records that have the wrong field count, no ``row_no`` or a value of the wrong type.

    They are written unchanged to ``<source>_unfit_records`` with their ``source_file`` and ``failed_columns``,
    exactly once per file, even across restarts. No job loads them, so a corrected record can be delivered later with
    the same ``row_no``. Invalid records that arrive after this call are quarantined by the next call.
    """
    invalid_df = _read_validated_records(warehouse.spark, inbox, SCHEMAS[source]).where(
        f"NOT ({_VALID_RECORD_FILTER})"
    )
    table = KeyedTable(warehouse, f"{source}_unfit_records", ["source_file"])
    table.ensure(invalid_df.schema)
    run_available_now(
        invalid_df, warehouse, table.name, lambda batch_df, _: table.merge(batch_df)
    )
    return ValidatedInbox(inbox, table)


def read_deliveries(spark: SparkSession, inbox: Inbox, source: str) -> DataFrame:
    """Read the CSV files under ``inbox`` recursively as a stream, using the schema of ``source``.

    A record with the wrong field count or a value of the wrong type fails the stream, unless ``inbox`` was returned
    by ``quarantine_invalid_records``.
    """
    schema = SCHEMAS[source]
    if isinstance(inbox, ValidatedInbox):
        valid_df = _read_validated_records(spark, inbox.path, schema).where(
            _VALID_RECORD_FILTER
        )
        return convert_columns(
            valid_df.select(*schema.names), csv_files.converters(schema)
        )
    raw_df = _read_file_stream(
        spark, inbox, to_string_schema(schema), csv_files.READ_OPTIONS
    )
    return raw_df.select(*map(csv_files.strictly_typed, schema))


def run_available_now(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, for all data since the last checkpoint, then stop."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", str(warehouse.folder / "_progress" / job_name)
    )
    writer.outputMode(mode).foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the RocksDB state store for streams started in this block. Without a watermark, state outgrows the heap."""
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    return settings(spark, {"spark.sql.streaming.stateStore.providerClass": provider})


def append_new_rows(table: KeyedTable, rows: DataFrame) -> None:
    """Append the rows whose ``row_no`` is not yet in the table, deduplicated by ``row_no``."""
    table.append(filter_new_rows(table, rows))


def filter_new_rows(table: KeyedTable, rows: DataFrame) -> DataFrame:
    """Return the rows whose ``row_no`` is not yet in the table, deduplicated by ``row_no``.

    Only stored rows within the batch's ``row_no`` range can match, so Parquet statistics prune all other files.
    """
    min_row_no, max_row_no, duplicate_count = rows.selectExpr(
        "min(row_no)", "max(row_no)", "count(*) - count(DISTINCT row_no)"
    ).first()
    if duplicate_count:
        rows = rows.dropDuplicates(["row_no"])
    existing_df = table.read().where(F.col("row_no").between(min_row_no, max_row_no))
    return (
        rows if existing_df.isEmpty() else rows.join(existing_df, "row_no", "left_anti")
    )


def with_source_file(df: DataFrame) -> DataFrame:
    """Add a hash of each row's source file path, for use by ``unseen_by_file``."""
    return df.withColumn(_SOURCE_FILE_COLUMN, F.hash(F.input_file_name()))


def unseen_by_file(table: KeyedTable, rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the new rows, like ``filter_new_rows``, for input tagged by ``with_source_file``.

    The result is stable for the lifetime of ``scratch``. Files that are entirely new or already fully loaded are
    classified by ``row_no`` alone, so full rows are shuffled only for the remaining files.
    """
    existing_df = table.read().where(
        F.col("row_no").between(*rows.selectExpr("min(row_no)", "max(row_no)").first())
    )
    row_no_window = "OVER (PARTITION BY row_no)"
    overlapping_files = (
        union_by_name(
            [rows.select("row_no", _SOURCE_FILE_COLUMN), existing_df.select("row_no")]
        )
        .selectExpr(
            _SOURCE_FILE_COLUMN,
            f"count(*) {row_no_window} AS copies",
            f"count({_SOURCE_FILE_COLUMN}) {row_no_window} AS delivered",
        )
        .where(F.isnotnull(_SOURCE_FILE_COLUMN))
        .groupBy(_SOURCE_FILE_COLUMN)
        .agg(
            F.expr("bool_and(copies = 1) AS is_new"),
            F.expr("bool_and(copies > delivered) AS is_known"),
        )
        .where("NOT is_new")
        .collect()
    )
    new_df = rows.where(
        ~F.col(_SOURCE_FILE_COLUMN).isin(
            [file[_SOURCE_FILE_COLUMN] for file in overlapping_files]
        )
    ).drop(_SOURCE_FILE_COLUMN)
    if mixed_files := [
        file[_SOURCE_FILE_COLUMN] for file in overlapping_files if not file.is_known
    ]:
        return new_df.unionByName(
            scratch.keep(
                filter_new_rows(
                    table,
                    rows.where(F.col(_SOURCE_FILE_COLUMN).isin(mixed_files)).drop(
                        _SOURCE_FILE_COLUMN
                    ),
                )
            )
        )
    return new_df


def _read_file_stream(
    spark: SparkSession, inbox: str, schema: StructType, options: dict[str, object]
) -> DataFrame:
    reader = spark.readStream.options(
        **options, recursiveFileLookup=True, maxBytesPerTrigger=BATCH_BYTES
    )
    # By default Spark ignores files over a week older than the newest one, which could skip a late delivery.
    return reader.option("maxFileAge", "36500d").schema(schema).csv(inbox)


def _read_validated_records(
    spark: SparkSession, inbox: str, schema: StructType
) -> DataFrame:
    raw_df = _read_file_stream(
        spark,
        inbox,
        to_string_schema(schema).add(csv_files.RAW_RECORD, TEXT),
        csv_files.PERMISSIVE_READ_OPTIONS,
    )
    missing_row_no = F.when(nullify_markers(F.col("row_no")).isNull(), "row_no")
    conversion_failures = F.nullif(
        failed_columns(csv_files.converters(schema)), F.lit("")
    )
    return raw_df.select(
        F.col("_metadata.file_path").alias("source_file"),
        *schema.names,
        csv_files.raw_record(),
        F.concat_ws(",", missing_row_no, conversion_failures).alias("failed_columns"),
    )
