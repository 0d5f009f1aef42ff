"""Lossless I/O for CSV with headers, preserving quotes, line breaks, surrounding whitespace and empty vs. null."""

from collections.abc import Sequence
from operator import methodcaller

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gridstar.functions.values import NULL_STRINGS, quoted
from gridstar.operators.cleaning import Converter, normalize_missing
from gridstar.sources.schemas import TEXT, require_columns
from gridstar.storage import Location

RAW_RECORD = "raw_record"

READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    # An unquoted empty field is always null. A sentinel of Unicode noncharacters keeps a quoted one as an empty string.
    "nullValue": "\uffff\ufffe\uffff",
}

# Capture malformed records in the corrupt record column instead of failing the read.
PERMISSIVE_READ_OPTIONS = READ_OPTIONS | {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": RAW_RECORD,
    "columnPruning": False,
}

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Multiline CSV files are not splittable, so cap their size.
    "maxRecordsPerFile": 2_000_000,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    missing: Sequence[str] = (),
    **options: object,
) -> DataFrame:
    """Read a CSV file or directory, matching ``schema`` columns by name, or inferring the schema if none is given.

    Extra columns are ignored. The read fails on a header that differs from the first file's, a malformed record or a
    value that cannot be cast to its type. Values listed in ``missing`` become null, as do ``NULL_STRINGS`` in
    non-string columns. ``options`` are passed to the Spark reader.
    """
    reader = spark.read.options(**READ_OPTIONS | options)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    raw_df = reader.csv(path, schema=_read_header(reader, path, schema)).select(
        *map(quoted, schema.names)
    )
    return normalize_missing(raw_df, missing).select(*map(strictly_typed, schema))


def read_records(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    """Read the declared columns as strings, setting ``raw_record`` where the field count differs from the header's."""
    reader = spark.read.options(**PERMISSIVE_READ_OPTIONS | options)
    read_schema = _read_header(reader, path, schema).add(RAW_RECORD, TEXT)
    return reader.csv(path, schema=read_schema).select(
        *map(quoted, schema.names), raw_record()
    )


def raw_record() -> Column:
    """Return the corrupt record column with leading and trailing line breaks stripped."""
    return F.regexp_replace(RAW_RECORD, r"\A[\r\n]+|[\r\n]+\z", "").alias(RAW_RECORD)


def converters(schema: StructType) -> dict[str, Converter]:
    """Return a ``try_cast`` converter for each non-string column. Invalid values become null."""
    return {
        field.name: methodcaller("try_cast", field.dataType)
        for field in schema
        if field.dataType != TEXT
    }


def export_csv(
    df: DataFrame, output_dir: str, name: str, order_by: Sequence[str]
) -> str:
    """Write ``df`` as globally sorted CSV files under ``output_dir/name`` and return that path.

    Overwrites a previous export. Raises ``FileExistsError`` if the path contains anything else.
    """
    target = Location(df.sparkSession, output_dir) / name
    unexpected_entries = [
        entry
        for entry in target.names()
        if not entry.startswith(("part-", "_SUCCESS", "_temporary"))
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{target} is not an earlier export: it holds {unexpected_entries[0]}"
        )
    df.orderBy(*order_by).write.options(**WRITE_OPTIONS).csv(
        str(target), mode="overwrite"
    )
    return str(target)


def strictly_typed(field: StructField) -> Column:
    """Cast a string column to its declared type. ``NULL_STRINGS`` become null; any other cast failure raises."""
    raw_value = F.col(quoted(field.name))
    if field.dataType == TEXT:
        return raw_value
    cast_error = F.raise_error(
        F.concat(F.lit(f"the column {field.name} cannot hold "), raw_value)
    )
    return F.coalesce(
        raw_value.try_cast(field.dataType),
        F.when(~raw_value.isin(*NULL_STRINGS), cast_error),
    ).alias(field.name)


def _read_header(reader: DataFrameReader, path: str, schema: StructType) -> StructType:
    header_schema = reader.csv(path).schema
    require_columns(header_schema.names, schema, path)
    return header_schema
