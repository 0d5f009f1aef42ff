"""Missing-value handling and type conversion."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from gridstar.functions.times import clock_time
from gridstar.functions.values import (
    NULL_STRINGS,
    quoted,
    to_number,
    to_whole_number,
    nullify_markers,
    without_nan,
)

# Parses a string column into a typed column, returning null for invalid values.
Converter = Callable[[Column], Column]

# Converters for the non-string warehouse types, narrowest first.
CONVERTERS: dict[str, Converter] = {
    "bigint": to_whole_number,
    "double": to_number,
    "timestamp": clock_time,
}


def normalize_missing(
    df: DataFrame, markers: Sequence[str] = NULL_STRINGS
) -> DataFrame:
    """Replace NaN, and strings that exactly match one of ``markers``, with null in every column."""
    cleaned = {}
    for name, data_type in df.dtypes:
        if data_type in ("double", "float"):
            cleaned[name] = without_nan(quoted(name))
        elif data_type == "string" and markers:
            cleaned[name] = nullify_markers(F.col(quoted(name)), markers)
    return df.withColumns(cleaned) if cleaned else df


def is_complete(df: DataFrame) -> Column:
    """Return a predicate that is true for rows with no null in any column."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in df.columns))


def filter_complete_cases(df: DataFrame) -> DataFrame:
    """Drop rows with any null. Unlike ``dropna``, use one predicate per column so each is pushed down below joins."""
    return df.where(is_complete(df))


def failed_columns(converters: Mapping[str, Converter]) -> Column:
    """Return the comma-separated names of the columns that fail conversion in each row."""
    failures = []
    for name, convert in converters.items():
        raw_value = F.col(quoted(name))
        failures.append(
            F.when(~raw_value.isin(*NULL_STRINGS) & convert(raw_value).isNull(), name)
        )
    return F.concat_ws(",", *failures)


def convert_columns(df: DataFrame, converters: Mapping[str, Converter]) -> DataFrame:
    """Convert string columns, replacing invalid values with null. Columns missing from ``df`` are skipped."""
    present = [name for name in converters if name in df.columns]
    return df.withColumns(
        {name: converters[name](F.col(quoted(name))) for name in present}
    )


def convert_columns_if_all_valid(
    df: DataFrame, converters: Mapping[str, Converter]
) -> DataFrame:
    """Convert only the string columns whose values are all valid. A column with any invalid value stays a string."""
    present = {
        name: convert for name, convert in converters.items() if name in df.columns
    }
    if not present:
        return df
    failure_flags = df.agg(
        *(F.bool_or(failed_columns({name: present[name]}) != "") for name in present)
    ).first()
    return convert_columns(
        df,
        {
            name: present[name]
            for name, failed in zip(present, failure_flags)
            if not failed
        },
    )


def warehouse_type(data_type: DataType) -> str:
    """Map a Spark type to one of the four warehouse types."""
    if isinstance(data_type, IntegralType):
        return "bigint"
    if isinstance(data_type, (FloatType, DoubleType)):
        return "double"
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return "timestamp"
    return "string"


def cast_to_warehouse_types(df: DataFrame) -> DataFrame:
    """Cast every column to its warehouse type. Timestamps are stored without a time zone."""
    casts = []
    for field in df.schema:
        target_type = warehouse_type(field.dataType).replace(
            "timestamp", "timestamp_ntz"
        )
        casts.append(
            f"CAST({quoted(field.name)} AS {target_type}) AS {quoted(field.name)}"
        )
    return df.selectExpr(*casts)
