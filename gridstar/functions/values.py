"""Column expressions for null handling and numeric parsing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel strings that the feeds use for missing values.
NULL_MARKER = "\\N"
NULL_STRINGS = ("", NULL_MARKER)

# Computed values with a smaller magnitude are treated as floating-point error.
ZERO_TOLERANCE = 1e-9

_NUMBER_PATTERN = r"\A *[+-]?[0-9]{1,18}(\.[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,18}(\.0+)? *\z"


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def nullify_markers(text: Column, markers: Sequence[str] = NULL_STRINGS) -> Column:
    """Replace values that exactly match one of ``markers`` with null."""
    return F.when(~text.isin(*markers), text)


def without_nan(number: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.nanvl(number, F.lit(None))


def snap_to_zero(number: Column) -> Column:
    """Replace values whose magnitude is below ``ZERO_TOLERANCE`` with exactly 0."""
    return F.when(F.abs(number) < ZERO_TOLERANCE, 0.0).otherwise(number)


def to_number(text: Column) -> Column:
    """Parse an optional sign, up to 18 digits and an optional fraction as a double. Returns null for other input."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def to_whole_number(text: Column) -> Column:
    """Parse an integer-valued string as a bigint, without rounding: '4.0' becomes 4 and '4.5' becomes null."""
    return F.when(
        text.rlike(_INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint")
    )
