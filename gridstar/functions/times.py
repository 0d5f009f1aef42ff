"""Date and timestamp expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_FORMAT = "yyyy-MM"

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?\z"
_MONTH_PATTERN = r"\A(?!0000)\d{4}-(0[1-9]|1[0-2])\z"
_LOCAL_TIMESTAMP_LENGTH = len("yyyy-MM-ddTHH:mm:ss")


def clock_time(text: Column) -> Column:
    """Parse a local timestamp, ignoring any UTC offset. A date alone parses as midnight, and invalid input as null."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.substring(text, 1, _LOCAL_TIMESTAMP_LENGTH).try_cast("timestamp_ntz"),
    )


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since the Unix epoch."""
    return (timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("bigint")


def truncate_to_month(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def parse_month(text: Column) -> Column:
    """Parse a strict yyyy-MM string as the first day of that month. Returns null for any other input."""
    return F.when(text.rlike(_MONTH_PATTERN), text.try_cast("date"))
