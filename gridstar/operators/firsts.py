"""Select the first row or value per key using aggregations, so hot keys are reduced before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.functions.values import quoted


def get_first_rows(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` (even if null) of the row with the lowest ``order_by`` per key. Null keys form one group."""
    if not columns:
        return df.select(*keys).distinct()
    first_row = F.expr(
        f"min_by(struct({', '.join(map(quoted, columns))}), {quoted(order_by)}) AS _first"
    )
    return df.groupBy(*keys).agg(first_row).select(*keys, "_first.*")


def deduplicate_rows(df: DataFrame, columns: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate on ``columns``, keeping the lowest ``order_by`` for each combination.

    ``get_first_rows`` sorts a task's entire input, whereas this holds only the distinct combinations. When most rows
    are duplicates, running this before ``get_first_rows`` gives the same result with far less memory.
    """
    return df.groupBy(*columns).agg(F.min(order_by).alias(order_by))


def get_first_non_null_values(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Return the first non-null value of ``column`` per key, or null if the key has none."""
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    return df.groupBy(*keys).agg(
        F.min_by(column, F.when(F.isnotnull(column), sort_key)).alias(column)
    )
