"""Distributed row numbering for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstar.storage import Scratch


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    scratch: Scratch | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number``, without sending a whole group to one task.

    The rows are range-partitioned, sorted and materialized, which fixes each row's position in its partition. A
    window then runs over only the per-partition row counts of each group. ``order_by`` must have no ties. The result
    is backed by ``scratch``, or by a new ``Scratch`` if none is given.
    """
    sort_cols = [*group_by, *order_by]
    sorted_df = (scratch or Scratch(df.sparkSession)).keep(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                "_group": F.struct(F.lit(True).alias("_any"), *group_by),
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    offsets = (
        sorted_df.groupBy("_group", "_slice")
        .agg(F.expr("count(*) AS size"), F.expr("max(_place) AS last"))
        .selectExpr(
            "_group",
            "_slice",
            "sum(size) OVER (PARTITION BY _group ORDER BY _slice) - last AS _shift",
        )
    )
    # Without groups there is one offset per partition regardless of row count, so it is safe to broadcast.
    offsets = offsets if group_by else F.broadcast(offsets)
    numbered_df = sorted_df.join(offsets, ["_group", "_slice"]).withColumn(
        output_col, F.expr("_place + _shift")
    )
    return numbered_df.drop("_group", "_slice", "_place", "_shift")
