"""Point-in-interval range join that avoids materializing every interval-point pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.functions.times import to_epoch_seconds
from gridstar.functions.values import quoted

# Each level's time buckets are 2**10 times as wide as the previous level's: 1 second, 17 minutes, 12 days, 34 years.
_LEVEL_BITS = 10
_EXPLODE_LEVELS_SQL = f"explode(array({', '.join(str(level * _LEVEL_BITS) for level in range(4))})) AS _shift"


def interval_first_match(
    intervals: DataFrame,
    points: DataFrame,
    on: Sequence[str],
    *,
    start: str,
    end: str,
    at: str,
    order_by: str,
    value: str,
) -> DataFrame:
    """Add to each interval the ``value`` of its first matching point by ``order_by``, and a ``candidates`` count.

    A point matches if it has the same ``on`` columns and its timezone-naive ``at`` timestamp is between ``start`` and
    ``end`` inclusive, at second precision. The rows of ``intervals`` must be distinct, and each is returned once.

    Points are pre-aggregated into hierarchical time buckets. An interval is covered exactly by the buckets that lie
    inside it but whose parent extends past one of its endpoints, and these are found by an equi-join on the parent.
    The work per interval is therefore bounded, regardless of its length or the number of points it contains.
    """
    first_value = F.expr(f"min_by({quoted(value)}, _order) AS {quoted(value)}")
    buckets = (
        points.select(
            *on,
            value,
            F.col(order_by).alias("_order"),
            to_epoch_seconds(F.col(at)).alias("_second"),
        )
        .selectExpr("*", _EXPLODE_LEVELS_SQL)
        .groupBy(*on, "_shift", F.expr("shiftright(_second, _shift) AS _cell"))
        .agg(
            first_value, F.expr("min(_order) AS _order"), F.expr("count(*) AS _points")
        )
        .selectExpr("*", f"shiftright(_cell, {_LEVEL_BITS}) AS _parent")
    )
    parents_sql = ", ".join(
        f"shiftright({bound}, _shift + {_LEVEL_BITS})"
        for bound in ("_before", "_after")
    )
    probes = (
        intervals.withColumns(
            {
                "_before": to_epoch_seconds(F.col(start)) - 1,
                "_after": to_epoch_seconds(F.col(end)) + 1,
            }
        )
        .selectExpr("*", _EXPLODE_LEVELS_SQL)
        .where(
            "_shift = 0 OR shiftright(_after, _shift) - shiftright(_before, _shift) > 1"
        )
        .selectExpr("*", f"explode(array_distinct(array({parents_sql}))) AS _parent")
    )
    key_condition = " AND ".join(
        f"probe.{quoted(key)} = cell.{quoted(key)}"
        for key in (*on, "_shift", "_parent")
    )
    range_condition = "_cell > shiftright(_before, probe._shift) AND _cell < shiftright(_after, probe._shift)"
    return (
        probes.alias("probe")
        .join(
            buckets.alias("cell"),
            F.expr(f"{key_condition} AND {range_condition}"),
            "left",
        )
        .groupBy(*(f"probe.{quoted(name)}" for name in intervals.columns))
        .agg(first_value, F.expr("coalesce(sum(_points), 0) AS candidates"))
    )
