"""Resample dated rows into regular monthly time series."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstar.functions.times import truncate_to_month
from gridstar.session import get_compute_parallelism

PERIOD = 12

_MONTH_INDEX_SQL = "year(month_start) * 12 + month(month_start)"


class IrregularSeries(Exception):
    """Raised when a series has a missing month, a null value or a duplicate month."""


@dataclass(frozen=True)
class Calendar:
    """An inclusive range of months, covering whole years by default."""

    first_year: int
    last_year: int
    first_month: int = 1
    last_month: int = PERIOD

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError("a calendar cannot end before it starts")

    @classmethod
    def between(cls, first: str, last: str) -> "Calendar":
        """Create a calendar from its first and last months in yyyy-MM format."""
        start = date.fromisoformat(f"{first}-01")
        end = date.fromisoformat(f"{last}-01")
        return cls(start.year, end.year, start.month, end.month)

    @property
    def first(self) -> date:
        return date(self.first_year, self.first_month, 1)

    @property
    def last(self) -> date:
        return date(self.last_year, self.last_month, 1)

    def __len__(self) -> int:
        return (
            (self.last_year - self.first_year) * PERIOD
            + self.last_month
            - self.first_month
            + 1
        )

    def contains(self) -> Column:
        """Return a predicate for rows whose ``month_start`` is within the calendar."""
        return F.col("month_start").between(self.first, self.last)

    def in_final(self, num_months: int) -> Column:
        """Return a predicate for rows in the calendar's last ``num_months`` months."""
        return F.col("month_start").between(
            F.add_months(F.lit(self.last), 1 - num_months), self.last
        )

    def months(self) -> Column:
        """Return an array column containing the first day of every month in the calendar."""
        first = F.lit(self.first)
        return F.transform(
            F.sequence(F.lit(0), F.lit(len(self) - 1)),
            lambda offset: F.add_months(first, offset),
        )


def monthly_totals(df: DataFrame, keys: Sequence[str], time_column: str) -> DataFrame:
    """Count rows and sum points per key and calendar month. A month whose points are all null sums to 0."""
    grouped = df.groupBy(
        *keys, truncate_to_month(F.col(time_column)).alias("month_start")
    )
    return grouped.agg(
        F.expr("count(*) AS fact_rows"), F.expr("coalesce(sum(points), 0D) AS points")
    )


def override_years(
    series_df: DataFrame, years: Sequence[int], patch_df: DataFrame
) -> DataFrame:
    """Drop the given years and append ``patch_df``. Not an upsert: patching a month of another year duplicates it."""
    return series_df.where(~F.year("month_start").isin(list(years))).unionByName(
        patch_df
    )


def fill_gaps(
    series_df: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Return one row per key and calendar month with the summed points, filling missing months with 0."""
    # Group out-of-range months under a null month, which preserves their key but matches no calendar month.
    grouped = series_df.groupBy(
        *keys, F.when(calendar.contains(), F.col("month_start")).alias("month_start")
    )
    points_map_sql = "map_from_entries(collect_list(struct(month_start, points)) FILTER (WHERE month_start IS NOT NULL))"
    return (
        grouped.agg(F.expr("sum(points) AS points"))
        .repartition(get_compute_parallelism(series_df.sparkSession), *keys)
        .groupBy(*keys)
        .agg(F.expr(f"{points_map_sql} AS known"))
        .withColumn("month_start", F.explode(calendar.months()))
        .select(
            *keys, "month_start", F.expr("coalesce(known[month_start], 0D) AS points")
        )
    )


def summarize_regularity(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize gaps and duplicate months per key. Both would shift the seasonality of a position-indexed series."""
    gap_sql = f"{_MONTH_INDEX_SQL} - lag({_MONTH_INDEX_SQL}) OVER (PARTITION BY {', '.join(keys)} ORDER BY month_start) - 1"
    return (
        series_df.groupBy(*keys, "month_start")
        .count()
        .selectExpr("*", f"coalesce({gap_sql}, 0) AS gap")
        .groupBy(*keys)
        .agg(
            F.expr("min(month_start) AS first_month"),
            F.expr("max(month_start) AS last_month"),
            F.expr("int(count(*)) AS months_present"),
            F.expr("int(sum(gap)) AS months_missing"),
            F.expr("max(gap) AS longest_gap"),
            F.expr("int(count_if(count > 1)) AS months_doubled"),
            F.expr("bool_and(gap = 0 AND count = 1) AS is_regular"),
        )
    )


def require_regular(
    series_df: DataFrame, keys: Sequence[str], calendar: Calendar
) -> None:
    """Raise unless every key has exactly one non-null value per calendar month and no other rows."""
    valid_month = F.when(
        calendar.contains() & F.isnotnull("points"), F.col("month_start")
    )
    counts_df = series_df.groupBy(*keys).agg(
        F.expr("count(*) AS rows"), F.count_distinct(valid_month).alias("months")
    )
    violation = counts_df.where(
        f"rows != {len(calendar)} OR months != {len(calendar)}"
    ).first()
    if violation:
        raise IrregularSeries(
            f"expected {len(calendar)} months, each once, but found {violation.asDict()}"
        )
