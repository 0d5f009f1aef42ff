"""Aggregates that support two-phase evaluation, so rows can be pre-aggregated before a join."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Measure(NamedTuple):
    """An aggregate of one column. It ignores nulls, and is null if there are no non-null values."""

    function: Literal["sum", "avg", "min", "max"]
    column: str

    def of_rows(self) -> str:
        """Return the SQL expression for single-phase aggregation."""
        return f"{self.function}({self.column})"

    def subtotals(self) -> list[str]:
        """Return the SQL expressions for the partial aggregates."""
        if self.function == "avg":
            return [
                f"sum(double({self.column})) AS total_{self.column}",
                f"count({self.column}) AS n_{self.column}",
            ]
        return [f"{self.of_rows()} AS {self.function}_{self.column}"]

    def of_subtotals(self) -> str:
        """Return the SQL expression that merges the partial aggregates into the final value."""
        if self.function == "avg":
            return f"try_divide(sum(total_{self.column}), sum(n_{self.column}))"
        return f"{self.function}({self.function}_{self.column})"


def summarize(
    df: DataFrame,
    enrich: Callable[[DataFrame], DataFrame],
    group_by: Sequence[str],
    measures: Mapping[str, Measure],
    subtotal_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``enrich(df)`` by the ``group_by`` columns.

    If ``enrich`` needs only certain columns, pass them as ``subtotal_by`` to pre-aggregate ``df`` by them first.
    """
    if subtotal_by:
        partial_aggs = dict.fromkeys(
            expr for measure in measures.values() for expr in measure.subtotals()
        )
        df = df.groupBy(*subtotal_by).agg(*map(F.expr, partial_aggs))
    final_agg = Measure.of_subtotals if subtotal_by else Measure.of_rows
    return (
        enrich(df)
        .groupBy(*group_by)
        .agg(
            *(
                F.expr(f"{final_agg(measure)} AS {name}")
                for name, measure in measures.items()
            )
        )
    )


def build_measure_map(measures: Iterable[tuple[str, str]]) -> Column:
    """Build a map from each label to its column's value as a double. Exploding it unpivots the measures in order."""
    return F.create_map(
        *(
            item
            for label, name in measures
            for item in (F.lit(label), F.expr(f"double({name})"))
        )
    )
