"""Encode predictors as numeric features. Categorical levels stay in long format, so any cardinality is supported."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstar.functions.values import quoted

INTERCEPT = "const"


class Feature(NamedTuple):
    """A numeric column, or the 0/1 indicator of one ``level`` of a text column."""

    column: str
    level: str | None = None

    @property
    def name(self) -> str:
        return self.column if self.level is None else f"{self.column}={self.level}"

    @property
    def sql(self) -> str:
        """The SQL expression for the feature's value, as a double."""
        if self.level is None:
            return f"double({quoted(self.column)})"
        # A level is arbitrary text from the data, so embed it as a hex literal to avoid escaping problems.
        return f"double({quoted(self.column)} = string(X'{self.level.encode().hex()}'))"


@dataclass(frozen=True)
class Design:
    """The target and predictor columns of a regression. These columns must not contain nulls."""

    target: str
    numeric: Sequence[str]
    text: Sequence[str] = ()

    @classmethod
    def of(cls, df: DataFrame, target: str, exclude: Sequence[str] = ()) -> "Design":
        """Build a design whose predictors are all numeric and text columns except ``target`` and ``exclude``."""
        dtypes = {
            name: dtype
            for name, dtype in df.dtypes
            if name != target and name not in exclude
        }
        numeric = [
            name
            for name, dtype in dtypes.items()
            if dtype in ("int", "bigint", "float", "double")
        ]
        return cls(
            target,
            numeric,
            [name for name, dtype in dtypes.items() if dtype == "string"],
        )


def compute_residual(
    target: str, intercept: float, coefficients: Mapping[Feature, float]
) -> Column:
    """Return the residual (actual minus fitted) of a linear model."""
    terms = "".join(
        f" + {float(weight)!r}D * {feature.sql}"
        for feature, weight in coefficients.items()
    )
    return F.expr(f"{quoted(target)} - ({float(intercept)!r}D{terms})")


def unpivot_text_columns(
    df: DataFrame, columns: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``place`` (the index in ``columns``) and ``level`` (the value)."""
    return df.selectExpr(
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (place, level)",
        *passthrough_cols,
    )


def describe_features(df: DataFrame, design: Design) -> DataFrame:
    """Return the non-zero row count and mean of every feature.

    A text column's first level in code point order is its baseline and gets no feature.
    """
    numeric_sql = ", ".join(Feature(name).sql for name in design.numeric)
    features = (
        df.selectExpr(
            f"posexplode(CAST(array({numeric_sql}) AS array<double>)) AS (place, value)"
        )
        .groupBy("place")
        .agg(
            F.expr("count_if(value != 0) AS nonzero_rows"),
            F.expr("avg(value) AS mean_value"),
        )
        .withColumns(
            {
                "source_column": _column_name_at_index(design.numeric),
                "level": F.expr("string(NULL)"),
            }
        )
    )
    if design.text:
        levels = (
            unpivot_text_columns(df, design.text)
            .groupBy("place", "level")
            .agg(F.expr("count(*) AS nonzero_rows"))
        )
        column_stats = levels.groupBy("place").agg(
            F.expr("min(level) AS baseline"), F.expr("sum(nonzero_rows) AS total")
        )
        indicators = (
            levels.join(F.broadcast(column_stats), "place")
            .where("level IS DISTINCT FROM baseline")
            .withColumns(
                {
                    "source_column": _column_name_at_index(design.text),
                    "mean_value": F.expr("nonzero_rows / total"),
                }
            )
        )
        features = features.unionByName(indicators, allowMissingColumns=True)
    return features.selectExpr(
        "concat_ws('=', source_column, level) AS feature",
        "source_column",
        "level",
        "nonzero_rows",
        "mean_value",
    )


def _column_name_at_index(columns: Sequence[str]) -> Column:
    return F.get(F.lit(list(columns)).cast("array<string>"), "place")
