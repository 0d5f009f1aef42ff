"""Query the star schema, joining the facts to the dimensions that each query needs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.operators.cleaning import is_complete, normalize_missing
from gridstar.operators.joins import (
    union_by_name,
    find_hot_keys,
    lookup_join,
    multi_lookup_join,
    prefilter_by_key,
    split_by_key_bitmap,
    hide_partitioning,
)
from gridstar.operators.measures import Measure, summarize
from gridstar.plans.model.dimensions import (
    DIMENSIONS,
    DRIVER,
    RACE_EVENT,
    SEASON,
    TEAM,
    VENUE,
    Dimension,
)
from gridstar.sources.manifest import InputFolder, Inputs
from gridstar.sources.schemas import FACT_SCHEMA
from gridstar.warehouse.tables import Warehouse

FACT_TABLE = "fact_table"

_KEYS_IN_A_FILTER = 1000

# A season with at most this many facts has few enough dimension members to collect into a single row.
_FACTS_IN_A_SEASON = 2000

# Dimensions that are joined together: participants, then time and place. Many facts share each key combination.
_DIMENSION_JOIN_GROUPS = ((DRIVER, TEAM), (RACE_EVENT, SEASON, VENUE))

# Maps each derived field to its (SQL function, source attribute).
DERIVED_FIELDS = {
    "end_year": ("year", "end_date"),
    "race_month": ("month", "scheduled_start"),
}


@dataclass(frozen=True)
class Star:
    """A star schema: the facts, with NaN as null, and a loader for a dimension's key and selected attributes."""

    facts: DataFrame
    members: Callable[[Dimension, Sequence[str]], DataFrame]

    @classmethod
    def stored(cls, warehouse: Warehouse) -> "Star":
        """Read the star schema that a load published to the warehouse."""
        return cls(
            normalize_missing(warehouse.read(FACT_TABLE), markers=()),
            lambda dimension, attributes: warehouse.read(dimension.name).select(
                dimension.key, *attributes
            ),
        )

    @classmethod
    def from_inputs(cls, inputs: Inputs) -> "Star":
        """Create a star schema from previously loaded facts, building dimensions from the event feed on demand."""
        return cls(
            normalize_missing(inputs["stored_facts"], markers=()),
            lambda dimension, attributes: dimension.build(inputs, attributes),
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Star":
        """Call ``from_inputs`` on the inputs in ``folder``."""
        return cls.from_inputs(InputFolder(spark, folder))

    def describe(self, df: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Add ``fields`` by joining only the dimensions that provide them. Null or unmatched keys get nulls."""
        for dimension in DIMENSIONS:
            dim_fields = _get_dimension_fields(dimension, fields)
            if dim_fields:
                members = self.members(
                    dimension,
                    list(dict.fromkeys(map(_get_source_attribute, dim_fields))),
                )
                df = lookup_join(
                    df,
                    members.selectExpr(dimension.key, *map(_get_field_sql, dim_fields)),
                    [dimension.key],
                )
        return df

    def restrict(
        self, df: DataFrame, dimension: Dimension, attribute: str, value: object
    ) -> DataFrame:
        """Keep the rows whose ``attribute`` in ``dimension`` equals ``value``, filtering before any shuffle.

        A small key set becomes a predicate pushed down to the scan. A large one uses a prefilter and a semi join.
        """
        keys_df = (
            self.members(dimension, [attribute])
            .where(F.col(attribute) == value)
            .select(dimension.key)
        )
        keys = [row[0] for row in keys_df.take(_KEYS_IN_A_FILTER + 1)]
        if len(keys) <= _KEYS_IN_A_FILTER:
            return df.where(F.col(dimension.key).isin(keys))
        return lookup_join(
            prefilter_by_key(df, keys_df, [dimension.key]),
            keys_df,
            [dimension.key],
            "left_semi",
        )

    def summarize(
        self, group_by: Sequence[str], measures: Mapping[str, Measure]
    ) -> DataFrame:
        """Aggregate all facts by dimension fields, without dropping or duplicating any."""
        keys = [
            dimension.key
            for dimension in DIMENSIONS
            if _get_dimension_fields(dimension, group_by)
        ]
        # The fact grain is one driver per race, so pre-aggregating by both keys would not reduce the row count.
        pre_aggregate = not {DRIVER.key, RACE_EVENT.key} <= set(keys)
        return summarize(
            self.facts,
            lambda df: self.describe(df, group_by),
            group_by,
            measures,
            keys if pre_aggregate else (),
        )

    def joined(
        self, attributes: Sequence[str] | None = None, mark_complete: bool = False
    ) -> DataFrame:
        """Inner join the facts to all five dimensions, adding the requested attributes (all by default).

        ``mark_complete`` adds a ``complete`` flag for rows that would have no nulls with all attributes selected. Each
        table is checked before the joins, so no column is shuffled just for a null check.
        """
        facts, members, added_cols = self.facts, {}, []
        for dimension in DIMENSIONS:
            dim_fields = (
                dimension.attributes
                if attributes is None
                else _get_dimension_fields(dimension, attributes)
            )
            dim_df = self.members(
                dimension, dimension.attributes if mark_complete else dim_fields
            )
            if mark_complete:
                dim_df = dim_df.select(
                    dimension.key,
                    *dim_fields,
                    is_complete(dim_df).alias(f"_complete_{dimension.key}"),
                )
            members[dimension.key] = dim_df
            added_cols += dim_fields
        if mark_complete:
            facts = facts.withColumn("_complete_fact", is_complete(facts))
            added_cols.append(
                " AND ".join(f"_complete_{suffix}" for suffix in ("fact", *members))
                + " AS complete"
            )
        # For narrow rows, shuffling twice is cheaper than collecting each season's dimension members.
        join_fn = _join_by_season if attributes is None else _join_by_key_combination
        return hide_partitioning(
            join_fn(facts, members).selectExpr(*FACT_SCHEMA.names, *added_cols)
        )


def _join_by_season(facts: DataFrame, members: Mapping[str, DataFrame]) -> DataFrame:
    """Join the facts to the dimensions in one shuffle by season. Skewed seasons are joined by key combination."""
    hot_seasons = find_hot_keys(facts, [SEASON.key], _FACTS_IN_A_SEASON)
    if hot_seasons.isEmpty():
        return multi_lookup_join(facts, members, SEASON.key)
    skewed_df, non_skewed_df = split_by_key_bitmap(facts, hot_seasons, [SEASON.key])
    return union_by_name(
        [
            multi_lookup_join(non_skewed_df, members, SEASON.key),
            _join_by_key_combination(skewed_df, members),
        ]
    )


def _join_by_key_combination(
    facts: DataFrame, members: Mapping[str, DataFrame]
) -> DataFrame:
    """Join the dimensions to the distinct key combinations, then join the facts to those in two shuffles."""
    joined_df = facts
    for group in _DIMENSION_JOIN_GROUPS:
        keys = [dimension.key for dimension in group]
        lookup_df = facts.select(*keys).distinct()
        for key in keys:
            lookup_df = lookup_join(
                hide_partitioning(lookup_df), members[key], [key], "inner"
            )
        joined_df = lookup_join(joined_df, lookup_df, keys, "inner")
    return joined_df


def _get_source_attribute(field: str) -> str:
    return DERIVED_FIELDS[field][1] if field in DERIVED_FIELDS else field


def _get_field_sql(field: str) -> str:
    return (
        "{}({}) AS {}".format(*DERIVED_FIELDS[field], field)
        if field in DERIVED_FIELDS
        else field
    )


def _get_dimension_fields(dimension: Dimension, fields: Sequence[str]) -> list[str]:
    return [
        field
        for field in fields
        if _get_source_attribute(field) in dimension.attributes
    ]
