"""Integrity checks for the star schema's keys and dimension members."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.operators.cleaning import normalize_missing
from gridstar.operators.joins import union_by_name, lookup_join, hide_partitioning
from gridstar.operators.profiling import exact_text
from gridstar.plans.model.dimensions import DIMENSIONS
from gridstar.plans.model.star import Star
from gridstar.sources.literals import create_literal_df

# Target number of distinct rows that a task holds in memory while counting duplicates.
_ROWS_PER_TASK = 500_000
# A row is frequent if it appears at least _FREQUENT times in a sample of about _DRAWN rows.
_FREQUENT, _DRAWN = 10, 10_000


def find_attribute_conflicts(
    df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Find attributes with multiple values per key, and count the rows that differ from the key's first row."""
    keyed_df = normalize_missing(df.where(F.isnotnull(key)), markers=())
    versions_df = keyed_df.groupBy(key, *attributes).agg(
        F.expr("count(*) AS copies"), F.expr("min(row_no) AS row_no")
    )
    dtypes = dict(df.dtypes)
    map_entries_sql = ", ".join(
        f"'{name}', {exact_text(name, dtypes[name])}" for name in attributes
    )
    return (
        versions_df.selectExpr(
            f"{key} AS member_key",
            f"explode(map({map_entries_sql})) AS (attribute, value)",
            "copies",
            "row_no",
        )
        .groupBy("member_key", "attribute", "value")
        .agg(F.expr("sum(copies) AS copies"), F.expr("min(row_no) AS row_no"))
        .groupBy("member_key", "attribute")
        .agg(
            F.expr("count(*) AS variants"),
            F.expr("sum(copies) AS source_rows"),
            F.expr("sum(copies) - min_by(copies, row_no) AS differing_rows"),
        )
        .where("variants > 1")
    )


def check_referential_integrity(star: Star) -> DataFrame:
    """Count the facts with null, orphaned and matched foreign keys, and the unreferenced members, per dimension.

    Fact and dimension keys are unioned and aggregated by key to avoid five separate joins.
    """
    stack_args_sql = ", ".join(
        f"'{dimension.name}', {dimension.key}" for dimension in DIMENSIONS
    )
    fact_keys_df = star.facts.selectExpr(
        f"stack({len(DIMENSIONS)}, {stack_args_sql}) AS (dimension, member)",
        "points",
        "true AS fact",
    )
    dim_key_dfs = [
        star.members(dimension, []).selectExpr(
            f"'{dimension.name}' AS dimension",
            f"{dimension.key} AS member",
            f"{dimension.key} IS NOT NULL AS known",
        )
        for dimension in DIMENSIONS
    ]
    dim_names_df = create_literal_df(
        star.facts.sparkSession,
        [[dimension.name] for dimension in DIMENSIONS],
        "dimension string",
    )
    return (
        union_by_name([fact_keys_df, *dim_key_dfs, dim_names_df])
        .groupBy("dimension", "member")
        .agg(
            F.expr("count(fact) AS facts"),
            F.expr("sum(points) AS points"),
            F.expr("count_if(known) > 0 AS known"),
        )
        .groupBy("dimension")
        .agg(
            F.expr("sum(if(member IS NULL, facts, 0)) AS null_rows"),
            F.expr("sum(if(member IS NULL OR known, 0, facts)) AS orphan_rows"),
            F.expr("count_if(member IS NOT NULL AND NOT known) AS orphan_keys"),
            F.expr("sum(if(known, facts, 0)) AS matched_rows"),
            F.expr("coalesce(sum(points) FILTER (WHERE NOT known), 0D) AS lost_points"),
            F.expr("count_if(known AND facts = 0) AS unused_members"),
        )
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(F.expr("count(*) AS copies"))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Compute ``distinct_rows`` for a full table with bounded memory per task.

    Map-side aggregation would hold a task's entire input in memory, so it is used only for frequent rows. The rest
    are first repartitioned across enough tasks. The sampling that detects frequent rows does not affect the counts.
    """
    row_count = df.count()
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / _ROWS_PER_TASK),
    )
    hashed_df = df.withColumn("_hash", F.hash(*df.columns))
    sample_counts = (
        hashed_df.sample(_DRAWN / max(row_count, _DRAWN), seed=0)
        .groupBy("_hash")
        .count()
    )
    is_frequent = F.col("_hash").isin(
        [row[0] for row in sample_counts.where(f"count >= {_FREQUENT}").collect()]
    )
    splits = hashed_df.where(~is_frequent).repartition(
        num_partitions, "_hash"
    ), hashed_df.where(is_frequent)
    return union_by_name(distinct_rows(split_df).drop("_hash") for split_df in splits)


def find_key_collisions(facts: DataFrame) -> DataFrame:
    """Find duplicate performance keys and classify the cause: exact duplicates, a null key part, or a conflict."""
    duplicate_keys = facts.groupBy("performance_key").count().where("count > 1")
    return (
        distinct_rows(
            hide_partitioning(
                lookup_join(facts, duplicate_keys, ["performance_key"], "left_semi")
            )
        )
        .groupBy("performance_key")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("count(*) AS distinct_rows"),
            F.expr("""
                CASE WHEN count(*) = 1 THEN 'repeat'
                     WHEN bool_or(race_key IS NULL OR driver_key IS NULL OR team_key IS NULL) THEN 'missing_part'
                     ELSE 'conflict' END AS cause"""),
        )
    )
