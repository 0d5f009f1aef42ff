"""Data quality audits of the raw inputs, the links between the feeds, and the stored star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.operators.joins import union_by_name
from gridstar.operators.profiling import infer_types
from gridstar.plans.model.dimensions import DRIVER, TEAM, VENUE
from gridstar.plans.model.star import Star
from gridstar.plans.quality import integrity, links
from gridstar.sources.manifest import InputFolder
from gridstar.warehouse.tables import Warehouse

# Inputs that store numbers and times as strings.
LOOSELY_TYPED_INPUTS = ("races", "race_results", "seasons", "race_sessions")

# Source columns that should be constant across all rows of a dimension member.
STABLE_ATTRIBUTES = {
    "driver": (DRIVER, ("driver_name", "driver_nationality")),
    "team": (TEAM, ("team_name", "team_nationality")),
    "venue": (VENUE, ("venue_name", "country", "venue_length", "laps")),
}


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the narrowest warehouse type for each raw column; one unparseable value keeps the column as text."""
    inputs = InputFolder(spark, folder)
    return infer_types({name: inputs[name] for name in LOOSELY_TYPED_INPUTS})


def dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find dimension members with conflicting source rows, which keep-first deduplication would hide."""
    inputs = InputFolder(spark, folder)
    return union_by_name(
        integrity.find_attribute_conflicts(
            inputs[dimension.source], dimension.key, attributes
        ).select(F.lit(label).alias("dimension"), "*")
        for label, (dimension, attributes) in STABLE_ATTRIBUTES.items()
    )


def star_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per dimension, the orphaned fact rows and points that an inner join would drop."""
    return integrity.check_referential_integrity(Star.in_folder(spark, folder))


def fact_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate performance keys in the stored facts, with the cause of each collision."""
    return integrity.find_key_collisions(InputFolder(spark, folder)["stored_facts"])


def fact_dedupe(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Drop the exact duplicates left by repeated loads, publish the facts, and read them back."""
    deduplicated = integrity.drop_duplicate_rows(
        InputFolder(spark, folder)["stored_facts"]
    )
    return (warehouse or Warehouse.empty(spark)).publish("repaired_facts", deduplicated)


def link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per championship, the join step at which entries fail to match a result or a team."""
    return links.summarize_link_outcomes(InputFolder(spark, folder))


def unlinked_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the results that never reach the fact table, with their points."""
    return links.find_unlinked_results(InputFolder(spark, folder))


def feed_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the feeds in a car's finish position, grid slot or lap count."""
    return links.find_field_mismatches(InputFolder(spark, folder))


def name_link_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Find the links that exact name matching misses because of case, accents, punctuation or word order."""
    return links.match_by_normalized_name(InputFolder(spark, folder))


def driver_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each driver key to a person, following reissued keys and ids transitively."""
    return links.resolve_driver_identities(InputFolder(spark, folder))
