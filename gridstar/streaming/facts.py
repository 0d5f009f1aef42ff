"""Incremental updates to the fact table from the session entries and race results feeds."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gridstar.operators.joins import union_by_name, lookup_join
from gridstar.plans.model.facts import FactBuilder
from gridstar.plans.model.star import FACT_TABLE
from gridstar.session import run_concurrently
from gridstar.sources.schemas import FACT_SCHEMA, SCHEMAS, WHOLE
from gridstar.storage import Scratch
from gridstar.streaming.deliveries import (
    Inbox,
    read_deliveries,
    run_available_now,
    unseen_by_file,
    with_source_file,
)
from gridstar.warehouse.keyed import KeyedTable
from gridstar.warehouse.tables import Warehouse

# A fact with no race depends only on its entry, so it is keyed by that entry's row number.
_SINGLE_ENTRY_ROW_NO_COLUMN = "_lone_entry_row_no"


class DailyFactLoad:
    """Stores every delivered entry and result, and rebuilds facts only for the races affected by a delivery.

    A race's entries, results and winner can therefore arrive in any order and arbitrarily late.
    """

    def __init__(self, warehouse: Warehouse, builder: FactBuilder):
        self._warehouse = warehouse
        self._builder = builder
        self._entries = KeyedTable(warehouse, "delivered_entries", ["event_key"])
        self._results = KeyedTable(warehouse, "delivered_results", ["race_id"])
        self._facts = KeyedTable(
            warehouse, FACT_TABLE, ["race_key", _SINGLE_ENTRY_ROW_NO_COLUMN]
        )

    def run(self, entries_inbox: Inbox, results_inbox: Inbox) -> DataFrame:
        """Process new files from both inboxes and return the fact table."""
        spark = self._warehouse.spark
        self._entries.ensure(SCHEMAS["session_entries"])
        self._results.ensure(SCHEMAS["race_results"])
        self._facts.ensure(
            StructType([*FACT_SCHEMA, StructField(_SINGLE_ENTRY_ROW_NO_COLUMN, WHOLE)])
        )
        # Union the feeds into one stream so that they share a checkpoint and the fact table has a single writer.
        combined_df = union_by_name(
            [
                with_source_file(
                    read_deliveries(spark, entries_inbox, "session_entries")
                ).selectExpr("struct(*) AS entry"),
                with_source_file(
                    read_deliveries(spark, results_inbox, "race_results")
                ).selectExpr("struct(*) AS result"),
            ]
        )
        run_available_now(combined_df, self._warehouse, FACT_TABLE, self._apply)
        return self._facts.read()

    def _apply(self, batch_df: DataFrame, _: int) -> None:
        spark = self._warehouse.spark
        with Scratch(spark) as scratch:
            batch_df = scratch.keep(batch_df)
            entries_df, results_df = (
                batch_df.where(F.isnotnull(f"{feed}.row_no")).select(f"{feed}.*")
                for feed in batch_df.columns
            )
            entries_df, results_df = run_concurrently(
                spark,
                partial(unseen_by_file, self._entries, entries_df, scratch),
                partial(unseen_by_file, self._results, results_df, scratch),
            )
            # Write the facts before appending the source rows, so that a retried batch still treats those rows as new.
            self._facts.merge(self._rebuild(entries_df, results_df, scratch))
            run_concurrently(
                spark,
                partial(self._entries.append, entries_df),
                partial(self._results.append, results_df),
            )

    def _rebuild(
        self, new_entries_df: DataFrame, new_results_df: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Build facts for the affected races from all rows delivered so far, and for new entries with no race."""
        calendar_df = scratch.keep(
            self._touched_calendar(new_entries_df, new_results_df)
        )
        entries_df, results_df = run_concurrently(
            self._warehouse.spark,
            lambda: self._entries.rows_for(
                calendar_df.select("event_key").dropna(), exact=False
            ),
            lambda: self._results.rows_for(
                calendar_df.select("race_id").dropna(), exact=False
            ),
        )
        entries_df = union_by_name(
            [
                entries_df,
                new_entries_df.withColumn(_SINGLE_ENTRY_ROW_NO_COLUMN, F.col("row_no")),
            ]
        )
        builder = replace(self._builder, calendar=calendar_df)
        linked_df = (
            builder.link(
                entries_df,
                results_df.unionByName(new_results_df),
                scratch,
                _SINGLE_ENTRY_ROW_NO_COLUMN,
            )
            .where(f"race_key IS NOT NULL OR {_SINGLE_ENTRY_ROW_NO_COLUMN} IS NOT NULL")
            .withColumn(
                _SINGLE_ENTRY_ROW_NO_COLUMN,
                F.when(F.isnull("race_key"), F.col(_SINGLE_ENTRY_ROW_NO_COLUMN)),
            )
        )
        return builder.complete(linked_df, _SINGLE_ENTRY_ROW_NO_COLUMN)

    def _touched_calendar(
        self, entries_df: DataFrame, results_df: DataFrame
    ) -> DataFrame:
        """Return all calendar rows for the entries' sessions and for the races that any entry or result belongs to."""
        calendar_df = self._builder.calendar
        entry_sessions_df, result_sessions_df = (
            lookup_join(
                calendar_df, df.select(join_key).distinct(), [join_key], "left_semi"
            )
            for df, join_key in ((entries_df, "event_key"), (results_df, "race_id"))
        )
        race_keys_df = (
            union_by_name([entry_sessions_df, result_sessions_df])
            .select("race_key")
            .distinct()
        )
        return union_by_name(
            [
                lookup_join(calendar_df, race_keys_df, ["race_key"], "left_semi"),
                entry_sessions_df.where("race_key IS NULL"),
            ]
        )
