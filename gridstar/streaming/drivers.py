"""Incremental updates to the driver dimension from the session entries feed."""

from pyspark.sql import DataFrame

from gridstar.operators.firsts import deduplicate_rows, get_first_rows
from gridstar.operators.joins import lookup_join
from gridstar.plans.model.dimensions import DRIVER
from gridstar.storage import Scratch
from gridstar.streaming.deliveries import Inbox, read_deliveries, run_available_now
from gridstar.warehouse.keyed import KeyedTable
from gridstar.warehouse.tables import Warehouse


def update_driver_dim(inbox: Inbox, warehouse: Warehouse) -> DataFrame:
    """Upsert each driver's row with the lowest ``row_no`` so far, and return the dimension."""
    table = KeyedTable(warehouse, DRIVER.name, [DRIVER.key])
    columns = [DRIVER.key, *DRIVER.attributes]
    entries_df = read_deliveries(warehouse.spark, inbox, "session_entries").selectExpr(
        *columns, "row_no AS first_row_no"
    )
    table.ensure(entries_df.schema)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = deduplicate_rows(batch_df, columns, "first_row_no")
        with Scratch(warehouse.spark) as scratch:
            first_rows_df = scratch.keep(
                get_first_rows(
                    batch_df,
                    table.keys,
                    "first_row_no",
                    [*DRIVER.attributes, "first_row_no"],
                )
            )
            existing_df = table.rows_for(first_rows_df.select(DRIVER.key)).selectExpr(
                DRIVER.key, "first_row_no AS stored_no"
            )
            joined_df = lookup_join(
                first_rows_df, existing_df, table.keys, null_safe=True
            )
            # Existing drivers reappear in every delivery, so write only new or changed rows.
            table.merge(
                joined_df.where("stored_no IS NULL OR first_row_no < stored_no").drop(
                    "stored_no"
                )
            )

    run_available_now(entries_df, warehouse, table.name, upsert_batch)
    # An all-null row stays in the table because it must still take precedence over later rows with a null key.
    return table.read().dropna(how="all", subset=columns)
