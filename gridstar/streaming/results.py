"""Incremental jobs for the race results feed. Each job processes new files in ``inbox`` and returns its table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.functions.times import clock_time, truncate_to_month
from gridstar.operators.firsts import get_first_rows
from gridstar.operators.joins import union_by_name, lookup_join
from gridstar.plans.model.results import (
    RACE_TIME_COLUMNS,
    clean,
    parse_race_times,
    resolve_time_gaps,
)
from gridstar.sources.schemas import DAY, NUMBER, WHOLE, columns
from gridstar.storage import Scratch
from gridstar.streaming.deliveries import (
    Inbox,
    append_new_rows,
    read_deliveries,
    run_available_now,
    use_rocksdb_state_store,
)
from gridstar.warehouse.keyed import KeyedTable
from gridstar.warehouse.tables import Warehouse

_MONTHLY_TOTALS_SCHEMA = columns(
    constructor_id=WHOLE,
    month_start=DAY,
    result_count=WHOLE,
    points=NUMBER,
    batch_no=WHOLE,
)


def load_results(inbox: Inbox, warehouse: Warehouse) -> DataFrame:
    """Clean the delivered results and append each ``row_no`` exactly once."""
    table = KeyedTable(warehouse, "clean_results", ["row_no"])
    results_df = clean(read_deliveries(warehouse.spark, inbox, "race_results"))
    table.ensure(results_df.schema)
    run_available_now(
        results_df,
        warehouse,
        table.name,
        lambda batch_df, _: append_new_rows(table, batch_df),
    )
    return table.read()


def daily_totals(cleaned_df: DataFrame) -> DataFrame:
    """Count rows, rows with a failed conversion and distinct races, and sum points, for each ``drop_date``."""
    return cleaned_df.groupBy("drop_date").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(failed_columns != '') AS failed_rows"),
        F.expr("count(DISTINCT race_id) AS race_count"),
        F.expr("sum(points) AS points"),
    )


def update_race_times(inbox: Inbox, warehouse: Warehouse) -> DataFrame:
    """Update absolute race times. Time gaps are stored unresolved and recomputed when the winner's result arrives."""
    table = KeyedTable(warehouse, "race_times", ["race_id"])
    times_df = parse_race_times(read_deliveries(warehouse.spark, inbox, "race_results"))
    table.ensure(resolve_time_gaps(times_df).schema)

    def recompute_races(batch_df: DataFrame, _: int) -> None:
        with Scratch(warehouse.spark) as scratch:
            new_df = scratch.keep(batch_df)
            existing_df = table.rows_for(new_df.select("race_id").distinct())
            table.merge(
                resolve_time_gaps(
                    existing_df.select(*new_df.columns).union(new_df).distinct()
                )
            )

    run_available_now(times_df, warehouse, table.name, recompute_races)
    return table.read().select(*RACE_TIME_COLUMNS)


def update_monthly_points(
    inbox: Inbox, races_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Update each constructor's points per race month. Redelivered results are deduplicated, however late they are.

    The streaming state tracks the results already seen, so each batch adds only new results to the stored totals.
    """
    keys = ["constructor_id", "month_start"]
    table = KeyedTable(warehouse, "constructor_points", keys)
    table.ensure(_MONTHLY_TOTALS_SCHEMA)
    race_months_df = get_first_rows(
        races_df, ["race_id"], "row_no", ["race_date"]
    ).select(
        "race_id",
        truncate_to_month(clock_time(F.col("race_date"))).alias("month_start"),
    )
    # Deduplicate with an aggregation, because dropDuplicates would shuffle all copies of a result to one task.
    deduplicated_df = (
        read_deliveries(warehouse.spark, inbox, "race_results")
        .withColumns(
            {
                "points": F.expr("coalesce(nanvl(points, NULL), 0D) + 0D"),
                "batch_time": F.current_timestamp(),
            }
        )
        .groupBy("race_id", "driver_id", "constructor_id", "points")
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
    )

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        race_totals_df = (
            batch_df.where("is_new")
            .groupBy("race_id", "constructor_id")
            .agg(F.expr("count(*) AS results"), F.expr("sum(points) AS points"))
        )
        monthly_totals_df = (
            lookup_join(race_totals_df, race_months_df, ["race_id"])
            .groupBy(*keys)
            .agg(
                F.expr("sum(results) AS result_count"), F.expr("sum(points) AS points")
            )
        )
        with Scratch(warehouse.spark) as scratch:
            increments_df = scratch.keep(monthly_totals_df)
            table.merge(
                _merge_batch_totals(
                    table.rows_for(increments_df.select(*keys)),
                    increments_df,
                    keys,
                    batch_id,
                )
            )

    with use_rocksdb_state_store(warehouse.spark):
        run_available_now(
            deduplicated_df, warehouse, table.name, upsert_totals, mode="update"
        )
    return table.read().drop("batch_no")


def _merge_batch_totals(
    existing_df: DataFrame, increments_df: DataFrame, keys: list[str], batch_id: int
) -> DataFrame:
    """Add a batch's totals to the stored totals idempotently.

    A stored total whose ``batch_no`` equals ``batch_id`` already includes the batch and is left unchanged.
    """
    total_exprs = (
        F.expr(
            f"coalesce(max({name}) FILTER (WHERE batch_no = {batch_id}), sum({name})) AS {name}"
        )
        for name in ("result_count", "points")
    )
    return (
        union_by_name([existing_df, increments_df])
        .groupBy(*keys)
        .agg(*total_exprs, F.expr(f"{batch_id}L AS batch_no"))
    )
