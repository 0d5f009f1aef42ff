"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gridstar.sources.literals import create_literal_df
from gridstar.sources.schemas import LISTED_TEAMS, SCHEMAS
from gridstar.warehouse.tables import Warehouse

# Simulate large data: disable automatic broadcast joins and treat a few kilobytes as a large partition.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.files.openCostInBytes": "1k",
}


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples in a deterministic order."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so that rounding differences cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def run_sql(statement: str, input_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB statement against the Parquet inputs in a directory."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(statement)


def assert_matches_sql(df: DataFrame, statement: str, input_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB result."""
    expected = run_sql(statement, input_dir)
    duckdb_to_spark_types = {
        "VARCHAR": "string",
        "INTEGER": "int",
        "TIMESTAMP": "timestamp_ntz",
    }
    types = [
        duckdb_to_spark_types.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types)), (
        df.dtypes,
        expected.columns,
        types,
    )
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def make_records(table_name: str, rows: Iterable[dict]) -> list[dict]:
    """Expand partial rows to the full schema of an input table. Row numbers default to the input order."""
    rows_with_defaults = (
        {"row_no": row_no, "drop_date": date(2020, 1, 1), **row}
        for row_no, row in enumerate(rows, 1)
    )
    return [
        {column: row.get(column) for column in SCHEMAS[table_name].names}
        for row in rows_with_defaults
    ]


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return create_literal_df(
        spark,
        [list(row.values()) for row in make_records(table_name, rows)],
        SCHEMAS[table_name],
    )


def write_inputs(input_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty, or skipped if they are optional."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS.keys() - {LISTED_TEAMS} | tables.keys():
        table = pa.Table.from_pylist(
            make_records(name, tables.get(name, [])), to_arrow_schema(SCHEMAS[name])
        )
        pq.write_table(table, input_dir / f"{name}.parquet", row_group_size=2000)
    return str(input_dir)


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_metrics(df: DataFrame, operator_prefix: str, metric: str) -> list[int]:
    """Run a query and return the given metric for each operator whose name starts with the prefix."""

    def walk_plan(node) -> list[int]:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return walk_plan(
                node.plan() if name.endswith("QueryStage") else node.executedPlan()
            )
        node_metrics = (
            [node.metrics().apply(metric).value()]
            if name.startswith(operator_prefix)
            else []
        )
        return node_metrics + [
            value
            for i in range(children.size())
            for value in walk_plan(children.apply(i))
        ]

    df.collect()
    return walk_plan(df._jdf.queryExecution().executedPlan())


def collect_shuffles(df: DataFrame) -> list[tuple[set[str], int]]:
    """Run a query and return the column names and row count of each shuffle."""

    def walk_plan(node) -> list[tuple[set[str], int]]:
        name = node.nodeName()
        children = node.children()
        node_shuffles = []
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return walk_plan(
                node.plan() if name.endswith("QueryStage") else node.executedPlan()
            )
        if name == "Exchange":
            node_shuffles = [
                (
                    set(node.schema().fieldNames()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            ]
        return node_shuffles + [
            shuffle
            for i in range(children.size())
            for shuffle in walk_plan(children.apply(i))
        ]

    df.collect()
    return walk_plan(df._jdf.queryExecution().executedPlan())


class Stop(Exception):
    """Raised to simulate a job failure."""


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Simulate a new session: drop the warehouse's catalog entries, keep its files and reopen it."""
    for object_type in ("VIEW", "TABLE"):
        for entry in (
            warehouse.spark.sql(f"SHOW {object_type}S IN {warehouse.database}")
            .where("NOT isTemporary")
            .collect()
        ):
            warehouse.spark.sql(f"DROP {object_type} {warehouse.database}.{entry[1]}")
    return Warehouse(warehouse.spark, str(warehouse.folder), warehouse.database)


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))
