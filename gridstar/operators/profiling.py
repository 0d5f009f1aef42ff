"""Column-level table profiling. Each profile takes one or two scans."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.functions.values import quoted, nullify_markers
from gridstar.operators.cleaning import CONVERTERS, Converter, warehouse_type
from gridstar.operators.joins import union_by_name
from gridstar.sources.literals import create_literal_df

Tables = Mapping[str, DataFrame]

# Placeholder for values of non-string columns, where only null vs. non-null matters.
_NON_NULL_MARKER = "*"


def count_values(tables: Tables) -> DataFrame:
    """Return ``row_count``, non-null ``filled_count`` and exact ``distinct_count`` for each column.

    Row and non-null counts are computed separately, so the distinct count shuffles only one string per value.
    """
    stats_dfs = [
        _unpivot_tables(tables, exact_text)
        .where("cell IS NOT NULL")
        .selectExpr("concat(column_no, ':', cell) AS value")
        .distinct()
        .groupBy(F.expr("int(substring_index(value, ':', 1)) AS column_no"))
        .agg(F.expr("count(*) AS distinct_count"))
    ]
    column_offset = 0
    for df in tables.values():
        non_null_counts_sql = ", ".join(f"count({quoted(name)})" for name in df.columns)
        counts_df = df.selectExpr(
            "count(*) AS row_count", f"array({non_null_counts_sql}) AS filled"
        )
        exploded_df = counts_df.selectExpr(
            "row_count", "posexplode(filled) AS (place, filled_count)"
        )
        stats_dfs.append(
            exploded_df.selectExpr(
                f"place + {column_offset} AS column_no", "row_count", "filled_count"
            )
        )
        column_offset += len(df.columns)
    totals = (
        F.sum(name).alias(name)
        for name in ("row_count", "filled_count", "distinct_count")
    )
    return _attach_column_names(
        tables, union_by_name(stats_dfs).groupBy("column_no").agg(*totals)
    ).drop("stored_type")


def profile_text_lengths(tables: Tables) -> DataFrame:
    """Return ``row_count``, ``filled_count`` (excluding null, NaN and '') and total ``text_length`` for each column."""
    stats_df = (
        _unpivot_tables(tables, _text_or_marker_sql)
        .groupBy("column_no")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(cell != '') AS filled_count"),
            F.expr("sum(length(cell)) AS text_length"),
        )
    )
    text_length = F.expr("if(stored_type = 'string', text_length, NULL)")
    return (
        _attach_column_names(tables, stats_df)
        .withColumn("text_length", text_length)
        .drop("stored_type")
    )


def infer_types(tables: Tables) -> DataFrame:
    """Count each column's values that parse as each type, and infer the narrowest ``warehouse_type`` valid for all."""
    cell = F.col("cell")
    string_value = F.when(cell != _NON_NULL_MARKER, cell)
    count_columns = {
        "bigint": "whole_count",
        "double": "number_count",
        "timestamp": "time_count",
    }
    stats_df = (
        _unpivot_tables(tables, _text_or_marker_sql)
        .groupBy("column_no")
        .agg(
            F.expr("count(*) AS row_count"),
            F.count(nullify_markers(cell)).alias("present_count"),
            *(
                F.count(CONVERTERS[dtype](string_value)).alias(name)
                for dtype, name in count_columns.items()
            ),
        )
    )
    when_clauses = " ".join(
        f"WHEN {name} = present_count THEN '{dtype}'"
        for dtype, name in count_columns.items()
    )
    return _attach_column_names(tables, stats_df).selectExpr(
        "table_name",
        "column_name",
        "row_count - present_count AS missing_count",
        "present_count",
        *(
            f"if(stored_type = 'string', {name}, NULL) AS {name}"
            for name in count_columns.values()
        ),
        f"CASE WHEN present_count = 0 THEN stored_type {when_clauses} ELSE stored_type END AS warehouse_type",
    )


def count_conversion_failures(
    tables: Tables, converters: Mapping[str, Mapping[str, Converter]]
) -> DataFrame:
    """Count non-missing values (``present_count``) and failed conversions (``failed_count``) per converted column."""

    def count_table_failures(table_name: str) -> DataFrame:
        column_stats = []
        for name, convert in converters[table_name].items():
            present_count = F.count(nullify_markers(F.col(name)))
            failed_count = present_count - F.count(convert(F.col(name)))
            column_stats.append(
                F.struct(F.lit(table_name), F.lit(name), present_count, failed_count)
            )
        return tables[table_name].select(F.inline(F.array(*column_stats)))

    return union_by_name(map(count_table_failures, converters)).toDF(
        "table_name", "column_name", "present_count", "failed_count"
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """For each column, count the rows where it is null and the rows where it is the only null.

    Rows are pre-aggregated by null pattern, so the many per-column sums run over few rows.
    """
    null_flags_sql = ", ".join(
        f"if({quoted(name)} IS NULL, '<{index}>', NULL)"
        for index, name in enumerate(df.columns)
    )
    null_patterns_df = df.groupBy(
        F.expr(f"concat_ws('', {null_flags_sql}) AS nulls")
    ).count()

    def count_if_sql(condition: str) -> str:
        return f"coalesce(sum(if({condition}, count, 0)), 0)"

    column_tags = [f"'<{index}>'" for index in range(len(df.columns))]
    totals_df = null_patterns_df.select(
        F.lit(df.columns).alias("column_name"),
        F.expr(
            f"array({', '.join(count_if_sql(f'contains(nulls, {tag})') for tag in column_tags)}) AS null_rows"
        ),
        F.expr(
            f"array({', '.join(count_if_sql(f'nulls = {tag}') for tag in column_tags)}) AS sole_cause_rows"
        ),
        F.expr(count_if_sql("true")).alias("total_rows"),
        F.expr(count_if_sql("nulls = ''")).alias("complete_rows"),
    )
    return totals_df.selectExpr(
        "inline(arrays_zip(column_name, null_rows, sole_cause_rows))",
        "total_rows",
        "complete_rows",
    )


def exact_text(column: str, stored_type: str) -> str:
    """Return SQL for an equality-preserving cast to string. Adding zero normalizes -0.0 to 0.0."""
    return f"string({column} + 0D)" if stored_type == "double" else f"string({column})"


def _text_or_marker_sql(column: str, stored_type: str) -> str:
    if stored_type == "string":
        return column
    return f"nvl2({f'nanvl({column}, NULL)' if stored_type == 'double' else column}, '{_NON_NULL_MARKER}', NULL)"


def _unpivot_tables(
    tables: Tables, to_string_sql: Callable[[str, str], str]
) -> DataFrame:
    """Unpivot all tables to one row per cell, with ``column_no`` numbered consecutively across tables."""
    unpivoted_dfs, column_offset = [], 0
    for df in tables.values():
        cells_sql = ", ".join(
            to_string_sql(quoted(field.name), warehouse_type(field.dataType))
            for field in df.schema
        )
        exploded_df = df.selectExpr(f"posexplode(array({cells_sql})) AS (place, cell)")
        unpivoted_dfs.append(
            exploded_df.selectExpr(f"place + {column_offset} AS column_no", "cell")
        )
        column_offset += len(df.columns)
    return union_by_name(unpivoted_dfs)


def _attach_column_names(tables: Tables, stats_df: DataFrame) -> DataFrame:
    """Replace ``column_no`` with the table name, column name and type. Columns of empty tables get zero counts."""
    fields = [
        (table_name, field) for table_name, df in tables.items() for field in df.schema
    ]
    metadata_df = create_literal_df(
        stats_df.sparkSession,
        [
            (i, table_name, field.name, warehouse_type(field.dataType))
            for i, (table_name, field) in enumerate(fields)
        ],
        "column_no int, table_name string, column_name string, stored_type string",
    )
    return metadata_df.join(stats_df, "column_no", "left").fillna(0).drop("column_no")
