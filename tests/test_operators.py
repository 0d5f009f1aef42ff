"""Tests for the generic DataFrame operators against brute-force reference implementations."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridstar.functions.values import to_whole_number
from gridstar.operators import joins
from gridstar.operators.cleaning import (
    cast_to_warehouse_types,
    convert_columns,
    convert_columns_if_all_valid,
)
from gridstar.operators.components import connected_components
from gridstar.operators.firsts import get_first_rows, get_first_non_null_values
from gridstar.operators.intervals import interval_first_match
from gridstar.operators.ordering import number_rows
from gridstar.operators.profiling import infer_types
from gridstar.session import settings
from gridstar.sources.literals import create_literal_df
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    get_executed_plan,
    collect_plan_metrics,
    collect_sorted_rows,
)


def test_interval_first_match_equals_naive_range_join(spark):
    rng = random.Random(0)
    # Timestamps near powers of two exercise the bin boundaries at every level.
    offsets = [
        rng.choice([-1, 1]) * 2 ** rng.randint(0, 35) + rng.randint(-2, 2)
        for _ in range(150)
    ]
    timestamps = [
        datetime(1970, 1, 1) + timedelta(seconds=offset) for offset in offsets
    ]

    def pick_timestamp():
        return rng.choice([*timestamps, None])

    points = [
        (rng.choice(["a", "a", "b", None]), pick_timestamp(), i, -i)
        for i in rng.sample(range(9999), 600)
    ]
    intervals = [
        (i, rng.choice(["a", "a", "c", None]), pick_timestamp(), pick_timestamp())
        for i in range(900)
    ]
    intervals += [(900 + i, "a", ts, ts) for i, ts in enumerate(timestamps)]
    expected = []
    for interval_id, key, start, end in intervals:
        candidates = [
            (ts, order)
            for point_key, ts, order, _ in points
            if point_key == key and None not in (key, ts, start, end)
        ]
        matches = [order for ts, order in candidates if start <= ts <= end]
        expected.append(
            (
                interval_id,
                key,
                start,
                end,
                -min(matches) if matches else None,
                len(matches),
            )
        )
    matched_df = interval_first_match(
        create_literal_df(
            spark,
            intervals,
            "no int, key string, opens timestamp_ntz, closes timestamp_ntz",
        ),
        create_literal_df(
            spark, points, "key string, held timestamp_ntz, place int, id int"
        ),
        ["key"],
        start="opens",
        end="closes",
        at="held",
        order_by="place",
        value="id",
    )
    assert_same_rows(collect_sorted_rows(matched_df), expected)


def test_first_rows_keep_nulls_and_first_non_null_values_skip_them(spark):
    data = [
        ("a", 2, "x"),
        ("a", 1, None),
        ("a", 3, "w"),
        (None, 5, "z"),
        (None, 4, "y"),
        ("b", 6, None),
    ]
    df = create_literal_df(spark, data, "key string, no int, value string").repartition(
        3
    )
    assert dict(collect_sorted_rows(get_first_rows(df, ["key"], "no", ["value"]))) == {
        "a": None,
        "b": None,
        None: "y",
    }
    assert dict(
        collect_sorted_rows(get_first_non_null_values(df, ["key"], ["no"], "value"))
    ) == {"a": "x", "b": None, None: "y"}


@pytest.mark.parametrize("within", [[], ["team"]])
def test_row_numbers_are_consecutive_across_partitions(spark, within):
    team_expr = "if(id % 2 = 0, NULL, id % 7) AS team"
    speed_expr = "nullif(hash(id) % 9, 0) AS speed"
    df = spark.range(3000).selectExpr("id", team_expr, speed_expr)
    order_by = [F.desc_nulls_last("speed"), "id"]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = number_rows(df, "no", order_by, within)
    assert len(numbered_df.inputFiles()) == 8
    expected_df = df.withColumn(
        "no", F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(expected_df)


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-5000, 5000), 900)
    chain_nodes = nodes[:300]
    star_nodes = nodes[300:600]
    random_nodes = nodes[600:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((max(star_nodes), node) for node in star_nodes),
    ]
    edges += [tuple(rng.choices(random_nodes, k=2)) for _ in range(160)] * 2
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    assert_same_rows(
        collect_sorted_rows(actual_df),
        [
            (node, min(members))
            for node, members in components.items()
            if min(members) < node
        ],
    )


def test_lookup_join_matches_null_keys_only_when_null_safe(spark):
    df = create_literal_df(spark, [("a",), (None,)], "key string")
    lookup_df = create_literal_df(spark, [("a", 1), (None, 2)], "key string, value int")
    assert dict(collect_sorted_rows(joins.lookup_join(df, lookup_df, ["key"]))) == {
        "a": 1,
        None: None,
    }
    assert dict(
        collect_sorted_rows(joins.lookup_join(df, lookup_df, ["key"], null_safe=True))
    ) == {"a": 1, None: 2}


def test_left_join_distributes_duplicate_right_rows_of_hot_key_without_changing_result(
    spark,
):
    left_df = spark.range(40).selectExpr("nullif(id % 20, 19) AS key", "id")
    right_df = spark.range(100_050, numPartitions=8).selectExpr(
        "if(id < 100000, 0, nullif(id % 15, 3)) AS key", "7 AS v"
    )
    with settings(
        spark,
        LARGE_DATA_SETTINGS | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"},
    ):
        joined_df = joins.left_join(left_df, right_df, ["key"])
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            left_df.join(right_df, "key", "left")
        )
        rows_per_task = (
            joined_df.withColumn("task", F.spark_partition_id())
            .toPandas()
            .task.value_counts()
        )
    assert rows_per_task.max() < rows_per_task.sum() / 3


def test_left_join_branches_reuse_one_shuffle_of_left_side(spark):
    left_df, right_df = (
        spark.range(size).selectExpr("nullif(id % 9, 0) AS key", f"id AS of_{size}")
        for size in (777, 5)
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert (
            collect_plan_metrics(
                joins.left_join(left_df, right_df, ["key"]),
                "Exchange",
                "shuffleRecordsWritten",
            ).count(777)
            == 1
        )


def test_skew_join_requires_reshuffling_aggregated_table(spark):
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 99) AS key", "id"
    )
    counts_df = df.groupBy("key").count()
    with settings(spark, LARGE_DATA_SETTINGS):
        assert "skew=true" in get_executed_plan(
            joins.lookup_join(df, counts_df, ["key"])
        )
        assert "skew=true" not in get_executed_plan(df.join(counts_df, "key", "left"))


def test_prefilter_has_no_false_negatives_even_when_undersized(spark, monkeypatch):
    df = spark.range(5000)
    keys_df = spark.range(0, 5000, 50)
    assert collect_sorted_rows(
        joins.prefilter_by_key(df, keys_df, ["id"])
    ) == collect_sorted_rows(keys_df)
    monkeypatch.setattr(joins, "_SIEVE_WORDS", 2)
    assert (
        set(collect_sorted_rows(keys_df))
        < set(collect_sorted_rows(joins.prefilter_by_key(df, keys_df, ["id"])))
        < set(collect_sorted_rows(df))
    )


def test_per_value_and_all_or_nothing_column_conversion(spark):
    df = create_literal_df(
        spark, [("1.0", "1"), ("14.5", "\\N")], "points string, laps string"
    )
    converters = dict.fromkeys(["points", "laps", "absent"], to_whole_number)
    assert collect_sorted_rows(convert_columns(df, converters)) == [
        (1, 1),
        (None, None),
    ]
    assert collect_sorted_rows(convert_columns_if_all_valid(df, converters)) == [
        ("1.0", 1),
        ("14.5", None),
    ]


def test_single_nonconforming_value_widens_inferred_type(spark):
    data = [
        ("1", "1", "2020-01-01", "1", "\\N", None),
        ("2.0", "2.5", "", "x", None, None),
    ]
    df = create_literal_df(
        spark, data, "a string, b string, c string, d string, e string, f date"
    )
    inferred_types = dict(
        collect_sorted_rows(
            infer_types({"t": df}).select("column_name", "warehouse_type")
        )
    )
    assert inferred_types == dict(
        a="bigint", b="double", c="timestamp", d="string", e="string", f="timestamp"
    )


def test_columns_are_cast_to_one_of_four_warehouse_types(spark):
    data = [(1, 0.5, date(2018, 11, 4), True, Decimal("1.50"))]
    conformed_df = cast_to_warehouse_types(
        create_literal_df(
            spark, data, "a int, b float, c date, d boolean, `e.f` decimal(3, 2)"
        )
    )
    assert [dtype for _, dtype in conformed_df.dtypes] == [
        "bigint",
        "double",
        "timestamp_ntz",
        "string",
        "string",
    ]
    assert collect_sorted_rows(conformed_df) == [
        (1, 0.5, datetime(2018, 11, 4), "true", "1.50")
    ]


@pytest.mark.parametrize(("copies", "is_split"), [(2, False), (2000, True)])
def test_left_join_stored_splits_join_only_if_right_side_has_hot_key(
    spark, copies, is_split
):
    left_df = spark.range(12).selectExpr(
        "id", "nullif(id % 4, 3) AS race", "nullif(id % 3, 2) AS car"
    )
    right_df = spark.range(5000).selectExpr(
        "nullif(id div 4990, 1) AS race", f"if(id < {copies}, 0, id) AS car", "7 AS v"
    )
    joined_df, expected_df = (
        join(left_df, right_df, ["race", "car"])
        for join in (joins.left_join_stored, joins.left_join)
    )
    assert joined_df.columns == expected_df.columns and collect_sorted_rows(
        joined_df
    ) == collect_sorted_rows(expected_df)
    assert ("Union" in get_executed_plan(joined_df)) == is_split
