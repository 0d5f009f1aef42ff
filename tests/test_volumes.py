"""Tests for shuffle counts, materialization counts and rows per task."""

import shutil

import numpy as np
import pytest

from gridstar.operators.profiling import count_values
from gridstar.plans import definitions
from gridstar.plans.finish import queries as finish
from gridstar.plans.loads import queries as loads
from gridstar.plans.loads.delivered_load import RESULT_FILES
from gridstar.plans.model import queries as model
from gridstar.plans.points import queries as points
from gridstar.plans.quality import integrity
from gridstar.session import settings
from gridstar.sources.csv_files import WRITE_OPTIONS
from gridstar.sources.manifest import InputFolder
from gridstar.storage import Scratch
from gridstar.streaming.drivers import update_driver_dim
from gridstar.warehouse.keyed import KeyedTable
from gridstar.warehouse.plain import Partition
from tests.awkward import generate_edge_case_inputs
from tests.support import (
    Stop,
    assert_matches_sql,
    get_executed_plan,
    make_input_df,
    collect_plan_metrics,
    collect_sorted_rows,
    collect_shuffles,
    write_inputs,
)

LARGE_ROW_COUNT = 20_000
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(scope="module")
def bulky(tmp_path_factory):
    """Inputs with many fact rows that match every dimension, plus many practice session entries."""
    tables = generate_edge_case_inputs(seed=1)
    join_keys = dict.fromkeys(
        ["race_key", "driver_key", "team_key", "venue_key", "season_key"], "bulk"
    )
    base_row = dict(
        join_keys,
        description="Race",
        team_name="Bulk",
        scheduled="2019-06-02",
        row_no=-1,
    )
    for name in ("seasons", "race_sessions", "race_venues", "race_teams"):
        tables[name].append(base_row)
    tables["stored_facts"] += [
        dict(base_row, performance_key="bulk", points=i) for i in range(LARGE_ROW_COUNT)
    ]
    tables["session_entries"] += [
        dict(base_row, event_key="practice", row_no=i)
        for i in range(-LARGE_ROW_COUNT, 0)
    ]
    return write_inputs(tmp_path_factory.mktemp("bulky"), **tables)


@pytest.fixture
def kept(monkeypatch):
    """Record the columns and row count of every materialized scratch table."""
    tables, original_keep = [], Scratch.keep

    def keep_and_record(scratch, df):
        materialized_df = original_keep(scratch, df)
        tables.append((materialized_df.columns, materialized_df.count()))
        return materialized_df

    monkeypatch.setattr(Scratch, "keep", keep_and_record)
    return tables


def count_large_shuffles(df) -> int:
    with settings(df.sparkSession, NO_BROADCAST_SETTINGS):
        return sum(
            row_count >= LARGE_ROW_COUNT
            for row_count in collect_plan_metrics(
                df, "Exchange", "shuffleRecordsWritten"
            )
        )


def capture_first_write(monkeypatch, target_class, method_name: str, job):
    """Abort a job at its first call to the given write method and return the DataFrame it passed."""

    def capture_and_abort(_, df):
        raise Stop(df)

    with monkeypatch.context() as patch, pytest.raises(Stop) as exc_info:
        patch.setattr(target_class, method_name, capture_and_abort)
        job()
    return exc_info.value.args[0]


def test_linked_entries_does_not_shuffle_practice_entries(spark, bulky):
    assert count_large_shuffles(model.linked_entries(spark, bulky)) == 0


@pytest.fixture
def revised(spark, warehouse):
    """A keyed table with many base keys and many merged keys, ten of each updated by a later merge."""
    table = KeyedTable(warehouse, "laps", ["race"])
    table.replace(
        spark.range(2 * LARGE_ROW_COUNT).selectExpr("id AS race", "0 AS version")
    )
    table.merge(
        spark.range(2 * LARGE_ROW_COUNT, 4 * LARGE_ROW_COUNT).selectExpr(
            "id AS race", "1 AS version"
        )
    )
    table.merge(
        spark.range(2 * LARGE_ROW_COUNT - 10, 2 * LARGE_ROW_COUNT + 10).selectExpr(
            "id AS race", "2 AS version"
        )
    )
    return table


def test_read_shuffles_only_merged_keys_and_superseded_rows(revised):
    version_counts_df = revised.read().groupBy("version").count()
    with settings(revised.spark, NO_BROADCAST_SETTINGS):
        assert dict(version_counts_df.collect()) == {
            0: 2 * LARGE_ROW_COUNT - 10,
            1: 2 * LARGE_ROW_COUNT - 10,
            2: 20,
        }
    assert (
        max(
            collect_plan_metrics(version_counts_df, "Exchange", "shuffleRecordsWritten")
        )
        <= 2 * LARGE_ROW_COUNT + 20
    )


def test_complete_case_loss_shuffles_facts_twice(spark, bulky):
    assert count_large_shuffles(finish.complete_case_loss(spark, bulky)) == 2


def test_complete_case_points_shuffles_facts_twice(spark, bulky):
    assert count_large_shuffles(points.complete_case_points(spark, bulky)) == 2


def test_compaction_shuffles_full_table_once(spark, revised, monkeypatch):
    compacted_df = capture_first_write(
        monkeypatch, Partition, "overwrite", lambda: revised.compact(file_bytes=100_000)
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert (
            sum(
                row_count >= 4 * LARGE_ROW_COUNT
                for row_count in collect_plan_metrics(
                    compacted_df, "Exchange", "shuffleRecordsWritten"
                )
            )
            == 1
        )


def test_star_join_shuffles_facts_twice(spark, bulky):
    assert count_large_shuffles(model.star_join(spark, bulky)) == 2


def test_analysis_report_shuffles_facts_twice(spark, bulky, warehouse, monkeypatch):
    joined_df = capture_first_write(
        monkeypatch,
        Scratch,
        "keep",
        lambda: loads.analysis_report(spark, bulky, warehouse),
    )
    assert count_large_shuffles(joined_df) == 2


def generate_random_series(*lengths: int) -> list[np.ndarray]:
    noise_series = (
        np.random.default_rng(seed).normal(size=length + 1)
        for seed, length in enumerate(lengths)
    )
    return [noise[1:] + 0.6 * noise[:-1] for noise in noise_series]


@pytest.mark.parametrize(("ids", "copies"), [((7, 3), 1), ((7, 7), 2)])
def test_delivered_records_are_materialized_once_unless_file_ids_are_duplicated(
    spark, kept, ids, copies
):
    content = "\n".join(
        [
            ",".join(RESULT_FILES.columns),
            *[",".join("1" * len(RESULT_FILES.columns))] * 2,
        ]
    ).encode()
    files = [
        dict(file_id=file_id, file_name=name, content=content)
        for file_id, name in zip(ids, "ab")
    ]
    with Scratch(spark) as scratch:
        records_df = RESULT_FILES.read(
            make_input_df(spark, "result_files", files), scratch
        ).rows
        numbered_rows = collect_sorted_rows(
            records_df["file_name", "record_no", "row_no"]
        )
    assert numbered_rows == [("a", 1, 1), ("a", 2, 2), ("b", 1, 3), ("b", 2, 4)]
    assert sum("cells" in columns for columns, _ in kept) == copies


def test_deduplication_limits_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(integrity, "_ROWS_PER_TASK", 1000)
    lap_expr = f"if(id < {LARGE_ROW_COUNT}, id div 2, NULL) AS lap"
    speed_expr = (
        "if(id % 4 < 2, double('NaN'), double(if(id % 2 = 0, '0.0', '-0.0'))) AS speed"
    )
    deduplicated_df = integrity.drop_duplicate_rows(
        spark.range(2 * LARGE_ROW_COUNT, numPartitions=2).selectExpr(
            lap_expr, speed_expr
        )
    )
    result_pdf = deduplicated_df.selectExpr(
        "copies", "spark_partition_id() AS task"
    ).toPandas()
    assert result_pdf.copies.value_counts().to_dict() == {
        2: LARGE_ROW_COUNT // 2,
        LARGE_ROW_COUNT // 2: 2,
    }
    assert result_pdf.task.value_counts().max() < 1000
    assert (
        sum(collect_plan_metrics(deduplicated_df, "Exchange", "shuffleRecordsWritten"))
        < LARGE_ROW_COUNT + 10
    )


def columns_in_large_shuffles(df) -> set[str]:
    with settings(df.sparkSession, NO_BROADCAST_SETTINGS):
        return {
            name
            for columns, row_count in collect_shuffles(df)
            if row_count >= LARGE_ROW_COUNT
            for name in columns
        }


def test_complete_case_points_does_not_shuffle_columns_used_only_in_null_checks(
    spark, bulky
):
    shuffled_columns = columns_in_large_shuffles(
        points.complete_case_points(spark, bulky)
    )
    assert "points" in shuffled_columns and not shuffled_columns & {
        "performance_key",
        "total_race_time",
        "status",
        "driver_name",
    }


@pytest.fixture(scope="module")
def many_seasons(tmp_path_factory):
    """Inputs with many fact rows that match every dimension, 100 per season."""
    base_row = dict(
        dict.fromkeys(["race_key", "driver_key", "team_key", "venue_key"], "bulk"),
        description="Race",
    )
    seasons = [
        dict(base_row, season_key=f"season {i}", performance_key="bulk")
        for i in range(LARGE_ROW_COUNT // 100)
    ]
    other_tables = dict.fromkeys(
        ["session_entries", "race_sessions", "race_venues", "race_teams"], [base_row]
    )
    return write_inputs(
        tmp_path_factory.mktemp("seasons"),
        seasons=seasons,
        stored_facts=seasons * 100,
        **other_tables,
    )


def test_star_join_shuffles_facts_once_without_season_skew(spark, many_seasons):
    joined_df = model.star_join(spark, many_seasons)
    assert (
        count_large_shuffles(joined_df) == 1
        and len(joined_df.collect()) == LARGE_ROW_COUNT
    )


def test_star_join_matches_sql_for_skewed_and_unskewed_seasons(
    spark, awkward, monkeypatch
):
    season_counts = (
        InputFolder(spark, awkward)["stored_facts"]
        .groupBy("season_key")
        .count()
        .collect()
    )
    monkeypatch.setattr(
        "gridstar.plans.model.star._FACTS_IN_A_SEASON",
        max(row_count for _, row_count in season_counts) * 2 // 3,
    )
    assert_matches_sql(
        model.star_join(spark, awkward),
        definitions.load(definitions.DEFINITIONS_DIR)["star_join"],
        awkward,
    )


def test_analysis_report_does_not_shuffle_columns_used_only_in_null_checks(
    spark, many_seasons, warehouse, monkeypatch
):
    joined_df = capture_first_write(
        monkeypatch,
        Scratch,
        "keep",
        lambda: loads.analysis_report(spark, many_seasons, warehouse),
    )
    shuffled_columns = columns_in_large_shuffles(joined_df)
    assert "final_position" in shuffled_columns and not shuffled_columns & {
        "performance_key",
        "driver_name",
    }


@pytest.fixture(scope="module")
def many_results(tmp_path_factory):
    """Inputs with many results, each for a distinct driver."""
    tables = generate_edge_case_inputs(seed=1)
    ids = range(-2 * LARGE_ROW_COUNT, -LARGE_ROW_COUNT)
    tables["drivers"] += [
        dict(driver_id=i, forename="Al", surname=f"No {i}") for i in ids
    ]
    tables["race_results"] += [
        dict(row_no=i, race_id=i // 20, driver_id=i, constructor_id=i) for i in ids
    ]
    return write_inputs(tmp_path_factory.mktemp("results"), **tables)


def capture_new_fact_shuffles(
    job, input_dir: str, warehouse, monkeypatch
) -> list[tuple[set[str], int]]:
    """Abort a job at its fact table write and return the shuffles that produce the new rows."""

    def capture_and_abort(_, df):
        raise Stop(collect_shuffles(df))

    for method_name in ("append", "merge"):
        monkeypatch.setattr(KeyedTable, method_name, capture_and_abort)
    with settings(warehouse.spark, NO_BROADCAST_SETTINGS), pytest.raises(
        Stop
    ) as exc_info:
        job(warehouse.spark, input_dir, warehouse)
    return exc_info.value.args[0]


def test_driver_dim_aggregates_entries_before_sorting(
    spark, bulky, warehouse, tmp_path, monkeypatch
):
    entries_df = InputFolder(spark, bulky)["session_entries"]
    plans = []
    original_keep = Scratch.keep
    entries_df.write.options(**WRITE_OPTIONS).csv(str(tmp_path / "inbox"))
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda scratch, df: plans.append(get_executed_plan(df))
        or original_keep(scratch, df),
    )
    streamed_df = update_driver_dim(str(tmp_path / "inbox"), warehouse)
    batch_df = model.driver_dim(spark, bulky)
    assert collect_sorted_rows(streamed_df.drop("first_row_no")) == collect_sorted_rows(
        batch_df
    )
    for plan in (plans[0], get_executed_plan(batch_df)):
        assert "HashAggregate" in plan[plan.rindex("Sort ") :]


@pytest.fixture(scope="module")
def many_races(tmp_path_factory):
    """Inputs with many races, each with a session, a weekend and a venue."""
    tables = generate_edge_case_inputs(seed=1)
    races = [
        dict(row_no=i, event_key=f"session {i}", race_key=str(i), description="Race")
        for i in range(-LARGE_ROW_COUNT, 0)
    ]
    for name in ("race_sessions", "season_races", "race_venues"):
        tables[name] += races
    return write_inputs(tmp_path_factory.mktemp("races"), **tables)


def test_profiling_shuffles_values_as_single_string_column(spark):
    df = spark.range(LARGE_ROW_COUNT).selectExpr(
        "id", "element_at(array('1:', '', NULL, ':1'), int(id % 4) + 1) AS text"
    )
    profile_df = count_values({"full": df, "empty": df.select("id").limit(0)})
    assert columns_in_large_shuffles(profile_df) == {"value"}
    expected_full = [
        ("full", "id", LARGE_ROW_COUNT, LARGE_ROW_COUNT, LARGE_ROW_COUNT),
        ("full", "text", LARGE_ROW_COUNT, LARGE_ROW_COUNT * 3 // 4, 3),
    ]
    assert collect_sorted_rows(profile_df) == [("empty", "id", 0, 0, 0), *expected_full]
