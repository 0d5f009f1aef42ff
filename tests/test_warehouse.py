"""Tests for table append, replace and merge, including across sessions and after a crash."""

from pathlib import Path

import pytest

from gridstar.sources.literals import create_literal_df
from gridstar.storage import Location, Scratch, materialize, releasing_scratch
from gridstar.warehouse import keyed
from gridstar.warehouse.keyed import KeyedTable
from gridstar.warehouse.plain import Partition, SchemaMismatch, Table
from gridstar.warehouse.tables import Warehouse
from tests.support import (
    Stop,
    assert_same_rows,
    list_data_files,
    collect_plan_metrics,
    reopen_warehouse,
    collect_sorted_rows,
)


def laps(spark, *rows):
    return create_literal_df(spark, rows, "race string, laps bigint")


def by_race(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, "laps", ["race"])


def test_append_duplicates_rows_and_replace_overwrites_them(spark, warehouse):
    df = laps(spark, ("a", 1), (None, 2))
    by_race(warehouse).append(df)
    assert collect_sorted_rows(
        by_race(reopen_warehouse(warehouse)).append(df.select("laps", "race"))
    ) == collect_sorted_rows(df)
    assert collect_sorted_rows(warehouse.read("laps")) == collect_sorted_rows(
        df.union(df)
    )
    by_race(warehouse).replace(df)
    assert collect_sorted_rows(
        reopen_warehouse(warehouse).read("laps")
    ) == collect_sorted_rows(df)


def test_read_snapshot_is_unaffected_by_later_appends_and_merges(spark, warehouse):
    table = by_race(warehouse)
    table.replace(laps(spark, ("a", 1)))
    snapshot_df = table.read()
    table.append(laps(spark, ("b", 2)))
    table.merge(laps(spark, ("a", 3)))
    assert collect_sorted_rows(table.read()) == [
        ("a", 3),
        ("b", 2),
    ] and collect_sorted_rows(snapshot_df) == [("a", 1)]


def test_tables_are_registered_in_sql_catalog(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "a warehouse's folder"), "named").publish(
        "laps", laps(spark, ("a", 1))
    )
    assert collect_sorted_rows(spark.sql("SELECT * FROM named.laps")) == [("a", 1)]
    assert list_data_files(tmp_path / "a warehouse's folder" / "laps")
    with pytest.raises(ValueError, match="named"):
        Warehouse(spark, str(tmp_path / "another"), "named")


def test_write_with_mismatched_schema_is_rejected(spark, warehouse):
    table = by_race(warehouse)
    df = laps(spark, ("a", 1))
    table.append(df)
    for select_exprs in (
        ["race"],
        ["race", "double(laps) AS laps"],
        ["*", "1 AS laps2"],
    ):
        for write in (table.append, table.replace, table.merge):
            with pytest.raises(SchemaMismatch, match="laps"):
                write(df.selectExpr(*select_exprs))
    with pytest.raises(SchemaMismatch, match="keys"):
        reopen_warehouse(warehouse).publish("laps", df)
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    with pytest.raises(LookupError, match="absent"):
        warehouse.read("absent")


def make_laps_df(spark, start: int, stop: int, laps: int = 0, files: int = 1):
    return spark.range(start, stop, numPartitions=files).selectExpr(
        "md5(string(id)) AS race", f"{laps}L AS laps"
    )


def test_merge_replaces_all_rows_per_key_in_dataframe_and_sql_reads(spark, warehouse):
    table = by_race(warehouse)
    table.merge(laps(spark, ("old", 1), ("old", 1), (None, 0)))
    table.merge(laps(spark, ("a", 2), ("a", 3), ("b", 4), (None, 5)))
    table.append(laps(spark, ("b", 8)))
    expected = [
        ("old", 1),
        ("old", 1),
        ("a", 6),
        ("b", 4),
        ("b", 8),
        (None, 5),
        ("c", 7),
        ("c", 7),
    ]
    for updates_df in [laps(spark, ("a", 6), ("c", 7), ("c", 7))] * 2 + [laps(spark)]:
        table.merge(updates_df)
        assert_same_rows(
            collect_sorted_rows(reopen_warehouse(warehouse).read("laps")), expected
        )
        assert_same_rows(
            collect_sorted_rows(spark.sql(f"SELECT * FROM {table.identifier}")),
            expected,
        )
    lookup_keys_df = laps(spark, ("a", 0), (None, 0), ("absent", 0)).select("race")
    assert_same_rows(
        collect_sorted_rows(table.rows_for(lookup_keys_df)), [("a", 6), (None, 5)]
    )


def test_large_merge_writes_only_upserted_rows(spark, warehouse, tmp_path):
    table = by_race(warehouse)
    table.replace(make_laps_df(spark, 0, 8000, files=8))
    files_before = list_data_files(tmp_path)
    table.merge(make_laps_df(spark, 0, 8000, laps=1).where("race < '2'"))
    added_df = spark.read.parquet(*map(str, list_data_files(tmp_path) - files_before))
    assert (
        files_before < list_data_files(tmp_path)
        and 900 < added_df.count() == table.read().where("laps = 1").count()
    )
    assert table.read().count() == 8000


def test_key_lookup_scan_stays_bounded_as_table_grows(spark, warehouse):
    table, rows_scanned = by_race(warehouse), []
    for row_count in (4000, 32_000):
        table.replace(make_laps_df(spark, 0, row_count, files=row_count // 200))
        table.compact(file_bytes=40_000)
        matched_df = table.rows_for(make_laps_df(spark, 7, 8).select("race"))
        rows_scanned.append(
            sum(collect_plan_metrics(matched_df, "Scan parquet", "numOutputRows"))
        )
        assert matched_df.count() == 1
    assert rows_scanned[1] < 2 * rows_scanned[0] < 4000


@pytest.mark.parametrize("moved", [False, True])
def test_interrupted_merge_is_atomic(spark, warehouse, monkeypatch, moved):
    by_race(warehouse).append(laps(spark, ("a", 1), ("b", 2)))
    original_move_to = Location.move_to

    def failing_move_to(staged, target):
        if moved:
            original_move_to(staged, target)
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Location, "move_to", failing_move_to)
        patch.setattr(Scratch, "__exit__", lambda *_: None)
        by_race(warehouse).merge(laps(spark, ("a", 3)))
    assert collect_sorted_rows(reopen_warehouse(warehouse).read("laps")) == [
        ("a", 3 if moved else 1),
        ("b", 2),
    ]
    by_race(warehouse).merge(laps(spark, ("a", 3)))
    assert collect_sorted_rows(warehouse.read("laps")) == [("a", 3), ("b", 2)]


@pytest.mark.parametrize("make", [by_race, lambda warehouse: Table(warehouse, "laps")])
def test_failed_replace_preserves_existing_data(spark, warehouse, make):
    table = make(warehouse)
    table.replace(laps(spark, ("a", 1)))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(99).selectExpr(
                "'b' AS race", "if(id = 98, raise_error('broken'), id) AS laps"
            )
        )
    table.replace(
        reopen_warehouse(warehouse).read("laps").selectExpr("race", "laps + 1 AS laps")
    )
    assert collect_sorted_rows(table.read()) == [("a", 2)]
    table.replace(laps(spark))
    assert reopen_warehouse(warehouse).read("laps").isEmpty()


def test_interrupted_overwrite_is_recovered_from_staging_directory(
    spark, warehouse, tmp_path
):
    warehouse.publish("laps", laps(spark, ("a", 1)))
    table_dir = tmp_path / "warehouse" / "laps"
    (table_dir / ".spark-staging-killed").mkdir()
    (table_dir / "table_part=0").rename(
        table_dir / ".spark-staging-killed" / "table_part=0"
    )
    assert collect_sorted_rows(reopen_warehouse(warehouse).read("laps")) == [("a", 1)]


@pytest.mark.parametrize("steps", [0, 1, 2])
def test_compaction_skips_full_size_files_and_is_crash_safe(
    spark, warehouse, tmp_path, monkeypatch, steps
):
    monkeypatch.setattr(keyed, "FILE_BYTES", 14_000)
    table = by_race(warehouse)
    table.replace(make_laps_df(spark, 0, 4000, files=2))
    table.merge(make_laps_df(spark, 4000, 6000))
    full_size_file_names = {file.name for file in list_data_files(tmp_path)}
    for day in range(1, 7):
        table.merge(
            make_laps_df(spark, 6000 + 10 * day, 6030 + 10 * day, laps=day, files=3)
        )
    expected = collect_sorted_rows(table.read())
    file_count_before = table.file_count()
    original_overwrite = Partition.overwrite
    allowed_writes = iter(range(steps))

    def failing_overwrite(partition, df):
        if next(allowed_writes, None) is None:
            raise Stop
        original_overwrite(partition, df)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Partition, "overwrite", failing_overwrite)
        table.compact(file_bytes=50_000)
    assert collect_sorted_rows(reopen_warehouse(warehouse).read("laps")) == expected
    table.compact(file_bytes=50_000)
    compacted_files = list_data_files(tmp_path)
    table.compact(file_bytes=50_000)
    assert (
        compacted_files == list_data_files(tmp_path)
        and len(compacted_files) < file_count_before / 3
    )
    assert full_size_file_names < {file.name for file in compacted_files}
    assert (
        collect_sorted_rows(table.read())
        == expected
        == collect_sorted_rows(
            spark.read.parquet(*map(str, compacted_files)).select("race", "laps")
        )
    )
    table.merge(make_laps_df(spark, 5999, 6011, laps=9))
    assert table.read().count() == len(expected) + 10


def test_releasing_scratch_removes_materialized_data_and_temporary_warehouses(spark):
    with releasing_scratch(spark):
        file, *_ = (
            Path(uri.removeprefix("file:"))
            for uri in materialize(laps(spark, ("a", 1))).inputFiles()
        )
        temp_warehouse = Warehouse.empty(spark)
        by_race(temp_warehouse).append(laps(spark, ("a", 1)))
        assert file.exists()
    assert not file.exists() and not spark.catalog.databaseExists(
        temp_warehouse.database
    )


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    materialized_df = materialize(laps(spark, ("a", 1)))
    with Scratch(spark) as scratch:
        (scratch_dir,) = {
            Path(uri.removeprefix("file:")).parent
            for uri in scratch.keep(materialized_df).inputFiles()
        }
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        scratch_dir.is_relative_to(checkpoint_dir.removeprefix("file:"))
        and not scratch_dir.exists()
    )
    assert collect_sorted_rows(materialized_df) == [("a", 1)]
