"""Tests that streaming jobs match the batch result despite late data, replays and crashes."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gridstar.cli import main
from gridstar.plans import definitions
from gridstar.sources.csv_files import WRITE_OPTIONS
from gridstar.sources.manifest import InputFolder
from gridstar.sources.schemas import SCHEMAS
from gridstar.streaming.deliveries import quarantine_invalid_records
from gridstar.streaming.drivers import update_driver_dim
from gridstar.streaming.results import (
    load_results,
    update_monthly_points,
    update_race_times,
)
from gridstar.warehouse.keyed import KeyedTable
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    make_input_df,
    reopen_warehouse,
    collect_sorted_rows,
)

STATEMENTS = definitions.load(definitions.DEFINITIONS_DIR)
EARLY = "drop_date < '2020-01-05'"
LATE = "drop_date >= '2020-01-05'"


def write_delivery(df, delivery_dir: Path) -> str:
    """Write one delivery as CSV and return its parent, the stream's input directory."""
    df.write.options(**WRITE_OPTIONS).csv(str(delivery_dir))
    return str(delivery_dir.parent)


def run_and_crash_after_write(monkeypatch, job) -> None:
    """Run a job, simulating a crash after the table write but before the checkpoint commit."""
    original_add = KeyedTable._add

    def add_then_crash(*args):
        original_add(*args)
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patch.setattr(KeyedTable, "_add", add_then_crash)
        job()


@pytest.mark.parametrize(
    ("job", "source", "statement"),
    [
        (load_results, "race_results", "clean_results"),
        (update_race_times, "race_results", "absolute_race_times"),
        (update_driver_dim, "session_entries", "driver_dim"),
    ],
)
def test_streaming_job_matches_batch_result(
    spark, warehouse, tmp_path, awkward, monkeypatch, job, source, statement
):
    source_df = InputFolder(spark, awkward)[source]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    assert job(str(input_dir), warehouse).isEmpty()
    job(write_delivery(source_df.where(EARLY), input_dir / "early"), warehouse)
    write_delivery(source_df.where(LATE), input_dir / "late")
    shutil.copytree(input_dir / "late", input_dir / "late again")
    run_and_crash_after_write(monkeypatch, lambda: job(str(input_dir), warehouse))
    shutil.copytree(input_dir / "early", input_dir / "early again")
    assert_matches_sql(
        job(str(input_dir), reopen_warehouse(warehouse)).drop("first_row_no"),
        STATEMENTS[statement],
        awkward,
    )


def test_row_redelivered_with_later_date_is_deduplicated(spark, warehouse, tmp_path):
    for day, row_numbers in ((1, [5, 6]), (20, [5, 7])):
        delivery_df = make_input_df(
            spark,
            "race_results",
            [
                dict(row_no=row_no, drop_date=date(2020, 1, day))
                for row_no in row_numbers
            ],
        )
        stored_df = load_results(
            write_delivery(delivery_df, tmp_path / "inbox" / str(day)), warehouse
        )
    assert [
        (row_no, drop_date.day)
        for row_no, drop_date in collect_sorted_rows(stored_df["row_no", "drop_date"])
    ] == [(5, 1), (6, 1), (7, 20)]


def test_invalid_records_are_quarantined_and_can_be_resubmitted(
    spark, warehouse, tmp_path, awkward, monkeypatch
):
    def write_csv(file_name, *records):
        (input_dir / file_name).write_text(
            "\n".join([",".join(SCHEMAS["race_results"].names), *records, ""])
        )

    def make_record(row_no, grid="3", speed="181.25"):
        return f"{row_no},1,{row_no},7,{grid},1,2.5,50,1:30:00,4,{speed},2020-01-01"

    (input_dir := tmp_path / "inbox").mkdir()
    # The errors in these records are synthetic.
    malformed_record = make_record(4, speed="181,25")
    write_csv(
        "first.csv",
        make_record(1),
        make_record(2, grid="\\N"),
        make_record(3, grid="PL"),
        malformed_record,
        "5,1",
        make_record(""),
    )
    with pytest.raises(StreamingQueryException, match="grid cannot hold PL"):
        load_results(str(input_dir), warehouse)
    run_and_crash_after_write(
        monkeypatch,
        lambda: quarantine_invalid_records(str(input_dir), "race_results", warehouse),
    )
    stored_df = load_results(
        quarantine_invalid_records(str(input_dir), "race_results", warehouse), warehouse
    )
    assert collect_sorted_rows(stored_df["row_no", "grid"]) == [(1, 3), (2, None)]

    write_csv("mended.csv", make_record(3, grid="0"))
    main(
        [
            "--warehouse",
            str(warehouse.folder),
            "follow-results",
            awkward,
            str(input_dir),
        ]
    )
    assert collect_sorted_rows(warehouse.read("clean_results")["row_no", "grid"]) == [
        (1, 3),
        (2, None),
        (3, 0),
    ]
    assert collect_sorted_rows(warehouse.read("race_times").select("row_no")) == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(
        warehouse.read("constructor_points")["result_count", "points"]
    ) == [(3, 7.5)]
    quarantined_df = warehouse.read("race_results_unfit_records")
    expected = [
        ("3", "grid", None),
        ("4", "drop_date", malformed_record),
        ("5", "", "5,1"),
        (None, "row_no", None),
    ]
    assert_same_rows(
        collect_sorted_rows(quarantined_df["row_no", "failed_columns", "raw_record"]),
        expected,
    )
    assert {Path(row.source_file).name for row in quarantined_df.collect()} == {
        "first.csv"
    }


def test_late_arriving_winner_recomputes_race_times(spark, warehouse, tmp_path):
    def ingest_result(row_no, position, race_time):
        result = dict(
            row_no=row_no, race_id=1, finish_position=position, race_time=race_time
        )
        delivery_df = make_input_df(spark, "race_results", [result])
        race_times_df = update_race_times(
            write_delivery(delivery_df, tmp_path / "inbox" / str(row_no)), warehouse
        )
        return dict(
            collect_sorted_rows(race_times_df.select("row_no", "total_race_time"))
        )

    assert ingest_result(9, "2", "+5.5") == {9: None}
    assert ingest_result(5, "1", "1:30:00") == {5: "01:30:00.000", 9: "01:30:05.500"}
    assert ingest_result(3, "1", "1:20:00") == {
        3: "01:20:00.000",
        5: "01:30:00.000",
        9: "01:20:05.500",
    }


def test_later_rows_for_existing_drivers_do_not_rewrite_files(
    spark, warehouse, tmp_path
):
    def ingest_entries(delivery_name, *rows):
        input_dir = write_delivery(
            make_input_df(spark, "session_entries", rows),
            tmp_path / "inbox" / delivery_name,
        )
        return update_driver_dim(input_dir, warehouse)

    ingest_entries("first", dict(row_no=1), dict(row_no=2, driver_key="d"))
    files_before = list_data_files(tmp_path / "warehouse" / "driver_dim")
    drivers_df = ingest_entries(
        "second",
        dict(row_no=3, driver_name="A"),
        dict(row_no=4, driver_key="d", driver_name="B"),
    )
    assert collect_sorted_rows(drivers_df) == [("d", None, None, None, None, 2)]
    assert list_data_files(tmp_path / "warehouse" / "driver_dim") == files_before


def test_monthly_points_count_each_result_once_in_its_race_month(
    spark, warehouse, tmp_path, monkeypatch
):
    race_dates = [(1, "2019-03-31T23:30:00-07:00"), (1, "2019-08-01"), (2, "TBC")]
    races_df = make_input_df(
        spark,
        "races",
        [
            dict(race_id=race_id, race_date=race_date)
            for race_id, race_date in race_dates
        ],
    )

    def ingest_delivery(delivery_name, *results):
        rows = [
            dict(zip(("race_id", "driver_id", "points"), result), constructor_id=7)
            for result in results
        ]
        input_dir = write_delivery(
            make_input_df(spark, "race_results", rows),
            tmp_path / "inbox" / delivery_name,
        )
        return update_monthly_points(input_dir, races_df, reopen_warehouse(warehouse))

    ingest_delivery("first", (1, 1, 10.0), (1, 2, None), (2, 1, 3.0))
    run_and_crash_after_write(
        monkeypatch,
        lambda: ingest_delivery(
            "second", (1, 1, 10.0), (1, 1, 0.5), (1, 2, float("nan"))
        ),
    )
    totals_df = ingest_delivery("third", (1, 2, -0.0), (99, 1, 4.0))
    assert_same_rows(
        collect_sorted_rows(totals_df),
        [(7, date(2019, 3, 1), 3, 10.5), (7, None, 2, 7.0)],
    )
