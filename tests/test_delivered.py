"""Tests for loading delivered CSV and Excel files. The malformed files and cells are synthetic."""

import csv
import io
from datetime import date

import pyarrow.parquet as pq
import pytest
from gridstar.plans.loads import queries
from gridstar.plans.loads.delivered_load import RESULT_FILES, REJECTED_FILES_TABLE
from tests.support import assert_same_rows, collect_sorted_rows, write_inputs
from tests.workbooks import make_text_row, write_workbook

HEADER = ",".join(RESULT_FILES.columns)


def make_numeric_row(race_key: str, start: str, end: str) -> str:
    return make_text_row(race_key, "s1").replace(
        "</row>", f"<c><v>{start}</v></c><c><f>C2+2</f><v>{end}</v></c></row>"
    )


@pytest.fixture
def deliveries(tmp_path):
    def build_workbook(*rows: str, properties: str = "") -> bytes:
        header = make_text_row("race_key", "season_key", "scheduled", "scheduled_end")
        write_workbook(
            tmp_path / "book.xlsx", header + "".join(rows), properties=properties
        )
        return (tmp_path / "book.xlsx").read_bytes()

    csv_files = {
        "b.csv": f'\ufeffnote,{HEADER}\r\n"two\r\nlines",7,1,5,PL,1,25,50,1:30:00,\\N,200\r\n\r\nx,7,2\r\n',
        "a.csv": f'{HEADER}\n7,2,5,2,2,"7,5",50.0,+1.5,"",\n\\N,2,5,2,2,1,50,,,,extra',
        "page.csv": "<html>Not found</html>",
        "cut.csv": f'{HEADER}\n7,3,5,3,3,1,50,"+2',
        "empty.csv": "",
    }
    valid_workbook = build_workbook(
        make_numeric_row("r1", "43625.624999", "43627"),
        "<row><c/></row>",
        make_text_row("r2", "", "43625", "TBC"),
    )
    date1904_workbook = build_workbook(
        make_numeric_row("r3", "42163", "-2000"),
        properties='<workbookPr date1904="1"/>',
    )
    workbooks = [valid_workbook, date1904_workbook, valid_workbook[:99], None]
    return write_inputs(
        tmp_path / "inputs",
        result_files=[
            dict(file_id=i, file_name=name, content=csv_files[name].encode())
            for i, name in enumerate(csv_files)
        ],
        schedule_workbooks=[
            dict(
                file_id=i,
                file_name="w.xlsx",
                series_code="A",
                drop_date=date(2020, 1, 9 - i),
                content=content,
            )
            for i, content in enumerate(workbooks)
        ],
        races=[dict(race_id=7, series_code="A", race_date="2019-06-10")],
        race_sessions=[dict(event_key="e", race_key="r1", description="Race")],
        constructors=[dict(constructor_id=5, constructor_name="Ours")],
        drivers=[
            dict(driver_id=1, surname="A", forename="a"),
            dict(driver_id=2, surname="B", forename="b"),
        ],
        session_entries=[
            dict(
                event_key="e",
                driver_key=name[0],
                driver_name=name,
                finish_position=position,
            )
            for position, name in enumerate(["A, a", "B, b"], 1)
        ],
    )


def test_records_are_numbered_in_delivery_order(spark, warehouse, deliveries):
    assert collect_sorted_rows(
        queries.file_order_numbering(spark, deliveries, warehouse)
    ) == [
        ("result_files", 1, 1, 1, "7", "2"),
        ("result_files", 2, 1, 2, "\\N", "2"),
        ("result_files", 3, 0, 1, "7", "1"),
        ("result_files", 4, 0, 2, "7", "2"),
        ("schedule_workbooks", 1, 1, 1, "r3", None),
        ("schedule_workbooks", 2, 0, 1, "r1", None),
        ("schedule_workbooks", 3, 0, 2, "r2", None),
    ]
    rejections = [
        (row[0][0], row[3], row[4].split()[0])
        for row in collect_sorted_rows(warehouse.read(REJECTED_FILES_TABLE))
    ]
    expected = [
        ("r", 2, "lacks"),
        ("r", 3, "unreadable:"),
        ("r", 4, "no"),
        ("s", 2, "unreadable:"),
        ("s", 3, "no"),
    ]
    assert_same_rows(rejections, expected)


def test_sample_result_file_numbering_matches_sequential_read(spark, sample):
    expected = []
    files = pq.read_table(f"{sample}/result_files.parquet").to_pylist()
    for file in sorted(
        files, key=lambda file: (file["drop_date"], file["file_name"], file["file_id"])
    ):
        reader = csv.DictReader(
            io.StringIO((file["content"] or b"").decode("utf-8-sig"), newline="")
        )
        if set(RESULT_FILES.columns) <= set(reader.fieldnames or ()):
            for record_number, record in enumerate(reader, 1):
                foreign_keys = record["race_id"] or None, record["driver_id"] or None
                expected.append(
                    (
                        "result_files",
                        len(expected) + 1,
                        file["file_id"],
                        record_number,
                        *foreign_keys,
                    )
                )
    actual_df = queries.file_order_numbering(spark, sample).where(
        "source_name = 'result_files'"
    )
    assert_same_rows(collect_sorted_rows(actual_df), expected)
