"""Tests for CSV, Excel and manifest sources. All invalid values and corrupt files are synthetic."""

import csv
import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridstar.plans.loads.results_ingest import (
    ACCEPTED_TABLE,
    QUARANTINE_TABLE,
    ingest_results,
)
from gridstar.plans.loads.source_audit import audit_manifest
from gridstar.session import settings
from gridstar.sources.csv_files import export_csv, read_csv
from gridstar.sources.delivered import _make_file_parser, make_workbook_parser
from gridstar.sources.literals import create_literal_df
from gridstar.sources.manifest import LoadIssues, InputFolder, Source, load_sources
from gridstar.sources.schemas import NUMBER, SCHEMAS, TEXT, WHOLE, SourceError, columns
from gridstar.sources.workbooks import (
    PROVENANCE_SCHEMA,
    _iter_record_batches,
    read_workbooks,
)
from gridstar.storage import Scratch
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import assert_same_rows, collect_sorted_rows
from tests.workbooks import make_text_row, write_workbook

NOTES_SCHEMA = columns(no=WHOLE, note=TEXT)
LONG_NOTE = "x" * 20_000
ROW_WITH_CELL_REFS = (
    '<row r="{0}"><c r="A{0}"><v>{0}</v></c><c r="B{0}" t="s"><v>0</v></c></row>'
)
ROW_WITHOUT_CELL_REFS = '<row><c><v>{0}</v></c><c t="s"><v>0</v></c></row>'


def test_sorted_csv_export_round_trips_edge_case_strings(spark, tmp_path):
    data = list(
        enumerate([*EDGE_CASE_STRINGS, None, '"', "a\\", "#x", " padded "] * 20)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        path = export_csv(
            create_literal_df(spark, data[::-1], NOTES_SCHEMA),
            str(tmp_path),
            "notes",
            ["no"],
        )
    assert_same_rows(collect_sorted_rows(read_csv(spark, path, NOTES_SCHEMA)), data)
    part_files = [
        list(csv.reader(file.open(newline="")))
        for file in sorted(Path(path).glob("part-*"))
    ]
    assert len(part_files) > 1 and all(
        lines[0] == ["no", "note"] for lines in part_files
    )
    assert [int(line[0]) for lines in part_files for line in lines[1:]] == list(
        range(len(data))
    )


def test_csv_export_overwrites_only_previous_exports(spark, tmp_path):
    for note in ("old", "new"):
        path = export_csv(
            create_literal_df(spark, [(1, note)], NOTES_SCHEMA),
            str(tmp_path),
            "notes",
            ["no"],
        )
    assert collect_sorted_rows(read_csv(spark, path)) == [(1, "new")]
    (Path(path) / "minutes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="minutes.txt"):
        export_csv(
            create_literal_df(spark, [], NOTES_SCHEMA), str(tmp_path), "notes", ["no"]
        )


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"\xef\xbb\xbfnote,extra,no\r\nx,y,1\r\n,,2")
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), NOTES_SCHEMA)) == [
        (1, "x"),
        (2, None),
    ]
    with pytest.raises(SourceError, match="lacks the columns laps"):
        read_csv(spark, str(tmp_path), columns(laps=WHOLE))
    (tmp_path / "b.csv").write_text("extra,note,no\ny,x,1\n")
    with pytest.raises(Exception, match=r"[ab]\.csv"):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA).collect()


def test_null_markers_apply_to_all_column_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text("no,note\n\\N,NA\n2,NAME\n")
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), NOTES_SCHEMA, missing=["NA", "\\N"])
    ) == [(2, "NAME"), (None, None)]
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), NOTES_SCHEMA)) == [
        (2, "NAME"),
        (None, "NA"),
    ]


@pytest.mark.parametrize("multi_line", [True, False])
def test_permissive_load_reports_issues_that_fail_strict_read(
    spark, tmp_path, multi_line
):
    lines = [
        "no,note",
        "pit,a",
        "2,b,surplus",
        "\\N,c",
        "4",
        *(f"{i},d" for i in range(900)),
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    schema = columns(row_no=WHOLE, no=WHOLE, note=TEXT)
    source = Source(
        "notes", str(tmp_path), "csv", schema, number_rows=True, multi_line=multi_line
    )
    issues = LoadIssues()
    with pytest.raises(SourceError, match="the column no cannot hold|MALFORMED"):
        source.read(spark)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}), Scratch(
        spark
    ) as scratch:
        expected = [
            (1, None, "a"),
            (2, None, "c"),
            *((i + 3, i, "d") for i in range(900)),
        ]
        assert_same_rows(
            collect_sorted_rows(source.load(spark, scratch, issues)), expected
        )
        assert collect_sorted_rows(issues.misfits[0]) == [("notes", "no", 901, 1)]
        assert collect_sorted_rows(issues.ragged[0].select("raw_record")) == [
            ("2,b,surplus",),
            ("4",),
        ]


def test_excel_serial_dates_in_time_columns_become_iso_strings(spark, tmp_path):
    header = make_text_row(*SCHEMAS["seasons"].names)
    write_workbook(
        tmp_path / "seasons.xlsx",
        header + f"<row>{'<c><v>44283</v></c>' * 4}<c><v>12</v></c></row>",
    )
    seasons_df = InputFolder(spark, str(tmp_path))["seasons"]
    assert collect_sorted_rows(seasons_df) == [
        (44283, "44283", "44283", "2021-03-28T00:00:00", "12")
    ]


def test_read_workbooks_parses_all_cell_types(spark, tmp_path):
    shared_strings = (
        '<si><t xml:space="preserve"> a &amp; é\n</t></si>'
        "<si><r><t>ri</t></r><r><t>ch_x000D__x005F_x0041_</t></r><rPh><t>ignored</t></rPh></si>"
    )
    rows_xml = make_text_row("note", "extra", "no", "held", "day") + (
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2"><v>9007199254740993</v></c>'
        '<c r="D2"><v>44283.625</v></c></row>'
        '<row r="3"><c r="B3"/></row>'
        '<row r="5"><c r="C5"><v>-4.0</v></c><c r="D5" t="e"><v>#N/A</v></c><c r="E5" t="d"><v>2020-02-29</v></c></row>'
        '<row><c t="s"><v>1</v></c><c/><c><f>1+1</f><v>2</v></c><c r="AA6"><v>7</v></c></row>'
    )
    write_workbook(tmp_path / "a.xlsx", rows_xml, shared_strings)
    date1904_rows_xml = make_text_row("day", "held", "no", "note") + make_text_row(
        "1", "2021-03-28T15:00:00+02:00", "3", ""
    )
    write_workbook(
        tmp_path / "b.xlsx", date1904_rows_xml, properties='<workbookPr date1904="1"/>'
    )
    schema = StructType.fromDDL("no bigint, note string, held timestamp_ntz, day date")
    actual = [
        (*row[:4], Path(row[4]).name, row[5])
        for row in collect_sorted_rows(read_workbooks(spark, str(tmp_path), schema))
    ]
    expected = [
        (9007199254740993, " a & é\n", datetime(2021, 3, 28, 15), None, "a.xlsx", 2),
        (-4, None, None, date(2020, 2, 29), "a.xlsx", 5),
        (2, "rich\r_x0041_", None, None, "a.xlsx", 6),
        (3, None, datetime(2021, 3, 28, 15), date(1904, 1, 2), "b.xlsx", 2),
    ]
    assert_same_rows(actual, expected)


def write_shared_string_workbook(path: Path, row_template: str) -> bytes:
    rows_xml = "".join(row_template.format(row_no) for row_no in range(2, 2002))
    write_workbook(
        path, make_text_row("no", "note") + rows_xml, f"<si><t>{LONG_NOTE}</t></si>"
    )
    return path.read_bytes()


@pytest.mark.parametrize(
    "row", [ROW_WITH_CELL_REFS, ROW_WITHOUT_CELL_REFS], ids=["addressed", "bare"]
)
def test_batch_size_is_bounded_with_long_shared_strings(tmp_path, row):
    arrow_schema = to_arrow_schema(StructType([*NOTES_SCHEMA, *PROVENANCE_SCHEMA]))
    batches = list(
        _iter_record_batches(
            "a.xlsx",
            write_shared_string_workbook(tmp_path / "a.xlsx", row),
            arrow_schema,
            (),
        )
    )
    assert max(batch.nbytes for batch in batches) < 5 * 2**20
    actual = [
        tuple(record.values()) for batch in batches for record in batch.to_pylist()
    ]
    assert actual == [
        (row_no, LONG_NOTE, "a.xlsx", row_no) for row_no in range(2, 2002)
    ]


def test_file_parser_batch_size_is_bounded_with_long_shared_strings(tmp_path):
    file_batch = pa.record_batch(
        {
            "file_id": [7],
            "content": [
                write_shared_string_workbook(tmp_path / "a.xlsx", ROW_WITH_CELL_REFS)
            ],
        }
    )
    arrow_schema = to_arrow_schema(columns(file_id=WHOLE, record_no=WHOLE, note=TEXT))
    batches = list(
        _make_file_parser(make_workbook_parser(()), ["note"], arrow_schema)(
            [file_batch]
        )
    )
    assert max(batch.nbytes for batch in batches) < 5 * 2**20
    actual = [
        tuple(record.values()) for batch in batches for record in batch.to_pylist()
    ]
    assert actual == [(7, record_no, LONG_NOTE) for record_no in range(1, 2001)]


@pytest.mark.parametrize("block_bytes", [9, 100, 1000])
def test_sheet_parsing_is_independent_of_block_boundaries(
    tmp_path, monkeypatch, block_bytes
):
    noon = "2021-03-28T12:00:00"
    expected_by_template = {
        ROW_WITH_CELL_REFS.replace("<v>{0}", "<v>-4.0"): (-4, "é", None),
        '<row r="{0}" spans="1:28"><c r="A{0}" s="1"/><c r="AB{0}" s="2"><v>44283.5</v></c></row>': (
            None,
            None,
            noon,
        ),
        '<row r="{0}"><c r="A{0}"><v></v></c><c r="B{0}" t="s"><v>1</v></c></row>': None,
        '<row r="{0}"><c r="AB{0}" t="b"><v>1</v></c></row>': (None, None, "1"),
        '<row r="{0}"><c r="C{0}"><v>1</v></c></row>': (None, None, None),
        '<row r="{0}"/>': None,
        "<row><c><f>1+1</f><v>2</v></c></row>": (2, None, None),
    }
    numbered_templates = list(
        enumerate(
            ([*expected_by_template][:-1] * 10 + [*expected_by_template][-1:]) * 3, 2
        )
    )
    rows_xml = make_text_row("no", "note", *["other"] * 25, "held") + "".join(
        template.format(row_no) for row_no, template in numbered_templates
    )
    expected = [
        (*expected_by_template[template], "a.xlsx", row_no)
        for row_no, template in numbered_templates
        if expected_by_template[template]
    ]
    arrow_schema = to_arrow_schema(
        StructType([*NOTES_SCHEMA, *columns(held=TEXT), *PROVENANCE_SCHEMA])
    )
    for constant_name in ("_CHUNK_BYTES", "_BLOCK_BYTES"):
        monkeypatch.setattr(f"gridstar.sources.workbooks.{constant_name}", block_bytes)

    def parse_sheet(sheet_xml: str) -> list[tuple]:
        write_workbook(tmp_path / "a.xlsx", sheet_xml, "<si><t>é</t></si><si><t/></si>")
        batches = _iter_record_batches(
            "a.xlsx", (tmp_path / "a.xlsx").read_bytes(), arrow_schema, ["held"]
        )
        return [
            tuple(record.values()) for batch in batches for record in batch.to_pylist()
        ]

    assert parse_sheet(rows_xml) == expected
    assert (
        parse_sheet(f"{rows_xml}<!--{ROW_WITH_CELL_REFS.format(999) * 50}-->")
        == expected
    )
    with pytest.raises(SyntaxError, match="mismatched tag"):
        parse_sheet(
            rows_xml.replace('<c r="B50" t="s"><v>0</v>', '<c r="B50" t="s"><v>0')
        )


@pytest.mark.parametrize(
    ("rows", "problem"),
    [
        (None, "BadZipFile"),
        (make_text_row("no"), "lacks the columns note"),
        (make_text_row("no", "note") + make_text_row("4.5"), "not a whole number"),
    ],
)
def test_invalid_workbook_error_includes_source_and_file_name(
    spark, tmp_path, rows, problem
):
    path = tmp_path / "bad.xlsx"
    write_workbook(path, rows) if rows else path.write_text("no archive")
    with Scratch(spark) as scratch, pytest.raises(
        SourceError, match=f"(?s)input notes.*bad.xlsx.*{problem}"
    ):
        load_sources(
            spark, [Source("notes", str(tmp_path), "excel", NOTES_SCHEMA)], scratch
        )


def test_permissive_workbook_load_counts_cast_failures(spark, tmp_path):
    cells = [
        ("No", "km"),
        ("9007199254740993", "5.5"),
        ("-4.0", "tbc"),
        ("4.5", "1E3"),
        ("PL", r"\N"),
        ("2E1", ""),
    ]
    write_workbook(tmp_path / "a.xlsx", "".join(make_text_row(*row) for row in cells))
    schema = columns(row_no=WHOLE, no=WHOLE, km=NUMBER)
    issues = LoadIssues()
    source = Source(
        "laps", str(tmp_path), "excel", schema, headers={"no": "No"}, number_rows=True
    )
    with Scratch(spark) as scratch:
        loaded_rows = collect_sorted_rows(source.load(spark, scratch, issues))
        assert loaded_rows == [
            (1, 9007199254740993, 5.5),
            (2, -4, None),
            (3, None, 1000.0),
            (4, None, None),
            (5, 20, None),
        ]
        assert collect_sorted_rows(issues.misfits[0]) == [
            ("laps", "No", 5, 2),
            ("laps", "km", 3, 1),
        ]


def test_unknown_format_and_missing_input_errors_include_source_name(spark, tmp_path):
    with pytest.raises(SourceError, match="notes has the unknown format 'json'"):
        Source("notes", str(tmp_path), "json", NOTES_SCHEMA)
    for file_format in ("csv", "excel", "parquet"):
        with pytest.raises(SourceError, match="input notes"):
            Source("notes", str(tmp_path / "absent"), file_format, NOTES_SCHEMA).read(
                spark
            )
    with pytest.raises(SourceError, match="input drivers is missing"):
        InputFolder(spark, str(tmp_path))["drivers"]


def test_manifest_maps_headers_and_adds_constants_and_row_numbers(spark, tmp_path):
    (tmp_path / "calendar").mkdir()
    (tmp_path / "calendar" / "b.csv").write_text("day,id\n" + "2020-01-01,5\n" * 50)
    (tmp_path / "calendar" / "a.csv").write_text("day,id\n2021-01-01,9\n2019-01-01,7\n")
    write_workbook(
        tmp_path / "years.xlsx",
        make_text_row("key", "description")
        + make_text_row("z", "Z")
        + make_text_row("y", "Y"),
    )
    entries = {
        "races": (
            "calendar",
            "csv",
            {"race_id": "id", "race_date": "day"},
            {"series_code": "A"},
            True,
        ),
        "seasons": (
            "years.xlsx",
            "excel",
            {"season_key": "key"},
            {"scheduled": None, "scheduled_end": None},
            True,
        ),
    }
    fields = ("location", "file_format", "headers", "constants", "number_rows")
    (tmp_path / "manifest.json").write_text(
        json.dumps({name: dict(zip(fields, entries[name])) for name in entries})
    )
    inputs = InputFolder(spark, str(tmp_path))
    assert all(
        inputs[name].dtypes == create_literal_df(spark, [], SCHEMAS[name]).dtypes
        for name in entries
    )
    second_file_rows = [(row_no, 5, "A", "2020-01-01") for row_no in range(3, 53)]
    assert_same_rows(
        collect_sorted_rows(inputs["races"]),
        [(1, 9, "A", "2021-01-01"), (2, 7, "A", "2019-01-01"), *second_file_rows],
    )
    assert collect_sorted_rows(inputs["seasons"]) == [
        (1, "z", "Z", None, None),
        (2, "y", "Y", None, None),
    ]


def test_audit_manifest_computes_control_totals(spark, tmp_path):
    (tmp_path / "a.csv").write_text('no,note\n1,\\N\n,""\n3," 😀\n"\n')
    write_workbook(tmp_path / "b.xlsx", make_text_row("no", "note"))
    manifest = [
        Source("a", str(tmp_path / "a.csv"), "csv", NOTES_SCHEMA),
        Source("b", str(tmp_path / "b.xlsx"), "excel", NOTES_SCHEMA),
    ]
    assert collect_sorted_rows(audit_manifest(spark, manifest)) == [
        ("a", "no", "csv", 3, 2, None),
        ("a", "note", "csv", 3, 2, 5),
        ("b", "no", "excel", 0, 0, None),
        ("b", "note", "excel", 0, 0, 0),
    ]


def test_invalid_results_are_quarantined_with_raw_values(warehouse, tmp_path):
    lines = [
        ",".join(SCHEMAS["race_results"].names),
        '1,9223372036854775807,2,3,\\N,4.0,NaN,,"  +1.5, ""slow"" ",7,181.25 ,2020-01-01',
        '2,1,2,3,0,4.5,1.0E1,50,,\\N,"181,250",2020-01-01',
        "3,1,2,3,pit,1,25,50,,,,someday",
        "4,1,2,3,1,1,25,50,,7,181,250,2020-01-01",
    ]
    (tmp_path / "results.csv").write_text("\n".join(lines))
    ingest_results(str(tmp_path / "results.csv"), warehouse)
    assert collect_sorted_rows(warehouse.read(ACCEPTED_TABLE)) == [
        (
            1,
            2**63 - 1,
            2,
            3,
            None,
            4,
            None,
            None,
            '  +1.5, "slow" ',
            7,
            181.25,
            date(2020, 1, 1),
        )
    ]
    assert collect_sorted_rows(
        warehouse.read(QUARANTINE_TABLE).select(
            "row_no", "fastest_lap", "failed_columns"
        )
    ) == [
        ("2", "\\N", "finish_position,fastest_lap_speed"),
        ("3", None, "grid,drop_date"),
        ("4", "7", "drop_date"),
    ]
    assert collect_sorted_rows(
        warehouse.read(QUARANTINE_TABLE).select("raw_record").dropna()
    ) == [(lines[-1],)]
