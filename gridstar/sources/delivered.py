"""Parse records from a table of delivered files, which has one row per file with its bytes in ``content``."""

import csv
import io
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridstar.operators.ordering import number_rows
from gridstar.session import get_compute_parallelism
from gridstar.sources.workbooks import (
    WORKBOOK_READ_ERRORS,
    iter_first_sheet_rows,
    iter_batches,
)
from gridstar.storage import Scratch

# Pickle the parsers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_ORDER = ["drop_date", "file_name", "file_id"]
_RECORD_COLUMNS = "reason string, record_no bigint, header array<string>, cells array<string>, raw_record string"
# Maximum number of files for which row number offsets are broadcast.
_MAX_BROADCAST_FILES = 2**22

# Parses a file's bytes into (cells, raw text) pairs, header first. The raw text is None if the format has none.
Parser = Callable[[bytes], Iterator[tuple[Sequence[str | None], str | None]]]


class ParsedRecords(NamedTuple):
    """The result of parsing delivered files.

    ``rows`` contains the file metadata columns, ``record_no``, ``row_no``, the declared columns as strings, the
    ``header``, all ``cells``, and ``raw_record`` for records whose field count differs from the header's.
    ``set_aside`` lists the rejected files, each with a ``reason``.
    """

    rows: DataFrame
    set_aside: DataFrame


@dataclass(frozen=True)
class DeliverySpec:
    """The input name, required columns and parser for one source's delivered files."""

    name: str
    columns: Sequence[str]
    parse: Parser

    def read(self, files_df: DataFrame, scratch: Scratch) -> ParsedRecords:
        """Parse each file once and assign a global 1-based ``row_no``, ordered by ``FILE_ORDER`` and ``record_no``.

        A file is rejected entirely if it is null, empty, even partly unreadable or missing a required column.
        Empty cells become null.
        """
        record_schema = StructType.fromDDL(
            ", ".join([_RECORD_COLUMNS, *(f"{name} string" for name in self.columns)])
        )
        output_schema = StructType([*files_df.drop("content").schema, *record_schema])
        # Parsing costs far more than the input size suggests, so repartition for full parallelism.
        files_df = files_df.repartition(
            get_compute_parallelism(files_df.sparkSession), "file_id"
        )
        parsed_df = scratch.keep(
            files_df.mapInArrow(
                _make_file_parser(
                    self.parse, self.columns, to_arrow_schema(output_schema)
                ),
                output_schema,
            )
        )
        records_df = parsed_df.where("reason IS NULL").drop("reason")
        return ParsedRecords(
            _assign_row_numbers(records_df, scratch),
            parsed_df.where("reason IS NOT NULL").selectExpr(
                f"'{self.name}' AS source_name", *FILE_ORDER, "reason"
            ),
        )


def parse_csv(content: bytes) -> Iterator[tuple[list[str], str]]:
    """Parse UTF-8 CSV with an optional byte order mark and quotes escaped by doubling. Empty lines are skipped."""
    csv.field_size_limit(2**31 - 1)
    lines = io.StringIO(content.decode("utf-8-sig"), newline="\n").readlines()
    reader = csv.reader(lines, strict=True)
    start_line = 0
    for cells in reader:
        if cells:
            yield cells, "".join(lines[start_line : reader.line_num]).removesuffix(
                "\n"
            ).removesuffix("\r")
        start_line = reader.line_num


def make_workbook_parser(time_columns: Sequence[str]) -> Parser:
    """Return a parser for the first worksheet that converts numeric cells in ``time_columns`` to timestamp strings."""
    return lambda content: (
        (cells, None) for cells in iter_first_sheet_rows(content, time_columns)
    )


def _assign_row_numbers(records_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``row_no`` by sorting only the sort key columns and broadcast joining each file's offset.

    Falls back to sorting full records if file IDs are duplicated or there are too many files to broadcast.
    """
    sort_keys = [*FILE_ORDER, "record_no"]
    file_count, distinct_id_count = (
        records_df.where("record_no = 1")
        .selectExpr("count(*)", "count(DISTINCT file_id)")
        .first()
    )
    if file_count != distinct_id_count or file_count > _MAX_BROADCAST_FILES:
        return number_rows(records_df, "row_no", sort_keys, scratch=scratch)
    first_records_df = number_rows(
        records_df.select(*sort_keys), "row_no", sort_keys, scratch=scratch
    ).where("record_no = 1")
    offsets_df = F.broadcast(
        first_records_df.selectExpr("file_id", "row_no - 1 AS _before")
    )
    return records_df.join(offsets_df, "file_id").select(
        *records_df.columns, F.expr("_before + record_no AS row_no")
    )


def _make_file_parser(parser: Parser, columns: Sequence[str], arrow_schema: pa.Schema):
    def parse_records(content: bytes | None) -> list[dict]:
        if not content:
            return [{"reason": "no content"}]
        try:
            (header, _), *records = parser(content)
        except (csv.Error, *WORKBOOK_READ_ERRORS) as error:
            return [{"reason": f"unreadable: {type(error).__name__}: {error}"}]
        if missing := [name for name in columns if name not in header]:
            return [{"reason": f"lacks the columns {', '.join(missing)}"}]
        column_indexes = {name: header.index(name) for name in columns}
        return [
            {"record_no": record_no, "header": header, "cells": cells}
            | {"raw_record": raw_text if len(cells) != len(header) else None}
            | {
                name: cells[index] or None
                for name, index in column_indexes.items()
                if index < len(cells)
            }
            for record_no, (cells, raw_text) in enumerate(records, 1)
        ]

    def count_characters(record: dict) -> int:
        return sum(
            map(
                len, filter(None, (*record.get("header", ()), *record.get("cells", ())))
            )
        )

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_metadata, content in zip(
                batch.drop_columns("content").to_pylist(), batch["content"]
            ):
                for records in iter_batches(
                    parse_records(content.as_py()), count_characters
                ):
                    yield pa.RecordBatch.from_pylist(
                        [file_metadata | record for record in records], arrow_schema
                    )

    return parse_files
