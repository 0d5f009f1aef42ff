"""Read a directory of .xlsx workbooks as one DataFrame. Spark distributes the files, and each task streams its sheets."""

import io
import math
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache, cached_property
from itertools import groupby
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridstar.sources.schemas import TEXT, WHOLE, columns

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROVENANCE_SCHEMA = columns(source_file=TEXT, sheet_row=WHOLE)

# Exceptions that reading a corrupt workbook can raise.
WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    AttributeError,
    EOFError,
    LookupError,
    RuntimeError,
    TypeError,
    ValueError,
)

_BATCH_ROWS = 10_000
# Many cells can reference one long shared string, so neither row count nor file size bounds a batch's memory use.
_BATCH_CHARACTERS = 2**22
_CHUNK_BYTES = 16_384
_BLOCK_BYTES = 2**20
_ESCAPED_CHARACTER = re.compile("_x([0-9A-Fa-f]{4})_")
_SHEET_DATA_PATH = "{*}worksheet/{*}sheetData"

# Fast path for "plain" rows, as spreadsheet applications typically write them: every cell has an address, and its
# value is a shared string, a number or a date.
_PLAIN_CELL_PATTERN = r'<c r="[A-Z]{1,3}\d+"( s="\d+")?(/>|( t="s"><v>\d{1,9}|( t="[bdn]")?><v>[\w.:+-]*)</v></c>)'
_ROW_ATTRIBUTES = "spans s customFormat ht hidden customHeight outlineLevel collapsed x14ac:dyDescent".split()
_ROW_START_PATTERN = r'<row r="\d{1,9}"' + "".join(
    rf'( {attribute}="[\w.:]*")?' for attribute in _ROW_ATTRIBUTES
)
_PLAIN_ROWS_PATTERN = (
    rf"\A({_ROW_START_PATTERN}(/>|>({_PLAIN_CELL_PATTERN})*</row>))+\z"
)
# After an XML comment, CDATA section, processing instruction or the end of sheetData, a match may not be a real row.
_END_OF_PLAIN_ROWS = re.compile(rb"<!|<\?(?!xml\s)|</sheetData")

# A batch's row numbers, and one string array per requested column.
_Batch = tuple[Sequence[int], list[pa.StringArray]]


def read_workbooks(
    spark: SparkSession, path: str, schema: StructType, time_columns: Sequence[str] = ()
) -> DataFrame:
    """Read the first sheet of every workbook under ``path``, matching the schema's columns by header name.

    ``source_file`` and ``sheet_row`` record each row's provenance. Missing, empty and error cells are null. An
    unreadable workbook, a missing column or a failed type conversion fails the job with an error naming the file.
    In the string columns ``time_columns``, date cells are read as ISO timestamps rather than Excel serial dates.
    """
    output_schema = StructType([*schema, *PROVENANCE_SCHEMA])
    arrow_schema = to_arrow_schema(output_schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_batch in batches:
            for file_path, content in zip(
                file_batch["path"].to_pylist(), file_batch["content"]
            ):
                try:
                    yield from _iter_record_batches(
                        file_path, content.as_py(), arrow_schema, time_columns
                    )
                except Exception as error:
                    raise ValueError(
                        f"cannot read the workbook {file_path}: {error!r}"
                    ) from error

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(read_files, output_schema)
    )


def iter_first_sheet_rows(
    content: bytes, time_columns: Sequence[str]
) -> Iterator[list[str | None]]:
    """Yield the cells of row 1 and of each later non-empty row, with dates in ``time_columns`` as ISO timestamps."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for index, (row_no, cells) in enumerate(
            _FirstSheetReader(archive, time_columns).rows()
        ):
            if not index and row_no > 1:
                yield []
            yield [cells.get(column_index + 1) for column_index in range(max(cells))]


def iter_batches(
    rows: Iterable, count_characters: Callable[..., int]
) -> Iterator[list]:
    """Yield the rows in order, ending each batch once it reaches ``_BATCH_ROWS`` or ``_BATCH_CHARACTERS``."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += count_characters(row)
        if len(batch) == _BATCH_ROWS or size >= _BATCH_CHARACTERS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _iter_record_batches(
    file_path: str, content: bytes, arrow_schema: pa.Schema, time_columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    data_fields = list(arrow_schema)[: -len(PROVENANCE_SCHEMA)]
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        reader = _FirstSheetReader(archive, time_columns)
        for row_nos, string_arrays in reader.batches(
            [field.name for field in data_fields]
        ):
            arrays = []
            for field, array in zip(data_fields, string_arrays):
                if field.type != array.type:
                    encoded = array.dictionary_encode()
                    converted = map(
                        _make_converter(field.type, reader.day_zero),
                        encoded.dictionary.to_pylist(),
                    )
                    array = pa.array(converted, field.type).take(encoded.indices)
                arrays.append(array)
            yield pa.record_batch(
                [*arrays, pa.repeat(file_path, len(row_nos)), row_nos],
                schema=arrow_schema,
            )


class _PlainRows:
    """Vectorized parse of a block that matches ``_PLAIN_ROWS_PATTERN``.

    ``numbers`` holds the row numbers. The other arrays have one entry per cell value.
    """

    def __init__(self, block: bytes):
        self.numbers = np.array(list(map(int, re.findall(rb'<row r="(\d+)', block))))
        data = np.frombuffer(block, np.uint8)
        tag_offsets = np.flatnonzero(data == ord("<"))
        tag_initials = data[tag_offsets + 1]
        value_tags = np.flatnonzero(tag_initials == ord("v"))
        self.rows = np.cumsum(tag_initials == ord("r"))[value_tags] - 1
        address_offsets = tag_offsets[value_tags - 1] + len('<c r="')
        self.places = np.zeros_like(value_tags)
        for letters in (
            data[address_offsets],
            data[address_offsets + 1],
            data[address_offsets + 2],
        ):
            self.places = np.where(
                letters >= ord("A"),
                self.places * 26 + letters - ord("A") + 1,
                self.places,
            )
        starts = tag_offsets[value_tags] + len("<v>")
        ends = tag_offsets[value_tags + 1]
        # A cell's last attribute ends in its type code, or in a digit for a numeric cell with no explicit type.
        cell_types = data[starts - len('s"><v>')]
        self.is_shared = cell_types == ord("s")
        self.is_number = (cell_types == ord("n")) | (cell_types <= ord("9"))
        self.lengths = ends - starts
        offsets = np.append(np.column_stack([starts, ends]), len(block)).astype(
            np.int32
        )
        segments = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(block)
        )
        self.texts = segments.take(2 * np.arange(len(value_tags)))


class _FirstSheetReader:
    """Streaming reader for the cell text of a workbook's first sheet."""

    def __init__(self, archive: zipfile.ZipFile, time_columns: Sequence[str]):
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        properties = workbook.find("{*}workbookPr")
        uses_1904_epoch = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        self.day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        self._archive, self._strings = archive, []
        self._number = 0
        self._time_columns = time_columns
        self._time_places = None
        self._value, self._inline, self._text = (
            workbook.tag.removesuffix("workbook") + tag for tag in ("v", "is", "t")
        )
        sheet_id = next(
            value
            for key, value in workbook.find("{*}sheets/{*}sheet").items()
            if key.endswith("}id")
        )
        for relationship in ElementTree.fromstring(
            archive.read("xl/_rels/workbook.xml.rels")
        ):
            part = posixpath.normpath(
                posixpath.join("/xl", relationship.get("Target"))
            ).removeprefix("/")
            if relationship.get("Id") == sheet_id:
                self._part = part
            elif relationship.get("Type").endswith("/sharedStrings"):
                self._strings = list(
                    map(self._rich_text, _iter_children(self._chunks(part), "{*}sst"))
                )

    def rows(self) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield the row number of each non-empty row, with its cell text keyed by column number."""
        return self._filled(_iter_children(self._chunks(self._part), _SHEET_DATA_PATH))

    def batches(self, column_names: Sequence[str]) -> Iterator[_Batch]:
        """Yield the non-empty rows below the header in batches of bounded size."""
        children = _iter_children(self._blocks(), _SHEET_DATA_PATH)
        _, header = next(self._filled(children), (0, {}))
        column_no_by_name = {
            name: column_no for column_no, name in reversed(header.items())
        }
        missing = [name for name in column_names if name not in column_no_by_name]
        if missing:
            raise ValueError(f"it lacks the columns {', '.join(missing)}")
        column_nos = [column_no_by_name[name] for name in column_names]
        for child_type, group in groupby(children, type):
            yield from (
                self._plain_batches(group, column_nos)
                if child_type is _PlainRows
                else self._parsed_batches(group, column_nos)
            )

    def _parsed_batches(
        self, rows: Iterable[ElementTree.Element], column_nos: Sequence[int]
    ) -> Iterator[_Batch]:
        for batch in iter_batches(
            self._filled(rows), lambda row: sum(map(len, row[1].values()))
        ):
            arrays = [
                pa.array([cells.get(column_no) for _, cells in batch], pa.string())
                for column_no in column_nos
            ]
            yield [row_no for row_no, _ in batch], arrays

    def _plain_batches(
        self, blocks: Iterable[_PlainRows], column_nos: Sequence[int]
    ) -> Iterator[_Batch]:
        """Split blocks into batches by text length, measuring shared strings before copying any into cells."""
        shared_strings, string_lengths = self._string_arrays
        for block in blocks:
            self._number = int(block.numbers[-1])
            string_indices = np.zeros_like(block.rows)
            lengths = block.lengths.copy()
            string_indices[block.is_shared] = block.texts.filter(block.is_shared).cast(
                pa.int64()
            )
            lengths[block.is_shared] = string_lengths[string_indices[block.is_shared]]
            # Map each (column, row) to an index into the block's values, or -1 for an empty cell.
            value_indices = np.full((len(column_nos), len(block.numbers)), -1)
            for column, column_no in zip(value_indices, column_nos):
                indices = np.flatnonzero((block.places == column_no) & (lengths > 0))
                column[block.rows[indices]] = indices
            row_sizes = np.bincount(block.rows, lengths)
            non_empty_rows = np.flatnonzero(row_sizes)
            batch_ids = np.cumsum(row_sizes[non_empty_rows]) // _BATCH_CHARACTERS
            for rows in (
                non_empty_rows[batch_ids == batch_id]
                for batch_id in np.unique(batch_ids)
            ):
                arrays = []
                for indices, column_no in zip(value_indices[:, rows], column_nos):
                    values = block.texts.take(pa.array(indices, mask=indices < 0))
                    if (is_shared := block.is_shared[indices] & (indices >= 0)).any():
                        shared_values = pa.array(
                            shared_strings[string_indices[indices[is_shared]]],
                            pa.string(),
                        )
                        values = pc.replace_with_mask(values, is_shared, shared_values)
                    if (
                        column_no in self._time_places
                        and (is_date := block.is_number[indices] & (indices >= 0)).any()
                    ):
                        timestamps = pa.array(
                            map(self._time_text, values.filter(is_date).to_pylist()),
                            pa.string(),
                        )
                        values = pc.replace_with_mask(values, is_date, timestamps)
                    arrays.append(values)
                yield block.numbers[rows], arrays

    @cached_property
    def _string_arrays(self) -> tuple[np.ndarray, np.ndarray]:
        return np.array(self._strings, object), np.fromiter(
            map(len, self._strings), np.int64
        )

    def _filled(
        self, rows: Iterable[ElementTree.Element]
    ) -> Iterator[tuple[int, dict[int, str]]]:
        to_column_no = cache(_column_number)
        time_column_nos = self._time_places
        for row in rows:
            self._number = int(row.get("r", self._number + 1))
            cells, column_no = {}, 0
            for cell in row:
                address, cell_type = cell.get("r"), cell.get("t")
                column_no = (
                    to_column_no(address.rstrip("0123456789"))
                    if address
                    else column_no + 1
                )
                if cell_type == "e" or not len(cell):
                    continue
                text = (
                    self._rich_text(cell.find(self._inline))
                    if cell_type == "inlineStr"
                    else cell.findtext(self._value)
                )
                if text := self._strings[int(text)] if cell_type == "s" else text:
                    is_date = (
                        time_column_nos
                        and column_no in time_column_nos
                        and cell_type in (None, "n")
                    )
                    cells[column_no] = self._time_text(text) if is_date else text
            if cells:
                if time_column_nos is None:
                    time_column_nos = {
                        column_no
                        for column_no, name in cells.items()
                        if name in self._time_columns
                    }
                    self._time_places = time_column_nos
                yield self._number, cells

    def _time_text(self, serial_date: str) -> str:
        """Format an Excel serial date as an ISO timestamp, rounded to the nearest second.

        Values outside the years 1901 to 9999 are returned unchanged.
        """
        try:
            timestamp = self.day_zero + timedelta(
                seconds=math.floor(float(serial_date) * 86_400 + 0.5)
            )
        except (OverflowError, ValueError):
            return serial_date
        return timestamp.isoformat() if timestamp.year > 1900 else serial_date

    def _chunks(self, part: str) -> Iterator[bytes]:
        with self._archive.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                yield chunk

    def _blocks(self) -> Iterator[bytes | _PlainRows]:
        """Yield the sheet in order: plain rows below the header as ``_PlainRows``, everything else as XML chunks."""
        remainder = b""
        tail = b""
        fast_path_enabled = True
        with self._archive.open(self._part) as stream:
            while chunk := stream.read(
                _CHUNK_BYTES if self._time_places is None else _BLOCK_BYTES
            ):
                rows, end_tag, remainder = (remainder + chunk).rpartition(b"</row>")
                block, remainder = (
                    (rows + end_tag, remainder) if end_tag else (remainder, b"")
                )
                if (
                    fast_path_enabled
                    and self._time_places is not None
                    and _is_plain_block(block)
                ):
                    yield _PlainRows(block)
                    continue
                fast_path_enabled = fast_path_enabled and not _END_OF_PLAIN_ROWS.search(
                    tail + block
                )
                tail = block[-len("</sheetData") :]
                yield from (
                    block[start : start + _CHUNK_BYTES]
                    for start in range(0, len(block), _CHUNK_BYTES)
                )
        yield remainder

    def _rich_text(self, element: ElementTree.Element) -> str:
        text = element.findtext(self._text)
        if text is None:
            text = "".join(run.text or "" for run in element.iterfind("{*}r/{*}t"))
        return (
            _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
            if "_x" in text
            else text
        )


def _iter_children(
    chunks: Iterable[bytes | _PlainRows], path: str
) -> Iterator[ElementTree.Element | _PlainRows]:
    """Incrementally parse and yield the children of the element at ``path``, freeing each once it is consumed.

    ``_PlainRows`` blocks are passed through unchanged.
    """
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    for chunk in chunks:
        if isinstance(chunk, _PlainRows):
            # Newer parsers may defer parsing the end of the previous row until flushed.
            if hasattr(parser, "flush"):
                parser.flush()
            yield from document.find(path)
            document.find(path).clear()
            yield chunk
            continue
        parser.feed(chunk)
        for parent in document.iterfind(path):
            yield from parent[:-1]
            del parent[:-1]
    parser.close()
    yield from document.find(path)


def _is_plain_block(block: bytes) -> bool:
    return pc.match_substring_regex(pa.scalar(block), _PLAIN_ROWS_PATTERN).as_py()


def _column_number(letters: str) -> int:
    return sum(
        (ord(letter) - ord("A") + 1) * 26**power
        for power, letter in enumerate(reversed(letters))
    )


def _make_converter(data_type: pa.DataType, epoch: datetime) -> Callable[[str], object]:
    def parse_integer(text: str) -> int:
        if text.isdigit():
            return int(text)
        if Decimal(text) % 1:
            raise ValueError(f"{text} is not a whole number")
        return int(Decimal(text))

    def parse_timestamp(text: str) -> datetime:
        if text[4:5] == "-":
            return datetime.fromisoformat(text).replace(tzinfo=None)
        return epoch + timedelta(milliseconds=round(float(text) * 86_400_000))

    if pa.types.is_integer(data_type):
        return parse_integer
    if pa.types.is_floating(data_type):
        return float
    if pa.types.is_timestamp(data_type):
        return parse_timestamp
    if pa.types.is_date(data_type):
        return lambda text: parse_timestamp(text).date()
    return str
