"""Load named inputs according to their file format and declared schema."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from gridstar.functions.values import quoted
from gridstar.operators.cleaning import Converter, convert_columns, normalize_missing
from gridstar.operators.ordering import number_rows
from gridstar.operators.profiling import count_conversion_failures
from gridstar.session import run_concurrently
from gridstar.sources.csv_files import RAW_RECORD, converters, read_csv, read_records
from gridstar.sources.schemas import (
    NUMBER,
    SCHEMAS,
    TEXT,
    TIME_COLUMNS,
    WHOLE,
    SourceError,
    columns,
    require_columns,
)
from gridstar.sources.workbooks import read_workbooks
from gridstar.storage import Location, Scratch

Inputs = Mapping[str, DataFrame]

MANIFEST_FILE = "manifest.json"
QUARANTINE_SCHEMA = columns(
    source_name=TEXT, file_id=WHOLE, file_name=TEXT, record_no=WHOLE, raw_record=TEXT
)

# Sort key for file order, per format. A task reads its CSV split sequentially, so its IDs increase in row order.
_ROW_POSITION_SQL_BY_FORMAT = {
    "parquet": "(_metadata.file_path, _metadata.row_index)",
    "csv": "(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())",
    "excel": "(source_file, sheet_row)",
}
_FORMAT_BY_EXTENSION = {"parquet": "parquet", "csv": "csv", "xlsx": "excel"}


def _parse_integer_cell(text: Column) -> Column:
    """Parse an integer cell, which a workbook may store as 4, 4.0 or 4E0."""
    number = text.try_cast("decimal(38, 18)")
    return F.when(number % 1 == 0, number.try_cast(WHOLE))


_NUMERIC_CELL_CONVERTERS: dict[DataType, Converter] = {
    WHOLE: _parse_integer_cell,
    NUMBER: lambda text: text.try_cast(NUMBER),
}


@dataclass(frozen=True)
class LoadIssues:
    """Issues from a permissive load: cast failure counts per column (``misfits``) and malformed records (``ragged``)."""

    misfits: list[DataFrame] = field(default_factory=list)
    ragged: list[DataFrame] = field(default_factory=list)

    def quarantine(self, source_name: str, records_df: DataFrame) -> None:
        """Quarantine the records with a non-null ``raw_record``, keeping any available file and position columns."""
        malformed_df = records_df.where(F.isnotnull(RAW_RECORD)).withColumn(
            "source_name", F.lit(source_name)
        )
        self.ragged.append(
            malformed_df.select(
                *(
                    name
                    for name in QUARANTINE_SCHEMA.names
                    if name in malformed_df.columns
                )
            )
        )


@dataclass(frozen=True)
class Source:
    """A manifest entry. ``location`` is a file or a directory of files.

    The files need not match ``schema``: ``headers`` maps declared column names to their names in the files,
    ``constants`` supplies values for absent columns, and ``number_rows`` derives ``row_no`` from file and row order.
    For CSV, ``missing`` lists the null markers, such as 'NA', and ``multi_line=False`` declares that no field
    contains a line break, which makes the files splittable. For workbooks, ``time_columns`` lists the string
    columns whose date cells are read as timestamps.
    """

    name: str
    location: str
    file_format: str
    schema: StructType
    headers: Mapping[str, str] = field(default_factory=dict)
    constants: Mapping[str, object] = field(default_factory=dict)
    number_rows: bool = False
    missing: Sequence[str] = ()
    multi_line: bool = True
    time_columns: Sequence[str] = ()

    def __post_init__(self):
        if self.file_format not in _ROW_POSITION_SQL_BY_FORMAT:
            raise SourceError(
                f"input {self.name} has the unknown format {self.file_format!r}"
            )

    def read(self, spark: SparkSession, scratch: Scratch | None = None) -> DataFrame:
        """Read the input, raising if a column is missing. The read is lazy unless ``number_rows`` is set."""
        with self.naming_failures():
            return self._adapted(self._read_files(spark), scratch)

    def load(
        self, spark: SparkSession, scratch: Scratch, issues: LoadIssues | None = None
    ) -> DataFrame:
        """Read and validate the input eagerly. Text formats are materialized in scratch storage to avoid reparsing.

        If ``issues`` is given, it collects malformed CSV records, along with cast failures in CSV columns and numeric
        workbook columns. Values that fail to cast become null.
        """
        if issues and self.file_format != "parquet":
            with self.naming_failures():
                return self._load_tolerantly(spark, scratch, issues)
        df = self.read(spark, scratch)
        with self.naming_failures():
            return (
                df
                if self.file_format == "parquet" or self.number_rows
                else scratch.keep(df)
            )

    @contextmanager
    def naming_failures(self) -> Iterator[None]:
        """Wrap Spark and source errors raised in the block in a ``SourceError`` that names this input."""
        try:
            yield
        except (PySparkException, Py4JJavaError, SourceError) as error:
            raise SourceError(f"input {self.name} cannot be loaded: {error}") from error

    @property
    def _file_schema(self) -> StructType:
        derived_columns = {*self.constants, *(["row_no"] if self.number_rows else [])}
        stored_fields = [
            column for column in self.schema if column.name not in derived_columns
        ]
        return StructType(
            [
                StructField(self.headers.get(c.name, c.name), c.dataType)
                for c in stored_fields
            ]
        )

    def _read_files(self, spark: SparkSession) -> DataFrame:
        if self.file_format == "csv":
            return read_csv(
                spark,
                self.location,
                self._file_schema,
                self.missing,
                multiLine=self.multi_line,
            )
        if self.file_format == "excel":
            time_headers = [self.headers.get(name, name) for name in self.time_columns]
            return read_workbooks(spark, self.location, self._file_schema, time_headers)
        parquet_df = spark.read.parquet(self.location)
        require_columns(parquet_df.columns, self._file_schema, self.location)
        if parquet_df.schema == self._file_schema:
            return parquet_df
        return spark.read.schema(self._file_schema).parquet(self.location)

    def _load_tolerantly(
        self, spark: SparkSession, scratch: Scratch, issues: LoadIssues
    ) -> DataFrame:
        if self.file_format == "csv":
            raw_df = self._csv_texts(spark, scratch, issues)
            column_converters = converters(self._file_schema)
        else:
            raw_df = scratch.keep(self._workbook_texts(spark))
            column_converters = {
                c.name: _NUMERIC_CELL_CONVERTERS[c.dataType]
                for c in self._file_schema
                if c.dataType in _NUMERIC_CELL_CONVERTERS
            }
        if column_converters:
            issues.misfits.append(
                count_conversion_failures(
                    {self.name: raw_df}, {self.name: column_converters}
                ).where("failed_count > 0")
            )
        return self._adapted(convert_columns(raw_df, column_converters), scratch)

    def _csv_texts(
        self, spark: SparkSession, scratch: Scratch, issues: LoadIssues
    ) -> DataFrame:
        records_df = read_records(
            spark, self.location, self._file_schema, multiLine=self.multi_line
        )
        records_df = scratch.keep(
            self._placed(records_df).withColumn(
                "file_name", F.col("_metadata.file_path")
            )
        )
        issues.quarantine(self.name, records_df)
        return normalize_missing(records_df.where(F.isnull(RAW_RECORD)), self.missing)

    def _workbook_texts(self, spark: SparkSession) -> DataFrame:
        column_types = {
            c.name: TEXT if c.dataType in _NUMERIC_CELL_CONVERTERS else c.dataType
            for c in self.schema
        }
        return replace(self, schema=columns(**column_types))._read_files(spark)

    def _placed(self, df: DataFrame) -> DataFrame:
        needs_position = self.number_rows and "_file_place" not in df.columns
        return (
            df.withColumn(
                "_file_place", F.expr(_ROW_POSITION_SQL_BY_FORMAT[self.file_format])
            )
            if needs_position
            else df
        )

    def _adapted(self, df: DataFrame, scratch: Scratch | None) -> DataFrame:
        """Conform ``df`` to the declared schema by adding row numbers and constants and renaming columns."""
        if self.number_rows:
            df = number_rows(
                self._placed(df), "row_no", ["_file_place"], scratch=scratch
            )
        if df.columns == self.schema.names and not self.headers:
            return df
        constants = {
            name: F.lit(value).cast(self.schema[name].dataType)
            for name, value in self.constants.items()
        }
        select_exprs = [
            constants.get(name, quoted(self.headers.get(name, name)))
            for name in self.schema.names
        ]
        return df.select(*select_exprs).toDF(*self.schema.names)


def load_sources(
    spark: SparkSession,
    manifest: Iterable[Source],
    scratch: Scratch,
    issues: LoadIssues | None = None,
) -> dict[str, DataFrame]:
    """Load all sources up front, so a missing or unreadable input fails the job before it writes any output."""
    sources = list(manifest)
    loaded_dfs = run_concurrently(
        spark, *(partial(source.load, spark, scratch, issues) for source in sources)
    )
    return {source.name: df for source, df in zip(sources, loaded_dfs)}


class InputFolder(dict):
    """A mapping from input name to DataFrame for a directory. Each input is read on first access and reused.

    An input resolves to ``<name>.parquet``, ``<name>.csv`` or ``<name>.xlsx``, unless the directory's
    ``manifest.json`` maps its name to the fields of a ``Source``.
    """

    def __init__(self, spark: SparkSession, input_dir: str):
        super().__init__()
        self._folder = Location(spark, input_dir)

    def __missing__(self, name: str) -> DataFrame:
        self[name] = self.source(name).read(self._folder.spark)
        return self[name]

    def get(self, name: str, default: DataFrame | None = None) -> DataFrame | None:
        """Return an optional input, or ``default`` if it does not exist."""
        return self[name] if self._find(name) else default

    def source(self, name: str) -> Source:
        """Return the ``Source`` for an input, raising ``SourceError`` if it does not exist."""
        if source := self._find(name):
            return source
        raise SourceError(f"input {name} is missing from {self._folder}")

    def _find(self, name: str) -> Source | None:
        make_source = partial(
            Source, name, schema=SCHEMAS[name], time_columns=TIME_COLUMNS.get(name, ())
        )
        if entry := self._listed.get(name):
            return make_source(
                **{**entry, "location": str(self._folder / entry["location"])}
            )
        for extension, file_format in _FORMAT_BY_EXTENSION.items():
            location = self._folder / f"{name}.{extension}"
            if location.exists():
                return make_source(str(location), file_format)
        return None

    @cached_property
    def _listed(self) -> dict[str, dict]:
        manifest_path = self._folder / MANIFEST_FILE
        if not manifest_path.exists():
            return {}
        return json.loads(
            self._folder.spark.read.text(str(manifest_path), wholetext=True)
            .first()
            .value
        )
