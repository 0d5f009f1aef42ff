"""A Parquet table that is overwritten in full and stays readable until the new data is completely written."""

import logging
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridstar.functions.values import quoted
from gridstar.storage import Location

if TYPE_CHECKING:
    from gridstar.warehouse.tables import Warehouse

logger = logging.getLogger(__name__)

# A keyed table's folder holds one empty marker file per key column, named with this prefix and the column name.
KEY_MARKER = "_key-"


class MissingTable(LookupError):
    """Raised when a table does not exist in the warehouse."""


class SchemaMismatch(Exception):
    """Raised when a load's columns, types or keys differ from those of the target table."""


class Partition:
    """A ``column=value`` partition folder, which Spark replaces only after all its new files have been written."""

    def __init__(self, parent: Location, column: str, value: int):
        self._parent = parent
        self._column = column
        self.value = value
        self.folder = parent / f"{column}={value}"

    def overwrite(self, df: DataFrame) -> None:
        previous_files = self.folder.names()
        writer = df.withColumn(self._column, F.lit(self.value)).write.partitionBy(
            self._column
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            str(self._parent), mode="overwrite"
        )
        # Dynamic partition overwrite skips a partition that receives no rows, so truncate it explicitly.
        if self.folder.names() == previous_files:
            df.limit(0).write.parquet(str(self.folder), mode="overwrite")

    def recover(self) -> None:
        """Finish an overwrite interrupted after Spark deleted the old folder but before it moved the new one in."""
        if not self.folder.exists() and (
            staged_folders := self._parent.glob(f".spark-staging-*/{self.folder.name}")
        ):
            logger.warning("finishing an interrupted overwrite of %s", self.folder)
            max(staged_folders, key=Location.modified).move_to(self.folder)


class Table:
    """A Parquet table in the warehouse. Only one job may write to a table at a time."""

    def __init__(self, warehouse: "Warehouse", name: str):
        self.spark = warehouse.spark
        self.name = name
        self.keys: list[str] = []
        self.identifier = self._storage = f"{quoted(warehouse.database)}.{quoted(name)}"
        self.folder = warehouse.folder / name
        self._contents = Partition(self.folder, "table_part", 0)

    def stored_keys(self) -> list[str]:
        """Return the key columns that the table was created with, or an empty list for a plain table."""
        return [
            name.removeprefix(KEY_MARKER)
            for name in self.folder.names()
            if name.startswith(KEY_MARKER)
        ]

    def exists(self) -> bool:
        """Return whether the table exists, registering it in the catalog if another session wrote its files."""
        self._recover()
        if self.spark.catalog.tableExists(self.identifier):
            return True
        if not self.file_count():
            return False
        self._register(
            self.spark.read.parquet(
                str(self._contents.folder), recursiveFileLookup=True
            ).schema
        )
        return True

    def ensure(self, schema: StructType) -> None:
        """Create the table if it does not exist. Raise ``SchemaMismatch`` if it was created with other keys."""
        if self.stored_keys() != self.keys and (
            self.stored_keys() or self.file_count()
        ):
            raise SchemaMismatch(
                f"{self.name} was created with the keys {self.stored_keys()}, not {self.keys}"
            )
        if not self.exists():
            for key in self.keys:
                (self.folder / (KEY_MARKER + key)).touch()
            self._register(schema)

    def file_count(self) -> int:
        """Return the number of data files, which is zero until the first load is committed."""
        self._recover()
        return self._contents.folder.usage().files

    def read(self) -> DataFrame:
        """Return the current rows."""
        self._require()
        # Micro-batches write through a separate session, which leaves this session's cached file listing stale.
        self.spark.catalog.refreshTable(self._storage)
        return self.spark.table(self._storage)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from it. A failed write leaves the table unchanged."""
        self._contents.overwrite(self._checked(df))
        self._announce()

    def _require(self) -> None:
        if not self.exists():
            raise MissingTable(f"the warehouse has no table {self.name}")

    def _announce(self) -> None:
        self.spark.catalog.refreshTable(self._storage)
        logger.info("stored rows of %s in %s", self.name, self.folder)

    def _recover(self) -> None:
        self._contents.recover()

    def _register(self, schema: StructType) -> None:
        columns_ddl = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        storage_ddl = "USING parquet OPTIONS (recursiveFileLookup true) LOCATION {at}"
        self.folder.make_folder()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._storage} ({columns_ddl}) {storage_ddl}",
            at=str(self.folder),
        )

    def _column_types(self) -> dict[str, str]:
        return dict(self.spark.table(self._storage).dtypes)

    def _checked(self, df: DataFrame) -> DataFrame:
        """Create the table if needed, validate the schema and keys, and return ``df`` in the table's column order."""
        self.ensure(df.schema)
        expected_types = self._column_types()
        if sorted(df.dtypes) != sorted(expected_types.items()):
            mismatched = sorted(
                {name for name, _ in set(df.dtypes) ^ set(expected_types.items())}
            )
            raise SchemaMismatch(
                f"the load and {self.name} differ in the columns {', '.join(mismatched)}"
            )
        return (
            df
            if df.columns == list(expected_types)
            else df.select(*map(quoted, expected_types))
        )
