"""A warehouse is a folder of Parquet tables registered in a catalog database."""

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from gridstar.functions.values import quoted
from gridstar.storage import Location, new_scratch_folder
from gridstar.warehouse.keyed import KeyedTable
from gridstar.warehouse.plain import Table


class Warehouse:
    """The tables under ``folder``. The files are the source of truth, so any session can reopen the warehouse.

    ``database`` is the catalog database that SQL clients query; by default its name is derived from the folder path.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        self.spark = spark
        self.folder = Location(spark, folder).qualified()
        self.database = (
            database
            or "gridstar_" + hashlib.sha256(str(self.folder).encode()).hexdigest()[:16]
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {{at}}",
            at=str(self.folder),
        )
        if unquote(spark.catalog.getDatabase(self.database).locationUri) != str(
            self.folder
        ):
            raise ValueError(f"the database {self.database} belongs to another folder")

    @classmethod
    def empty(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, str(new_scratch_folder(spark)))

    def table(self, name: str) -> Table:
        """Return a ``KeyedTable`` if the table was created with keys, otherwise a plain ``Table``."""
        plain_table = Table(self, name)
        return (
            KeyedTable(self, name, keys)
            if (keys := plain_table.stored_keys())
            else plain_table
        )

    def read(self, name: str) -> DataFrame:
        """Return the table's current rows."""
        return self.table(name).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        table = Table(self, name)
        table.replace(df)
        return table.read()
