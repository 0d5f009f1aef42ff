"""Hadoop file system paths, and scratch tables that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_ENCLOSING_FOLDER: ContextVar["Location | None"] = ContextVar(
    "enclosing_folder", default=None
)


class StorageUsage(NamedTuple):
    """File count and total size in bytes."""

    files: int
    size: int


class Location:
    """A file or directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @cached_property
    def path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self._text)

    @cached_property
    def file_system(self):
        return self.path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> "Location":
        """Return this location as a fully qualified URI, including its scheme."""
        return Location(
            self.spark, self.file_system.makeQualified(self.path).toString()
        )

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self.file_system.listStatus(self.path)
        )

    def glob(self, pattern: str) -> list["Location"]:
        """Return the locations under this directory that match a glob pattern."""
        statuses = self.file_system.globStatus((self / pattern).path) or ()
        return [
            Location(self.spark, status.getPath().toString()) for status in statuses
        ]

    def usage(self) -> StorageUsage:
        """Return the recursive file count and total size, or zeros if the directory does not exist."""
        if not self.exists():
            return StorageUsage(0, 0)
        summary = self.file_system.getContentSummary(self.path)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def modified(self) -> int:
        return self.file_system.getFileStatus(self.path).getModificationTime()

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self.file_system.mkdirs(self.path)

    def touch(self) -> None:
        """Create an empty marker file if it does not exist."""
        self.file_system.createNewFile(self.path)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if not self.file_system.rename(self.path, target.path):
            raise OSError(f"could not move {self} to {target}")


def new_scratch_folder(spark: SparkSession, parent: Location | None = None) -> Location:
    """An unused folder, by default under ``spark.checkpoint.dir``, which every executor can reach."""
    return (
        parent or _ENCLOSING_FOLDER.get() or _shared_folder(spark)
    ) / f"gridstar-{uuid.uuid4().hex}"


def _shared_folder(spark: SparkSession) -> Location:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridstar-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return Location(spark, checkpoint_dir)


class Scratch:
    """A temporary directory for intermediate tables. As a context manager, it deletes the directory on exit."""

    def __init__(self, spark: SparkSession, parent: Location | None = None):
        self._spark = spark
        self.folder = new_scratch_folder(spark, parent)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.folder.file_system.delete(self.folder.path, True)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, truncating its lineage and giving the planner its size."""
        path = str(self.folder / uuid.uuid4().hex)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like ``Scratch.keep``, leaving the files in place for a returned DataFrame to read."""
    return Scratch(df.sparkSession).keep(df)


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every scratch table and scratch warehouse created in this block, even if still referenced."""
    with Scratch(spark) as scratch:
        token = _ENCLOSING_FOLDER.set(scratch.folder)
        try:
            yield
        finally:
            _ENCLOSING_FOLDER.reset(token)
            for database in spark.catalog.listDatabases("gridstar_*"):
                if scratch.folder.name in database.locationUri:
                    spark.sql(f"DROP DATABASE {database.name} CASCADE")
