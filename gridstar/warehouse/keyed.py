"""Appends and upserts on plain Parquet, at a cost proportional to the size of the load.

Each load is written once and committed with a single folder rename, so an interruption never leaves a partial load.
Upserts are merge-on-read: they do not read or rewrite existing data, and readers filter out rows whose key appears in
a later merge. Compaction then physically deletes those superseded rows and combines small files.

Base files from the last full overwrite are stored directly in the table's folder. Later loads are stored below it,
in numbered ``shelf`` partitions of bounded size, each of which is compacted independently.
"""

import math
from collections.abc import Callable, Sequence
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridstar.functions.values import quoted
from gridstar.operators.joins import (
    union_by_name,
    lookup_join,
    prefilter_by_key,
    split_by_key_bitmap,
    hide_partitioning,
)
from gridstar.sources.schemas import WHOLE, columns
from gridstar.storage import Location, Scratch, StorageUsage
from gridstar.warehouse.plain import Partition, Table

if TYPE_CHECKING:
    from gridstar.warehouse.tables import Warehouse

FILE_BYTES = 128 * 2**20

_METADATA_SCHEMA = columns(_load_no=WHOLE, _bucket=WHOLE)
_NUM_BUCKETS = 2**16


class KeyedTable(Table):
    """A table that supports appends and upserts by key. A key may have many rows, and key matching is null-safe.

    Columns whose names start with an underscore are stored but hidden from readers. In SQL the table is a view.
    """

    def __init__(self, warehouse: "Warehouse", name: str, keys: Sequence[str]):
        super().__init__(warehouse, name)
        self.keys = sorted(keys)
        self._storage = f"{quoted(warehouse.database)}.{quoted(name + '_files')}"

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later appends and merges."""
        return _drop_internal_columns(self._sifted(self._stored()))

    def rows_for(self, keys_df: DataFrame, exact: bool = True) -> DataFrame:
        """Return the current rows for the distinct keys in ``keys_df``, pruning Parquet row groups by bucket.

        If ``exact`` is false, use a shuffle-free prefilter, which may also return rows for a few other keys.
        """
        stored_df = self._stored()
        max_buckets = 4 * self.file_count()
        buckets = [
            row[0]
            for row in keys_df.select(self._bucket()).distinct().take(max_buckets + 1)
        ]
        bucket_filter = (
            F.col("_bucket").isin(buckets)
            if len(buckets) <= max_buckets
            else F.lit(True)
        )

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if not exact:
                return prefilter_by_key(df.where(bucket_filter), keys_df, self.keys)
            return lookup_join(
                df.where(bucket_filter), keys_df, self.keys, "left_semi", null_safe=True
            )

        return _drop_internal_columns(
            self._current(filter_by_keys(stored_df), filter_by_keys)
        )

    def replace(self, df: DataFrame) -> None:
        self._contents.overwrite(self._labelled(self._checked(df), 0))
        self._announce()

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the written rows. Not idempotent: appending a load twice stores it twice."""
        return _drop_internal_columns(self._add("load", df))

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing all stored rows of each matching key and inserting new keys. Idempotent."""
        self._add("merge", df)

    def compact(
        self, file_bytes: int = FILE_BYTES, order: Sequence[str] = ("_bucket",)
    ) -> None:
        """Rewrite partitions with superseded rows or small files into files of about ``file_bytes``, sorted by ``order``.

        Partitions are compacted oldest first and each step preserves the current rows, so it is safe to interrupt.
        """
        stored_df = self._stored()
        partitions = self._shelves()
        total_usage = self._contents.folder.usage()
        usages = [shelf.folder.usage() for shelf in partitions]
        base_usage = StorageUsage(
            total_usage.files - sum(usage.files for usage in usages),
            total_usage.size - sum(usage.size for usage in usages),
        )

        def needs_compaction(files: Location, usage: StorageUsage) -> bool:
            if usage.files > max(1, 2 * usage.size / file_bytes):
                return True
            return (
                usage.files > 0
                and not self._current(self._scan(files), how="left_semi").isEmpty()
            )

        def rewrite_partition(
            partition: Partition, df: DataFrame, size_bytes: int
        ) -> None:
            tie_breaker = F.xxhash64(*map(quoted, df.columns))
            df = self._sifted(df).repartitionByRange(
                math.ceil(size_bytes / file_bytes), *order, tie_breaker
            )
            partition.overwrite(
                df.withColumn("_load_no", F.lit(0).cast(WHOLE)).sortWithinPartitions(
                    *order
                )
            )

        if (
            total_usage.files > 1 and total_usage.size <= file_bytes
        ) or needs_compaction(self._contents.folder / "part-*", base_usage):
            rewrite_partition(self._contents, stored_df, total_usage.size)
        else:
            for shelf, usage in zip(partitions, usages):
                if needs_compaction(shelf.folder, usage):
                    rewrite_partition(shelf, self._scan(shelf.folder), usage.size)
                for merge_folder in shelf.folder.glob("merge-*"):
                    merge_folder.move_to(
                        shelf.folder / merge_folder.name.replace("merge", "load")
                    )
        self._announce()

    def _add(self, kind: str, df: DataFrame) -> DataFrame:
        df = self._checked(df)
        load_no = 1 + max(
            map(_number, self._contents.folder.glob("shelf=*/{load,merge}-*")),
            default=0,
        )
        with Scratch(self.spark, self.folder / "_staging") as staging:
            staged_folder = staging.folder / kind
            self._labelled(df, load_no).write.parquet(str(staged_folder))
            if self._scan(staged_folder).isEmpty():
                return self.spark.table(self._storage).limit(0)
            shelf = self._shelf(
                max(map(_number, self._contents.folder.glob("shelf=*")), default=1)
            )
            if shelf.folder.usage().size + staged_folder.usage().size > FILE_BYTES:
                shelf = self._shelf(shelf.value + 1)
            shelf.folder.make_folder()
            staged_folder.move_to(load_folder := shelf.folder / f"{kind}-{load_no}")
        self._announce()
        return self._scan(load_folder)

    def _current(
        self,
        df: DataFrame,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
        how: str = "left_anti",
    ) -> DataFrame:
        """Return the rows not superseded by a later merge, or only the superseded rows if ``how`` is ``left_semi``."""
        if not self._contents.folder.glob("shelf=*/merge-*"):
            return df if how == "left_anti" else df.limit(0)
        merged_df = key_filter(self._scan(self._contents.folder / "shelf=*/merge-*"))
        return self._against(
            df,
            merged_df.groupBy(*self.keys).agg(F.max("_load_no").alias("_load_no")),
            how,
        )

    def _sifted(self, df: DataFrame) -> DataFrame:
        """Like ``_current``, but skip the shuffle for rows that no merge can have superseded."""
        folder = self._contents.folder
        if not (merge_load_nos := list(map(_number, folder.glob("shelf=*/merge-*")))):
            return df
        by_key = self._scan(folder / "shelf=*/merge-*").groupBy(*self.keys)
        merge_keys_df = by_key.agg(
            F.min("_load_no").alias("_first_no"), F.max("_load_no").alias("_load_no")
        )

        def drop_superseded(part_df: DataFrame, latest_df: DataFrame) -> DataFrame:
            candidates_df, unmatched_df = split_by_key_bitmap(
                part_df, latest_df, self.keys
            )
            return unmatched_df.union(
                self._against(candidates_df, latest_df, "left_anti")
            )

        is_merged = F.col("_load_no").isin(merge_load_nos)
        merged_df = df.where(is_merged)
        parts = [
            (
                drop_superseded(merged_df, merge_keys_df.where("_first_no < _load_no"))
                if len(merge_load_nos) > 1
                else merged_df
            )
        ]
        if folder.glob("part-*") or folder.glob("shelf=*/{part,load}-*"):
            parts.append(drop_superseded(df.where(~is_merged), merge_keys_df))
        return union_by_name(parts)

    def _against(self, df: DataFrame, latest_df: DataFrame, how: str) -> DataFrame:
        return df.alias("old").join(
            hide_partitioning(latest_df).alias("new"), F.expr(self._is_replaced()), how
        )

    def _is_replaced(self) -> str:
        key_conditions = (f"old.{key} <=> new.{key}" for key in map(quoted, self.keys))
        return " AND ".join([*key_conditions, "old._load_no < new._load_no"])

    def _register(self, schema: StructType) -> None:
        super()._register(
            StructType(
                [
                    *(field for field in schema if field not in _METADATA_SCHEMA),
                    *_METADATA_SCHEMA,
                ]
            )
        )
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {self.identifier} AS
            SELECT {", ".join(quoted(name) for name in schema.names if not name.startswith("_"))}
            FROM {self._storage} old
            ANTI JOIN (
                SELECT {", ".join(map(quoted, self.keys))}, max(_load_no) AS _load_no
                FROM {self._storage} WHERE _metadata.file_path RLIKE '/merge-[0-9]+/[^/]+$' GROUP BY ALL
            ) new ON {self._is_replaced()}""")

    def _recover(self) -> None:
        super()._recover()
        for staged_folder in self._contents.folder.glob(".spark-staging-*/shelf=*"):
            self._shelf(_number(staged_folder)).recover()

    def _column_types(self) -> dict[str, str]:
        return {
            name: dtype
            for name, dtype in super()._column_types().items()
            if name not in _METADATA_SCHEMA.names
        }

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(_NUM_BUCKETS))

    def _labelled(self, df: DataFrame, load_no: int) -> DataFrame:
        return df.withColumns(
            {"_load_no": F.lit(load_no).cast(WHOLE), "_bucket": self._bucket()}
        )

    def _stored(self) -> DataFrame:
        self._require()
        return self._scan(self.folder)

    def _scan(self, files: Location) -> DataFrame:
        reader = self.spark.read.schema(self.spark.table(self._storage).schema)
        return reader.parquet(str(files), recursiveFileLookup=True)

    def _shelf(self, partition_no: int) -> Partition:
        return Partition(self._contents.folder, "shelf", partition_no)

    def _shelves(self) -> list[Partition]:
        return list(
            map(
                self._shelf, sorted(map(_number, self._contents.folder.glob("shelf=*")))
            )
        )


def _number(folder: Location) -> int:
    return int(folder.name.replace("=", "-").rpartition("-")[2])


def _drop_internal_columns(df: DataFrame) -> DataFrame:
    return df.drop(*(name for name in df.columns if name.startswith("_")))
