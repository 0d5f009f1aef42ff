"""Shared DataFrame helpers for the LLM data operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.session import settings
from gridstar.storage import Scratch

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        null_to_empty("text").alias("text"),
    )


def document_key() -> Column:
    """Build a join key that works even for null or non-unique ids. Only rows with the same id and text share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(null_to_empty("text")).alias("text_hash"),
    )


def select_key_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("key"), null_to_empty("text").alias("text"))


def select_key_and_row(docs: DataFrame) -> DataFrame:
    """Select each document's key, with all its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def replace_key_with_doc_id(df: DataFrame) -> DataFrame:
    """Replace the ``key`` column with a leading ``doc_id`` column."""
    return df.select("key.doc_id", "*").drop("key")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MB unless a limit is already set, since text processing multiplies their memory use."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "8m")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Provide scratch tables for a multi-step job. A step's shuffle files are cleaned up once its table is written."""
    limit_arrow_batch_size(spark)
    with settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ), Scratch(spark) as scratch:
        yield scratch
