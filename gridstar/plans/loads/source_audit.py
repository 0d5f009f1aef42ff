"""Control totals for reconciling a delivery against the sender's totals."""

from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from gridstar.operators.profiling import profile_text_lengths
from gridstar.session import run_concurrently
from gridstar.sources.literals import create_literal_df
from gridstar.sources.manifest import Source

_AUDIT_SCHEMA = (
    "source_name string, column_name string, file_format string, row_count bigint, filled_count bigint, "
    "text_length bigint"
)


def audit_manifest(spark: SparkSession, manifest: Sequence[Source]) -> DataFrame:
    """Return the row count, non-empty value count and total text length for each column of each manifest source."""

    def audit_source(source: Source) -> list[tuple]:
        df = source.read(spark)
        with source.naming_failures():
            column_profiles = profile_text_lengths({source.name: df}).collect()
        return [
            (name, column, source.file_format, *stats)
            for name, column, *stats in column_profiles
        ]

    audit_results = run_concurrently(
        spark, *(partial(audit_source, source) for source in manifest)
    )
    return create_literal_df(spark, chain.from_iterable(audit_results), _AUDIT_SCHEMA)
