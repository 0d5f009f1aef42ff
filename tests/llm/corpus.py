"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.sources.literals import create_literal_df

# Column names that the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = "key row size count stats spans ids item kept score length rank place shard layout turns first".split()

# Null IDs and texts, blank texts, non-ASCII whitespace, a duplicate row and an ID with two different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r "),
    (9004, "One"),
    (9005, "ÉCOLE\u00a0École \x00 𝔘nicode\u2028line\x1fend e\u0301"),
    (None, "a text without an id"),
    (9006, "the same row twice"),
    (9006, "the same row twice"),
    (9006, "another text under that id"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in [*CONFLICTING_COLUMNS, "a.b`c"]
            if name not in df.columns
        }
    )


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences that mix random pseudo-words with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.4:
            return rng.choice("the of and to a in is that it for".split())
        return "".join(
            rng.choices(
                "ba de ki lo mu ran sel tor vi zen ö".split(), k=rng.randint(2, 4)
            )
        )

    return " ".join(
        generate_word() + "." * (rng.random() < 0.1) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def read_stored_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]
