"""Write pages to dictionary-compressed ``.warc.zst`` archives, and read such archives into a DataFrame."""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridstar.llm.batches import SLICE_BYTES
from gridstar.llm.frames import null_to_empty, workspace
from gridstar.llm.warc_format import (
    EMPTY_FRAME,
    WarcRecord,
    build_archives,
    serialize_header,
    read_records,
    serialize_record,
    parse_header,
)
from gridstar.operators.joins import union_by_name, lookup_join, split_by_key_bitmap
from gridstar.storage import Location, Scratch, materialize

# Each task holds one archive in memory at a time, both when writing and when reading.
ARCHIVE_BYTES = 32 * 2**20
ARCHIVE_SUFFIX = ".warc.zst"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_RECORD_SCHEMA = (
    "archive string, offset long, length long, record_type string, record_id string, original_id string, "
    "page_id long, url string, payload_bytes long, payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 3,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Records are dated ``captured_at``, which defaults to now. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id becomes a response record, and the others become revisit records with
    no payload. A page with a null id is always a response.

    Null html is written as empty and a null url as about:blank. Spaces and control characters in a url are
    percent-encoded. Duplicate rows produce duplicate records, other columns are ignored, and an empty DataFrame
    produces a directory with no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    with workspace(pages.sparkSession) as scratch:
        resolved = _resolve_revisit_originals(hashed_pages, min_revisit_bytes, scratch)
        archives = resolved.mapInArrow(
            partial(_build_archive_batches, date, archive_bytes, level),
            "content binary",
        )
        # Spark has no binary file sink, but the text sink writes bytes unchanged, commits each task exactly once and
        # supports every file system. It appends a line separator to each value, so use an empty skippable frame.
        writer = archives.selectExpr("string(content)").write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(output_dir, compression="none", lineSep=EMPTY_FRAME.decode())
    location = Location(pages.sparkSession, output_dir)
    for name in location.names():
        if name.endswith(".txt"):
            (location / name).move_to(
                location / (name.removesuffix(".txt") + ARCHIVE_SUFFIX)
            )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per WARC record, with the ``archive``, ``offset`` and ``length`` needed for random access.

    For a response, ``payload_bytes`` and ``payload_digest`` (SHA-256) are computed from ``payload``. A revisit has no
    payload, so both come from its headers, and its ``original_id`` is the ``record_id`` of the original response.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(input_dir)
    )
    records = files.select("path", "content").mapInArrow(
        partial(_records, to_arrow_schema(schema)), schema
    )
    return records.withColumn(
        "payload_digest", F.coalesce(F.sha2("payload", 256), "payload_digest")
    )


def index_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the records without payloads. For a revisit, ``refers_to`` is the page id of the original response."""
    records = materialize(read_archives(spark, input_dir).drop("payload"))
    responses = records.where("record_type = 'response'").selectExpr(
        "record_id AS original_id", "payload_digest", "page_id AS refers_to"
    )
    is_revisit = F.isnotnull("original_id")
    revisits = lookup_join(
        records.where(is_revisit),
        responses.distinct(),
        ["original_id", "payload_digest"],
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _resolve_revisit_originals(
    pages: DataFrame, min_revisit_bytes: int, scratch: Scratch
) -> DataFrame:
    """Add the ``original`` page that each revisit refers to. Pages known to have no duplicate are not shuffled."""
    originals = scratch.keep(
        pages.where(F.isnotnull("page_id") & (F.length("payload") >= min_revisit_bytes))
        .groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    candidates, unmatched = split_by_key_bitmap(pages, originals, ["digest"])
    candidates = lookup_join(candidates, originals, ["digest"]).selectExpr(
        *pages.columns, "if(original.page_id < page_id, original, NULL) AS original"
    )
    return union_by_name([unmatched, candidates])


def _build_archive_batches(
    date: str, size: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        _build_record(date, **row.as_py())
        for batch in batches
        for row in batch.to_struct_array()
    )
    for archive in build_archives(records, size, level):
        yield pa.record_batch({"content": [archive]})


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if not original:
        return serialize_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _build_record_id(digest, **original),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return serialize_record(fields | revisit_fields, http_header)


def _build_record_id(digest: str, page_id: int | None, url: str | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or _PLACEHOLDER_URL
    )


def _records(
    layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for record in read_records(content.as_buffer()):
                rows.append(_record_to_row(path, record))
                buffered_bytes += len(record.block)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, layout)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, layout)


def _record_to_row(path: str, record: WarcRecord) -> dict:
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        parse_header(record.block) if is_http else ({}, record.block)
    )
    is_revisit = headers["warc-type"] == "revisit"
    return {
        "archive": path,
        "offset": record.offset,
        "length": record.length,
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "original_id": headers.get("warc-refers-to"),
        "page_id": _number(headers.get("warc-page-id")),
        "url": headers.get("warc-target-uri"),
        "payload_bytes": (
            _number(http_headers.get("content-length")) if is_revisit else len(payload)
        ),
        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha256:")
        or None,
        "payload": None if is_revisit else payload,
    }


def _number(text: str | None) -> int | None:
    return int(text) if re.fullmatch("-?[0-9]+", text or "") else None
