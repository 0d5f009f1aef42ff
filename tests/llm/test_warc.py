import hashlib
import random
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import AnalysisException

from gridstar.llm.warc import index_archives, read_archives, write_archives
from gridstar.llm.warc_format import build_archives, read_records, serialize_record
from gridstar.sources.literals import create_literal_df
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows


def pages(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "page_id long, url string, html string")
    )


def page(seed):
    return f"<html><nav>{generate_prose(0, 80)}</nav><p>{generate_prose(seed, 40)}</p></html>"


def test_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path):
    # The first page is a synthetic payload that mimics a WARC record boundary.
    fake_boundary = "x\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"
    html_by_id = {
        1: fake_boundary,
        2: None,
        3: "",
        4: "a" * 99,
        5: "a" * 99,
        6: "é" * 50,
        -7: "é" * 50,
        None: "é" * 50,
    }
    rows = [
        (page_id, "http://example.org/ a\r\nX: é", html)
        for page_id, html in html_by_id.items()
    ]
    rows += [
        (8, None, generate_prose(8, 400_000)),
        *[(9, "u", page(9))] * 2,
        *[(10, "v", page(9))] * 2,
    ]
    write_archives(pages(spark, rows), output_dir := str(tmp_path / "crawl"))

    revisit_targets = {6: -7, 10: 9}
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    expected = [
        (
            n,
            len(data),
            hashlib.sha256(data).hexdigest(),
            "revisit" if n in revisit_targets else "response",
            revisit_targets.get(n),
        )
        for n, data in payloads
    ]
    index_df = index_archives(spark, output_dir)
    assert_same_rows(
        collect_sorted_rows(
            index_df[
                "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
            ]
        ),
        expected,
    )
    records_df = read_archives(spark, output_dir)
    assert_same_rows(
        collect_sorted_rows(records_df["page_id", "payload"]),
        [(n, None if n in revisit_targets else data) for n, data in payloads],
    )
    assert {row.url for row in index_df.collect()} == {
        "http://example.org/%20a%0D%0AX:%20é",
        "about:blank",
        "u",
        "v",
    }


def test_each_record_is_a_zstd_frame_compressed_with_archive_dictionary(
    spark, tmp_path
):
    rows = [
        (page_id, f"http://example.org/{page_id}", page(page_id))
        for page_id in range(600)
    ]
    output_dir = str(tmp_path / "crawl")
    write_archives(
        pages(spark, rows),
        output_dir,
        datetime(2020, 1, 2, tzinfo=UTC),
        archive_bytes=9000,
    )
    index_rows = index_archives(spark, output_dir).collect()
    assert (
        len(index_rows) == 600 and len(list(Path(output_dir).glob("*.warc.zst"))) > 12
    )
    size_without_dictionary = 0
    for row in index_rows:
        archive = Path(row.archive.removeprefix("file:")).read_bytes()
        magic, size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        frame = archive[row.offset : row.offset + row.length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2020-01-02T00:00:00Z\r\n" in record
        )
        assert record.endswith(page(row.page_id).encode() + b"\r\n\r\n")
        size_without_dictionary += len(zstandard.compress(record))
    assert sum(row.length for row in index_rows) < 0.6 * size_without_dictionary


def test_write_handles_empty_input_and_rejects_existing_path(spark, tmp_path):
    write_archives(pages(spark, []), output_dir := str(tmp_path / "crawl"))
    assert index_archives(spark, output_dir).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages(spark, []), output_dir)


@pytest.mark.parametrize(
    "blocks",
    [[b""], [b"a" * 10**6], [random.Random(1).randbytes(10**5)] * 3, [b"x"] * 5000],
)
def test_dictionary_compression_round_trips_degenerate_records(blocks):
    (archive,) = build_archives(
        (serialize_record({}, block) for block in blocks), 2**30, 3
    )
    assert [record.block for record in read_records(archive)] == blocks


def test_raises_on_truncated_or_corrupted_archive():
    (archive,) = build_archives([serialize_record({}, page(1).encode())], 2**30, 3)
    for corrupted in (archive[:-9], archive[:-1] + bytes([archive[-1] ^ 1])):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(read_records(corrupted))
