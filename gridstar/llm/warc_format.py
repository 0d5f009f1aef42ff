"""Serialize and parse WARC 1.1 records and archives in the published Zstandard WARC format.

An archive begins with a skippable frame holding a compression dictionary trained on its own records. Each record is
a separate frame, which allows random access by offset while common headers and markup still compress well.
"""

import struct
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import NamedTuple

import zstandard

# A skippable frame starts with its magic number and the size of its content.
_SKIPPABLE_HEADER_FORMAT = "<II"
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)

# A skippable frame without content. Its bytes are all ASCII.
EMPTY_FRAME = struct.pack(_SKIPPABLE_HEADER_FORMAT, _SKIPPABLE_MAGIC_RANGE[0], 0)

# The dictionary is trained on an archive's first records, each truncated to _SAMPLE_BYTES.
_TRAINING_BYTES = 4 * 2**20
_SAMPLE_BYTES = 2**16
_DICTIONARY_BYTES = 110 * 2**10
_MIN_SAMPLES = 16
_READ_BYTES = 2**14


class WarcRecord(NamedTuple):
    """A parsed WARC record, with the offset and length of its compressed frame."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes


def serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def parse_header(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP header. Return its fields, keyed by lowercase name, and the remaining bytes."""
    header, _, body = data.partition(b"\r\n\r\n")
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return b"".join(
        [
            serialize_header("WARC/1.1", {**fields, "Content-Length": len(block)}),
            block,
            b"\r\n\r\n",
        ]
    )


def build_archives(
    records: Iterable[bytes], archive_bytes: int, level: int
) -> Iterator[bytes]:
    """Compress records into archives, each with its own dictionary, rolling over at ``archive_bytes``."""
    records = iter(records)
    pending: list[bytes] = []
    while pending := pending + list(
        _take_until_size(records, _TRAINING_BYTES - sum(map(len, pending)))
    ):
        dictionary = _train_dictionary(pending, level)
        compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
            dictionary.as_bytes()
        )
        compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
        pending_iter = iter(pending)
        frames = _take_until_size(
            map(compressor.compress, chain(pending_iter, records)), archive_bytes
        )
        yield b"".join(
            [
                struct.pack(
                    _SKIPPABLE_HEADER_FORMAT, _DICTIONARY_MAGIC, len(compressed_dict)
                ),
                compressed_dict,
                *frames,
            ]
        )
        pending = list(pending_iter)


def read_records(archive: bytes) -> Iterator[WarcRecord]:
    """Yield all records in an archive, with or without a dictionary. Corrupt frames fail their checksum and raise."""
    data = memoryview(archive)
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < len(data):
        magic, size = struct.unpack_from(_SKIPPABLE_HEADER_FORMAT, data, offset)
        if magic in _SKIPPABLE_MAGIC_RANGE:
            end = offset + struct.calcsize(_SKIPPABLE_HEADER_FORMAT) + size
            if magic == _DICTIONARY_MAGIC:
                decompressor = _create_decompressor(bytes(data[end - size : end]))
        else:
            record, end = _read_frame(decompressor, data, offset)
            headers, body = parse_header(record)
            yield WarcRecord(
                offset, end - offset, headers, body[: int(headers["content-length"])]
            )
        offset = end


def _take_until_size(chunks: Iterator[bytes], target_bytes: int) -> Iterator[bytes]:
    """Yield chunks until their combined size reaches ``target_bytes``."""
    while target_bytes > 0 and (chunk := next(chunks, None)) is not None:
        target_bytes -= len(chunk)
        yield chunk


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    samples = [record[:_SAMPLE_BYTES] for record in records]
    dict_size = min(max(sum(map(len, samples)) // 32, 2**10), _DICTIONARY_BYTES)
    samples *= -(-_MIN_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, f=18, split_point=1.0, level=level
    )


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _read_frame(
    decompressor: zstandard.ZstdDecompressor, data: memoryview, offset: int
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    stream, parts = decompressor.decompressobj(), []
    while not stream.eof:
        if not (chunk := data[offset : offset + _READ_BYTES]):
            raise ValueError("the archive ends inside a record")
        parts.append(stream.decompress(chunk))
        offset += len(chunk)
    return b"".join(parts), offset - len(stream.unused_data)
