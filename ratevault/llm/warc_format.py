"""Encode and decode ``.warc.zst`` files as specified in the IIPC's "Zstandard Compression for WARC Files".

A file may begin with a skippable frame containing a dictionary, which may itself be compressed. Each
subsequent frame holds one WARC record. Other skippable frames are extensions and are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for the dictionary frame and for skippable frames in general.
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
# Header fields that the standard requires for all records and for specific record types.
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
REQUIRED_BY_TYPE = {
    "request": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
MAX_RECORD_BYTES = 256 * 1024 * 1024

BLANK_LINE = b"\r\n\r\n"
_SKIPPABLE_HEADER = struct.Struct("<II")
_READ_BYTES = 2048
_SEARCH_BYTES = 64 * 1024


class ArchiveError(ValueError):
    """Raised when archive data is malformed."""


class Record(NamedTuple):
    """The parsed frame at ``offset``: its ``fields`` keyed by lowercase name and its ``block``, or an ``error``."""

    offset: int
    fields: dict[str, str]
    block: bytes | None
    error: str | None = None


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    content = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return _SKIPPABLE_HEADER.pack(DICTIONARY_MAGIC, len(content)) + content


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize an uncompressed record, adding the block digest and content length to ``fields``."""
    computed_fields = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in {**fields, **computed_fields}.items()),
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def parse_sha1_digest(value: str | None) -> bytes | None:
    """Decode a Base32 or hexadecimal ``sha1:...`` field value. Return None for other algorithms."""
    algorithm, _, encoded = (value or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        bytes.fromhex(encoded)
        if len(encoded) == 40
        else base64.b32decode(encoded, casefold=True)
    )


def parse_headers(header: bytes) -> tuple[str, dict[str, str]]:
    """Parse a WARC or HTTP header into its start line and its fields, keyed by lowercase name."""
    start_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    return start_line, {
        name.strip().lower(): value.strip() for name, _, value in fields
    }


def read_records(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Yield each record from a seekable stream. After corrupt data, reading resumes at the next frame."""
    decompressor = zstandard.ZstdDecompressor()
    while header := stream.read(_SKIPPABLE_HEADER.size):
        offset = stream.tell() - len(header)
        try:
            magic, size = _SKIPPABLE_HEADER.unpack(header)
            if magic in SKIPPABLE_MAGICS:
                content = stream.read(min(size, max_record_bytes))
                if len(content) < size:
                    raise ArchiveError("skippable frame is cut off or too large")
                if magic == DICTIONARY_MAGIC:
                    decompressor = _make_decompressor(content, max_record_bytes)
                continue
            stream.seek(offset)
            content = _read_frame(stream, decompressor, max_record_bytes)
        except (ArchiveError, struct.error, zstandard.ZstdError) as error:
            yield Record(offset, {}, None, f"bad frame: {error}")
            _seek_frame(stream, offset + 1)
            continue
        try:
            yield Record(offset, *_parse_record(content))
        except ValueError as error:
            yield Record(offset, {}, None, f"bad record: {error}")


def _make_decompressor(dictionary: bytes, limit: int) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = _read_frame(
            io.BytesIO(dictionary), zstandard.ZstdDecompressor(), limit
        )
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _read_frame(
    stream: BinaryIO, decompressor: zstandard.ZstdDecompressor, limit: int
) -> bytes:
    """Decompress one frame, verify its checksum, and leave the stream positioned at the end of the frame."""
    frame = decompressor.decompressobj()
    content = bytearray()
    while not frame.eof:
        if not (compressed := stream.read(_READ_BYTES)):
            raise ArchiveError("cut off")
        content += frame.decompress(compressed)
        if len(content) > limit:
            raise ArchiveError(f"larger than {limit} bytes")
    stream.seek(stream.tell() - len(frame.unused_data))
    return bytes(content)


def _seek_frame(stream: BinaryIO, position: int) -> None:
    """Seek to the first frame magic number at or after ``position``, or to EOF if there is none."""
    while True:
        stream.seek(position)
        chunk = stream.read(_SEARCH_BYTES)
        if (match_offset := chunk.find(zstandard.FRAME_HEADER)) >= 0:
            stream.seek(position + match_offset)
        if match_offset >= 0 or len(chunk) < _SEARCH_BYTES:
            return
        position += _SEARCH_BYTES - len(zstandard.FRAME_HEADER) + 1


def _parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = content.partition(BLANK_LINE)
    version, fields = parse_headers(header)
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ArchiveError("no WARC version line")
    for name in (*REQUIRED_FIELDS, *REQUIRED_BY_TYPE.get(fields.get("warc-type"), ())):
        if not fields.get(name):
            raise ArchiveError(f"no {name}")
    if datetime.fromisoformat(fields["warc-date"]).utcoffset():
        raise ArchiveError("warc-date is not in UTC")
    block = body[: -len(BLANK_LINE)]
    if not body.endswith(BLANK_LINE) or int(fields["content-length"]) != len(block):
        raise ArchiveError("content-length does not match the frame")
    if parse_sha1_digest(fields.get("warc-block-digest")) not in (
        None,
        hashlib.sha1(block).digest(),
    ):
        raise ArchiveError("warc-block-digest does not match")
    return fields, block
