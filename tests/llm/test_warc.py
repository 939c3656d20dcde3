"""Tests for WARC round trips and for isolating corruption to the affected record."""

from __future__ import annotations

import io
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from ratevault.llm import warc_format
from ratevault.llm.warc import (
    list_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm.support import prose
from tests.support.compare import assert_rows_equal

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)
PAGES_SCHEMA = "page_id long, url string, html string, digest string"
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2024-03-01T12:00:00Z\r\n"
    b"WARC-Target-URI:\r\n http://a.example/\r\nWARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)
compress_frame = zstandard.ZstdCompressor(write_checksum=True).compress

# Deliberately corrupted frames, keyed by a substring of the expected error message.
CORRUPT_ARCHIVES = {
    "version": compress_frame(RECORD.replace(b"WARC/1.0", b"HTTP/1.0")),
    "no warc-date": compress_frame(RECORD.replace(b"WARC-Date", b"Date")),
    "no warc-target-uri": compress_frame(RECORD.replace(b"WARC-Target-URI", b"URI")),
    "isoformat": compress_frame(RECORD.replace(b"2024-03-01T", b"noon ")),
    "content-length": compress_frame(RECORD.replace(b"Length: 5", b"Length: 4")),
    "does not match the frame": compress_frame(RECORD + RECORD),
    "block-digest": compress_frame(RECORD.replace(b"hello", b"jello")),
    "checksum": compress_frame(RECORD)[:-4] + bytes(4),
    "larger than": compress_frame(bytes(10**6)),
    "bad frame": b"stray bytes" * 10_000,
}


def read(content: bytes) -> list[warc_format.Record]:
    return list(warc_format.read_records(io.BytesIO(content), max_record_bytes=10**5))


@pytest.mark.parametrize("error", CORRUPT_ARCHIVES)
def test_reports_corrupt_frame_and_continues_reading(error):
    first, corrupt, last = read(
        compress_frame(RECORD) + CORRUPT_ARCHIVES[error] + compress_frame(RECORD)
    )
    assert (
        first.block == last.block == b"hello"
        and first.fields["warc-target-uri"] == "http://a.example/"
    )
    assert error in corrupt.error and corrupt.offset == len(compress_frame(RECORD))


def test_reads_complete_records_from_truncated_file():
    assert [
        record.error
        for record in read(compress_frame(RECORD) + compress_frame(RECORD)[:-9])
    ] == [None, "bad frame: cut off"]
    assert read(b"") == []


@pytest.mark.parametrize("stored", [bytes, compress_frame], ids=["plain", "compressed"])
def test_loads_dictionary_from_first_frame(stored):
    dictionary = zstandard.train_dictionary(
        2048, [RECORD + prose(seed).encode() for seed in range(200)]
    )
    content = stored(dictionary.as_bytes())
    record_frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    dictionary_frame = struct.pack("<II", 0x184D2A5D, len(content)) + content
    extension_frame = struct.pack("<II", 0x184D2A50, 1) + b"x"
    assert [
        record.block
        for record in read(
            dictionary_frame + record_frame + extension_frame + record_frame
        )
    ] == [b"hello", b"hello"]
    assert "bad frame" in read(record_frame)[0].error


def test_round_trip_preserves_pages_and_stores_duplicates_as_revisits(
    strained, tmp_path
):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    htmls = (
        [at_threshold] * 3
        + [below_threshold] * 2
        + [None, "", "a\r\n\r\nWARC/1.1\r\n\r\n", prose(0, 200_000)]
    )
    htmls += map(prose, range(300))
    rows = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [
        rows[0],
        (None, None, "no id"),
        (-1, "http://a.example/é\r\nX: y", "odd url"),
    ]
    pages_df = strained.createDataFrame([(*row, "clash") for row in rows], PAGES_SCHEMA)
    archive_dir = tmp_path / "odd name 100%"
    files_df = write_archives(pages_df, str(archive_dir), NOON)

    records_df = read_archives(files_df.union(files_df), strict=True).selectExpr(
        "*", "bigint(fields['page-id']) AS page_id"
    )
    resolved_df = resolve_revisits(records_df, "page_id", "payload").selectExpr(
        "page_id",
        "record_type",
        "original.page_id AS to",
        "length(payload) > 0",
        "nvl(original.payload, payload)",
    )
    expected = []
    for page_id, _, html in rows:
        stored_as = (
            ("revisit", 2, False)
            if page_id in (0, 1)
            else ("response", None, bool(html))
        )
        expected.append((page_id, *stored_as, (html or "").encode()))
    assert_rows_equal(resolved_df, expected)
    assert read_archives(list_archives(strained, str(archive_dir))).filter(
        "error IS NULL"
    ).count() == len(rows)
    assert (
        max(
            Path(archive_dir).glob("*.zst"), key=lambda path: path.stat().st_size
        ).read_bytes()[:4]
        == b"\x5d\x2a\x4d\x18"
    )


def test_corrupt_record_yields_error_row_or_raises_in_strict_mode(spark, tmp_path):
    (tmp_path / "bad.warc.zst").write_bytes(
        CORRUPT_ARCHIVES["checksum"] + compress_frame(RECORD)
    )
    files_df = list_archives(spark, str(tmp_path))
    assert_rows_equal(
        read_archives(files_df).selectExpr("payload", "error IS NULL"),
        [(None, False), (b"hello", True)],
    )
    with pytest.raises(Exception, match="byte 0: bad frame"):
        read_archives(files_df, strict=True).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        read_archives(
            write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path), NOON)
        ).collect()
        == []
    )
