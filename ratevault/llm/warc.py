"""Read and write web archives compressed with Zstandard (``.warc.zst``).

Tasks stream the files through PyArrow's file systems, so an archive may be far larger than an
executor's memory. Spark distributes the files across tasks and detects duplicate payloads.
"""

from __future__ import annotations

import hashlib
import io
import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit, sha1, struct
from pyspark.sql.pandas.types import from_arrow_schema

from ratevault.llm import warc_format
from ratevault.llm.columns import pack_other_columns, quoted
from ratevault.llm.tasks import MEGABYTE, prepare_workers, iter_slices
from ratevault.llm.warc_format import BLANK_LINE, MAX_RECORD_BYTES, ArchiveError, Record
from ratevault.operators.joins import lookup_join
from ratevault.operators.skew import get_shuffle_partitions
from ratevault.sources.files import SharedPath
from ratevault.sources.scratch import materialize

MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_BATCH_BYTES = 4 * MEGABYTE
_DICTIONARY_BYTES = 64 * 1024
_DICTIONARY_SAMPLE_BYTES = 2 * MEGABYTE


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc.zst`` file under ``folder``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.zst", recursiveFileLookup="true"
    )
    return reader.load(folder).select("path")


def read_archives(
    files: DataFrame, strict: bool = False, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the files in ``path`` into one ``RECORD_SCHEMA`` row per record, ignoring null and duplicate paths.

    Validates frame checksums, the version, required fields, the date, the length and SHA-1 digests.
    Invalid records and frames that decompress beyond ``max_record_bytes`` produce a row with only
    ``path``, ``offset`` and ``error``, or fail the job if ``strict``. An empty file produces no rows.
    """
    spark = files.sparkSession
    prepare_workers(spark)
    paths = (
        files.select("path")
        .dropna()
        .distinct()
        .repartition(get_shuffle_partitions(spark))
    )
    return paths.mapInArrow(
        partial(_read_files, strict=strict, limit=max_record_bytes),
        from_arrow_schema(RECORD_SCHEMA),
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response each revisit refers to, or null if none.

    This materializes the records, so drop the payloads first unless they are needed.
    """
    packed = materialize(
        records.select(
            "refers_to", pack_other_columns(records, "original").alias("row")
        )
    )
    responses = (
        packed.select("row.*")
        .where("record_type = 'response'")
        .dropDuplicates(["record_id"])
    )
    originals = responses.select("record_id", struct(*map(quoted, columns))).toDF(
        "refers_to", "original"
    )
    revisits = lookup_join(
        packed.where("refers_to IS NOT NULL"), originals, "refers_to", "left"
    )
    return revisits.unionByName(
        packed.where("refers_to IS NULL"), allowMissingColumns=True
    ).select("row.*", "original")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``; return each file's ``path`` and ``records``.

    Each task writes one file with its own compression dictionary. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the highest page id gets the response and the others get revisit
    records. Null html is written as empty, a missing url becomes ``about:blank``, and ``Page-ID`` is omitted
    for a null id. Duplicate rows produce duplicate records, and pages are never split across records. Other
    columns are ignored. Empty input produces no archives.

    The result is also saved as ``manifest.parquet``. Use the manifest instead of listing the folder,
    because a failed task may leave an orphaned file that duplicates the output of its retry.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    folder = str(SharedPath.at(spark, folder))
    df = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    df = df.withColumn("digest", sha1("payload"))
    by_digest = df.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    responses = by_digest.agg(
        F.max("page_id").alias("response_page"), count("*").alias("copies")
    ).where("copies > 1")
    df = lookup_join(df, materialize(responses.drop("copies")), "digest", "left")

    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    manifest = df.mapInArrow(
        partial(_write_file, folder=folder, date=date), "path string, records long"
    )
    manifest.write.parquet(f"{folder}/manifest.parquet")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest.parquet")


def _read_files(
    batches: Iterator[pa.RecordBatch], strict: bool, limit: int
) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        file_system, file_path = _locate(path)
        with io.BufferedReader(
            file_system.open_input_file(file_path), MEGABYTE
        ) as stream:
            records = warc_format.read_records(stream, limit)
            while chunk := _take_until_budget(
                records, _BATCH_BYTES, lambda record: 1024 + len(record.block or b"")
            ):
                rows = [
                    {
                        "path": path,
                        "offset": record.offset,
                        **_extract_record_fields(record),
                    }
                    for record in chunk
                ]
                if strict and (
                    error_row := next((row for row in rows if "error" in row), None)
                ):
                    raise ArchiveError(
                        f"{path}, byte {error_row['offset']}: {error_row['error']}"
                    )
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _extract_record_fields(record: Record) -> dict:
    if record.error:
        return {"error": record.error}
    fields = record.fields
    http_head = None
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(BLANK_LINE)
    if fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        try:
            if warc_format.parse_sha1_digest(fields.get("warc-payload-digest")) not in (
                None,
                hashlib.sha1(payload).digest(),
            ):
                raise ArchiveError("warc-payload-digest does not match")
        except ValueError as error:
            return {"error": f"bad record: {error}"}
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "fields": list(fields.items()),
        "http_head": http_head,
        "payload": payload,
    }


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    sub_batches = (
        batch[chunk]
        for batch in batches
        for chunk in iter_slices(batch["payload"], _BATCH_BYTES)
    )
    records = (
        _build_page_record(date, **page)
        for sub_batch in sub_batches
        for page in sub_batch.to_pylist()
    )
    sample_records = _take_until_budget(records, _DICTIONARY_SAMPLE_BYTES, len)
    if not sample_records:
        return
    dictionary = _train_dictionary(sample_records)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)

    file_system, output_dir = _locate(folder)
    file_system.create_dir(output_dir)
    file_name = f"{uuid.uuid4().hex}.warc.zst"
    record_count = 0
    with file_system.open_output_stream(
        f"{output_dir}/{file_name}", compression=None, buffer_size=MEGABYTE
    ) as stream:
        if dictionary is not None:
            stream.write(warc_format.build_dictionary_frame(dictionary))
        for record in chain(sample_records, records):
            stream.write(compressor.compress(record))
            record_count += 1
    yield pa.record_batch(
        {"path": [f"{folder}/{file_name}"], "records": [record_count]}
    )


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary on the records, or return None if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=1024, d=8, split_point=1.0, steps=1
        )
    except zstandard.ZstdError:
        return None


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    response_page: int | None,
) -> bytes:
    def make_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}/{digest}/{date}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": warc_format.format_sha1_digest(bytes.fromhex(digest)),
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    if response_page in (None, page_id):
        return warc_format.format_record(fields, http_head + BLANK_LINE + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(response_page),
    }
    return warc_format.format_record(fields, http_head + BLANK_LINE)


def _locate(path: str) -> tuple[FileSystem, str]:
    """Resolve the file system and path, adding the URI percent-encoding that Hadoop paths omit."""
    return FileSystem.from_uri(quote(path, safe=":/@") if ":/" in path else path)


def _take_until_budget(items: Iterable, budget: int, size: Callable[..., int]) -> list:
    """Take items until their total size reaches ``budget``, including the item that reaches it."""
    batch = []
    for item in items:
        batch.append(item)
        if (budget := budget - size(item)) <= 0:
            break
    return batch
