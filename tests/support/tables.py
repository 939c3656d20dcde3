"""Helpers for writing small input tables without Spark. All names and values are synthetic test data."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from ratevault import model
from ratevault.sources.tables import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    model.STAGE_RATE_DECIMAL: pa.decimal128(18, 8),
    model.VAULT_RATE_DECIMAL: pa.decimal128(20, 6),
}


def add_rows(folder: str | Path, table: Table, rows: Iterable[tuple]) -> None:
    """Append rows to a table in ``folder`` as one Parquet file. Rows may omit trailing columns."""
    columns = list(zip(*rows)) or [()] * len(table.columns)
    typed_columns = zip(table.columns.items(), columns)
    add_file(
        folder,
        table,
        pa.table(
            {
                name: pa.array(values, _ARROW_TYPES[data_type])
                for (name, data_type), values in typed_columns
            }
        ),
    )


def add_file(folder: str | Path, table: Table, rows: pa.Table) -> None:
    table_dir = Path(table.path_in(str(folder)))
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores file names that start with an underscore, so a running stream never reads a partial file.
    pq.write_table(rows, table_dir / "_incoming")
    (table_dir / "_incoming").rename(table_dir / f"{uuid4().hex}.parquet")


def corrupt_in_place(path: Path) -> None:
    """Overwrite a test file with invalid bytes, preserving its size and modification time."""
    original_stat = path.stat()
    path.write_bytes(b"\xff" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_mtime_ns, original_stat.st_mtime_ns))


def md5(*parts: str) -> str:
    return hashlib.md5("".join(parts).encode()).hexdigest()


def format_key_timestamp(timestamp: datetime) -> str:
    """Format a naive UTC timestamp for use in a hash key."""
    return timestamp.isoformat(" ", "microseconds").rstrip("0").rstrip(".") + "+00"


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def cash_row(
    staged_at: str,
    purchase_rate: str,
    sale_rate: str,
    source: str = "desk",
    pair: str = "DOVKAV",
) -> tuple:
    return (
        str(uuid4()),
        at(staged_at),
        source,
        pair,
        Decimal(purchase_rate),
        Decimal(sale_rate),
    )


def reference_row(
    staged_at: str,
    rate_date: str,
    rate: str,
    source: str = "bank",
    pair: str = "DOVKAV",
) -> tuple:
    return (
        str(uuid4()),
        at(staged_at),
        source,
        pair,
        date.fromisoformat(rate_date),
        Decimal(rate),
    )


def fetch_row(
    fetch_id: int,
    fetched_at: str,
    payload: str | None,
    status: int | None = 200,
    source: str = "desk",
    pair: str = "DOVKAV",
) -> tuple:
    return (
        fetch_id,
        at(fetched_at),
        at(fetched_at),
        source,
        pair,
        "https://rates.example/",
        status,
        payload,
    )


def cash_page(purchase_rate: str, sale_rate: str) -> str:
    return "".join(
        f'<a href="/detailed/dov?tab=1000">{rate}</a>'
        for rate in (purchase_rate, sale_rate)
    )


def reference_document(*records: tuple[str, str]) -> str:
    """Build an XML response with one Record element per (date, value) pair."""
    body = "".join(
        f'<Record Date="{day}"><Value>{value}</Value></Record>'
        for day, value in records
    )
    return f"<ValCurs>{body}</ValCurs>"
