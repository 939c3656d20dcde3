"""Warehouse table definitions and column limits."""

from __future__ import annotations

from datetime import UTC, datetime

from ratevault.sources.tables import Table

# Maximum string lengths in characters. Parquet does not enforce them, so the jobs do.
MAX_STAGE_SOURCE_LENGTH = 255
MAX_STAGE_PAIR_LENGTH = 6
MAX_VAULT_SOURCE_LENGTH = 100
MAX_VAULT_PAIR_LENGTH = 10
MAX_RATE_TYPE_LENGTH = 20

STAGE_RATE_DECIMAL = "decimal(18,8)"
VAULT_RATE_DECIMAL = "decimal(20,6)"

BUY, SELL, REFERENCE = "buy", "sell", "reference"

# High-water mark for a source that has never been loaded.
INITIAL_HIGH_WATER_MARK = datetime(1900, 1, 1, tzinfo=UTC)

# Landing: one row per delivery of a fetch. Redeliveries of a fetch are exact duplicates.
_FETCH_COLUMNS = {
    "fetch_id": "bigint",
    "fetched_at": "timestamp",
    "landed_at": "timestamp",
    "exchange_name": "string",
    "currency_code": "string",
    "url": "string",
    "status_code": "int",
    "payload": "string",
}
CASH_PAGES = Table("cash_pages", _FETCH_COLUMNS)
REFERENCE_DOCUMENTS = Table("reference_documents", _FETCH_COLUMNS)
# Landing files that have already been processed. A rewritten file is treated as new.
INGESTED_FILES = Table(
    "ingested_files",
    {
        "feed": "string",
        "file_path": "string",
        "file_size": "bigint",
        "file_modification_time": "timestamp",
    },
)

# Staging: append-only logs of quotes as extracted. fetch_id is null in rows staged by other tools.
_STAGE_COLUMNS = {
    "rid": "string",
    "staged_at": "timestamp",
    "exchange_name": "string",
    "currency_code": "string",
}
CASH_STAGE = Table(
    "stage_cash_rates",
    {
        **_STAGE_COLUMNS,
        "purchase_rate": STAGE_RATE_DECIMAL,
        "sale_rate": STAGE_RATE_DECIMAL,
        "fetch_id": "bigint",
    },
    key=("fetch_id",),
    time="staged_at",
)
REFERENCE_STAGE = Table(
    "stage_reference_rates",
    {
        **_STAGE_COLUMNS,
        "rate_date": "date",
        "rate": STAGE_RATE_DECIMAL,
        "fetch_id": "bigint",
    },
    key=("fetch_id",),
    time="staged_at",
)

# Quarantine: records that could not be loaded into the next layer, with the rejection reason.
REJECTED_FETCHES = Table(
    "rejected_fetches",
    {"feed": "string", **_FETCH_COLUMNS, "reason": "string"},
    key=("feed", "fetch_id"),
    time="fetched_at",
)
# Fetches recovered from quarantine by a retry, with the address their quote was extracted from.
RECOVERED_FETCHES = Table(
    "recovered_fetches", {"feed": "string", "fetch_id": "bigint", "address": "string"}
)
UNLOADABLE_ROWS = Table(
    "unloadable_rows",
    {"feed": "string", **_STAGE_COLUMNS, "quote": "string", "reason": "string"},
    key=("feed", "rid"),
    time="staged_at",
)

# Data Vault: two hubs of business keys, a link with one row per pair, source and type, and a satellite of rates.
_LOAD_METADATA_COLUMNS = {"load_date": "timestamp", "record_source": "string"}
PAIR_HUB = Table(
    "hub_currency_pair",
    {
        "currency_pair_hk": "string",
        "currency_pair_id": "string",
        **_LOAD_METADATA_COLUMNS,
    },
    ("currency_pair_hk",),
)
TYPE_HUB = Table(
    "hub_rate_type",
    {"rate_type_hk": "string", "rate_type_id": "string", **_LOAD_METADATA_COLUMNS},
    ("rate_type_hk",),
)
LINK = Table(
    "link_exchange_rate",
    {
        "link_hk": "string",
        "currency_pair_hk": "string",
        "rate_type_hk": "string",
        **_LOAD_METADATA_COLUMNS,
    },
    key=("link_hk",),
)
# exchange_rate_hk omits the source and link_hk concatenates its inputs without a delimiter, so
# neither hash key uniquely identifies an observation.
SATELLITE = Table(
    "sat_exchange_rate_value",
    {
        "exchange_rate_hk": "string",
        "link_hk": "string",
        "rate_value": VAULT_RATE_DECIMAL,
        "rate_date": "date",
        "rate_timestamp": "timestamp",
        **_LOAD_METADATA_COLUMNS,
    },
    key=("link_hk", "rate_timestamp", "record_source"),
    time="rate_timestamp",
)
VAULT_TABLES = (PAIR_HUB, TYPE_HUB, LINK, SATELLITE)

# Corrections to existing satellite rows, stored separately because the satellite is insert-only.
SATELLITE_CORRECTIONS = Table(
    "sat_exchange_rate_correction",
    {**SATELLITE.columns, "generation": "int"},
    time=SATELLITE.time,
)
