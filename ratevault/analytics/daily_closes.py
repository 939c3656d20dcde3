"""Incrementally maintain a table of daily closes by merging in newly loaded quotes.

For externally loaded tables, :func:`merge_closes` detects new rows by load date. For a warehouse,
:func:`merge_commits` uses the commit history, which also captures backfills and corrections.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, when

from ratevault.analytics.series import SERIES, closing_rate
from ratevault.functions.utc import timestamp_literal, midnight_micros
from ratevault.model import (
    INITIAL_HIGH_WATER_MARK,
    SATELLITE,
    SATELLITE_CORRECTIONS,
    VAULT_RATE_DECIMAL,
)
from ratevault.operators.joins import lookup_join, union_all
from ratevault.sources.scratch import materialize_with_time_range
from ratevault.sources.spans import TimeRange
from ratevault.sources.store import Snapshot, Store
from ratevault.sources.tables import Table
from ratevault.sources.upserts import UpsertTable
from ratevault.vault.mart import Vault

_MERGE_KEYS = (*SERIES, "rate_date")

DAILY_CLOSES = UpsertTable(
    Table(
        "daily_closes",
        {
            **dict.fromkeys(SERIES, "string"),
            "rate_date": "date",
            "day_start": "timestamp",
            "quote_count": "bigint",
            "close_rate": VAULT_RATE_DECIMAL,
            "close_timestamp": "timestamp",
            "first_loaded": "timestamp",
            "last_loaded": "timestamp",
        },
        key=_MERGE_KEYS,
        time="day_start",
    )
)
# Tracks the source warehouse's location and the last version merged from it.
_MERGE_CHECKPOINT = Table(
    "daily_closes_progress", {"location": "string", "version": "bigint"}
)


def merge_closes(
    store: Store, quotes: DataFrame, loaded_before: datetime | None = None
) -> None:
    """Build the table, or upsert the days that have quotes loaded since the last merge.

    A null load date defaults to the initial high-water mark.
    """
    if loaded_before is not None:
        quotes = quotes.filter(_loaded_at() < timestamp_literal(loaded_before))
    with store.draft() as draft:
        if draft.before.has_rows(DAILY_CLOSES.log):
            merged_range = TimeRange.scan(
                draft.before.read(DAILY_CLOSES.log), "last_loaded"
            )
            new_quotes = quotes.filter(
                col("load_date") > timestamp_micros(lit(merged_range.last))
            )
            closes = _merge_stored(_to_partial_aggregates(new_quotes), draft.before)
        else:
            closes = _combine_partial_aggregates(_to_partial_aggregates(quotes))
        draft.write(DAILY_CLOSES.changes(draft, closes))


def merge_commits(store: Store, warehouse: Snapshot) -> None:
    """Recompute the days affected by warehouse commits since the last merge.

    The table is fully rebuilt if it is missing or was built from another location, e.g. after a migration.
    """
    location = str(warehouse.store.location)
    with store.draft() as draft:
        checkpoint = (
            draft.before.read(_MERGE_CHECKPOINT)
            .filter(col("location") == location)
            .first()
        )
        new_commits = warehouse.since(checkpoint.version if checkpoint else 0)
        if not (
            new_commits.has_rows(SATELLITE)
            or new_commits.has_rows(SATELLITE_CORRECTIONS)
        ):
            return
        vault = Vault.of(warehouse)
        if checkpoint:
            closes = _recompute_affected_days(
                vault.quotes(),
                replace(
                    vault, satellite=_get_changed_rates(warehouse, new_commits)
                ).quotes(),
            )
        else:
            closes = _combine_partial_aggregates(_to_partial_aggregates(vault.quotes()))
        draft.write(DAILY_CLOSES.changes(draft, closes), replaces=not checkpoint)
        draft.write(
            {
                _MERGE_CHECKPOINT: _MERGE_CHECKPOINT.single_row(
                    store.spark, location, warehouse.version
                )
            },
            replaces=True,
        )


def read_closes(store: Store, since: datetime) -> DataFrame:
    """Read the stored closes, with the ``merge_action`` resulting from quotes loaded at or after ``since``."""
    action = (
        when(col("first_loaded") >= timestamp_literal(since), "inserted")
        .when(col("last_loaded") >= timestamp_literal(since), "updated")
        .otherwise("unchanged")
    )
    closes = DAILY_CLOSES.current(store.snapshot())
    return closes.select(
        *_MERGE_KEYS,
        "quote_count",
        "close_rate",
        "close_timestamp",
        action.alias("merge_action"),
    )


def _loaded_at() -> Column:
    return coalesce("load_date", timestamp_literal(INITIAL_HIGH_WATER_MARK))


def _day_start() -> Column:
    return timestamp_micros(midnight_micros("rate_date")).alias("day_start")


def _to_partial_aggregates(quotes: DataFrame) -> DataFrame:
    """Convert each quote to a single-quote partial aggregate."""
    loaded_at = _loaded_at()
    return quotes.withColumns(
        {
            "quote_count": lit(1),
            "first_loaded": loaded_at,
            "last_loaded": loaded_at,
            "changed": lit(True),
        }
    )


def _combine_partial_aggregates(partials: DataFrame) -> DataFrame:
    """Combine partial aggregates per series and day, reading their closes from ``rate`` and ``rate_timestamp``."""
    return partials.groupBy(*_MERGE_KEYS).agg(
        _day_start(),
        F.sum("quote_count").alias("quote_count"),
        closing_rate().alias("close_rate"),
        F.max("rate_timestamp").alias("close_timestamp"),
        F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"),
        F.max("changed").alias("changed"),
    )


def _merge_stored(new_partials: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Merge new partials with stored closes and return the changed rows. Only the affected time range is read."""
    new_closes, time_range = materialize_with_time_range(
        _combine_partial_aggregates(new_partials), "day_start"
    )
    partials = new_closes.unionByName(
        DAILY_CLOSES.current(snapshot, time_range), allowMissingColumns=True
    )
    renamed_partials = partials.withColumnsRenamed(
        {"close_rate": "rate", "close_timestamp": "rate_timestamp"}
    )
    return _combine_partial_aggregates(renamed_partials).filter("changed")


def _get_changed_rates(warehouse: Snapshot, new_commits: Snapshot) -> DataFrame:
    """Return rates added by ``new_commits`` and all versions of the rates they corrected, whose dates may differ."""
    corrected_keys = (
        new_commits.read(SATELLITE_CORRECTIONS).select(*SATELLITE.key).distinct()
    )
    time_range = TimeRange.scan(corrected_keys, "rate_timestamp")
    all_versions = union_all(
        warehouse.read(table, time_range)
        for table in (SATELLITE, SATELLITE_CORRECTIONS)
    )
    return union_all(
        [
            new_commits.read(SATELLITE),
            lookup_join(all_versions, corrected_keys, SATELLITE.key, "left_semi"),
        ]
    )


def _recompute_affected_days(quotes: DataFrame, changed_quotes: DataFrame) -> DataFrame:
    """Recompute the days in ``changed_quotes`` from ``quotes``, marking days with no quotes left as ``withdrawn``."""
    affected_days, time_range = materialize_with_time_range(
        changed_quotes.select(*_MERGE_KEYS, _day_start()).distinct(), "day_start"
    )
    affected_quotes = lookup_join(
        quotes.filter(time_range.holds_date("rate_date")),
        affected_days,
        _MERGE_KEYS,
        "left_semi",
    )
    return _combine_partial_aggregates(
        union_all([_to_partial_aggregates(affected_quotes), affected_days])
    ).withColumn("withdrawn", col("quote_count").isNull())
