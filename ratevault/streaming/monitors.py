"""Streaming monitors for landed fetches: outages per source and health metrics per polling window."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, unix_micros

from ratevault.functions.utc import MICROS_PER_HOUR, period_number, period_start
from ratevault.operators.joins import union_all
from ratevault.operators.ordered import cumulative_frame
from ratevault.sources.spans import TimeRange
from ratevault.sources.store import Draft
from ratevault.sources.tables import Table
from ratevault.sources.upserts import UpsertTable
from ratevault.streaming.job import Batch, StreamJob, append_unseen
from ratevault.vault.extract import is_http_ok
from ratevault.vault.feeds import CASH_FEED, FEEDS, Feed

# Outages are keyed by end time as well as start time, so each micro-batch reads only recent ones.
OUTAGES = UpsertTable(
    Table(
        "outages",
        {
            "exchange_name": "string",
            "first_failure": "timestamp",
            "last_failure": "timestamp",
            "failed_fetches": "bigint",
            "timeouts": "bigint",
        },
        key=("exchange_name", "first_failure", "last_failure"),
        time="last_failure",
    )
)
_FAILURES = Table(
    "outage_failures",
    {
        "fetch_id": "bigint",
        "fetched_at": "timestamp",
        "exchange_name": "string",
        "status_code": "int",
    },
    key=("fetch_id",),
    time="fetched_at",
)

_HEALTH_WINDOW_COLUMNS = {"feed": "string", "window_start": "timestamp"}
_HEALTH_COUNTS = ("deliveries", "fetches", "failed_fetches", "late_fetches")
FETCH_HEALTH = UpsertTable(
    Table(
        "fetch_health",
        {
            **_HEALTH_WINDOW_COLUMNS,
            **dict.fromkeys(_HEALTH_COUNTS, "bigint"),
            "last_landed_at": "timestamp",
        },
        key=tuple(_HEALTH_WINDOW_COLUMNS),
        time="window_start",
    )
)
_COUNTED_FETCHES = Table(
    "health_fetches",
    {
        **_HEALTH_WINDOW_COLUMNS,
        "fetch_id": "bigint",
        "failed_fetches": "int",
        "late_fetches": "int",
    },
    key=("feed", "fetch_id"),
    time="window_start",
)


def build_outages_job(max_gap_hours: int = 4) -> StreamJob:
    """Build a job that sessionizes each cash desk's failed fetches and upserts them into ``OUTAGES``.

    Failures at most ``max_gap_hours`` apart belong to the same outage, so they can be pre-aggregated into
    time buckets of that size. This leaves a few rows per source and day to merge, regardless of failure volume.
    """
    max_gap_micros = max_gap_hours * MICROS_PER_HOUR
    landing_table = _without_payload(CASH_FEED)

    def process_batch(draft: Draft, batch: Batch) -> None:
        failures = append_unseen(
            draft, _FAILURES, batch[landing_table].filter(~is_http_ok())
        )
        new_intervals = failures.groupBy(
            "exchange_name", period_number("fetched_at", max_gap_micros)
        ).agg(
            F.min("fetched_at").alias("first_failure"),
            F.max("fetched_at").alias("last_failure"),
            count("*").alias("failed_fetches"),
            count_if(col("status_code").isNull()).alias("timeouts"),
        )
        existing = OUTAGES.current(
            draft.before, draft.span(_FAILURES).widened(before=max_gap_micros).onwards()
        )
        merged = _merge_failure_intervals(
            union_all([existing, OUTAGES.table.conform(new_intervals)]), max_gap_micros
        )
        tombstones = existing.join(
            merged, list(OUTAGES.table.key), "left_anti"
        ).withColumn("withdrawn", lit(True))
        upserts = merged.join(existing, merged.columns, "left_anti").withColumn(
            "withdrawn", lit(False)
        )
        draft.write(OUTAGES.changes(draft, union_all([tombstones, upserts])))

    return StreamJob("outages", (landing_table,), process_batch)


def build_fetch_health_job(
    feeds: Sequence[Feed] = FEEDS, window_hours: int = 3
) -> StreamJob:
    """Build a job that counts deliveries and distinct, failed and late fetches per feed and window in ``FETCH_HEALTH``."""
    window_micros = window_hours * MICROS_PER_HOUR
    landing_tables = {feed: _without_payload(feed) for feed in feeds}

    def process_batch(draft: Draft, batch: Batch) -> None:
        window_start = period_start("fetched_at", window_micros)
        is_late = unix_micros("landed_at") >= unix_micros(window_start) + window_micros
        deliveries = union_all(
            feed.tag(batch[table]) for feed, table in landing_tables.items()
        ).withColumns(
            {
                "window_start": window_start,
                "failed_fetches": ~is_http_ok(),
                "late_fetches": is_late,
            }
        )
        partial_counts = union_all(
            [
                FETCH_HEALTH.current(
                    draft.before, TimeRange.scan(deliveries, "window_start")
                ),
                deliveries.selectExpr(
                    *_HEALTH_WINDOW_COLUMNS,
                    "1 AS deliveries",
                    "landed_at",
                    "true AS is_new",
                ),
                append_unseen(draft, _COUNTED_FETCHES, deliveries).withColumn(
                    "fetches", lit(1)
                ),
            ]
        )
        window_metrics = partial_counts.groupBy(*_HEALTH_WINDOW_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in _HEALTH_COUNTS),
            F.max(coalesce("landed_at", "last_landed_at")).alias("last_landed_at"),
            F.max("is_new").alias("changed"),
        )
        draft.write(FETCH_HEALTH.changes(draft, window_metrics.filter("changed")))

    return StreamJob("fetch_health", tuple(landing_tables.values()), process_batch)


def _without_payload(feed: Feed) -> Table:
    """Prune the large, unused ``payload`` and ``url`` columns, since a stream reads every column in its schema."""
    columns = {
        name: dtype
        for name, dtype in feed.landed.columns.items()
        if name not in ("payload", "url")
    }
    return replace(feed.landed, columns=columns)


def _merge_failure_intervals(intervals: DataFrame, max_gap_micros: int) -> DataFrame:
    """Merge each source's failure intervals that overlap or are at most ``max_gap_micros`` apart."""
    source_window = Window.partitionBy("exchange_name").orderBy(
        "first_failure", "last_failure"
    )
    prev_max_end = F.max("last_failure").over(cumulative_frame(source_window, -1))
    return (
        intervals.withColumn(
            "starts_anew",
            unix_micros("first_failure") - unix_micros(prev_max_end) > max_gap_micros,
        )
        .withColumn("outage", count_if("starts_anew").over(source_window))
        .groupBy("exchange_name", "outage")
        .agg(
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            F.sum("failed_fetches").alias("failed_fetches"),
            F.sum("timeouts").alias("timeouts"),
        )
        .drop("outage")
    )
