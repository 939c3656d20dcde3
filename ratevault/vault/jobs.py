"""Scheduled ingest, load and publish jobs, each of which records its outcome in ``RUN_LOG``.

A successful job commits its log entry atomically with its output, even if there was no data to process.
A failed job records the error and re-raises it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, row_number, struct

from ratevault.functions.utc import timestamp_literal
from ratevault.model import (
    REJECTED_FETCHES,
    SATELLITE,
    STAGE_RATE_DECIMAL,
    UNLOADABLE_ROWS,
)
from ratevault.operators.joins import union_all
from ratevault.sources.store import Draft, Store, Tables
from ratevault.sources.tables import Table
from ratevault.vault.feeds import FEEDS, Feed
from ratevault.vault.load import write_pending
from ratevault.vault.stage import write_ingested
from ratevault.vault.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each run logs a totals row with a null source, plus one row per source in its input.
RUN_LOG = Table(
    "run_outcomes",
    {
        "started_at": "timestamp",
        "ended_at": "timestamp",
        **dict.fromkeys(("job", "source", "outcome"), "string"),
        **dict.fromkeys(("written_rows", "rejected_rows"), "bigint"),
        **dict.fromkeys(("error", "currency_code"), "string"),
        **dict.fromkeys(("purchase_rate", "sale_rate", "rate"), STAGE_RATE_DECIMAL),
        "rate_date": "date",
    },
)
_MAX_ERROR_LENGTH = 4000
_OUTCOME_EXPR = "IF(written_rows > 0, 'succeeded', 'empty')"


def run_ingest(warehouse: Store, feed: Feed, landing: Tables) -> Draft:
    """Ingest a feed and log each source's staged and rejected fetch counts and latest quote."""

    def ingest(draft: Draft) -> DataFrame:
        write_ingested(draft, feed, landing)
        quote = struct(
            "staged_at", "fetch_id", "currency_code", *feed.value_columns
        ).alias("written")
        stage_df = draft.read(feed.stage).select("exchange_name", quote)
        results = union_all(
            [stage_df, draft.read(REJECTED_FETCHES).select("exchange_name", "reason")]
        )
        return _row_counts(draft, results, feed.stage, REJECTED_FETCHES).select(
            "*", "latest.*"
        )

    return _run_with_logging(warehouse, f"ingest_{feed.name}", ingest)


def run_load(
    warehouse: Store, load_time: datetime, feeds: Sequence[Feed] = FEEDS
) -> Draft:
    """Load pending rows and log each source's counts of new satellite rows and quarantined staging rows.

    Rows shared by concurrent loads are counted by each load, although the vault inserts them only once.
    """

    def load(draft: Draft) -> DataFrame:
        sources = write_pending(draft, load_time, feeds).sources()
        inserted = draft.read(SATELLITE).selectExpr(
            "record_source AS exchange_name", "true AS written"
        )
        results = union_all(
            [
                sources,
                inserted,
                draft.read(UNLOADABLE_ROWS).select("exchange_name", "reason"),
            ]
        )
        return _row_counts(draft, results, SATELLITE, UNLOADABLE_ROWS)

    return _run_with_logging(
        warehouse, f"load_{feeds[0].name}" if len(feeds) == 1 else "load", load
    )


def run_publish(warehouse: Warehouse) -> DataFrame:
    """Publish the mart view and return it."""

    def publish(draft: Draft) -> DataFrame:
        warehouse.publish_mart()
        return _total_counts(warehouse).withColumn("outcome", lit("succeeded"))

    _run_with_logging(warehouse, "publish", publish)
    return warehouse.spark.table(warehouse.mart_view)


def read_run_log(warehouse: Store) -> DataFrame:
    """Read the run log and prepend a 1-based ``run_number`` assigned in start time order."""
    run_log = warehouse.read(RUN_LOG)
    run_key = ["started_at", "job"]
    runs = run_log.filter("source IS NULL").select(*run_key).distinct()
    numbered_runs = runs.withColumn(
        "run_number", row_number().over(Window.orderBy(*run_key))
    )
    return run_log.join(numbered_runs, run_key).select("run_number", *RUN_LOG.columns)


def _run_with_logging(
    warehouse: Store, job_name: str, job_fn: Callable[[Draft], DataFrame]
) -> Draft:
    started_at = datetime.now(UTC)

    def write_run_log(draft: Draft, log_df: DataFrame) -> None:
        metadata = {
            "job": lit(job_name),
            "started_at": timestamp_literal(started_at),
            "ended_at": timestamp_literal(datetime.now(UTC)),
        }
        missing_cols = dict.fromkeys(
            RUN_LOG.columns.keys() - set(log_df.columns), lit(None)
        )
        draft.write({RUN_LOG: log_df.withColumns(missing_cols | metadata)})

    try:
        with warehouse.draft() as draft:
            write_run_log(draft, job_fn(draft))
    except Exception as error:
        log.exception("%s failed", job_name)
        message = f"{type(error).__name__}: {error}"[:_MAX_ERROR_LENGTH]
        with warehouse.draft() as error_draft:
            write_run_log(
                error_draft,
                _total_counts(warehouse).withColumns(
                    {"outcome": lit("failed"), "error": lit(message)}
                ),
            )
        raise
    return draft


def _row_counts(
    draft: Draft, results: DataFrame, target_table: Table, reject_table: Table
) -> DataFrame:
    """Count written and rejected rows per source and append a totals row."""
    source_counts = results.groupBy(col("exchange_name").alias("source")).agg(
        count("written").alias("written_rows"),
        count("reason").alias("rejected_rows"),
        F.max("written").alias("latest"),
    )
    totals = _total_counts(
        draft.before.store,
        *(
            draft.row_counts.get(table.name, 0)
            for table in (target_table, reject_table)
        ),
    )
    return union_all([source_counts.filter("source IS NOT NULL"), totals]).withColumn(
        "outcome", expr(_OUTCOME_EXPR)
    )


def _total_counts(
    warehouse: Store, written_rows: int = 0, rejected_rows: int = 0
) -> DataFrame:
    return warehouse.spark.sql(
        "SELECT ? AS written_rows, ? AS rejected_rows", [written_rows, rejected_rows]
    )
