"""The scheduled pipeline: ingest every feed, load pending rows and publish the mart."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from ratevault.concurrency import map_concurrently
from ratevault.model import SATELLITE
from ratevault.operators.joins import union_all
from ratevault.sources.store import Draft, Tables
from ratevault.vault.feeds import FEEDS, Feed
from ratevault.vault.jobs import run_ingest, run_load, run_publish
from ratevault.vault.mart import exact_sum
from ratevault.vault.warehouse import Warehouse


class RefreshFailed(RuntimeError):
    """One or more refresh steps failed. The successful steps are committed and reflected in the mart."""


@dataclass(frozen=True)
class Step:
    """The result of one refresh step: its committed draft or the error it raised."""

    name: str
    written: Draft | None = None
    error: Exception | None = None


@dataclass(frozen=True)
class Refresh:
    """The result of a refresh: its steps and the published mart."""

    warehouse: Warehouse
    steps: Sequence[Step]
    mart: DataFrame

    def summary(self) -> DataFrame:
        """Return mart totals per source and rate type, including the number of rows this refresh added."""
        series_totals_df = self.mart.groupBy(
            "source", "rate_type", "currency_pair"
        ).agg(
            count("*").alias("rows"),
            exact_sum("rate").alias("total"),
            F.max("rate_timestamp").alias("last"),
        )
        inserted_df = union_all(step.written.read(SATELLITE) for step in self.steps)
        inserted_history_df = replace(
            self.warehouse.vault(), satellite=inserted_df
        ).history()
        combined_df = union_all(
            [
                series_totals_df,
                inserted_history_df.select(
                    "source", "rate_type", lit(True).alias("added")
                ),
            ]
        )
        return combined_df.groupBy("source", "rate_type").agg(
            F.sum("rows").alias("row_count"),
            count("added").alias("added_rows"),
            count("currency_pair").alias("pair_count"),
            F.sum("total").alias("rate_sum"),
            F.max("last").alias("last_timestamp"),
        )


def refresh(
    warehouse: Warehouse,
    landing: Tables,
    load_time: datetime,
    feeds: Sequence[Feed] = FEEDS,
) -> Refresh:
    """Update the warehouse from the payloads in ``landing``. Reruns are idempotent apart from the run log.

    A feed is loaded only after its own ingestion succeeds. A failed feed does not block the
    others: they are loaded and published, and then :class:`RefreshFailed` is raised. The failed feed
    keeps its watermarks, so a rerun after the fix produces the same mart as a clean run.
    """

    def ingest_feed(feed: Feed) -> Step:
        return _run_step(
            f"ingest {feed.name}", partial(run_ingest, warehouse, feed, landing)
        )

    steps = map_concurrently(warehouse.spark, ingest_feed, feeds)
    if ingested_feeds := [feed for feed, step in zip(feeds, steps) if step.written]:
        steps += _load_feeds(warehouse, load_time, ingested_feeds)
    warehouse.create_schemas(feeds)
    mart_df = run_publish(warehouse)
    if failed_steps := [step for step in steps if step.error]:
        raise RefreshFailed(
            f"failed to {', '.join(step.name for step in failed_steps)}"
        ) from failed_steps[0].error
    return Refresh(warehouse, steps, mart_df)


def _load_feeds(
    warehouse: Warehouse, load_time: datetime, feeds: Sequence[Feed]
) -> list[Step]:
    """Load all feeds in one commit, falling back to one load per feed if that fails."""
    combined_step = _run_step("load", partial(run_load, warehouse, load_time, feeds))
    if combined_step.written or len(feeds) == 1:
        return [combined_step]
    ordered_feeds = sorted(feeds, key=lambda feed: feed.precedence)
    return [
        _run_step(f"load {feed.name}", partial(run_load, warehouse, load_time, [feed]))
        for feed in ordered_feeds
    ]


def _run_step(name: str, job: Callable[[], Draft]) -> Step:
    try:
        return Step(name, written=job())
    except Exception as error:
        return Step(name, error=error)
