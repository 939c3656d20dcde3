"""Per-source watermarks: a stage row is pending if it was staged after its source's last load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit

from ratevault.functions.utc import timestamp_literal
from ratevault.model import INITIAL_HIGH_WATER_MARK, MAX_VAULT_SOURCE_LENGTH, SATELLITE
from ratevault.operators.joins import lookup_join
from ratevault.sources.scratch import materialize
from ratevault.sources.store import Draft, Snapshot, Tables
from ratevault.sources.tables import Table
from ratevault.vault.feeds import Feed, Stages

# The watermarks that each load started from.
SOURCE_WATERMARKS = Table(
    "source_marks", {"exchange_name": "string", "mark": "timestamp"}
)


def is_pending() -> Column:
    """Check whether a row was staged strictly after its source's watermark (the ``mark`` column)."""
    return col("staged_at") > col("mark")


def is_loadable() -> Column:
    """Check whether a stage row's source name is within the vault's length limit."""
    return length("exchange_name") <= MAX_VAULT_SOURCE_LENGTH


def compute_source_watermarks(satellite_df: DataFrame) -> DataFrame:
    """Return the latest load date per source in the satellite, or null if all its load dates are null."""
    with_source_df = satellite_df.filter(col("record_source").isNotNull())
    return with_source_df.groupBy(col("record_source").alias("exchange_name")).agg(
        F.max("load_date").alias("mark")
    )


def with_watermarks(stages: Stages, watermarks_df: DataFrame) -> Stages:
    """Add the source's watermark (``mark``) and its ``is_known`` and ``has_mark`` flags to each stage row."""
    known_sources_df = watermarks_df.withColumn("is_known", lit(True))
    watermark_columns = {
        "is_known": col("is_known").isNotNull(),
        "has_mark": col("mark").isNotNull(),
        "mark": coalesce("mark", timestamp_literal(INITIAL_HIGH_WATER_MARK)),
    }
    return {
        feed: lookup_join(df, known_sources_df, "exchange_name", "left").withColumns(
            watermark_columns
        )
        for feed, df in stages.items()
    }


def with_satellite_watermarks(stages: Stages, satellite_df: DataFrame) -> Stages:
    """Apply :func:`with_watermarks`, computing the watermarks from a satellite once for all feeds."""
    return with_watermarks(stages, materialize(compute_source_watermarks(satellite_df)))


def snapshot_watermarks(draft: Draft) -> DataFrame:
    """Capture the vault's watermarks at the start of a load and persist them with its commit.

    Only the first load scans the whole satellite. Later loads start from the previous load's
    watermarks and read only the satellite rows committed since those were captured.
    """
    snapshot = draft.before
    if not snapshot.has_rows(SATELLITE):
        return SOURCE_WATERMARKS.empty(snapshot.store.spark)
    last_load = next(
        (
            commit
            for commit in reversed(snapshot.commits)
            if SOURCE_WATERMARKS.name in commit.parts
        ),
        None,
    )
    if last_load is None:
        return draft.note(
            SOURCE_WATERMARKS, compute_source_watermarks(snapshot.read(SATELLITE))
        )
    previous_watermarks_df = snapshot.store.read_parts(
        SOURCE_WATERMARKS, [last_load.parts[SOURCE_WATERMARKS.name]]
    )
    new_rows_df = snapshot.since(last_load.based_on).read(SATELLITE)
    return draft.note(
        SOURCE_WATERMARKS,
        compute_source_watermarks(
            new_rows_df.select("record_source", "load_date").union(
                previous_watermarks_df
            )
        ),
    )


def saved_watermarks_table(feed: Feed) -> Table:
    return Table(f"kept_{feed.name}_marks", SOURCE_WATERMARKS.columns)


def read_saved_watermarks(tables: Tables, feed: Feed) -> DataFrame | None:
    """Return the watermarks saved for a feed's next load, if any.

    Watermarks are tracked per source, and a source may appear in several feeds. A load that skips a
    feed saves the current watermarks for it, to avoid advancing them past the feed's unloaded rows.
    """
    parts = (
        tables.since_consumed(feed.stage).parts(saved_watermarks_table(feed))
        if isinstance(tables, Snapshot)
        else []
    )
    return tables.store.read_parts(SOURCE_WATERMARKS, parts[:1]) if parts else None
