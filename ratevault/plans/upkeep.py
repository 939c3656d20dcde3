"""Jobs that migrate the vault or maintain its derived tables.

A migration writes a complete new warehouse at ``location``, including stage and quarantine tables.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from ratevault.analytics import daily_closes, snapshots, timeline
from ratevault.model import VAULT_TABLES
from ratevault.plans.workspace import (
    STAGE_TABLES,
    default_load_time,
    open_tables,
    read_quotes,
    read_satellite,
    open_workspace,
    open_workspace_with_inputs,
)
from ratevault.sources.store import Snapshot, Store, Tables
from ratevault.sources.tables import Table
from ratevault.vault import archive, corrections, migrate, renaming, rollback, totals
from ratevault.vault.mart import Vault

Result = TypeVar("Result")


def consolidate_vault(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compact the vault into a few time-ordered files; return row counts and key ranges per table and source.

    Every load adds a folder, so reads slow down over time. The copy at ``location`` has only one.
    This job also converts a CSV database dump into a warehouse.
    """
    return totals.summarize_vault(
        _run_migration(migrate.consolidate, spark, data_dir, location)
    )


def dedupe_satellite(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rewrite the vault with the satellite deduplicated; return the removed rows.

    Keeps the first row loaded for each link and timestamp. ``values_differ`` flags removed rows that
    conflict with the retained row and should be reviewed.
    """
    duplicates = _run_migration(migrate.remove_repeats, spark, data_dir, location)
    return duplicates.select(
        "exchange_rate_hk", "link_hk", "rate_timestamp", "kept_hk", "values_differ"
    )


def rekey_satellite(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    delimiter: str = "|",
) -> DataFrame:
    """Rewrite the vault with delimited keys that include the source; return the old-to-new key mapping.

    The original keys collide when two sources quote at the same timestamp, or when different names
    concatenate to the same string. Subsequent loads into the new vault use the new keys.
    """
    return _run_migration(
        partial(migrate.rekey, delimiter=delimiter), spark, data_dir, location
    )


def restate_business_dates(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    business_zone: str = "Europe/Moscow",
) -> DataFrame:
    """Rewrite the vault with cash quotes dated in ``business_zone``; return the rows whose date changes.

    A late-evening UTC quote falls on the next day in time zones further east. Subsequent loads into the
    new vault use the same zone.
    """
    return _run_migration(
        partial(migrate.restate_dates, business_zone=business_zone),
        spark,
        data_dir,
        location,
    )


def relink_orphan_rates(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rewrite the vault with orphaned rates relinked to their series; return the repaired rates.

    Reports exclude rates whose link is null or missing. A rate's own hash key still identifies which of
    its source's series it belongs to, so the match is exact.
    """
    return _run_migration(migrate.relink_orphans, spark, data_dir, location)


def roll_back_loads(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    restore_point: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Rewrite the vault as of a restore point; return the removed rows.

    Referential integrity is preserved, and removed rows are stored in full alongside the vault. Watermarks
    are rolled back, and ``reloadable`` flags the removed rates that the next load restores from the stages.
    """
    migration = partial(rollback.roll_back, restore_point=restore_point)
    return rollback.removed_rows(
        _run_migration(
            migration, spark, data_dir, location, keep_marks=False
        ).snapshot()
    )


def merge_look_alike_series(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rewrite the vault and stages with name variants merged into canonical names; return the name mapping.

    Variants differ only in case, leading or trailing whitespace, or Cyrillic homoglyphs of Latin
    letters. Sources that quote different rates at the same timestamp are not merged.
    """
    source, target = _open_source_and_target(spark, data_dir, location)
    name_mapping = renaming.merge_look_alikes(source, target)
    migrate.migrate_stage_state(source, target, keep_marks=False)
    return name_mapping


def apply_stage_corrections(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Apply stage corrections to rates already loaded into the vault; return the changes.

    The satellite is not rewritten. The mart reflects the new rates immediately, and superseded rates are
    retained with their correction time.
    """
    warehouse = open_workspace_with_inputs(
        spark, data_dir, (*STAGE_TABLES, *VAULT_TABLES), location
    )
    corrected = corrections.apply_stage_corrections(
        warehouse, load_time or default_load_time(location)
    )
    return corrected.read(corrections.SUPERSEDED_RATES).selectExpr(
        "exchange_rate_hk",
        "link_hk",
        "rate_timestamp",
        "record_source",
        "rate_value AS old_rate",
        "new_rate",
    )


def archive_loaded_stage(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Archive the stage rows confirmed to be in the vault; return each row's archive status.

    Remaining rows are either ``kept_unloaded``, awaiting a load or backfill, or ``kept_differing``, awaiting
    ``apply_stage_corrections``.
    """
    warehouse = open_workspace_with_inputs(
        spark, data_dir, (*STAGE_TABLES, *VAULT_TABLES), location
    )
    archive.archive_stages(warehouse)
    if spark.catalog.databaseExists(f"{warehouse.name}_stage"):
        warehouse.create_schemas()
    return archive.get_archive_status(warehouse.snapshot())


def compact_unchanged_rates(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store and return the history with consecutive identical rates collapsed into one row.

    Many polls return the previous rate, so this table is smaller while preserving every change.
    """
    rate_runs = timeline.find_unchanged_runs(read_quotes(spark, data_dir))
    return open_workspace(spark, location).publish(
        Table.like("rate_runs", rate_runs), rate_runs
    )


def point_in_time_table(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store and return a point-in-time (PIT) table of the satellite row in effect per link at each midnight.

    It turns a daily rate lookup into an equi-join instead of a search through the history.
    """
    pit_df = snapshots.build_point_in_time_table(read_satellite(spark, data_dir))
    return open_workspace(spark, location).publish(
        Table.like("pit_exchange_rate", pit_df), pit_df
    )


def upsert_daily_closes(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    built_at: datetime = datetime(2024, 1, 15, 12, tzinfo=UTC),
) -> DataFrame:
    """Build the daily closes as of a load time if missing, upsert from all newer quotes and return the closes.

    Only days with new quotes are written. ``merge_action`` indicates whether the quotes loaded
    since ``built_at`` inserted a day, updated it or left it unchanged.
    """
    store = open_workspace(spark, location)
    tables = open_tables(spark, data_dir)
    if isinstance(tables, Snapshot):
        daily_closes.merge_commits(store, tables)
    else:
        quotes = Vault.of(tables).quotes()
        if not store.snapshot().has_rows(daily_closes.DAILY_CLOSES.log):
            daily_closes.merge_closes(store, quotes, loaded_before=built_at)
        daily_closes.merge_closes(store, quotes)
    return daily_closes.read_closes(store, since=built_at)


def _run_migration(
    migration: Callable[[Vault, Store], Result],
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    keep_marks: bool = True,
) -> Result:
    source, target = _open_source_and_target(spark, data_dir, location)
    result = migration(Vault.of(source), target)
    migrate.migrate_stage_state(source, target, keep_marks=keep_marks)
    return result


def _open_source_and_target(
    spark: SparkSession, data_dir: str, location: str | None
) -> tuple[Tables, Store]:
    source = open_tables(spark, data_dir)
    target = open_workspace(spark, location)
    if isinstance(source, Snapshot) and str(source.store.location) == str(
        target.location
    ):
        raise ValueError(f"{data_dir} cannot be migrated in place; give a new location")
    return source, target
