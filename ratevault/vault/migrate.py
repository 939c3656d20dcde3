"""Migrations that rewrite the satellite.

Each writes a complete vault to an empty warehouse in one commit and leaves the old vault unchanged.
After :func:`migrate_stage_state`, readers and loads can cut over, or switch back, just by changing location.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, min_by, struct, when

from ratevault.model import (
    BUY,
    INGESTED_FILES,
    LINK,
    RECOVERED_FETCHES,
    REJECTED_FETCHES,
    SATELLITE,
    SELL,
    UNLOADABLE_ROWS,
    VAULT_TABLES,
)
from ratevault.operators.joins import lookup_join, union_all
from ratevault.operators.sizes import fits_broadcast
from ratevault.sources.scratch import materialize, scratch_scope
from ratevault.sources.store import Store, Tables
from ratevault.sources.tables import InputFolder, Table
from ratevault.vault.feeds import FEEDS, Feed
from ratevault.vault.marks import read_saved_watermarks, saved_watermarks_table
from ratevault.vault.mart import Vault

REMOVED_DUPLICATES = Table(
    "removed_repeats",
    {**SATELLITE.columns, "kept_hk": "string", "values_differ": "boolean"},
)
KEY_MAP = Table(
    "key_map",
    dict.fromkeys(("old_hk", "old_link_hk", "new_hk", "new_link_hk"), "string"),
)
UNKEYED_LINKS = Table("unkeyed_links", LINK.columns)
UNKEYED_RATES = Table("unkeyed_rates", SATELLITE.columns)
RESTATED_DATES = Table(
    "restated_dates",
    {
        "exchange_rate_hk": "string",
        "source": "string",
        "currency_pair": "string",
        "rate_timestamp": "timestamp",
        "old_rate_date": "date",
        "business_date": "date",
    },
)
RELINKED_RATES = Table(
    "relinked_rates",
    dict.fromkeys(
        (
            "exchange_rate_hk",
            "source",
            "old_link_hk",
            "new_link_hk",
            "currency_pair",
            "rate_type",
        ),
        "string",
    ),
)

_STAGE_AUXILIARY_TABLES = (
    INGESTED_FILES,
    RECOVERED_FETCHES,
    REJECTED_FETCHES,
    UNLOADABLE_ROWS,
)


def consolidate(vault: Vault, target: Store) -> Vault:
    """Compact the small folders from many loads into files range-partitioned by timestamp.

    Corrections are merged into the satellite, so reading the new vault does not require joining them.
    """
    partitioned_df = vault.satellite.repartitionByRange(
        "rate_timestamp", "exchange_rate_hk", "link_hk"
    )
    write_vault(target, "consolidate", replace(vault, satellite=partitioned_df), {})
    return Vault.of(target.snapshot())


@scratch_scope()
def remove_repeats(vault: Vault, target: Store) -> DataFrame:
    """Deduplicate observations, keeping the earliest load of each, and return the quarantined duplicates.

    A load in another time zone formats the timestamp differently and so stores the same observation
    under a new hash key. Rows with a null link or timestamp are never treated as duplicates.
    """
    observation_key = ["link_hk", "rate_timestamp"]
    values = struct("rate_value", "rate_date")
    load_order = struct(col("load_date").isNull(), "load_date", "exchange_rate_hk")
    duplicate_groups_df = (
        vault.satellite.dropna(subset=observation_key)
        .groupBy(*observation_key)
        .agg(
            min_by(struct("exchange_rate_hk", values.alias("values")), load_order),
            count("*"),
        )
        .toDF(*observation_key, "kept", "copies")
        .filter("copies > 1")
    )
    joined_df = lookup_join(
        vault.satellite, materialize(duplicate_groups_df), observation_key, "left"
    ).withColumns(
        {
            "kept_hk": col("kept.exchange_rate_hk"),
            "values_differ": ~values.eqNullSafe(col("kept.values")),
        }
    )
    is_retained = col("kept_hk").isNull() | (col("kept_hk") == col("exchange_rate_hk"))
    deduplicated_vault = replace(vault, satellite=joined_df.filter(is_retained))
    write_vault(
        target,
        "remove repeats",
        deduplicated_vault,
        {REMOVED_DUPLICATES: joined_df.filter(~is_retained)},
    )
    return target.read(REMOVED_DUPLICATES)


@scratch_scope()
def rekey(vault: Vault, target: Store, delimiter: str = "|") -> DataFrame:
    """Migrate to delimited hash keys that include the source, and return the old-to-new key mapping.

    Rows with a missing pair, source, type or timestamp get no key and go to ``UNKEYED_LINKS`` and
    ``UNKEYED_RATES``. A rate whose source differs from its link's gets a separate link. Duplicate
    observations get identical keys, so run :func:`remove_repeats` first.
    """
    if not delimiter:
        raise ValueError("the delimiter must not be empty")
    conventions = replace(vault.conventions, key_delimiter=delimiter)
    series_key = ["currency_pair", "record_source", "rate_type"]
    new_link_hk = conventions.link_key(*series_key)
    new_hk = conventions.satellite_key(*series_key, "rate_timestamp")
    has_series_key = expr(
        " AND ".join(f"{column} IS NOT NULL" for column in series_key)
    )
    has_rate_key = has_series_key & col("rate_timestamp").isNotNull()

    links_df = vault.named_links()
    rates_df = vault.named_satellite()
    if not fits_broadcast(links_df):
        # Four tables derive from these rows; materialize to avoid shuffling the satellite for each.
        rates_df = materialize(rates_df)
    link_aggregates = (
        F.min(column).alias(column)
        for column in ("currency_pair_hk", "rate_type_hk", "load_date")
    )
    new_links_df = (
        union_all([links_df, rates_df])
        .filter(has_series_key)
        .groupBy(*series_key)
        .agg(*link_aggregates)
    )
    rekeyed_vault = replace(
        vault,
        links=new_links_df.withColumn("link_hk", new_link_hk),
        satellite=rates_df.filter(has_rate_key).withColumns(
            {"exchange_rate_hk": new_hk, "link_hk": new_link_hk}
        ),
        conventions=conventions,
    )
    reports = {
        KEY_MAP: rates_df.select(
            "exchange_rate_hk", "link_hk", new_hk, new_link_hk
        ).toDF(*KEY_MAP.columns),
        UNKEYED_LINKS: links_df.filter(~has_series_key),
        UNKEYED_RATES: rates_df.filter(~has_rate_key),
    }
    write_vault(target, f"rekey with {delimiter}", rekeyed_vault, reports)
    return target.read(KEY_MAP)


def restate_dates(vault: Vault, target: Store, business_zone: str) -> DataFrame:
    """Recompute cash quote dates in the ``business_zone`` time zone, and return the rows whose date changed.

    Reference rates are published for an explicit date, which is left unchanged.
    """
    conventions = replace(vault.conventions, business_zone=business_zone)
    business_date = when(
        col("rate_type").isin(BUY, SELL), conventions.business_date("rate_timestamp")
    )
    rates_df = vault.named_satellite().withColumn("business_date", business_date)

    satellite_df = rates_df.withColumn(
        "rate_date", coalesce("business_date", "rate_date")
    )
    restated_vault = replace(vault, satellite=satellite_df, conventions=conventions)
    changed_df = rates_df.filter(
        "business_date IS NOT NULL AND business_date IS DISTINCT FROM rate_date"
    )
    report_df = changed_df.withColumnsRenamed(
        {"record_source": "source", "rate_date": "old_rate_date"}
    )
    write_vault(
        target,
        f"restate dates in {business_zone}",
        restated_vault,
        {RESTATED_DATES: report_df},
    )
    return target.read(RESTATED_DATES)


@scratch_scope()
def relink_orphans(vault: Vault, target: Store) -> DataFrame:
    """Relink orphaned rates by matching their hash keys, and return the relinked rates.

    A rate's key hashes its pair, type and timestamp, so it can be recomputed for each of its source's
    links and compared with the stored key. Unmatched orphans are left unchanged.
    """
    rate_key = ["exchange_rate_hk", "record_source", "rate_timestamp"]
    series_key = ["currency_pair", "record_source", "rate_type"]
    candidate_links_df = (
        vault.named_links()
        .dropna(subset=series_key)
        .groupBy(*series_key)
        .agg(F.min("link_hk").alias("new_link_hk"))
    )
    hash_matches = vault.conventions.satellite_key(
        *series_key, "rate_timestamp"
    ) == col("exchange_rate_hk")
    link_keys_df = vault.links.select("link_hk")

    orphans_df = materialize(
        lookup_join(vault.satellite, link_keys_df, "link_hk", "left_anti")
    )
    matches_by_rate = (
        lookup_join(orphans_df, candidate_links_df, "record_source")
        .filter(hash_matches)
        .groupBy(*rate_key)
    )
    matched_df = materialize(
        matches_by_rate.agg(
            F.min(struct("new_link_hk", "currency_pair", "rate_type")).alias("found")
        )
    )
    joined_df = lookup_join(orphans_df, matched_df, rate_key, "left").select(
        "*", "found.*"
    )

    repaired_df = SATELLITE.conform(
        joined_df.withColumn("link_hk", coalesce("new_link_hk", "link_hk"))
    )
    satellite_df = lookup_join(
        vault.satellite, link_keys_df, "link_hk", "left_semi"
    ).unionByName(repaired_df)
    column_renames = {"record_source": "source", "link_hk": "old_link_hk"}
    report_df = joined_df.filter("found IS NOT NULL").withColumnsRenamed(column_renames)
    write_vault(
        target,
        "relink orphans",
        replace(vault, satellite=satellite_df),
        {RELINKED_RATES: report_df},
    )
    return target.read(RELINKED_RATES)


def migrate_stage_state(
    old: Tables,
    target: Store,
    feeds: Sequence[Feed] = FEEDS,
    *,
    keep_marks: bool = True,
) -> None:
    """Copy the old stage and quarantine tables to a migrated vault, so its next refresh resumes from them.

    External Parquet stages are adopted instead of copied, since other tools keep writing to them.
    Tables written by the migration itself are left unchanged. ``keep_marks`` also copies any
    watermarks saved for a feed's next load.
    """
    target_snapshot = target.snapshot()
    feed_tables = (
        table
        for feed in feeds
        for table in (feed.stage, feed.archive, feed.absorbed.files)
    )
    tables = [
        table
        for table in (*feed_tables, *_STAGE_AUXILIARY_TABLES)
        if old.has_rows(table)
    ]
    tables = [
        table for table in tables if table.name not in target_snapshot.commits[0].parts
    ]
    external_paths = [
        (table, path) for table in tables for path in get_external_paths(old, table)
    ]
    if isinstance(old, InputFolder):
        tables_to_copy = {
            table: old.read(table) for table in tables if old.is_dump(table)
        }
    else:
        tables_to_copy = {table: old.read_own(table) for table in tables}
    tables_to_copy |= {
        saved_watermarks_table(feed): watermarks_df
        for feed in feeds
        if (watermarks_df := read_saved_watermarks(old, feed)) and keep_marks
    }

    with target.draft(label="carry over") as draft:
        if not draft.is_repeat:
            draft.write(tables_to_copy)
    for table, path in external_paths:
        with target.draft() as draft:
            draft.adopt(table, path)


def get_external_paths(tables: Tables, table: Table) -> list[str]:
    """Return the table's Parquet folders that are written by external tools."""
    if isinstance(tables, InputFolder):
        return (
            tables.paths(table)
            if tables.has_rows(table) and not tables.is_dump(table)
            else []
        )
    return tables.adopted_paths(table)


def write_vault(
    target: Store,
    migration_label: str,
    vault: Vault,
    extra_tables: Mapping[Table, DataFrame],
) -> None:
    """Commit a vault and extra tables to an empty warehouse, unless this migration was already applied."""
    with target.draft(label=migration_label) as draft:
        if draft.is_repeat:
            return
        if any(draft.before.has_rows(table) for table in VAULT_TABLES):
            raise ValueError(f"{target.location} already holds a vault")
        draft.write(
            {
                **vault.tables(),
                **vault.conventions.to_store(target.spark),
                **extra_tables,
            }
        )
