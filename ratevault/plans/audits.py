"""Data quality checks for the fetches, the stage and the vault."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratevault.analytics import reference_rates
from ratevault.model import PAIR_HUB, REFERENCE_DOCUMENTS, VAULT_TABLES
from ratevault.operators.joins import union_all
from ratevault.plans.workspace import (
    STAGE_TABLES,
    default_load_time,
    open_tables,
    read_quotes,
    read_table,
    read_vault,
    open_workspace,
)
from ratevault.quality import extraction, fetches, names, stage, vault
from ratevault.vault import extract
from ratevault.vault.corrections import read_corrected_satellite
from ratevault.vault.feeds import FEEDS, read_stages
from ratevault.vault.mart import Vault


def poll_schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed and failed polls per feed, source and pair.

    Slots without a fetch indicate a crawler problem; polled slots without a response indicate a source problem.
    """
    tables = open_tables(spark, data_dir)
    return union_all(
        fetches.compute_schedule_coverage(feed, tables.read(feed.landed))
        for feed in FEEDS
    )


def extraction_health(
    spark: SparkSession, data_dir: str, broken_after: int = 3
) -> DataFrame:
    """Report whether the responses for each feed, source and pair can still be parsed.

    A site that changes its layout keeps responding, so no outage is reported, but its fetches are
    repeatedly quarantined. Update the extraction for a ``broken`` source and retry those fetches.
    """
    tables = open_tables(spark, data_dir)
    return extraction.compute_extraction_health(
        {feed: tables.read(feed.landed) for feed in FEEDS}, broken_after
    )


def misread_reference_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reference rates that ingestion accepts although the response states a different rate or date.

    These are prices per 100 units parsed as unit prices, and historical rates parsed as next-day rates.
    """
    return extraction.find_misread_rates(
        read_table(spark, data_dir, REFERENCE_DOCUMENTS)
    )


def reference_refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reference rate requests that got no usable response and should be retried.

    A well-formed response without a rate is usable: it means that there is no rate for that day.
    """
    return fetches.find_refetch_requests(
        read_table(spark, data_dir, REFERENCE_DOCUMENTS)
    )


def reference_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reference rates that are present in a landed response but missing from the vault.

    ``backfill_reference_history`` backfills them from landed data, without refetching from the bank.
    """
    records = extract.extract_history_records(
        read_table(spark, data_dir, REFERENCE_DOCUMENTS)
    )
    return reference_rates.find_history_gaps(records, read_quotes(spark, data_dir))


def source_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's high-water mark and its backlog of staged data.

    The high-water mark is the time of the source's last load. An old ``oldest_pending`` means that
    loads are falling behind.
    """
    tables = open_tables(spark, data_dir)
    return stage.compute_high_water_marks(
        read_stages(tables), read_corrected_satellite(tables)
    )


def pending_stage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct quotes that the next loads would read.

    This is a dry run: nothing is written to the warehouse, and all conflicting quotes are included.
    """
    tables = open_tables(spark, data_dir)
    return stage.find_pending_rows(
        read_stages(tables), read_corrected_satellite(tables), tables.read(PAIR_HUB)
    )


def late_stage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving stage rows that are missing from the vault and that incremental loads will skip.

    They are at or before their source's high-water mark. ``backfill_late_rows`` loads them.
    """
    tables = open_tables(spark, data_dir)
    return stage.find_late_rows(read_stages(tables), read_corrected_satellite(tables))


def load_run_audit(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Persist and return an audit of how an incremental load handles every staged value.

    Per feed and source, the five counts sum to the number of staged values, so every value is
    accounted for. The vault itself is not changed.
    """
    load_time = load_time or default_load_time(location)
    tables = open_tables(spark, data_dir)
    store = open_workspace(spark, location)
    return stage.audit_load(
        read_stages(tables), read_corrected_satellite(tables), store, load_time
    ).drop("load_time")


def stage_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate staged quotes, whether identical or conflicting.

    More than one version means that the duplicates conflict and a load has to choose between them.
    """
    stages = read_stages(open_tables(spark, data_dir))
    return union_all(
        stage.find_duplicates(feed, stage_df) for feed, stage_df in stages.items()
    )


def satellite_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find satellite keys that would collide across staged sources.

    The original key omits the source, so it is not a valid primary key. ``rekey_satellite`` fixes this.
    """
    stages = read_stages(open_tables(spark, data_dir))
    return union_all(
        stage.find_key_collisions(feed, stage_df) for feed, stage_df in stages.items()
    )


def stage_vault_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stage and the satellite in both directions, per link.

    Unlike the checks based on high-water marks, this also finds rates that were changed or purged
    after loading.
    """
    tables = open_tables(spark, data_dir)
    return stage.reconcile(read_stages(tables), read_corrected_satellite(tables))


def vault_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the vault.

    Parquet does not enforce referential integrity, and reports silently drop rates with unresolved keys.
    ``relink_orphan_rates`` repairs most of those.
    """
    return vault.find_orphans(read_vault(spark, data_dir))


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls, length violations and duplicate keys for every stage and vault column.

    Every column has a row, even without violations, so that reports from different days can be compared.
    """
    tables = open_tables(spark, data_dir)
    tables_to_check = (*STAGE_TABLES, *VAULT_TABLES)
    return union_all(
        vault.constraint_report(table.name, tables.read(table).drop("fetch_id"))
        for table in tables_to_check
    )


def hash_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored hash keys that do not match the hash of their business keys.

    A mismatch usually means that a load ran in another time zone, which duplicates an observation.
    """
    return vault.audit_hash_keys(read_vault(spark, data_dir))


def look_alike_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source and pair names that are near-duplicates of a more frequent name.

    Keys hash the exact string, so different casing, extra whitespace or a Cyrillic homoglyph creates
    a separate series that dashboards never show alongside the canonical one.
    """
    tables = open_tables(spark, data_dir)
    return names.find_name_variants(Vault.of(tables).history(), read_stages(tables))


def outlier_quotes(
    spark: SparkSession, data_dir: str, deviation: float = 0.2
) -> DataFrame:
    """Find rates that are outliers relative to that day's quotes from all sources.

    Flags non-positive rates and rates whose relative deviation from the median exceeds ``deviation``,
    such as those with a misplaced decimal separator.
    """
    return vault.find_outliers(read_quotes(spark, data_dir), deviation)
