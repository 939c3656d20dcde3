"""Jobs that load the vault and publish the mart."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratevault.analytics.reference_rates import find_history_gaps
from ratevault.concurrency import map_concurrently
from ratevault.model import LINK, PAIR_HUB, SATELLITE, TYPE_HUB, VAULT_TABLES
from ratevault.operators.joins import union_all
from ratevault.plans.workspace import (
    STAGE_TABLES,
    default_load_time,
    open_tables,
    read_vault,
    open_standalone_workspace,
    open_workspace,
    open_workspace_with_inputs,
)
from ratevault.sources.targets import open_target
from ratevault.vault import export, extract, jobs, load, serving, totals
from ratevault.vault.feeds import CASH_FEED, FEEDS, REFERENCE_FEED
from ratevault.vault.refresh import refresh

_ALL_TABLES = (*STAGE_TABLES, *VAULT_TABLES)


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Ingest both feeds, load all pending rows into the vault and summarise the refreshed mart.

    This is the main job to schedule. The result has one row per source and rate type, and
    ``added_rows`` shows which sources delivered data. If one feed fails, the other is still loaded
    before the error is raised.
    """
    load_time = load_time or default_load_time(location)
    warehouse = open_workspace_with_inputs(spark, data_dir, _ALL_TABLES, location)
    return refresh(warehouse, open_tables(spark, data_dir), load_time).summary()


def cash_feed_end_to_end(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Stage only the cash feed's landed pages, load them into the vault and return the mart.

    Cash desks are polled more often than banks, so this feed can be scheduled separately.
    """
    load_time = load_time or default_load_time(location)
    warehouse = open_standalone_workspace(spark, location)
    return refresh(warehouse, open_tables(spark, data_dir), load_time, [CASH_FEED]).mart


def reference_feed_end_to_end(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Stage only the reference feed's landed XML responses, load them into the vault and return the mart.

    Weekend responses contain no rate; the job then succeeds without loading any rows.
    """
    load_time = load_time or default_load_time(location)
    warehouse = open_standalone_workspace(spark, location)
    return refresh(
        warehouse, open_tables(spark, data_dir), load_time, [REFERENCE_FEED]
    ).mart


def load_cash_to_vault(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load the pending cash stage rows as buy and sell rates; return the inserted satellite rows.

    A row is pending if it is newer than its source's last load. New pairs and links are also inserted,
    and rows whose source name exceeds the vault's length limit are quarantined.
    """
    load_time = load_time or default_load_time(location)
    warehouse = open_workspace_with_inputs(spark, data_dir, _ALL_TABLES, location)
    return jobs.run_load(warehouse, load_time, [CASH_FEED]).read(SATELLITE)


def load_reference_to_vault(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load the pending reference stage rows; return the inserted satellite rows.

    Works like the cash load, except that each rate keeps the effective date published by its bank.
    """
    load_time = load_time or default_load_time(location)
    warehouse = open_workspace_with_inputs(spark, data_dir, _ALL_TABLES, location)
    return jobs.run_load(warehouse, load_time, [REFERENCE_FEED]).read(SATELLITE)


def backfill_late_rows(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill late-arriving stage rows that are behind the watermarks; return the inserted satellite rows.

    A row that is staged after a load but timestamped before it is never pending. This backfill
    inserts such rows without advancing any watermark.
    """
    return load.backfill(
        open_workspace_with_inputs(spark, data_dir, _ALL_TABLES, location)
    ).read(SATELLITE)


def backfill_reference_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill missing reference rates from the landed XML responses; return the inserted satellite rows.

    Some responses contain months of rates, so a missed poll can be recovered without refetching.
    Run ``backfill_late_rows`` first, since directly observed rates are preferable.
    """
    warehouse = open_workspace_with_inputs(spark, data_dir, _ALL_TABLES, location)
    records = extract.extract_history_records(
        open_tables(spark, data_dir).read(REFERENCE_FEED.landed)
    )
    return load.backfill_history(
        warehouse, find_history_gaps(records, warehouse.vault().quotes())
    ).read(SATELLITE)


def bootstrap_vault(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Create a vault with a full load of both stages; return row counts and key ranges per table and source.

    Use for an initial load or a rebuild. Ignores vault tables in ``data_dir`` and all watermarks.
    """
    load_time = load_time or default_load_time(location)
    warehouse = open_workspace_with_inputs(spark, data_dir, STAGE_TABLES, location)
    load.bootstrap(warehouse, load_time)
    warehouse.create_schemas()
    return totals.summarize_vault(warehouse.vault())


def scheduled_load_catch_up(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    first_load: datetime = datetime(2024, 2, 5, tzinfo=UTC),
    every_hours: int = 7 * 24,
    loads: int = 4,
) -> DataFrame:
    """Process the stage backlog in successive scheduled loads; return insert totals per source and load.

    After downtime this produces the same load dates as the missed loads would have, unlike a single
    large load.
    """
    schedule = [
        first_load + timedelta(hours=every_hours * load_index)
        for load_index in range(loads)
    ]
    return totals.inserts_by_source(
        load.catch_up(
            open_workspace_with_inputs(spark, data_dir, _ALL_TABLES, location), schedule
        )
    )


def strict_load_all_or_nothing(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load each source atomically; return the outcome per feed and source.

    The standard load resolves conflicting quotes by taking the higher rate. This one rejects the
    entire source on both feeds and leaves its rows pending for manual review.
    """
    load_time = load_time or default_load_time(location)
    warehouse = open_workspace_with_inputs(spark, data_dir, _ALL_TABLES, location)
    return (
        load.load_strict(warehouse, load_time)
        .read(load.LOAD_OUTCOMES)
        .drop("load_time")
    )


def onboard_new_sources(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load the sources that are new to the vault; return insert totals per series.

    Their history can be loaded and inspected without affecting existing sources.
    """
    load_time = load_time or default_load_time(location)
    return totals.inserts_by_series(
        load.onboard_sources(
            open_workspace_with_inputs(spark, data_dir, _ALL_TABLES, location),
            load_time,
        )
    )


def concurrent_feed_loads(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load both stages concurrently into one new vault; return the pair hub with satellite counts.

    The loads run independently. If both contain a pair, the first to commit is recorded as having
    loaded it; nothing else depends on timing.
    """
    load_time = load_time or default_load_time(location)
    warehouse = open_workspace_with_inputs(spark, data_dir, STAGE_TABLES, location)
    map_concurrently(
        spark, lambda feed: load.bootstrap(warehouse, load_time, [feed]), FEEDS
    )
    return totals.pair_totals(warehouse.snapshot())


def hub_merge(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Merge incoming pairs and rate types into the hubs; return both hubs with inserted rows flagged.

    Existing keys keep their original load date and record source. No rates are loaded.
    """
    load_time = load_time or default_load_time(location)
    merged = load.merge_keys(
        open_workspace_with_inputs(spark, data_dir, _ALL_TABLES, location),
        load_time,
        links=False,
    )
    columns = (
        "hub",
        "hash_key",
        "business_key",
        "load_date",
        "record_source",
        "inserted",
    )
    return union_all(
        totals.with_inserted_flag(merged, hub).select(lit(name), "*").toDF(*columns)
        for name, hub in {"currency_pair": PAIR_HUB, "rate_type": TYPE_HUB}.items()
    )


def link_merge(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Merge incoming links into the link table; return it with inserted rows flagged.

    A link identifies a source, pair and rate type. No rates are loaded, so the stage rows stay pending.
    """
    load_time = load_time or default_load_time(location)
    warehouse = open_workspace_with_inputs(spark, data_dir, _ALL_TABLES, location)
    return totals.with_inserted_flag(
        load.merge_keys(warehouse, load_time, hubs=False), LINK
    )


def publish_rate_mart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the mart view over the vault and return it, newest first.

    The view has one row per satellite row, with null names for unmatched keys. It only needs to be
    published once and reflects all subsequent loads.
    """
    return jobs.run_publish(
        open_workspace_with_inputs(spark, data_dir, VAULT_TABLES, location)
    )


def export_mart_for_dashboards(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    target: str = "dashboards",
) -> DataFrame:
    """Export the mart to a named target; return control totals computed from the export.

    The totals per day and rate type verify that the export is complete. A ``target`` with no configured
    path is written under ``exports`` in the warehouse.
    """
    warehouse = open_workspace(spark, location)
    store = open_target(
        spark, target, default_path=f"{warehouse.location}/exports/{target}"
    )
    return export.control_totals(
        export.export_mart(
            read_vault(spark, data_dir), store, f"{warehouse.name}_{target}"
        )
    )


def serve_mart_at_fixed_address(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime | None = None,
    target: str = "mart",
) -> DataFrame:
    """Serve the mart at a target's path and load pending rows; return per-series totals before and after.

    The served mart persists after this job and is refreshed by every subsequent warehouse load. Both
    sets of totals are computed by reading only the serving path.
    """
    warehouse = open_workspace_with_inputs(spark, data_dir, _ALL_TABLES, location)
    mart_path = warehouse.serve_mart(target)
    mart_before_load = serving.read_served_mart(spark, mart_path)
    jobs.run_load(warehouse, load_time or default_load_time(location))
    return totals.series_growth(
        mart_before_load, serving.read_served_mart(spark, mart_path)
    )
