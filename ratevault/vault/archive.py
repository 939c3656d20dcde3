"""Keep the staging tables small by archiving rows that are verified to be in the vault."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from ratevault.model import VAULT_RATE_DECIMAL
from ratevault.operators.joins import lookup_join, union_all
from ratevault.sources.ledgers import list_files
from ratevault.sources.scratch import materialize_with_time_range
from ratevault.sources.spans import TimeRange
from ratevault.sources.store import Draft, Store, Tables
from ratevault.vault.corrections import read_corrected_satellite
from ratevault.vault.feeds import FEEDS, QUOTE_KEY, Feed, read_stages


def archive_stages(warehouse: Store, feeds: Sequence[Feed] = FEEDS) -> Draft:
    """Move quotes whose rates all match the satellite to their feed's archive, in a single commit.

    All rows of a quote are archived or retained together. An adopted (external) staging table becomes
    warehouse-managed; files added to its directory later are copied in when it is adopted again.
    """
    with warehouse.draft() as draft:
        adopted_paths = {
            feed.name: paths
            for feed in feeds
            if (paths := draft.before.adopted_paths(feed.stage))
        }
        files = {
            name: list_files(warehouse.spark, paths)
            for name, paths in adopted_paths.items()
        }
        satellite = read_corrected_satellite(draft.before)
        for feed, stage_df in read_stages(draft.before, feeds).items():
            archivable_keys, time_range = materialize_with_time_range(
                _find_archivable_quotes(feed, stage_df, satellite), "staged_at"
            )
            if time_range.is_empty:
                continue
            ledger_writes = (
                {feed.absorbed.files: files[feed.name]} if feed.name in files else {}
            )
            draft.write(
                {
                    feed.archive: lookup_join(
                        stage_df, archivable_keys, QUOTE_KEY, "left_semi"
                    ),
                    **ledger_writes,
                }
            )
            draft.write(
                {
                    feed.stage: lookup_join(
                        stage_df, archivable_keys, QUOTE_KEY, "left_anti"
                    )
                },
                replaces=True,
            )
    return draft


def get_archive_status(tables: Tables, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return every staged and archived row with its ``outcome``.

    The outcome is ``archived`` for archived rows. For staged rows it is ``kept_unloaded`` if any of the
    quote's rate types is missing from the satellite, and ``kept_differing`` otherwise.
    """
    satellite = read_corrected_satellite(tables)
    columns = ["rid", *QUOTE_KEY, "outcome"]

    def get_feed_status(feed: Feed, stage_df: DataFrame) -> DataFrame:
        loaded = _find_fully_matched_quotes(
            feed, stage_df, satellite, ["link_hk", "staged_at"]
        ).withColumn("loaded", lit(True))
        outcome = when(col("loaded"), "kept_differing").otherwise("kept_unloaded")
        retained = lookup_join(stage_df, loaded, QUOTE_KEY, "left").withColumn(
            "outcome", outcome
        )
        archived = tables.read(feed.archive).withColumn("outcome", lit("archived"))
        return feed.tag(retained.select(*columns).union(archived.select(*columns)))

    return union_all(
        get_feed_status(feed, stage_df)
        for feed, stage_df in read_stages(tables, feeds).items()
    )


def _find_archivable_quotes(
    feed: Feed, stage_df: DataFrame, satellite: DataFrame
) -> DataFrame:
    return _find_fully_matched_quotes(
        feed, stage_df, satellite, ["link_hk", "staged_at", "rate_value"]
    )


def _find_fully_matched_quotes(
    feed: Feed, stage_df: DataFrame, satellite: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the keys of quotes that match a satellite row on ``join_keys`` for every rate type."""
    pruned_satellite = satellite.filter(
        TimeRange.scan(stage_df, "staged_at").holds("rate_timestamp")
    )
    existing_keys = (
        pruned_satellite.withColumnRenamed("rate_timestamp", "staged_at")
        .select(*join_keys)
        .distinct()
    )
    rates = feed.observations(stage_df).withColumn(
        "rate_value", col("rate").cast(VAULT_RATE_DECIMAL)
    )
    match_counts = (
        rates.join(existing_keys, join_keys, "left_semi").groupBy(*QUOTE_KEY).count()
    )
    return match_counts.filter(col("count") == len(feed.rate_columns)).drop("count")
