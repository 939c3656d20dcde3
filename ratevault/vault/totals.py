"""Load metrics computed from the stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from ratevault.functions.keys import hash_key
from ratevault.functions.utc import timestamp_literal
from ratevault.model import INITIAL_HIGH_WATER_MARK, LINK, PAIR_HUB, SATELLITE
from ratevault.operators.joins import lookup_join, union_all
from ratevault.sources.store import Draft, Snapshot
from ratevault.sources.tables import Table
from ratevault.vault.feeds import FEEDS, Feed, read_stages
from ratevault.vault.marks import SOURCE_WATERMARKS
from ratevault.vault.mart import SERIES, Vault, exact_sum


def summarize_vault(vault: Vault) -> DataFrame:
    """Return the row count and key range for each vault table and source."""
    keys_df = union_all(
        df.select(
            lit(table.name).alias("vault_table"),
            "record_source",
            col(table.first_column).alias("key"),
        )
        for table, df in vault.tables().items()
    )
    return keys_df.groupBy("vault_table", "record_source").agg(
        count("*").alias("row_count"),
        F.min("key").alias("min_key"),
        F.max("key").alias("max_key"),
    )


def with_inserted_flag(load: Draft, table: Table) -> DataFrame:
    """Return the table after the load, with an ``inserted`` column flagging the rows the load added."""
    existing_df = load.before.read(table)
    inserted_df = load.read(table)
    return existing_df.withColumn("inserted", lit(False)).union(
        inserted_df.withColumn("inserted", lit(True))
    )


def inserts_by_source(loads: Iterable[Draft]) -> DataFrame:
    """Summarize inserted rows by load and source: previous watermark, row count and timestamp range."""
    metric_columns = ["inserted_rows", "first_timestamp", "last_timestamp"]

    def summarize_inserts(load: Draft) -> DataFrame:
        by_source = load.read(SATELLITE).groupBy("load_date", "record_source")
        metrics_df = by_source.agg(
            count("*"), F.min("rate_timestamp"), F.max("rate_timestamp")
        )
        watermarks_df = load.read(SOURCE_WATERMARKS).toDF("source", "mark")
        return metrics_df.toDF("load_date", "source", *metric_columns).join(
            watermarks_df, "source", "left"
        )

    previous_watermark = coalesce(
        "mark", timestamp_literal(INITIAL_HIGH_WATER_MARK)
    ).alias("previous_mark")
    return union_all(map(summarize_inserts, loads)).select(
        "load_date", "source", previous_watermark, *metric_columns
    )


def inserts_by_series(load: Draft, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Summarize a load's inserted rows by series, flagging currency pairs that were already in the hub."""
    series_df = _series_totals(load.read(SATELLITE), load.before, feeds)
    existing_pairs_df = load.before.read(PAIR_HUB).selectExpr(
        "currency_pair_hk", "true AS known"
    )
    return lookup_join(series_df, existing_pairs_df, "currency_pair_hk", "left").select(
        "source",
        "currency_pair",
        "rate_type",
        "link_hk",
        col("known").isNotNull().alias("pair_was_known"),
        "quote_count",
        "rate_sum",
        "first_timestamp",
        "last_timestamp",
    )


def pair_totals(snapshot: Snapshot, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return the pair hub with ``satellite_rows``, the satellite row count across each pair's staged series."""
    series_df = _series_totals(snapshot.read(SATELLITE), snapshot, feeds)
    pair_counts_df = series_df.groupBy("currency_pair_hk").agg(
        F.sum("quote_count").alias("satellite_rows")
    )
    return (
        snapshot.read(PAIR_HUB)
        .drop("load_date")
        .join(pair_counts_df, "currency_pair_hk", "left")
    )


def link_totals(snapshot: Snapshot, load: Draft) -> DataFrame:
    """Count satellite rows, rows added by ``load`` and matching link rows for each link key in the satellite."""
    tagged_df = union_all(
        [
            snapshot.read(SATELLITE).selectExpr(
                "link_hk", "rate_timestamp", "true AS stored"
            ),
            load.read(SATELLITE).selectExpr("link_hk", "true AS added"),
            snapshot.read(LINK).selectExpr("link_hk", "true AS linked"),
        ]
    )
    totals_df = tagged_df.groupBy("link_hk").agg(
        count("stored").alias("row_count"),
        count("added").alias("added_rows"),
        F.max("rate_timestamp").alias("last_timestamp"),
        count("linked").alias("link_rows"),
    )
    return totals_df.filter("link_hk IS NOT NULL AND row_count > 0")


def series_growth(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two mart snapshots by series: both row counts, plus the rate sum and latest timestamp of ``after_df``."""
    tagged_dfs = [
        before_df.selectExpr(*SERIES, "false AS is_after"),
        after_df.withColumn("is_after", lit(True)),
    ]
    return (
        union_all(tagged_dfs)
        .groupBy(*SERIES)
        .agg(
            count_if(~col("is_after")).alias("rows_before"),
            count_if("is_after").alias("rows_after"),
            exact_sum("rate").alias("rate_sum"),
            F.max("rate_timestamp").alias("last_timestamp"),
        )
    )


def _series_totals(
    satellite_df: DataFrame, snapshot: Snapshot, feeds: Sequence[Feed]
) -> DataFrame:
    """Aggregate satellite rows by series.

    Names come from the staging tables because series with the same hash key share one link row.
    """
    totals_df = satellite_df.groupBy(
        col("record_source").alias("exchange_name"), "link_hk"
    ).agg(
        count("*").alias("quote_count"),
        exact_sum("rate_value").alias("rate_sum"),
        F.min("rate_timestamp").alias("first_timestamp"),
        F.max("rate_timestamp").alias("last_timestamp"),
    )
    names_df = union_all(
        feed.with_links(stage_df.select("exchange_name", "currency_code").distinct())
        for feed, stage_df in read_stages(snapshot, feeds).items()
    )
    return (
        totals_df.join(names_df, ["exchange_name", "link_hk"])
        .withColumn("currency_pair_hk", hash_key("currency_code"))
        .withColumnsRenamed(
            {"exchange_name": "source", "currency_code": "currency_pair"}
        )
    )
