"""Data quality checks on staging tables: pending, late and duplicate rows, and vault reconciliation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from ratevault.functions.utc import timestamp_literal
from ratevault.model import INITIAL_HIGH_WATER_MARK, VAULT_RATE_DECIMAL
from ratevault.operators.joins import lookup_join, union_all
from ratevault.sources.scratch import materialize
from ratevault.sources.spans import TimeRange
from ratevault.sources.store import Store
from ratevault.sources.tables import Table
from ratevault.vault.conventions import Conventions
from ratevault.vault.feeds import QUOTE_KEY, Feed, Stages
from ratevault.vault.inserts import InsertCandidates
from ratevault.vault.marks import (
    is_loadable,
    is_pending,
    with_satellite_watermarks,
    compute_source_watermarks,
    with_watermarks,
)

_AUDIT_COUNTS = (
    "staged_values",
    "behind_mark",
    "rejected",
    "collapsed",
    "already_held",
    "inserted",
)

LOAD_AUDIT = Table(
    "load_audit",
    {
        "load_time": "timestamp",
        "feed": "string",
        "source": "string",
        **dict.fromkeys(_AUDIT_COUNTS, "bigint"),
    },
)


def compute_high_water_marks(stages: Stages, satellite: DataFrame) -> DataFrame:
    """Return the high-water mark, row counts and pending backlog of each source in staging or the satellite."""
    by_source = satellite.filter("record_source IS NOT NULL").groupBy(
        col("record_source").alias("exchange_name")
    )
    load_stats = materialize(
        by_source.agg(
            F.max("load_date").alias("last_load"), count("*").alias("loaded_rows")
        )
    )
    staged_dfs = [
        lookup_join(df, load_stats.drop("loaded_rows"), "exchange_name", "left")
        for df in stages.values()
    ]
    return (
        union_all([*staged_dfs, load_stats])
        .withColumn(
            "mark", coalesce("last_load", timestamp_literal(INITIAL_HIGH_WATER_MARK))
        )
        .groupBy(col("exchange_name").alias("source"), "mark")
        .agg(
            coalesce(F.max("loaded_rows"), lit(0)).alias("satellite_rows"),
            count("staged_at").alias("staged_rows"),
            count_if(is_pending()).alias("pending_rows"),
            F.min(when(is_pending(), col("staged_at"))).alias("oldest_pending"),
        )
    )


def find_pending_rows(
    stages: Stages, satellite: DataFrame, pair_hub: DataFrame
) -> DataFrame:
    """Return the distinct quotes the next load would read, flagging pairs that exist in the hub. Read-only."""
    known_pairs = pair_hub.selectExpr(
        "currency_pair_id AS currency_code", "true AS known"
    ).distinct()

    def select_pending(feed: Feed, df: DataFrame) -> DataFrame:
        flagged = lookup_join(
            df.filter(is_pending()), known_pairs, "currency_code", "left"
        )
        return feed.tag(
            flagged.select(*QUOTE_KEY, *feed.value_columns, "known").distinct()
        )

    quotes = union_all(
        select_pending(feed, df)
        for feed, df in with_watermarks(
            stages, compute_source_watermarks(satellite)
        ).items()
    )
    return quotes.withColumn("pair_is_known", col("known").isNotNull()).drop("known")


def find_late_rows(stages: Stages, satellite: DataFrame) -> DataFrame:
    """Return staged rows behind their source's high-water mark that have a rate missing from the satellite."""
    watermarked = with_satellite_watermarks(stages, satellite)
    existing_keys = (
        InsertCandidates(watermarked, ~is_pending(), col("mark"))
        .held(satellite)
        .toDF("link_hk", "staged_at")
    )
    # Deduplicate before the anti join to avoid skew; the final join restores the duplicates.
    skipped = union_all(
        feed.tag(
            feed.with_links(
                df.filter(~is_pending()).select(*QUOTE_KEY, "mark").distinct()
            )
        )
        for feed, df in watermarked.items()
    )
    missing = (
        skipped.join(existing_keys, existing_keys.columns, "left_anti")
        .select("feed", *QUOTE_KEY, "mark")
        .distinct()
    )
    staged = union_all(
        feed.tag(df.select("rid", *QUOTE_KEY)) for feed, df in stages.items()
    )
    return lookup_join(staged, materialize(missing), ["feed", *QUOTE_KEY]).select(
        *staged.columns, "mark"
    )


def audit_load(
    stages: Stages, satellite: DataFrame, store: Store, load_time: datetime
) -> DataFrame:
    """Count staged values by feed, source and outcome in the next load, and append the counts to ``LOAD_AUDIT``."""
    watermarked = with_satellite_watermarks(stages, satellite)
    is_eligible = is_pending() & is_loadable()
    existing_keys = (
        InsertCandidates(watermarked, is_eligible, timestamp_literal(load_time))
        .held(satellite)
        .toDF("link_hk", "due_at")
    )

    def count_staged_values(feed: Feed, df: DataFrame) -> DataFrame:
        # Ineligible values need no timestamp, so partial aggregation combines them per series before the shuffle.
        flagged = df.withColumns(
            {"pending": is_pending(), "due_at": when(is_eligible, col("staged_at"))}
        )
        by_quote = flagged.groupBy(
            "exchange_name", "currency_code", "pending", "due_at"
        )
        return feed.tag(feed.with_links(by_quote.agg(count("*").alias("copies"))))

    counts = (
        union_all(count_staged_values(feed, df) for feed, df in watermarked.items())
        .join(
            existing_keys.withColumn("held", lit(True)), existing_keys.columns, "left"
        )
        .groupBy("feed", col("exchange_name").alias("source"))
        .agg(
            expr("sum(copies) AS staged_values"),
            expr("sum(if(pending, 0, copies)) AS behind_mark"),
            expr("sum(if(pending AND due_at IS NULL, copies, 0)) AS rejected"),
            expr("sum(if(due_at IS NULL, 0, copies - 1)) AS collapsed"),
            expr("count(held) AS already_held"),
            expr("count(due_at) - count(held) AS inserted"),
        )
    )
    with store.draft() as draft:
        draft.write(
            {LOAD_AUDIT: counts.withColumn("load_time", timestamp_literal(load_time))}
        )
    return draft.read(LOAD_AUDIT)


def find_duplicates(feed: Feed, staged: DataFrame) -> DataFrame:
    """Return quotes staged more than once. A ``version_count`` above 1 indicates conflicting values."""
    return feed.tag(
        staged.groupBy(*QUOTE_KEY, *feed.value_columns)
        .agg(count("*").alias("rows"), F.min("rid").alias("rid"))
        .groupBy(*QUOTE_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("version_count"),
            F.min("rid").alias("first_rid"),
        )
        .filter("row_count > 1")
    )


def find_key_collisions(feed: Feed, staged: DataFrame) -> DataFrame:
    """Return satellite keys that collide under the original convention when sources quote a pair at the same time."""
    collision_columns = ["source_count", "first_source", "last_source"]
    colliding_key = Conventions().satellite_key(
        "currency_code", "first_source", "rate_type", "staged_at"
    )
    return (
        staged.select(*QUOTE_KEY)
        .distinct()
        .groupBy("staged_at", "currency_code")
        .agg(count("*"), F.min("exchange_name"), F.max("exchange_name"))
        .toDF("staged_at", "currency_code", *collision_columns)
        .filter("source_count > 1")
        .withColumn("rate_type", explode(lit(list(feed.rate_columns))))
        .select(
            colliding_key.alias("exchange_rate_hk"),
            "currency_code",
            "rate_type",
            "staged_at",
            *collision_columns,
        )
    )


def reconcile(stages: Stages, satellite: DataFrame) -> DataFrame:
    """Count matching, differing, staging-only and vault-only observations per link.

    The satellite is read from the earliest staged timestamp onwards, since older staged rows may be purged.
    """
    time_range = TimeRange.scan(union_all(stages.values()), "staged_at").onwards()
    loaded = satellite.filter(
        col("link_hk").isNotNull() & time_range.holds("rate_timestamp")
    )
    staged = union_all(feed.observations(df) for feed, df in stages.items())
    comparison_dfs = [
        staged.selectExpr(
            "link_hk",
            "staged_at AS at",
            f"CAST(rate AS {VAULT_RATE_DECIMAL}) AS staged",
            "false AS in_vault",
        ),
        loaded.selectExpr(
            "link_hk",
            "rate_timestamp AS at",
            "rate_value AS loaded",
            "true AS in_vault",
        ),
    ]
    return (
        union_all(comparison_dfs)
        .groupBy("link_hk", "at")
        .agg(*(F.max(name).alias(name) for name in ("staged", "loaded", "in_vault")))
        .groupBy("link_hk")
        .agg(
            expr("count_if(staged = loaded) AS matched"),
            expr(
                "count_if(staged IS NOT NULL AND in_vault AND staged IS DISTINCT FROM loaded) AS differing"
            ),
            expr("count_if(NOT in_vault) AS stage_only"),
            expr("count_if(staged IS NULL) AS vault_only"),
        )
    )
