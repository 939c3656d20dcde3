"""Load staged data into the vault.

Each load reads one snapshot and makes one atomic commit. A failed load leaves the tables and
watermarks unchanged, so it can be resumed by rerunning it.
Loads may run concurrently; keys that another load commits first are skipped. Each load
returns its committed draft, from which the inserted rows and their counts can be read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    lit,
    struct,
    timestamp_micros,
    when,
)

from ratevault.functions.utc import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    timestamp_literal,
    midnight_micros,
)
from ratevault.model import (
    INITIAL_HIGH_WATER_MARK,
    MAX_STAGE_PAIR_LENGTH,
    SATELLITE,
    SATELLITE_CORRECTIONS,
    STAGE_RATE_DECIMAL,
)
from ratevault.operators.joins import lookup_join, union_all
from ratevault.sources.scratch import materialize
from ratevault.sources.store import Draft, Snapshot, Store
from ratevault.sources.tables import Table
from ratevault.vault.corrections import CORRECTED_COLUMNS, current_generation
from ratevault.vault.feeds import (
    FEEDS,
    QUOTE_KEY,
    REFERENCE_FEED,
    Feed,
    Stages,
    apply_vault_conventions,
    read_stages,
)
from ratevault.vault.inserts import (
    SOURCE_PRECEDENCE_ORDER,
    SHORTEST_PAIR_ORDER,
    InsertCandidates,
)
from ratevault.vault.marks import (
    is_loadable,
    is_pending,
    read_saved_watermarks,
    saved_watermarks_table,
    snapshot_watermarks,
    with_watermarks,
)

LOAD_OUTCOMES = Table(
    "strict_load_outcomes",
    {
        "load_time": "timestamp",
        "feed": "string",
        "source": "string",
        "pending_rows": "bigint",
        "conflicts": "bigint",
        "outcome": "string",
    },
)


def load_pending(
    warehouse: Store,
    load_time: datetime,
    feeds: Sequence[Feed] = FEEDS,
    *,
    until: datetime | None = None,
    as_of: Snapshot | None = None,
) -> Draft:
    """Incrementally load rows staged after their source's watermark, up to and including ``until``.

    Loads given the same ``as_of`` snapshot start from the same watermarks.
    """
    with warehouse.draft(as_of=as_of) as draft:
        write_pending(draft, load_time, feeds, until)
    return draft


def write_pending(
    draft: Draft,
    load_time: datetime,
    feeds: Sequence[Feed],
    until: datetime | None = None,
) -> InsertCandidates:
    """Write pending stage rows to an open draft; see :func:`load_pending`.

    Watermarks never decrease, so stage folders and adopted files already processed by a load without
    ``until`` cannot yield new rows and are not read again.
    """
    snapshot = draft.before
    watermarks = snapshot_watermarks(draft)
    stages, notes = {}, {}
    for feed in feeds:
        parts = snapshot.unconsumed_parts(feed.stage)
        adopted_paths = snapshot.adopted_paths(feed.stage)
        unread_dfs = (
            [snapshot.store.read_parts(feed.stage, parts)]
            if parts or not adopted_paths
            else []
        )
        if adopted_paths:
            adopted_df, files = feed.loaded.unread(snapshot, adopted_paths)
            unread_dfs.append(adopted_df)
        if until is None:
            draft.consume(feed.stage)
            notes |= {feed.loaded.files: files} if adopted_paths else {}
        stages |= with_watermarks(
            {feed: union_all(unread_dfs)},
            read_saved_watermarks(snapshot, feed) or watermarks,
        )
    skipped_feeds = (
        feed for feed in FEEDS if all(feed.name != selected.name for selected in feeds)
    )
    notes |= {
        saved_watermarks_table(feed): watermarks
        for feed in skipped_feeds
        if read_saved_watermarks(snapshot, feed) is None
    }

    load_filter = (
        is_pending()
        if until is None
        else is_pending() & (col("staged_at") <= timestamp_literal(until))
    )
    return _insert_new_rows(
        draft,
        apply_vault_conventions(snapshot, stages),
        load_filter,
        load_time,
        notes=notes,
    )


def catch_up(
    warehouse: Store, load_times: Iterable[datetime], feeds: Sequence[Feed] = FEEDS
) -> list[Draft]:
    """Run missed scheduled loads in order, each with the rows staged up to its load time."""
    return [
        load_pending(warehouse, load_time, feeds, until=load_time)
        for load_time in sorted(load_times)
    ]


def bootstrap(
    warehouse: Store, load_time: datetime, feeds: Sequence[Feed] = FEEDS
) -> Draft:
    """Run a full load of the stages, ignoring source watermarks, for an initial load or a rebuild."""
    with warehouse.draft() as draft:
        stages = _filter_stages(
            read_stages(draft.before, feeds),
            col("staged_at") > timestamp_literal(INITIAL_HIGH_WATER_MARK),
        )
        _insert_new_rows(
            draft, stages, lit(True), load_time, link_order=SOURCE_PRECEDENCE_ORDER
        )
    return draft


def onboard_sources(
    warehouse: Store, load_time: datetime, feeds: Sequence[Feed] = FEEDS
) -> Draft:
    """Load only sources that are not yet in the satellite, leaving other watermarks unchanged."""
    with warehouse.draft() as draft:
        _insert_new_rows(
            draft,
            _filter_stages(
                _read_stages_with_watermarks(draft, feeds), ~col("is_known")
            ),
            is_pending(),
            load_time,
        )
    return draft


def backfill(warehouse: Store, feeds: Sequence[Feed] = FEEDS) -> Draft:
    """Load late-arriving rows staged at or before their source's watermark.

    The watermark is used as their load date, so it does not advance and pending rows stay pending.
    """
    with warehouse.draft() as draft:
        _insert_late_rows(draft, read_stages(draft.before, feeds))
    return draft


def backfill_history(warehouse: Store, gaps_df: DataFrame) -> Draft:
    """Load rates from ``find_history_gaps`` as if each came from the previous day's scheduled poll.

    Like :func:`backfill`, this loads only rows at or before a source's watermark and never advances it.
    Later days are left to the incremental load.
    """
    polled_at = (
        midnight_micros("rate_date")
        - MICROS_PER_DAY
        + REFERENCE_FEED.first_poll_hour * MICROS_PER_HOUR
    )
    stage_df = gaps_df.select(
        col("source").alias("exchange_name"),
        col("currency_pair").alias("currency_code"),
        timestamp_micros(polled_at).alias("staged_at"),
        "rate_date",
        col("unit_rate").try_cast(STAGE_RATE_DECIMAL).alias("rate"),
    )
    is_valid = col("rate").isNotNull() & (
        length("currency_code") <= MAX_STAGE_PAIR_LENGTH
    )
    with warehouse.draft() as draft:
        valid_df = materialize(
            stage_df.filter(
                is_valid
                & (col("staged_at") > timestamp_literal(INITIAL_HIGH_WATER_MARK))
            )
        )
        _insert_late_rows(
            draft, apply_vault_conventions(draft.before, {REFERENCE_FEED: valid_df})
        )
    return draft


def load_strict(
    warehouse: Store, load_time: datetime, feeds: Sequence[Feed] = FEEDS
) -> Draft:
    """Load a source's pending rows only if none of them, in any feed, violates a constraint.

    A failing source inserts no rows and keeps its watermark. Other sources are still loaded, and
    ``LOAD_OUTCOMES`` records the result for each.
    """
    with warehouse.draft() as draft:
        stages = _read_stages_with_watermarks(draft, feeds)
        outcome = (
            when(~is_loadable(), "name_too_long")
            .when(col("conflicts") > 0, "key_conflict")
            .when(col("pending_rows") == 0, "nothing_new")
            .when(
                F.max("conflicts").over(Window.partitionBy("exchange_name")) > 0,
                "rolled_back",
            )
            .otherwise("committed")
        )
        counts_df = union_all(_pending_counts(feed, df) for feed, df in stages.items())
        outcome_columns = {
            "outcome": outcome,
            "source": col("exchange_name"),
            "load_time": timestamp_literal(load_time),
        }
        draft.write({LOAD_OUTCOMES: counts_df.withColumns(outcome_columns)})

        valid_sources_df = (
            draft.read(LOAD_OUTCOMES)
            .filter("outcome = 'committed'")
            .selectExpr("source AS exchange_name")
        )
        valid_stages = {
            feed: lookup_join(df, valid_sources_df, "exchange_name", "left_semi")
            for feed, df in stages.items()
        }
        draft.write(
            InsertCandidates(
                valid_stages, is_pending(), timestamp_literal(load_time)
            ).absent_rows(draft.before)
        )
    return draft


def merge_keys(
    warehouse: Store,
    load_time: datetime,
    feeds: Sequence[Feed] = FEEDS,
    *,
    hubs: bool = True,
    links: bool = True,
) -> Draft:
    """Insert only the hub and link rows of the next load, without advancing any watermark."""
    with warehouse.draft() as draft:
        candidates = InsertCandidates(
            _filter_stages(_read_stages_with_watermarks(draft, feeds), is_loadable()),
            is_pending(),
            timestamp_literal(load_time),
        )
        draft.write(
            (candidates.hub_rows(draft.before) if hubs else {})
            | (candidates.link_rows(draft.before) if links else {})
        )
    return draft


def merge_quotes(draft: Draft, stages: Stages, load_time: datetime) -> None:
    """Upsert all stage rows, ignoring watermarks, so that arrival order does not matter.

    A correction is written when the stored observation has a lower rate or date than the incoming one.
    """
    snapshot = draft.before
    candidates = InsertCandidates(
        apply_vault_conventions(snapshot, stages),
        lit(True),
        timestamp_literal(load_time),
        fits=is_loadable(),
    )
    satellite_writes = {SATELLITE: candidates.observations()}
    if snapshot.has_rows(SATELLITE):
        value = struct(*CORRECTED_COLUMNS)
        stored_df = union_all(
            snapshot.read(table, candidates.span)
            for table in (SATELLITE, SATELLITE_CORRECTIONS)
        )
        latest_version = F.max(
            struct("generation", value.alias("value"), "exchange_rate_hk")
        ).alias("held")
        current_df = (
            candidates.nearby(stored_df).groupBy(*SATELLITE.key).agg(latest_version)
        )
        joined_df = materialize(
            candidates.observations().join(current_df, list(SATELLITE.key), "left")
        )
        generation = lit(current_generation(snapshot))
        correction_columns = {
            "exchange_rate_hk": col("held.exchange_rate_hk"),
            "generation": generation,
        }
        satellite_writes = {
            SATELLITE: joined_df.filter(col("held").isNull()),
            SATELLITE_CORRECTIONS: joined_df.filter(
                value > col("held.value")
            ).withColumns(correction_columns),
        }
    draft.write(
        candidates.hub_rows(snapshot)
        | candidates.link_rows(snapshot)
        | satellite_writes
        | candidates.unloadable_rows(snapshot)
    )


def _insert_new_rows(
    draft: Draft,
    stages: Stages,
    load_filter: Column,
    load_time: datetime,
    link_order: Sequence[str] = SHORTEST_PAIR_ORDER,
    notes: Mapping[Table, DataFrame] | None = None,
) -> InsertCandidates:
    """Insert missing vault rows for stage rows matching ``load_filter``, and quarantine unloadable rows."""
    candidates = InsertCandidates(
        stages, load_filter, timestamp_literal(load_time), fits=is_loadable()
    )
    draft.write(
        candidates.absent_rows(draft.before, link_order)
        | candidates.unloadable_rows(draft.before),
        notes=notes,
    )
    return candidates


def _insert_late_rows(draft: Draft, stages: Stages) -> None:
    watermarked_stages = _filter_stages(
        with_watermarks(stages, snapshot_watermarks(draft)), col("has_mark")
    )
    draft.write(
        InsertCandidates(watermarked_stages, ~is_pending(), col("mark")).absent_rows(
            draft.before
        )
    )


def _read_stages_with_watermarks(draft: Draft, feeds: Sequence[Feed]) -> Stages:
    return with_watermarks(read_stages(draft.before, feeds), snapshot_watermarks(draft))


def _filter_stages(stages: Stages, condition: Column) -> Stages:
    return {feed: df.filter(condition) for feed, df in stages.items()}


def _pending_counts(feed: Feed, watermarked_df: DataFrame) -> DataFrame:
    """Count each source's distinct pending rows and the quote keys among them with conflicting values."""
    pending_df = (
        watermarked_df.filter(is_pending())
        .select(*QUOTE_KEY, *feed.value_columns)
        .distinct()
    )
    version_counts_df = pending_df.groupBy(*QUOTE_KEY).agg(count("*").alias("versions"))
    all_sources_df = watermarked_df.select("exchange_name", lit(0).alias("versions"))
    return feed.tag(
        union_all([version_counts_df, all_sources_df])
        .groupBy("exchange_name")
        .agg(
            F.sum("versions").alias("pending_rows"),
            count_if(col("versions") > 1).alias("conflicts"),
        )
    )
