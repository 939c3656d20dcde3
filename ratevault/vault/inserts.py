"""Compute the rows to insert into each vault table from staged quotes. This module never writes to the vault.

Hash keys are derived from business keys, so staged rows need no lookup join against a hub or the link.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, lit, struct, to_json, when

from ratevault.functions.keys import hash_key
from ratevault.model import LINK, PAIR_HUB, SATELLITE, TYPE_HUB, UNLOADABLE_ROWS
from ratevault.operators.joins import prefilter_history, union_all
from ratevault.sources.scratch import materialize_with_metrics
from ratevault.sources.spans import TimeRange
from ratevault.sources.store import Snapshot
from ratevault.sources.tables import Table
from ratevault.vault.feeds import Feed, Stages

# Tie-breaking orders. Among candidates with the same new key, the one that sorts first is inserted.
SOURCE_PRECEDENCE_ORDER = ("precedence", "exchange_name")
SHORTEST_PAIR_ORDER = ("pair_length", *SOURCE_PRECEDENCE_ORDER)


class InsertCandidates:
    """Candidate vault rows built from the staged rows that match ``is_due``, stamped with ``load_date``.

    The constructor materializes a summary with one row per source, pair and rate type, which is enough to
    build the hubs and links. ``span`` is the time range of the due rows; subsequent staging and
    satellite reads are pruned to it. Sources that fail the ``fits`` predicate produce no candidates.
    """

    def __init__(
        self,
        stages: Stages,
        is_due: Column,
        load_date: Column,
        fits: Column | None = None,
    ) -> None:
        self._stages = {
            feed: stage_df.withColumn("load_date", load_date)
            for feed, stage_df in stages.items()
        }
        self._is_due = is_due
        self._fits = lit(True) if fits is None else fits
        summary = union_all(
            self._summarise(feed, stage_df) for feed, stage_df in self._stages.items()
        )
        unloadable_count = count_if(~self._fits & col("since").isNotNull())
        self._everything, metrics = materialize_with_metrics(
            summary, misfits=unloadable_count, **TimeRange.measure("since", "until")
        )
        self.span = TimeRange.of(metrics)
        self._has_misfits = bool(metrics["misfits"])
        self._summary = self._everything.filter(self._fits)
        self._due_links = self._summary.filter("since IS NOT NULL")

    def sources(self) -> DataFrame:
        """Return the ``exchange_name`` of every staged series, whether or not it is due for loading."""
        return self._everything.select("exchange_name")

    def absent_rows(
        self, vault: Snapshot, link_order: Sequence[str] = SHORTEST_PAIR_ORDER
    ) -> dict[Table, DataFrame]:
        """Return the hub, link and satellite rows that are not yet in the vault."""
        new_observations = self.absent_observations(vault.read(SATELLITE, self.span))
        return (
            self.hub_rows(vault)
            | self.link_rows(vault, link_order)
            | {SATELLITE: new_observations}
        )

    def absent_observations(self, satellite: DataFrame) -> DataFrame:
        return self.observations().join(
            self.held(satellite), ["link_hk", "rate_timestamp"], "left_anti"
        )

    def unloadable_rows(self, vault: Snapshot) -> dict[Table, DataFrame]:
        """Return the due rows that fail ``fits`` and are not yet quarantined. Skip the scan if none fail."""
        if not self._has_misfits:
            return {}
        unloadable = union_all(
            feed.tag(
                stage_df.filter(
                    self._is_due & ~self._fits & self.span.holds("staged_at")
                )
            ).withColumns(
                {
                    "quote": to_json(struct(*feed.value_columns)),
                    "reason": lit("name_too_long"),
                }
            )
            for feed, stage_df in self._stages.items()
        )
        quarantined = vault.read(UNLOADABLE_ROWS, self.span)
        return {
            UNLOADABLE_ROWS: unloadable.join(
                quarantined, list(UNLOADABLE_ROWS.key), "left_anti"
            )
        }

    def hub_rows(self, vault: Snapshot) -> dict[Table, DataFrame]:
        """Return the new pair and rate type hub rows. A source's rate types are included even without due rows."""
        return {
            PAIR_HUB: _new_hub_rows(self._due_links, "currency_code", PAIR_HUB, vault),
            TYPE_HUB: _new_hub_rows(self._summary, "rate_type", TYPE_HUB, vault),
        }

    def link_rows(
        self, vault: Snapshot, order_by: Sequence[str] = SHORTEST_PAIR_ORDER
    ) -> dict[Table, DataFrame]:
        """Return the new link rows. Hash keys without a delimiter can collide; ``order_by`` breaks the tie."""
        first_candidate = F.min(
            struct(*order_by, "currency_code", "rate_type", "load_date")
        ).alias("first")
        deduplicated = self._due_links.groupBy("link_hk").agg(first_candidate)
        links = deduplicated.select(
            "link_hk",
            hash_key("first.currency_code").alias("currency_pair_hk"),
            hash_key("first.rate_type").alias("rate_type_hk"),
            "first.load_date",
            col("first.exchange_name").alias("record_source"),
        )
        return {LINK: links.join(vault.read(LINK), "link_hk", "left_anti")}

    def observations(self) -> DataFrame:
        """Return one satellite row per observation in the due rows, including those already loaded."""
        should_load = self._is_due & self._fits & self.span.holds("staged_at")
        rates = union_all(
            feed.observations(stage_df.filter(should_load), "load_date").withColumn(
                "exchange_rate_hk", feed.satellite_key()
            )
            for feed, stage_df in self._stages.items()
        )
        column_mapping = {
            "rate": "rate_value",
            "staged_at": "rate_timestamp",
            "exchange_name": "record_source",
        }
        return SATELLITE.conform(rates.withColumnsRenamed(column_mapping))

    def nearby(self, satellite: DataFrame) -> DataFrame:
        """Prefilter the satellite, without a shuffle, to a superset of the rows that match a due observation."""
        pruned_satellite = satellite.filter(self.span.holds("rate_timestamp"))
        return prefilter_history(
            pruned_satellite,
            "rate_timestamp",
            self._due_links.select("link_hk", "since", "until"),
        )

    def held(self, satellite: DataFrame) -> DataFrame:
        """Return the distinct ``link_hk`` and ``rate_timestamp`` of the satellite rows selected by :meth:`nearby`."""
        return self.nearby(satellite).select("link_hk", "rate_timestamp").distinct()

    def _summarise(self, feed: Feed, stage_df: DataFrame) -> DataFrame:
        """Return one row per link, with the time bounds ``since`` and ``until`` of its due rows (null if none)."""
        due_timestamp = when(self._is_due, col("staged_at"))
        pair_summary = stage_df.groupBy("exchange_name", "currency_code").agg(
            F.min(due_timestamp).alias("since"),
            F.max(due_timestamp).alias("until"),
            F.min("load_date").alias("load_date"),
            lit(feed.precedence).alias("precedence"),
            length("currency_code").alias("pair_length"),
        )
        return feed.with_links(pair_summary)


def _new_hub_rows(
    candidates: DataFrame, business_key: str, hub: Table, vault: Snapshot
) -> DataFrame:
    deduplicated = candidates.groupBy(business_key).agg(
        F.min(struct(*SOURCE_PRECEDENCE_ORDER, "load_date")).alias("first")
    )
    hub_df = deduplicated.select(
        hash_key(business_key), business_key, "first.load_date", "first.exchange_name"
    )
    return hub_df.toDF(*hub.columns).join(vault.read(hub), list(hub.key), "left_anti")
