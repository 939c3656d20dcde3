"""The vault tables as DataFrames, and the denormalized rate history built from them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratevault.model import LINK, PAIR_HUB, TYPE_HUB, VAULT_RATE_DECIMAL, VAULT_TABLES
from ratevault.operators.joins import lookup_join
from ratevault.operators.sizes import fits_broadcast
from ratevault.sources.store import Tables
from ratevault.sources.tables import Table
from ratevault.vault.conventions import Conventions
from ratevault.vault.corrections import read_corrected_satellite

MART = Table(
    "exchange_rates",
    {
        "source": "string",
        "currency_pair": "string",
        "rate_type": "string",
        "rate": VAULT_RATE_DECIMAL,
        "rate_date": "date",
        "rate_timestamp": "timestamp",
    },
    time="rate_timestamp",
)
SERIES = ("source", "currency_pair", "rate_type")

# Aggregates quotes within each series, given the grouping columns that identify a series.
Reduction = Callable[[DataFrame, Sequence[str]], DataFrame]


def exact_sum(rate_column: str) -> Column:
    """Sum vault rates at maximum decimal precision to avoid overflow."""
    return F.sum(col(rate_column).cast("decimal(38,6)"))


def filter_complete_quotes(history_df: DataFrame) -> DataFrame:
    """Return rows with no nulls in any mart column. All reports use these rows as input."""
    return history_df.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in MART.columns)
    )


@dataclass(frozen=True)
class Vault:
    """The four vault tables and the conventions they follow."""

    pairs: DataFrame
    types: DataFrame
    links: DataFrame
    satellite: DataFrame
    conventions: Conventions = Conventions()

    @classmethod
    def of(cls, tables: Tables) -> Vault:
        """Read the vault from an input folder or a warehouse, with all corrections applied."""
        pairs_df, types_df, links_df = map(tables.read, (PAIR_HUB, TYPE_HUB, LINK))
        return cls(
            pairs_df,
            types_df,
            links_df,
            read_corrected_satellite(tables),
            Conventions.of(tables),
        )

    def tables(self) -> dict[Table, DataFrame]:
        return dict(
            zip(VAULT_TABLES, (self.pairs, self.types, self.links, self.satellite))
        )

    def named_links(self) -> DataFrame:
        """Return every link with its ``currency_pair`` and ``rate_type``, each null if its hub row is missing."""
        pairs_df = self.pairs.selectExpr(
            "currency_pair_hk", "currency_pair_id AS currency_pair"
        )
        types_df = self.types.selectExpr("rate_type_hk", "rate_type_id AS rate_type")
        with_pair_df = lookup_join(self.links, pairs_df, "currency_pair_hk", "left")
        return lookup_join(with_pair_df, types_df, "rate_type_hk", "left")

    def named_satellite(self) -> DataFrame:
        """Return every satellite row with its link's business keys and hub hash keys, null where unresolved.

        The hubs are joined to the link first, so the satellite is joined only once.
        """
        link_lookup_df = replace(
            self, links=self.links.drop("load_date", "record_source")
        ).named_links()
        return lookup_join(self.satellite, link_lookup_df, "link_hk", "left")

    def history(self) -> DataFrame:
        """Return :meth:`named_satellite` with the mart's column names, unsorted."""
        return self.named_satellite().withColumnsRenamed(
            {"record_source": "source", "rate_value": "rate"}
        )

    def quotes(self) -> DataFrame:
        """Return :meth:`history` filtered by :func:`filter_complete_quotes`."""
        return filter_complete_quotes(self.history())

    def reduced_quotes(self, aggregate: Reduction) -> DataFrame:
        """Aggregate :meth:`quotes` per series, possibly into partial aggregates that the caller must merge.

        If the link table is too large to broadcast, the satellite is pre-aggregated per link before the
        join, to avoid shuffling the full satellite.
        """
        link_lookup_df = (
            self.named_links().select("link_hk", "currency_pair", "rate_type").dropna()
        )
        if fits_broadcast(link_lookup_df):
            return aggregate(self.quotes(), SERIES)
        rates_df = self.satellite.selectExpr(
            "link_hk",
            "record_source AS source",
            "rate_value AS rate",
            "rate_date",
            "rate_timestamp",
        )
        return (
            aggregate(rates_df.dropna(), ["link_hk", "source"])
            .join(link_lookup_df, "link_hk")
            .drop("link_hk")
        )
