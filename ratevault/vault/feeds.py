"""Declarative feed configuration. A new source needs no changes; a new feed type needs one ``Feed``."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, inline, lit, struct

from ratevault import model
from ratevault.sources.ledgers import FileLedger
from ratevault.sources.store import Tables
from ratevault.sources.tables import Table
from ratevault.vault import extract
from ratevault.vault.conventions import Conventions

# The staging columns that identify a quote.
QUOTE_KEY = ("exchange_name", "currency_code", "staged_at")
_SERIES = ("currency_code", "exchange_name", "rate_type")


@dataclass(frozen=True, eq=False)
class Feed:
    """Configuration for one type of publisher: its tables, payload parser and rate types.

    Attributes:
        extract: parses landed rows into one row per fetch, with the staging values or a rejection ``reason``.
        rate_columns: maps each rate type to its staging column.
        date_column: the staging column holding a rate's effective date. If unset, the observation's
            business date is used.
        precedence: tie-breaker when several feeds load the same new key; the lowest supplies the record source.
        poll_hours, first_poll_hour: the polling schedule, in UTC.
        conventions: the target vault's conventions, set by :func:`apply_vault_conventions`.
    """

    name: str
    landed: Table
    stage: Table
    extract: Callable[[DataFrame], DataFrame]
    rate_columns: Mapping[str, str]
    date_column: str | None = None
    precedence: int = 0
    poll_hours: int = 24
    first_poll_hour: int = 0
    conventions: Conventions = Conventions()

    @property
    def value_columns(self) -> list[str]:
        """The staging columns that hold a quote's date, if any, and rates."""
        return [
            *([self.date_column] if self.date_column else []),
            *self.rate_columns.values(),
        ]

    @property
    def archive(self) -> Table:
        """The archive table for staged rows already loaded into the vault."""
        return replace(self.stage, name=f"{self.stage.name}_archive", key=())

    @property
    def loaded(self) -> FileLedger:
        """The ledger of adopted staging files already processed by incremental loads."""
        return FileLedger(self.stage, "loaded")

    @property
    def absorbed(self) -> FileLedger:
        """The ledger of external staging files whose rows have been imported into the warehouse."""
        return FileLedger(self.stage, "absorbed")

    def tag(self, df: DataFrame) -> DataFrame:
        """Prepend a ``feed`` column containing this feed's name."""
        return df.select(lit(self.name).alias("feed"), "*")

    def rates(self, stage_df: DataFrame) -> DataFrame:
        """Unpivot staged quotes to one row per unrounded rate, using the mart's column names."""
        id_cols = ["source", "currency_pair", "rate_timestamp"]
        wide_df = stage_df.select(*QUOTE_KEY, *self.rate_columns.values()).toDF(
            *id_cols, *self.rate_columns
        )
        return wide_df.unpivot(id_cols, list(self.rate_columns), "rate_type", "rate")

    def with_links(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``rate_type`` of the feed and add its ``link_hk``."""
        return self._with_link_key(
            df.withColumn("rate_type", explode(lit(list(self.rate_columns))))
        )

    def observations(self, stage_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return one row per quote key and ``rate_type``, with its ``link_hk``, ``rate`` and ``rate_date``.

        Staged rows are deduplicated by highest rate, then latest date. This happens before the rate
        types are unpivoted, so each staged row is shuffled once. ``passthrough_cols`` are extra
        columns to keep, which must be functionally dependent on the quote key.
        """

        def select_max_rate(rate_col: str) -> Column:
            if self.date_column:
                max_struct = F.max(struct(rate_col, self.date_column))
                return struct(
                    max_struct[rate_col].alias("rate"),
                    max_struct[self.date_column].alias("rate_date"),
                )
            business_date = self.conventions.business_date("staged_at")
            return struct(
                F.max(rate_col).alias("rate"), business_date.alias("rate_date")
            )

        rate_structs = [
            select_max_rate(column).withField("rate_type", lit(name))
            for name, column in self.rate_columns.items()
        ]
        deduplicated = stage_df.groupBy(*QUOTE_KEY, *passthrough_cols).agg(
            array(*rate_structs).alias("by_type")
        )
        return self._with_link_key(
            deduplicated.select(*QUOTE_KEY, *passthrough_cols, inline("by_type"))
        )

    def satellite_key(self) -> Column:
        """Build the ``exchange_rate_hk`` for a staged row that has a ``rate_type``."""
        return self.conventions.satellite_key(*_SERIES, "staged_at")

    def _with_link_key(self, df: DataFrame) -> DataFrame:
        return df.withColumn("link_hk", self.conventions.link_key(*_SERIES))


# Cash desks show a purchase and a sale rate on a web page, polled every three hours.
CASH_FEED = Feed(
    name="cash",
    landed=model.CASH_PAGES,
    stage=model.CASH_STAGE,
    extract=extract.cash_quotes,
    rate_columns={model.BUY: "purchase_rate", model.SELL: "sale_rate"},
    precedence=2,
    poll_hours=3,
)

# Banks publish the next day's rate as XML, polled daily at 16:00.
REFERENCE_FEED = Feed(
    name="reference",
    landed=model.REFERENCE_DOCUMENTS,
    stage=model.REFERENCE_STAGE,
    extract=extract.reference_rates,
    rate_columns={model.REFERENCE: "rate"},
    date_column="rate_date",
    precedence=1,
    first_poll_hour=16,
)

FEEDS = (CASH_FEED, REFERENCE_FEED)

# Maps each feed to its staged rows.
Stages = Mapping[Feed, DataFrame]


def read_stages(tables: Tables, feeds: Sequence[Feed] = FEEDS) -> Stages:
    """Read each feed's full staging table and apply the vault conventions stored in ``tables``."""
    return apply_vault_conventions(
        tables, {feed: tables.read(feed.stage) for feed in feeds}
    )


def apply_vault_conventions(vault: Tables, stages: Stages) -> Stages:
    """Return ``stages`` with each feed configured to use the vault's conventions. The rows are unchanged."""
    conventions = Conventions.of(vault)
    return {
        replace(feed, conventions=conventions): stage_df
        for feed, stage_df in stages.items()
    }
