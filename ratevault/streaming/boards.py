"""Streaming tables derived from staged quotes: distinct quotes, current rates and OHLC candles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from ratevault.analytics.series import SERIES, get_latest_points
from ratevault.functions.utc import MICROS_PER_HOUR, period_start
from ratevault.model import CASH_STAGE, STAGE_RATE_DECIMAL
from ratevault.operators.joins import union_all
from ratevault.sources.scratch import materialize
from ratevault.sources.store import Draft
from ratevault.sources.tables import Table
from ratevault.sources.upserts import UpsertTable
from ratevault.streaming.job import Batch, StreamJob, append_unseen
from ratevault.vault.feeds import CASH_FEED, FEEDS, QUOTE_KEY, Feed

_QUOTE_COLUMNS = {
    name: CASH_STAGE.columns[name] for name in (*QUOTE_KEY, *CASH_FEED.value_columns)
}
_POINT_COLUMNS = {
    **dict.fromkeys(SERIES, "string"),
    "rate": STAGE_RATE_DECIMAL,
    "rate_timestamp": "timestamp",
}
_OHLC_COLUMNS = ("open_mid", "high_mid", "low_mid", "close_mid")

DISTINCT_QUOTES = Table(
    "distinct_quotes", _QUOTE_COLUMNS, key=tuple(_QUOTE_COLUMNS), time="staged_at"
)
CURRENT_RATES = UpsertTable(Table("current_rates", _POINT_COLUMNS, key=SERIES))
CANDLES = UpsertTable(
    Table(
        "candles",
        {
            "currency_pair": "string",
            "window_start": "timestamp",
            "quote_count": "bigint",
            **dict.fromkeys(_OHLC_COLUMNS, "double"),
            "opened_at": "timestamp",
            "closed_at": "timestamp",
        },
        key=("currency_pair", "window_start"),
        time="window_start",
    )
)
_CANDLE_QUOTES = Table(
    "candle_quotes", _QUOTE_COLUMNS, key=tuple(_QUOTE_COLUMNS), time="staged_at"
)


def build_distinct_quotes_job() -> StreamJob:
    """Build a job that deduplicates cash quotes across batches and appends new ones to ``DISTINCT_QUOTES``."""

    def process_batch(draft: Draft, batch: Batch) -> None:
        append_unseen(draft, DISTINCT_QUOTES, batch[CASH_STAGE])

    return StreamJob("distinct_quotes", (CASH_STAGE,), process_batch)


def build_current_rates_job(feeds: Sequence[Feed] = FEEDS) -> StreamJob:
    """Build a job that upserts the latest rate per series into ``CURRENT_RATES``, ignoring older quotes."""

    def process_batch(draft: Draft, batch: Batch) -> None:
        incoming = union_all(feed.rates(batch[feed.stage]) for feed in feeds)
        upsert_latest(draft, CURRENT_RATES, materialize(get_latest_points(incoming)))

    return StreamJob(
        "current_rates", tuple(feed.stage for feed in feeds), process_batch
    )


def upsert_latest(draft: Draft, target: UpsertTable, incoming: DataFrame) -> None:
    """Upsert points newer than those in ``target``. ``incoming`` must be materialized, with one row per series."""
    point = struct("rate_timestamp", "rate")
    existing = target.current(draft.before, towards=incoming.select(*SERIES)).select(
        *SERIES, point.alias("shown")
    )
    target.upsert(
        draft,
        incoming.join(existing, list(SERIES), "left").filter(
            isnull("shown") | (point > col("shown"))
        ),
    )


def build_candles_job(window_hours: int = 3) -> StreamJob:
    """Build a job that maintains ``CANDLES`` of the cash mid rate per pair, merging late quotes into existing candles."""
    window_micros = window_hours * MICROS_PER_HOUR

    def process_batch(draft: Draft, batch: Batch) -> None:
        quotes = append_unseen(
            draft,
            _CANDLE_QUOTES,
            batch[CASH_STAGE].filter("purchase_rate > 0 AND sale_rate > 0"),
        )
        existing = CANDLES.current(
            draft.before, draft.span(_CANDLE_QUOTES).widened(before=window_micros)
        )
        partial_candles = union_all(
            [
                existing,
                _quotes_to_candles(quotes, window_micros).withColumn(
                    "is_new", lit(True)
                ),
            ]
        )
        merged = partial_candles.groupBy(*CANDLES.table.key).agg(
            F.sum("quote_count").alias("quote_count"),
            F.min(struct("opened_at", "open_mid")).alias("open"),
            F.max("high_mid").alias("high_mid"),
            F.min("low_mid").alias("low_mid"),
            F.max(struct("closed_at", "close_mid")).alias("close"),
            F.max("is_new").alias("changed"),
        )
        draft.write(
            CANDLES.changes(
                draft, merged.filter("changed").select("*", "open.*", "close.*")
            )
        )

    return StreamJob("candles", (CASH_STAGE,), process_batch)


def _quotes_to_candles(quotes: DataFrame, window_micros: int) -> DataFrame:
    """Convert each quote to a single-quote candle."""
    mid_rate = (col("purchase_rate") + col("sale_rate")).cast("double") / 2
    return quotes.select(
        col("currency_code").alias("currency_pair"),
        period_start("staged_at", window_micros).alias("window_start"),
        lit(1).alias("quote_count"),
        *(mid_rate.alias(name) for name in _OHLC_COLUMNS),
        col("staged_at").alias("opened_at"),
        col("staged_at").alias("closed_at"),
    )
