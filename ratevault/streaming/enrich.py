"""Enrich cash quotes with the latest preceding reference rate using an as-of join.

A stream-stream join needs a watermark and cannot retract a match. Instead, a late-arriving reference
row triggers a rejoin of its pair's stored quotes that fall within its validity window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros, when

from ratevault.functions.utc import MICROS_PER_HOUR
from ratevault.model import CASH_STAGE, REFERENCE_STAGE, STAGE_RATE_DECIMAL
from ratevault.operators.asof import as_of_join
from ratevault.operators.joins import prefilter_by_keys, union_all
from ratevault.sources.scratch import materialize_with_time_range
from ratevault.sources.store import Draft
from ratevault.sources.tables import Table
from ratevault.sources.upserts import UpsertTable
from ratevault.streaming.job import Batch, StreamJob

_QUOTE_COLUMNS = ("rid", "currency_code", "staged_at", "purchase_rate", "sale_rate")
_REFERENCE_COLUMNS = {
    "reference_rate": STAGE_RATE_DECIMAL,
    "reference_staged_at": "timestamp",
}

ENRICHED_QUOTES = UpsertTable(
    Table(
        "enriched_quotes",
        {
            **{name: CASH_STAGE.columns[name] for name in _QUOTE_COLUMNS},
            **_REFERENCE_COLUMNS,
            "buy_premium": "decimal(19,8)",
            "sell_premium": "decimal(19,8)",
        },
        key=("rid",),
        time="staged_at",
    )
)
_PUBLISHED_REFERENCES = Table(
    "published_references",
    {"currency_code": "string", **_REFERENCE_COLUMNS},
    time="reference_staged_at",
)


def enriched_quotes(max_age_hours: int = 96) -> StreamJob:
    """Build a job that upserts every cash row into ``ENRICHED_QUOTES`` with the latest reference rate within ``max_age_hours``."""
    max_age_micros = max_age_hours * MICROS_PER_HOUR

    def process_batch(draft: Draft, batch: Batch) -> None:
        new_references = (
            batch[REFERENCE_STAGE]
            .select("currency_code", "rate", "staged_at")
            .toDF(*_PUBLISHED_REFERENCES.columns)
        )
        draft.write({_PUBLISHED_REFERENCES: new_references})

        affected_pairs = draft.read(_PUBLISHED_REFERENCES).select("currency_code")
        affected_quotes = ENRICHED_QUOTES.current(
            draft.before,
            draft.span(_PUBLISHED_REFERENCES).widened(after=max_age_micros),
            towards=affected_pairs,
        )
        quotes_to_rejoin = affected_quotes.select(
            *_QUOTE_COLUMNS, struct(*_REFERENCE_COLUMNS).alias("stored")
        )
        quotes, time_range = materialize_with_time_range(
            union_all([batch[CASH_STAGE].select(*_QUOTE_COLUMNS), quotes_to_rejoin]),
            "staged_at",
        )
        existing_references = draft.before.read(
            _PUBLISHED_REFERENCES, time_range.widened(before=max_age_micros)
        )
        references = draft.read(_PUBLISHED_REFERENCES).unionByName(
            prefilter_by_keys(existing_references, quotes.select("currency_code"))
        )

        changed = _match(quotes, references, max_age_micros).filter(
            ~struct(*_REFERENCE_COLUMNS).eqNullSafe(col("stored"))
        )
        draft.write(ENRICHED_QUOTES.changes(draft, changed))

    return StreamJob("enriched_quotes", (CASH_STAGE, REFERENCE_STAGE), process_batch)


def _match(quotes: DataFrame, references: DataFrame, reach: int) -> DataFrame:
    """Join each quote to the latest reference rate at most ``reach`` microseconds before it, and compute premiums."""
    by_pair_and_time = references.groupBy("currency_code", "reference_staged_at")
    max_rates = by_pair_and_time.agg(F.max("reference_rate").alias("reference_rate"))
    is_fresh = unix_micros("staged_at") - unix_micros("reference_staged_at") <= reach
    return (
        as_of_join(
            quotes, max_rates, ["currency_code"], "staged_at", "reference_staged_at"
        )
        .withColumns({name: when(is_fresh, col(name)) for name in _REFERENCE_COLUMNS})
        .withColumn("buy_premium", col("purchase_rate") - col("reference_rate"))
        .withColumn("sell_premium", col("sale_rate") - col("reference_rate"))
    )
