"""Merge-on-read corrections that override satellite values without rewriting the table.

A correction is a copy of a satellite row with updated values. If a row has several, the latest
*generation* takes precedence, with ties broken by highest rate and then date. Streams write to the current
generation, so their write order does not matter. Applying corrections from staging starts a new generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ratevault.functions.utc import MICROS_PER_DAY, timestamp_literal
from ratevault.model import SATELLITE, SATELLITE_CORRECTIONS, VAULT_RATE_DECIMAL
from ratevault.operators.joins import lookup_join, union_all
from ratevault.sources.spans import TimeRange
from ratevault.sources.store import Draft, Snapshot, Store, Tables
from ratevault.sources.tables import Table
from ratevault.vault.feeds import FEEDS, Feed, read_stages

# Satellite columns that a correction overrides, in tie-breaking order.
CORRECTED_COLUMNS = ("rate_value", "rate_date")

# Audit trail of satellite rows as they were before corrections from staging were applied.
SUPERSEDED_RATES = Table(
    "superseded_rates",
    {**SATELLITE.columns, "new_rate": VAULT_RATE_DECIMAL, "corrected_at": "timestamp"},
)


def build_corrected_satellite_sql(satellite_table: str, corrections_table: str) -> str:
    """Build the SQL query that applies corrections to the satellite. Only days with corrections are joined."""
    join_keys = ("exchange_rate_hk", *SATELLITE.key)
    select_exprs = (
        (
            f"coalesce(best.{name}, rates.{name}) AS {name}"
            if name in CORRECTED_COLUMNS
            else f"rates.{name}"
        )
        for name in SATELLITE.columns
    )
    day_expr = f"unix_micros(rates.rate_timestamp) DIV {MICROS_PER_DAY}"
    # Distinct calendar days have low cardinality, so they are safe to broadcast.
    return f"""
        WITH rates AS (SELECT * FROM {satellite_table}),
        corrections AS (SELECT * FROM {corrections_table}),
        days AS (SELECT DISTINCT {day_expr} AS day FROM corrections AS rates),
        latest AS (
            SELECT {", ".join(join_keys)}, max(struct(generation, {", ".join(CORRECTED_COLUMNS)})) AS best
            FROM corrections
            GROUP BY ALL
        )
        SELECT /*+ BROADCAST(days) */ rates.* FROM rates ANTI JOIN days ON days.day = {day_expr}
        UNION ALL
        SELECT /*+ BROADCAST(days) */ {", ".join(select_exprs)}
        FROM rates
        SEMI JOIN days ON days.day = {day_expr}
        LEFT JOIN latest ON {" AND ".join(f"latest.{name} <=> rates.{name}" for name in join_keys)}
    """


def read_corrected_satellite(tables: Tables) -> DataFrame:
    """Read the satellite with each row's highest-precedence correction applied."""
    satellite = tables.read(SATELLITE)
    if not tables.has_rows(SATELLITE_CORRECTIONS):
        return satellite
    query = build_corrected_satellite_sql("{satellite}", "{corrections}")
    return satellite.sparkSession.sql(
        query, satellite=satellite, corrections=tables.read(SATELLITE_CORRECTIONS)
    )


def current_generation(vault: Snapshot) -> int:
    return len(vault.parts(SUPERSEDED_RATES))


def apply_stage_corrections(
    warehouse: Store, corrected_at: datetime, feeds: Sequence[Feed] = FEEDS
) -> Draft:
    """Correct loaded observations to match their current staged rates, in a single commit.

    The previous row versions are saved to ``SUPERSEDED_RATES``. No satellite rows are inserted or deleted,
    and watermarks are unchanged.
    """
    with warehouse.draft() as draft:
        stages = read_stages(draft.before, feeds)
        time_range = TimeRange.scan(union_all(stages.values()), "staged_at")
        observations = union_all(
            feed.observations(stage_df) for feed, stage_df in stages.items()
        )
        grouped = observations.groupBy(
            "link_hk", col("staged_at").alias("rate_timestamp")
        )
        staged_rates = grouped.agg(
            F.max("rate").cast(VAULT_RATE_DECIMAL).alias("new_rate")
        )
        loaded_rates = read_corrected_satellite(draft.before).filter(
            time_range.holds("rate_timestamp")
        )
        outdated = lookup_join(
            loaded_rates, staged_rates, ["link_hk", "rate_timestamp"]
        ).filter("NOT rate_value <=> new_rate")
        draft.write(
            {
                SUPERSEDED_RATES: outdated.withColumn(
                    "corrected_at", timestamp_literal(corrected_at)
                )
            }
        )

        column_updates = {
            "rate_value": col("new_rate"),
            "generation": lit(current_generation(draft.before) + 1),
        }
        draft.write(
            {
                SATELLITE_CORRECTIONS: draft.read(SUPERSEDED_RATES).withColumns(
                    column_updates
                )
            }
        )
    return draft
