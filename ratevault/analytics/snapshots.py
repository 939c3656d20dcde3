"""Point-in-time snapshots of the vault, by observation time and by load time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    unix_micros,
    when,
)

from ratevault.analytics.series import SERIES
from ratevault.functions.utc import explode_date_range, next_midnight_date


def build_point_in_time_table(satellite: DataFrame) -> DataFrame:
    """Return the satellite row in effect for each link at each UTC midnight.

    Rows are grouped by link and the first midnight at or after their timestamp. The latest row in each group
    is forward-filled until it is superseded. Ties are broken by highest rate, then lowest hash key.
    """
    valid_rows = satellite.filter(
        "link_hk IS NOT NULL AND rate_timestamp IS NOT NULL AND rate_value IS NOT NULL"
    )
    latest_first = struct(
        -unix_micros("rate_timestamp"), -col("rate_value"), "exchange_rate_hk"
    )
    next_effective_date = lead("since").over(
        Window.partitionBy("link_hk").orderBy("since")
    )
    last_snapshot_date = valid_rows.agg(
        next_midnight_date(F.max("rate_timestamp"))
    ).scalar()
    return (
        valid_rows.groupBy(
            "link_hk", next_midnight_date("rate_timestamp").alias("since")
        )
        .agg(
            min_by(
                struct("exchange_rate_hk", "rate_timestamp", "rate_value"), latest_first
            ).alias("winner")
        )
        .withColumn("replaced_on", next_effective_date)
        .withColumn("until", coalesce(date_sub("replaced_on", 1), last_snapshot_date))
        .select(
            "link_hk",
            explode_date_range("since", "until").alias("snapshot_date"),
            "winner.*",
        )
    )


def get_rates_as_of_cutoffs(
    quotes: DataFrame, first_cutoff: date, last_cutoff: date, interval_days: int
) -> DataFrame:
    """Return each series' last rate dated before each cutoff, both as known then and as known now.

    Cutoffs are at 00:00 UTC. A quote with a null load date is unknown at every cutoff. Quotes that become
    effective and known at the same cutoffs are pre-aggregated before being exploded to one row per cutoff.
    """
    last_cutoff_index = (last_cutoff - first_cutoff).days // interval_days

    def cutoff_index_on_or_after(day: Column) -> Column:
        return greatest(
            ceil(datediff(day, lit(first_cutoff)) / interval_days), lit(0)
        ).cast("int")

    effective_from = cutoff_index_on_or_after(date_add("rate_date", 1))
    known_from = when(
        col("load_date").isNotNull(),
        cutoff_index_on_or_after(next_midnight_date("load_date")),
    )
    known_quote = when(col("known_from") <= col("cutoff"), col("quote"))
    return (
        quotes.groupBy(
            *SERIES, effective_from.alias("counts_from"), known_from.alias("known_from")
        )
        .agg(F.max(struct("rate_date", "rate_timestamp", "rate")).alias("quote"))
        .filter(col("counts_from") <= last_cutoff_index)
        .withColumn("cutoff", explode(sequence("counts_from", lit(last_cutoff_index))))
        .groupBy("cutoff", *SERIES)
        .agg(F.max(known_quote).alias("known"), F.max("quote").alias("final"))
        .select(
            date_add(lit(first_cutoff), col("cutoff") * interval_days).alias(
                "cutoff_date"
            ),
            *SERIES,
            col("known.rate_date").alias("known_rate_date"),
            col("known.rate").alias("known_rate"),
            col("final.rate").alias("final_rate"),
            (~col("final.rate").eqNullSafe(col("known.rate"))).alias("restated"),
        )
    )
