"""Approximate aggregations using mergeable sketches, which are built map-side before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
    unix_micros,
    xxhash64,
)

from ratevault.analytics.spreads import compute_two_sided_spreads
from ratevault.functions.utc import MICROS_PER_SECOND
from ratevault.sources.store import Store
from ratevault.sources.tables import Table

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# 2**14 registers give distinct counts a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14

MONTHLY_SKETCHES = Table(
    "monthly_sketches",
    {
        "currency_pair": "string",
        "month_start": "date",
        "quote_count": "bigint",
        "sources": "binary",
        "rates": "binary",
    },
)


def compute_spread_quantiles(quotes: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the relative cash spread per currency pair."""
    by_pair = compute_two_sided_spreads(quotes).groupBy("currency_pair")
    return by_pair.agg(
        count("*").alias("observation_count"),
        *_approx_quantile_columns(col("relative_spread")),
    )


def compute_load_delay_quantiles(satellite: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the observation-to-load delay in seconds, per source."""
    delay = (
        unix_micros("load_date") - unix_micros("rate_timestamp")
    ) / MICROS_PER_SECOND
    valid_rows = satellite.filter(
        "record_source IS NOT NULL AND rate_timestamp IS NOT NULL AND load_date IS NOT NULL"
    )
    by_source = valid_rows.groupBy(col("record_source").alias("source"))
    return by_source.agg(
        count("*").alias("row_count"),
        F.max(delay).alias("max_delay"),
        *_approx_quantile_columns(delay),
    )


def store_monthly_sketches(quotes: DataFrame, store: Store) -> DataFrame:
    """Store and return HyperLogLog sketches of the sources and rates per currency pair and month."""
    monthly_sketches = quotes.groupBy(
        "currency_pair", trunc("rate_date", "month").alias("month_start")
    ).agg(
        count("*").alias("quote_count"),
        hll_sketch_agg(xxhash64("source"), _HLL_LG_CONFIG_K).alias("sources"),
        hll_sketch_agg(xxhash64("rate"), _HLL_LG_CONFIG_K).alias("rates"),
    )
    return store.publish(MONTHLY_SKETCHES, monthly_sketches)


def estimate_distinct_counts(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct source and rate counts per pair and month; a null month marks the all-time rollup."""
    keys = ["currency_pair", "month_start"]
    return monthly_sketches.groupingSets([keys, ["currency_pair"]], *keys).agg(
        F.sum("quote_count").alias("quote_count"),
        hll_sketch_estimate(hll_union_agg("sources")).alias("source_count"),
        hll_sketch_estimate(hll_union_agg("rates")).alias("rate_count"),
    )


def _approx_quantile_columns(value: Column) -> list[Column]:
    estimates = percentile_approx(value, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(_QUANTILES)]
