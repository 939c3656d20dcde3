"""Reports that compare the buy and sell rates of cash desks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, trunc, when

from ratevault.analytics.series import (
    PAIR_DAY_KEYS,
    filter_cash_quotes,
    compute_closes,
    when_rate_type,
    filter_positive_quotes,
)
from ratevault.functions.numbers import safe_divide
from ratevault.functions.utc import utc_date
from ratevault.model import BUY, SELL
from ratevault.operators.ranks import compute_medians, with_rank


def compute_spreads(quotes: DataFrame) -> DataFrame:
    """Compute the buy and sell rates, spread, and spread relative to the buy rate per cash observation."""
    return (
        filter_cash_quotes(quotes)
        .groupBy("source", "currency_pair", "rate_timestamp")
        .agg(
            F.max(when_rate_type(BUY, "rate")).alias("buy_rate"),
            F.max(when_rate_type(SELL, "rate")).alias("sell_rate"),
        )
        .withColumn("spread", col("sell_rate") - col("buy_rate"))
        .withColumn(
            "relative_spread",
            when(col("buy_rate") > 0, safe_divide("spread", "buy_rate")),
        )
    )


def compute_two_sided_spreads(quotes: DataFrame) -> DataFrame:
    """Apply :func:`compute_spreads`, keeping only observations with positive buy and sell rates."""
    return compute_spreads(filter_positive_quotes(quotes)).filter(
        col("spread").isNotNull()
    )


def rank_desks_by_spread(quotes: DataFrame) -> DataFrame:
    """Rank desks by median spread per currency pair and month; equal medians share a rank."""
    partition_keys = ["currency_pair", "month_start"]
    observations = compute_two_sided_spreads(quotes).withColumn(
        "month_start", trunc(utc_date("rate_timestamp"), "month")
    )
    desk_medians = compute_medians(
        observations, ["source", *partition_keys], "spread"
    ).selectExpr(
        *partition_keys,
        "source",
        "value_count AS observation_count",
        "lower_median AS median_spread",
    )
    return with_rank(desk_medians, partition_keys, "median_spread", "spread_rank")


def find_best_offers(quotes: DataFrame) -> DataFrame:
    """Find the desks with the highest buy and lowest sell close per pair and day, and flag crossed markets."""
    close_rate = col("close_rate")
    by_pair_day = compute_closes(
        filter_cash_quotes(filter_positive_quotes(quotes))
    ).groupBy(*PAIR_DAY_KEYS)
    best_offers = by_pair_day.agg(
        F.min(
            when_rate_type(
                BUY, struct((-close_rate).alias("descending"), "source", close_rate)
            )
        ).alias("buy"),
        F.min(when_rate_type(SELL, struct(close_rate, "source"))).alias("sell"),
    )
    return best_offers.selectExpr(
        *PAIR_DAY_KEYS,
        "buy.close_rate AS best_buy",
        "buy.source AS buy_source",
        "sell.close_rate AS best_sell",
        "sell.source AS sell_source",
        "coalesce(buy.close_rate > sell.close_rate, false) AS crossed",
    )
