"""Read-only reporting jobs over the rate history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratevault.analytics import (
    daily,
    networks,
    reference_rates,
    sketches,
    snapshots,
    spreads,
    timeline,
)
from ratevault.analytics.series import closing_quotes, newest_candidates
from ratevault.model import BUY, CASH_STAGE
from ratevault.plans.workspace import read_quotes, read_satellite, read_table
from ratevault.sources.tables import Table

# Declaring ts as timestamp reads timezone-naive values as UTC, regardless of the session time zone.
EVENTS = Table("events", {"event_id": "bigint", "ts": "timestamp", "value": "double"})


def latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rate for each source, pair and rate type.

    The latest quote is returned regardless of age; use ``stale_series`` to identify stale ones.
    """
    return timeline.latest_rates(read_quotes(spark, data_dir, newest_candidates))


def rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's change from the previous quote in its series.

    The first quote has no change. A series' changes sum to its last rate minus its first.
    """
    return timeline.compute_rate_changes(read_quotes(spark, data_dir))


def rate_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate history as half-open validity intervals for point-in-time lookups.

    The intervals of a series have no gaps or overlaps, and only the last is open-ended.
    """
    return timeline.build_validity_intervals(read_quotes(spark, data_dir))


def stale_series(
    spark: SparkSession, data_dir: str, limit_hours: int = 96
) -> DataFrame:
    """Identify series that no longer receive quotes, or whose rate has stopped changing.

    A ``frozen`` series often indicates a cached page, which would not show up as a fetch failure.
    """
    return timeline.classify_series_staleness(
        read_quotes(spark, data_dir), timedelta(hours=limit_hours)
    )


def time_weighted_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean cash rates, weighted by how long each rate was in effect.

    An unweighted mean would be biased towards the hours in which a desk was polled more often.
    """
    return timeline.compute_time_weighted_rates(read_quotes(spark, data_dir))


def smoothed_rates(spark: SparkSession, data_dir: str, alpha: float = 0.2) -> DataFrame:
    """Apply exponential smoothing to the full history of each series.

    ``alpha`` is the weight of each point against the previous smoothed rate, regardless of elapsed time.
    """
    return timeline.compute_smoothed_rates(read_quotes(spark, data_dir), alpha)


def chart_downsampling(
    spark: SparkSession, data_dir: str, bucket: str = "week"
) -> DataFrame:
    """Downsample each series for line charts, keeping the first, last, highest and lowest points.

    At most four points remain per ``bucket``: a day, week, month, quarter or year.
    """
    return timeline.downsample(read_quotes(spark, data_dir), bucket)


def convert_amounts_as_of(
    spark: SparkSession,
    data_dir: str,
    currency_pair: str = "DOVKAV",
    rate_type: str = BUY,
) -> DataFrame:
    """Convert each amount in the events table at the latest rate observed before the event.

    Amounts are in the pair's base currency. Events with no earlier quote are kept, with nulls.
    """
    events = read_table(spark, data_dir, EVENTS).withColumnsRenamed(
        {"ts": "event_time", "value": "amount"}
    )
    amounts = events.withColumn("currency_pair", lit(currency_pair))
    quotes = read_quotes(spark, data_dir).filter(col("currency_pair") == currency_pair)
    return timeline.convert_amounts(amounts, quotes, rate_type).drop("currency_pair")


def daily_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open, high, low, close and mean per series and day.

    All quotes are included, even duplicates and implausible rates.
    """
    return daily.summarise_days(read_quotes(spark, data_dir, daily.day_totals))


def rate_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up rates by week, month and quarter, per source and across all sources.

    Lets dashboards drill down without scanning quotes. A null source denotes all sources.
    """
    return daily.compute_period_rollup(read_quotes(spark, data_dir))


def missing_rate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a source has no rate for a pair that it otherwise quotes.

    Weekends are included; use ``gap_days`` to distinguish them from longer outages.
    """
    return daily.find_missing_days(read_quotes(spark, data_dir))


def moving_average_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily closes with their moving averages and rolling volatility.

    Windows are calendar days, and days without a close are not filled. Volatility is not annualised.
    """
    return daily.compute_moving_statistics(read_quotes(spark, data_dir, closing_quotes))


def top_daily_movers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Find the series with the largest relative change for each day and rate type.

    Change is measured from the series' previous close, regardless of its age.
    """
    return daily.find_top_movers(read_quotes(spark, data_dir, closing_quotes), count)


def rate_trend_lines(
    spark: SparkSession, data_dir: str, days_ahead: int = 7
) -> DataFrame:
    """Fit a trend line to each series and extrapolate it by ``days_ahead`` days.

    The line is fitted to the daily closes by least squares. It is a chart overlay, not a forecast.
    """
    return daily.fit_trend_lines(
        read_quotes(spark, data_dir, closing_quotes), days_ahead
    )


def pair_dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference, buy and sell rates per pair and day for the main dashboard chart.

    Each rate is the median of the sources' closes, which is robust to both high-volume sources and
    outliers.
    """
    return daily.build_dashboard_series(read_quotes(spark, data_dir, closing_quotes))


def buy_sell_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buy rate, sell rate and spread of each cash observation.

    One-sided observations are kept, with a null spread.
    """
    return spreads.compute_spreads(read_quotes(spark, data_dir))


def source_spread_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cash desks by their typical spread, per pair and month.

    Rank 1 is the desk with the lowest round-trip cost.
    """
    return spreads.rank_desks_by_spread(read_quotes(spark, data_dir))


def best_cash_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's best desks for selling and buying a currency.

    Offers are ``crossed`` if one desk's bid exceeds another's ask: an arbitrage opportunity or, more
    often, a data error.
    """
    return spreads.find_best_offers(read_quotes(spark, data_dir, closing_quotes))


def effective_reference_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's effective reference rate, forward-filled over weekends and holidays.

    A rate applies until the next is set. ``set_for_date`` is the day that it was published for.
    """
    return reference_rates.compute_effective_rates(read_quotes(spark, data_dir))


def cash_premium_over_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cash quote with the reference rate in effect on its day.

    The premium is the desk's markup or discount relative to the official rate.
    """
    return reference_rates.compute_cash_premiums(read_quotes(spark, data_dir))


def reference_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reference rates that a source published with different values for the same day.

    Reports generated between the first and the final value may need restating.
    """
    return reference_rates.find_revisions(read_quotes(spark, data_dir))


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily cross rates from each bank's rates against a common currency.

    Both legs come from the same bank and day; rates are not forward-filled.
    """
    return reference_rates.compute_cross_rates(
        read_quotes(spark, data_dir, closing_quotes)
    )


def pair_return_correlation(
    spark: SparkSession, data_dir: str, min_common_days: int = 10
) -> DataFrame:
    """Compute the correlation of daily returns between currency pairs.

    Two pairs are compared only if both have a return on at least ``min_common_days`` days.
    """
    return reference_rates.compute_return_correlations(
        read_quotes(spark, data_dir), min_common_days
    )


def rates_as_known_at(
    spark: SparkSession,
    data_dir: str,
    first_cutoff: date = date(2023, 11, 8),
    last_cutoff: date = date(2024, 1, 31),
    every_days: int = 7,
) -> DataFrame:
    """Return the rates as of each reporting cut-off, alongside their values after subsequent loads.

    A ``restated`` row explains why a past report no longer matches the vault.
    """
    return snapshots.get_rates_as_of_cutoffs(
        read_quotes(spark, data_dir), first_cutoff, last_cutoff, every_days
    )


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of relative cash spreads per pair.

    The median and the 90th and 99th percentiles come from sketches, which avoids a full sort per pair.
    """
    return sketches.compute_spread_quantiles(read_quotes(spark, data_dir))


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of vault load delay per source.

    Delays are in seconds. The count and maximum are exact.
    """
    return sketches.compute_load_delay_quantiles(read_satellite(spark, data_dir))


def currency_conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each currency in an anchor currency by chaining reference rates.

    Currencies with different anchors are in separate connected components: no path of quoted pairs
    links them.
    """
    return networks.find_conversion_paths(read_quotes(spark, data_dir))


def best_exchange_routes(
    spark: SparkSession, data_dir: str, max_exchanges: int = 4
) -> DataFrame:
    """Find each day's best yield between any two currencies in at most ``max_exchanges`` cash exchanges.

    A ``best_yield`` above the ``direct_yield`` means that a multi-hop route beats the direct exchange.
    """
    return networks.find_best_exchange_routes(
        read_quotes(spark, data_dir), max_exchanges
    )


def mirrored_source_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of cash sources that mirror each other's quotes.

    Each group amounts to a single independent source, regardless of its size.
    """
    return networks.find_mirror_groups(read_table(spark, data_dir, CASH_STAGE))
