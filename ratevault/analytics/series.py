"""Common filters and aggregations shared by most reports.

A *series* is identified by source, currency pair and rate type. ``quotes`` is always
``Vault.quotes()``, or any DataFrame with the same columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, max_by, struct, substring, when

from ratevault.functions.utc import utc_date
from ratevault.model import BUY, REFERENCE, SELL
from ratevault.vault.mart import SERIES

PAIR_DAY_KEYS = ("currency_pair", "rate_date")


def filter_positive_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a positive rate, since only those can be valid prices."""
    return quotes.filter("rate > 0")


def filter_cash_quotes(quotes: DataFrame) -> DataFrame:
    """Keep cash desk buy and sell quotes."""
    return quotes.filter(col("rate_type").isin(BUY, SELL))


def filter_reference_quotes(quotes: DataFrame) -> DataFrame:
    """Keep bank reference quotes."""
    return quotes.filter(col("rate_type") == REFERENCE)


def when_rate_type(rate_type: str, value: Column | str) -> Column:
    """Return ``value`` for rows of ``rate_type`` and null otherwise, for conditional aggregation."""
    return when(
        col("rate_type") == rate_type, col(value) if isinstance(value, str) else value
    )


def quote_sort_key() -> Column:
    """Return an exact decimal sort key that orders vault quotes by timestamp, then rate.

    Vault rates lie within ±1e14, so one microsecond outweighs any difference in rate. A struct key
    would give the same order, but would force Spark to use a sort-based aggregation.
    """
    return expr(
        "CAST(unix_micros(rate_timestamp) AS decimal(18,0)) * 200000000000000BD + rate"
    )


def closing_rate(rate_type: str | None = None) -> Column:
    """Aggregate to the latest rate in a group, optionally for one rate type; ties go to the higher rate."""
    return max_by(
        "rate",
        when_rate_type(rate_type, quote_sort_key()) if rate_type else quote_sort_key(),
    )


def deduplicate_points(quotes: DataFrame) -> DataFrame:
    """Deduplicate by series and ``rate_timestamp``, keeping the highest ``rate``."""
    return quotes.groupBy(*SERIES, "rate_timestamp").agg(F.max("rate").alias("rate"))


def get_latest_points(quotes: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the latest quote per series, breaking ties by highest rate, then highest ``tie_breakers``."""
    latest = F.max(struct("rate_timestamp", "rate", *tie_breakers)).alias("newest")
    return quotes.groupBy(*SERIES).agg(latest).select(*SERIES, "newest.*")


def closing_quotes(quotes: DataFrame, series: Sequence[str]) -> DataFrame:
    """Pre-aggregate to the last positive quote per series and day, which is all that closing-rate reports need."""
    by_day = filter_positive_quotes(quotes).groupBy(*series, "rate_date")
    return by_day.agg(
        closing_rate().alias("rate"), F.max("rate_timestamp").alias("rate_timestamp")
    )


def newest_candidates(quotes: DataFrame, series: Sequence[str]) -> DataFrame:
    """Pre-aggregate to the latest quote per series and day offset between observation and ``rate_date``.

    A series has few distinct offsets, which leaves few rows for :func:`get_latest_points` to sort.
    """
    by_day_offset = quotes.groupBy(
        *series, datediff("rate_date", utc_date("rate_timestamp")).alias("days_ahead")
    )
    latest_columns = (
        F.max(name).alias(name) for name in ("rate_timestamp", "rate_date")
    )
    return by_day_offset.agg(closing_rate().alias("rate"), *latest_columns)


def compute_closes(quotes: DataFrame) -> DataFrame:
    """Compute the ``close_rate`` per series and ``rate_date``.

    The result has one row per series and day, so a window partitioned by series is safe from skew.
    """
    return quotes.groupBy(*SERIES, "rate_date").agg(closing_rate().alias("close_rate"))


def split_currency_pair(df: DataFrame) -> DataFrame:
    """Keep pairs of six upper-case ASCII letters, and add their ``base`` and ``price`` currency columns."""
    currency_columns = {
        "base": substring("currency_pair", 1, 3),
        "price": substring("currency_pair", 4, 3),
    }
    return df.filter(col("currency_pair").rlike(r"\A[A-Z]{6}\z")).withColumns(
        currency_columns
    )
