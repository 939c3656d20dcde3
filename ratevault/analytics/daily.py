"""Daily reports. Quotes are aggregated by day first, so window sizes are bounded by the date range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    datediff,
    inline,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    regr_slope,
    row_number,
    stddev_samp,
    struct,
    trunc,
    unix_date,
)

from ratevault.analytics.series import (
    PAIR_DAY_KEYS,
    SERIES,
    compute_closes,
    closing_rate,
    when_rate_type,
    filter_positive_quotes,
    quote_sort_key,
)
from ratevault.functions.numbers import safe_divide
from ratevault.functions.utc import explode_date_range
from ratevault.model import BUY, REFERENCE, SELL
from ratevault.operators.ranks import compute_medians

GRAINS = ("week", "month", "quarter")


def compute_daily_summary(quotes: DataFrame) -> DataFrame:
    """Compute the open, high, low, close and mean rate per series and day."""
    return summarise_days(day_totals(quotes, SERIES))


def day_totals(quotes: DataFrame, series: Sequence[str]) -> DataFrame:
    """Compute the daily partial aggregates used by :func:`summarise_days`."""
    return quotes.groupBy(*series, "rate_date").agg(
        count("*").alias("quotes"),
        F.sum("rate").alias("total"),
        F.min("rate").alias("low"),
        F.max("rate").alias("high"),
        min_by("rate", quote_sort_key()).alias("open"),
        closing_rate().alias("close"),
        F.min(quote_sort_key()).alias("opened"),
        F.max(quote_sort_key()).alias("closed"),
    )


def summarise_days(partial_aggregates: DataFrame) -> DataFrame:
    """Merge one or more :func:`day_totals` rows per series and day into the :func:`compute_daily_summary` result."""
    return partial_aggregates.groupBy(*SERIES, "rate_date").agg(
        F.sum("quotes").alias("quote_count"),
        min_by("open", "opened").alias("open_rate"),
        F.max("high").alias("high_rate"),
        F.min("low").alias("low_rate"),
        max_by("close", "closed").alias("close_rate"),
        safe_divide(F.sum("total"), F.sum("quotes")).alias("mean_rate"),
    )


def compute_period_rollup(quotes: DataFrame) -> DataFrame:
    """Compute counts, low, high and mean per period and series. A null source marks the all-source subtotal.

    Quotes are pre-aggregated by day before being exploded for each grain, which also turns the
    count of distinct days into a plain count.
    """
    day_keys = [*PAIR_DAY_KEYS, "rate_type"]
    daily_by_source = quotes.groupBy(*day_keys, "source").agg(
        count("*").alias("quotes"),
        F.sum("rate").alias("total"),
        F.min("rate").alias("low"),
        F.max("rate").alias("high"),
    )
    daily_rollup = daily_by_source.groupingSets(
        [[*day_keys, "source"], day_keys], *day_keys, "source"
    ).agg(
        F.sum("quotes").alias("quotes"),
        F.sum("total").alias("total"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    periods = [
        struct(lit(grain).alias("grain"), trunc("rate_date", grain).alias("start"))
        for grain in GRAINS
    ]
    return (
        daily_rollup.select("*", inline(array(*periods)))
        .groupBy(
            "grain",
            col("start").alias("period_start"),
            "currency_pair",
            "rate_type",
            "source",
        )
        .agg(
            F.sum("quotes").alias("quote_count"),
            count("*").alias("day_count"),
            F.min("low").alias("low_rate"),
            F.max("high").alias("high_rate"),
            safe_divide(F.sum("total"), F.sum("quotes")).alias("mean_rate"),
        )
    )


def find_missing_days(quotes: DataFrame) -> DataFrame:
    """Return the dates missing between a source's first and last date for a pair, with the gap length."""
    keys = ["source", "currency_pair"]
    next_date = lead("rate_date").over(Window.partitionBy(*keys).orderBy("rate_date"))
    quoted_days = (
        quotes.select(*keys, "rate_date")
        .distinct()
        .withColumn("gap_days", datediff(next_date, "rate_date") - 1)
    )
    missing_date = explode_date_range(
        date_add("rate_date", 1), date_add("rate_date", "gap_days")
    )
    return quoted_days.filter("gap_days > 0").select(
        *keys, missing_date.alias("missing_date"), "gap_days"
    )


def compute_moving_statistics(quotes: DataFrame) -> DataFrame:
    """Return each close with its 7- and 30-day moving averages and the 30-day volatility of log returns."""
    series_window = Window.partitionBy(*SERIES).orderBy("day")
    window_7d = series_window.rangeBetween(-6, 0)
    window_30d = series_window.rangeBetween(-29, 0)
    return (
        compute_closes(filter_positive_quotes(quotes))
        .withColumns(
            {"day": unix_date("rate_date"), "close": col("close_rate").cast("double")}
        )
        .withColumn("log_return", log(col("close") / lag("close").over(series_window)))
        .select(
            *SERIES,
            "rate_date",
            "close_rate",
            avg("close").over(window_7d).alias("mean_7d"),
            avg("close").over(window_30d).alias("mean_30d"),
            stddev_samp("log_return").over(window_30d).alias("volatility_30d"),
        )
    )


def find_top_movers(quotes: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` series with the largest relative change in close, per day and rate type.

    Spark applies the rank filter in every task before the shuffle, avoiding a full sort of each day.
    """
    previous_close = lag("close_rate").over(
        Window.partitionBy(*SERIES).orderBy("rate_date")
    )
    # Round so that changes differing only by floating-point noise tie and are ordered by name.
    abs_change = F.round(F.abs("relative_change"), 9)
    partition_keys = ["rate_date", "rate_type"]
    mover_keys = ["source", "currency_pair"]
    return (
        compute_closes(filter_positive_quotes(quotes))
        .withColumn("previous_close", previous_close)
        .filter("close_rate != previous_close")
        .withColumn(
            "relative_change",
            safe_divide(col("close_rate") - col("previous_close"), "previous_close"),
        )
        .withColumn(
            "mover_rank",
            row_number().over(
                Window.partitionBy(*partition_keys).orderBy(
                    abs_change.desc(), *mover_keys
                )
            ),
        )
        .filter(col("mover_rank") <= top_n)
        .select(
            *partition_keys,
            "mover_rank",
            *mover_keys,
            "close_rate",
            "previous_close",
            "relative_change",
        )
    )


def fit_trend_lines(quotes: DataFrame, days_ahead: int) -> DataFrame:
    """Fit a least-squares line to each series' closes; evaluate it at both ends and ``days_ahead`` days later."""
    day = unix_date("rate_date")
    close = col("close_rate").cast("double")
    closes_by_series = compute_closes(filter_positive_quotes(quotes)).groupBy(*SERIES)
    fits = closes_by_series.agg(
        count("*").alias("day_count"),
        F.min("rate_date").alias("first_date"),
        F.max("rate_date").alias("last_date"),
        avg(day).alias("mean_day"),
        avg(close).alias("mean_close"),
        regr_slope(close, day).alias("slope"),
    )

    def predict_rate(date: Column | str) -> Column:
        return col("mean_close") + col("slope") * (unix_date(date) - col("mean_day"))

    return fits.filter("day_count > 1").select(
        *SERIES,
        "day_count",
        "last_date",
        predict_rate("first_date").alias("fitted_first"),
        predict_rate("last_date").alias("fitted_last"),
        predict_rate(date_add("last_date", days_ahead)).alias("projected_rate"),
    )


def build_dashboard_series(quotes: DataFrame) -> DataFrame:
    """Compute the median close of each rate type per pair and day, weighting all sources equally."""
    rate_types = [REFERENCE, BUY, SELL]
    dashboard_quotes = filter_positive_quotes(quotes).filter(
        col("rate_type").isin(rate_types)
    )
    source_closes = dashboard_quotes.groupBy(*PAIR_DAY_KEYS, "source").agg(
        *(closing_rate(name).alias(name) for name in rate_types)
    )
    # Add one placeholder value of type "any" per source so that sources are counted in the same pass.
    unpivoted = source_closes.withColumn("any", lit(0)).unpivot(
        PAIR_DAY_KEYS, [*rate_types, "any"], "rate_type", "close_rate"
    )
    medians = compute_medians(
        unpivoted.filter("close_rate IS NOT NULL"),
        [*PAIR_DAY_KEYS, "rate_type"],
        "close_rate",
    )
    return medians.groupBy(*PAIR_DAY_KEYS).agg(
        *(
            F.max(when_rate_type(name, "median")).alias(f"{name}_rate")
            for name in rate_types
        ),
        F.max(when_rate_type("any", "value_count")).alias("source_count"),
    )
