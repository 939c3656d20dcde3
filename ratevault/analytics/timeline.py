"""Quote-level time series reports. Large series are split across tasks to limit skew."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from ratevault.analytics.series import (
    SERIES,
    filter_cash_quotes,
    get_latest_points,
    deduplicate_points,
    filter_positive_quotes,
)
from ratevault.functions.utc import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    explode_date_range,
    midnight_micros,
    utc_date,
)
from ratevault.operators.asof import as_of_join
from ratevault.operators.ordered import OrderedGroups
from ratevault.operators.runs import find_equal_value_runs
from ratevault.operators.smoothing import smooth_exponentially
from ratevault.sources.scratch import materialize, materialize_with_metrics

CHART_BUCKETS = ("day", "week", "month", "quarter", "year")


def latest_rates(quotes: DataFrame) -> DataFrame:
    """Return the latest quote per series, breaking ties by highest rate, then latest ``rate_date``."""
    return get_latest_points(quotes, "rate_date").select(
        *SERIES, "rate", "rate_date", "rate_timestamp"
    )


def compute_rate_changes(quotes: DataFrame) -> DataFrame:
    """Return each quote with the previous rate in its series and the change from that rate."""
    lagged_quotes = _quotes_in_order(quotes).with_previous(previous_rate="rate")
    return lagged_quotes.withColumn("rate_change", col("rate") - col("previous_rate"))


def build_validity_intervals(quotes: DataFrame) -> DataFrame:
    """Build a half-open validity interval from each quote to the next in its series; the last is open-ended."""
    intervals = _quotes_in_order(quotes).with_next(valid_to="rate_timestamp")
    return intervals.select(
        "exchange_rate_hk",
        *SERIES,
        "rate",
        col("rate_timestamp").alias("valid_from"),
        "valid_to",
    )


def find_unchanged_runs(quotes: DataFrame) -> DataFrame:
    """Return one row per run of consecutive points with the same rate, valid until the next run starts."""
    return find_equal_value_runs(_points_in_order(quotes), "rate").select(
        *SERIES,
        col("first").alias("valid_from"),
        col("until").alias("valid_to"),
        col("last").alias("last_seen"),
        "rate",
        col("length").alias("point_count"),
    )


def classify_series_staleness(quotes: DataFrame, limit: timedelta) -> DataFrame:
    """Label series ``silent`` (no quotes) or ``frozen`` (same rate) for longer than ``limit``, else ``live``.

    The reference time is the latest quote across all series, so the result does not depend on the wall clock.
    """
    rate_changed = ~col("rate").eqNullSafe(col("previous_rate"))
    lagged_points = _points_in_order(quotes).with_previous(previous_rate="rate")
    latest_state = lagged_points.groupBy(*SERIES).agg(
        F.max("rate_timestamp").alias("last_timestamp"),
        max_by("rate", "rate_timestamp").alias("last_rate"),
        F.max(when(rate_changed, col("rate_timestamp"))).alias("unchanged_since"),
    )
    last_micros = unix_micros("last_timestamp")
    limit_micros = limit // timedelta(microseconds=1)
    latest_state, metrics = materialize_with_metrics(
        latest_state, now=F.max(last_micros)
    )
    status = (
        when(lit(metrics["now"]) - last_micros > limit_micros, "silent")
        .when(last_micros - unix_micros("unchanged_since") > limit_micros, "frozen")
        .otherwise("live")
    )
    return latest_state.withColumn("status", status)


def compute_time_weighted_rates(quotes: DataFrame) -> DataFrame:
    """Compute the time-weighted average rate per cash series and UTC day.

    A rate is in effect until the next one, across day boundaries; the last expires at the end of its day.
    """
    start_date = utc_date("rate_timestamp")
    day_start = midnight_micros("calendar_date")
    return (
        _points_in_order(filter_cash_quotes(filter_positive_quotes(quotes)))
        .with_next(replaced_at="rate_timestamp")
        .withColumn(
            "until",
            coalesce(
                unix_micros("replaced_at"), midnight_micros(start_date) + MICROS_PER_DAY
            ),
        )
        .withColumn(
            "calendar_date",
            explode_date_range(
                start_date, utc_date(timestamp_micros(col("until") - 1))
            ),
        )
        .withColumn(
            "held",
            least("until", day_start + MICROS_PER_DAY)
            - greatest(unix_micros("rate_timestamp"), day_start),
        )
        .groupBy(*SERIES, "calendar_date")
        .agg(
            (F.sum("held") / MICROS_PER_SECOND).alias("covered_seconds"),
            (F.sum(col("rate").cast("double") * col("held")) / F.sum("held")).alias(
                "weighted_rate"
            ),
        )
    )


def compute_smoothed_rates(quotes: DataFrame, alpha: float) -> DataFrame:
    """Compute the exponential moving average of each series over its positive points."""
    smoothed = smooth_exponentially(
        deduplicate_points(filter_positive_quotes(quotes)),
        SERIES,
        "rate_timestamp",
        "rate",
        alpha,
    )
    return smoothed.withColumnRenamed("smoothed", "smoothed_rate")


def downsample(quotes: DataFrame, bucket: str) -> DataFrame:
    """Keep the first, last, lowest and highest point per series and UTC bucket; ties go to the earliest.

    This is M4 downsampling, which preserves the outline of a line chart drawn through all points.
    """
    if bucket not in CHART_BUCKETS:
        raise ValueError(f"bucket must be one of {', '.join(CHART_BUCKETS)}")
    micros = unix_micros("rate_timestamp")
    rate = col("rate")
    day = utc_date("rate_timestamp")

    def min_point_by(sort_key: Column) -> Column:
        return min_by(struct("rate_timestamp", "rate"), sort_key)

    sort_keys = {
        "first": micros,
        "last": -micros,
        "low": struct(rate, micros),
        "high": struct(-rate, micros),
    }
    by_bucket = deduplicate_points(quotes).groupBy(
        *SERIES, (day if bucket == "day" else trunc(day, bucket)).alias("bucket_start")
    )
    extrema = by_bucket.agg(
        *(min_point_by(sort_key).alias(name) for name, sort_key in sort_keys.items())
    )
    return extrema.withColumn(
        "point", explode(array_distinct(array(*sort_keys)))
    ).select(
        *SERIES,
        "bucket_start",
        "point.*",
        *((col("point") == col(name)).alias(f"is_{name}") for name in sort_keys),
    )


def convert_amounts(amounts: DataFrame, quotes: DataFrame, rate_type: str) -> DataFrame:
    """Convert each ``amount`` at the latest rate for its ``currency_pair`` as of its ``event_time``.

    Adds the matched ``rate`` (from any source), its ``rate_timestamp`` and the ``converted`` amount.
    """
    valid_quotes = filter_positive_quotes(quotes).filter(col("rate_type") == rate_type)
    rates = materialize(
        valid_quotes.groupBy("currency_pair", "rate_timestamp").agg(
            F.max("rate").alias("rate")
        )
    )
    joined = as_of_join(
        amounts, rates, ["currency_pair"], "event_time", "rate_timestamp"
    )
    converted = (col("amount") * col("rate")).alias("converted")
    return joined.select(*amounts.columns, "rate", "rate_timestamp", converted)


def _quotes_in_order(quotes: DataFrame) -> OrderedGroups:
    projected = quotes.select("exchange_rate_hk", *SERIES, "rate_timestamp", "rate")
    return OrderedGroups(
        projected, SERIES, ["rate_timestamp", "rate", "exchange_rate_hk"]
    )


def _points_in_order(quotes: DataFrame) -> OrderedGroups:
    return OrderedGroups(deduplicate_points(quotes), SERIES, ["rate_timestamp"])
