"""Detect extraction errors by scoring staged cash quotes against each desk's history in the vault.

Each quote has two features that do not drift with the market: its *margin*, ``ln(sell / buy)``,
and its *offset*, the log difference between its mid rate and the market median for that pair and
day. A desk's *profile* is the historical median and scale of both features. Medians and quartiles
are used throughout because the history contains the same kinds of errors being detected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    max_by,
    percentile_approx,
    struct,
    when,
)

from ratevault.analytics.spreads import compute_two_sided_spreads
from ratevault.functions.utc import MICROS_PER_DAY, period_number
from ratevault.operators.joins import lookup_join
from ratevault.sources.scratch import materialize
from ratevault.sources.store import Store
from ratevault.sources.tables import Table

# Rollup rows: a null source covers all desks for a pair; a null source and pair cover the whole market.
PRICING_PROFILES = Table(
    "pricing_profiles",
    {
        "exchange_name": "string",
        "currency_code": "string",
        "observation_count": "bigint",
        "last_level": "double",
        "habit": "struct<margin: double, margin_scale: double, offset: double, offset_scale: double>",
    },
)

# Score assigned to quotes with non-positive or inverted rates, and the cap on all other anomaly scores.
IMPOSSIBLE_QUOTE_SCORE = 1000.0

_PROFILE_KEYS = ["exchange_name", "currency_code"]
_QUOTE_COLUMNS = [*_PROFILE_KEYS, "staged_at", "purchase_rate", "sale_rate"]
# Minimum observation counts for a profile and for a daily market level.
_MIN_HISTORY = 20
_MIN_DAY_QUOTES = 5
# Lower bounds on the scale: a desk may reprice slightly, and may deviate further from other desks.
_MIN_DESK_SCALE = 0.01
_MIN_FALLBACK_SCALE = 0.025
# Log distance from the market that indicates a misplaced decimal point; a factor of ten is 2.3.
_DECIMAL_SHIFT_THRESHOLD = 2.0
_QUANTILE_ACCURACY = 200


def fit_pricing_profiles(quotes: DataFrame, store: Store) -> DataFrame:
    """Fit, store and return pricing profiles per desk and pair, per pair, and for the whole market."""
    observations = compute_two_sided_spreads(quotes).select(
        "source", "currency_pair", "rate_timestamp", "buy_rate", "sell_rate"
    )
    history = _add_pricing_features(
        materialize(observations.toDF(*_QUOTE_COLUMNS)), known_level=lit(None)
    )
    profiles = history.rollup("currency_code", "exchange_name").agg(
        count("*").alias("observation_count"),
        max_by("level", "day").alias("last_level"),
        struct(*_median_and_scale("margin"), *_median_and_scale("offset")).alias(
            "habit"
        ),
    )
    return store.publish(
        PRICING_PROFILES, profiles.filter(col("observation_count") >= _MIN_HISTORY)
    )


def score_quotes(
    cash_stage: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Compute each staged row's ``anomaly_score``, in robust standard deviations from its profile.

    Rows above ``threshold`` get a ``suspected_error``. ``profile`` identifies the baseline used, in
    fallback order: ``source``, ``pair``, ``market`` or ``none``.
    """
    is_non_positive = least("purchase_rate", "sale_rate") <= 0
    is_inverted = col("sale_rate") < col("purchase_rate")
    capped_score = least(
        greatest("margin_score", "offset_score"), lit(IMPOSSIBLE_QUOTE_SCORE)
    )
    max_side_offset = F.abs("offset") + F.abs("margin") / 2
    error_type = (
        when(is_non_positive, "not_positive")
        .when(max_side_offset > _DECIMAL_SHIFT_THRESHOLD, "decimal_slip")
        .when(is_inverted, "swapped_sides")
        .when(col("margin_score") > col("offset_score"), "unusual_margin")
        .otherwise("off_market")
    )
    return (
        _add_pricing_features(
            _join_profiles(cash_stage, profiles), known_level=col("last_level")
        )
        .withColumns(
            {
                "margin_score": _robust_z_score("margin"),
                "offset_score": _robust_z_score("offset"),
            }
        )
        .withColumn(
            "anomaly_score",
            when(is_non_positive | is_inverted, IMPOSSIBLE_QUOTE_SCORE).otherwise(
                capped_score
            ),
        )
        .withColumn(
            "suspected_error", when(col("anomaly_score") > threshold, error_type)
        )
        .select(
            "rid",
            *_QUOTE_COLUMNS,
            "profile",
            "margin_score",
            "offset_score",
            "anomaly_score",
            "suspected_error",
        )
    )


def _add_pricing_features(observations: DataFrame, known_level: Column) -> DataFrame:
    """Add ``margin`` and ``offset``; both are null unless the two rates are positive.

    Quotes with a decimal shift relative to ``known_level`` are excluded from the market level,
    even if no other quotes remain.
    """
    log_buy = log("purchase_rate")
    log_sell = log("sale_rate")
    features = observations.withColumns(
        {
            "day": period_number("staged_at", MICROS_PER_DAY),
            "margin": log_sell - log_buy,
            "mid": (log_buy + log_sell) / 2,
        }
    )
    has_decimal_shift = (
        F.abs(col("mid") - known_level) > _DECIMAL_SHIFT_THRESHOLD
    ).eqNullSafe(True)
    with_levels = lookup_join(
        features,
        _compute_market_levels(features.filter(~has_decimal_shift)),
        ["currency_code", "day"],
        "left",
    )
    return with_levels.withColumn("offset", col("mid") - coalesce("level", known_level))


def _compute_market_levels(features: DataFrame) -> DataFrame:
    """Compute and materialize the median log mid rate per pair and day."""
    daily_medians = features.groupBy("currency_code", "day").agg(
        percentile_approx("mid", 0.5, _QUANTILE_ACCURACY).alias("median"),
        count("mid").alias("quotes"),
    )
    # On a day with few quotes an outlier could be the median, so fall back to a centred 7-day window.
    week_window = Window.partitionBy("currency_code").orderBy("day").rangeBetween(-3, 3)
    rolling_median = percentile_approx("median", 0.5).over(week_window)
    level = when(col("quotes") >= _MIN_DAY_QUOTES, col("median")).otherwise(
        rolling_median
    )
    return materialize(
        daily_medians.select("currency_code", "day", level.alias("level"))
    )


def _join_profiles(quotes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the most specific available ``profile``, its baseline (``habit``) and the pair's ``last_level``."""
    source_profiles = profiles.filter("exchange_name IS NOT NULL").selectExpr(
        *_PROFILE_KEYS, "habit AS source"
    )
    pair_profiles = profiles.filter("exchange_name IS NULL").selectExpr(
        "currency_code", "habit AS pair", "last_level"
    )
    market_profile = profiles.filter("currency_code IS NULL").select("habit").scalar()
    quotes = lookup_join(
        lookup_join(quotes, source_profiles, _PROFILE_KEYS, "left"),
        pair_profiles,
        "currency_code",
        "left",
    )

    scopes = ("source", "pair", "market")
    matched_scope = coalesce(
        *(when(col(scope).isNotNull(), scope) for scope in scopes), lit("none")
    )
    return quotes.withColumn("market", market_profile).withColumns(
        {"habit": coalesce(*scopes), "profile": matched_scope}
    )


def _median_and_scale(feature: str) -> tuple[Column, Column]:
    quartiles = percentile_approx(feature, [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    return quartiles[1].alias(feature), ((quartiles[2] - quartiles[0]) / 1.349).alias(
        f"{feature}_scale"
    )


def _robust_z_score(feature: str) -> Column:
    baseline = coalesce(f"habit.{feature}", lit(0.0))
    min_scale = when(col("profile") == "source", _MIN_DESK_SCALE).otherwise(
        _MIN_FALLBACK_SCALE
    )
    return F.abs(col(feature) - baseline) / greatest(
        f"habit.{feature}_scale", min_scale
    )
