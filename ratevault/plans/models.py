"""Jobs that build, persist and apply models and sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratevault.analytics import anomalies, forecast, segments, sketches
from ratevault.model import CASH_STAGE
from ratevault.plans.workspace import read_quotes, read_table, open_workspace
from ratevault.vault.feeds import REFERENCE_FEED

_FIRST_TEST_DAY = date(2024, 1, 1)


def approx_distinct_sources(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store monthly sketches per pair; return approximate distinct source and rate counts, monthly and overall.

    Distinct counts are not additive, but sketches can be merged, so longer periods need no second pass
    over the quotes.
    """
    monthly_sketches = sketches.store_monthly_sketches(
        read_quotes(spark, data_dir), open_workspace(spark, location)
    )
    return sketches.estimate_distinct_counts(monthly_sketches)


def forecast_reference_rate(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    test_from: date = _FIRST_TEST_DAY,
) -> DataFrame:
    """Train the next-day forecast on days before ``test_from``; return test-period forecasts and actuals.

    Desks reprice before the bank publishes, so their morning quotes are a leading indicator of the next
    day's reference rate.
    """
    samples = forecast.build_forecast_samples(
        read_quotes(spark, data_dir), REFERENCE_FEED.first_poll_hour
    )
    return forecast.backtest(samples, test_from, open_workspace(spark, location))


def forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    test_from: date = _FIRST_TEST_DAY,
) -> DataFrame:
    """Compare the next-day forecast with a no-change baseline on held-out days, per pair.

    Both errors are mean absolute log ratios, so 0.01 is about one per cent.
    """
    return forecast.evaluate_forecasts(
        forecast_reference_rate(spark, data_dir, location, test_from)
    )


def source_pricing_segments(
    spark: SparkSession, data_dir: str, location: str | None = None, count: int = 4
) -> DataFrame:
    """Cluster the cash desks by pricing behaviour; return each desk's features and segment.

    The features are a desk's margin and repricing frequency. Segment 0 has the narrowest margins.
    """
    features = segments.build_pricing_features(read_table(spark, data_dir, CASH_STAGE))
    return segments.segment_sources(features, open_workspace(spark, location), count)


def quote_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    threshold: float = 6.0,
) -> DataFrame:
    """Fit each desk's pricing profile from the vault; return every staged cash quote with its anomaly score.

    Run this before a load to catch extraction errors before they reach the vault. Quotes that score
    above ``threshold`` get a ``suspected_error``.
    """
    profiles = anomalies.fit_pricing_profiles(
        read_quotes(spark, data_dir), open_workspace(spark, location)
    )
    return anomalies.score_quotes(
        read_table(spark, data_dir, CASH_STAGE), profiles, threshold
    )
