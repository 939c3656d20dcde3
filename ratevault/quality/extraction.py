"""Data quality checks for extraction failures and incorrectly extracted rates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, lit, when

from ratevault.operators.joins import lookup_join, union_all
from ratevault.sources.scratch import materialize
from ratevault.vault import extract
from ratevault.vault.feeds import Feed

# Rejection reasons caused by an unparseable payload. A document with no record just means no rate for that day.
_UNREADABLE_REASONS = ("too_few_links", "bad_number", "malformed")
_SKIPPED_REASONS = ("http_status", "bad_key")
_POLL_KEY = ("feed", "exchange_name", "currency_code")
# The stage stores eight decimal places, so smaller differences are rounding error.
_ROUNDING_TOLERANCE = 1e-8


def compute_extraction_health(
    landed_by_feed: Mapping[Feed, DataFrame], broken_after: int
) -> DataFrame:
    """Count unparseable responses per feed, source and pair, overall and since the last successful parse.

    The ``status`` is ``working`` if the latest response was parsed, ``broken`` after ``broken_after``
    consecutive parse failures, and ``failing`` otherwise. Fetches with a bad HTTP status or key are excluded.
    """
    fetches = union_all(
        feed.tag(feed.extract(df)) for feed, df in landed_by_feed.items()
    ).fillna({"reason": ""})
    responses = materialize(
        fetches.filter(~col("reason").isin(*_SKIPPED_REASONS)).select(
            *_POLL_KEY,
            "fetched_at",
            col("reason").isin(*_UNREADABLE_REASONS).alias("unreadable"),
        )
    )
    last_success = (
        responses.filter("NOT unreadable")
        .groupBy(*_POLL_KEY)
        .agg(F.max("fetched_at").alias("last_readable"))
    )
    is_after_last_success = expr("last_readable IS NULL OR fetched_at > last_readable")
    failure_streak = col("unreadable_in_a_row")
    status = (
        when(failure_streak == 0, "working")
        .when(failure_streak < broken_after, "failing")
        .otherwise("broken")
    )
    return (
        lookup_join(responses, last_success, _POLL_KEY, "left")
        .groupBy(*_POLL_KEY)
        .agg(
            count("*").alias("answers"),
            count_if("unreadable").alias("unreadable_answers"),
            F.max("last_readable").alias("last_readable_at"),
            count_if(is_after_last_success).alias("unreadable_in_a_row"),
        )
        .withColumn("status", status)
    )


def find_misread_rates(documents: DataFrame) -> DataFrame:
    """Find accepted reference fetches whose staged rate does not match the published per-unit rate for that day.

    Extraction takes the first Value and ignores its date and nominal. The ``problem`` is
    ``other_rate`` if the response's last record for the day has a different ``published_rate``, and
    ``day_not_stated`` if the response has no usable record for the day.
    """
    is_mismatch = F.abs(
        col("rate") - col("published_rate")
    ) > _ROUNDING_TOLERANCE * greatest(F.abs("published_rate"), lit(1))
    problem = when(col("published_rate").isNull(), "day_not_stated").when(
        is_mismatch, "other_rate"
    )
    return (
        extract.reference_rates_with_published_rate(documents)
        .filter("reason IS NULL")
        .withColumns({"staged_rate": col("rate"), "problem": problem})
        .filter("problem IS NOT NULL")
        .select(
            "fetch_id",
            "exchange_name",
            "currency_code",
            "rate_date",
            "staged_rate",
            "published_rate",
            "problem",
        )
    )
