"""Checks of the landed fetches against their polling schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    day,
    first,
    format_string,
    max_by,
    month,
    struct,
    when,
    year,
)

from ratevault.functions.documents import document_outline
from ratevault.functions.utc import MICROS_PER_HOUR, period_number
from ratevault.operators.ordered import cumulative_frame
from ratevault.operators.sizes import repartition_if_small
from ratevault.vault.extract import is_http_ok, requested_date
from ratevault.vault.feeds import Feed

_POLL_KEY = ("exchange_name", "currency_code")


def compute_schedule_coverage(feed: Feed, fetches: DataFrame) -> DataFrame:
    """Count the expected, polled and successful slots of the feed's schedule per source and pair.

    ``longest_gap`` is the longest run of slots without a successful response. Fetches are aggregated
    by slot first, so the window partition size is bounded by the time range.
    """
    slot = col("slot")
    slot_window = Window.partitionBy(*_POLL_KEY).orderBy("slot")
    slot_after_last_success = F.max(when(col("answered"), slot + 1)).over(
        cumulative_frame(slot_window, -1)
    )
    gap_start = coalesce(slot_after_last_success, first(slot).over(slot_window))
    gap_end = when(col("answered"), slot).otherwise(slot + 1)
    return feed.tag(
        fetches.filter("currency_code IS NOT NULL")
        .withColumn(
            "slot",
            period_number(
                "fetched_at",
                feed.poll_hours * MICROS_PER_HOUR,
                feed.first_poll_hour * MICROS_PER_HOUR,
            ),
        )
        .groupBy(*_POLL_KEY, "slot")
        .agg(F.max(is_http_ok()).alias("answered"))
        .withColumn("gap", gap_end - gap_start)
        .groupBy(*_POLL_KEY)
        .agg(
            (F.max(slot) - F.min(slot) + 1).alias("expected_slots"),
            count("*").alias("polled_slots"),
            count_if("answered").alias("answered_slots"),
            F.max("gap").alias("longest_gap"),
        )
    )


def find_refetch_requests(documents: DataFrame) -> DataFrame:
    """Find the reference requests to retry because no attempt returned a well-formed response.

    ``request_date`` is formatted as dd/mm/yyyy, as the banks' APIs expect.
    """
    is_usable = document_outline(when(is_http_ok(), col("payload")))[
        "has_record"
    ].isNotNull()
    request_date = format_string(
        "%02d/%02d/%04d", day("rate_date"), month("rate_date"), year("rate_date")
    )
    return (
        repartition_if_small(documents.filter("currency_code IS NOT NULL"))
        .select(
            "fetch_id",
            "fetched_at",
            *_POLL_KEY,
            "status_code",
            is_usable.alias("usable"),
        )
        .distinct()
        .groupBy(*_POLL_KEY, requested_date().alias("rate_date"))
        .agg(
            count("*").alias("attempts"),
            max_by("status_code", struct("fetched_at", "fetch_id")).alias(
                "last_status"
            ),
            F.max("usable").alias("served"),
        )
        .filter("NOT served")
        .select(
            *_POLL_KEY,
            "rate_date",
            request_date.alias("request_date"),
            "attempts",
            "last_status",
        )
    )
