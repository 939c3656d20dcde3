"""Runs that parse and ingest landed payloads."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratevault.model import CASH_PAGES, RECOVERED_FETCHES, REFERENCE_DOCUMENTS
from ratevault.plans.workspace import open_tables, read_table, open_workspace
from ratevault.sources.store import Store
from ratevault.sources.tables import Table
from ratevault.vault import extract
from ratevault.vault.feeds import CASH_FEED, REFERENCE_FEED, Feed
from ratevault.vault.jobs import run_ingest
from ratevault.vault.stage import rejected_fetches, retry_rejects, staged_quotes

WEB_PAGES = Table("pages", {"page_id": "bigint", "html": "string"})


def ingest_cash_pages(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stage the purchase and sale rates from the landed pages; return the cash stage.

    Rates are parsed from the text of the first two links to the base currency's page for the 1000+ tier.
    Ingestion is idempotent: each fetch is staged once, regardless of redeliveries or reruns.
    """
    return staged_quotes(
        _ingest_into_workspace(spark, data_dir, CASH_FEED, location), CASH_FEED
    )


def ingest_reference_documents(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stage the next-day rates from the landed XML responses; return the reference stage.

    The rate is a response's first ``Value`` element, dated the day after the fetch. Ingestion is
    idempotent: each fetch is staged once, regardless of redeliveries or reruns.
    """
    return staged_quotes(
        _ingest_into_workspace(spark, data_dir, REFERENCE_FEED, location),
        REFERENCE_FEED,
    )


def cash_page_rejects(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest the landed pages; return the quarantined ones with their rejection reason.

    The reason is the first of ``http_status``, ``bad_key``, ``too_few_links`` and ``bad_number`` that
    applies. Many of the last two from one source suggest that its page layout has changed.
    """
    return rejected_fetches(
        _ingest_into_workspace(spark, data_dir, CASH_FEED, location), CASH_FEED
    )


def reference_document_rejects(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest the landed XML responses; return the quarantined ones with their rejection reason.

    ``no_record`` only means that the day has no rate. The actual errors are ``http_status``, ``bad_key``,
    ``malformed`` and ``bad_number``.
    """
    return rejected_fetches(
        _ingest_into_workspace(spark, data_dir, REFERENCE_FEED, location),
        REFERENCE_FEED,
    )


def retry_rejected_pages(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    address: str = "/detailed/%s?tab=",
) -> DataFrame:
    """Ingest the pages, then retry the rejects with another URL pattern; return the recovered quotes.

    ``%s`` in ``address`` is a placeholder for the lowercase base currency; the default matches any tier.
    Recovered pages move from quarantine to the stage. Prices differ by tier, so the ``address`` of
    each quote is kept.
    """
    retry_feed = replace(
        CASH_FEED,
        extract=partial(extract.cash_quotes, address=address, tell_address=True),
    )
    retry_result = retry_rejects(
        _ingest_into_workspace(spark, data_dir, CASH_FEED, location), retry_feed
    )
    return staged_quotes(retry_result, retry_feed).join(
        retry_result.read(RECOVERED_FETCHES).drop("feed"), "fetch_id"
    )


def page_rate_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rates for every currency and amount tier from the landed pages, to add pairs without refetching.

    Returns one row per fetch, currency and tier. A missing or non-numeric purchase or sale rate is null.
    """
    return extract.extract_rate_board(read_table(spark, data_dir, CASH_PAGES))


def reference_history_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every dated record from the landed XML responses, normalized to a unit price.

    Some responses contain months of rates, of which ingestion takes only the first. Unparseable dates
    and prices are null.
    """
    return extract.extract_history_records(
        read_table(spark, data_dir, REFERENCE_DOCUMENTS)
    )


def web_page_link_texts(
    spark: SparkSession, data_dir: str, pattern: str = "/t"
) -> DataFrame:
    """Extract the first two links matching a URL pattern from arbitrary web pages, to evaluate a new site.

    Returns one row per page, with the number of matching anchors and the link texts that extraction would use.
    """
    return extract.extract_link_texts(read_table(spark, data_dir, WEB_PAGES), pattern)


def _ingest_into_workspace(
    spark: SparkSession, data_dir: str, feed: Feed, location: str | None
) -> Store:
    warehouse = open_workspace(spark, location)
    run_ingest(warehouse, feed, open_tables(spark, data_dir))
    return warehouse
