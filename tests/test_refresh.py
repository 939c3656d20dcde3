"""Tests for ingestion, the scheduled refresh, the mart view and the CLI. All payloads are synthetic."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from ratevault import cli
from ratevault.model import (
    CASH_PAGES,
    CASH_STAGE,
    REFERENCE_DOCUMENTS,
    SATELLITE,
    VAULT_TABLES,
)
from ratevault.plans import loads
from ratevault.plans.workspace import open_workspace
from ratevault.sources.tables import InputFolder
from ratevault.vault.feeds import CASH_FEED, REFERENCE_FEED
from ratevault.vault.jobs import RUN_LOG
from ratevault.vault.load import load_pending
from ratevault.vault.marks import SOURCE_WATERMARKS
from ratevault.vault.refresh import RefreshFailed, refresh
from ratevault.vault.warehouse import Warehouse
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import (
    add_rows,
    at,
    cash_row,
    reference_document,
    fetch_row,
    cash_page,
)

MONDAY = at("2024-02-05")
TUESDAY = at("2024-02-06")


@pytest.fixture
def folder(tmp_path):
    """Create an input folder with a duplicated valid page, a failed page fetch and a valid reference document."""
    valid_fetch = fetch_row(1, "2024-02-04 09:00", cash_page("1,5", "2,5"))
    add_rows(
        tmp_path / "landed",
        CASH_PAGES,
        [valid_fetch, valid_fetch, fetch_row(2, "2024-02-04 12:00", "busy", 503)],
    )
    reference_fetch = fetch_row(
        2, "2024-02-04 16:00", reference_document(("05.02.2024", "2,0")), source="bank"
    )
    add_rows(tmp_path / "landed", REFERENCE_DOCUMENTS, [reference_fetch])
    return tmp_path / "landed"


@pytest.fixture
def landing(spark, folder):
    return InputFolder(spark, str(folder))


def read_file_contents(folder) -> dict:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def mart_rates(warehouse: Warehouse) -> list[tuple]:
    return collect_rows(
        warehouse.spark.table(f"{warehouse.name}_mart.exchange_rates").select(
            "rate_type", "rate"
        )
    )


def test_refresh_logs_row_counts_and_rerun_appends_only_metadata(
    warehouse, tmp_path, folder, landing
):
    input_files = read_file_contents(folder)
    refresh(warehouse, landing, MONDAY)
    assert_rows_equal(
        mart_rates(warehouse), [("buy", 1.5), ("sell", 2.5), ("reference", 2)]
    )
    log_entries = set(
        collect_rows(
            warehouse.read(RUN_LOG).select(
                "job", "source", "written_rows", "rejected_rows"
            )
        )
    )
    assert {
        ("ingest_cash", "desk", 1, 1),
        ("load", "bank", 1, 0),
        ("load", None, 3, 0),
    } <= log_entries
    assert read_file_contents(folder) == input_files

    files_before_rerun = read_file_contents(tmp_path)
    version = warehouse.snapshot().version
    rerun_result = refresh(warehouse, landing, TUESDAY)
    assert_rows_equal(
        rerun_result.summary().select("row_count", "added_rows"), [(1, 0)] * 3
    )
    rerun_changes = warehouse.snapshot().since(version)
    assert files_before_rerun.items() <= read_file_contents(tmp_path).items()
    assert {
        part.table
        for commit in rerun_changes.commits
        for part in commit.parts.values()
        if part.rows
    } <= {
        RUN_LOG.name,
        SOURCE_WATERMARKS.name,
    }
    expected = [
        ("ingest_cash", "empty"),
        ("ingest_reference", "empty"),
        ("load", "empty"),
        ("publish", "succeeded"),
    ]
    assert_rows_equal(rerun_changes.read(RUN_LOG).select("job", "outcome"), expected)


def add_corrupt_file(folder, table):
    """Add a deliberately corrupt Parquet file to the table and return its path."""
    add_rows(folder, table, [])
    corrupt_file = folder / f"{table.name}.parquet" / "torn.parquet"
    corrupt_file.write_text("not a Parquet file")
    return corrupt_file


def test_rerun_after_failed_ingestion_needs_no_backfill(warehouse, folder, landing):
    add_rows(folder, CASH_STAGE, [cash_row("2024-02-03", "3", "4")])
    add_rows(
        folder,
        CASH_PAGES,
        [fetch_row(3, "2024-02-04 10:00", cash_page("5", "6"), source="bank")],
    )
    warehouse.adopt(landing, [CASH_STAGE])
    corrupt_file = add_corrupt_file(folder, CASH_PAGES)
    with pytest.raises(RefreshFailed):
        refresh(warehouse, landing, MONDAY)
    assert mart_rates(warehouse) == [("reference", 2)]

    corrupt_file.unlink()
    refresh(warehouse, landing, TUESDAY)
    assert sorted(rate for _, rate in mart_rates(warehouse)) == [
        1.5,
        2,
        2.5,
        3,
        4,
        5,
        6,
    ]


def test_named_and_numeric_html_entities_in_urls_are_equivalent(frame):
    letters = ["\N{CYRILLIC SMALL LETTER O}", "&#1086;", "&ocy;"]
    pages = [cash_page("1", "2").replace("/dov", f"/d{letter}v") for letter in letters]
    pair = "D\N{CYRILLIC CAPITAL LETTER O}VKAV"
    pages_df = frame(
        CASH_PAGES,
        [
            fetch_row(fetch_id, "2024-02-04", html, pair=pair)
            for fetch_id, html in enumerate(pages)
        ],
    )
    assert_rows_equal(
        CASH_FEED.extract(pages_df).select("purchase_rate", "reason"), [(1, None)] * 3
    )


def test_missing_day_is_backfilled_once_from_later_response_without_advancing_watermark(
    warehouse, folder, landing
):
    records = (
        ("06.02.2024", "3"),
        ("05.02.2024", "9"),
        ("02.02.2024", "1"),
        ("09.02.2024", "4"),
    )
    add_rows(
        folder,
        REFERENCE_DOCUMENTS,
        [fetch_row(3, "2024-02-05 16:00", reference_document(*records), source="bank")],
    )
    refresh(warehouse, landing, TUESDAY, [REFERENCE_FEED])

    for expected in ([(1, date(2024, 2, 2), at("2024-02-01 16:00"), TUESDAY)], []):
        backfilled_df = loads.backfill_reference_history(
            warehouse.spark, str(folder), str(warehouse.location)
        )
        assert_rows_equal(
            backfilled_df.select(
                "rate_value", "rate_date", "rate_timestamp", "load_date"
            ),
            expected,
        )


def test_refresh_without_rates_still_creates_all_tables(warehouse, tmp_path):
    add_rows(
        tmp_path,
        REFERENCE_DOCUMENTS,
        [fetch_row(1, "2024-02-03 16:00", reference_document())],
    )
    spark = warehouse.spark
    assert refresh(
        warehouse, InputFolder(spark, str(tmp_path)), MONDAY, [REFERENCE_FEED]
    ).mart.isEmpty()
    assert spark.table(f"{warehouse.name}_stage.stage_reference_rates").isEmpty()
    for table in VAULT_TABLES:
        assert (
            dict(spark.table(f"{warehouse.name}_vault.{table.name}").dtypes)
            == table.columns
        )


def test_mart_is_sorted_by_time_descending_nulls_first(spark, odd_dir):
    times = collect_rows(
        loads.publish_rate_mart(spark, odd_dir).select("rate_date", "rate_timestamp")
    )
    assert times[0][0] is None
    assert times == sorted(
        times,
        key=lambda row: (row[0] or date.max, row[1] or datetime.max),
        reverse=True,
    )


def test_warehouses_with_same_name_cannot_overwrite_each_others_views(spark, tmp_path):
    first, second = (
        open_workspace(spark, str(tmp_path / parent / "2024-rates"))
        for parent in ("here", "there")
    )
    assert spark.table(first.publish_mart()).isEmpty()
    with pytest.raises(ValueError, match="2024_rates_mart is in use"):
        second.publish_mart()


def test_rejects_sql_injection_in_warehouse_name(spark, tmp_path):
    with pytest.raises(ValueError, match="warehouse name"):
        Warehouse(spark, str(tmp_path), "x; DROP SCHEMA y")


def test_persistent_warehouse_uses_current_time_as_load_date(
    warehouse, folder, tmp_path
):
    started_at = datetime.now(UTC).replace(tzinfo=None)
    location = str(tmp_path / warehouse.name)
    loads.reference_feed_end_to_end(warehouse.spark, str(folder), location)
    ((load_date,),) = collect_rows(
        Warehouse(warehouse.spark, location).read(SATELLITE).select("load_date")
    )
    assert load_date >= started_at


@pytest.mark.usefixtures("spark")
def test_cli_exits_with_error_when_fail_if_condition_matches(folder):
    base_args = ["poll_schedule_coverage", str(folder), "--fail-if"]
    cli.main([*base_args, "longest_gap > 1"])
    with pytest.raises(SystemExit, match="1 row.* of poll_schedule_coverage"):
        cli.main([*base_args, "longest_gap > 0"])


def test_cli_option_types_match_parameter_types():
    parse_args = cli.build_parser().parse_args
    options = parse_args(
        [
            "rates_as_known_at",
            "data",
            "--first-cutoff",
            "2024-01-03",
            "--every-days",
            "14",
        ]
    )
    assert (options.first_cutoff, options.every_days) == (date(2024, 1, 3), 14)
    assert parse_args(["outlier_quotes", "data", "--deviation", "0.1"]).deviation == 0.1


@pytest.mark.usefixtures("spark")
def test_cli_refreshes_warehouse_and_writes_report(tmp_path, folder):
    location = str(tmp_path / "warehouse")
    started_at = datetime.now(UTC)
    cli.main(["refresh_warehouse", str(folder), "--location", location, "--show", "0"])
    cli.main(["latest_rates", location, "--output", str(tmp_path / "report")])

    report = pq.read_table(tmp_path / "report", columns=["rate_type", "rate"])
    assert_rows_equal(report, [("buy", 1.5), ("sell", 2.5), ("reference", 2)])
    (satellite_path,) = tmp_path.glob(f"warehouse/commits/*/{SATELLITE.name}")
    assert min(pq.read_table(satellite_path)["load_date"].to_pylist()) >= started_at
