"""Check that streaming results match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratevault.model import CASH_PAGES, CASH_STAGE, REFERENCE_DOCUMENTS, REFERENCE_STAGE
from ratevault.plans.catalog import discover_runs
from ratevault.quality.vault import find_orphans
from ratevault.sources.tables import InputFolder
from ratevault.streaming import alerts, boards, enrich, monitors
from tests.support.ahead import run_cases_in_background
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import (
    add_file,
    add_rows,
    at,
    cash_row,
    fetch_row,
    reference_row,
)

STREAMS = [name for name in discover_runs() if name.startswith("stream_")]
NUM_BATCHES = 3


def split_into_batches(table: pa.Table, order: str) -> list[pa.Table]:
    """Split a table into batches, either randomly or by event time (second column) with about 10% of rows late."""
    rng = Random(5)
    sorted_table = table.sort_by(table.column_names[1])

    def assign_batch(row_index: int) -> int:
        if order == "shuffled":
            return rng.randrange(NUM_BATCHES)
        return (
            NUM_BATCHES - 1
            if rng.random() < 0.1
            else row_index * NUM_BATCHES // len(table)
        )

    assignments = [assign_batch(row_index) for row_index in range(len(table))]
    return [
        sorted_table.filter([assigned_id == batch_id for assigned_id in assignments])
        for batch_id in range(NUM_BATCHES)
    ]


def remove_last_batch_commit(location: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(location.glob("streams/*/commits/[0-9]*"))
    for file in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        file.unlink(missing_ok=True)


@pytest.fixture(scope="module")
def streamed(request, spark, strained, odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    input_tables = (CASH_PAGES, REFERENCE_DOCUMENTS, CASH_STAGE, REFERENCE_STAGE)

    def run_stream(order: str, run_name: str) -> pa.Table:
        input_dir = root / "input" / order / run_name
        location = root / f"{order}_{run_name}"
        batches = {
            table: split_into_batches(pq.read_table(table.path_in(odd_dir)), order)
            for table in input_tables
        }
        for batch_id in range(NUM_BATCHES):
            for table in input_tables:
                add_file(input_dir, table, batches[table][batch_id])
            if batch_id == NUM_BATCHES - 1:
                remove_last_batch_commit(location)
            result_df = discover_runs()[run_name](
                strained if order == "shuffled" else spark,
                str(input_dir),
                str(location),
            )
        return result_df.toArrow()

    yield from run_cases_in_background(request, run_stream)


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Provide a helper that writes input rows, processes them with a job and returns the warehouse snapshot."""

    def run(job, table, *rows):
        add_rows(tmp_path / "input", table, rows)
        job.drain(InputFolder(warehouse.spark, str(tmp_path / "input")), warehouse)
        return warehouse.snapshot()

    return run


def test_late_intermediate_quote_retracts_jump_alert(deliver):
    job = alerts.build_jump_alerts_job()
    snapshot = deliver(
        job,
        CASH_STAGE,
        cash_row("2024-01-01", "100", "200"),
        cash_row("2024-03-01", "108", "210"),
    )
    assert_rows_equal(
        alerts.JUMP_ALERTS.current(snapshot).select("rate", "previous_rate"),
        [(108, 100)],
    )

    snapshot = deliver(job, CASH_STAGE, cash_row("2024-02-01", "104", "199"))
    assert_rows_equal(
        alerts.JUMP_ALERTS.current(snapshot).select("rate", "previous_rate"),
        [(210, 199)],
    )


@pytest.mark.parametrize(
    "job",
    [boards.build_current_rates_job(), alerts.build_jump_alerts_job()],
    ids=lambda job: job.name,
)
def test_single_row_batch_writes_only_affected_series(deliver, job):
    deliver(
        job,
        CASH_STAGE,
        *(cash_row("2024-02-01", "1", "2", f"desk {desk_id}") for desk_id in range(20)),
    )
    snapshot = deliver(job, CASH_STAGE, cash_row("2024-02-02", "3", "4", "desk 7"))
    assert {part.rows for part in snapshot.commits[-1].parts.values()} == {2}


def test_current_rates_log_is_compacted_at_part_limit(deliver, monkeypatch):
    monkeypatch.setattr("ratevault.sources.upserts.MAX_LOG_PARTS", 2)
    for day, source in enumerate(["a", "b", "a"], start=1):
        row = reference_row(f"2024-02-0{day}", "2024-02-05", str(day), source)
        snapshot = deliver(boards.build_current_rates_job(), REFERENCE_STAGE, row)
    assert len(snapshot.parts(boards.CURRENT_RATES.log)) == 1
    assert_rows_equal(
        boards.CURRENT_RATES.current(snapshot).select("source", "rate"),
        [("a", 3), ("b", 2)],
    )


def test_reference_row_reprocesses_only_matching_pair(deliver, monkeypatch):
    job = enrich.enriched_quotes()
    reprocessed_pairs = []
    original_match = enrich._match
    deliver(
        job,
        CASH_STAGE,
        *(
            cash_row("2024-02-02", "9", "12", pair=pair)
            for pair in ("DOVKAV", "ZIVKAV")
        ),
    )

    def match_spy(quotes_df, *args):
        reprocessed_pairs.extend(collect_rows(quotes_df.select("currency_code")))
        return original_match(quotes_df, *args)

    monkeypatch.setattr(enrich, "_match", match_spy)
    deliver(job, REFERENCE_STAGE, reference_row("2024-02-01", "2024-02-02", "10"))
    assert reprocessed_pairs == [("DOVKAV",)]


def test_late_failure_merges_adjacent_outages(deliver):
    job = monitors.build_outages_job()
    isolated_failures = fetch_row(1, "2024-02-01 00:00", None, None), fetch_row(
        2, "2024-02-01 08:00", "", 503
    )
    assert (
        monitors.OUTAGES.current(deliver(job, CASH_PAGES, *isolated_failures)).count()
        == 2
    )

    snapshot = deliver(
        job, CASH_PAGES, fetch_row(3, "2024-02-01 04:00", "", 500), isolated_failures[0]
    )
    assert_rows_equal(
        monitors.OUTAGES.current(snapshot),
        [("desk", at("2024-02-01 00:00"), at("2024-02-01 08:00"), 3, 1)],
    )


def test_late_reference_updates_only_quotes_within_validity_window(deliver):
    job = enrich.enriched_quotes()
    timestamps = [
        "2024-01-31 23:59",
        "2024-02-01",
        "2024-02-05",
        "2024-02-05 00:00:00.000001",
    ]
    snapshot = deliver(
        job, CASH_STAGE, *(cash_row(timestamp, "9", "12") for timestamp in timestamps)
    )
    assert_rows_equal(
        enrich.ENRICHED_QUOTES.current(snapshot).select("sell_premium"), [(None,)] * 4
    )

    snapshot = deliver(
        job, REFERENCE_STAGE, reference_row("2024-02-01", "2024-02-02", "10")
    )
    premiums_df = enrich.ENRICHED_QUOTES.current(snapshot).select(
        "staged_at", "sell_premium"
    )
    assert_rows_equal(premiums_df, zip(map(at, timestamps), [None, 2, 2, None]))


def test_running_stream_picks_up_new_files(warehouse, tmp_path):
    query = boards.build_distinct_quotes_job().start(
        InputFolder(warehouse.spark, str(tmp_path)), warehouse, every="0 seconds"
    )
    try:
        for rate in ("1", "1", "2"):
            add_rows(tmp_path, CASH_STAGE, [cash_row("2024-02-01", rate, "3")])
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        warehouse.read(boards.DISTINCT_QUOTES).select("purchase_rate"), [(1,), (2,)]
    )
