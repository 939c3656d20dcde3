"""Tests for the persisted vault state after repeated, failed and concurrent loads."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from ratevault.model import (
    CASH_STAGE,
    LINK,
    PAIR_HUB,
    REFERENCE_STAGE,
    SATELLITE,
    UNLOADABLE_ROWS,
    VAULT_TABLES,
)
from ratevault.quality.stage import LOAD_AUDIT, audit_load
from ratevault.quality.vault import audit_hash_keys, find_orphans
from ratevault.sources.tables import Table
from ratevault.vault import load
from ratevault.vault.feeds import CASH_FEED, REFERENCE_FEED, read_stages
from ratevault.vault.marks import compute_source_watermarks, snapshot_watermarks
from ratevault.vault.warehouse import Warehouse
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import at, cash_row, corrupt_in_place, reference_row

MONDAY = at("2024-02-05")
TUESDAY = at("2024-02-06")
WEDNESDAY = at("2024-02-07")


def read_watermarks(warehouse: Warehouse) -> dict:
    return dict(collect_rows(compute_source_watermarks(warehouse.read(SATELLITE))))


def rates(warehouse: Warehouse) -> list[Decimal]:
    return sorted(
        rate for (rate,) in collect_rows(warehouse.read(SATELLITE).select("rate_value"))
    )


def test_load_builds_valid_vault_and_is_idempotent(warehouse, stage):
    stage(
        CASH_STAGE,
        cash_row("2024-02-04", "1", "2"),
        cash_row("2024-02-04", "3", "4", source="x" * 101),
    )
    # This row is newer than the load time, so it stays past the watermark even once it is in the satellite.
    stage(REFERENCE_STAGE, reference_row("2024-02-09", "2024-02-10", "5"))
    first_load = load.load_pending(warehouse, MONDAY)
    assert [first_load.row_counts[table.name] for table in VAULT_TABLES] == [1, 3, 3, 3]
    assert (
        find_orphans(warehouse.vault()).isEmpty()
        and audit_hash_keys(warehouse.vault()).isEmpty()
    )
    assert_rows_equal(
        warehouse.read(UNLOADABLE_ROWS).select("exchange_name", "reason"),
        [("x" * 101, "name_too_long")],
    )

    version = warehouse.snapshot().version
    assert load.load_pending(warehouse, TUESDAY).read(SATELLITE).isEmpty()
    assert warehouse.snapshot().version == version


def test_merging_keys_before_load_preserves_watermarks_and_first_load_metadata(
    warehouse, stage
):
    stage(CASH_STAGE, cash_row("2024-02-04", "1", "2"))
    load.merge_keys(warehouse, MONDAY)
    assert not any(load.merge_keys(warehouse, TUESDAY).row_counts.values())

    stage(REFERENCE_STAGE, reference_row("2024-02-04", "2024-02-05", "5"))
    load.load_pending(warehouse, WEDNESDAY)
    assert_rows_equal(
        warehouse.read(PAIR_HUB).drop("currency_pair_hk"), [("DOVKAV", MONDAY, "desk")]
    )
    assert (warehouse.read(LINK).count(), rates(warehouse)) == (3, [1, 2, 5])


def test_backfill_loads_late_arriving_rows_and_skips_pending_rows(warehouse, stage):
    stage(CASH_STAGE, cash_row("2024-02-04", "1", "2"))
    load.load_pending(warehouse, MONDAY)
    stage(
        CASH_STAGE,
        cash_row("2024-02-05", "3", "4"),
        cash_row("2024-02-05 00:00:00.000001", "5", "6"),
    )

    load.backfill(warehouse)
    assert (rates(warehouse), read_watermarks(warehouse)) == (
        [1, 2, 3, 4],
        {"desk": MONDAY},
    )
    assert not any(load.backfill(warehouse).row_counts.values())
    load.load_pending(warehouse, TUESDAY)
    assert rates(warehouse) == [1, 2, 3, 4, 5, 6]


def test_strict_load_rolls_back_failed_source_and_leaves_it_pending(warehouse, stage):
    conflicts = [
        cash_row("2024-02-04", rate, "9", source, "ZIVKAV")
        for rate in ("7", "8")
        for source in ("bad", "both")
    ]
    stage(
        CASH_STAGE,
        cash_row("2024-02-04", "1", "2"),
        cash_row("2024-02-03", "5", "6", "bad"),
        *conflicts,
    )
    stage(REFERENCE_STAGE, reference_row("2024-02-04", "2024-02-05", "3", "both"))

    load.load_strict(warehouse, MONDAY)
    assert (rates(warehouse), read_watermarks(warehouse)) == ([1, 2], {"desk": MONDAY})
    assert_rows_equal(
        warehouse.read(PAIR_HUB).select("currency_pair_id"), [("DOVKAV",)]
    )
    for table in VAULT_TABLES:
        assert set(
            collect_rows(warehouse.read(table).select("record_source", "load_date"))
        ) == {("desk", MONDAY)}
    outcomes_df = (
        warehouse.read(load.LOAD_OUTCOMES)
        .filter("source = 'both'")
        .select("feed", "outcome")
    )
    assert_rows_equal(
        outcomes_df, [("cash", "key_conflict"), ("reference", "rolled_back")]
    )
    load.load_pending(warehouse, TUESDAY)
    assert rates(warehouse) == [1, 2, 3, 5, 6, 8, 8, 9, 9]


def test_incremental_load_skips_processed_files_of_adopted_stage(
    warehouse, stage, tmp_path
):
    stage(CASH_STAGE, cash_row("2024-02-04", "1", "2"))
    load.load_pending(warehouse, MONDAY)
    corrupt_in_place(*tmp_path.glob("input/*/*.parquet"))

    stage(
        CASH_STAGE,
        cash_row("2024-02-05 12:00", "3", "4"),
        cash_row("2020-01-01", "5", "6", "new desk"),
    )
    load.load_pending(warehouse, TUESDAY)
    assert rates(warehouse) == [1, 2, 3, 4, 5, 6]


def test_load_scans_stage_twice_when_no_name_is_too_long(warehouse, stage, monkeypatch):
    stage(CASH_STAGE, cash_row("2024-02-04", "1", "2"))
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    load.load_pending(warehouse, MONDAY)
    assert "".join(plans).count("Relation [rid#") == 2


def test_delayed_feed_loses_no_rows_from_shared_source(warehouse, stage):
    stage(CASH_STAGE, cash_row("2024-02-04", "1", "2", "both"))
    for staged_at, load_time in (("2024-02-04", MONDAY), ("2024-02-05 16:00", TUESDAY)):
        stage(REFERENCE_STAGE, reference_row(staged_at, "2024-02-06", "3", "both"))
        load.load_pending(warehouse, load_time, [REFERENCE_FEED])
    load.load_pending(warehouse, WEDNESDAY, [CASH_FEED])
    assert rates(warehouse) == [1, 2, 3, 3]

    stage(CASH_STAGE, cash_row("2024-02-06", "4", "5", "both"))
    assert (
        load.load_pending(warehouse, WEDNESDAY, [CASH_FEED]).read(SATELLITE).isEmpty()
    )


def test_onboarding_skips_existing_sources(warehouse, stage):
    stage(CASH_STAGE, cash_row("2024-02-04", "1", "2"))
    load.load_pending(warehouse, MONDAY)
    stage(
        CASH_STAGE,
        cash_row("2024-02-05 12:00", "3", "4"),
        cash_row("2024-02-01", "5", "6", "new desk"),
    )

    onboarded = load.onboard_sources(warehouse, TUESDAY)
    assert [onboarded.row_counts[table.name] for table in VAULT_TABLES] == [0, 0, 2, 2]
    assert (rates(warehouse), read_watermarks(warehouse)) == (
        [1, 2, 5, 6],
        {"desk": MONDAY, "new desk": TUESDAY},
    )


def test_concurrent_loads_deduplicate_keys_and_preserve_all_watermarks(
    warehouse, stage
):
    stage(CASH_STAGE, cash_row("2024-02-04", "1", "2", "old desk"))
    load.load_pending(warehouse, MONDAY)
    stage(CASH_STAGE, cash_row("2024-02-05 12:00", "3", "4", pair="ZIVKAV"))
    stage(
        REFERENCE_STAGE,
        reference_row("2024-02-05 16:00", "2024-02-06", "5", pair="ZIVKAV"),
    )

    base_snapshot = warehouse.snapshot()
    load.load_pending(warehouse, TUESDAY, [CASH_FEED], as_of=base_snapshot)
    load.load_pending(
        warehouse, WEDNESDAY, [REFERENCE_FEED, CASH_FEED], as_of=base_snapshot
    )
    assert [warehouse.read(table).count() for table in VAULT_TABLES] == [2, 3, 5, 5]
    with warehouse.draft() as draft:
        assert_rows_equal(
            snapshot_watermarks(draft),
            [("old desk", MONDAY), ("desk", TUESDAY), ("bank", WEDNESDAY)],
        )


def test_new_feed_type_requires_only_configuration(warehouse, stage):
    columns = {
        name.replace("_rate", "_fee"): data_type
        for name, data_type in CASH_STAGE.columns.items()
    }
    card_stage = Table("stage_card_rates", columns, time="staged_at")
    rate_columns = {"card_buy": "purchase_fee", "card_sell": "sale_fee"}
    card_feed = replace(
        CASH_FEED, name="card", stage=card_stage, rate_columns=rate_columns
    )
    stage(card_stage, cash_row("2024-02-03 20:00", "1", "2"))

    load.load_pending(warehouse, MONDAY, [card_feed])
    quotes_df = warehouse.vault().quotes().select("rate_type", "rate", "rate_date")
    assert_rows_equal(
        quotes_df,
        [("card_buy", 1, date(2024, 2, 3)), ("card_sell", 2, date(2024, 2, 3))],
    )


def test_audits_are_appended_and_predict_insert_counts(warehouse, stage):
    stage(
        CASH_STAGE, cash_row("2024-02-04", "1", "2"), cash_row("2024-02-04", "1", "3")
    )
    audit_load(
        read_stages(warehouse.snapshot()), warehouse.read(SATELLITE), warehouse, MONDAY
    )
    assert load.load_pending(warehouse, MONDAY).row_counts[SATELLITE.name] == 2
    audit_load(
        read_stages(warehouse.snapshot()), warehouse.read(SATELLITE), warehouse, TUESDAY
    )

    audits_df = warehouse.read(LOAD_AUDIT).filter(col("source") == "desk")
    counts_df = audits_df.select("load_time", "behind_mark", "collapsed", "inserted")
    assert_rows_equal(counts_df, [(MONDAY, 0, 2, 2), (TUESDAY, 4, 0, 0)])
