"""Tests for corrections, archiving, rollbacks, series merges and the served mart, including subsequent loads."""

from __future__ import annotations

import duckdb
import pytest

from ratevault.model import CASH_PAGES, CASH_STAGE, LINK, PAIR_HUB, SATELLITE, TYPE_HUB
from ratevault.plans import loads, upkeep
from ratevault.quality.stage import reconcile
from ratevault.quality.vault import find_orphans
from ratevault.sources.tables import InputFolder
from ratevault.vault import serving
from ratevault.vault.archive import archive_stages
from ratevault.vault.corrections import SUPERSEDED_RATES, apply_stage_corrections
from ratevault.vault.feeds import CASH_FEED, read_stages
from ratevault.vault.load import load_pending, merge_quotes
from ratevault.vault.refresh import refresh
from ratevault.vault.rollback import ROLLED_BACK_TABLES
from ratevault.vault.warehouse import Warehouse
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import add_rows, at, cash_row, fetch_row, md5, cash_page

MONDAY = at("2024-02-05")
TUESDAY = at("2024-02-06")
WEDNESDAY = at("2024-02-07")


def satellite_rates(warehouse: Warehouse) -> list:
    return sorted(
        rate
        for (rate,) in collect_rows(warehouse.vault().satellite.select("rate_value"))
    )


def test_correction_can_lower_rate_and_later_merges_use_corrected_value(
    warehouse, stage, frame
):
    def merge_micro_batch(purchase_rate: str) -> None:
        with warehouse.draft() as draft:
            batch_df = frame(
                CASH_STAGE, [cash_row("2024-02-04", purchase_rate, "9")]
            ).filter(f"purchase_rate = {purchase_rate}")
            merge_quotes(draft, {CASH_FEED: batch_df}, MONDAY)

    view = warehouse.publish_mart()
    merge_micro_batch("5")
    merge_micro_batch("7")
    stage(
        CASH_STAGE,
        cash_row("2024-02-04", "3", "9"),
        cash_row("2024-02-05 12:00", "1", "2"),
    )
    for _ in range(2):
        apply_stage_corrections(warehouse, WEDNESDAY)
    assert_rows_equal(
        warehouse.read(SUPERSEDED_RATES).select(
            "rate_value", "new_rate", "corrected_at"
        ),
        [(7, 3, WEDNESDAY)],
    )
    assert_rows_equal(warehouse.spark.table(view).select("rate"), [(3,), (9,)])
    assert (
        reconcile(read_stages(warehouse.snapshot()), warehouse.vault().satellite)
        .filter("differing > 0")
        .isEmpty()
    )

    load_pending(warehouse, TUESDAY)
    merge_micro_batch("4")
    assert satellite_rates(warehouse) == [1, 2, 4, 9]


def test_refresh_skips_archived_rows_and_ingests_new_rows(warehouse, stage, tmp_path):
    stage(CASH_STAGE, cash_row("2024-02-03", "1", "2"))
    add_rows(
        tmp_path / "input",
        CASH_PAGES,
        [fetch_row(1, "2024-02-04", cash_page("3", "4"))],
    )
    landing = InputFolder(warehouse.spark, str(tmp_path / "input"))
    refresh(warehouse, landing, MONDAY, [CASH_FEED])
    stage(CASH_STAGE, cash_row("2024-02-05 09:00", "5", "6"))
    staged_rows = collect_rows(warehouse.read(CASH_STAGE))

    archive_stages(warehouse)
    assert not any(archive_stages(warehouse).row_counts.values())
    assert_rows_equal(
        warehouse.read(CASH_STAGE).union(warehouse.read(CASH_FEED.archive)), staged_rows
    )

    stage(CASH_STAGE, cash_row("2024-02-05 10:00", "7", "8"))
    add_rows(
        tmp_path / "input",
        CASH_PAGES,
        [fetch_row(1, "2024-02-04", cash_page("3", "4"))],
    )
    refresh(warehouse, landing, TUESDAY, [CASH_FEED])
    stage_df = warehouse.spark.table(f"{warehouse.name}_stage.{CASH_STAGE.name}")
    assert_rows_equal(stage_df.select("purchase_rate"), [(5,), (7,)])
    assert satellite_rates(warehouse) == [1, 2, 3, 4, 5, 6, 7, 8]


def test_load_after_rollback_resumes_from_restored_watermarks(
    spark, warehouse, stage, tmp_path
):
    stage(CASH_STAGE, cash_row("2024-02-04", "1", "2"))
    load_pending(warehouse, MONDAY)
    stage(CASH_STAGE, cash_row("2024-02-05 12:00", "3", "4", pair="ZIVKAV"))
    rolled_back_load = load_pending(warehouse, TUESDAY)

    removed_df = upkeep.roll_back_loads(
        spark, str(warehouse.location), str(tmp_path / "restored"), MONDAY
    )
    expected = (
        [(SATELLITE.name, True)] * 2 + [(LINK.name, None)] * 2 + [(PAIR_HUB.name, None)]
    )
    assert_rows_equal(removed_df.select("table_name", "reloadable"), expected)
    restored = Warehouse(spark, str(tmp_path / "restored"))
    assert_rows_equal(
        restored.read(ROLLED_BACK_TABLES[SATELLITE]), rolled_back_load.read(SATELLITE)
    )
    assert satellite_rates(restored) == [1, 2]
    assert upkeep.roll_back_loads(spark, str(restored.location), None, MONDAY).isEmpty()

    load_pending(restored, WEDNESDAY)
    assert (
        satellite_rates(restored) == [1, 2, 3, 4]
        and find_orphans(restored.vault()).isEmpty()
    )


def test_pending_rows_are_loaded_after_series_merge(spark, warehouse, stage, tmp_path):
    stage(CASH_STAGE, cash_row("2024-02-04", "1", "2", "Dеsk\xa0", "ZIVKAV"))
    load_pending(warehouse, MONDAY)
    stage(
        CASH_STAGE, *(cash_row(f"2024-02-05 0{hour}:00", "3", "4") for hour in range(3))
    )
    load_pending(warehouse, TUESDAY)
    stage(CASH_STAGE, cash_row("2024-02-05 12:00", "5", "6", "Dеsk\xa0", "dovkav"))

    upkeep.merge_look_alike_series(
        spark, str(warehouse.location), str(tmp_path / "merged")
    )
    loads.load_cash_to_vault(
        spark, str(tmp_path / "input"), str(tmp_path / "merged"), WEDNESDAY
    )
    merged = Warehouse(spark, str(tmp_path / "merged"))
    series_counts_df = (
        merged.vault().history().groupBy("source", "currency_pair").count()
    )
    assert_rows_equal(series_counts_df, [("desk", "ZIVKAV", 2), ("desk", "DOVKAV", 8)])
    assert_rows_equal(merged.read(CASH_STAGE).select("exchange_name"), [("desk",)] * 5)


def test_load_updates_only_affected_days_in_served_mart(
    spark, warehouse, stage, tmp_path, monkeypatch
):
    def read_served_rates() -> list:
        return collect_rows(
            serving.read_served_mart(spark.newSession(), serving_location).select(
                "currency_pair", "rate"
            )
        )

    orphan = (
        "old",
        md5("DOVKAV", "desk", "buy"),
        9,
        None,
        None,
        at("2024-01-01"),
        "desk",
    )
    for table, rows in {
        SATELLITE: [orphan],
        LINK: [],
        PAIR_HUB: [],
        TYPE_HUB: [],
    }.items():
        add_rows(tmp_path / "vault", table, rows)
    warehouse.adopt(
        InputFolder(spark, str(tmp_path / "vault")),
        [SATELLITE, LINK, PAIR_HUB, TYPE_HUB],
    )
    spark.conf.set("spark.ratevault.target.charts.path", str(tmp_path / "charts"))
    serving_location = warehouse.serve_mart("charts")
    spark.conf.unset("spark.ratevault.target.charts.path")
    assert read_served_rates() == [(None, 9)]

    stage(CASH_STAGE, cash_row("2024-02-04", "1", "2"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(serving, "_day", lambda: 1 / 0)
        load_pending(warehouse, MONDAY)
    assert read_served_rates() == [(None, 9)]
    load_pending(warehouse, MONDAY)
    stage(CASH_STAGE, cash_row("2024-02-05 12:00", "3", "4"))
    load_pending(Warehouse(spark, str(warehouse.location)), TUESDAY)
    assert_rows_equal(
        read_served_rates(), [("DOVKAV", rate) for rate in (1, 2, 3, 4, 9)]
    )

    parquet_glob = tmp_path / "charts/commits/*/served_rates/*.parquet"
    edition_counts = duckdb.sql(
        f"SELECT edition, count(*) FROM '{parquet_glob}' GROUP BY 1"
    )
    assert_rows_equal(edition_counts.fetchall(), [(1, 1), (2, 3), (3, 2)])
