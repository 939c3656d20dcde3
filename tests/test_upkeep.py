"""Tests for the data written by migrations, exports and daily close upserts."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from ratevault.analytics import daily_closes
from ratevault.model import (
    CASH_PAGES,
    CASH_STAGE,
    LINK,
    PAIR_HUB,
    REFERENCE_STAGE,
    SATELLITE,
    TYPE_HUB,
    VAULT_TABLES,
)
from ratevault.plans import upkeep
from ratevault.plans.plain_sql import load_sql
from ratevault.plans.workspace import read_vault
from ratevault.quality.vault import audit_hash_keys, find_orphans
from ratevault.sources.tables import InputFolder
from ratevault.vault import migrate
from ratevault.vault.export import export_mart
from ratevault.vault.feeds import REFERENCE_FEED
from ratevault.vault.load import backfill, load_pending, merge_quotes
from ratevault.vault.mart import MART, Vault
from ratevault.vault.warehouse import Warehouse
from tests.support.compare import assert_rows_equal, collect_rows, run_sql
from tests.support.tables import add_rows, at, cash_row, md5, reference_row


@pytest.fixture(scope="module")
def vault(spark, odd_dir):
    return read_vault(spark, odd_dir)


def test_deduplicated_and_removed_rows_add_up_to_original_satellite(vault, warehouse):
    duplicates_df = migrate.remove_repeats(vault, warehouse)
    deduplicated_df = warehouse.read(SATELLITE)
    assert_rows_equal(
        deduplicated_df.union(SATELLITE.conform(duplicates_df)), vault.satellite
    )
    observation_keys = collect_rows(
        deduplicated_df.select("link_hk", "rate_timestamp").dropna()
    )
    assert len(observation_keys) == len(set(observation_keys))


def test_rekey_preserves_mart_and_quarantines_unkeyed_rows(vault, warehouse):
    migrate.rekey(vault, warehouse)
    keyed_df = vault.history().dropna(
        subset=["source", "currency_pair", "rate_type", "rate_timestamp"]
    )
    assert_rows_equal(MART.conform(warehouse.vault().history()), MART.conform(keyed_df))
    assert (
        warehouse.read(migrate.UNKEYED_RATES).count()
        == vault.satellite.count() - keyed_df.count()
    )

    quarantined_link_keys = {
        key for key, *_ in collect_rows(warehouse.read(migrate.UNKEYED_LINKS))
    }
    assert quarantined_link_keys == {
        "twin link",
        "nameless link",
        "link without pair",
        "link to nowhere",
    }


def test_restate_dates_changes_only_reported_dates(vault, warehouse):
    restated_df = migrate.restate_dates(vault, warehouse, "Europe/Moscow").select(
        "exchange_rate_hk", "business_date"
    )
    expected_df = vault.satellite.join(restated_df, "exchange_rate_hk", "left")
    expected_df = expected_df.withColumn(
        "rate_date", coalesce("business_date", "rate_date")
    )
    assert_rows_equal(warehouse.read(SATELLITE), SATELLITE.conform(expected_df))
    for table in (PAIR_HUB, TYPE_HUB, LINK):
        assert_rows_equal(warehouse.read(table), vault.tables()[table])


def test_relink_changes_only_reported_links_and_reduces_orphan_count(vault, warehouse):
    relinked_df = migrate.relink_orphans(vault, warehouse).select(
        "exchange_rate_hk", "new_link_hk"
    )
    expected_df = vault.satellite.join(relinked_df, "exchange_rate_hk", "left")
    expected_df = expected_df.withColumn("link_hk", coalesce("new_link_hk", "link_hk"))
    assert_rows_equal(warehouse.read(SATELLITE), SATELLITE.conform(expected_df))
    assert (
        find_orphans(warehouse.vault()).count()
        == find_orphans(vault).count() - relinked_df.count()
    )


def test_loads_use_key_scheme_and_time_zone_of_migrated_vault(
    vault, warehouse, tmp_path
):
    rekeyed = Warehouse(warehouse.spark, str(tmp_path / "rekeyed"))
    migrate.rekey(vault, rekeyed)
    migrate.restate_dates(rekeyed.vault(), warehouse, "Asia/Tokyo")
    add_rows(tmp_path, CASH_STAGE, [cash_row("2024-03-01 20:00", "1", "2")])
    warehouse.adopt(InputFolder(warehouse.spark, str(tmp_path)), [CASH_STAGE])

    load_result = load_pending(warehouse, at("2024-03-02"))
    expected = [
        (md5(f"DOVKAV|desk|{side}|2024-03-01 20:00:00+00"), date(2024, 3, 2))
        for side in ("buy", "sell")
    ]
    assert_rows_equal(
        load_result.read(SATELLITE).select("exchange_rate_hk", "rate_date"), expected
    )
    assert load_result.row_counts[LINK.name] == 0
    assert_rows_equal(
        audit_hash_keys(warehouse.vault()),
        audit_hash_keys(vault).filter(col("table_name") == PAIR_HUB.name),
    )


def test_migration_is_idempotent_and_target_rejects_different_migration(
    vault, warehouse
):
    migrate.consolidate(vault, warehouse)
    assert_rows_equal(migrate.consolidate(vault, warehouse).satellite, vault.satellite)
    with pytest.raises(ValueError, match="already holds a vault"):
        migrate.rekey(vault, warehouse)


def test_migrated_warehouse_does_not_reimport_source_vault(
    spark, odd_dir, vault, warehouse
):
    upkeep.consolidate_vault(spark, odd_dir, str(warehouse.location))
    warehouse.adopt(InputFolder(spark, odd_dir), VAULT_TABLES)
    assert warehouse.vault().history().count() == vault.satellite.count()
    with pytest.raises(ValueError, match="in place"):
        upkeep.consolidate_vault(
            spark, str(warehouse.location), str(warehouse.location)
        )


def test_consolidating_csv_dump_preserves_data(strained, odd_dir, warehouse, tmp_path):
    def format_csv_field(value) -> str:
        if isinstance(value, datetime):
            return (value + timedelta(hours=3)).isoformat(" ") + "+03"
        if isinstance(value, str) and (not value or '"' in value):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    tables = (CASH_STAGE, REFERENCE_STAGE, *VAULT_TABLES)
    for table in tables:
        arrow_table = pq.read_table(table.path_in(odd_dir))
        header = [
            name.replace("staged_at", "timestamp") for name in arrow_table.column_names
        ]
        lines = (
            ",".join(map(format_csv_field, row))
            for row in (header, *collect_rows(arrow_table))
        )
        (tmp_path / f"{table.name}.csv").write_text("\n".join(lines), encoding="utf-8")

    with pytest.raises(ValueError, match="CSV dump"):
        warehouse.adopt(InputFolder(strained, str(tmp_path)), tables)
    upkeep.consolidate_vault(strained, str(tmp_path), str(warehouse.location))
    for table in tables:
        assert_rows_equal(
            warehouse.read(table), InputFolder(strained, odd_dir).read(table)
        )


def test_export_writes_full_mart_and_overwrites_previous_export(
    vault, warehouse, odd_dir
):
    exported_df = export_mart(vault, warehouse, "exported")
    assert dict(exported_df.dtypes) == MART.columns
    assert_rows_equal(exported_df, run_sql(load_sql("publish_rate_mart"), odd_dir))

    export_mart(
        Vault(vault.pairs, vault.types, vault.links, vault.satellite.limit(3)),
        warehouse,
        "exported",
    )
    assert (
        warehouse.spark.table("exported").count() == warehouse.read(MART).count() == 3
    )


def test_daily_closes_stay_current_across_incremental_merges(vault, warehouse, odd_dir):
    for loaded_before in (
        at("2023-12-20"),
        at("2024-01-10 03:00"),
        at("2024-01-01"),
        None,
    ):
        daily_closes.merge_closes(warehouse, vault.quotes(), loaded_before)
    closes_df = daily_closes.read_closes(warehouse, since=at("2024-01-15 12:00"))
    assert_rows_equal(closes_df, run_sql(load_sql("upsert_daily_closes"), odd_dir))


def test_upsert_daily_closes_is_idempotent(spark, odd_dir, warehouse):
    first_run_rows = collect_rows(
        upkeep.upsert_daily_closes(spark, odd_dir, str(warehouse.location))
    )
    assert_rows_equal(
        upkeep.upsert_daily_closes(spark, odd_dir, str(warehouse.location)),
        first_run_rows,
    )
    assert warehouse.snapshot().version == 2


def read_daily_closes(warehouse: Warehouse) -> list[tuple]:
    closes_df = upkeep.upsert_daily_closes(
        warehouse.spark, str(warehouse.location), str(warehouse.location)
    )
    return collect_rows(
        closes_df.select("rate_type", F.day("rate_date"), "quote_count", "close_rate")
    )


def test_daily_closes_include_backfilled_quotes(warehouse, tmp_path):
    add_rows(
        tmp_path,
        CASH_STAGE,
        [
            cash_row("2024-02-03 09:00", "1", "2"),
            cash_row("2024-02-04 09:00", "3", "4"),
        ],
    )
    warehouse.adopt(InputFolder(warehouse.spark, str(tmp_path)), [CASH_STAGE])
    load_pending(warehouse, at("2024-02-05"))
    unchanged_closes = [("buy", 4, 1, 3), ("sell", 4, 1, 4)]
    assert_rows_equal(
        read_daily_closes(warehouse),
        [("buy", 3, 1, 1), ("sell", 3, 1, 2), *unchanged_closes],
    )

    add_rows(tmp_path, CASH_STAGE, [cash_row("2024-02-03 12:00", "5", "6")])
    backfill(warehouse)
    for _ in range(2):
        assert_rows_equal(
            read_daily_closes(warehouse),
            [("buy", 3, 2, 5), ("sell", 3, 2, 6), *unchanged_closes],
        )
    assert [
        part.rows for part in warehouse.snapshot().parts(daily_closes.DAILY_CLOSES.log)
    ] == [4, 2]


def test_daily_closes_update_when_correction_changes_rate_date(warehouse, tmp_path):
    for day, rate in ((2, 7), (3, 8), (1, 9)):
        add_rows(
            tmp_path / str(day),
            REFERENCE_STAGE,
            [reference_row("2024-02-01", f"2024-02-0{day}", str(rate))],
        )
        staged_df = InputFolder(warehouse.spark, str(tmp_path / str(day))).read(
            REFERENCE_STAGE
        )
        with warehouse.draft() as draft:
            merge_quotes(draft, {REFERENCE_FEED: staged_df}, at("2024-02-05"))
        assert_rows_equal(read_daily_closes(warehouse), [("reference", day, 1, rate)])
