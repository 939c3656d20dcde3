"""Tests for the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re
from itertools import takewhile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, day

from ratevault.model import CASH_PAGES, CASH_STAGE, SATELLITE, VAULT_TABLES
from ratevault.operators.joins import union_all
from ratevault.plans import audits, loads, reports
from ratevault.plans.workspace import (
    read_satellite,
    read_table,
    open_workspace_with_inputs,
)
from ratevault.vault.export import export_mart
from ratevault.vault.extract import extract_rate_board
from ratevault.vault.feeds import CASH_FEED
from ratevault.vault.inserts import InsertCandidates
from tests.support.compare import assert_rows_equal
from tests.support.tables import fetch_row, cash_page


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def columns_read(plan: str) -> str:
    return " ".join(re.findall(r"ReadSchema: .*", plan))


def test_daily_summary_uses_one_shuffle_and_no_sort(spark, sample_dir, plan_of):
    plan = plan_of(reports.daily_rate_summary(spark, sample_dir))
    assert len(re.findall(r"\) Exchange", plan)) == 1 and "Sort" not in plan


def test_large_link_join_is_salted_without_reading_extra_columns(
    strained, odd_dir, plan_of
):
    plan = plan_of(reports.buy_sell_spread(strained, odd_dir))
    assert "Broadcast" not in plan and "_salt" in plan
    assert "exchange_rate_hk" not in columns_read(
        plan
    ) and "load_date" not in columns_read(plan)


@pytest.mark.parametrize(
    "report",
    [reports.latest_rates, reports.daily_rate_summary, reports.rate_trend_lines],
)
def test_satellite_is_aggregated_before_shuffle_for_large_link_join(
    strained, odd_dir, report
):
    plan_lines = (
        report(strained, odd_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .splitlines()
    )
    scan_index = next(
        index
        for index, line in enumerate(plan_lines)
        if "FileScan" in line and "rate_value" in line
    )
    pre_shuffle_plan = "".join(
        takewhile(
            lambda line: "Exchange" not in line, reversed(plan_lines[:scan_index])
        )
    )
    assert "HashAggregate" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan


def test_days_without_corrections_bypass_corrections_join(strained, odd_dir):
    plan = (
        loads.publish_rate_mart(strained, odd_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    passthrough_plan = re.search(r"(?s)Union(.*?)FileScan", plan)[1]
    assert (
        re.search("BroadcastHashJoin.*LeftAnti", passthrough_plan)
        and "Exchange" not in passthrough_plan
    )


def test_misread_rate_audit_parses_documents_once(spark, sample_dir, plan_of):
    plan = plan_of(audits.misread_reference_rates(spark, sample_dir))
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1 and "Join" not in plan


def test_pending_rows_preview_requires_no_write_access(spark, odd_dir, monkeypatch):
    monkeypatch.delattr(DataFrameWriter, "parquet")
    assert not audits.pending_stage_rows(spark, odd_dir).isEmpty()


def test_mart_view_aggregation_does_not_sort_or_shuffle_satellite(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        loads.publish_rate_mart(spark, sample_dir)
        .groupBy("rate_type")
        .agg(F.sum("rate"))
    )
    assert (
        set(re.findall(r"\) (\w*Join)", plan)) == {"BroadcastHashJoin"}
        and "rangepartitioning" not in plan
    )


def test_mart_view_salts_link_keys_that_are_hot_at_publish_time(
    strained, odd_dir, plan_of
):
    plan = plan_of(loads.publish_rate_mart(strained, odd_dir))
    assert re.search(
        r"pmod\(hash\(exchange_rate_hk.*xxhash64\(link_hk.* 64 else 1", plan
    )


def test_aqe_skew_join_handles_link_key_that_becomes_hot_after_publish(
    spark, odd_dir, tmp_path, plan_of
):
    view_name = open_workspace_with_inputs(
        spark, odd_dir, VAULT_TABLES, str(tmp_path)
    ).publish_mart()
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    # Scale down the AQE thresholds for coalescing and splitting partitions to fit the test tables.
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "40k"
    )
    warehouse = open_workspace_with_inputs(
        session, odd_dir, VAULT_TABLES, str(tmp_path)
    )
    hot_key_df = session.range(20_000, numPartitions=4).selectExpr(
        "md5(string(id)) AS exchange_rate_hk",
        "'twin link' AS link_hk",
        "timestamp_seconds(id) AS rate_timestamp",
    )
    with warehouse.draft() as draft:
        draft.write({SATELLITE: union_all([SATELLITE.empty(session), hot_key_df])})

    mart_df = session.table(view_name)
    mart_df.toArrow()
    assert re.search(
        r"SortMergeJoin\(skew=true\).*\nLeft keys \[1\]: \[link_hk", plan_of(mart_df)
    )


@pytest.mark.parametrize(
    "report", [reports.rate_changes, reports.rate_validity_intervals]
)
def test_lag_and_lead_on_hot_series_use_one_scan_and_one_shuffle(
    spark, odd_dir, plan_of, report
):
    plan = plan_of(report(spark, odd_dir))
    assert "_slice" in plan
    assert (
        columns_read(plan).count("exchange_rate_hk"),
        len(re.findall(r"\) Exchange", plan)),
    ) == (1, 1)


def test_top_movers_are_limited_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(reports.top_daily_movers(spark, sample_dir)),
    )


def test_schedule_checks_do_not_read_payloads(spark, sample_dir, plan_of):
    assert "payload" not in columns_read(
        plan_of(audits.poll_schedule_coverage(spark, sample_dir))
    )


def test_load_pushes_time_range_filter_down_to_stage_and_satellite(
    spark, sample_dir, plan_of
):
    stages = {CASH_FEED: read_table(spark, sample_dir, CASH_STAGE)}
    candidates = InsertCandidates(stages, day("staged_at") == 20, current_timestamp())
    assert "GreaterThanOrEqual(staged_at,2024-02-20" in plan_of(
        candidates.observations()
    )
    assert "GreaterThanOrEqual(rate_timestamp,2024-02-20" in plan_of(
        candidates.held(read_satellite(spark, sample_dir))
    )


def test_pages_are_parsed_once_without_python_udfs(spark, sample_dir, plan_of):
    plan = plan_of(CASH_FEED.extract(read_table(spark, sample_dir, CASH_FEED.landed)))
    assert plan.count(r"(?is)\G") == 1 and "Python" not in plan


def test_rate_board_pairs_anchors_before_deduplicating_fetches(frame, plan_of):
    # The pages are synthetic test data.
    links = [
        ("dov?tab=1", "9"),
        ("", "7"),
        ("gav?tab=01", "n/a"),
        ("dov?tab=1#top", "2,5"),
        ("dov?tab=1", "1"),
    ]
    links += [("gav?tab=1", "4"), ("gav?tab=01", "3")]
    html = "".join(
        f'<a href="/detailed/{url_suffix}">{text}</a>' for url_suffix, text in links
    )
    fetches = [
        (1, html),
        (1, html),
        (2, None),
        (3, ""),
        (4, html, 503),
        *[(None, cash_page("5", "6"))] * 2,
    ]
    board_df = extract_rate_board(
        frame(
            CASH_PAGES,
            [
                fetch_row(fetch_id, "2024-02-04", *response)
                for fetch_id, *response in fetches
            ],
        )
    )

    plan = plan_of(board_df)
    assert "Window" not in plan and plan.count(r"(?is)\G") == 1
    first_fetch_rows = [
        (1, "DOV", "1", 9, 2.5),
        (1, "GAV", "01", None, 3),
        (1, "GAV", "1", 4, None),
    ]
    assert_rows_equal(board_df, [*first_fetch_rows, (None, "DOV", "1000", 5, 6)])


def test_rate_board_repartitions_pages_only_with_fewer_files_than_cores(
    spark, frame, plan_of
):
    cores = spark.sparkContext.defaultParallelism
    fetch = fetch_row(1, "2024-02-04", cash_page("5", "6"))
    for file_count in range(1, cores + 1):
        board_df = extract_rate_board(frame(CASH_PAGES, [fetch]))
        assert ("RoundRobinPartitioning" in plan_of(board_df)) == (file_count < cores)
    assert_rows_equal(board_df, [(1, "DOV", "1000", 5, 6)])
