"""Validate the result of each predefined run against SQL, a brute-force reference or its guaranteed bounds."""

from __future__ import annotations

import math
import tempfile
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime, time, timedelta
from decimal import Decimal
from functools import partial
from statistics import fmean, pstdev

import pyarrow as pa
import pyarrow.parquet as pq

from ratevault.model import VAULT_TABLES
from ratevault.plans.plain_sql import expand_subqueries
from ratevault.vault.feeds import FEEDS
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_rows, run_sql
from tests.support.tables import add_file, add_rows, format_key_timestamp, md5


def _query_rows(statement: str, data_dir: str) -> list[tuple]:
    return collect_rows(run_sql(expand_subqueries(statement), data_dir))


def expected_refresh_totals(data_dir: str) -> list[tuple]:
    with tempfile.TemporaryDirectory() as tmp_dir:
        for table in (*VAULT_TABLES, *(feed.stage for feed in FEEDS)):
            add_file(tmp_dir, table, pq.read_table(table.path_in(data_dir)))
        for feed in FEEDS:
            add_rows(
                tmp_dir,
                feed.stage,
                [
                    (str(row[0]), *row[1:])
                    for row in brute_force.expected_staged_rows(data_dir, feed)
                ],
            )
        return _query_rows(
            """
            SELECT s.record_source, rate_type_id, count(*), count(added), count(DISTINCT currency_pair_id),
                   sum(rate_value), max(rate_timestamp)
            FROM (
                SELECT *, NULL AS added FROM $satellite
                UNION ALL SELECT *, true FROM $load_cash_to_vault
                UNION ALL SELECT *, true FROM $load_reference_to_vault
            ) s
            LEFT JOIN $link_merge USING (link_hk)
            LEFT JOIN (
                SELECT hash_key AS currency_pair_hk, business_key AS currency_pair_id
                FROM $hub_merge WHERE hub = 'currency_pair'
            ) USING (currency_pair_hk)
            LEFT JOIN (
                SELECT hash_key AS rate_type_hk, business_key AS rate_type_id FROM $hub_merge WHERE hub = 'rate_type'
            ) USING (rate_type_hk)
            GROUP BY ALL
            """,
            tmp_dir,
        )


def _expected_history_gaps(data_dir: str) -> list[tuple]:
    existing_keys = set(
        _query_rows(
            "SELECT source, currency_pair, rate_date FROM $quotes WHERE rate_type = 'reference'",
            data_dir,
        )
    )
    published_rates = {
        (source, pair, day): (rate, fetch_id)
        for fetch_id, _, source, pair, day, rate in sorted(
            brute_force.expected_history_records(data_dir)
        )
        if None not in (pair, day, rate) and rate > 0
    }
    return [
        (*key, *values)
        for key, values in published_rates.items()
        if key not in existing_keys
    ]


def _expected_backfilled_history(data_dir: str) -> Iterable[tuple]:
    watermarks = dict(
        _query_rows(
            "SELECT record_source, max(load_date) FROM $satellite GROUP BY ALL",
            data_dir,
        )
    )
    existing_keys = set(
        _query_rows("SELECT link_hk, rate_timestamp FROM $satellite", data_dir)
    )
    for source, pair, day, unit_rate, _ in _expected_history_gaps(data_dir):
        polled_at = datetime.combine(day - timedelta(days=1), time(16))
        watermark = watermarks.get(source)
        link_hk = md5(pair, source, "reference")
        rate = brute_force.parse_stage_rate(f"{Decimal(repr(unit_rate)):f}")
        if (
            watermark
            and polled_at <= watermark
            and len(pair) <= 6
            and rate is not None
            and (link_hk, polled_at) not in existing_keys
        ):
            key = md5(pair, "reference", format_key_timestamp(polled_at))
            yield key, link_hk, brute_force.round_half_up(
                rate, 6
            ), day, polled_at, watermark, source


def _check_concurrent_loads(result: pa.Table, data_dir: str) -> None:
    from_clause = "FROM $observations WHERE staged_at > TIMESTAMP '1900-01-01' AND length(source) <= 100"
    expected_pairs = _query_rows(
        f"SELECT md5(currency_code), currency_code, count(*) {from_clause} GROUP BY ALL",
        data_dir,
    )
    assert_rows_equal(result.drop_columns("record_source"), expected_pairs)
    pair_sources = _query_rows(
        f"SELECT DISTINCT currency_code, source {from_clause}", data_dir
    )
    assert set(
        collect_rows(result.select(["currency_pair_id", "record_source"]))
    ) <= set(pair_sources)


def _check_streamed_satellite(result: pa.Table, data_dir: str) -> None:
    columns = "exchange_rate_hk, link_hk, rate_value, rate_date, staged_at, source"
    observations = _query_rows(
        f"SELECT {columns} FROM $observations WHERE length(source) <= 100", data_dir
    )
    assert_rows_equal(result.drop_columns("load_date"), observations)
    assert result["load_date"].null_count == 0


def _check_quantiles(values_sql: str, result: pa.Table, data_dir: str) -> None:
    groups = dict(
        _query_rows(
            f"SELECT name, list(value) FROM ({values_sql}) t(name, value) GROUP BY ALL",
            data_dir,
        )
    )
    assert_rows_equal(
        result.select([0, 1]), [(name, len(values)) for name, values in groups.items()]
    )
    for name, count, *optional_max, p50, p90, p99 in collect_rows(result):
        values = groups[name]
        assert optional_max in ([], [max(values)])
        assert p50 <= p90 <= p99
        for quantile, estimate in {0.5: p50, 0.9: p90, 0.99: p99}.items():
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.005) * count
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.005) * count
            )


def _check_distinct_counts(result: pa.Table, data_dir: str) -> None:
    exact_rows = _query_rows(
        """
        SELECT currency_pair, month_start, count(*), count(DISTINCT source), count(DISTINCT rate)
        FROM (SELECT *, date_trunc('month', rate_date)::DATE AS month_start FROM $quotes)
        GROUP BY currency_pair, ROLLUP (month_start)
        """,
        data_dir,
    )
    assert_rows_equal(result.select([0, 1, 2]), [row[:3] for row in exact_rows])
    exact_counts = {row[:2]: row[3:] for row in exact_rows}
    for row in collect_rows(result):
        for estimate, count in zip(row[3:], exact_counts[row[:2]]):
            assert abs(estimate - count) <= max(1, 0.05 * count)


def _check_segments(result: pa.Table, data_dir: str) -> None:
    features = _query_rows(
        """
        SELECT exchange_name, avg((sale_rate - purchase_rate)::DOUBLE / sale_rate::DOUBLE),
               count(DISTINCT (currency_code, purchase_rate, sale_rate)) / count(*)
        FROM $stream_distinct_quotes
        WHERE 0 < purchase_rate AND purchase_rate <= sale_rate
        GROUP BY ALL
        """,
        data_dir,
    )
    assert_rows_equal(result.drop_columns("segment"), features)

    columns = (result[name].to_pylist() for name in ("mean_spread", "reprice_share"))
    z_scores = (
        [(value - fmean(column)) / pstdev(column) for value in column]
        for column in columns
    )
    points_by_segment = defaultdict(list)
    for segment, *point in zip(result["segment"].to_pylist(), *z_scores):
        points_by_segment[segment].append(point)
    assert sorted(points_by_segment) == [0, 1, 2, 3]
    centroids = [
        [fmean(axis) for axis in zip(*points_by_segment[segment])]
        for segment in range(4)
    ]
    assert centroids == sorted(centroids)
    for segment, points in points_by_segment.items():
        assert all(
            min(centroids, key=partial(math.dist, point)) == centroids[segment]
            for point in points
        )


def _check_anomaly_scores(result: pa.Table, data_dir: str) -> None:
    assert_rows_equal(
        result.select(["rid"]),
        _query_rows("SELECT rid FROM stage_cash_rates", data_dir),
    )
    for row in result.to_pylist():
        assert row["anomaly_score"] >= 0
        assert 0 < row["purchase_rate"] <= row["sale_rate"] or row["suspected_error"]


_SPREADS_SQL = "SELECT currency_pair, (sell_rate - buy_rate)::DOUBLE / buy_rate::DOUBLE FROM $two_sided"
_DELAYS_SQL = """
    SELECT record_source, (epoch_us(load_date) - epoch_us(rate_timestamp)) / 1e6 AS delay
    FROM $satellite WHERE record_source IS NOT NULL AND delay IS NOT NULL
"""
