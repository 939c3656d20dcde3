"""Tests for the fitted models, using synthetic market data with known ground truth."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest

from ratevault.analytics import anomalies, forecast, segments
from ratevault.model import CASH_STAGE
from ratevault.vault.mart import MART
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import cash_row

START = datetime(2024, 1, 1)


def quote_row(source: str, rate_type: str, rate: float, timestamp: datetime) -> tuple:
    rate_date = timestamp.date() + timedelta(days=rate_type == "reference")
    return source, "DOVKAV", rate_type, Decimal(f"{rate:.6f}"), rate_date, timestamp


def test_forecast_recovers_true_slope_and_beats_naive_baseline_on_holdout(
    frame, warehouse
):
    rng, reference_rate, quotes = Random(1), 100.0, []
    for morning in (START + timedelta(days=day, hours=9) for day in range(80)):
        mid_rate = reference_rate * math.exp(rng.gauss(0, 0.02))
        reference_rate *= (mid_rate / reference_rate) ** 0.6 * math.exp(
            rng.gauss(0, 0.001)
        )
        quotes += [
            quote_row("desk", "buy", mid_rate - 1, morning),
            quote_row("desk", "sell", mid_rate + 1, morning),
        ]
        published_at = morning + timedelta(hours=7)
        quotes += [
            quote_row("bank", "reference", reference_rate, published_at),
            quote_row("desk", "buy", 1, published_at),
        ]

    forecasts_df = forecast.backtest(
        forecast.build_forecast_samples(frame(MART, quotes), 16),
        date(2024, 3, 1),
        warehouse,
    )
    assert forecast.ForecastModel.load(warehouse).slope == pytest.approx(0.6, abs=0.03)
    ((_, sample_count, model_error, baseline_error),) = collect_rows(
        forecast.evaluate_forecasts(forecasts_df)
    )
    assert sample_count == 21 and model_error < baseline_error / 5


def test_forecast_predicts_no_change_when_feature_is_constant(spark, warehouse):
    samples_df = spark.range(3).selectExpr(
        "10D AS previous_rate", "11D AS cash_rate", "10D + id / 10 AS actual_rate"
    )
    assert forecast.ForecastModel.fit(samples_df, warehouse) == forecast.ForecastModel(
        0.0, 0.0, 3
    )


@pytest.mark.parametrize(
    "sale_rates", [[], ["11"], ["11", "11", "20"], ["11", "11", "12", "15", "20", "20"]]
)
def test_segment_count_does_not_exceed_distinct_feature_vectors(
    frame, warehouse, sale_rates
):
    stage_df = frame(
        CASH_STAGE,
        [
            cash_row("2024-02-01", "10", rate, f"desk {n}")
            for n, rate in enumerate(sale_rates)
        ],
    )
    segmented_df = segments.segment_sources(
        segments.build_pricing_features(stage_df), warehouse, 4
    )

    distinct_rates = sorted(set(sale_rates))
    expected = [
        (f"desk {n}", distinct_rates.index(rate)) for n, rate in enumerate(sale_rates)
    ]
    assert_rows_equal(segmented_df.select("source", "segment"), expected)
    model_df = warehouse.read(segments.SEGMENT_MODEL).select(
        "segment", "source_count", "reprice_share_deviation"
    )
    assert_rows_equal(
        model_df,
        [
            (segment, sale_rates.count(rate), 0.0)
            for segment, rate in enumerate(distinct_rates)
        ],
    )


def test_detects_injected_errors_without_flagging_normal_source_pricing(
    frame, warehouse
):
    rng = Random(2)
    half_margins = {
        "tight": 0.005,
        "usual": 0.01,
        "plain": 0.01,
        "wide": 0.03,
        "airport": 0.15,
    }

    def generate_prices(days: range):
        for timestamp in (
            START + timedelta(days=day, hours=hour)
            for day in days
            for hour in range(0, 24, 3)
        ):
            for desk, half_margin in half_margins.items():
                mid_rate = (
                    50
                    * 1.01 ** (timestamp - START).days
                    * math.exp(rng.gauss(0, 0.003))
                )
                yield desk, timestamp, mid_rate * (1 - half_margin), mid_rate * (
                    1 + half_margin
                )

    history = []
    for desk, timestamp, buy, sell in generate_prices(range(20)):
        history += [
            quote_row(desk, "buy", buy * rng.choice([1] * 30 + [10]), timestamp),
            quote_row(desk, "sell", sell, timestamp),
        ]

    error_injectors = [
        ("not_positive", lambda buy, sell: (0, sell)),
        ("swapped_sides", lambda buy, sell: (sell, buy)),
        ("decimal_slip", lambda buy, sell: (buy * 10, sell)),
        ("decimal_slip", lambda buy, sell: (buy / 100, sell / 100)),
        ("unusual_margin", lambda buy, sell: (buy * 0.87, sell * 1.15)),
        ("off_market", lambda buy, sell: (buy * 1.3, sell * 1.3)),
    ]
    staged_rows, expected = [], []
    for desk, timestamp, *rates in generate_prices(range(40, 50)):
        error_type, inject_error = (
            rng.choice(error_injectors)
            if rng.random() < 0.08
            else (None, lambda *sides: sides)
        )
        source = "newcomer" if desk == "plain" else desk
        staged_rows.append(
            cash_row(
                str(timestamp),
                *(f"{rate:.4f}" for rate in inject_error(*rates)),
                source,
            )
        )
        expected.append(
            (
                staged_rows[-1][0],
                "pair" if source == "newcomer" else "source",
                error_type,
            )
        )

    profiles = anomalies.fit_pricing_profiles(frame(MART, history), warehouse)
    scored_df = anomalies.score_quotes(
        frame(CASH_STAGE, staged_rows), profiles, threshold=6
    )
    assert_rows_equal(scored_df.select("rid", "profile", "suspected_error"), expected)


def test_detects_pair_wide_decimal_error_from_vault_history(frame, warehouse):
    times = [START + timedelta(hours=hour) for hour in range(60)]
    history = [
        quote_row("desk", side, rate, time)
        for time in times[:30]
        for side, rate in (("buy", 49), ("sell", 51))
    ]
    staged_rows = [cash_row(str(time), "4900", "5100") for time in times[30:]]

    profiles = anomalies.fit_pricing_profiles(frame(MART, history), warehouse)
    scored_df = anomalies.score_quotes(
        frame(CASH_STAGE, staged_rows), profiles, threshold=6
    )
    assert_rows_equal(scored_df.select("suspected_error"), [("decimal_slip",)] * 30)
