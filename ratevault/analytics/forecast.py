"""Predict tomorrow's reference rate from the cash quotes observed before it is published.

Cash desk rates lead the bank's reference rate. A single linear regression, pooled over all pairs,
predicts the next reference rate change from the cash market's deviation from the last reference rate.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    exp,
    hour,
    lag,
    lit,
    log,
    regr_intercept,
    regr_slope,
    when,
)

from ratevault.analytics.series import (
    PAIR_DAY_KEYS,
    when_rate_type,
    filter_positive_quotes,
)
from ratevault.functions.utc import to_utc_timestamp_ntz
from ratevault.model import BUY, REFERENCE, SELL
from ratevault.operators.ranks import compute_medians
from ratevault.sources.scratch import materialize
from ratevault.sources.store import Store
from ratevault.sources.tables import Table

FORECAST_MODEL = Table(
    "forecast_model", {"intercept": "double", "slope": "double", "case_count": "bigint"}
)


def build_forecast_samples(quotes: DataFrame, publication_hour: int) -> DataFrame:
    """Build one sample per pair and day with ``actual_rate``, ``previous_rate`` and the prior day's ``cash_rate``.

    All three are medians across sources. Only cash quotes before ``publication_hour`` UTC are used.
    """
    is_early_cash = col("rate_type").isin(BUY, SELL) & (
        hour(to_utc_timestamp_ntz("rate_timestamp")) < publication_hour
    )
    eligible_quotes = filter_positive_quotes(quotes).filter(
        is_early_cash | (col("rate_type") == REFERENCE)
    )
    # Shift cash medians forward one day to align them with the date they predict.
    medians = compute_medians(
        eligible_quotes, [*PAIR_DAY_KEYS, "rate_type"], "rate"
    ).withColumn(
        "rate_date", date_add("rate_date", (col("rate_type") != REFERENCE).cast("int"))
    )
    daily_rates = medians.groupBy(*PAIR_DAY_KEYS).agg(
        F.max(when_rate_type(REFERENCE, "median")).alias("actual_rate"),
        (
            (
                F.max(when_rate_type(BUY, "median"))
                + F.max(when_rate_type(SELL, "median"))
            )
            / 2
        ).alias("cash_rate"),
    )
    previous_rate = lag("actual_rate").over(
        Window.partitionBy("currency_pair").orderBy("rate_date")
    )
    return (
        daily_rates.dropna(subset="actual_rate")
        .withColumn("previous_rate", previous_rate)
        .dropna()
    )


@dataclass(frozen=True)
class ForecastModel:
    """Linear model: ``ln(forecast / previous) = intercept + slope * ln(cash / previous)``."""

    intercept: float
    slope: float
    case_count: int

    @classmethod
    def fit(
        cls, samples: DataFrame, store: Store, max_log_return: float = 0.2
    ) -> ForecastModel:
        """Fit by least squares and store the model, excluding absolute log returns >= ``max_log_return`` as bad data.

        With fewer than two distinct cash returns, the model predicts no change.
        """
        x = _log_return("cash_rate")
        y = _log_return("actual_rate")
        has_variance = F.min(x) < F.max(x)
        model_params = samples.filter(
            (F.abs(x) < max_log_return) & (F.abs(y) < max_log_return)
        ).agg(
            coalesce(when(has_variance, regr_intercept(y, x)), lit(0.0)).alias(
                "intercept"
            ),
            coalesce(when(has_variance, regr_slope(y, x)), lit(0.0)).alias("slope"),
            count("*").alias("case_count"),
        )
        store.publish(FORECAST_MODEL, model_params)
        return cls.load(store)

    @classmethod
    def load(cls, store: Store) -> ForecastModel:
        """Load the most recently fitted model."""
        return cls(*store.read(FORECAST_MODEL).first())

    def predict(self, samples: DataFrame) -> DataFrame:
        """Add a ``forecast_rate`` to each sample."""
        predicted_return = self.intercept + self.slope * _log_return("cash_rate")
        return samples.withColumn(
            "forecast_rate", col("previous_rate") * exp(predicted_return)
        )


def backtest(samples: DataFrame, test_start_date: date, store: Store) -> DataFrame:
    """Fit and store a model on samples before ``test_start_date``; return forecasts for the held-out samples."""
    samples = materialize(samples)
    is_held_out = col("rate_date") >= lit(test_start_date)
    forecasts = ForecastModel.fit(samples.filter(~is_held_out), store).predict(
        samples.filter(is_held_out)
    )
    return forecasts.select(
        *PAIR_DAY_KEYS, "previous_rate", "actual_rate", "forecast_rate"
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute log error per pair for the forecasts and for a no-change baseline."""

    def mean_abs_log_error(prediction_col: str) -> Column:
        return avg(F.abs(log(col(prediction_col) / col("actual_rate"))))

    return forecasts.groupBy("currency_pair").agg(
        count("*").alias("case_count"),
        mean_abs_log_error("forecast_rate").alias("forecast_error"),
        mean_abs_log_error("previous_rate").alias("no_change_error"),
    )


def _log_return(rate_col: str) -> Column:
    return log(col(rate_col) / col("previous_rate"))
