"""Export the mart to the dashboard serving store and compute control totals for reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from ratevault.sources.store import Store
from ratevault.vault.mart import MART, Vault, exact_sum


def export_mart(vault: Vault, target: Store, view_name: str) -> DataFrame:
    """Overwrite the mart in ``target``, register it as the temporary view ``view_name`` and return the view."""
    target.publish(MART, vault.history()).createOrReplaceTempView(view_name)
    return target.spark.table(view_name)


def control_totals(mart: DataFrame) -> DataFrame:
    """Compute counts and sums per day and rate type, for reconciling the mart with a copy.

    Spark expands its input once per distinct count, so rows are pre-aggregated per series.
    """
    series_totals = mart.groupBy(
        "rate_date", "rate_type", "source", "currency_pair"
    ).agg(
        count("*").alias("rows"),
        count("rate").alias("rates"),
        exact_sum("rate").alias("total"),
        F.max("rate_timestamp").alias("last"),
    )
    return series_totals.groupBy("rate_date", "rate_type").agg(
        F.sum("rows").alias("row_count"),
        F.sum("rates").alias("rate_count"),
        F.sum("total").alias("rate_sum"),
        count_distinct("source").alias("source_count"),
        count_distinct("currency_pair").alias("pair_count"),
        F.max("last").alias("last_timestamp"),
    )
