"""Reports on the reference rates that banks publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    date_sub,
    last,
    lead,
    lit,
    log,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
)

from ratevault.analytics.series import (
    PAIR_DAY_KEYS,
    filter_cash_quotes,
    compute_closes,
    closing_rate,
    filter_positive_quotes,
    filter_reference_quotes,
    split_currency_pair,
)
from ratevault.functions.numbers import safe_divide
from ratevault.functions.utc import explode_date_range
from ratevault.model import REFERENCE
from ratevault.operators.joins import lookup_join
from ratevault.operators.ranks import compute_medians
from ratevault.sources.scratch import materialize, materialize_with_metrics


def compute_effective_rates(quotes: DataFrame) -> DataFrame:
    """Forward-fill each pair's reference rate for every calendar day through the latest date of any quote."""
    fixings, metrics = materialize_with_metrics(
        _get_daily_fixings(quotes), last_day=F.max("rate_date")
    )
    next_fixing_date = lead("rate_date").over(
        Window.partitionBy("currency_pair").orderBy("rate_date")
    )
    return (
        fixings.filter("fixing IS NOT NULL")
        .withColumn(
            "last_day",
            coalesce(date_sub(next_fixing_date, 1), lit(metrics["last_day"])),
        )
        .withColumn("calendar_date", explode_date_range("rate_date", "last_day"))
        .selectExpr(
            "currency_pair",
            "calendar_date",
            "fixing AS rate",
            "rate_date AS set_for_date",
        )
        .withColumn("carried", col("set_for_date") < col("calendar_date"))
    )


def compute_cash_premiums(quotes: DataFrame) -> DataFrame:
    """Return each cash quote with that day's effective reference rate and the premium over it.

    The reference rate is forward-filled on one row per pair and day, then joined to the quotes.
    """
    filled_rate = last("fixing", ignorenulls=True).over(
        Window.partitionBy("currency_pair").orderBy("rate_date")
    )
    effective_rates = materialize(
        _get_daily_fixings(quotes).select(
            *PAIR_DAY_KEYS, filled_rate.alias("reference_rate")
        )
    )
    columns = [
        "exchange_rate_hk",
        "source",
        "currency_pair",
        "rate_type",
        "rate_date",
        "rate",
    ]
    with_reference = lookup_join(
        filter_cash_quotes(quotes).select(*columns),
        effective_rates,
        PAIR_DAY_KEYS,
        "left",
    )
    return with_reference.selectExpr(
        *columns, "reference_rate", "rate - reference_rate AS premium"
    )


def find_revisions(quotes: DataFrame) -> DataFrame:
    """Find days for which a source published multiple distinct reference rates, with the first and final rate."""
    day_keys = ["source", *PAIR_DAY_KEYS]
    versions = filter_reference_quotes(quotes).groupBy(*day_keys, "rate")
    versions = versions.agg(
        F.min("rate_timestamp").alias("since"), F.max("rate_timestamp").alias("until")
    )
    daily_versions = versions.groupBy(*day_keys).agg(
        count("*").alias("version_count"),
        F.min(struct("since", "rate")).alias("first"),
        F.max(struct("until", "rate")).alias("final"),
    )
    return daily_versions.filter("version_count > 1").selectExpr(
        *day_keys,
        "version_count",
        "first.rate AS first_rate",
        "final.rate AS final_rate",
        "final.until AS final_timestamp",
        "final.rate - first.rate AS revision",
    )


def find_history_gaps(records: DataFrame, quotes: DataFrame) -> DataFrame:
    """Find days with a positive rate in a bank's landed responses but no matching reference rate in the vault.

    ``records`` is the output of ``extract.extract_history_records``. Multiple records for a day are
    deduplicated by keeping the last record of the fetch with the highest id.
    """
    day_keys = ["source", *PAIR_DAY_KEYS]
    valid_records = records.withColumnsRenamed(
        {"exchange_name": "source", "currency_code": "currency_pair"}
    )
    valid_records = valid_records.dropna(subset=day_keys).filter("unit_rate > 0")
    published_rates = valid_records.groupBy(*day_keys).agg(
        F.max(struct("fetch_id", "record_number", "unit_rate")).alias("record")
    )
    loaded_days = filter_reference_quotes(quotes).select(*day_keys).distinct()
    return published_rates.join(loaded_days, day_keys, "left_anti").select(
        *day_keys, "record.unit_rate", "record.fetch_id"
    )


def compute_cross_rates(quotes: DataFrame) -> DataFrame:
    """Compute cross rates between currencies that a bank quotes against a common currency on the same day.

    The pairs from the self-join are the output itself. The join is scoped to one bank's daily price
    list, whose size depends on the number of currencies rather than on data volume.
    """
    join_keys = ["source", "rate_date", "via_currency"]
    prices = split_currency_pair(
        compute_closes(filter_reference_quotes(filter_positive_quotes(quotes)))
    ).withColumnRenamed("price", "via_currency")
    left = prices.selectExpr(
        *join_keys, "base AS from_currency", "close_rate AS from_close"
    )
    right = prices.selectExpr(
        *join_keys, "base AS to_currency", "close_rate AS to_close"
    )
    return (
        left.join(right, join_keys)
        .filter("from_currency < to_currency")
        .select(
            *join_keys,
            "from_currency",
            "to_currency",
            safe_divide("from_close", "to_close").alias("cross_rate"),
        )
    )


def compute_return_correlations(quotes: DataFrame, min_common_days: int) -> DataFrame:
    """Compute Pearson correlations between currency pairs, using daily log returns of median reference rates.

    The history is first aggregated to one return per pair and day, so the self-join does not
    grow with the number of sources or quotes.
    """
    medians = compute_medians(
        filter_reference_quotes(filter_positive_quotes(quotes)), PAIR_DAY_KEYS, "rate"
    )
    previous_day_window = (
        Window.partitionBy("currency_pair")
        .orderBy(unix_date("rate_date"))
        .rangeBetween(-1, -1)
    )
    log_return = log(col("median") / F.max("median").over(previous_day_window))
    returns = materialize(
        medians.select(
            "rate_date", "currency_pair", log_return.alias("log_return")
        ).dropna()
    )

    paired_returns = returns.toDF("rate_date", "pair_a", "a").join(
        returns.toDF("rate_date", "pair_b", "b"), "rate_date"
    )
    both_have_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        paired_returns.filter("pair_a < pair_b")
        .groupBy("pair_a", "pair_b")
        .agg(
            count("*").alias("common_days"),
            when(both_have_variance, pearson).alias("correlation"),
        )
        .filter(col("common_days") >= min_common_days)
    )


def _get_daily_fixings(quotes: DataFrame) -> DataFrame:
    """Return each quoted pair and day with its last published reference rate as ``fixing``, or null if none."""
    return quotes.groupBy(*PAIR_DAY_KEYS).agg(closing_rate(REFERENCE).alias("fixing"))
