"""Data quality checks on the vault: database constraints that Parquet does not enforce, and rate outliers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode_outer,
    expr,
    inline,
    lit,
    when,
)

from ratevault import model
from ratevault.analytics.series import PAIR_DAY_KEYS, SERIES, filter_positive_quotes
from ratevault.functions.keys import hash_key
from ratevault.functions.numbers import decimal_literal
from ratevault.operators.joins import lookup_join, union_all
from ratevault.operators.ranks import compute_medians
from ratevault.sources.scratch import materialize
from ratevault.sources.tables import Table
from ratevault.vault.mart import Vault

# Maximum string length per column. A staged source name must fit the vault column it is loaded into.
LENGTH_LIMITS = {
    "rid": 36,
    **dict.fromkeys(
        ("currency_pair_hk", "rate_type_hk", "link_hk", "exchange_rate_hk"), 32
    ),
    "currency_code": model.MAX_STAGE_PAIR_LENGTH,
    "currency_pair_id": model.MAX_VAULT_PAIR_LENGTH,
    "rate_type_id": model.MAX_RATE_TYPE_LENGTH,
    "exchange_name": model.MAX_VAULT_SOURCE_LENGTH,
    "record_source": model.MAX_VAULT_SOURCE_LENGTH,
}

# (child, parent) table pairs. Each foreign key column has the same name as the parent's key.
FOREIGN_KEYS = (
    (model.SATELLITE, model.LINK),
    (model.LINK, model.PAIR_HUB),
    (model.LINK, model.TYPE_HUB),
)


def find_orphans(vault: Vault) -> DataFrame:
    """Return every foreign key that is ``null`` or whose parent row is ``missing``."""
    tables = vault.tables()

    def check_foreign_key(child: Table, parent: Table) -> DataFrame:
        (key_column,) = parent.key
        references = tables[child].select(
            col(child.first_column).alias("row_key"), key_column
        )
        return lookup_join(
            references, tables[parent].select(key_column), key_column, "left_anti"
        ).select(
            lit(child.name).alias("table_name"),
            "row_key",
            lit(key_column).alias("column_name"),
            col(key_column).alias("referenced_key"),
            when(col(key_column).isNull(), "null")
            .otherwise("missing")
            .alias("problem"),
        )

    return union_all(check_foreign_key(child, parent) for child, parent in FOREIGN_KEYS)


def constraint_report(
    table_name: str, df: DataFrame, length_limits: Mapping[str, int] = LENGTH_LIMITS
) -> DataFrame:
    """Report nulls and length violations for each column, and duplicate keys in the first column."""
    key_column = df.columns[0]
    duplicate_key_count = (
        df.dropna(subset=key_column)
        .groupBy(key_column)
        .count()
        .agg(count_if(col("count") > 1))
        .scalar()
    )

    def build_column_stats(name: str) -> Column:
        max_length_sql = "CAST(NULL AS int)"
        too_long_sql = "CAST(NULL AS bigint)"
        if name in length_limits:
            max_length_sql = f"max(length({name}))"
            too_long_sql = f"count_if(length({name}) > {length_limits[name]})"
        return expr(
            f"struct('{name}' AS column_name, count(*) AS row_count, count_if({name} IS NULL) AS null_count,"
            f" {max_length_sql} AS max_length, {too_long_sql} AS too_long)"
        )

    return (
        df.agg(array(*map(build_column_stats, df.columns)).alias("columns"))
        .select(lit(table_name).alias("table_name"), inline("columns"))
        .withColumn(
            "duplicate_keys",
            when(col("column_name") == key_column, duplicate_key_count),
        )
    )


def audit_hash_keys(vault: Vault) -> DataFrame:
    """Recompute hash keys from business keys and report each ``mismatch`` or ``unverifiable`` stored key."""

    def select_hash_keys(
        table: Table, df: DataFrame, expected_key: Column
    ) -> DataFrame:
        # Exploding prevents Spark from inlining the hash into the filter and computing it twice.
        columns = (
            lit(table.name),
            table.first_column,
            explode_outer(array(expected_key)),
        )
        return df.select(*columns).toDF("table_name", "stored_key", "expected_key")

    series_columns = ("currency_pair", "record_source", "rate_type")
    recomputed = union_all(
        [
            select_hash_keys(model.PAIR_HUB, vault.pairs, hash_key("currency_pair_id")),
            select_hash_keys(model.TYPE_HUB, vault.types, hash_key("rate_type_id")),
            select_hash_keys(
                model.LINK,
                vault.named_links(),
                vault.conventions.link_key(*series_columns),
            ),
            select_hash_keys(
                model.SATELLITE,
                vault.named_satellite(),
                vault.conventions.satellite_key(*series_columns, "rate_timestamp"),
            ),
        ]
    )
    problem = when(col("expected_key").isNull(), "unverifiable").otherwise("mismatch")
    return recomputed.filter("stored_key IS DISTINCT FROM expected_key").withColumn(
        "problem", problem
    )


def find_outliers(quotes: DataFrame, max_deviation: float) -> DataFrame:
    """Return non-positive quotes and those more than ``max_deviation`` (a fraction) from their pair's daily median."""
    daily_medians = compute_medians(
        filter_positive_quotes(quotes), PAIR_DAY_KEYS, "rate"
    ).selectExpr(*PAIR_DAY_KEYS, "lower_median AS median_rate")
    rate, median = col("rate"), col("median_rate")
    tolerance = median * decimal_literal(max_deviation)
    bounds = materialize(
        daily_medians.withColumns(
            {"lowest": median - tolerance, "highest": median + tolerance}
        )
    )
    reason = (
        when(rate <= 0, "not_positive")
        .when(rate < col("lowest"), "too_low")
        .when(rate > col("highest"), "too_high")
    )
    columns = ["exchange_rate_hk", *SERIES, "rate_date", "rate"]
    quotes_with_bounds = lookup_join(
        quotes.select(*columns), bounds, PAIR_DAY_KEYS, "left"
    )
    return quotes_with_bounds.select(*columns, median, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )
