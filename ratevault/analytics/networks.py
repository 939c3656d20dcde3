"""Graph analytics: currency conversion paths and groups of sources that mirror each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from ratevault.analytics.series import (
    PAIR_DAY_KEYS,
    filter_cash_quotes,
    filter_positive_quotes,
    filter_reference_quotes,
    split_currency_pair,
)
from ratevault.model import BUY
from ratevault.operators.graphs import (
    connected_components,
    find_distinct_cliques,
    count_neighbours,
)
from ratevault.operators.joins import lookup_join, union_all
from ratevault.operators.ranks import compute_medians
from ratevault.sources.scratch import materialize, materialize_with_metrics

# Number of hops per query plan before the paths are materialized and checked for convergence.
_HOPS_PER_QUERY = 4


def find_conversion_paths(quotes: DataFrame) -> DataFrame:
    """Value each currency by the shortest path to its anchor, the alphabetically first in its connected component.

    Each currency starts as its own anchor and iteratively adopts the best path through its
    neighbours. After ``n`` iterations, all paths within ``n`` hops of a true anchor are final, so
    the search stops once every path is shorter than ``n`` hops.
    """
    edges = materialize(_build_conversion_edges(quotes))
    paths = edges.filter("currency = neighbour").selectExpr(
        "currency",
        "currency AS anchor",
        "0 AS hops",
        "CAST(NULL AS string) AS via",
        "1D AS anchor_value",
    )
    search_depth = max_hops = 0
    while max_hops == search_depth:
        for _ in range(_HOPS_PER_QUERY):
            paths = _extend_paths(paths, edges)
        paths, metrics = materialize_with_metrics(paths, farthest=F.max("hops"))
        search_depth = search_depth + _HOPS_PER_QUERY
        max_hops = metrics["farthest"]
    return paths


def find_best_exchange_routes(quotes: DataFrame, max_exchanges: int) -> DataFrame:
    """Find each day's best yield between currencies using at most ``max_exchanges`` cash exchanges.

    Only the best route to each currency is extended, so the cost scales with the number of
    currencies rather than the number of routes.
    """
    route_keys = ["rate_date", "from_currency", "to_currency"]
    direct_edges = materialize(
        _build_exchange_edges(quotes)
        .groupBy(*route_keys)
        .agg(F.max("gain").alias("gain"))
    )
    # Self-loops with a gain of 1 preserve shorter routes across iterations.
    self_loops = direct_edges.selectExpr(
        "rate_date", "to_currency AS from_currency", "to_currency", "1D AS gain"
    ).distinct()
    edges = direct_edges.union(self_loops).withColumnRenamed("from_currency", "reached")

    routes = direct_edges.selectExpr(
        *route_keys, "gain AS best_yield", "gain AS direct_yield"
    )
    for _ in range(max_exchanges - 1):
        extended_routes = routes.withColumnRenamed("to_currency", "reached").join(
            edges, ["rate_date", "reached"]
        )
        routes = extended_routes.groupBy(*route_keys).agg(
            F.max(col("best_yield") * col("gain")).alias("best_yield"),
            F.max(
                when(col("reached") == col("to_currency"), col("direct_yield"))
            ).alias("direct_yield"),
        )
    return routes.filter("from_currency != to_currency")


def find_mirror_groups(cash_stage: DataFrame) -> DataFrame:
    """Group sources that are linked, directly or transitively, by identical quotes."""
    quote_keys = ["currency_code", "staged_at", "purchase_rate", "sale_rate"]
    cliques = find_distinct_cliques(cash_stage, "exchange_name", quote_keys)
    # One edge from each member to its leader connects a clique without enumerating all pairs.
    edges = cliques.filter("node != leader").selectExpr("node AS a", "leader AS b")
    members = materialize(connected_components(edges))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )

    sources = cash_stage.selectExpr("exchange_name AS node").distinct()
    node_attributes = union_all(
        [sources, lookup_join(members, groups, "component"), count_neighbours(cliques)]
    )
    return node_attributes.groupBy(col("node").alias("source")).agg(
        coalesce(F.max("group_id"), F.max("node")).alias("group_id"),
        coalesce(F.max("group_size"), lit(1)).alias("group_size"),
        coalesce(F.max("neighbour_count"), lit(0)).alias("neighbour_count"),
    )


def _build_conversion_edges(quotes: DataFrame) -> DataFrame:
    """Build conversion edges from each ``currency`` to each ``neighbour``, with self-loops to preserve paths."""
    latest_rate = F.max(struct("rate_date", "rate_timestamp", "rate"))["rate"].cast(
        "double"
    )
    rates = (
        filter_reference_quotes(filter_positive_quotes(quotes))
        .groupBy("currency_pair")
        .agg(latest_rate.alias("rate"))
    )
    directions = [
        ("base", "price", False),
        ("price", "base", True),
        ("base", "base", False),
        ("price", "price", False),
    ]
    edge_structs = [
        struct(
            col(src).alias("currency"),
            col(dst).alias("neighbour"),
            lit(inverted).alias("inverted"),
        )
        for src, dst, inverted in directions
    ]
    edges = (
        split_currency_pair(rates)
        .filter("base != price")
        .select(inline(array(*edge_structs)), "rate")
    )
    preferred_edge = F.min(struct("inverted", "rate")).alias("step")
    return (
        edges.groupBy("currency", "neighbour")
        .agg(preferred_edge)
        .select("currency", "neighbour", "step.*")
    )


def _extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Select each currency's best current or one-hop-extended path, ordered by ``anchor``, ``hops``, ``via``."""
    current_path = struct("anchor", "hops", "via", "anchor_value")
    extended_path = struct(
        "anchor",
        (col("hops") + 1).alias("hops"),
        col("neighbour").alias("via"),
        expr("if(inverted, anchor_value / rate, anchor_value * rate)").alias(
            "anchor_value"
        ),
    )
    best_path = F.min(
        when(col("currency") == col("neighbour"), current_path).otherwise(extended_path)
    ).alias("best")
    candidates = edges.join(
        paths.withColumnRenamed("currency", "neighbour"), "neighbour"
    )
    return candidates.groupBy("currency").agg(best_path).select("currency", "best.*")


def _build_exchange_edges(quotes: DataFrame) -> DataFrame:
    """Build each day's direct exchange edges, with ``gain`` based on the median rate across desks."""
    medians = compute_medians(
        filter_cash_quotes(filter_positive_quotes(quotes)),
        [*PAIR_DAY_KEYS, "rate_type"],
        "rate",
    )
    is_buy = col("rate_type") == BUY
    rate = col("lower_median").cast("double")
    pairs = split_currency_pair(medians).filter("base != price")
    return pairs.select(
        "rate_date",
        when(is_buy, col("base")).otherwise(col("price")).alias("from_currency"),
        when(is_buy, col("price")).otherwise(col("base")).alias("to_currency"),
        when(is_buy, rate).otherwise(1 / rate).alias("gain"),
    )
