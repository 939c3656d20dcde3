"""Connected components and neighbour counts implemented with joins and aggregations.

Nodes that share a value are all neighbours of each other: they form a *clique*. Cliques are stored
as membership rows rather than edges, since the edge count is quadratic in the clique size.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from ratevault.operators.joins import lookup_join, union_all
from ratevault.sources.scratch import materialize, materialize_with_metrics

# Cliques up to this size are expanded into node pairs; larger cliques are counted by aggregation.
SMALL_CLIQUE_SIZE = 16
# Approximate number of cohorts per block when self-joining a large clique.
COHORT_BLOCK_SIZE = 256


def find_distinct_cliques(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Find the distinct sets of two or more nodes that share the same values of ``keys``.

    Returns one materialized row per ``clique`` and ``node``, with the clique's ``size`` and its
    minimum node as ``leader``. Groups with identical members are deduplicated into one clique.
    """
    group_nodes = df.select(*keys, col(node_col).alias("node")).distinct()
    group_cliques = group_nodes.groupBy(*keys).agg(
        _set_fingerprint("node").alias("clique"),
        F.count("*").alias("size"),
        F.min("node").alias("leader"),
    )
    members = lookup_join(df, materialize(group_cliques.filter("size > 1")), keys)
    return materialize(
        members.select(
            "clique", "size", "leader", col(node_col).alias("node")
        ).distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the node
    with the lowest hash among itself and its neighbours, and the edges are relabelled. Each iteration
    removes a constant fraction of the nodes, so even a long chain converges in O(log n) iterations.
    """
    mappings = []
    for seed in count():
        priorities = (
            struct(
                xxhash64(lit(seed), endpoint).alias("lot"), col(endpoint).alias("to")
            )
            for endpoint in ("a", "b")
        )
        endpoints = edges.select(
            explode(array("a", "b")).alias("node"), least(*priorities).alias("winner")
        )
        mapping = materialize(
            endpoints.groupBy("node").agg(F.min("winner")["to"].alias("component"))
        )
        mappings.append(mapping)

        cross_edges = _map_to_merged_nodes(
            _map_to_merged_nodes(edges, "a", mapping), "b", mapping
        ).filter("new_a != new_b")
        edges = cross_edges.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        ).distinct()
        edges, metrics = materialize_with_metrics(edges, remaining=F.count("*"))
        if not metrics["remaining"]:
            break

    components = mappings[0]
    for mapping in mappings[1:]:
        components = _map_to_merged_nodes(components, "component", mapping).selectExpr(
            "node", "new_component AS component"
        )
    return components


def count_neighbours(
    cliques: DataFrame,
    small_clique_size: int = SMALL_CLIQUE_SIZE,
    block: int = COHORT_BLOCK_SIZE,
) -> DataFrame:
    """Return the exact ``neighbour_count`` of each ``node`` in the output of :func:`find_distinct_cliques`."""
    small = cliques.filter(col("size") <= small_clique_size)
    large = cliques.filter(col("size") > small_clique_size)
    pairs = (
        small.join(small.selectExpr("clique", "node AS other"), "clique")
        .select("node", "other")
        .distinct()
    )
    partial_counts = (
        pairs.selectExpr("node", "1 AS nodes")
        if large.isEmpty()
        else _count_large_clique_neighbours(
            _drop_contained_cliques(large), pairs, block
        )
    )
    # Subtract one because the counts include the node itself.
    return partial_counts.groupBy("node").agg(
        (F.sum("nodes") - 1).alias("neighbour_count")
    )


def join_cohorts_in_blocks(
    cohorts: DataFrame, other_cohorts: DataFrame, block: int
) -> DataFrame:
    """Join the ``cohort`` and ``other_cohort`` rows of each ``clique``, one ``row`` and ``column`` block per task."""
    block_counts = other_cohorts.groupBy("clique").agg(
        ceil(F.count("*") / block).alias("blocks")
    )

    def assign_blocks(
        df: DataFrame, cohort_col: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        block_exprs = (
            f"pmod(xxhash64({cohort_col}), blocks) AS {hashed_axis}",
            f"explode(sequence(0, blocks - 1)) AS {replicated_axis}",
        )
        return (
            lookup_join(df, block_counts, "clique")
            .selectExpr("*", *block_exprs)
            .drop("blocks")
        )

    by_row = assign_blocks(cohorts, "cohort", "row", "column")
    by_column = assign_blocks(other_cohorts, "other_cohort", "column", "row")
    return by_row.join(by_column, ["clique", "row", "column"])


def _drop_contained_cliques(cliques: DataFrame) -> DataFrame:
    """Drop cliques that are proper subsets of their leader's largest clique, since they add no neighbours."""
    largest_clique = F.max(struct("size", "clique"))["clique"].alias("around")
    largest_by_leader = cliques.groupBy(col("node").alias("leader")).agg(largest_clique)
    members = lookup_join(cliques, largest_by_leader, "leader").filter(
        "clique != around"
    )
    shared_members = lookup_join(
        members,
        cliques.selectExpr("clique AS around", "node"),
        ["around", "node"],
        "left_semi",
    )
    contained_cliques = (
        shared_members.groupBy("clique", "size")
        .count()
        .filter("count = size")
        .select("clique")
    )
    return materialize(lookup_join(cliques, contained_cliques, "clique", "left_anti"))


def _count_large_clique_neighbours(
    large_cliques: DataFrame, pairs: DataFrame, block: int
) -> DataFrame:
    """Return disjoint partial neighbour counts (``nodes``) per node, from ``large_cliques`` and small-clique ``pairs``.

    A node's largest clique (``home``) contributes its size without being expanded into pairs. For
    the rest, nodes that belong to exactly the same large cliques form a *cohort*, joined as one unit.
    """
    largest_clique = F.max(struct("size", col("clique").alias("home"))).alias("largest")
    cohorts = large_cliques.groupBy("node").agg(
        _set_fingerprint("clique").alias("cohort"), largest_clique
    )
    cohorts = materialize(cohorts.select("node", "cohort", "largest.*"))
    clique_cohorts = lookup_join(large_cliques.drop("size"), cohorts, "node").groupBy(
        "clique", "cohort", "home"
    )
    clique_cohorts = materialize(clique_cohorts.agg(F.count("*").alias("nodes")))
    other_cohorts = clique_cohorts.selectExpr(
        "clique", "cohort AS other_cohort", "nodes"
    )

    def exclude_largest_clique(df: DataFrame) -> DataFrame:
        return lookup_join(
            df,
            other_cohorts.withColumnRenamed("clique", "home"),
            ["home", "other_cohort"],
            "left_anti",
        )

    cohort_pairs = join_cohorts_in_blocks(
        clique_cohorts.filter("clique != home").drop("nodes"), other_cohorts, block
    )
    cohort_pairs = materialize(
        exclude_largest_clique(
            materialize(cohort_pairs.drop("clique", "row", "column").distinct())
        )
    )
    cohort_counts = lookup_join(
        cohorts,
        cohort_pairs.groupBy("cohort").agg(F.sum("nodes").alias("nodes")),
        "cohort",
    )

    pairs = lookup_join(pairs, cohorts, "node", "left")
    pairs = lookup_join(
        pairs,
        cohorts.selectExpr("node AS other", "cohort AS other_cohort"),
        "other",
        "left",
    )
    uncounted_pairs = lookup_join(
        exclude_largest_clique(pairs),
        cohort_pairs,
        ["cohort", "other_cohort"],
        "left_anti",
    )
    return union_all(
        [
            cohorts.selectExpr("node", "size AS nodes"),
            cohort_counts,
            uncounted_pairs.selectExpr("node", "1 AS nodes"),
        ]
    )


def _map_to_merged_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Add ``new_<column>`` by looking up ``column`` in ``mapping``; unmapped nodes keep their value."""
    new_column = f"new_{column}"
    return lookup_join(df, mapping.toDF(column, new_column), column, "left").withColumn(
        new_column, coalesce(new_column, column)
    )


def _set_fingerprint(member_col: str) -> Column:
    """Return an order-independent 128-bit fingerprint of a group's distinct members."""
    halves = (bit_xor(xxhash64(lit(seed), member_col)) for seed in (1, 2))
    return concat_ws(":", *(F.hex(half) for half in halves))
