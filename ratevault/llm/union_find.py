"""Connected components using per-partition union-find and iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, min_by

from ratevault.llm.arrays import mix64
from ratevault.llm.tasks import prepare_workers
from ratevault.operators.joins import lookup_join
from ratevault.sources.scratch import materialize, materialize_with_metrics

EDGES_PER_TASK = 200_000

_ROOTS_SCHEMA = "node long, root long, lot long"


def find_component_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to its ``root``, the smallest node in its component.

    Nodes with only self-loops are excluded. Each task runs union-find on about ``edges_per_task``
    edges, and the edges between the resulting sets form the contracted graph for the next iteration.
    """
    prepare_workers(edges.sparkSession)
    levels: list[DataFrame] = []
    while True:
        distinct_edges = (
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges, metrics = materialize_with_metrics(distinct_edges, edges=count("*"))
        if metrics["edges"] <= edges_per_task:
            break
        levels.append(
            _union_per_partition(
                edges, tasks=-(-metrics["edges"] // edges_per_task), seed=len(levels)
            )
        )
        edges = relabel(relabel(edges, "a", levels[-1]), "b", levels[-1])

    roots = (
        _union_remaining_edges(edges)
        if metrics["edges"]
        else edges.toDF("node", "root")
    )
    if not levels:
        return roots
    for level in reversed(levels):
        roots = materialize(relabel(level, "root", roots))
    return materialize(relabel(roots, "root", roots.groupBy("root").agg(F.min("node"))))


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots, leaving unmatched nodes unchanged."""
    joined = lookup_join(df, roots.toDF(column, "_root"), column, "left")
    return joined.withColumn(column, coalesce("_root", column)).select(*df.columns)


def _union_per_partition(edges: DataFrame, tasks: int, seed: int) -> DataFrame:
    """Assign each node a root from its own component, chosen by pseudorandom priority (the ``lot`` column).

    The root's priority value is no greater than that of any of the node's neighbours, so each level
    eliminates a constant fraction of the nodes as roots, regardless of how the ids are ordered.
    """
    local_roots = edges.repartitionByRange(tasks, "a", "b").mapInArrow(
        partial(_run_union_find, seed=seed), _ROOTS_SCHEMA
    )
    return materialize(
        local_roots.groupBy("node").agg(min_by("root", "lot").alias("root"))
    )


def _union_remaining_edges(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component. The edges must be known to fit in one task."""
    return materialize(
        edges.coalesce(1)
        .mapInArrow(partial(_run_union_find, seed=None), _ROOTS_SCHEMA)
        .drop("lot")
    )


def _run_union_find(
    batches: Iterator[pa.RecordBatch], seed: int | None
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not endpoints:
        return
    nodes, edges = np.unique(np.concatenate(endpoints), return_inverse=True)
    priorities = (
        nodes
        if seed is None
        else mix64(mix64(nodes.view(np.uint64)) + np.uint64(seed)).view(np.int64)
    )
    parent = list(range(len(nodes)))

    def find(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges.reshape(-1, 2).tolist():
        root, child = sorted((find(a), find(b)), key=priorities.item)
        parent[child] = root
    roots = list(map(find, range(len(nodes))))
    yield pa.record_batch(
        {"node": nodes, "root": nodes[roots], "lot": priorities[roots]}
    )
