"""Connected components by iterative graph contraction.

In each iteration, every task computes the components of its local edges, and every node is then merged into
the lowest-ranked representative that any task found for it. Nodes are ranked by a new hash in each iteration,
which shrinks any graph, including long chains, by a constant factor in expectation (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). Contracting locally first eliminates most iterations.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from cursus.operators.groups import with_group_aggregates
from cursus.sources.scratch import stage, stage_and_count

MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return `node`, `component` (its lowest id) and component `size` for edges `(a, b)` between bigint ids.

    Nodes with no edge to another node are omitted. Each task buffers about `edges_in_memory` edges at a time.
    """
    root_mappings = []
    edges = edges.filter(col("a") != col("b"))
    for seed in count():
        stars = stage(_build_local_stars(edges, seed, edges_in_memory))
        root_mappings.append(
            stage(
                stars.groupBy("node").agg(
                    min_by("root", struct("rank", "root")).alias("root")
                )
            )
        )
        relabeled = _relabel(
            _relabel(
                stars.selectExpr("node AS a", "root AS b"), "a", root_mappings[-1]
            ),
            "b",
            root_mappings[-1],
        )
        remaining = relabeled.filter("a != b").select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges, nb_edges = stage_and_count(remaining.distinct())
        if nb_edges == 0:
            break
    roots = root_mappings.pop()
    for root_mapping in reversed(root_mappings):
        roots = stage(_relabel(root_mapping, "root", roots))
    return with_group_aggregates(
        roots,
        ["root"],
        spread_by=["node"],
        component=(F.min, col("node")),
        size=(F.count, lit(1)),
    ).drop("root")


def _relabel(rows: DataFrame, column: str, root_mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root. Nodes missing from `root_mapping` are unchanged."""
    targets = root_mapping.select(
        col("node").alias(column), col("root").alias("_target")
    )
    return (
        rows.join(targets, column, "left")
        .withColumn(column, coalesce("_target", column))
        .drop("_target")
    )


def _build_local_stars(edges: DataFrame, seed: int, edges_in_memory: int) -> DataFrame:
    """Map each node to the lowest-ranked node reachable within one task's batch of edges."""

    # Nested functions are serialized with the job, so executors do not need this package installed.
    def compute_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, rank_a, rank_b = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        ranks = np.concatenate([rank_a, rank_b])[first_indices]
        rank_order = np.argsort(ranks, kind="stable")
        nodes = nodes[rank_order]
        ranks = ranks[rank_order]
        left, right = np.argsort(rank_order)[endpoints].reshape(2, -1)
        root = np.arange(len(nodes))
        while len(left):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, root[root]):
                root = root[root]
            roots_differ = root[left] != root[right]
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]
        return pa.record_batch(
            {"node": nodes, "root": nodes[root], "rank": ranks[root]}
        )

    def contract_partition(batches):
        buffer, nb_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            nb_buffered += batch.num_rows
            if nb_buffered >= edges_in_memory:
                yield compute_stars(buffer)
                buffer, nb_buffered = [], 0
        if nb_buffered:
            yield compute_stars(buffer)

    ranked = edges.select(
        "a", "b", *(xxhash64(lit(seed), side).alias(f"rank_{side}") for side in "ab")
    )
    return ranked.mapInArrow(
        contract_partition, "node bigint, root bigint, rank bigint"
    )
