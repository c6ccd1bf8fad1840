"""Helpers for joining computed results back to a corpus while avoiding task skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from cursus.operators.components import connected_components
from cursus.operators.groups import with_group_aggregates
from cursus.sources.scratch import stage

MAX_BROADCAST_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 96


def stage_lookup(lookup: DataFrame, row_bytes: Column) -> DataFrame:
    """Stage a lookup table, and broadcast it if its size, estimated from `row_bytes`, is within the threshold.

    Broadcasting avoids shuffling the texts. A larger table falls back to a shuffle join, with the same result.
    """
    staged = stage(lookup)
    total_bytes = (
        staged.agg(F.sum(coalesce(row_bytes, lit(0)) + ROW_OVERHEAD_BYTES)).first()[0]
        or 0
    )
    return broadcast(staged) if total_bytes <= MAX_BROADCAST_BYTES else staged


def with_component_min(nodes: DataFrame, edges: DataFrame, value_col: str) -> DataFrame:
    """Add `smallest`, the minimum of `value_col` over each `node`'s connected component under edges `(a, b)`."""
    components = connected_components(edges).select("node", "component")
    labelled = stage(
        nodes.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    return with_group_aggregates(
        labelled, ["component"], ["node"], smallest=(F.min, col(value_col))
    ).drop("component")
