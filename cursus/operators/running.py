"""Running totals and lag values over groups too large for a single task.

Rows are range-partitioned into blocks by group and sort key, which splits a large group across many blocks.
A window runs within each block, and the group's state from earlier blocks is joined in. Only a block's
last group can continue into the next, so this *carry* table has at most one row per block and is broadcast.

`order_by` must uniquely identify a row within its group. If `keys` is empty, the whole table is one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from cursus.operators.groups import top_k_per_group
from cursus.sources.scratch import stage


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **totals: str
) -> DataFrame:
    """Add cumulative sums per group, given as `name=column`, up to and including the current row."""
    blocks = _range_partition(rows, keys, order_by)
    tails = _aggregate_block_tails(
        blocks, *(F.sum(column).alias(name) for name, column in totals.items())
    )
    carry_window = Window.partitionBy("_group").orderBy("_block")
    carry = struct(*(F.sum(name).over(carry_window).alias(name) for name in totals))
    running_window = (
        Window.partitionBy("_block", "_group")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = (
        (
            F.sum(column).over(running_window) + coalesce(col("_carry")[name], lit(0))
        ).alias(name)
        for name, column in totals.items()
    )
    return _with_carry(blocks, tails, carry).select(*rows.columns, *running_totals)


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the preceding row in the group, or null for the first row."""
    blocks = _range_partition(rows, keys, order_by)
    tails = _aggregate_block_tails(
        blocks, max_by(struct(*columns), struct(*order_by)).alias("_last")
    )
    lag_in_block = lag(struct(*columns)).over(
        Window.partitionBy("_block", "_group").orderBy(*order_by)
    )
    previous = coalesce(lag_in_block, "_carry").alias("previous")
    return _with_carry(blocks, tails, col("_last")).select(*rows.columns, previous)


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows into blocks. Bounds are sampled, so the result is staged to keep all reads consistent."""
    block_columns = {
        "_block": spark_partition_id(),
        "_group": struct(*keys) if keys else lit(0),
    }
    return stage(rows.repartitionByRange(*keys, *order_by).withColumns(block_columns))


def _aggregate_block_tails(blocks: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per block with the aggregates of its last group."""
    return top_k_per_group(
        blocks.groupBy("_block", "_group").agg(*aggregates),
        ["_block"],
        [desc("_group")],
        1,
    )


def _with_carry(blocks: DataFrame, tails: DataFrame, carry: Column) -> DataFrame:
    next_block_carry = tails.select(
        "_group", carry.alias("_carry"), (col("_block") + 1).alias("_block")
    )
    return blocks.join(broadcast(next_block_carry), ["_block", "_group"], "left")
