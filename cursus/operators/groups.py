"""Skew-resistant window aggregates, top-k and joins that avoid sending a large group to a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnotnull,
    row_number,
    struct,
    when,
    xxhash64,
)

LARGE_GROUP_ROWS = 1_000
MAX_LARGE_GROUPS = 20_000

Aggregate = tuple[Callable[[Column], Column], Column]


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    **aggregates: Aggregate,
) -> DataFrame:
    """Add group aggregates, given as `name=(function, column)`, to each row. Null keys compare equal.

    A plain window would sort each group in one task. Instead, the largest groups (at most `MAX_LARGE_GROUPS`)
    are aggregated with map-side combining, their results are broadcast, and their rows are salted by
    `spread_by`. All other groups are small, in row count or relative to the table, and use the window.
    """
    group_key = struct(*keys).alias("_group")
    agg_exprs = {
        name: function(column) for name, (function, column) in aggregates.items()
    }
    large_groups = (
        rows.groupBy(*keys)
        .agg(
            count("*").alias("_size"),
            struct(*(v.alias(n) for n, v in agg_exprs.items())).alias("_large"),
        )
        .filter(col("_size") > LARGE_GROUP_ROWS)
        .orderBy(desc("_size"), *keys)
        .limit(MAX_LARGE_GROUPS)
        .select(group_key, "_large")
    )
    is_large = isnotnull("_large")
    window = Window.partitionBy(*keys, "_salt")
    return (
        rows.select("*", group_key)
        .join(broadcast(large_groups), "_group", "left")
        .withColumn("_salt", when(is_large, xxhash64(*spread_by)))
        .withColumns(
            {
                n: when(is_large, col("_large")[n]).otherwise(v.over(window))
                for n, v in agg_exprs.items()
            }
        )
        .drop("_group", "_large", "_salt")
    )


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their row number in `row_no`.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles only `k` rows per task.
    """
    row_no = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("row_no", row_no).filter(col("row_no") <= k)


def splittable_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution can always split a hot key in `rows`. Null keys compare equal.

    Spark skips skew join optimization if an adjacent operator, such as an aggregate on the same key, shares
    the join's partitioning. Using a struct as the join key gives the join its own partitioning.
    """
    join_key = struct(*keys).alias("_key")
    return (
        rows.select("*", join_key)
        .join(other.select("*", join_key).drop(*keys), "_key", how)
        .drop("_key")
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    result, *others = dfs
    for other in others:
        result = result.unionByName(other, allowMissingColumns=True)
    return result
