"""Set-based upserts, equivalent to applying the records one at a time in order."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by, struct, when

from cursus.operators.sieve import split_by_bloom_filter
from cursus.sources.scratch import fits_broadcast, stage

# Receives the staged target rows that may match a change, so callers can reuse them without rescanning the table.
PrefilterCallback = Callable[[DataFrame], None]


def get_latest_per_key(
    records: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    """Return the `columns` of the latest record for each key, including nulls, plus any extra aggregates.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    latest = max_by(struct(*columns), struct(*order_by)).alias("_last")
    aggregated = records.groupBy(*keys).agg(
        latest, *(expr.alias(name) for name, expr in extra_aggs.items())
    )
    return aggregated.select(*keys, "_last.*", *extra_aggs)


def upsert_by_id(
    target: DataFrame,
    changes: DataFrame,
    update_columns: Sequence[str],
    version_column: str | None = None,
) -> DataFrame:
    """Upsert like `upsert_by_key`, but on the primary key, which has no hot keys or duplicate matches.

    A batch small enough to broadcast avoids shuffling the target. A larger batch shuffles it regardless, so a
    single join handles both updates and inserts, reading each side once.
    """
    changes = stage(changes)
    if not fits_broadcast(_pack_changes(changes, ["id"], update_columns)):
        return _merge_with_single_join(target, changes, update_columns, version_column)
    inserts = changes.join(target.join(changes, "id", "left_semi"), "id", "left_anti")
    return _merge_changes(
        target, changes, inserts, ["id"], update_columns, version_column
    )


def upsert_by_key(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    version_column: str | None = None,
    on_sieved: PrefilterCallback | None = None,
) -> DataFrame:
    """Upsert `changes`, which must have at most one row per key, into `target`. Null keys never match.

    A change overwrites `update_columns` in all matching target rows, even with null. An unmatched change is
    inserted in full, so its other columns are insert-only. If `version_column` names one of `update_columns`,
    changes that are not newer than the target row are ignored.

    Only target rows that pass a Bloom filter are joined, so the rest are not shuffled even when the batch is too
    large to broadcast. A full outer join would buffer all rows of a key in memory. With both sides staged,
    one-sided joins let Spark split a hot key or broadcast a small batch.
    """
    changes = stage(changes)
    candidates, unchanged = split_by_bloom_filter(target, changes, keys)
    candidates = stage(candidates)
    if on_sieved:
        on_sieved(candidates)
    inserts = _find_unmatched(changes, candidates, keys)
    return unchanged.unionByName(
        _merge_changes(
            candidates, changes, inserts, keys, update_columns, version_column
        )
    )


def find_inserts(
    changes: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    prefiltered: bool = False,
) -> DataFrame:
    """Return the staged changes that match no target row.

    The target is first reduced to candidate keys with a Bloom filter. A direct anti join would shuffle all its keys
    and could be neither broadcast nor split. If the target is already `prefiltered`, `changes` need not be staged.
    """
    candidates = (
        target
        if prefiltered
        else split_by_bloom_filter(target.select(*keys), changes, keys)[0]
    )
    return _find_unmatched(changes, candidates, keys)


def _find_unmatched(
    changes: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return changes.join(
        candidates.select(*keys).dropna().distinct(), list(keys), "left_anti"
    )


def _merge_changes(
    target: DataFrame,
    changes: DataFrame,
    inserts: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    version_column: str | None,
) -> DataFrame:
    joined = target.join(
        _pack_changes(changes, keys, update_columns), list(keys), "left"
    )
    should_update = _should_apply_change(version_column)
    updated = joined.withColumns(
        {column: _updated_value(column, should_update) for column in update_columns}
    )
    return updated.unionByName(inserts, allowMissingColumns=True).select(
        *target.columns
    )


def _merge_with_single_join(
    target: DataFrame,
    changes: DataFrame,
    update_columns: Sequence[str],
    version_column: str | None,
) -> DataFrame:
    insert_only = [
        column
        for column in changes.drop("id", *update_columns).columns
        if column in target.columns
    ]
    packed_changes = _pack_changes(changes, ["id"], [*update_columns, *insert_only])
    joined = target.withColumn("_stored", lit(True)).join(packed_changes, "id", "full")
    values = {
        column: _updated_value(column, _should_apply_change(version_column))
        for column in update_columns
    }
    values |= {
        column: _updated_value(column, isnull("_stored")) for column in insert_only
    }
    return joined.withColumns(values).select(*target.columns)


def _pack_changes(
    changes: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return changes.select(*keys, struct(*columns).alias("_change"))


def _should_apply_change(version_column: str | None) -> Column:
    has_change = isnotnull("_change")
    return (
        has_change
        & (
            isnull(version_column)
            | (col("_change")[version_column] > col(version_column))
        )
        if version_column
        else has_change
    )


def _updated_value(column: str, condition: Column) -> Column:
    return when(condition, col("_change")[column]).otherwise(col(column))
