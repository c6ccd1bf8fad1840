"""Table constraint checks, since Parquet enforces no constraints. Each check returns the violating rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull, when

from cursus.operators.groups import splittable_join
from cursus.sources.scratch import stage

OrphanFinder = Callable[[DataFrame, str, DataFrame], DataFrame]


def orphans(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Return the rows whose foreign key `column` matches no `id` in `parents`."""
    return splittable_join(
        rows, parents.select(col("id").alias(column)), [column], "left_anti"
    )


def find_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key. Keys that contain a null are never considered duplicates.

    The duplicate keys are usually few, so staging them avoids shuffling the table a second time.
    """
    duplicate_keys = (
        rows.dropna(subset=list(keys)).groupBy(*keys).count().filter("count > 1")
    )
    return rows.join(stage(duplicate_keys), list(keys), "left_semi")


def find_rule_violations(
    rows: DataFrame, rules: Mapping[str, Column], rule_column: str
) -> DataFrame:
    """Return one row per input row and rule whose condition is true, named in `rule_column`, in a single pass."""
    violations = array(*(when(condition, rule) for rule, condition in rules.items()))
    return rows.withColumn(rule_column, explode(violations)).filter(
        isnotnull(rule_column)
    )


def first_violated_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose condition is true, or null if there is none."""
    return coalesce(*(when(condition, rule) for rule, condition in rules.items()))
