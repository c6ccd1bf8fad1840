"""Helpers shared by the three loaders. Each run is loaded or refused atomically, and its outcome is logged."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from cursus.clock import Clock, timestamp_ntz_literal
from cursus.model import Table
from cursus.operators.constraints import first_violated_rule
from cursus.operators.groups import splittable_join
from cursus.operators.upsert import get_latest_per_key, upsert_by_id
from cursus.sources.warehouse import Step

LOADED = "loaded"

# Called with the run outcomes inside a load's step, to publish additional output together with the load.
PublishHook = Callable[[Step, DataFrame], None]


def nothing_more(step: Step, outcomes: DataFrame) -> None:
    """No-op `PublishHook` for a standalone load."""


def outcome(refusal_rules: Mapping[str, Column]) -> Column:
    """Return the first matching refusal reason, or `loaded` if none applies."""
    return coalesce(first_violated_rule(refusal_rules), lit(LOADED)).alias("outcome")


def is_loaded() -> Column:
    return col("outcome") == LOADED


def accepted_records(entries: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the valid records from runs that were not refused."""
    return splittable_join(
        entries.filter("valid"), outcomes.filter(~is_loaded()), ["run_id"], "left_anti"
    )


def build_run_metrics(**sum_columns: str) -> dict[str, Column]:
    """Build run log metrics: loaded and refused run counts, plus a sum over loaded runs for each `name=column`."""
    sums = {
        name: coalesce(F.sum(when(is_loaded(), col(column))), lit(0))
        for name, column in sum_columns.items()
    }
    return {
        "runs_loaded": count_if(is_loaded()),
        "runs_refused": count_if(~is_loaded()),
        **sums,
    }


def with_loaded_at(records: DataFrame, clock: Clock) -> DataFrame:
    """Add `loaded_at`, which precedes the run as a sort key and becomes `created_at` on insert."""
    return records.withColumn("loaded_at", timestamp_ntz_literal(clock.now))


def business_columns(table: Table) -> list[str]:
    """Return the columns that a later record may update."""
    return [column for column in table.columns if column not in ("id", "created_at")]


def merge_by_id(
    table: Table,
    stored: DataFrame,
    records: DataFrame,
    order_by: Sequence[str],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Upsert the latest timestamped record per id. `created_at` and `insert_only` columns are set only on insert."""
    columns = business_columns(table)
    changes = get_latest_per_key(
        records,
        ["id"],
        ["loaded_at", *order_by],
        columns,
        created_at=F.min("loaded_at"),
    )
    return upsert_by_id(
        stored, changes, [column for column in columns if column not in insert_only]
    )
