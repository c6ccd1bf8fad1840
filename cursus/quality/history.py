"""Reconstruct the change history of sessions and client names across runs, which upserts do not preserve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when

from cursus.model import SESSIONS
from cursus.operators.groups import union_all
from cursus.operators.running import with_previous_row, with_running_totals
from cursus.operators.upsert import get_latest_per_key
from cursus.plans.api_load import SESSION_ORDER
from cursus.plans.runs import business_columns


def build_session_change_log(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per accepted record and changed field. A new session produces a single row, for `id`."""

    def build_change(field: str) -> Column:
        old, new = col("previous")[field], col(field)
        return struct(
            lit(field).alias("field"),
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
        )

    fields = business_columns(SESSIONS)
    # Stored rows have a null `run_id`, so they sort before all incoming records.
    versions = union_all(
        records.select(*SESSION_ORDER, "id", *fields), stored.select("id", *fields)
    )
    changes = when(isnull("previous"), array(build_change("id"))).otherwise(
        array(*map(build_change, fields))
    )
    return (
        with_previous_row(versions, ["id"], SESSION_ORDER, ["id", *fields])
        .dropna(subset="run_id")
        .select(*SESSION_ORDER, col("id").alias("session_id"), inline(changes))
        .filter("old_value IS DISTINCT FROM new_value")
    )


def build_client_name_history(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of client names, with each version's number and its start and end runs."""
    incoming_names = records.withColumnRenamed(
        "client_raison_sociale", "raison_sociale"
    )
    latest_per_run = get_latest_per_key(
        incoming_names, ["client_id", "run_id"], ["position"], ["raison_sociale"]
    )
    names = union_all(
        latest_per_run, stored.selectExpr("id AS client_id", "raison_sociale")
    )
    name_changes = (
        with_previous_row(names, ["client_id"], ["run_id"], ["raison_sociale"])
        .filter("previous.raison_sociale IS DISTINCT FROM raison_sociale")
        .selectExpr("client_id", "raison_sociale", "run_id AS from_run_id", "1 AS one")
    )
    versions = with_running_totals(
        name_changes, ["client_id"], ["from_run_id"], version="one"
    )
    end_runs = versions.selectExpr(
        "client_id", "version - 1 AS version", "from_run_id AS to_run_id"
    )
    return versions.join(end_runs, ["client_id", "version"], "left").select(
        "client_id",
        col("version").cast("int"),
        "raison_sociale",
        "from_run_id",
        "to_run_id",
    )
