"""Preview the impact of pending files on the stored tables without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit

from cursus.functions.domain import amount_or_zero, count_or_zero
from cursus.operators.constraints import orphans
from cursus.operators.groups import union_all
from cursus.operators.upsert import get_latest_per_key
from cursus.plans.api_load import ApiRuns, find_sessions_missing_from_run
from cursus.plans.contract_load import CONTRACT_ORDER
from cursus.sources.scratch import stage, stage_all


def find_missing_parents(
    sessions: DataFrame,
    trainees: DataFrame,
    feedbacks: DataFrame,
    contracts: DataFrame,
    stored_sessions: DataFrame,
    stored_clients: DataFrame,
) -> DataFrame:
    """Find orphaned foreign keys in the four feeds' entries, with one row per relation, run and missing id.

    `pending` is true if an API run lists that session or client, so loading it first would resolve the reference.
    """
    sessions, trainees, feedbacks, contracts = stage_all(
        sessions.select("run_id", "valid", "id", "client_id"),
        trainees.select("run_id", "valid", "page_no", "session_id"),
        feedbacks.select("run_id", "valid", "session_id"),
        contracts.select("run_id", "valid", "session_id", "client_id"),
    )
    stored_parents = {"session_id": stored_sessions, "client_id": stored_clients}
    incoming_parents = sessions.filter("valid").withColumnRenamed("id", "session_id")

    def count_references(entries: DataFrame, foreign_key: str) -> DataFrame:
        return (
            entries.filter("valid")
            .groupBy("run_id", foreign_key)
            .agg(F.count("*").alias("nb_records"))
        )

    def find_orphaned_keys(
        child: str, foreign_key: str, references: DataFrame
    ) -> DataFrame:
        pending = incoming_parents.select(
            foreign_key, lit(True).alias("pending")
        ).distinct()
        return (
            orphans(references, foreign_key, stored_parents[foreign_key])
            .join(pending, foreign_key, "left")
            .select(
                lit(f"{child}.{foreign_key}").alias("relation"),
                "run_id",
                col(foreign_key).alias("missing_id"),
                "nb_records",
                isnotnull("pending").alias("pending"),
            )
        )

    return union_all(
        find_orphaned_keys(
            "stagiaires",
            "session_id",
            find_sessions_missing_from_run(trainees, sessions),
        ),
        find_orphaned_keys(
            "feedbacks", "session_id", count_references(feedbacks, "session_id")
        ),
        find_orphaned_keys(
            "contrats", "session_id", count_references(contracts, "session_id")
        ),
        find_orphaned_keys(
            "contrats", "client_id", count_references(contracts, "client_id")
        ),
    )


def summarise_status_transitions(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Summarise accepted records' net effect by old and new contract status. A null old status means a new contract."""
    after = get_latest_per_key(
        records, ["id"], CONTRACT_ORDER, ["statut", "montant_ht"]
    ).toDF("id", "new_statut", "new_amount")
    before = stored.selectExpr("id", "statut AS old_statut", "montant_ht AS old_amount")
    return (
        after.join(before, "id", "left")
        .groupBy("old_statut", "new_statut")
        .agg(
            F.count("*").alias("nb_contrats"),
            count_if(col("old_amount") != col("new_amount")).alias("nb_repriced"),
            F.sum("old_amount").alias("montant_before"),
            F.sum("new_amount").alias("montant_after"),
        )
        .withColumn("montant_before", amount_or_zero("montant_before"))
    )


def roster_differences(runs: ApiRuns, stored_trainees: DataFrame) -> DataFrame:
    """Compare each listed session's latest accepted roster with the stored one. Loads never delete unlisted trainees."""
    latest_runs = stage(
        runs.accepted_sessions()
        .groupBy(col("id").alias("session_id"))
        .agg(F.max("run_id").alias("run_id"))
    )
    enrolments = get_latest_per_key(
        runs.accepted_trainees(),
        ["run_id", "id"],
        ["page_no", "position"],
        ["session_id"],
    )
    roster_entries = union_all(
        enrolments.join(latest_runs, ["session_id", "run_id"], "left_semi").selectExpr(
            "session_id", "id", "true AS listed"
        ),
        stored_trainees.join(latest_runs, "session_id", "left_semi").selectExpr(
            "session_id", "id", "true AS stored"
        ),
    )
    counts = {
        "nb_listed": F.count("listed"),
        "nb_stored": F.count("stored"),
        "nb_unlisted": count_if(isnull("listed")),
        "nb_new": count_if(isnull("stored")),
    }
    roster_stats = (
        roster_entries.groupBy("session_id", "id")
        .agg(F.max("listed").alias("listed"), F.max("stored").alias("stored"))
        .groupBy("session_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    return latest_runs.join(roster_stats, "session_id", "left").select(
        "session_id", "run_id", *map(count_or_zero, counts)
    )
