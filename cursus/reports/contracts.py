"""Contract reports. Amounts remain exact decimals throughout."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    isnull,
)

from cursus.functions.domain import (
    amount_or_zero,
    contract_is_active,
    count_or_zero,
    session_is_active,
    year_and_quarter,
)
from cursus.operators.constraints import find_rule_violations
from cursus.operators.groups import union_all
from cursus.reports.sessions import with_client_name


def aggregate_active_by_client(contracts: DataFrame) -> DataFrame:
    """Return the count and total amount of active contracts per paying `client_id`."""
    return (
        contracts.filter(contract_is_active())
        .groupBy("client_id")
        .agg(
            count("*").alias("nb_contrats_actifs"),
            F.sum("montant_ht").alias("montant_total_ht"),
        )
    )


def aggregate_active_by_client_name(
    contracts: DataFrame, clients: DataFrame
) -> DataFrame:
    """Aggregate active contracts by client name, highest count first. Clients with the same name are combined."""
    return (
        with_client_name(
            aggregate_active_by_client(contracts), clients, "inner", "raison_sociale"
        )
        .groupBy("raison_sociale")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("nb_contrats_actifs", "montant_total_ht")
            )
        )
        .withColumn("montant_total_ht", amount_or_zero("montant_total_ht"))
        .orderBy(desc("nb_contrats_actifs"), "raison_sociale")
    )


def compare_active_contracts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two results of `aggregate_active_by_client_name` with a full outer join on client name."""
    before = before.toDF("raison_sociale", "nb_before", "montant_before")
    after = after.toDF("raison_sociale", "nb_after", "montant_after")
    return before.join(after, "raison_sociale", "full").select(
        "raison_sociale",
        count_or_zero("nb_before"),
        amount_or_zero("montant_before"),
        count_or_zero("nb_after"),
        amount_or_zero("montant_after"),
    )


def amount_rollup(contracts: DataFrame) -> DataFrame:
    """Roll up counts and amounts by status, year and quarter. `level` is the number of keys a row is grouped by."""
    group_keys = ["statut", "year", "quarter"]
    return (
        contracts.select("*", *year_and_quarter("date_signature"))
        .rollup(*group_keys)
        .agg(
            (len(group_keys) - bit_count(grouping_id())).alias("level"),
            count("*").alias("nb_contrats"),
            count_distinct("client_id").alias("nb_clients"),
            F.sum("montant_ht").alias("montant_total_ht"),
        )
        .select("level", *group_keys, "nb_contrats", "nb_clients", "montant_total_ht")
    )


def reconcile(
    contracts: DataFrame, sessions: DataFrame, trainees: DataFrame, today: date
) -> DataFrame:
    """Reconcile contracts against their sessions, returning one row per discrepancy."""
    session_details = sessions.selectExpr(
        "id AS session_id", "client_id AS host_id", "date_debut", "date_fin"
    )
    rules = {
        "unknown_session": isnull("host_id"),
        "other_client": col("client_id") != col("host_id"),
        "signed_late": col("date_signature") > col("date_debut"),
        "active_after_end": contract_is_active() & ~session_is_active(today),
    }
    violations = find_rule_violations(
        contracts.join(session_details, "session_id", "left"), rules, "finding"
    )
    enrolled, contracted = (
        df.select("session_id").distinct() for df in (trainees, contracts)
    )
    uncontracted = session_details.join(enrolled, "session_id", "left_semi").join(
        contracted, "session_id", "left_anti"
    )
    return union_all(
        violations.selectExpr(
            "finding", "session_id", "id AS contract_id", "montant_ht"
        ),
        uncontracted.selectExpr("'no_contract' AS finding", "session_id"),
    )
