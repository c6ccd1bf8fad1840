"""Reports with one row per client id. Clients with the same name are not merged."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from cursus.functions.domain import (
    amount_or_zero,
    contract_is_active,
    count_or_zero,
    has_valid_rating,
    session_is_active,
    share,
)
from cursus.model import STATUS_ACTIVE, AMOUNT_TOTAL_TYPE, STATUS_SETTLED
from cursus.operators.components import connected_components
from cursus.operators.groups import with_group_aggregates
from cursus.operators.running import with_running_totals
from cursus.reports.contracts import aggregate_active_by_client
from cursus.reports.sessions import (
    with_client_name,
    with_headcount,
    with_child_aggregates,
)
from cursus.sources.scratch import stage


def build_client_overview(
    clients: DataFrame,
    sessions: DataFrame,
    trainees: DataFrame,
    feedbacks: DataFrame,
    contracts: DataFrame,
    today: date,
) -> DataFrame:
    """Summarise each client's hosted sessions, their mean rating and the contracts billed to the client."""
    session_stats = with_headcount(sessions, trainees)
    session_stats = with_child_aggregates(
        session_stats,
        feedbacks.filter(has_valid_rating()),
        ratings=count("*"),
        points=F.sum("note_globale"),
    )
    count_exprs = {
        "nb_sessions": count("*"),
        "nb_active_sessions": count_if(session_is_active(today)),
        "nb_stagiaires": F.sum("nb_stagiaires"),
        "trainee_hours": F.sum(col("nb_stagiaires") * col("duree_heures")),
    }
    training_totals = session_stats.groupBy("client_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        *(F.sum(name).alias(name) for name in ("ratings", "points")),
    )
    contract_stats = contracts.groupBy("client_id").agg(
        F.sum(when(contract_is_active(), col("montant_ht"))).alias("montant_actif_ht"),
        F.max("date_signature").alias("last_signature"),
    )
    return (
        clients.withColumnRenamed("id", "client_id")
        .join(training_totals, "client_id", "left")
        .join(contract_stats, "client_id", "left")
        .select(
            "client_id",
            "raison_sociale",
            *map(count_or_zero, count_exprs),
            share("points", "ratings").alias("mean_rating"),
            amount_or_zero("montant_actif_ht"),
            "last_signature",
        )
    )


def revenue_ranking(contracts: DataFrame, clients: DataFrame) -> DataFrame:
    """Rank paying clients by active and settled contract amount, with cumulative revenue. Ties share both values."""
    revenue_contracts = contracts.filter(
        col("statut").isin(STATUS_ACTIVE, STATUS_SETTLED)
    )
    totals = stage(
        revenue_contracts.groupBy("client_id").agg(
            F.sum("montant_ht").alias("montant_total_ht")
        )
    )
    total_col = col("montant_total_ht")
    tie_groups = totals.groupBy(total_col).agg(
        count("*").alias("nb_tied"), F.sum(total_col).alias("tied_ht")
    )
    ranks = with_running_totals(
        tie_groups.withColumn("order", -total_col),
        [],
        ["order"],
        nb_so_far="nb_tied",
        cumulative_ht="tied_ht",
    )
    grand_total = totals.agg(F.sum(total_col).cast("double")).scalar()
    return with_client_name(
        totals.join(ranks, "montant_total_ht"), clients, "left", "raison_sociale"
    ).select(
        "client_id",
        "raison_sociale",
        total_col,
        (col("nb_so_far") - col("nb_tied") + 1).alias("client_rank"),
        col("cumulative_ht").cast(AMOUNT_TOTAL_TYPE),
        try_divide(col("cumulative_ht").cast("double"), grand_total).alias(
            "cumulative_share"
        ),
    )


def billing_groups(
    clients: DataFrame, sessions: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Group clients by connected component of the payer-host graph, with each group's active contract amount."""
    session_hosts = sessions.selectExpr("id AS session_id", "client_id AS b")
    payer_host_pairs = contracts.selectExpr("client_id AS a", "session_id").join(
        session_hosts, "session_id"
    )
    edges = payer_host_pairs.select("a", "b").filter("a != b").distinct()
    for node_col in "ab":
        edges = edges.join(
            clients.select(col("id").alias(node_col)), node_col, "left_semi"
        )
    members = (
        clients.selectExpr("id AS client_id")
        .join(
            connected_components(edges).withColumnRenamed("node", "client_id"),
            "client_id",
            "left",
        )
        .join(aggregate_active_by_client(contracts), "client_id", "left")
        .select(
            "client_id",
            coalesce("component", "client_id").alias("group_id"),
            "montant_total_ht",
        )
    )
    return with_group_aggregates(
        stage(members),
        ["group_id"],
        spread_by=["client_id"],
        nb_clients=(count, lit(1)),
        group_actif_ht=(F.sum, col("montant_total_ht")),
    ).select("client_id", "group_id", "nb_clients", amount_or_zero("group_actif_ht"))
