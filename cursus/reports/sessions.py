"""Enrolment and planning reports.

Trainees, feedback and contracts are always pre-aggregated to one row per session before being joined to sessions,
so even a heavily skewed session key contributes only one row to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, count_if, desc, month, when

from cursus.functions.domain import (
    amount_or_zero,
    contract_is_active,
    count_or_zero,
    course,
    is_plaintext_email,
    has_valid_rating,
    share,
    year_and_quarter,
)
from cursus.functions.text import normalise_text
from cursus.operators.groups import top_k_per_group
from cursus.operators.intervals import compute_daily_totals, find_overlapping_intervals

TOP_SESSIONS = 10
THIRD_QUARTER_MONTHS = (7, 9)


def with_child_aggregates(
    sessions: DataFrame, child_df: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add per-session aggregates from a child table. They are null for sessions with no child rows."""
    per_session = child_df.groupBy(col("session_id").alias("id"))
    return sessions.join(
        per_session.agg(*(expr.alias(name) for name, expr in aggregates.items())),
        "id",
        "left",
    )


def with_headcount(sessions: DataFrame, trainees: DataFrame) -> DataFrame:
    """Add `nb_stagiaires`, the session's number of enrolments."""
    headcounts = with_child_aggregates(sessions, trainees, nb_stagiaires=count("*"))
    return headcounts.withColumn("nb_stagiaires", count_or_zero("nb_stagiaires"))


def with_client_name(
    df: DataFrame, clients: DataFrame, how: str, output_column: str = "client"
) -> DataFrame:
    """Look up the client name by `client_id`. An inner join drops unmatched rows; a left join keeps them."""
    return df.join(
        clients.select(
            col("id").alias("client_id"), col("raison_sociale").alias(output_column)
        ),
        "client_id",
        how,
    )


def filter_third_quarter(sessions: DataFrame) -> DataFrame:
    """Keep sessions that start in July, August or September of any year."""
    return sessions.filter(month("date_debut").between(*THIRD_QUARTER_MONTHS))


def get_top_third_quarter_sessions(
    sessions: DataFrame, trainees: DataFrame, k: int = TOP_SESSIONS
) -> DataFrame:
    """Return the top `k` third-quarter sessions by descending headcount."""
    headcounts = with_headcount(filter_third_quarter(sessions), trainees)
    return (
        headcounts.select("code", "titre", "date_debut", "nb_stagiaires")
        .orderBy(*_headcount_desc_order())
        .limit(k)
    )


def get_top_sessions_by_quarter(
    sessions: DataFrame, trainees: DataFrame, k: int = TOP_SESSIONS
) -> DataFrame:
    """Return the top `k` sessions by headcount in each calendar quarter."""
    headcounts = with_headcount(sessions, trainees).select(
        "*", *year_and_quarter("date_debut")
    )
    ranked = top_k_per_group(
        headcounts, ["year", "quarter"], _headcount_desc_order(), k
    )
    return ranked.select(
        "year", "quarter", "row_no", "code", "titre", "date_debut", "nb_stagiaires"
    )


def headcount_by_title(
    sessions: DataFrame, clients: DataFrame, trainees: DataFrame
) -> DataFrame:
    """Count trainees by session title and client name, highest first. Clients with the same name are combined.

    The counts have low cardinality, so the sort key includes the names to spread ties across partitions.
    """
    return (
        with_client_name(with_headcount(sessions, trainees), clients, "inner")
        .groupBy("titre", "client")
        .agg(F.sum("nb_stagiaires").alias("nb_stagiaires"))
        .orderBy(desc("nb_stagiaires"), "titre", "client")
    )


def build_session_scorecard(
    clients: DataFrame,
    sessions: DataFrame,
    trainees: DataFrame,
    feedbacks: DataFrame,
    contracts: DataFrame,
) -> DataFrame:
    """Return one row per session with its client, fill rate, ratings and contract amounts."""
    report = with_headcount(sessions, trainees)
    report = with_child_aggregates(
        report,
        feedbacks.filter(has_valid_rating()),
        nb_ratings=count("*"),
        mean_rating=avg("note_globale"),
    )
    report = with_child_aggregates(
        report,
        contracts,
        nb_contrats=count("*"),
        montant_total_ht=F.sum("montant_ht"),
        montant_actif_ht=F.sum(when(contract_is_active(), col("montant_ht"))),
    )
    return with_client_name(report, clients, "left").select(
        col("id").alias("session_id"),
        "code",
        "client",
        "nb_stagiaires",
        share("nb_stagiaires", "places_max").alias("fill_rate"),
        count_or_zero("nb_ratings"),
        "mean_rating",
        count_or_zero("nb_contrats"),
        amount_or_zero("montant_total_ht"),
        amount_or_zero("montant_actif_ht"),
    )


def count_stored_rows_per_session(
    clients: DataFrame,
    sessions: DataFrame,
    trainees: DataFrame,
    feedbacks: DataFrame,
    contracts: DataFrame,
) -> DataFrame:
    """Count the rows stored for each session and how many still contain personal data."""
    trainee_aggs = {"nb_stagiaires": count("*"), "nb_trainee_emails": count("email")}
    feedback_aggs = {
        "nb_feedbacks": count("*"),
        "nb_comments": count("commentaire"),
        "nb_clear_emails": count_if(is_plaintext_email("stagiaire_email")),
    }
    report = with_child_aggregates(
        with_child_aggregates(sessions, trainees, **trainee_aggs),
        feedbacks,
        **feedback_aggs,
    )
    report = with_child_aggregates(
        report, contracts, nb_contrats=count("*"), montant_total_ht=F.sum("montant_ht")
    )
    return with_client_name(report, clients, "left").select(
        col("id").alias("session_id"),
        "code",
        "client",
        *map(count_or_zero, [*trainee_aggs, *feedback_aggs, "nb_contrats"]),
        amount_or_zero("montant_total_ht"),
    )


def fill_rates(sessions: DataFrame, trainees: DataFrame) -> DataFrame:
    """Compute capacity, enrolments and fill rate by course and start quarter."""
    headcount = col("nb_stagiaires")
    totals = (
        with_headcount(sessions, trainees)
        .groupBy(course(), *year_and_quarter("date_debut"))
        .agg(
            count("*").alias("nb_sessions"),
            F.sum("places_max").alias("nb_places"),
            F.sum(headcount).alias("nb_stagiaires"),
            count_if(headcount == 0).alias("nb_empty"),
            count_if(headcount > col("places_max")).alias("nb_overbooked"),
        )
    )
    fill_rate = share("nb_stagiaires", "nb_places").alias("fill_rate")
    return totals.select(
        "course",
        "year",
        "quarter",
        "nb_sessions",
        "nb_places",
        "nb_stagiaires",
        fill_rate,
        "nb_empty",
        "nb_overbooked",
    )


def aggregate_daily_sessions(sessions: DataFrame, trainees: DataFrame) -> DataFrame:
    """Count running and starting sessions by course and day, with total capacity and headcount."""
    intervals = with_headcount(_get_valid_date_ranges(sessions), trainees).select(
        course(), "start", "end", col("places_max").alias("nb_places"), "nb_stagiaires"
    )
    return compute_daily_totals(
        intervals, "course", ["nb_places", "nb_stagiaires"]
    ).withColumnRenamed("nb_open", "nb_sessions")


def find_double_bookings(trainees: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return bookings that overlap by at least one day with another booking for the same email address."""
    enrolments = trainees.filter(is_plaintext_email("email")).select(
        normalise_text("email").alias("address"), col("session_id").alias("id")
    )
    bookings = (
        enrolments.distinct()
        .join(_get_valid_date_ranges(sessions), "id")
        .select("address", "id", "start", "end")
    )
    return find_overlapping_intervals(bookings, "address").withColumnRenamed(
        "id", "session_id"
    )


def _get_valid_date_ranges(sessions: DataFrame) -> DataFrame:
    """Drop sessions that end before they start, as they never run, and rename the dates to `start` and `end`."""
    return sessions.filter("date_fin >= date_debut").withColumnsRenamed(
        {"date_debut": "start", "date_fin": "end"}
    )


def _headcount_desc_order() -> list[Column]:
    return [desc("nb_stagiaires"), desc("date_debut"), asc("code")]
