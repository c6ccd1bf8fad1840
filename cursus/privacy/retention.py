"""Retention rules for feedback comments and author emails."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    trunc,
    when,
)

from cursus.functions.domain import (
    pseudonymised_author,
    count_or_zero,
    is_plaintext_email,
    may_be_pseudonym,
    pseudonym,
    session_is_active,
)
from cursus.model import FEEDBACK_KEY
from cursus.operators.groups import union_all
from cursus.sources.scratch import stage

# Retention periods in days, inclusive: a row that is exactly this old has not expired yet.
COMMENT_RETENTION_DAYS = 30
EMAIL_RETENTION_DAYS = 180


def older_than(days: int, today: date, column: str = "date_saisie") -> Column:
    """Match dates strictly more than `days` before `today`, in a form that allows Parquet predicate pushdown."""
    return col(column) < today - timedelta(days=days)


def comment_due(today: date) -> Column:
    """Match rows that still have a comment past its retention period."""
    return older_than(COMMENT_RETENTION_DAYS, today) & isnotnull("commentaire")


def email_due(today: date) -> Column:
    """Match rows that still have a plaintext email past its retention period."""
    return older_than(EMAIL_RETENTION_DAYS, today) & is_plaintext_email(
        "stagiaire_email"
    )


def scrub(
    feedbacks: DataFrame, purge_comment: Column, pseudonymise_email: Column
) -> DataFrame:
    """Null the comment and pseudonymise the email where their respective conditions are true."""
    return feedbacks.withColumns(
        {
            "commentaire": when(purge_comment, None).otherwise(col("commentaire")),
            "stagiaire_email": when(
                pseudonymise_email, pseudonym("stagiaire_email")
            ).otherwise(col("stagiaire_email")),
        }
    )


def apply_retention(feedbacks: DataFrame, today: date) -> DataFrame:
    """Apply both retention rules based on the entry date. The operation is idempotent."""
    return scrub(feedbacks, comment_due(today), email_due(today))


def find_pseudonym_collisions(
    feedbacks: DataFrame, today: date, **extra_aggregates: Column
) -> DataFrame:
    """Find keys where an expired email's pseudonym already exists for the same session and entry date.

    Collisions occur when an old export is reloaded after its rows were pseudonymised. Each key is returned with
    its plaintext row count (`nb_due`), its lowest plaintext and pseudonymised ids, and any extra aggregates
    over all its rows.

    Only dates with an expired email are checked, which is a single date in a nightly job. The list has at most
    one row per calendar day, so it is safe to broadcast.
    """
    is_plaintext = is_plaintext_email("stagiaire_email")
    due_dates = feedbacks.filter(email_due(today)).select("date_saisie").distinct()
    return (
        feedbacks.filter(
            older_than(EMAIL_RETENTION_DAYS, today)
            & (is_plaintext | may_be_pseudonym("stagiaire_email"))
        )
        .join(broadcast(due_dates), "date_saisie", "left_semi")
        .groupBy("session_id", "date_saisie", pseudonymised_author().alias("author"))
        .agg(
            count_if(is_plaintext).alias("nb_due"),
            F.min(when(is_plaintext, col("id"))).alias("clear_id"),
            F.min(when(~is_plaintext, col("id"))).alias("pseudonymised_id"),
            *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
        )
        .dropna(subset=["clear_id", "pseudonymised_id"])
    )


def merge_pseudonym_collisions(feedbacks: DataFrame, today: date) -> DataFrame:
    """Merge each colliding plaintext row into the pseudonymised row that its record should have updated.

    The target row keeps its id and load time, and takes the rating, comment and source file of the key's latest row.
    """
    update_columns = ("note_globale", "commentaire", "source_csv")
    join_keys = ["session_id", "date_saisie", "author"]
    latest_ids = find_pseudonym_collisions(
        feedbacks, today, newest_id=F.max("id")
    ).selectExpr("newest_id AS id", "author")
    updates = stage(
        feedbacks.join(stage(latest_ids), "id").select(
            *join_keys, struct(*update_columns).alias("newest")
        )
    )
    non_anonymous = feedbacks.dropna(subset="stagiaire_email")
    has_collision = isnotnull("newest")
    merged = (
        non_anonymous.withColumn("author", pseudonymised_author())
        .join(updates, join_keys, "left")
        .filter(~(has_collision & is_plaintext_email("stagiaire_email")))
        .withColumns(
            {
                name: when(has_collision, col("newest")[name]).otherwise(col(name))
                for name in update_columns
            }
        )
    )
    return union_all(
        feedbacks.filter(isnull("stagiaire_email")), merged.select(*feedbacks.columns)
    )


def preview_retention_by_month(feedbacks: DataFrame, today: date) -> DataFrame:
    """Dry-run retention, counting per entry month the rows it would change and the collisions that would block it."""
    month = trunc("date_saisie", "month").alias("month")
    due_counts = feedbacks.groupBy(month).agg(
        count("*").alias("nb_feedbacks"),
        count_if(comment_due(today)).alias("nb_comments_due"),
        count_if(email_due(today)).alias("nb_emails_due"),
        count_if(comment_due(today) | email_due(today)).alias("nb_rows_due"),
    )
    collision_counts = (
        find_pseudonym_collisions(feedbacks, today)
        .groupBy(month)
        .agg(F.sum("nb_due").alias("nb_collisions"))
    )
    return due_counts.join(collision_counts, "month", "left").withColumn(
        "nb_collisions", count_or_zero("nb_collisions")
    )


def with_session_overdue(
    feedbacks: DataFrame, sessions: DataFrame, today: date
) -> DataFrame:
    """Add `due`, true if the session ended more than `EMAIL_RETENTION_DAYS` ago. An unknown session is never due."""
    overdue = sessions.filter(
        older_than(EMAIL_RETENTION_DAYS, today, "date_fin")
    ).selectExpr("id AS session_id", "true AS due")
    return feedbacks.join(overdue, "session_id", "left").fillna({"due": False})


def mask_stale_emails(
    trainees: DataFrame, sessions: DataFrame, today: date
) -> DataFrame:
    """Null the email of every trainee whose session has ended or is unknown, and flag changed rows as `erased`."""
    active = sessions.filter(session_is_active(today)).selectExpr(
        "id AS session_id", "true AS active"
    )
    return trainees.join(active, "session_id", "left").withColumns(
        {
            "erased": isnull("active") & isnotnull("email"),
            "email": when(col("active"), col("email")),
        }
    )


def find_reload_conflicts(
    records: DataFrame, feedbacks: DataFrame, today: date
) -> DataFrame:
    """Count, per stored feedback, the incoming records that would restore its plaintext `email` or purged `comment`."""
    pseudonymised = records.filter(is_plaintext_email("stagiaire_email")).withColumn(
        "stagiaire_email", pseudonym("stagiaire_email")
    )
    conflict_checks = {
        "email": (pseudonymised, may_be_pseudonym("stagiaire_email")),
        "comment": (
            records.filter(comment_due(today)),
            older_than(COMMENT_RETENTION_DAYS, today) & isnull("commentaire"),
        ),
    }
    conflicts = (
        incoming.groupBy(*FEEDBACK_KEY)
        .agg(count("*").alias("nb_records"), F.max("run_id").alias("last_run_id"))
        .join(feedbacks.filter(is_scrubbed), list(FEEDBACK_KEY))
        .select(
            col("id").alias("feedback_id"),
            lit(kind).alias("kind"),
            "nb_records",
            "last_run_id",
        )
        for kind, (incoming, is_scrubbed) in conflict_checks.items()
    )
    return union_all(*conflicts)
