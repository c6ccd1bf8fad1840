"""Retention jobs that remove personal data from the stored tables. Each runs as one step and records its counts."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from cursus.clock import Clock
from cursus.functions.domain import is_plaintext_email
from cursus.model import CONTRACTS, FEEDBACKS, SESSIONS, TRAINEES
from cursus.operators.groups import union_all
from cursus.privacy import comments, retention
from cursus.sources.scratch import stage
from cursus.sources.warehouse import REFUSED, RewriteScope, Step, StepRecord, Warehouse

STEP = "retention"
COLLISIONS = "retention_collisions"
DELETION_LOG = "deletion_log"
COMMENT_REASONS = "comment_reasons"

# Tokens that store the as-of date each rule was last applied with.
COMMENTS_PURGED = "comments_purged_as_of"
EMAILS_PSEUDONYMISED = "emails_pseudonymised_as_of"

EXPIRY_YEARS = 5


def enforce_retention(
    warehouse: Warehouse, clock: Clock, token: str | None = None
) -> StepRecord:
    """Purge comments and pseudonymise emails that are past their retention periods.

    If pseudonymising would create a duplicate natural key, the step is refused: it writes the collisions and
    leaves the table unchanged, including its comments.
    """
    comment_due = retention.comment_due(clock.today)
    email_due = retention.email_due(clock.today)
    scope = warehouse.around(
        FEEDBACKS, warehouse.read(FEEDBACKS).filter(comment_due | email_due)
    )
    with warehouse.step(STEP, token) as step:
        step.write(
            COLLISIONS,
            retention.find_pseudonym_collisions(scope.rows, clock.today).drop("author"),
            collisions=count("*"),
        )
        if step.figures["collisions"]:
            step.outcome = REFUSED
        else:
            _write_scrubbed(step, scope, comment_due, email_due)
            _record_retention_dates(step, clock, COMMENTS_PURGED, EMAILS_PSEUDONYMISED)
    return warehouse.last_step


def repair_and_enforce_retention(warehouse: Warehouse, clock: Clock) -> StepRecord:
    """Recover from a refused retention step by merging the colliding rows and applying retention in one step."""
    comment_due = retention.comment_due(clock.today)
    email_due = retention.email_due(clock.today)
    scope = warehouse.around(
        FEEDBACKS, warehouse.read(FEEDBACKS).filter(comment_due | email_due)
    )
    with warehouse.step("repair_retention") as step:
        _write_scrubbed(
            step,
            replace(
                scope,
                rows=retention.merge_pseudonym_collisions(scope.rows, clock.today),
            ),
            comment_due,
            email_due,
        )
        _record_retention_dates(step, clock, COMMENTS_PURGED, EMAILS_PSEUDONYMISED)
    return warehouse.last_step


def purge_old_comments(warehouse: Warehouse, clock: Clock) -> StepRecord:
    """Apply only the comment retention rule. No key column changes, so the step is never refused."""
    comment_due = retention.comment_due(clock.today)
    scope = warehouse.around(FEEDBACKS, warehouse.read(FEEDBACKS).filter(comment_due))
    with warehouse.step("purge_comments") as step:
        _write_scrubbed(step, scope, comment_due, lit(False))
        _record_retention_dates(step, clock, COMMENTS_PURGED)
    return warehouse.last_step


def apply_last_retention(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Scrub incoming records as of the last retention dates, so they match stored rows and restore no personal data."""
    rules = (
        (retention.comment_due, COMMENTS_PURGED),
        (retention.email_due, EMAILS_PSEUDONYMISED),
    )
    conditions = (
        (
            rule(date.fromisoformat(as_of))
            if (as_of := warehouse.token(name))
            else lit(False)
        )
        for rule, name in rules
    )
    return retention.scrub(records, *conditions)


def enforce_retention_by_session_end(warehouse: Warehouse, clock: Clock) -> DataFrame:
    """Scrub feedback by session end date, regardless of entry date. Return all rows with a `due` flag."""
    feedbacks = retention.with_session_overdue(
        *warehouse.read_all(FEEDBACKS, SESSIONS), clock.today
    )
    comment_due = col("due") & isnotnull("commentaire")
    email_due = col("due") & is_plaintext_email("stagiaire_email")
    with warehouse.step("retention_by_session_end") as step:
        return _write_scrubbed(
            step, RewriteScope(FEEDBACKS, feedbacks), comment_due, email_due
        )


def purge_identifying(warehouse: Warehouse, clock: Clock) -> DataFrame:
    """Purge only expired comments that identify a person. Return the rows that had a comment, with their `reason`."""
    should_purge = isnotnull("reason") & retention.comment_due(clock.today)
    reason_counts = {
        reason: count_if(col("reason") == reason)
        for reason in (comments.MANAGER, comments.FIRST_NAME)
    }
    with warehouse.step("purge_identifying_comments") as step:
        feedbacks = comments.with_identifying_reason(
            *warehouse.read_all(FEEDBACKS, TRAINEES)
        )
        reasons = step.write(
            COMMENT_REASONS,
            feedbacks.dropna(subset="commentaire").select("id", "reason"),
            **reason_counts,
        )
        _write_scrubbed(
            step, RewriteScope(FEEDBACKS, feedbacks), should_purge, lit(False)
        )
    return reasons.join(warehouse.read(FEEDBACKS), "id")


def erase_stale_emails(warehouse: Warehouse, clock: Clock) -> DataFrame:
    """Null the email of every trainee whose session has ended or is unknown. Return all rows with an `erased` flag."""
    masked = retention.mask_stale_emails(
        *warehouse.read_all(TRAINEES, SESSIONS), clock.today
    )
    with warehouse.step("erase_stale_emails") as step:
        step.write(TRAINEES, masked, emails_erased=count_if("erased"))
    return masked


def expire_sessions(warehouse: Warehouse, clock: Clock) -> DataFrame:
    """Cascade-delete expired sessions with no contract signed since the cutoff. Return the deletion log."""
    cutoff = clock.years_ago(EXPIRY_YEARS)
    tables = {
        table: warehouse.read(table)
        for table in (SESSIONS, TRAINEES, FEEDBACKS, CONTRACTS)
    }
    tables[SESSIONS] = tables[SESSIONS].withColumn("session_id", col("id"))
    ended = tables[SESSIONS].filter(col("date_fin") < cutoff).select("session_id")
    renewed = (
        tables[CONTRACTS]
        .filter(col("date_signature") >= cutoff)
        .select("session_id")
        .distinct()
    )
    expired = stage(ended.join(renewed, "session_id", "left_anti"))
    deleted = (
        df.join(expired, "session_id", "left_semi").select(
            lit(table.name).alias("table_name"), "id", "session_id"
        )
        for table, df in tables.items()
    )
    retained = {
        table: df.join(expired, "session_id", "left_anti")
        for table, df in tables.items()
    }
    with warehouse.step("expire_sessions") as step:
        step.write_all(retained)
        return step.write(DELETION_LOG, union_all(*deleted), rows_deleted=count("*"))


def _record_retention_dates(step: Step, clock: Clock, *token_names: str) -> None:
    step.tokens |= {
        name: max(str(clock.today), step.warehouse.token(name) or "")
        for name in token_names
    }


def _write_scrubbed(
    step: Step,
    scope: RewriteScope,
    comment_due: Column,
    email_due: Column,
    **metrics: Column,
) -> DataFrame:
    flagged = scope.rows.withColumns({"purged": comment_due, "hidden": email_due})
    scrubbed = retention.scrub(flagged, col("purged"), col("hidden"))
    metrics |= {
        "comments_purged": count_if("purged"),
        "emails_pseudonymised": count_if("hidden"),
    }
    step.replace(scope, scrubbed, **metrics)
    return scrubbed
