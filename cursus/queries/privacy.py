"""Jobs for data retention, data minimisation and privacy requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cursus.clock import SNAPSHOT_CLOCK, Clock
from cursus.model import (
    FEEDBACK_FILES,
    FEEDBACKS,
    PRIVACY_REQUESTS,
    SESSIONS,
    TRAINEE_PAGES,
    TRAINEES,
)
from cursus.plans import expiry, redaction, requests, retention
from cursus.plans.feedback_load import CsvRuns
from cursus.privacy import minimisation, people
from cursus.privacy.retention import preview_retention_by_month, find_reload_conflicts
from cursus.sources.feeds import parse_feedback_entries
from cursus.sources.landing import read_api_files, read_landed
from cursus.sources.scratch import stage
from cursus.sources.warehouse import Warehouse, read_tables, single_step


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Atomically purge comments after 30 days and pseudonymise emails after 180. Return the feedbacks table."""
    warehouse = Warehouse.for_job(spark, data_dir, output)
    retention.enforce_retention(warehouse, clock)
    return warehouse.read(FEEDBACKS)


def purge_comments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Purge comments after 30 days and return the feedbacks. Emails are unchanged, so key collisions cannot occur."""
    warehouse = Warehouse.for_job(spark, data_dir, output)
    retention.purge_old_comments(warehouse, clock)
    return warehouse.read(FEEDBACKS)


def repair_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Merge reloaded duplicates that block retention, then apply retention and return the feedbacks table."""
    warehouse = Warehouse.for_job(spark, data_dir, output)
    retention.repair_and_enforce_retention(warehouse, clock)
    return warehouse.read(FEEDBACKS)


def retention_counts(
    spark: SparkSession, data_dir: str, *, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Preview, by entry month, what retention would remove and whether a key collision would block it."""
    return preview_retention_by_month(
        *read_tables(spark, data_dir, FEEDBACKS), clock.today
    )


def retention_by_session_end(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Purge and pseudonymise feedback 180 days after its session ends, and flag the rows that were due."""
    feedbacks = retention.enforce_retention_by_session_end(
        Warehouse.for_job(spark, data_dir, output), clock
    )
    return feedbacks.select("id", "session_id", "stagiaire_email", "commentaire", "due")


def purge_identifying_comments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """After 30 days, purge only the comments that mention a manager or a fellow trainee's first name."""
    feedbacks = retention.purge_identifying(
        Warehouse.for_job(spark, data_dir, output), clock
    )
    return feedbacks.select("id", "reason", "commentaire")


def expire_after_five_years(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Delete sessions that ended over five years ago, cascading to child rows, and return the deletion log."""
    return retention.expire_sessions(Warehouse.for_job(spark, data_dir, output), clock)


def mask_stale_emails(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Erase the stored emails of trainees whose session is no longer active, and flag the affected rows."""
    trainees = retention.erase_stale_emails(
        Warehouse.for_job(spark, data_dir, output), clock
    )
    return trainees.select("id", "session_id", "email", "erased")


def reload_retention_conflicts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Write the feedbacks for which pending exports would restore an email or comment removed by retention."""
    files = read_landed(spark, data_dir, FEEDBACK_FILES)
    sessions, feedbacks = read_tables(spark, data_dir, SESSIONS, FEEDBACKS)
    with single_step(spark, data_dir, output, "find_reload_conflicts") as step:
        records = CsvRuns.assess(
            files, stage(parse_feedback_entries(files)), sessions
        ).accepted()
        return step.write(
            "reload_conflicts", find_reload_conflicts(records, feedbacks, clock.today)
        )


def stage_trainee_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Apply data minimisation to valid trainee records and write them with their lineage."""
    responses, pages = read_api_files(spark, data_dir)
    with single_step(spark, data_dir, output, "stage_trainee_records") as step:
        return step.write(
            "trainee_records",
            minimisation.minimised_trainee_records(pages, responses, clock.today),
        )


def forbidden_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields outside the allow-list that the trainee API still sends, omitting their values."""
    return minimisation.forbidden_fields(read_landed(spark, data_dir, TRAINEE_PAGES))


def personal_data_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each email address to the stored rows that contain it in plaintext or pseudonymised form."""
    return people.build_email_index(*read_tables(spark, data_dir, TRAINEES, FEEDBACKS))


def trainee_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group enrolments by person, resolving identities across changes of name, email and employer."""
    return people.resolve_identities(*read_tables(spark, data_dir, TRAINEES, SESSIONS))


def erase_data_subject(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Process requests to erase or export all of a data subject's stored data, and return the matched rows.

    Requests are read from `privacy_requests.parquet` in `requests_dir`, which defaults to `data_dir`.
    """
    [privacy_requests] = read_tables(spark, requests_dir or data_dir, PRIVACY_REQUESTS)
    return requests.process_privacy_requests(
        Warehouse.for_job(spark, data_dir, output), privacy_requests
    )


def redact_landing_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Write loadable trainee pages and exports with forbidden or expired values redacted. Return counts per file."""
    warehouse = Warehouse.for_job(spark, data_dir, output)
    if not warehouse.base:
        raise ValueError("The redacted copies need a folder of their own")
    exports = read_landed(spark, data_dir, FEEDBACK_FILES)
    return redaction.redact(
        warehouse, *read_api_files(spark, data_dir), exports, clock.today
    )


def list_expired_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List job output directories that no current table references. They may still hold data removed by retention."""
    return spark.createDataFrame(
        expiry.find_expired_versions(Warehouse(spark, data_dir)),
        expiry.EXPIRED_VERSIONS_SCHEMA,
    )
