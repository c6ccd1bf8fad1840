"""Data quality checks for landing files (pre-load) and stored tables (post-load)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cursus.functions.text import normalise_text
from cursus.model import (
    CLIENTS,
    CONTRACT_FILES,
    CONTRACTS,
    FEEDBACK_FILES,
    FEEDBACKS,
    SESSION_RESPONSES,
    SESSIONS,
    TRAINEE_PAGES,
    TRAINEES,
)
from cursus.operators.similarity import find_pairs_within_one_edit
from cursus.plans import feedback_load
from cursus.plans.api_load import (
    ApiRuns,
    find_session_code_conflicts,
    derive_new_client_sirets,
)
from cursus.plans.contract_load import validate_contract_runs
from cursus.plans.runs import accepted_records
from cursus.quality import audit, cursors, history, incoming
from cursus.sources import feeds
from cursus.sources.json_records import list_validation_errors
from cursus.sources.landing import read_api_files, read_landed
from cursus.sources.scratch import stage
from cursus.sources.warehouse import Warehouse, read_tables, single_step


def scan_feedback_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all CSV export records as raw text, with their source file and record number."""
    records = feeds.parse_raw_feedback_entries(
        read_landed(spark, data_dir, FEEDBACK_FILES)
    ).dropna(subset="record_no")
    return records.select(
        *feedback_load.RECORD_ORDER, "nb_fields", *feeds.FEEDBACK_COLUMNS
    )


def scan_json_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse session responses into typed records, each with its position and a validity flag."""
    return _select_records(
        feeds.parse_session_entries(read_landed(spark, data_dir, SESSION_RESPONSES))
    )


def scan_paged_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's trainee pages up to the final page into ids and validity flags, dropping personal fields."""
    entries = feeds.parse_non_stale_trainee_entries(
        read_landed(spark, data_dir, TRAINEE_PAGES)
    )
    return _select_records(entries).drop("final", *feeds.PERSONAL_TRAINEE_FIELDS)


def scan_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse contract files into typed records, each with its position and a validity flag."""
    return _select_records(
        feeds.parse_contract_entries(read_landed(spark, data_dir, CONTRACT_FILES))
    )


def validate_feedbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all CSV records, cast and trimmed as in a load, with any validation errors."""
    records = feeds.parse_feedback_entries(
        read_landed(spark, data_dir, FEEDBACK_FILES)
    ).dropna(subset="record_no")
    return records.select(
        *feedback_load.RECORD_ORDER, *feeds.FEEDBACK_COLUMNS, "errors"
    )


def validate_sessions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write validation errors in session responses by record and field, omitting field values."""
    with single_step(spark, data_dir, output, "validate_sessions") as step:
        entries = feeds.parse_session_entries(
            read_landed(spark, data_dir, SESSION_RESPONSES)
        )
        return step.write(
            "session_faults", list_validation_errors(entries, SESSION_RESPONSES.key)
        )


def validate_stagiaires(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write validation errors in non-stale trainee pages by record and field, omitting field values."""
    with single_step(spark, data_dir, output, "validate_trainees") as step:
        entries = feeds.parse_non_stale_trainee_entries(
            read_landed(spark, data_dir, TRAINEE_PAGES)
        )
        return step.write(
            "trainee_faults", list_validation_errors(entries, TRAINEE_PAGES.key)
        )


def validate_contrats(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write validation errors in contract files by record and field, omitting field values."""
    with single_step(spark, data_dir, output, "validate_contracts") as step:
        entries = feeds.parse_contract_entries(
            read_landed(spark, data_dir, CONTRACT_FILES)
        )
        return step.write(
            "contract_faults", list_validation_errors(entries, CONTRACT_FILES.key)
        )


def feedback_rejects(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the CSV records that a load would reject, with their validation errors but no field values."""
    with single_step(spark, data_dir, output, "validate_feedbacks") as step:
        entries = feeds.parse_feedback_entries(
            read_landed(spark, data_dir, FEEDBACK_FILES)
        )
        return step.write(feedback_load.REJECTS, feedback_load.rejects(entries))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming records that reference missing sessions or clients, and flag those an API run would resolve."""
    responses, pages = read_api_files(spark, data_dir)
    return incoming.find_missing_parents(
        feeds.parse_session_entries(responses),
        feeds.parse_non_stale_trainee_entries(pages),
        feeds.parse_feedback_entries(read_landed(spark, data_dir, FEEDBACK_FILES)),
        feeds.parse_contract_entries(read_landed(spark, data_dir, CONTRACT_FILES)),
        *read_tables(spark, data_dir, SESSIONS, CLIENTS),
    )


def check_session_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming session records whose code conflicts with another session's."""
    entries = feeds.parse_session_entries(
        read_landed(spark, data_dir, SESSION_RESPONSES)
    )
    return find_session_code_conflicts(
        stage(entries.select("run_id", "position", "valid", "id", "code")),
        *read_tables(spark, data_dir, SESSIONS),
    )


def check_client_sirets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each new client's SIRET (company number) and flag those that are too long or already in use."""
    entries = feeds.parse_session_entries(
        read_landed(spark, data_dir, SESSION_RESPONSES)
    )
    return derive_new_client_sirets(entries, *read_tables(spark, data_dir, CLIENTS))


def follow_cursor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cursor hops from each run's first trainee page to every page, to detect missing and orphaned pages."""
    return cursors.cursor_hops(read_landed(spark, data_dir, TRAINEE_PAGES))


def api_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each API run's outcome and the number of clients, sessions and trainees it would write."""
    return _read_api_runs(spark, data_dir).log()


def feedback_file_counts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the number of records read, skipped, to insert and to update for each CSV export."""
    files = read_landed(spark, data_dir, FEEDBACK_FILES)
    sessions, feedbacks = read_tables(spark, data_dir, SESSIONS, FEEDBACKS)
    with single_step(spark, data_dir, output, "count_feedback_files") as step:
        runs = feedback_load.CsvRuns.assess(
            files,
            stage(feeds.parse_feedback_entries(files).drop("commentaire")),
            sessions,
        )
        return step.write("feedback_file_counts", runs.file_effects(feedbacks))


def contract_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract count and amount for each status transition that the contract load would apply."""
    clients, sessions, contracts = read_tables(
        spark, data_dir, CLIENTS, SESSIONS, CONTRACTS
    )
    entries = stage(
        feeds.parse_contract_entries(read_landed(spark, data_dir, CONTRACT_FILES)).drop(
            "faults"
        )
    )
    outcomes = stage(validate_contract_runs(entries, clients, sessions))
    return incoming.summarise_status_transitions(
        accepted_records(entries, outcomes), contracts
    )


def roster_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each session's stored trainees with its latest API roster, reporting those missing on either side."""
    return incoming.roster_differences(
        _read_api_runs(spark, data_dir), *read_tables(spark, data_dir, TRAINEES)
    )


def session_change_log(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a field-level change log for the session records in valid API runs."""
    with single_step(spark, data_dir, output, "log_session_changes") as step:
        records = _read_api_runs(spark, data_dir).accepted_sessions()
        return step.write(
            "session_changes",
            history.build_session_change_log(
                records, *read_tables(spark, data_dir, SESSIONS)
            ),
        )


def client_name_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each client's name history, with the range of runs over which each name was valid."""
    with single_step(spark, data_dir, output, "log_client_names") as step:
        records = _read_api_runs(spark, data_dir).accepted_sessions()
        return step.write(
            "client_names",
            history.build_client_name_history(
                records, *read_tables(spark, data_dir, CLIENTS)
            ),
        )


def audit_stored_tables(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Check foreign keys and business rules, write the ids of failing rows and return one row per check."""
    return audit.run_checks(
        Warehouse.for_job(spark, data_dir, output),
        "audit",
        audit.parent_checks,
        audit.business_checks,
    )


def check_not_null(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Check the NOT NULL constraints of the stored tables and return one row per required column."""
    return audit.run_checks(
        Warehouse.for_job(spark, data_dir, output), "not_null", audit.required_checks
    )


def check_unique(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Check the primary and unique keys of the stored tables and return one row per key."""
    return audit.run_checks(
        Warehouse.for_job(spark, data_dir, output), "unique", audit.unique_checks
    )


def check_type_limits(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Check stored strings against the declared lengths a database would enforce, and return one row per column."""
    return audit.run_checks(
        Warehouse.for_job(spark, data_dir, output), "length", audit.length_checks
    )


def drop_reloaded_anonymous_feedbacks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rewrite the feedbacks table without the anonymous duplicates created by reloads, and return the duplicates."""
    warehouse = Warehouse.for_job(spark, data_dir, output)
    feedbacks = warehouse.read(FEEDBACKS)
    with warehouse.step("drop_reloaded_anonymous_feedbacks") as step:
        duplicates = step.write(
            "dropped_copies",
            audit.find_anonymous_duplicates(feedbacks),
            rows_dropped=count("*"),
        )
        step.write(FEEDBACKS, feedbacks.join(duplicates, "id", "left_anti"))
    return duplicates


def similar_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of clients whose trimmed, lowercased names have an edit distance of at most one."""
    [clients] = read_tables(spark, data_dir, CLIENTS)
    return find_pairs_within_one_edit(
        clients.select("id", normalise_text("raison_sociale").alias("text")).dropna()
    )


def _read_api_runs(spark: SparkSession, data_dir: str) -> ApiRuns:
    return ApiRuns.from_files(
        *read_api_files(spark, data_dir), *read_tables(spark, data_dir, SESSIONS)
    )


def _select_records(entries: DataFrame) -> DataFrame:
    return entries.filter("position > 0").drop("received_at", "readable", "faults")
