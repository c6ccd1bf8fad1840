"""Streaming loads.

These jobs write to the stored tables, so reports and retention treat streamed rows like any others. A state table
tracks the `version` of the record last applied for each key. A late-arriving file therefore never overwrites newer
data, and the result does not depend on arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    when,
)

from cursus.clock import Clock
from cursus.model import CLIENTS, CONTRACTS, FEEDBACK_KEY, FEEDBACKS, SESSIONS, TRAINEES
from cursus.operators.constraints import first_violated_rule, orphans
from cursus.operators.groups import splittable_join, union_all
from cursus.operators.upsert import get_latest_per_key, upsert_by_id
from cursus.plans.api_load import TRAINEE_ORDER
from cursus.plans.contract_load import (
    CONTRACT_ORDER,
    validate_contract_runs,
    merge_contracts,
)
from cursus.plans.feedback_load import (
    RECORD_ORDER,
    get_max_id,
    merge_feedbacks,
    assign_ids,
)
from cursus.plans.retention import apply_last_retention
from cursus.plans.runs import accepted_records, is_loaded, with_loaded_at
from cursus.sources.feeds import (
    parse_contract_entries,
    parse_feedback_entries,
    parse_session_entries,
    parse_trainee_entries,
)
from cursus.sources.layout import partition_by_month, partition_by_range
from cursus.sources.scratch import run_concurrently, stage
from cursus.sources.warehouse import Step, Warehouse, create_empty_df
from cursus.streaming.live_table import LiveTable
from cursus.streaming.runner import run_foreach_batch

FEEDBACK_QUARANTINE = "feedback_quarantine"
CONTRACT_QUARANTINE = "contract_quarantine"
VERSION = "version"
MAX_ID_BEFORE_STREAM = "highest_feedback_id_before_stream"

_FEEDBACK_VERSION_SCHEMA = "date_saisie date, digest string, version struct<run_id: bigint, file_name: string, record_no: int>"
_CONTRACT_VERSION_SCHEMA = "id bigint, version struct<run_id: bigint, position: int>"
_SEEN_SESSION_SCHEMA = "session_id bigint, session_seen_at timestamp_ntz"
_HELD_CONTRACT_SCHEMA = (
    "run_id bigint, position int, contract_id bigint, session_id bigint, "
    "session_seen_at timestamp_ntz, released_at timestamp_ntz, received_at timestamp_ntz"
)


def run_feedback_stream(
    warehouse: Warehouse, files: DataFrame, clock: Clock, interval: str | None = None
) -> DataFrame:
    """Upsert streamed feedback. Records that cannot be applied are quarantined; a run is never rejected.

    The rules of the latest retention run are applied to incoming records. Return the feedback table, with
    `stored_id` set on rows that existed before the stream started.
    """
    empty_versions = create_empty_df(warehouse.spark, _FEEDBACK_VERSION_SCHEMA)
    versions = LiveTable(
        warehouse,
        "feedback_versions",
        partition_by_month("date_saisie"),
        empty_versions,
    )
    initial_max_id = int(
        warehouse.last_step.tokens.get(MAX_ID_BEFORE_STREAM)
        or get_max_id(warehouse.read(FEEDBACKS))
    )
    is_anonymous = isnull("stagiaire_email")
    key_hash = sha2(concat_ws(";", *FEEDBACK_KEY), 256)

    def upsert(records: DataFrame, step: Step) -> None:
        identified_records = _filter_newer_records(
            records.filter(~is_anonymous).withColumn("digest", key_hash),
            RECORD_ORDER,
            versions,
            step,
        )
        records = with_loaded_at(
            union_all(identified_records, records.filter(is_anonymous)),
            Clock.wall() if interval else clock,
        )
        records_with_ids = assign_ids(
            apply_last_retention(records, warehouse),
            get_max_id(warehouse.read(FEEDBACKS)),
        )
        scope = warehouse.around(FEEDBACKS, records)
        step.replace(scope, merge_feedbacks(scope.rows, records_with_ids))

    def process_batch(batch: DataFrame, step: Step) -> None:
        validated = stage(_with_quarantine_rule(batch, warehouse.read(SESSIONS)))
        quarantined = validated.dropna(subset="rule").select(*RECORD_ORDER, "rule")
        step.tokens[MAX_ID_BEFORE_STREAM] = str(initial_max_id)
        run_concurrently(
            warehouse.spark,
            lambda: upsert(validated.filter("valid AND rule IS NULL"), step),
            lambda: step.append(
                FEEDBACK_QUARANTINE, quarantined, quarantined=count("*")
            ),
        )

    run_foreach_batch(
        parse_feedback_entries(files),
        warehouse,
        "stream_feedbacks",
        process_batch,
        interval=interval,
    )
    stored_id = when(col("id") <= initial_max_id, col("id")).alias("stored_id")
    return warehouse.read(FEEDBACKS).select(stored_id, "*").drop("id", "created_at")


def run_contract_stream(
    warehouse: Warehouse, files: DataFrame, clock: Clock, interval: str | None = None
) -> DataFrame:
    """Upsert streamed contracts. A file that fails validation is quarantined with its rejection reason."""
    versions = LiveTable(
        warehouse,
        "contract_versions",
        partition_by_range("id"),
        create_empty_df(warehouse.spark, _CONTRACT_VERSION_SCHEMA),
    )

    def process_batch(batch: DataFrame, step: Step) -> None:
        outcomes = validate_contract_runs(batch, *warehouse.read_all(CLIENTS, SESSIONS))
        rejected_runs = step.append(
            CONTRACT_QUARANTINE, outcomes.filter(~is_loaded()), runs_refused=count("*")
        )
        records = _filter_newer_records(
            accepted_records(batch, rejected_runs), CONTRACT_ORDER, versions, step
        )
        scope = warehouse.around(CONTRACTS, records)
        step.replace(
            scope,
            merge_contracts(
                scope.rows, with_loaded_at(records, Clock.wall() if interval else clock)
            ),
        )

    run_foreach_batch(
        parse_contract_entries(files).drop("faults"),
        warehouse,
        "stream_contracts",
        process_batch,
        interval=interval,
    )
    last_runs = versions.read().select(
        "id", col(VERSION)["run_id"].alias("last_run_id")
    )
    return warehouse.read(CONTRACTS).drop("created_at").join(last_runs, "id", "left")


def run_headcount_stream(
    warehouse: Warehouse, pages: DataFrame, interval: str | None = None
) -> DataFrame:
    """Maintain `live_headcounts`. Only each trainee's id and session are stored, to track session changes."""
    entries = parse_trainee_entries(pages).select(
        *TRAINEE_ORDER, "id", "session_id", "valid"
    )
    stored_trainees = warehouse.read(TRAINEES).select("id", "session_id")
    enrollments = LiveTable(
        warehouse,
        "live_seats",
        partition_by_range("id"),
        _with_null_version(stored_trainees, entries, TRAINEE_ORDER),
    )
    headcounts = LiveTable(
        warehouse,
        "live_headcounts",
        partition_by_range("session_id"),
        _compute_headcount_deltas(stored_trainees),
    )

    def process_batch(batch: DataFrame, step: Step) -> None:
        records = batch.filter("valid")
        enrollment_scope = enrollments.around(records)
        updated_enrollments = enrollments.replace(
            step,
            enrollment_scope,
            _merge_by_id(enrollment_scope.rows, records, TRAINEE_ORDER, ["session_id"]),
        )
        deltas = stage(
            _add_counts(
                _compute_headcount_deltas(updated_enrollments),
                _compute_headcount_deltas(enrollment_scope.rows, sign=-1),
            )
        )
        headcount_scope = headcounts.around(deltas)
        headcounts.replace(
            step, headcount_scope, _add_counts(headcount_scope.rows, deltas)
        )

    run_foreach_batch(
        entries, warehouse, headcounts.name, process_batch, interval=interval
    )
    capacities = warehouse.read(SESSIONS).selectExpr("id AS session_id", "places_max")
    is_overbooked = col("nb_stagiaires") > col("places_max")
    return (
        headcounts.read()
        .join(capacities, "session_id", "left")
        .withColumn("overbooked", is_overbooked)
    )


def run_held_contract_stream(
    warehouse: Warehouse,
    files: DataFrame,
    responses: DataFrame,
    interval: str | None = None,
) -> DataFrame:
    """Maintain `held_contracts`: contract records with no stored session, released once a response first lists it.

    A stream-stream join could neither list pending records nor correct a release time when an earlier
    response arrives late, so both sides are stored as tables with the same partitioning.
    """
    contracts = parse_contract_entries(files).withColumnRenamed("id", "contract_id")
    entries = union_all(
        contracts.select(
            "valid", "run_id", "position", "contract_id", "session_id", "received_at"
        ),
        parse_session_entries(responses).selectExpr(
            "valid", "id AS session_id", "received_at AS session_seen_at"
        ),
    )
    seen_sessions = LiveTable(
        warehouse,
        "seen_sessions",
        partition_by_range("session_id"),
        create_empty_df(warehouse.spark, _SEEN_SESSION_SCHEMA),
    )
    held_contracts = LiveTable(
        warehouse,
        "held_contracts",
        partition_by_range("session_id"),
        create_empty_df(warehouse.spark, _HELD_CONTRACT_SCHEMA),
    )
    first_seen_at = F.min("session_seen_at").alias("session_seen_at")
    released_at = when(
        isnotnull("session_seen_at"), greatest("session_seen_at", "received_at")
    )

    def process_batch(batch: DataFrame, step: Step) -> None:
        unmatched_entries = stage(
            orphans(batch.filter("valid"), "session_id", warehouse.read(SESSIONS))
        )
        session_scope = seen_sessions.around(unmatched_entries)
        contract_scope = held_contracts.around(unmatched_entries)
        session_events = union_all(
            session_scope.rows, unmatched_entries.dropna(subset="session_seen_at")
        )
        first_seen = seen_sessions.replace(
            step, session_scope, session_events.groupBy("session_id").agg(first_seen_at)
        )
        records = union_all(
            contract_scope.rows, unmatched_entries.dropna(subset="contract_id")
        ).drop("session_seen_at")
        joined = records.join(first_seen, "session_id", "left")
        held_contracts.replace(
            step, contract_scope, joined.withColumn("released_at", released_at)
        )

    run_foreach_batch(
        entries, warehouse, held_contracts.name, process_batch, interval=interval
    )
    return held_contracts.read().drop("received_at")


def _with_quarantine_rule(entries: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add a `rule` column with the reason for quarantining a record or a whole export, or null if there is none."""
    rules = {
        "failed_transfer": ~col("readable"),
        "long_email": col("long_email"),
        "unknown_session": col("valid") & isnull("known"),
    }
    joined = splittable_join(
        entries,
        sessions.selectExpr("id AS session_id", "true AS known"),
        ["session_id"],
        "left",
    )
    return joined.withColumn("rule", coalesce("errors", first_violated_rule(rules)))


def _filter_newer_records(
    records: DataFrame, order_by: Sequence[str], versions: LiveTable, step: Step
) -> DataFrame:
    """Return the latest record per key if it is newer than any applied version, and update `versions` to match."""
    keys = [column for column in versions.initial.columns if column != VERSION]
    latest_records = _get_latest_versions(
        records,
        keys,
        order_by,
        [column for column in records.columns if column not in keys],
    )
    scope = versions.around(records)
    joined = latest_records.join(
        scope.rows.withColumnRenamed(VERSION, "applied"), keys, "left"
    )
    newer_records = stage(
        joined.filter(isnull("applied") | (col(VERSION) > col("applied"))).drop(
            "applied"
        )
    )
    versions.replace(
        step,
        scope,
        union_all(scope.rows.join(newer_records, keys, "left_anti"), newer_records),
    )
    return newer_records


def _merge_by_id(
    target: DataFrame,
    updates: DataFrame,
    order_by: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    return upsert_by_id(
        target,
        _get_latest_versions(updates, ["id"], order_by, value_columns),
        [*value_columns, VERSION],
        VERSION,
    )


def _get_latest_versions(
    records: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    return get_latest_per_key(
        records.withColumn(VERSION, struct(*order_by)),
        keys,
        order_by,
        [*value_columns, VERSION],
    )


def _with_null_version(
    stored_rows: DataFrame, entries: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    return stored_rows.withColumn(
        VERSION, lit(None).cast(entries.select(*order_by).schema.toNullable())
    )


def _compute_headcount_deltas(enrollments: DataFrame, sign: int = 1) -> DataFrame:
    return enrollments.groupBy("session_id").agg(
        (count("*") * sign).alias("nb_stagiaires")
    )


def _add_counts(*counts: DataFrame) -> DataFrame:
    totals = (
        union_all(*counts)
        .groupBy("session_id")
        .agg(F.sum("nb_stagiaires").alias("nb_stagiaires"))
    )
    return totals.filter("nb_stagiaires != 0")
