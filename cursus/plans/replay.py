"""Rebuild the tables as of a past date by replaying the landed runs.

The result is equivalent to running this daily job from the first landing date: load the API runs whose
last file landed that day, then the CSV runs, then the contract files, then apply retention. A file is therefore
rejected if its session had not arrived yet, and emails are masked as of their load date.

Running that job would rewrite every table once per day. Instead, the runs are validated together, using only keys
and dates, and each table is written once.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    coalesce,
    col,
    collect_set,
    date_add,
    expr,
    greatest,
    lead,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from cursus.clock import timestamp_ntz_literal
from cursus.functions.domain import pseudonymised_author, is_plaintext_email
from cursus.model import (
    CLIENTS,
    CONTRACTS,
    FEEDBACK_KEY,
    FEEDBACKS,
    FEEDS,
    SESSIONS,
    TRAINEES,
    Table,
)
from cursus.operators.groups import union_all
from cursus.operators.upsert import get_latest_per_key
from cursus.plans import api_load
from cursus.plans.api_load import SESSION_ORDER, ApiRuns
from cursus.plans.contract_load import validate_contract_runs, merge_contracts
from cursus.plans.feedback_load import CsvRuns, get_max_id, merge_feedbacks, assign_ids
from cursus.plans.runs import accepted_records, is_loaded, outcome
from cursus.privacy.retention import EMAIL_RETENTION_DAYS, older_than, apply_retention
from cursus.sources import feeds
from cursus.sources.landing import read_landed
from cursus.sources.scratch import run_concurrently, stage, stage_all
from cursus.sources.warehouse import Step, StepRecord, Warehouse

RUN_LOG = "replayed_runs"
LOADERS = ("api", "csv", "contracts")

_MIN_TIMESTAMP = datetime(1900, 1, 1)


def replay(source: Warehouse, warehouse: Warehouse, as_of: date) -> StepRecord:
    """Publish the five tables as of the end of `as_of`, and the load date and outcome of every run, as one step.

    Both the landed files and the initial tables are read from `source`, regardless of what `warehouse` contains.
    """
    responses, pages, exports, contract_files = (
        read_landed(source.spark, source.root, feed) for feed in FEEDS
    )
    with warehouse.step("replay") as step:
        days = stage_all(
            _get_run_load_dates(as_of, responses, pages),
            _get_run_load_dates(as_of, exports),
            _get_run_load_dates(as_of, contract_files),
        )
        api_days, csv_days, contract_days = days
        first_day = (
            union_all(*days).agg(F.min(to_date("loaded_at"))).first()[0] or as_of
        )
        sessions, trainees, feedbacks, contracts = stage_all(
            feeds.parse_session_entries(responses.join(api_days, "run_id")).drop(
                "faults"
            ),
            feeds.parse_trainee_entries(pages.join(api_days, "run_id")).drop("faults"),
            feeds.parse_feedback_entries(exports.join(csv_days, "run_id")),
            feeds.parse_contract_entries(
                contract_files.join(contract_days, "run_id")
            ).drop("faults"),
        )
        api_runs = _validate_api_runs(
            sessions, trainees, api_days, *source.read_all(SESSIONS, CLIENTS)
        )
        known_clients, known_sessions = stage_all(
            _get_parent_first_load_dates(
                source.read(CLIENTS), api_runs.accepted_sessions(), "client_id"
            ),
            _get_parent_first_load_dates(
                source.read(SESSIONS), api_runs.accepted_sessions(), "id"
            ),
        )
        outcomes = run_concurrently(
            warehouse.spark,
            lambda: _replay_api(source, step, api_runs),
            lambda: _replay_feedbacks(
                source, step, feedbacks, csv_days, known_sessions, first_day, as_of
            ),
            lambda: _replay_contracts(
                source, step, contracts, known_clients, known_sessions
            ),
        )
        step.write(RUN_LOG, union_all(*map(_build_run_log, LOADERS, outcomes, days)))
    return warehouse.last_step


def _replay_api(source: Warehouse, step: Step, runs: ApiRuns) -> DataFrame:
    def merge_table(table: Table) -> DataFrame:
        records = runs.records_for(table, today=to_date("loaded_at"))
        return api_load.merge_api_records(table, source.read(table), records)

    step.write_all(
        {table: merge_table(table) for table in (CLIENTS, SESSIONS, TRAINEES)}
    )
    return runs.outcomes


def _replay_contracts(
    source: Warehouse,
    step: Step,
    entries: DataFrame,
    clients: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    outcomes = stage(
        validate_contract_runs(entries, clients, sessions, _find_orphans_at_load_time)
    )
    step.write(
        CONTRACTS,
        merge_contracts(source.read(CONTRACTS), accepted_records(entries, outcomes)),
    )
    return outcomes


def _replay_feedbacks(
    source: Warehouse,
    step: Step,
    entries: DataFrame,
    days: DataFrame,
    sessions: DataFrame,
    first_day: date,
    as_of: date,
) -> DataFrame:
    """Replay feedback, collapsing nightly retention into its last successful run. Later records stay as received."""
    runs = CsvRuns.assess(days, entries, sessions, _find_orphans_at_load_time)
    feedbacks = source.read(FEEDBACKS)
    collision_date = _find_first_collision_date(
        feedbacks, runs.accepted(), first_day, as_of
    )
    retention_date = collision_date - timedelta(days=1) if collision_date else as_of
    records = assign_ids(runs.accepted(), get_max_id(feedbacks))
    retention_applies = to_date("loaded_at") <= retention_date
    if retention_date >= first_day:
        feedbacks = merge_feedbacks(
            apply_retention(feedbacks, retention_date),
            apply_retention(records.filter(retention_applies), retention_date),
        )
    if collision_date:
        feedbacks = merge_feedbacks(feedbacks, records.filter(~retention_applies))
    step.write(FEEDBACKS, feedbacks)
    step.figures.update(
        as_of=str(as_of), retention_refused_from=collision_date and str(collision_date)
    )
    return runs.outcomes


def _get_run_load_dates(as_of: date, *files: DataFrame) -> DataFrame:
    """Return the runs fully landed by `as_of`. `loaded_at` is the start of the day their last file arrived."""
    deliveries = union_all(
        *(df.select("run_id", to_date("received_at").alias("day")) for df in files)
    )
    days = (
        deliveries.groupBy("run_id")
        .agg(F.max("day").alias("day"))
        .filter(col("day") <= as_of)
    )
    return days.select("run_id", col("day").cast("timestamp_ntz").alias("loaded_at"))


def _build_run_log(loader: str, outcomes: DataFrame, days: DataFrame) -> DataFrame:
    return outcomes.join(days, "run_id").select(
        lit(loader).alias("loader"),
        "run_id",
        to_date("loaded_at").alias("day"),
        "outcome",
    )


def _validate_api_runs(
    sessions: DataFrame,
    trainees: DataFrame,
    days: DataFrame,
    stored: DataFrame,
    clients: DataFrame,
) -> ApiRuns:
    """Validate every run against the sessions stored at the start of its load date.

    Checks on a run's own files are evaluated once. Only code conflicts and unknown sessions depend on which earlier
    runs were loaded, so only these are rechecked until the outcomes converge. Each iteration finalises at least one
    more day, and usually all of them.
    """
    records = sessions.filter("valid")
    first_id_per_code = records.groupBy("code", "loaded_at").agg(
        min_by("id", struct(*SESSION_ORDER)).alias("first_id")
    )
    previous_days = days.withColumn("loaded_at", col("loaded_at") - timedelta(days=1))
    first_uses, external_session_refs = stage_all(
        first_id_per_code,
        api_load.find_sessions_missing_from_run(trainees, sessions).join(
            previous_days, "run_id"
        ),
    )
    baseline_runs = ApiRuns(
        sessions,
        trainees,
        api_load.compute_run_outcomes(
            sessions, trainees, records.limit(0), external_session_refs.limit(0)
        ),
    )
    runs = baseline_runs = baseline_runs.refusing_unfit_sirets(clients)
    code_id_pairs = records.select("code", "id").union(stored.select("code", "id"))
    ids_per_code = code_id_pairs.groupBy("code").agg(
        F.min("id").alias("low"), F.max("id").alias("high")
    )
    conflict_candidates = stage(
        records.join(ids_per_code.filter("low != high"), "code", "left_semi")
    )
    first_uses = first_uses.join(conflict_candidates, "code", "left_semi")
    rejection_rules = {
        "code_clash": col("clash"),
        "unknown_session": col("homeless_page") <= col("final_page"),
    }
    while True:
        accepted_sessions = runs.accepted_sessions()
        owners, known_sessions = stage_all(
            _resolve_code_owners(first_uses, stored, accepted_sessions),
            _get_parent_first_load_dates(stored, accepted_sessions, "id"),
        )
        violations = union_all(
            conflict_candidates.join(owners, ["code", "loaded_at"])
            .filter("id != owner_id")
            .selectExpr("run_id", "true AS clash"),
            _find_orphans_at_load_time(
                external_session_refs, "session_id", known_sessions
            ).select("run_id", "page_no"),
        )
        run_violations = violations.groupBy("run_id").agg(
            F.max("clash").alias("clash"), F.min("page_no").alias("homeless_page")
        )
        updated_outcome = (
            when(is_loaded(), outcome(rejection_rules))
            .otherwise(col("outcome"))
            .alias("outcome")
        )
        outcomes = stage(
            baseline_runs.outcomes.join(run_violations, "run_id", "left").select(
                "run_id", updated_outcome, "final_page"
            )
        )
        if outcomes.exceptAll(runs.outcomes).isEmpty():
            return runs
        runs = ApiRuns(sessions, trainees, outcomes)


def _resolve_code_owners(
    first_uses: DataFrame, stored: DataFrame, accepted_sessions: DataFrame
) -> DataFrame:
    """Return each code's owner per load date: the session that had it at the start of the day, else the first to use it."""
    end_of_day_codes = get_latest_per_key(
        accepted_sessions, ["id", "loaded_at"], SESSION_ORDER, ["code"]
    ).withColumnRenamed("loaded_at", "since")
    code_history = union_all(
        stored.select(
            "id", "code", timestamp_ntz_literal(_MIN_TIMESTAMP).alias("since")
        ),
        end_of_day_codes,
    ).withColumn("until", lead("since").over(Window.partitionBy("id").orderBy("since")))
    existing_owner_id = when(
        expr("since < loaded_at AND loaded_at <= coalesce(until, loaded_at)"), col("id")
    )
    return (
        first_uses.join(code_history, "code", "left")
        .groupBy("code", "loaded_at")
        .agg(coalesce(F.min(existing_owner_id), F.min("first_id")).alias("owner_id"))
    )


def _get_parent_first_load_dates(
    stored: DataFrame, accepted_sessions: DataFrame, column: str
) -> DataFrame:
    """Return each parent `id` with its first load date, using `_MIN_TIMESTAMP` for ids that are already stored."""
    occurrences = stored.select(
        "id", timestamp_ntz_literal(_MIN_TIMESTAMP).alias("since")
    ).union(accepted_sessions.select(column, "loaded_at"))
    return occurrences.groupBy("id").agg(F.min("since").alias("since"))


def _find_orphans_at_load_time(
    rows: DataFrame, column: str, parents: DataFrame
) -> DataFrame:
    join_condition = (col(column) == col("parent_id")) & (
        col("since") <= col("loaded_at")
    )
    return rows.join(
        parents.withColumnRenamed("id", "parent_id"), join_condition, "left_anti"
    )


def _find_first_collision_date(
    stored: DataFrame, records: DataFrame, first_day: date, as_of: date
) -> date | None:
    """Return the first date an expired email collides with its pseudonym. Both rows remain, so retention keeps failing.

    A collision occurs if the pseudonym exists by the time the email is pseudonymised, or if the email is resent later.
    """
    email = col("stagiaire_email")
    occurrences = union_all(
        stored.select(*FEEDBACK_KEY, lit(first_day).alias("day")),
        records.select(*FEEDBACK_KEY, to_date("loaded_at").alias("day")),
    )
    pseudonymised_on = col("hidden_on")
    resent_on = array_min(F.filter("clear_days", lambda day: day > pseudonymised_on))
    return (
        occurrences.filter(email.isNotNull() & older_than(EMAIL_RETENTION_DAYS, as_of))
        .groupBy("session_id", "date_saisie", pseudonymised_author())
        .agg(
            collect_set(when(is_plaintext_email(email), col("day"))).alias(
                "clear_days"
            ),
            F.min(when(~is_plaintext_email(email), col("day"))).alias("pseudonym_day"),
        )
        .filter(array_size("clear_days") > 0)
        .withColumn(
            "hidden_on",
            greatest(
                array_min("clear_days"),
                date_add("date_saisie", EMAIL_RETENTION_DAYS + 1),
            ),
        )
        .agg(
            F.min(
                when(
                    col("pseudonym_day") <= pseudonymised_on, pseudonymised_on
                ).otherwise(resent_on)
            )
        )
        .first()[0]
    )
