"""Load saved API session responses and trainee pages into the clients, sessions and trainees tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from cursus.clock import Clock
from cursus.functions.domain import count_or_zero, session_is_active, siret
from cursus.model import CLIENTS, SESSIONS, TRAINEES, Table
from cursus.operators.constraints import first_violated_rule, orphans
from cursus.operators.groups import splittable_join, union_all, with_group_aggregates
from cursus.plans.runs import (
    PublishHook,
    accepted_records,
    is_loaded,
    merge_by_id,
    nothing_more,
    outcome,
    build_run_metrics,
    with_loaded_at,
)
from cursus.sources.feeds import (
    PERSONAL_TRAINEE_FIELDS,
    parse_session_entries,
    parse_trainee_entries,
)
from cursus.sources.json_records import is_invalid_record
from cursus.sources.scratch import run_concurrently, stage, stage_all
from cursus.sources.warehouse import StepRecord, Warehouse

STEP = "load_api"
RUN_LOG = "api_runs"

SESSION_ORDER = ("run_id", "position")
TRAINEE_ORDER = ("run_id", "page_no", "position")


@dataclass(frozen=True)
class ApiRuns:
    """Parsed entries for a batch of API runs, with each run's `outcome` and `final_page`."""

    sessions: DataFrame
    trainees: DataFrame
    outcomes: DataFrame

    @classmethod
    def assess(
        cls, sessions: DataFrame, trainees: DataFrame, stored_sessions: DataFrame
    ) -> ApiRuns:
        """Validate staged entries to determine each run's outcome. Superseded records are validated too."""
        unknown_sessions = orphans(
            find_sessions_missing_from_run(trainees, sessions),
            "session_id",
            stored_sessions,
        )
        code_conflicts = find_session_code_conflicts(sessions, stored_sessions)
        return cls(
            sessions,
            trainees,
            stage(
                compute_run_outcomes(
                    sessions, trainees, code_conflicts, unknown_sessions
                )
            ),
        )

    @classmethod
    def from_files(
        cls,
        responses: DataFrame,
        pages: DataFrame,
        stored_sessions: DataFrame,
        keep_people: bool = False,
    ) -> ApiRuns:
        """Parse, stage and validate landed files.

        Trainee names and emails are always validated, but retained only if `keep_people` is set.
        """
        trainees = parse_trainee_entries(pages).drop(
            "faults", *(() if keep_people else PERSONAL_TRAINEE_FIELDS)
        )
        return cls.assess(
            *stage_all(parse_session_entries(responses).drop("faults"), trainees),
            stored_sessions,
        )

    def refusing_unfit_sirets(self, stored_clients: DataFrame) -> ApiRuns:
        """Also reject runs that would create a client whose SIRET (company number) is too long or already in use."""
        invalid_sirets = (
            derive_new_client_sirets(self.sessions, stored_clients)
            .select("client_id", "fault")
            .dropna()
        )
        errors_by_run = splittable_join(
            self.accepted_sessions(), invalid_sirets, ["client_id"]
        ).groupBy("run_id")
        reasons = errors_by_run.agg(
            concat(lit("siret_"), F.max("fault")).alias("reason")
        )
        outcomes = self.outcomes.join(reasons, "run_id", "left").withColumn(
            "outcome", coalesce("reason", "outcome")
        )
        return ApiRuns(self.sessions, self.trainees, stage(outcomes.drop("reason")))

    def accepted_sessions(self) -> DataFrame:
        """Return the session records of the loaded runs."""
        return accepted_records(self.sessions, self.outcomes)

    def accepted_trainees(self) -> DataFrame:
        """Return the trainee records of the loaded runs, up to and including each run's final page."""
        loaded_runs = self.outcomes.filter(is_loaded()).select("run_id", "final_page")
        return splittable_join(
            self.trainees.filter("valid"), loaded_runs, ["run_id"]
        ).filter("page_no <= final_page")

    def records_for(self, table: Table, today: date | Column) -> DataFrame:
        """Return the accepted records mapped to the columns of `table`. Clients are derived from session records."""
        if table == TRAINEES:
            return mask_inactive_emails(self.accepted_trainees(), self.sessions, today)
        sessions = self.accepted_sessions()
        if table == CLIENTS:
            return sessions.withColumns(
                {
                    "id": col("client_id"),
                    "siret": siret("client_id"),
                    "raison_sociale": col("client_raison_sociale"),
                }
            )
        return sessions

    def log(self) -> DataFrame:
        """Return each run's outcome and its counts of distinct clients, session records and trainee records written."""
        session_counts = (
            self.accepted_sessions()
            .groupBy("run_id")
            .agg(
                count_distinct("client_id").alias("nb_clients"),
                count("*").alias("nb_sessions"),
            )
        )
        trainee_counts = (
            self.accepted_trainees()
            .groupBy("run_id")
            .agg(count("*").alias("nb_stagiaires"))
        )
        runs = self.outcomes.join(session_counts, "run_id", "left").join(
            trainee_counts, "run_id", "left"
        )
        return runs.select(
            "run_id",
            "outcome",
            *map(count_or_zero, ["nb_clients", "nb_sessions", "nb_stagiaires"]),
        )


def load_api(
    warehouse: Warehouse,
    responses: DataFrame,
    pages: DataFrame,
    clock: Clock,
    tables: Sequence[Table] = (TRAINEES, SESSIONS, CLIENTS),
    check_sirets: bool = True,
    also_publish: PublishHook = nothing_more,
) -> StepRecord:
    """Load the valid runs, publishing `tables` and the run log in a single step.

    With `check_sirets`, a run is also rejected if a new client's SIRET is too long or already in use.
    """
    metrics = build_run_metrics(
        clients_written="nb_clients",
        sessions_written="nb_sessions",
        trainees_written="nb_stagiaires",
    )
    with warehouse.step(STEP) as step:
        runs = ApiRuns.from_files(
            responses, pages, warehouse.read(SESSIONS), keep_people=TRAINEES in tables
        )
        if check_sirets:
            runs = runs.refusing_unfit_sirets(warehouse.read(CLIENTS))

        def upsert_table(table: Table) -> None:
            records = with_loaded_at(runs.records_for(table, clock.today), clock)
            affected_partitions = warehouse.around(table, records)
            step.replace(
                affected_partitions,
                merge_api_records(table, affected_partitions.rows, records),
            )

        run_concurrently(
            warehouse.spark,
            *(partial(upsert_table, table) for table in tables),
            lambda: step.write(RUN_LOG, runs.log(), **metrics),
            lambda: also_publish(step, runs.outcomes),
        )
    return warehouse.last_step


def merge_api_records(table: Table, target: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert timestamped records into clients, sessions or trainees. A masked email sets the stored one to null."""
    order_by = TRAINEE_ORDER if table == TRAINEES else SESSION_ORDER
    return merge_by_id(table, target, records, order_by, insert_only=["siret"])


def mask_inactive_emails(
    trainee_records: DataFrame, session_records: DataFrame, today: date | Column
) -> DataFrame:
    """Set each email to null unless the same run lists its session as active. Stored sessions are ignored."""
    active_sessions = session_records.filter(col("valid") & session_is_active(today))
    active_flags = active_sessions.selectExpr(
        "run_id", "id AS session_id", "true AS active"
    ).distinct()
    flagged = splittable_join(
        trainee_records, active_flags, ["run_id", "session_id"], "left"
    )
    return flagged.withColumn("email", when(col("active"), col("email"))).drop("active")


def derive_new_client_sirets(
    sessions: DataFrame, stored_clients: DataFrame
) -> DataFrame:
    """Return the clients that the session entries would create, each with its derived SIRET.

    `fault` is `too_long` or `taken` if the SIRET would violate a database constraint, and null otherwise.
    """
    referenced_clients = sessions.groupBy("client_id").agg(
        F.min(when(col("valid"), col("run_id"))).alias("first_run_id")
    )
    new_clients = orphans(
        stage(referenced_clients).dropna(), "client_id", stored_clients
    ).withColumn("siret", siret("client_id"))
    existing_sirets = stored_clients.groupBy("siret").agg(
        F.min("id").alias("holder_id")
    )
    rules = {
        "too_long": length("siret") > CLIENTS.max_length("siret"),
        "taken": isnotnull("holder_id"),
    }
    return new_clients.join(existing_sirets, "siret", "left").select(
        "client_id",
        "first_run_id",
        "siret",
        first_violated_rule(rules).alias("fault"),
        "holder_id",
    )


def find_session_code_conflicts(
    sessions: DataFrame, stored_sessions: DataFrame
) -> DataFrame:
    """Return the valid session records whose code belongs to a different session id.

    A code belongs to the stored session that has it, or else to the earliest record that uses it across all runs.
    """
    records = sessions.filter("valid").select(*SESSION_ORDER, "code", "id")
    # Stored sessions have a null `run_id`, so they sort before all incoming records.
    code_usages = union_all(records, stored_sessions.select("code", "id"))
    first_usage = (F.min, struct(*SESSION_ORDER, "id"))
    return (
        with_group_aggregates(
            code_usages, ["code"], spread_by=[*SESSION_ORDER, "id"], owner=first_usage
        )
        .filter("run_id IS NOT NULL AND id != owner.id")
        .selectExpr(
            *SESSION_ORDER,
            "code",
            "id AS session_id",
            "owner.id AS owner_id",
            "owner.run_id IS NULL AS owner_stored",
        )
    )


def find_sessions_missing_from_run(
    trainees: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return sessions referenced by a run's trainees but not in its response, with first page and record count."""
    referenced_sessions = (
        trainees.filter("valid")
        .groupBy("run_id", "session_id")
        .agg(F.min("page_no").alias("page_no"), count("*").alias("nb_records"))
    )
    response_sessions = sessions.filter("valid").select(
        "run_id", col("id").alias("session_id")
    )
    return referenced_sessions.join(
        response_sessions, ["run_id", "session_id"], "left_anti"
    )


def compute_run_outcomes(
    sessions: DataFrame,
    trainees: DataFrame,
    code_conflicts: DataFrame,
    unknown_sessions: DataFrame,
) -> DataFrame:
    """Aggregate all validation results into one `outcome` per run.

    Only the first page with each error type is kept. The error applies unless that page comes after the
    final page, so stale pages are ignored without a join.
    """

    def page_no_when(condition: Column, name: str) -> Column:
        return when(condition, col("page_no")).alias(name)

    def is_in_page_range(column: str) -> Column:
        return col(column) <= coalesce("final_page", column)

    check_results = union_all(
        sessions.select(
            "run_id", "readable", (~is_invalid_record()).alias("sessions_valid")
        ),
        trainees.select(
            "run_id",
            page_no_when(col("final"), "final_page"),
            page_no_when(~col("readable"), "unreadable_page"),
            page_no_when(is_invalid_record(), "invalid_page"),
        ),
        code_conflicts.select("run_id", lit(True).alias("clash")),
        unknown_sessions.select("run_id", col("page_no").alias("homeless_page")),
    )
    runs = check_results.groupBy("run_id").agg(
        *(F.min(name).alias(name) for name in check_results.columns[1:])
    )
    rejection_rules = {
        "no_response": ~coalesce("readable", lit(False)),
        "unreadable_page": is_in_page_range("unreadable_page"),
        "no_final_page": isnull("final_page"),
        "invalid_record": ~col("sessions_valid") | is_in_page_range("invalid_page"),
        "code_clash": col("clash"),
        "unknown_session": is_in_page_range("homeless_page"),
    }
    return runs.select("run_id", outcome(rejection_rules), "final_page")
