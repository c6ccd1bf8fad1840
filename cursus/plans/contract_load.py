"""Load JSON arrays into the contracts table. Each file is accepted or rejected as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit

from cursus.clock import Clock
from cursus.model import CLIENTS, CONTRACTS, SESSIONS
from cursus.operators.constraints import OrphanFinder, orphans
from cursus.operators.groups import union_all
from cursus.plans.runs import (
    PublishHook,
    accepted_records,
    merge_by_id,
    nothing_more,
    outcome,
    build_run_metrics,
    with_loaded_at,
)
from cursus.sources.feeds import parse_contract_entries
from cursus.sources.json_records import is_invalid_record
from cursus.sources.scratch import stage
from cursus.sources.warehouse import StepRecord, Warehouse

STEP = "load_contracts"
RUN_LOG = "contract_runs"

CONTRACT_ORDER = ("run_id", "position")


def load_contracts(
    warehouse: Warehouse,
    files: DataFrame,
    clock: Clock,
    also_publish: PublishHook = nothing_more,
) -> StepRecord:
    """Load the valid files, publishing the table and the run log in a single step. No parent rows are created."""
    clients, sessions = warehouse.read_all(CLIENTS, SESSIONS)
    with warehouse.step(STEP) as step:
        entries = stage(parse_contract_entries(files).drop("faults"))
        metrics = build_run_metrics(records_written="nb_records")
        outcomes = step.write(
            RUN_LOG, validate_contract_runs(entries, clients, sessions), **metrics
        )
        records = with_loaded_at(accepted_records(entries, outcomes), clock)
        affected_partitions = warehouse.around(CONTRACTS, records)
        step.replace(
            affected_partitions, merge_contracts(affected_partitions.rows, records)
        )
        also_publish(step, outcomes)
    return warehouse.last_step


def merge_contracts(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert timestamped records into the stored contracts."""
    return merge_by_id(CONTRACTS, stored, records, CONTRACT_ORDER)


def validate_contract_runs(
    entries: DataFrame,
    clients: DataFrame,
    sessions: DataFrame,
    find_orphans: OrphanFinder = orphans,
) -> DataFrame:
    """Return each run's `outcome` and `nb_records`. Any invalid record, even a superseded one, rejects its file."""
    records = entries.filter("valid")
    check_results = union_all(
        entries.select(
            "run_id",
            "position",
            (~col("readable")).alias("unreadable"),
            is_invalid_record().alias("invalid_record"),
        ),
        find_orphans(records, "client_id", clients).select(
            "run_id", lit(True).alias("unknown_client")
        ),
        find_orphans(records, "session_id", sessions).select(
            "run_id", lit(True).alias("unknown_session")
        ),
    )
    rejection_reasons = (
        "unreadable",
        "invalid_record",
        "unknown_client",
        "unknown_session",
    )
    return check_results.groupBy("run_id").agg(
        outcome({reason: bool_or(reason) for reason in rejection_reasons}),
        count_if(col("position") > 0).alias("nb_records"),
    )
