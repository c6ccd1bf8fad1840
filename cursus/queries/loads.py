"""Jobs that ingest landing files into the warehouse tables, and copy, cluster or partition those tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cursus.clock import SNAPSHOT_CLOCK, Clock, timestamp_ntz_literal
from cursus.functions.domain import contract_is_active
from cursus.model import (
    CLIENTS,
    CONTRACT_FILES,
    CONTRACTS,
    FEEDBACK_FILES,
    FEEDBACKS,
    SESSIONS,
    STORED_TABLES,
    TRAINEES,
)
from cursus.operators.groups import union_all
from cursus.plans import copying, feedback_load, refresh, replay
from cursus.plans.api_load import load_api
from cursus.plans.contract_load import load_contracts
from cursus.plans.runs import business_columns
from cursus.quality.audit import profile_table
from cursus.reports.contracts import (
    aggregate_active_by_client_name,
    compare_active_contracts,
)
from cursus.reports.sessions import count_stored_rows_per_session
from cursus.sources.database import JDBC_SCHEME, Database
from cursus.sources.landing import read_api_files, read_landed
from cursus.sources.warehouse import Warehouse, open_tables


def ingest_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Atomically load valid API runs into clients, sessions and trainees, and return the sessions table.

    Skips validation of client SIRETs (company numbers). `ingest_stagiaires` runs the same load with that check.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output)
    load_api(warehouse, *read_api_files(spark, data_dir), clock, check_sirets=False)
    return warehouse.read(SESSIONS)


def ingest_clients(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Load only the clients referenced by valid API runs and return the clients table.

    A run is rejected if a new client's SIRET (company number) would be too long or already in use.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output)
    load_api(warehouse, *read_api_files(spark, data_dir), clock, tables=[CLIENTS])
    return warehouse.read(CLIENTS)


def ingest_stagiaires(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Load the API runs that `ingest_clients` accepts into clients, sessions and trainees.

    Returns the trainees table. Email is null for trainees of inactive sessions.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output)
    load_api(warehouse, *read_api_files(spark, data_dir), clock)
    return warehouse.read(TRAINEES)


def ingest_feedbacks(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Load valid CSV runs, skipping and reporting invalid records, and return the feedbacks table."""
    warehouse = Warehouse.for_job(spark, data_dir, output)
    feedback_load.load_feedbacks(
        warehouse, read_landed(spark, data_dir, FEEDBACK_FILES), clock
    )
    return warehouse.read(FEEDBACKS)


def ingest_feedbacks_with_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Load valid CSV runs without restoring data removed by retention or duplicating anonymous feedback.

    Returns the feedbacks, with a null `stored_id` for rows inserted by this load.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output)
    stored_id = when(
        col("id") <= feedback_load.get_max_id(warehouse.read(FEEDBACKS)), col("id")
    )
    feedback_load.load_with_retention(
        warehouse, read_landed(spark, data_dir, FEEDBACK_FILES), clock
    )
    return warehouse.read(FEEDBACKS).select(
        stored_id.alias("stored_id"), *business_columns(FEEDBACKS)
    )


def load_new_feedback_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Incrementally load CSV runs not yet recorded in the ledger in `output`, and return the ledger."""
    warehouse = Warehouse.for_job(spark, data_dir, output)
    feedback_load.load_new_runs(
        warehouse, read_landed(spark, data_dir, FEEDBACK_FILES), clock
    )
    return warehouse.read(feedback_load.LEDGER)


def resume_feedback_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
    pause_at: datetime = datetime(2026, 3, 2),
) -> DataFrame:
    """Load CSV runs not yet recorded in the ledger in two passes, and return the ledger.

    The first pass stops before the first run with a file received at or after `pause_at`. The second reopens the
    warehouse to simulate a restart and loads the remaining runs.
    """
    files = read_landed(spark, data_dir, FEEDBACK_FILES)
    cutoff_id = (
        files.filter(col("received_at") >= timestamp_ntz_literal(pause_at))
        .agg(F.min("run_id"))
        .first()[0]
    )
    warehouse = Warehouse.for_job(spark, data_dir, output)
    feedback_load.load_new_runs(
        warehouse,
        files if cutoff_id is None else files.filter(col("run_id") < cutoff_id),
        clock,
    )
    reopened_warehouse = Warehouse(spark, warehouse.root)
    feedback_load.load_new_runs(reopened_warehouse, files, clock)
    return reopened_warehouse.read(feedback_load.LEDGER)


def load_contrats(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Load valid contract files and return the contracts table."""
    warehouse = Warehouse.for_job(spark, data_dir, output)
    load_contracts(warehouse, read_landed(spark, data_dir, CONTRACT_FILES), clock)
    return warehouse.read(CONTRACTS)


def active_contracts_after_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Load clients, sessions and contracts, and compare active contracts per client name before and after."""
    warehouse = Warehouse.for_job(spark, data_dir, output)
    baseline = aggregate_active_by_client_name(*warehouse.read_all(CONTRACTS, CLIENTS))
    load_api(
        warehouse, *read_api_files(spark, data_dir), clock, tables=[CLIENTS, SESSIONS]
    )
    load_contracts(warehouse, read_landed(spark, data_dir, CONTRACT_FILES), clock)
    return compare_active_contracts(
        baseline,
        aggregate_active_by_client_name(*warehouse.read_all(CONTRACTS, CLIENTS)),
    )


def first_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Bootstrap the five tables from landing files only and return row counts per session."""
    warehouse = Warehouse.for_job(spark, None, output)
    refresh.bootstrap_warehouse(warehouse, data_dir, clock)
    return count_stored_rows_per_session(*warehouse.read_all(*STORED_TABLES))


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
    refresh_id: str | None = None,
) -> DataFrame:
    """Run all three loads, apply retention to the stored tables and return row counts per session.

    Schedule it with the same `output`: each call loads incrementally and resumes an interrupted refresh. Pass a new
    `refresh_id` to retry rejected runs even if the date and the landing files are unchanged.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output)
    refresh.refresh(warehouse, data_dir, clock, refresh_id)
    return count_stored_rows_per_session(*warehouse.read_all(*STORED_TABLES))


def replay_run_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Rebuild the tables as of `clock.today` by replaying daily loads and nightly retention.

    Returns row counts per session at the end of that day.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output)
    replay.replay(Warehouse(spark, data_dir), warehouse, clock.today)
    return count_stored_rows_per_session(*warehouse.read_all(*STORED_TABLES))


def copy_stored_tables(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Copy the five tables and profile the copy. `data_dir` and `output` may each be a JDBC URL."""
    source = open_tables(spark, data_dir)
    target = (
        Database(spark, output)
        if output and output.startswith(JDBC_SCHEME)
        else Warehouse.for_job(spark, None, output)
    )
    copying.copy_tables(source, target)
    return union_all(
        *(profile_table(table, target.read(table)) for table in STORED_TABLES)
    )


def write_clustered_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    signed_from: date = date(2025, 1, 1),
    signed_to: date = date(2025, 12, 31),
) -> DataFrame:
    """Cluster the five tables for lookups, then query that copy for active contracts signed in the date range."""
    warehouse = Warehouse.for_job(spark, data_dir, output)
    copying.cluster_tables(warehouse, sliced=False)
    predicate = contract_is_active() & col("date_signature").between(
        signed_from, signed_to
    )
    return warehouse.read(CONTRACTS).filter(predicate).drop("created_at")


def slice_stored_tables(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Partition the five tables so that loads and retention rewrite only the affected partitions.

    Returns the row count of each partition.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output)
    copying.cluster_tables(warehouse, sliced=True)
    return copying.count_rows_per_partition(warehouse)
