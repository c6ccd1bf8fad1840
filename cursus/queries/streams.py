"""Streaming jobs. Each processes all available input and returns the resulting state.

Rerunning a job with the same `output` processes only new input. With a trigger `interval` such as
`"1 minute"`, the job keeps running. `files_per_batch` limits the number of Parquet files per micro-batch.
New rows are timestamped with `clock`, or with the micro-batch time if the job keeps running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cursus.clock import SNAPSHOT_CLOCK, Clock
from cursus.model import (
    CONTRACT_FILES,
    FEEDBACK_FILES,
    FEEDBACKS,
    SESSION_RESPONSES,
    TRAINEE_PAGES,
)
from cursus.sources.warehouse import Warehouse
from cursus.streaming import loads, monitors
from cursus.streaming.runner import read_stream


def stream_ingest_feedbacks(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Load feedback exports as they arrive, quarantining invalid records, and return the feedbacks table."""
    files = read_stream(spark, data_dir, FEEDBACK_FILES, files_per_batch)
    return loads.run_feedback_stream(
        Warehouse.for_job(spark, data_dir, output), files, clock, interval
    )


def stream_load_contrats(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: Clock = SNAPSHOT_CLOCK,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Load contract files, handling late and duplicate deliveries, and return the contracts table."""
    files = read_stream(spark, data_dir, CONTRACT_FILES, files_per_batch)
    return loads.run_contract_stream(
        Warehouse.for_job(spark, data_dir, output), files, clock, interval
    )


def stream_session_headcounts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain live headcounts per session, accounting for trainees who change session."""
    pages = read_stream(spark, data_dir, TRAINEE_PAGES, files_per_batch)
    return loads.run_headcount_stream(
        Warehouse.for_job(spark, data_dir, output), pages, interval
    )


def stream_contracts_awaiting_session(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track contract records that reference a missing session, and when the session stream resolved each one."""
    files = read_stream(spark, data_dir, CONTRACT_FILES, files_per_batch)
    responses = read_stream(spark, data_dir, SESSION_RESPONSES, files_per_batch)
    return loads.run_held_contract_stream(
        Warehouse.for_job(spark, data_dir, output), files, responses, interval
    )


def stream_run_completeness(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Monitor whether all pages of each API run have arrived, to avoid loading an incomplete run."""
    pages = read_stream(spark, data_dir, TRAINEE_PAGES, files_per_batch)
    return monitors.monitor_run_completeness(
        Warehouse.for_job(spark, data_dir, output), pages, interval
    )


def stream_reject_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Monitor the daily reject rate of incoming feedback exports."""
    files = read_stream(spark, data_dir, FEEDBACK_FILES, files_per_batch)
    return monitors.monitor_reject_rates(
        Warehouse.for_job(spark, data_dir, output), files, interval
    )


def stream_trailing_week_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate ratings by load time over a seven-day sliding window ending on each day."""
    feedbacks = read_stream(spark, data_dir, FEEDBACKS, files_per_batch)
    return monitors.monitor_trailing_week_ratings(
        Warehouse.for_job(spark, data_dir, output), feedbacks, interval
    )


def stream_low_rating_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Flag sessions that accumulate negative feedback within a one-week window."""
    feedbacks = read_stream(spark, data_dir, FEEDBACKS, files_per_batch)
    return monitors.monitor_low_ratings(
        Warehouse.for_job(spark, data_dir, output), feedbacks, interval
    )
