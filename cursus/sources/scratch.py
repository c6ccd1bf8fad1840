"""Stage intermediate tables in the cluster's shared folder.

A staged table is computed once, survives executor loss, and has accurate size statistics, which Spark uses
to decide whether to broadcast it in a join. Tables staged inside a `job_scope` are deleted when it exits.
Other staged tables back a lazily evaluated result, so they are retained, like Spark's own checkpoints.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from cursus.session import is_local_mode
from cursus.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    spark_context = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or spark_context.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="cursus-"))
    return spark_context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def job_scope(spark: SparkSession) -> Iterator[None]:
    """Stage into a new folder and delete it on exit, so no intermediate data outlives the job."""
    job_folder = new_scratch_path(spark, "job")
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, job_folder)
    fs.mkdirs(hadoop_path)
    reset_token = _job_folder.set(job_folder)
    try:
        yield
    finally:
        _job_folder.reset(reset_token)
        fs.delete(hadoop_path, True)


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write rows to the shared folder to truncate their lineage, then read them in `spark` or their own session."""
    spark = spark or rows.sparkSession
    job_folder = _job_folder.get()
    path = (
        f"{job_folder}/{uuid.uuid4().hex}"
        if job_folder
        else new_scratch_path(spark, "stage")
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage rows and count them in the same pass."""
    observation = Observation()
    staged_rows = stage(rows.observe(observation, count("*").alias("rows")))
    return staged_rows, observation.get["rows"]


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, *(partial(stage, df) for df in dfs))


def fits_broadcast(staged_rows: DataFrame) -> bool:
    """Return whether the size of the staged rows is within Spark's auto-broadcast join threshold."""
    threshold = (
        staged_rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        staged_rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold
    )


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
