"""Write a stream to a warehouse, committing one step per micro-batch.

On restart, Spark replays any unfinished batch from its checkpoint. Each step records its batch id, so a batch
that was already committed is not applied again, which gives exactly-once semantics. No watermark
is set, because these jobs must never drop a late-arriving file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cursus.model import Table
from cursus.session import SHUFFLE_PARTITIONS, is_local_mode
from cursus.sources import filesystem
from cursus.sources.scratch import stage
from cursus.sources.warehouse import Step, Warehouse


class NotAStream(ValueError):
    """The table is not append-only, so it cannot be used as a streaming source."""


def read_stream(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read `<table>.parquet` as a stream. If it is a folder, Parquet files added to it arrive as new rows.

    Raise `NotAStream` for a table that jobs rewrite, since each new version would re-emit all its rows.
    """
    version = Warehouse(spark, data_dir).describe(table)
    if version.schema:
        raise NotAStream(
            f"Jobs rewrite {table.name} in {data_dir}. Follow a folder to which files are only added"
        )
    [path] = version.parts.values()
    if filesystem.is_file(spark, path):
        # The file source accepts a folder or a glob pattern, but not the path of a single file.
        path = "{}/{{{}}}".format(*path.rsplit("/", 1))
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(table.schema).options(**options).parquet(path)


def run_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, Step], object],
    output_mode: str = "append",
    interval: str | None = None,
) -> None:
    """Call `process_batch` on each batch until all available data is processed, or every `interval` until stopped."""

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if warehouse.finished(name, str(batch_id)):
            # A replayed batch must still be consumed, or Spark does not commit its streaming state.
            batch.write.format("noop").mode("append").save()
            return
        with warehouse.step(name, str(batch_id)) as step:
            # Stateful streams disable adaptive query execution, so read the staged batch in the job's own session.
            process_batch(stage(batch, warehouse.spark), step)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(commit_batch)
    )
    with _limit_state_partitions(stream.sparkSession):
        query = writer.start(checkpointLocation=f"{warehouse.root}/_streams/{name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _limit_state_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, cap a new stream at one state partition per core, since each is checkpointed in every batch."""
    configured_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    nb_cores = spark.sparkContext.defaultParallelism
    if configured_partitions <= nb_cores or not is_local_mode(spark):
        yield
        return
    spark.conf.set(SHUFFLE_PARTITIONS, nb_cores)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, configured_partitions)
