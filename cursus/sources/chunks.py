"""Explode one row per delivered file into one row per record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    struct,
    transform,
)

RECORDS_PER_CHUNK = 500


def explode_records(files: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Explode the `records` array into a 1-based `position` and a `record`, deduplicating redelivered files.

    The array is split into chunks before deduplication, so a single shuffle both removes duplicates and
    distributes a very large file across tasks. A file with no records keeps a placeholder row at position 0,
    so that empty and failed files stay visible. In a streaming query, previously seen chunks are tracked in
    state, so a file redelivered in a later micro-batch is also dropped.
    """
    last_chunk_no = (
        greatest(array_size("records") - 1, lit(0)) / RECORDS_PER_CHUNK
    ).cast("int")
    chunks = transform(
        sequence(lit(0), last_chunk_no),
        lambda chunk_no: F.slice(
            "records", chunk_no * RECORDS_PER_CHUNK + 1, RECORDS_PER_CHUNK
        ),
    )
    file_columns = [column for column in files.columns if column != "records"]
    position = col("chunk_no") * RECORDS_PER_CHUNK + col("index") + 1
    return (
        files.select(*file_columns, posexplode_outer(chunks).alias("chunk_no", "chunk"))
        # Use a single struct key so that Spark does not reuse an existing partitioning by run or file.
        .withColumn("chunk_id", struct(*key_columns, "chunk_no"))
        .dropDuplicates(["chunk_id"])
        .select(
            *file_columns,
            "chunk_no",
            posexplode_outer("chunk").alias("index", "record"),
        )
        .select(*file_columns, coalesce(position, lit(0)).alias("position"), "record")
    )
