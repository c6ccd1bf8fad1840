"""Helpers to read corpus tables, select the holdout fold and locate vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from cursus.sources import filesystem

NB_FOLDS = 4
HOLDOUT_FOLD = 2
ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`. A single small file is repartitioned, since its only row group would go to a single task."""
    documents = read_table(spark, data_dir, "documents")
    fs, path = filesystem.resolve_hadoop_path(spark, f"{data_dir}/documents.parquet")
    status = fs.getFileStatus(path)
    is_unsplittable = status.isFile() and status.getLen() <= ROW_GROUP_BYTES
    return (
        documents.repartition(spark.sparkContext.defaultParallelism)
        if is_unsplittable
        else documents
    )


def held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the 25% holdout fold used for model evaluation. False for a null id."""
    return (crc32(col(id_column).cast("string")) % NB_FOLDS).eqNullSafe(HOLDOUT_FOLD)


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Give tokenizer_dir, or set TOKENIZER_DIR, to the folder that holds {name}"
        )
    return Path(directory, name)
