"""Read input files as one row per file, from a landing table or a folder of raw files."""

from __future__ import annotations

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    convert_timezone,
    lit,
    regexp_extract,
    substr,
    substring,
    substring_index,
    timestamp_millis,
    try_validate_utf8,
)

from cursus.model import SESSION_RESPONSES, TRAINEE_PAGES, Table
from cursus.sources import filesystem
from cursus.sources.warehouse import Warehouse

DEFAULT_RUN_ID = 1
# Spark's readers skip files with these name prefixes, as well as empty files.
HIDDEN_PREFIXES = ("_", ".")


def read_landed(spark: SparkSession, data_dir: str, feed: Table) -> DataFrame:
    """Read a feed's files from `<feed>.parquet`, falling back to the folder `<feed>/`.

    If `data_dir` is a job's output folder, read the version that job wrote, or else the one in its input.
    Raise `FileNotFoundError` if the feed is in none of these locations.
    """
    table_path = f"{data_dir}/{feed.name}.parquet"
    folder = f"{data_dir}/{feed.name}"
    if filesystem.exists(spark, table_path):
        return spark.read.schema(feed.schema).parquet(table_path)
    if filesystem.exists(spark, folder):
        return read_folder(spark, folder, feed)
    warehouse = Warehouse(spark, data_dir)
    if warehouse.has(feed):
        return warehouse.read(feed)
    if warehouse.base:
        return read_landed(spark, warehouse.base.root, feed)
    raise FileNotFoundError(f"Neither {table_path} nor {folder} exists")


def read_api_files(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the two feeds that make up API runs: session responses and trainee pages."""
    return read_landed(spark, data_dir, SESSION_RESPONSES), read_landed(
        spark, data_dir, TRAINEE_PAGES
    )


def read_folder(spark: SparkSession, folder: str, feed: Table) -> DataFrame:
    """Build landing rows from raw files laid out as `<run id>/<file>`, or from a flat folder as a single run.

    Feeds with one file per run may also use `<run id>.json`. The page number is the last number in the
    file name. A file that is not valid UTF-8 counts as a failed transfer. Any other subfolder raises `ValueError`.
    """
    root = filesystem.qualify_path(spark, folder)
    files = _read_files(spark, root, _list_files(spark, root, feed))
    relative_path = substr("path", lit(len(root) + 2))
    file_name = substring_index("path", "/", -1)
    run_pattern = r"\A([0-9]+)[/.]" if feed.key == ("run_id",) else r"\A([0-9]+)/"
    rows = feed.conform(
        files.select(
            coalesce(
                _extract_number(relative_path, run_pattern), lit(DEFAULT_RUN_ID)
            ).alias("run_id"),
            coalesce(_extract_number(file_name, r"([0-9]+)[^0-9]*\z"), lit(1)).alias(
                "page_no"
            ),
            file_name.alias("file_name"),
            lit(None).alias("request_cursor"),
            convert_timezone(None, lit("UTC"), "modificationTime").alias("received_at"),
            try_validate_utf8(col("content").cast("string")).alias("body"),
        )
    )
    duplicate_key = (
        rows.groupBy(*feed.key).count().filter("count > 1").drop("count").first()
    )
    if duplicate_key:
        raise ValueError(
            f"Several files in {folder} stand for {duplicate_key.asDict()}"
        )
    return rows


def _list_files(spark: SparkSession, root: str, feed: Table) -> list[filesystem.Entry]:
    """List a feed's files. Marker files such as `_SUCCESS` are excluded unless the feed is keyed by file name."""
    files = []
    for entry in filesystem.list_entries(spark, root):
        is_run_folder = (
            entry.is_folder
            and entry.name.isascii()
            and entry.name.isdigit()
            and int(entry.name) < 2**63
        )
        files += (
            filesystem.list_entries(spark, entry.path) if is_run_folder else [entry]
        )
    if unexpected_folder := next((entry for entry in files if entry.is_folder), None):
        raise ValueError(
            f"{unexpected_folder.path} is not the folder of a run, which is named by its id and holds only files"
        )
    if "file_name" in feed.key:
        return files
    return [
        file
        for file in files
        if file.name.endswith(".json") or not file.name.startswith(HIDDEN_PREFIXES)
    ]


def _read_files(
    spark: SparkSession, root: str, files: list[filesystem.Entry]
) -> DataFrame:
    """Return `path`, `modificationTime` and `content` per file. An Arrow UDF loads the files Spark's reader skips."""

    # Nested functions are serialized by value, so executors do not need this package installed.
    def read_bytes(uri: str) -> bytes:
        fs, path = FileSystem.from_uri(uri)
        with fs.open_input_file(path) as file:
            return file.read()

    def read_contents(uris: pa.Array) -> pa.Array:
        return pa.array(
            [read_bytes(uri) if uri else b"" for uri in uris.to_pylist()], pa.binary()
        )

    is_hidden = substring(substring_index("path", "/", -1), 1, 1).isin(*HIDDEN_PREFIXES)
    visible_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    visible_df = visible_df.filter((col("length") > 0) & ~is_hidden).drop("length")
    skipped_files = [
        dict(
            path=file.path,
            modified=file.modified,
            uri=filesystem.to_arrow_uri(file.path) if file.size else "",
        )
        for file in files
        if not file.size or file.name.startswith(HIDDEN_PREFIXES)
    ]
    if not skipped_files:
        return visible_df
    skipped_df = spark.createDataFrame(pa.Table.from_pylist(skipped_files))
    return visible_df.union(
        skipped_df.select(
            "path",
            timestamp_millis("modified"),
            arrow_udf(read_contents, "binary")("uri"),
        )
    )


def _extract_number(text: Column, pattern: str) -> Column:
    return regexp_extract(text, pattern, 1).try_cast("bigint")
