"""Find and remove expired table versions. Jobs never overwrite a table, so old versions still hold deleted data.

Expired versions can be listed for any warehouse. The library removes only versions written by the running process,
and only on request. Versions from other runs are left to the folder's owner, since a reader may still be using them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    substring_index,
)

from cursus.functions.domain import is_plaintext_email
from cursus.model import STORED_TABLES, Table
from cursus.operators.groups import union_all
from cursus.sources import filesystem
from cursus.sources.warehouse import Warehouse, create_empty_df

EXPIRED_VERSIONS_SCHEMA = "path string, reason string"
SUPERSEDED = "superseded"
UNFINISHED = "unfinished"
EXPIRY_LOG = "expiry_log"

_STEP_FOLDER_PATTERN = re.compile(r"[0-9]{8}-\w+-[0-9a-f]{8}")


def find_expired_versions(warehouse: Warehouse) -> list[tuple[str, str]]:
    """List the folders that no current table references, labelled `superseded` or `unfinished`. Nothing is removed.

    The folder of a job that is still running is also reported as unfinished.
    """
    return _find_expired_folders(warehouse, _list_step_folders(warehouse))


def remove_own_expired_versions(warehouse: Warehouse) -> list[tuple[str, str]]:
    """Remove the expired versions written by this `Warehouse` instance and log them as a step.

    Files of current tables are never touched, so it is safe to interrupt. Writes nothing if no version has expired.
    """
    spark = warehouse.spark
    expired = _find_expired_folders(
        warehouse,
        [
            folder
            for folder in warehouse.own_folders
            if filesystem.exists(spark, folder)
        ],
    )
    if expired:
        with warehouse.step("expire_versions") as step:
            step.append(
                EXPIRY_LOG,
                spark.createDataFrame(expired, EXPIRED_VERSIONS_SCHEMA),
                folders_removed=count("*"),
            )
            for path, _ in expired:
                fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
                if not fs.delete(hadoop_path, True):
                    raise OSError(f"{path} could not be removed")
    return expired


def count_rows_on_disk(warehouse: Warehouse) -> DataFrame:
    """Count rows, distinct ids, plaintext emails and comments per table, across all versions in this warehouse."""
    spark = warehouse.spark
    folders = _list_step_folders(warehouse)

    def compute_table_counts(table: Table) -> DataFrame:
        paths = [
            path
            for folder in folders
            if filesystem.exists(spark, path := f"{folder}/{table.name}.parquet")
        ]
        reader = spark.read.schema(table.schema).option("recursiveFileLookup", True)
        df = reader.parquet(*paths) if paths else create_empty_df(spark, table.schema)
        email, comment = (
            next(
                (col(name) for name in table.columns if name.endswith(suffix)),
                lit(None).cast("string"),
            )
            for suffix in ("email", "commentaire")
        )
        return df.agg(
            lit(table.name).alias("table_name"),
            count("*").alias("nb_rows"),
            count_distinct("id").alias("nb_ids"),
            count_if(is_plaintext_email(email)).alias("nb_clear_emails"),
            count(comment).alias("nb_comments"),
        )

    return union_all(*map(compute_table_counts, STORED_TABLES))


def _list_step_folders(warehouse: Warehouse) -> list[str]:
    if not filesystem.exists(warehouse.spark, warehouse.root):
        raise FileNotFoundError(f"{warehouse.root} does not exist")
    names = filesystem.list_names(warehouse.spark, warehouse.root)
    return [
        f"{warehouse.root}/{name}"
        for name in names
        if _STEP_FOLDER_PATTERN.fullmatch(name)
    ]


def _find_expired_folders(
    warehouse: Warehouse, step_folders: list[str]
) -> list[tuple[str, str]]:
    """Find expired folders from the step records currently on disk, regardless of which process published last.

    Only the latest record determines which folders are in use. Earlier ones distinguish superseded from unfinished.
    """
    spark = warehouse.spark
    latest = Warehouse(warehouse.spark, warehouse.root)
    current_paths = [
        path
        for table in latest.last_step.tables.values()
        for path in table.parts.values()
    ]
    ancestor_paths = {
        path[: slash.start()]
        for path in current_paths
        for slash in re.finditer("/", path)
    }

    def iter_version_paths(folder: str) -> Iterator[str]:
        if folder in ancestor_paths:
            for entry in filesystem.list_entries(spark, folder):
                yield from (
                    iter_version_paths(f"{folder}/{entry.name}")
                    if entry.is_folder
                    else ()
                )
        else:
            yield folder

    listing = [
        (folder, path) for folder in step_folders for path in iter_version_paths(folder)
    ]
    step_folder = substring_index("path", "/", latest.root.count("/") + 2)
    published = latest.published_paths().select(
        step_folder.alias("folder"), lit(SUPERSEDED).alias("reason")
    )
    expired = (
        spark.createDataFrame(listing, "folder string, path string")
        .join(
            spark.createDataFrame([(path,) for path in current_paths], "path string"),
            "path",
            "left_anti",
        )
        .join(published.distinct(), "folder", "left")
        .select("path", coalesce("reason", lit(UNFINISHED)))
    )
    return sorted(map(tuple, expired.collect()))
