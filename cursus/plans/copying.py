"""Copy stored tables between directories and databases, and cluster them for lookups and incremental updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from cursus.model import (
    CLIENTS,
    CONTRACTS,
    FEEDBACKS,
    SESSIONS,
    STORED_TABLES,
    TRAINEES,
)
from cursus.operators.groups import union_all
from cursus.sources.database import Database
from cursus.sources.layout import Layout, partition_by_month, partition_by_range
from cursus.sources.warehouse import Warehouse

# Sort keys end with `id` so that a hot key can span several files. Sessions serve two lookup patterns, so they are
# sorted by client within each start month. Partitioning by contract status would turn an empty status into null.
# Partitions are derived from the merge key, so an update never moves a row to another partition.
LAYOUTS = {
    CLIENTS: Layout(("raison_sociale", "id"), partition_by_range("id")),
    SESSIONS: Layout(
        ("trunc(date_debut, 'month')", "client_id", "date_debut", "id"),
        partition_by_range("id"),
    ),
    TRAINEES: Layout(("session_id", "id"), partition_by_range("id")),
    FEEDBACKS: Layout(
        ("session_id", "date_saisie", "id"), partition_by_month("date_saisie")
    ),
    CONTRACTS: Layout(("statut", "date_signature", "id"), partition_by_range("id")),
}


def copy_tables(source: Warehouse | Database, target: Warehouse | Database) -> None:
    """Copy the five tables, parents first so that a database's foreign key constraints are never violated."""
    if isinstance(target, Database):
        for table in STORED_TABLES:
            target.write(table, source.read(table))
        return
    with target.step("copy_tables") as step:
        for table in STORED_TABLES:
            step.write(table, source.read(table))


def cluster_tables(warehouse: Warehouse, sliced: bool) -> None:
    """Rewrite the five tables sorted by lookup key, and partitioned if `sliced`. Later jobs preserve this layout."""
    with warehouse.step("lay_out_tables") as step:
        for table, layout in LAYOUTS.items():
            step.create(table, layout if sliced else Layout(layout.order))
        step.write_all({table: warehouse.read(table) for table in LAYOUTS})


def count_rows_per_partition(warehouse: Warehouse) -> DataFrame:
    """Return the row count per table and partition, i.e. how many rows a change to that partition rewrites."""
    partition_values = (
        warehouse.read(table).select(
            lit(table.name).alias("table_name"), expr(layout.slice_of).alias("slice")
        )
        for table, layout in LAYOUTS.items()
    )
    return (
        union_all(*partition_values)
        .groupBy("table_name", "slice")
        .agg(count("*").alias("nb_rows"))
    )
