"""Table partitioning and sort order. A warehouse preserves a table's layout across all later writes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

PARTITION_COLUMN = "slice"
NB_PARTITIONS = 256
IDS_PER_RANGE = 2**20


@dataclass(frozen=True)
class Layout:
    """SQL sort and partition expressions that substitute for a database's indexes and in-place updates.

    Rows are sorted by `order`, so lookups can skip data using Parquet's page-level min/max statistics.
    They are partitioned into one folder per value of `slice_of`, so a job rewrites only the partitions it changes.
    """

    order: Sequence[str] = ()
    slice_of: str | None = None

    def distribute(self, rows: DataFrame) -> DataFrame:
        """Repartition to colocate rows that share a file. A skewed key or partition still spans several tasks."""
        if self.slice_of:
            return (
                rows.withColumn(PARTITION_COLUMN, expr(self.slice_of))
                .hint("rebalance", PARTITION_COLUMN)
                .drop(PARTITION_COLUMN)
            )
        return rows.repartitionByRange(*map(expr, self.order)) if self.order else rows

    def write(self, rows: DataFrame, path: str) -> None:
        """Write rows already repartitioned by `distribute` to a new Parquet folder."""
        partition_columns = [PARTITION_COLUMN] if self.slice_of else []
        if partition_columns:
            rows = rows.withColumn(PARTITION_COLUMN, expr(self.slice_of))
        if partition_columns or self.order:
            rows = rows.sortWithinPartitions(*partition_columns, *map(expr, self.order))
        rows.write.parquet(path, partitionBy=partition_columns or None)


def partition_by_month(date_column: str) -> str:
    """Return a SQL expression that partitions dates by month."""
    return f"pmod(year({date_column}) * 12 + month({date_column}), {NB_PARTITIONS})"


def partition_by_range(key: str, range_size: int = IDS_PER_RANGE) -> str:
    """Return a SQL expression that partitions ids by range.

    Unlike hashing, this keeps recent ids, which change together, in a small number of partitions.
    """
    return f"pmod({key} div {range_size}, {NB_PARTITIONS})"
