"""A folder of Parquet tables that jobs update in atomic steps.

Tables start as plain `<name>.parquet` files or folders. A step writes new versions of some tables to its
own folder, then commits a small JSON manifest listing the current files of every table written so far.
Until that manifest exists, readers see the previous snapshot. Files are never overwritten.
A warehouse supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, explode, expr, inline, map_values

from cursus.model import Table
from cursus.sources import filesystem, scratch
from cursus.sources.database import JDBC_SCHEME, Database
from cursus.sources.layout import PARTITION_COLUMN, Layout

log = logging.getLogger(__name__)

DONE = "done"
REFUSED = "refused"

MAX_LOG_PARTS = 100


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. `parts` maps each partition (or step label, if the table is unpartitioned) to a folder."""

    schema: str = ""
    parts: Mapping[str, str] = field(default_factory=dict)
    layout: Layout = Layout()


@dataclass(frozen=True)
class StepRecord:
    """A step's manifest: its outcome, its metrics and the resulting warehouse state."""

    number: int = 0
    name: str = ""
    outcome: str = DONE
    figures: dict = field(default_factory=dict)
    base: str | None = None
    tables: dict[str, TableVersion] = field(default_factory=dict)
    tokens: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class RewriteScope:
    """The `rows` of a table that a job is about to replace, and the partitions that it leaves `untouched`."""

    table: Table | str
    rows: DataFrame
    untouched: Mapping[str, str] = field(default_factory=dict)


class Warehouse:
    """The tables under `root`. Tables that no step has written fall back to `base`, if there is one.

    `own_folders` lists the folders of the steps started by this instance, whether committed or not.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        nb_steps = self._count_steps()
        self.last_step = self._read_record(nb_steps) if nb_steps else StepRecord()
        base = (
            self.last_step.base
            if nb_steps
            else base and filesystem.qualify_path(spark, base)
        )
        self.base = Warehouse(spark, base) if base and base != self.root else None
        self.own_folders: list[str] = []

    @classmethod
    def for_job(
        cls, spark: SparkSession, data_dir: str | None, output: str | None
    ) -> Warehouse:
        """Open a job's output warehouse at `output` or a new scratch path, with `data_dir` as its base."""
        return cls(
            spark, output or scratch.new_scratch_path(spark, "output"), base=data_dir
        )

    def has(self, table: Table | str) -> bool:
        """Return whether a step of this warehouse has written the table."""
        return _get_table_name(table) in self.last_step.tables

    def exists(self, table: Table | str) -> bool:
        """Return whether the table can be read from a step, the base warehouse or a plain file."""
        return all(filesystem.exists(self.spark, path) for path in self.paths(table))

    def describe(self, table: Table | str) -> TableVersion:
        """Return the table's current version, including its paths and layout."""
        if self.has(table):
            return self.last_step.tables[_get_table_name(table)]
        return (
            self.base.describe(table)
            if self.base
            else TableVersion(
                parts={"": f"{self.root}/{_get_table_name(table)}.parquet"}
            )
        )

    def paths(self, table: Table | str) -> list[str]:
        """Return the files and folders that hold the table's current rows."""
        return list(self.describe(table).parts.values())

    def read(self, table: Table | str) -> DataFrame:
        """Read a `Table` with its declared schema. Any table written by a step can also be read by name."""
        return _scan_parquet(self.spark, self._schema(table), self.paths(table))

    def read_all(self, *tables: Table) -> list[DataFrame]:
        """Read several tables in the given order."""
        return [self.read(table) for table in tables]

    def around(self, table: Table | str, changes: DataFrame) -> RewriteScope:
        """Return the partitions affected by `changes`, or the whole table if it is unpartitioned."""
        version = self.describe(table)
        if not version.layout.slice_of:
            return RewriteScope(table, self.read(table))
        affected_partitions = changes.agg(
            collect_set(expr(version.layout.slice_of).cast("string"))
        ).first()[0]
        paths = [
            path for part, path in version.parts.items() if part in affected_partitions
        ]
        untouched = {
            part: path
            for part, path in version.parts.items()
            if part not in affected_partitions
        }
        return RewriteScope(
            table, _scan_parquet(self.spark, self._schema(table), paths), untouched
        )

    def history(self) -> list[StepRecord]:
        """Return all committed steps, oldest first."""
        return [
            self._read_record(step_number)
            for step_number in range(1, self.last_step.number + 1)
        ]

    def published_paths(self) -> DataFrame:
        """Read the manifests with Spark and return each `path` once per committed step that references it."""
        manifest_paths = [
            self._record_path(step_number)
            for step_number in range(1, self.last_step.number + 1)
        ]
        if not manifest_paths:
            return create_empty_df(self.spark, "path string")
        schema = "tables map<string, struct<parts: map<string, string>>>"
        manifests = self.spark.read.json(
            manifest_paths, schema, multiLine=True, mode="FAILFAST"
        )
        return manifests.select(inline(map_values("tables"))).select(
            explode(map_values("parts")).alias("path")
        )

    def token(self, name: str) -> str | None:
        """Return the latest token committed under this name, falling back to the base warehouse."""
        return self.last_step.tokens.get(name) or (self.base and self.base.token(name))

    def finished(self, name: str, token: str) -> bool:
        """Return whether the step last committed with this idempotency token, so restarts can skip completed work."""
        return self.last_step.tokens.get(name) == token

    @contextmanager
    def step(self, name: str, token: str | None = None) -> Iterator[Step]:
        """Start a step and commit its writes atomically if the block exits without an error.

        Tables staged inside the block are deleted on exit.
        """
        step = Step(self, name)
        self.own_folders.append(step.folder)
        with scratch.job_scope(self.spark):
            yield step
        manifest = StepRecord(
            number=step.number,
            name=name,
            outcome=step.outcome,
            figures=step.figures,
            base=self.base and self.base.root,
            tables=self.last_step.tables | step.tables,
            tokens=self.last_step.tokens
            | step.tokens
            | ({} if token is None else {name: token}),
        )
        filesystem.create_text(
            self.spark,
            self._record_path(step.number),
            json.dumps(asdict(manifest), indent=1),
        )
        self.last_step = manifest
        level = logging.INFO if manifest.outcome == DONE else logging.WARNING
        log.log(
            level,
            "%s %s in %s: %s",
            name,
            manifest.outcome,
            self.root,
            manifest.figures,
        )

    def _schema(self, table: Table | str) -> str:
        schema = (
            table.schema if isinstance(table, Table) else self.describe(table).schema
        )
        if not schema:
            raise LookupError(f"No step has written a table {table!r} in {self.root}")
        return schema

    def _record_path(self, step_number: int) -> str:
        return f"{self.root}/_steps/{step_number:08d}.json"

    def _count_steps(self) -> int:
        """Count steps by exponential search, which stays cheap for long-running streams. Step numbers have no gaps."""

        def is_missing(step_number: int) -> bool:
            return not filesystem.exists(self.spark, self._record_path(step_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _read_record(self, step_number: int) -> StepRecord:
        manifest = json.loads(
            filesystem.read_text(self.spark, self._record_path(step_number))
        )
        for name, version in manifest["tables"].items():
            manifest["tables"][name] = TableVersion(
                version["schema"], version["parts"], Layout(**version["layout"])
            )
        return StepRecord(**manifest)


class Step:
    """The pending writes of one uncommitted step.

    Each write returns its rows as read back from storage. Its `figures` are aggregate metrics over those rows,
    observed during the write and saved in the step's manifest.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.number = warehouse.last_step.number + 1
        self.label = f"{self.number:08d}-{name}-{uuid.uuid4().hex[:8]}"
        self.folder = f"{warehouse.root}/{self.label}"
        self.outcome = DONE
        self.figures: dict = {}
        self.tables: dict[str, TableVersion] = {}
        self.tokens: dict[str, str] = {}

    def create(self, table: Table | str, layout: Layout = Layout()) -> None:
        """Create an empty table with the given layout, replacing any existing version."""
        self.tables[_get_table_name(table)] = TableVersion(
            table.schema if isinstance(table, Table) else "", {}, layout
        )

    def reserve(self, name: str) -> str:
        """Reserve a path for a non-table artifact, such as a model, that is committed with the step."""
        self.tables[name] = TableVersion(parts={self.label: f"{self.folder}/{name}"})
        return f"{self.folder}/{name}"

    def write(
        self, table: Table | str, rows: DataFrame, **figures: Column
    ) -> DataFrame:
        """Replace a whole table."""
        return self._write(table, rows, figures, kept={})

    def write_all(self, tables: Mapping[Table | str, DataFrame]) -> list[DataFrame]:
        """Replace several tables concurrently."""
        writes = (partial(self.write, table, rows) for table, rows in tables.items())
        return scratch.run_concurrently(self.warehouse.spark, *writes)

    def replace(
        self, scope: RewriteScope, rows: DataFrame, **figures: Column
    ) -> DataFrame:
        """Replace the partitions in `scope`. The new rows must belong to those partitions."""
        return self._write(scope.table, rows, figures, kept=scope.untouched)

    def append(self, name: str, rows: DataFrame, **figures: Column) -> DataFrame:
        """Append rows to a log table. Existing parts are compacted only once they reach `MAX_LOG_PARTS`."""
        existing_parts = (
            self.warehouse.describe(name).parts if self.warehouse.exists(name) else {}
        )
        if len(existing_parts) >= MAX_LOG_PARTS:
            existing_parts = {"earlier": f"{self.folder}/{name}-earlier.parquet"}
            self.warehouse.read(name).write.parquet(existing_parts["earlier"])
        return self._write(name, rows, figures, existing_parts)

    def _write(
        self,
        table: Table | str,
        rows: DataFrame,
        figures: dict,
        kept: Mapping[str, str],
    ) -> DataFrame:
        name = _get_table_name(table)
        observation = Observation()
        path = f"{self.folder}/{name}.parquet"
        previous_version = self.tables.get(name) or self.warehouse.describe(name)
        rows = previous_version.layout.distribute(rows)
        if figures:
            rows = rows.observe(
                observation, *(metric.alias(label) for label, metric in figures.items())
            )
        if isinstance(table, Table):
            rows = table.conform(rows)
        previous_version.layout.write(rows, path)
        if figures:
            self.figures.update(observation.get)
        new_parts = (
            self._slices_in(path)
            if previous_version.layout.slice_of
            else {self.label: path}
        )
        if new_parts.keys() & kept.keys():
            raise ValueError(
                f"Rows of {name} fall outside the slices that they replace"
            )
        schema = ", ".join(
            f"`{column}` {data_type}" for column, data_type in rows.dtypes
        )
        self.tables[name] = TableVersion(
            schema, {**kept, **new_parts}, previous_version.layout
        )
        return _scan_parquet(self.warehouse.spark, schema, list(new_parts.values()))

    def _slices_in(self, path: str) -> dict[str, str]:
        folders = filesystem.list_names(self.warehouse.spark, path)
        prefix = f"{PARTITION_COLUMN}="
        return {
            folder.removeprefix(prefix): f"{path}/{folder}"
            for folder in folders
            if folder.startswith(prefix)
        }


def open_tables(spark: SparkSession, location: str) -> Warehouse | Database:
    """Open `location` as a database if it is a JDBC URL, or as a warehouse folder otherwise."""
    return (
        Database(spark, location)
        if location.startswith(JDBC_SCHEME)
        else Warehouse(spark, location)
    )


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read the current rows of declared tables from a folder or database, in the given order."""
    return open_tables(spark, location).read_all(*tables)


def single_step(
    spark: SparkSession, data_dir: str, output: str | None, name: str
) -> AbstractContextManager[Step]:
    """Open the only step of a job that reads `data_dir` and writes to `output`. A JDBC URL is never recorded there."""
    return Warehouse.for_job(
        spark, None if data_dir.startswith(JDBC_SCHEME) else data_dir, output
    ).step(name)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .selectExpr(f"CAST(NULL AS struct<{schema}>) AS row")
        .select("row.*")
        .limit(0)
    )


def _scan_parquet(spark: SparkSession, schema: str, paths: list[str]) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )


def _get_table_name(table: Table | str) -> str:
    return table.name if isinstance(table, Table) else table
