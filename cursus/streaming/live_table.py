"""Partitioned tables maintained by a stream. Each micro-batch rewrites only the partitions containing its keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cursus.sources.layout import Layout
from cursus.sources.warehouse import RewriteScope, Step, Warehouse


@dataclass(frozen=True)
class LiveTable:
    """A table in `warehouse` that falls back to the `initial` rows until its first batch is committed."""

    warehouse: Warehouse
    name: str
    slice_of: str
    initial: DataFrame

    def read(self) -> DataFrame:
        """Return the committed rows, or `initial` before the first commit."""
        return (
            self.warehouse.read(self.name)
            if self.warehouse.has(self.name)
            else self.initial
        )

    def around(self, changes: DataFrame) -> RewriteScope:
        """Return the partitions affected by `changes`, or the whole table for the first batch."""
        if self.warehouse.has(self.name):
            return self.warehouse.around(self.name, changes)
        return RewriteScope(self.name, self.initial)

    def replace(self, step: Step, scope: RewriteScope, rows: DataFrame) -> DataFrame:
        """Replace the partitions in `scope` with `rows` and return the rows as written."""
        if not self.warehouse.has(self.name):
            step.create(self.name, Layout(slice_of=self.slice_of))
        return step.replace(scope, rows.select(*self.initial.columns))
