"""Run all loads and retention in dependency order, skipping completed steps on restart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, xxhash64

from cursus.clock import Clock
from cursus.model import FEEDS, STORED_TABLES
from cursus.operators.groups import splittable_join, union_all
from cursus.plans import api_load, contract_load, feedback_load, retention
from cursus.plans.runs import is_loaded
from cursus.sources.landing import read_landed
from cursus.sources.warehouse import Step, Warehouse


def create_tables(warehouse: Warehouse) -> None:
    """Create the five tables with no rows, skipping any that already exist."""
    missing = [table for table in STORED_TABLES if not warehouse.exists(table)]
    if missing:
        with warehouse.step("create_tables") as step:
            for table in missing:
                step.create(table)


def refresh(
    warehouse: Warehouse, landing_dir: str, clock: Clock, refresh_id: str | None = None
) -> None:
    """Load sessions, then the feedback and contracts that reference them, then apply retention.

    Each load records its loaded input in a ledger. Later refreshes process only new runs, late-arriving exports
    and rejected runs, which may now be valid. These are applied on top of previously loaded data.

    Steps already published under `refresh_id` are skipped, so a restart matches an uninterrupted run. The id defaults
    to the date plus a fingerprint of the landed files. A rejected retention step does not roll back the loads.
    """
    responses, pages, exports, contracts = landed = [
        read_landed(warehouse.spark, landing_dir, feed) for feed in FEEDS
    ]
    refresh_id = refresh_id or f"{clock.today}:{_fingerprint_landed_files(landed)}"

    def load_incrementally(
        step_name: str, load: Callable, key: list[str], *feeds: DataFrame
    ) -> None:
        def record_progress(step: Step, outcomes: DataFrame) -> None:
            step.append(
                ledger,
                feeds[0]
                .select(*key)
                .distinct()
                .join(outcomes.filter(is_loaded()), "run_id", "semi"),
            )
            step.tokens[step_name] = refresh_id

        if warehouse.finished(step_name, refresh_id):
            return
        ledger = f"{step_name}_taken"
        if warehouse.exists(ledger):
            feeds = [
                splittable_join(files, warehouse.read(ledger), key, "left_anti")
                for files in feeds
            ]
        load(warehouse, *feeds, clock, also_publish=record_progress)

    load_incrementally(api_load.STEP, api_load.load_api, ["run_id"], responses, pages)
    load_incrementally(
        feedback_load.STEP,
        feedback_load.load_feedbacks,
        ["run_id", "file_name"],
        exports,
    )
    load_incrementally(
        contract_load.STEP, contract_load.load_contracts, ["run_id"], contracts
    )
    if not warehouse.finished(retention.STEP, refresh_id):
        retention.enforce_retention(warehouse, clock, refresh_id)


def bootstrap_warehouse(warehouse: Warehouse, landing_dir: str, clock: Clock) -> None:
    """Build a warehouse from landed files alone."""
    create_tables(warehouse)
    refresh(warehouse, landing_dir, clock)


def _fingerprint_landed_files(landed: list[DataFrame]) -> str:
    """Return a hash of the landed files' keys, ignoring order and duplicates."""
    file_hashes = (
        df.select(xxhash64(lit(feed.name), *feed.key).alias("file"))
        for feed, df in zip(FEEDS, landed)
    )
    return (
        union_all(*file_hashes).distinct().agg(F.hex(bit_xor("file"))).first()[0]
        or "none"
    )
