"""Load CSV feedback exports into the feedbacks table.

Invalid records are skipped and reported. A failed transfer, an unknown session or an overlong email
rejects the whole run. The three load modes differ in how they handle redelivered files:

- `load_feedbacks` applies all its input, so reloading duplicates anonymous feedback.
- `load_new_runs` tracks processed runs in a ledger and loads each run once.
- `load_with_retention` deduplicates by content, so it is safe even if old exports are resent as new runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from cursus.clock import Clock
from cursus.functions.domain import count_or_zero
from cursus.model import FEEDBACK_KEY, FEEDBACKS, SESSIONS
from cursus.operators.constraints import OrphanFinder, orphans
from cursus.operators.groups import union_all
from cursus.operators.running import with_running_totals
from cursus.operators.upsert import (
    PrefilterCallback,
    get_latest_per_key,
    find_inserts,
    upsert_by_key,
)
from cursus.plans.runs import (
    PublishHook,
    accepted_records,
    is_loaded,
    nothing_more,
    outcome,
    build_run_metrics,
    with_loaded_at,
)
from cursus.privacy.retention import comment_due, email_due, apply_retention
from cursus.sources.feeds import parse_feedback_entries
from cursus.sources.scratch import run_concurrently, stage
from cursus.sources.warehouse import Step, StepRecord, Warehouse

STEP = "load_feedbacks"
RUN_LOG = "feedback_runs"
FILE_LOG = "feedback_file_log"
REJECTS = "feedback_rejects"
LEDGER = "feedback_ledger"

FILE_KEY = ("run_id", "file_name")
RECORD_ORDER = (*FILE_KEY, "record_no")
UPDATED_COLUMNS = ("note_globale", "commentaire", "source_csv")
PERSONAL_COLUMNS = ("stagiaire_email", "commentaire")
REJECTION_REASONS = ("failed_transfer", "unknown_session", "long_email")


@dataclass(frozen=True)
class CsvRuns:
    """A batch of CSV runs: parsed entries, per-file `summaries`, and each run's `outcome` and valid record count."""

    entries: DataFrame
    summaries: DataFrame
    outcomes: DataFrame

    @classmethod
    def assess(
        cls,
        files: DataFrame,
        entries: DataFrame,
        sessions: DataFrame,
        find_orphans: OrphanFinder = orphans,
    ) -> CsvRuns:
        """Validate every run in `files` from its staged entries. A run without exports loads nothing."""
        summaries = stage(_summarise_files(entries))
        orphan_records = find_orphans(entries.filter("valid"), "session_id", sessions)
        return cls(
            entries,
            summaries,
            stage(_compute_run_outcomes(files, summaries, orphan_records)),
        )

    def accepted(self) -> DataFrame:
        """Return the valid records of the loaded runs."""
        return accepted_records(self.entries, self.outcomes)

    def file_log(self) -> DataFrame:
        """Return each export's summary, with its read, skipped and valid record counts and a `loaded` flag."""
        return self.summaries.join(
            self.outcomes.select("run_id", is_loaded().alias("loaded")), "run_id"
        )

    def insertions(self, stored: DataFrame, sieved: bool = False) -> DataFrame:
        """Return the run and file of each insert: every anonymous record, and the first record of each new key."""
        records = self.accepted()
        is_anonymous = isnull("stagiaire_email")
        first_per_key = (
            records.filter(~is_anonymous)
            .groupBy(*FEEDBACK_KEY)
            .agg(F.min(struct(*FILE_KEY)).alias("file"))
        )
        inserts = find_inserts(
            first_per_key if sieved else stage(first_per_key),
            stored,
            FEEDBACK_KEY,
            sieved,
        )
        return inserts.select("file.*").union(
            records.filter(is_anonymous).select(*FILE_KEY)
        )

    def file_effects(self, stored: DataFrame) -> DataFrame:
        """Return the file log, with the valid records of loaded files split into insert and update counts."""
        insert_counts = (
            self.insertions(stored)
            .groupBy(*FILE_KEY)
            .agg(count("*").alias("nb_inserted"))
        )
        nb_updated = when(
            col("loaded"), col("nb_valid") - count_or_zero("nb_inserted")
        ).otherwise(0)
        return (
            self.file_log()
            .join(insert_counts, list(FILE_KEY), "left")
            .select(
                *FILE_KEY,
                "loaded",
                "nb_read",
                "nb_skipped",
                count_or_zero("nb_inserted"),
                nb_updated.alias("nb_updated"),
            )
        )


def load_feedbacks(
    warehouse: Warehouse,
    files: DataFrame,
    clock: Clock,
    also_publish: PublishHook = nothing_more,
) -> StepRecord:
    """Load all valid runs, publishing the table, the rejects and the logs as one step."""
    with warehouse.step(STEP) as step:
        runs, records = _prepare_load(step, files, parse_feedback_entries(files), clock)
        run_concurrently(
            warehouse.spark,
            lambda: _upsert_feedbacks(step, records),
            lambda: _write_rejects(step, runs),
        )
        also_publish(step, runs.outcomes)
    return warehouse.last_step


def load_new_runs(warehouse: Warehouse, files: DataFrame, clock: Clock) -> StepRecord:
    """Load only the runs missing from the ledger and record them in it, including rejected runs.

    The table and the ledger are published in one step, so they stay consistent if the job is interrupted.
    """
    if warehouse.exists(LEDGER):
        files = files.join(warehouse.read(LEDGER), "run_id", "left_anti")
        if files.isEmpty():
            return warehouse.last_step
    invocation = int(warehouse.last_step.tokens.get(LEDGER, 0)) + 1
    with warehouse.step(LEDGER, str(invocation)) as step:
        max_id, nb_stored = _get_max_id_and_count(warehouse.read(FEEDBACKS))
        runs, records = _prepare_load(
            step, files, parse_feedback_entries(files), clock, max_id
        )

        def write_ledger(candidates: DataFrame) -> None:
            step.append(
                LEDGER, _build_ledger_entries(runs, candidates, nb_stored, invocation)
            )

        run_concurrently(
            warehouse.spark,
            lambda: _upsert_feedbacks(step, records, write_ledger),
            lambda: _write_rejects(step, runs),
        )
    return warehouse.last_step


def load_with_retention(
    warehouse: Warehouse, files: DataFrame, clock: Clock
) -> StepRecord:
    """Load feedback idempotently, applying the retention policy.

    Retention is applied to the table and to the records before anything is written, even to scratch space.
    An old export then matches its pseudonymised rows instead of restoring the removed values.
    """
    today = clock.today
    with warehouse.step(STEP) as step:
        runs, records = _prepare_load(
            step, files, apply_retention(parse_feedback_entries(files), today), clock
        )
        past_retention = warehouse.read(FEEDBACKS).filter(
            comment_due(today) | email_due(today)
        )
        affected = warehouse.around(FEEDBACKS, union_all(past_retention, records))
        stored = apply_retention(affected.rows, today)
        run_concurrently(
            warehouse.spark,
            lambda: step.replace(
                affected,
                merge_feedbacks(stored, deduplicate_anonymous_records(records, stored)),
            ),
            lambda: _write_rejects(step, runs),
        )
    return warehouse.last_step


def rejects(entries: DataFrame) -> DataFrame:
    """Return each skipped record's position and errors. Values are omitted to keep personal data out of logs."""
    # Exploding prevents Spark from inlining all the checks into a filter and evaluating them twice.
    return entries.select(
        *RECORD_ORDER, explode(array("errors")).alias("errors")
    ).dropna(subset="errors")


def get_max_id(stored: DataFrame) -> int:
    """Return the highest stored id, or 0 if the table is empty. New rows are numbered above it."""
    return stored.agg(coalesce(F.max("id"), lit(0))).first()[0]


def assign_ids(records: DataFrame, base_id: int) -> DataFrame:
    """Assign each timestamped record the `id` to use if it is inserted, increasing in load order above `base_id`.

    Each file reserves an id range, so only the file list is sorted, and a retried task produces the
    same ids. Records that are not inserted leave gaps.
    """
    order_by = ["loaded_at", *FILE_KEY]
    files = records.groupBy(*order_by).agg((F.max("record_no") - 1).alias("nb_read"))
    return _assign_ids_from_offsets(
        records, stage(_with_id_offset(files, order_by, base_id))
    )


def merge_feedbacks(
    stored: DataFrame, records: DataFrame, on_sieved: PrefilterCallback | None = None
) -> DataFrame:
    """Upsert records with assigned ids on the natural key. A new row takes the id and timestamp of its first record."""
    keys = [*FEEDBACK_KEY, "anonymous_id"]
    # Keeps anonymous records distinct, and salts the join key to avoid skew on days with many stored anonymous rows.
    anonymous_id = when(isnull("stagiaire_email"), col("id")).otherwise(0)
    records = records.withColumns(
        {"anonymous_id": anonymous_id, "source_csv": col("file_name")}
    )
    changes = get_latest_per_key(
        records,
        keys,
        ["id"],
        UPDATED_COLUMNS,
        id=F.min("id"),
        created_at=F.min("loaded_at"),
    )
    stored = stored.withColumn("anonymous_id", anonymous_id)
    return upsert_by_key(
        stored, changes, keys, UPDATED_COLUMNS, on_sieved=on_sieved
    ).drop("anonymous_id")


def deduplicate_anonymous_records(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop anonymous records that duplicate a stored anonymous row or an anonymous record with a lower assigned id."""
    is_anonymous = isnull("stagiaire_email")
    dedup_keys = ["session_id", "date_saisie", "note_globale", "commentaire"]
    # Stored rows get a null id, so they sort before all incoming records.
    occurrences = union_all(
        records.filter(is_anonymous), stored.filter(is_anonymous).select(*dedup_keys)
    )
    first_per_key = occurrences.groupBy(*dedup_keys).agg(
        F.min(struct("id", "file_name", "loaded_at")).alias("first")
    )
    return union_all(
        records.filter(~is_anonymous),
        first_per_key.select(*dedup_keys, "first.*").dropna(subset="id"),
    )


def _get_max_id_and_count(stored: DataFrame) -> tuple[int, int]:
    """Return the result of `get_max_id` and the row count from a single scan."""
    totals = stored.agg(F.max("id").alias("id"), count("*").alias("rows"))
    observation = Observation()
    # Observe after the aggregation so that a retried task cannot double-count its rows.
    return (
        get_max_id(totals.observe(observation, F.max("rows").alias("rows"))),
        observation.get["rows"],
    )


def _prepare_load(
    step: Step,
    files: DataFrame,
    entries: DataFrame,
    clock: Clock,
    max_id: int | None = None,
) -> tuple[CsvRuns, DataFrame]:
    """Return the validated runs and their accepted records, timestamped and with ids above the stored `max_id`.

    The logs are written first and then reused: the run log provides the outcomes and the file log the id offsets.
    """
    spark, (stored, sessions) = step.warehouse.spark, step.warehouse.read_all(
        FEEDBACKS, SESSIONS
    )
    # Null out personal data in invalid records: they have no reliable retention date, and only positions are reported.
    entries = entries.withColumns(
        {name: when(col("valid"), col(name)) for name in PERSONAL_COLUMNS}
    )
    staged, base_id = run_concurrently(
        spark,
        lambda: stage(entries),
        lambda: get_max_id(stored) if max_id is None else max_id,
    )
    file_stats = stage(_summarise_files(staged))
    run_log = _compute_run_outcomes(
        files, file_stats, orphans(staged.filter("valid"), "session_id", sessions)
    )
    summaries, outcomes = run_concurrently(
        spark,
        lambda: _with_id_offset(file_stats, FILE_KEY, base_id),
        lambda: step.write(
            RUN_LOG, run_log, **build_run_metrics(records_written="nb_valid")
        ),
    )
    runs = CsvRuns(staged, summaries, outcomes)
    return runs, accepted_records(
        _assign_ids_from_offsets(
            with_loaded_at(staged, clock), step.write(FILE_LOG, runs.file_log())
        ),
        outcomes,
    )


def _summarise_files(entries: DataFrame) -> DataFrame:
    """Return each export's record counts and flags for the file-level errors that reject its run."""
    return entries.groupBy(*FILE_KEY).agg(
        count("record_no").alias("nb_read"),
        count("errors").alias("nb_skipped"),
        count_if("valid").alias("nb_valid"),
        bool_or(~col("readable")).alias("failed_transfer"),
        bool_or("long_email").alias("long_email"),
    )


def _compute_run_outcomes(
    files: DataFrame, summaries: DataFrame, orphan_records: DataFrame
) -> DataFrame:
    runs = union_all(
        files.selectExpr("run_id", "0 AS nb_valid"),
        summaries,
        orphan_records.selectExpr("run_id", "true AS unknown_session"),
    ).groupBy("run_id")
    return runs.agg(
        outcome({reason: bool_or(reason) for reason in REJECTION_REASONS}),
        F.sum("nb_valid").alias("nb_valid"),
    )


def _with_id_offset(
    files: DataFrame, order_by: Sequence[str], base_id: int
) -> DataFrame:
    """Add a per-file `id_offset`, such that a record's id is `id_offset + record_no`."""
    running_totals = with_running_totals(files, [], order_by, reserved="nb_read")
    return running_totals.withColumn(
        "id_offset", col("reserved") - col("nb_read") + base_id - 1
    ).drop("reserved")


def _assign_ids_from_offsets(records: DataFrame, files: DataFrame) -> DataFrame:
    with_offset = records.join(files.select(*FILE_KEY, "id_offset"), list(FILE_KEY))
    return with_offset.withColumn("id", col("id_offset") + col("record_no")).drop(
        "id_offset"
    )


def _upsert_feedbacks(
    step: Step, records: DataFrame, on_sieved: PrefilterCallback | None = None
) -> None:
    affected = step.warehouse.around(FEEDBACKS, records)
    step.replace(affected, merge_feedbacks(affected.rows, records, on_sieved))


def _write_rejects(step: Step, runs: CsvRuns) -> None:
    step.write(REJECTS, rejects(runs.entries), records_skipped=count("*"))


def _build_ledger_entries(
    runs: CsvRuns, candidates: DataFrame, nb_stored: int, invocation: int
) -> DataFrame:
    insert_counts = (
        runs.insertions(candidates, sieved=True)
        .groupBy("run_id")
        .agg(count("*").alias("nb_added"))
    )
    run_stats = runs.outcomes.join(insert_counts, "run_id", "left").withColumn(
        "nb_added", count_or_zero("nb_added")
    )
    return with_running_totals(
        run_stats, [], ["run_id"], added_so_far="nb_added"
    ).select(
        "run_id",
        lit(invocation).alias("invocation"),
        is_loaded().alias("loaded"),
        when(is_loaded(), col("nb_valid")).otherwise(0).alias("nb_written"),
        (col("added_so_far") + nb_stored).alias("nb_rows_after"),
    )
