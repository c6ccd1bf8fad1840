"""Test how many times jobs scan their tables, and that edge-case rows give the same result under any query plan.

All names, emails and comments are synthetic.
"""

from datetime import date, datetime

import pytest

from cursus.model import FEEDBACKS
from cursus.operators.upsert import upsert_by_id
from cursus.queries import loads
from cursus.sources.warehouse import Warehouse
from tests.support import rows
from tests.support.reads import count_rows_read
from tests.support.tables import write_tables
from tests.test_jobs import PARENT_TABLES, values
from tests.test_operators import sort_rows, collect_sorted_tuples


def test_batch_too_large_to_broadcast_is_merged_in_one_scan(
    spark, many_tasks, tmp_path
):
    spark.range(1_000).selectExpr("id", "'old' AS value").write.parquet(
        path := str(tmp_path / "stored")
    )
    stored_df = spark.read.parquet(path)
    merged_df = upsert_by_id(
        stored_df, spark.range(950, 1_050).selectExpr("id", "'new' AS value"), ["value"]
    )
    assert count_rows_read(spark, tmp_path, merged_df.collect) == 1_100


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_upsert_by_id_handles_null_ids_duplicate_ids_and_empty_inputs(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    old_rows = [
        (1, "a", 1, None, "x"),
        (1, "b", None, "old", "x"),
        (2, "c", 9, "old", "x"),
        (None, None, None, None, None),
    ]
    new_rows = [
        (1, None, 5, "new"),
        (2, "z", 5, "new"),
        (3, "z", None, "new"),
        (None, "z", 5, "new"),
    ]
    stored_df = spark.createDataFrame(
        old_rows, "id long, value string, version int, origin string, remark string"
    )
    changes_df = spark.createDataFrame(
        new_rows, "id int, value string, version int, origin string"
    )

    def upsert_and_collect(stored_df, changes_df):
        return collect_sorted_tuples(
            upsert_by_id(stored_df, changes_df, ["value", "version"], "version")
        )

    updated = [(1, None, 5, None, "x"), (1, None, 5, "old", "x")]
    inserted = [(*row, None) for row in new_rows]
    assert upsert_and_collect(stored_df, changes_df) == sort_rows(
        [*updated, *old_rows[2:], *inserted[2:]]
    )
    assert upsert_and_collect(stored_df.limit(0), changes_df) == sort_rows(inserted)
    assert upsert_and_collect(stored_df, changes_df.limit(0)) == sort_rows(old_rows)


def test_csv_load_computes_file_summaries_once(spark, tmp_path):
    files = [rows.export(1, *["1;a@example.test;2026-03-01;4;"] * 1_000)]
    data_dir = write_tables(tmp_path, feedback_files=files, **PARENT_TABLES)
    # One scan each for the summaries, the unknown sessions, the rejects and the merge.
    assert (
        count_rows_read(
            spark, tmp_path, lambda: loads.ingest_feedbacks(spark, data_dir)
        )
        // 1_000
        == 4
    )


def test_ledger_adds_no_scan_of_stored_table(spark, tmp_path):
    stored_rows = list(map(rows.feedback, range(1_000)))
    files = [rows.export(1, "1;t1@example.test;2026-03-10;4;")]
    data_dir = write_tables(
        tmp_path, db_feedbacks=stored_rows, feedback_files=files, **PARENT_TABLES
    )
    # One scan each for the max id, the candidate matches and the unchanged rows.
    assert (
        count_rows_read(
            spark, tmp_path, lambda: loads.load_new_feedback_runs(spark, data_dir)
        )
        // 1_000
        == 3
    )


@pytest.mark.parametrize(
    "table, nb_rows", [("plain", [6, 7]), ("sliced", [6, 7]), ("empty", [3, 4])]
)
def test_ledger_counts_duplicate_ids_null_keys_and_untouched_partitions(
    spark, tmp_path, table, nb_rows
):
    stored_rows = [
        rows.feedback(1),
        rows.feedback(1),
        rows.feedback(None, stagiaire_email=None),
    ]
    stored_rows = (
        []
        if table == "empty"
        else [*stored_rows, rows.feedback(2, date_saisie=date(2025, 1, 10))]
    )
    lines = [
        f"1;{email};2026-03-10;4;"
        for email in ("t1@example.test", "new@example.test", "")
    ]
    files = [
        rows.export(1, *lines),
        rows.export(2, *lines, received_at=datetime(2026, 3, 12)),
    ]
    data_dir = write_tables(
        tmp_path, db_feedbacks=stored_rows, feedback_files=files, **PARENT_TABLES
    )
    out = str(tmp_path / "out")
    if table == "sliced":
        loads.slice_stored_tables(spark, data_dir, output=out)
    ledger_df = loads.resume_feedback_load(spark, data_dir, output=out)
    assert values(ledger_df, "invocation", "nb_rows_after") == list(
        enumerate(nb_rows, 1)
    )
    assert Warehouse(spark, out).read(FEEDBACKS).count() == nb_rows[-1]
