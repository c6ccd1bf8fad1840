"""Test streaming jobs with out-of-order micro-batches, failures just before and after a commit, and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from cursus.model import FEEDBACKS
from cursus.plans.expiry import find_expired_versions
from cursus.queries import equivalent_sql, loads, privacy, reports, streams
from cursus.sources import filesystem
from cursus.sources.warehouse import Warehouse
from cursus.streaming.runner import NotAStream
from tests.support import by_hand, expected, rows
from tests.support.tables import (
    assert_same_rows,
    read_tables,
    run_sql,
    write_parquet_file,
    write_tables,
)

STREAMED_TABLES = {
    "stream_ingest_feedbacks": ["feedback_files"],
    "stream_load_contrats": ["contract_files"],
    "stream_session_headcounts": ["trainee_pages"],
    "stream_contracts_awaiting_session": ["contract_files", "session_responses"],
    "stream_run_completeness": ["trainee_pages"],
    "stream_reject_rates": ["feedback_files"],
    "stream_trailing_week_ratings": ["db_feedbacks"],
    "stream_low_rating_alerts": ["db_feedbacks"],
}


def write_micro_batch(
    folder, table: str, batch_no: int, batch_rows: list[dict]
) -> None:
    write_parquet_file(
        folder / f"{table}.parquet" / f"{batch_no}.parquet", table, batch_rows
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_independent_of_order_batching_and_restarts(
    spark, awkward, tmp_path, monkeypatch, name
):
    data = read_tables(awkward)
    tables = STREAMED_TABLES[name]
    original_create_text = filesystem.create_text
    data_dir = write_tables(tmp_path, **data | dict.fromkeys(tables))
    shuffled = {
        table: random.Random(2).sample(data[table], len(data[table]))
        for table in tables
    }

    def run_with_batch(batch_no: int):
        for table in tables:
            write_micro_batch(tmp_path, table, batch_no, shuffled[table][batch_no::3])
        return getattr(streams, name)(
            spark, data_dir, output=str(tmp_path / "out"), files_per_batch=1
        )

    def fail_after_commit(*args):
        original_create_text(*args)
        raise InterruptedError

    def fail_before_commit(*_):
        raise InterruptedError

    for batch_no, failing_commit in enumerate([fail_after_commit, fail_before_commit]):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(filesystem, "create_text", failing_commit)
            run_with_batch(batch_no)

    expected_rows = (
        getattr(expected, name)(data)
        if hasattr(expected, name)
        else run_sql(awkward, equivalent_sql(name))
    )
    assert_same_rows(run_with_batch(2), list(expected_rows))
    assert Warehouse(spark, str(tmp_path / "out")).last_step.number == 3


def test_batch_rewrites_only_affected_month_partitions_and_quarantines_bad_records(
    spark, tmp_path
):
    # The emails are synthetic.
    data_dir = write_tables(
        tmp_path, db_sessions=[rows.session(1)], feedback_files=None
    )
    out = str(tmp_path / "out")
    newer_export = rows.export(5, "1;a@example.test;2026-03-01;5;", "1;;2026-01-01;3;")
    late_export = rows.export(
        4,
        "1;a@example.test;2026-03-01;1;",
        "9;;2026-01-01;3;",
        "1;;hier;3;",
        f"1;{'a' * 256};2026-01-01;3;",
    )
    loads.slice_stored_tables(spark, data_dir, output=out)
    for batch_no, batch_rows in enumerate(
        [[newer_export], [late_export, newer_export, rows.export(6, body=None)]]
    ):
        write_micro_batch(tmp_path, "feedback_files", batch_no, batch_rows)
        result_df = streams.stream_ingest_feedbacks(spark, data_dir, output=out)
    assert sorted(row.note_globale for row in result_df.collect()) == [3, 5]
    warehouse = Warehouse(spark, out)
    rewritten_paths = [
        path
        for path, _ in find_expired_versions(warehouse)
        if "db_feedbacks.parquet/slice=" in path
    ]
    assert (len(warehouse.paths(FEEDBACKS)), len(rewritten_paths)) == (2, 0)
    assert {
        (row.run_id, row.record_no, row.rule)
        for row in warehouse.read("feedback_quarantine").collect()
    } == {
        (4, 3, "unknown_session"),
        (4, 4, "date_saisie"),
        (4, 5, "long_email"),
        (6, None, "failed_transfer"),
    }


def test_streamed_rows_are_visible_to_reports_and_retention_and_stay_pseudonymized(
    spark, tmp_path
):
    # The email and comments are synthetic.
    parent_tables = dict(db_clients=[rows.client(1)], db_sessions=[rows.session(1)])
    out = str(tmp_path / "out")
    contracts = [rows.contract_file(1, rows.contract(1))]
    data_dir = write_tables(
        tmp_path, feedback_files=None, contract_files=contracts, **parent_tables
    )
    streams.stream_load_contrats(spark, data_dir, output=out)
    assert reports.contrats_actifs(spark, out).first().nb_contrats_actifs == 1
    assert streams.stream_low_rating_alerts(spark, out).isEmpty()

    write_micro_batch(
        tmp_path,
        "feedback_files",
        0,
        [rows.export(1, "1;a@example.test;2025-01-10;2;Trop long")],
    )
    streams.stream_ingest_feedbacks(spark, data_dir, output=out)
    assert reports.feedback_lines(spark, out).first().commentaire == "Trop long"
    privacy.apply_retention(spark, out, output=out)
    write_micro_batch(
        tmp_path,
        "feedback_files",
        1,
        [rows.export(2, "1;a@example.test;2025-01-10;3;Bis", "1;;2025-01-10;4;Ter")],
    )
    actual_rows = (
        streams.stream_ingest_feedbacks(spark, data_dir, output=out)
        .orderBy("note_globale")
        .collect()
    )
    assert [
        (row.stagiaire_email, row.note_globale, row.commentaire) for row in actual_rows
    ] == [
        (by_hand.pseudonym("a@example.test"), 3, None),
        (None, 4, None),
    ]
    with pytest.raises(NotAStream, match="Jobs rewrite db_feedbacks"):
        streams.stream_low_rating_alerts(spark, out)


def test_later_good_ratings_clear_low_rating_alert(spark, tmp_path):
    data_dir = write_tables(tmp_path, db_feedbacks=None)
    out = str(tmp_path / "out")
    nb_alerts = []
    for batch_no, ratings in enumerate([[1, 1, 2, 5, 5, 5], [4]]):
        batch_rows = [
            rows.feedback(10 * batch_no + id, note_globale=rating)
            for id, rating in enumerate(ratings)
        ]
        write_micro_batch(tmp_path, "db_feedbacks", batch_no, batch_rows)
        nb_alerts.append(
            streams.stream_low_rating_alerts(spark, data_dir, output=out).count()
        )
    assert nb_alerts == [1, 0]


def test_local_mode_limits_state_partitions_and_preserves_session_config(
    spark, awkward, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "2000"})
    streams.stream_trailing_week_ratings(spark, awkward, output=str(tmp_path))
    assert (
        len(list(tmp_path.glob("_streams/*/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
