"""Tests for job outputs, run logs, failure recovery and reruns.

Email addresses, phone numbers and feedback comments are synthetic.
"""

from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from cursus.clock import SNAPSHOT_CLOCK, Clock
from cursus.model import CONTRACTS, FEEDBACKS, STORED_TABLES, TRAINEES
from cursus.plans import contract_load, feedback_load
from cursus.queries import loads, privacy, quality
from cursus.sources.warehouse import DONE, REFUSED, Warehouse
from tests.support import by_hand, expected, rows
from tests.support.tables import (
    assert_same_rows,
    read_tables,
    collect_rows,
    renumber_new_ids,
    write_tables,
)

PARENT_TABLES = dict(db_clients=[rows.client(1)], db_sessions=[rows.session(1)])
OLD_RECORD = "1;old@example.test;2025-01-10;2;Trop long"


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def read_output_as_text(output_dir: str) -> str:
    return str(
        [
            pq.read_table(file).to_pylist()
            for file in Path(output_dir).rglob("part-*.parquet")
        ]
    )


def values(df, *columns) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


def test_api_load_logs_runs_and_drops_disallowed_pii(spark, tmp_path, out):
    ended_yesterday = rows.session_item(2, date_fin=SNAPSHOT_CLOCK.today - timedelta(1))
    ends_today = rows.session_item(3, date_fin=SNAPSHOT_CLOCK.today)
    trainees = [
        rows.trainee(id, session_id=id, telephone_personnel="0639980000")
        for id in (1, 2, 3)
    ]
    data_dir = write_tables(
        tmp_path,
        db_stagiaires=[rows.trainee(1)],
        session_responses=[
            rows.response(1, ended_yesterday, ends_today, ends_today),
            rows.response(2, rows.session_item(9, code="ABC-1")),
        ],
        trainee_pages=[rows.page(1, *trainees), rows.page(2)],
        **PARENT_TABLES,
    )
    loads.ingest_sessions(spark, data_dir, output=out)
    warehouse = Warehouse(spark, out)
    assert values(warehouse.read(TRAINEES), "id", "email") == [
        (1, None),
        (2, None),
        (3, "t3@example.test"),
    ]
    assert values(warehouse.read("api_runs"), "run_id", "outcome") == [
        (1, "loaded"),
        (2, "code_clash"),
    ]
    assert warehouse.last_step.figures == dict(
        runs_loaded=1,
        runs_refused=1,
        clients_written=1,
        sessions_written=3,
        trainees_written=3,
    )
    assert "0639980000" not in read_output_as_text(
        out
    ) and "t2@" not in read_output_as_text(out)


def test_csv_load_logs_rejections_and_duplicates_anonymous_rows_on_rerun(
    spark, tmp_path, out
):
    files = [
        rows.export(
            1,
            "1;a@example.test;2026-03-01;4;",
            "1;a@example.test;2026-03-01;99;secret",
            "1; ;2026-03-01;3;",
        ),
        rows.export(2, "7;;2026-03-01;4;"),
        rows.export(3, body=None),
        rows.export(4, f"1;{'a' * 256};2026-03-01;4;"),
    ]
    data_dir = write_tables(tmp_path, feedback_files=files, **PARENT_TABLES)
    assert values(
        loads.ingest_feedbacks(spark, data_dir, output=out), "note_globale"
    ) == [(3,), (4,)]
    assert values(
        loads.ingest_feedbacks(spark, data_dir, output=out), "note_globale"
    ) == [(3,), (3,), (4,)]
    warehouse = Warehouse(spark, out)
    outcomes = ["loaded", "unknown_session", "failed_transfer", "long_email"]
    assert values(warehouse.read("feedback_runs"), "run_id", "outcome") == list(
        enumerate(outcomes, 1)
    )
    assert values(warehouse.read("feedback_rejects"), "*") == [
        (1, "a.csv", 3, "note_globale")
    ]
    assert values(
        warehouse.read("feedback_file_log").filter("loaded"), "nb_read", "nb_valid"
    ) == [(3, 2)]
    assert warehouse.last_step.figures == dict(
        runs_loaded=1, runs_refused=3, records_written=2, records_skipped=1
    )
    assert "secret" not in read_output_as_text(out)


def test_contract_load_logs_rejection_reasons_and_is_idempotent(spark, tmp_path, out):
    invalid = [
        rows.contract(2, statut=None),
        rows.contract(2, client_id=9),
        rows.contract(2, session_id=9),
    ]
    files = [
        rows.contract_file(1, rows.contract(1), rows.contract(1, statut="solde")),
        rows.contract_file(2, body="{}"),
    ]
    files += [
        rows.contract_file(run_id, item, rows.contract(2))
        for run_id, item in enumerate(invalid, 3)
    ]
    data_dir = write_tables(tmp_path, contract_files=files, **PARENT_TABLES)
    for clock in (SNAPSHOT_CLOCK, Clock.parse("2027-01-01")):
        loaded_df = loads.load_contrats(spark, data_dir, output=out, clock=clock)
        assert collect_rows(loaded_df) == [
            rows.contract(1, statut="solde", created_at=SNAPSHOT_CLOCK.now)
        ]
    warehouse = Warehouse(spark, out)
    outcomes = [
        "loaded",
        "unreadable",
        "invalid_record",
        "unknown_client",
        "unknown_session",
    ]
    assert values(warehouse.read("contract_runs"), "run_id", "outcome") == list(
        enumerate(outcomes, 1)
    )
    assert warehouse.last_step.figures["records_written"] == 2


def test_retention_cutoffs_are_exclusive(spark, tmp_path, out):
    feedbacks = [
        rows.feedback(age, date_saisie=SNAPSHOT_CLOCK.today - timedelta(age))
        for age in (30, 31, 180, 181)
    ]
    result_df = privacy.apply_retention(
        spark, write_tables(tmp_path, db_feedbacks=feedbacks), output=out
    )
    assert values(result_df, "id", "commentaire", "stagiaire_email") == [
        (30, "Bien", "t30@example.test"),
        (31, None, "t31@example.test"),
        (180, None, "t180@example.test"),
        (181, None, by_hand.pseudonym("t181@example.test")),
    ]
    assert Warehouse(spark, out).last_step.figures == dict(
        collisions=0, comments_purged=3, emails_pseudonymised=1
    )


def test_reloading_old_export_blocks_retention_until_repaired(spark, tmp_path, out):
    pseudonymised = by_hand.treated(
        rows.feedback(
            1, stagiaire_email="old@example.test", date_saisie=date(2025, 1, 10)
        )
    )
    other_rows = [rows.feedback(2), rows.feedback(3, stagiaire_email=None)]
    data_dir = write_tables(
        tmp_path,
        db_feedbacks=[pseudonymised, *other_rows],
        feedback_files=[rows.export(1, OLD_RECORD)],
        **PARENT_TABLES,
    )
    reloaded_rows = collect_rows(loads.ingest_feedbacks(spark, data_dir, output=out))

    assert_same_rows(privacy.apply_retention(spark, out, output=out), reloaded_rows)
    warehouse = Warehouse(spark, out)
    assert warehouse.last_step.outcome == REFUSED
    assert values(
        warehouse.read("retention_collisions"), "pseudonymised_id", "clear_id"
    ) == [(1, 4)]

    repaired_df = privacy.repair_retention(spark, out, output=out)
    assert_same_rows(
        repaired_df,
        [pseudonymised | dict(note_globale=2, source_csv="a.csv"), *other_rows],
    )


def test_load_with_retention_never_writes_expired_pii_and_is_idempotent(
    spark, tmp_path, out
):
    data_dir = write_tables(
        tmp_path,
        feedback_files=[rows.export(1, OLD_RECORD, "1;;2025-01-10;3;Trop long")],
        **PARENT_TABLES,
    )
    loads.ingest_feedbacks_with_retention(spark, data_dir, output=out)
    first_run_rows = collect_rows(Warehouse(spark, out).read(FEEDBACKS))
    loads.ingest_feedbacks_with_retention(spark, data_dir, output=out)
    assert_same_rows(Warehouse(spark, out).read(FEEDBACKS), first_run_rows)
    assert [row["created_at"] for row in first_run_rows] == [SNAPSHOT_CLOCK.now] * 2
    assert "@" not in read_output_as_text(
        out
    ) and "Trop long" not in read_output_as_text(out)


def test_load_with_retention_stages_no_pii_when_date_is_invalid(
    spark, tmp_path, out, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        feedback_files=[rows.export(1, OLD_RECORD.replace("-01-", "-1-"))],
        **PARENT_TABLES,
    )
    staged_rows = []
    original_stage = feedback_load.stage
    monkeypatch.setattr(
        feedback_load,
        "stage",
        lambda df: staged_rows.extend(df.collect()) or original_stage(df),
    )
    loads.ingest_feedbacks_with_retention(spark, data_dir, output=out)
    assert (
        "date_saisie" in str(staged_rows)
        and "@" not in str(staged_rows)
        and "Trop long" not in str(staged_rows)
    )


def test_run_is_rejected_when_new_client_siret_is_duplicate_or_too_long(
    spark, tmp_path, out
):
    items = [
        rows.session_item(run_id, client_id=client_id)
        for run_id, client_id in enumerate([7, 10**12, 8])
    ]
    data_dir = write_tables(
        tmp_path,
        db_clients=[rows.client(1, siret="FR00000000007")],
        session_responses=[
            rows.response(run_id, item) for run_id, item in enumerate(items)
        ],
        trainee_pages=[
            rows.page(run_id, rows.trainee(run_id, session_id=run_id))
            for run_id in range(3)
        ],
    )
    assert values(loads.ingest_stagiaires(spark, data_dir, output=out), "id") == [(2,)]
    warehouse = Warehouse(spark, out)
    outcomes = ["siret_taken", "siret_too_long", "loaded"]
    assert values(warehouse.read("api_runs"), "run_id", "outcome") == list(
        enumerate(outcomes)
    )
    assert [values(warehouse.read(table), "id") for table in STORED_TABLES[:2]] == [
        [(1,), (8,)],
        [(2,)],
    ]


def test_scheduled_refresh_loads_each_export_once_and_retries_rejected_runs(
    spark, tmp_path, out
):
    initial_files = [
        rows.export(1, "1;;2026-03-01;1;"),
        rows.export(2, "2;;2026-03-01;2;"),
    ]
    data_dir = write_tables(tmp_path, feedback_files=initial_files, **PARENT_TABLES)
    loads.full_refresh(spark, data_dir, output=out)
    new_files = [
        rows.export(1, "1;;2026-03-01;3;", file_name="late.csv"),
        rows.export(3, "1;;2026-03-01;4;"),
    ]
    new_session = dict(
        session_responses=[rows.response(1, rows.session_item(2))],
        trainee_pages=[rows.page(1)],
    )
    write_tables(
        tmp_path,
        feedback_files=initial_files + new_files,
        **new_session,
        **PARENT_TABLES,
    )
    for _ in range(2):
        loads.full_refresh(spark, data_dir, output=out)
    warehouse = Warehouse(spark, out)
    assert values(warehouse.read(FEEDBACKS), "note_globale") == [(1,), (2,), (3,), (4,)]
    assert warehouse.last_step.number == 8


def test_incremental_load_matches_full_load_and_rerun_is_noop(spark, awkward, out):
    loads.resume_feedback_load(spark, awkward, output=out)
    loads.load_new_feedback_runs(spark, awkward, output=out)
    warehouse = Warehouse(spark, out)
    data = read_tables(awkward)
    actual = renumber_new_ids(
        collect_rows(warehouse.read(FEEDBACKS)), data["db_feedbacks"]
    )
    assert_same_rows(actual, expected.ingest_feedbacks(data))
    assert [step.name for step in warehouse.history()] == [feedback_load.LEDGER] * 2


def test_interrupted_refresh_resumes_without_repeating_steps(
    spark, awkward, out, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(contract_load, "merge_contracts", interrupt)
        loads.full_refresh(spark, awkward, output=out)
    assert_same_rows(
        loads.full_refresh(spark, awkward, output=out),
        list(expected.full_refresh(read_tables(awkward))),
    )
    steps = [(step.name, step.outcome) for step in Warehouse(spark, out).history()]
    assert steps == [
        ("load_api", DONE),
        ("load_feedbacks", DONE),
        ("load_contracts", DONE),
        ("retention", REFUSED),
    ]


def test_replay_matches_daily_loads_regardless_of_previous_replays(
    spark, tmp_path, out
):
    def received_on(day: int) -> dict:
        return {"received_at": datetime(2026, 3, day, 9)}

    # Run 2 references a session from run 1 and reuses the code that run 1 freed; run 3 references a session from run 2.
    items_by_run = [
        [rows.session_item(1, code="NEW-1"), rows.session_item(2)],
        [rows.session_item(3, code="ABC-1")],
        [],
    ]
    key_expiring_march_3 = "1;a@example.test;2025-09-03"
    data_dir = write_tables(
        tmp_path,
        session_responses=[
            rows.response(run_id, *items, **received_on(run_id))
            for run_id, items in enumerate(items_by_run, 1)
        ],
        trainee_pages=[
            rows.page(
                run_id,
                rows.trainee(run_id, session_id=max(run_id, 2)),
                **received_on(run_id),
            )
            for run_id in (1, 2, 3)
        ],
        feedback_files=[
            rows.export(
                9,
                f"{key_expiring_march_3};1;Un",
                "2;;2026-02-05;5;Anonyme",
                **received_on(1),
            ),
            rows.export(8, "3;;2026-03-01;4;Trop tôt", **received_on(1)),
            rows.export(7, f"{key_expiring_march_3};2;Deux", **received_on(3)),
            rows.export(6, f"{key_expiring_march_3};3;Trois", **received_on(6)),
        ],
        contract_files=[
            rows.contract_file(
                run_id, rows.contract(run_id, session_id=3), **received_on(run_id)
            )
            for run_id in (1, 2)
        ],
        **PARENT_TABLES,
    )
    for as_of, first_rejected_date in [
        (date(2026, 3, 16), "2026-03-06"),
        (date(2026, 3, 4), None),
    ]:
        loads.replay_run_history(
            spark, data_dir, output=out, clock=Clock.parse(str(as_of))
        )
        warehouse = Warehouse(spark, out)
        data = read_tables(data_dir)
        expected.replay_run_history(data, as_of)
        assert (len(data["db_stagiaires"]), len(data["db_contrats"])) == (3, 1)
        for table in STORED_TABLES:
            actual = collect_rows(warehouse.read(table))
            assert_same_rows(
                renumber_new_ids(actual, []) if table == FEEDBACKS else actual,
                data[table.name],
            )
        assert (
            warehouse.last_step.figures["retention_refused_from"] == first_rejected_date
        )


@pytest.mark.parametrize(
    ("job", "figure"),
    [
        (privacy.apply_retention, "emails_pseudonymised"),
        (privacy.retention_by_session_end, "comments_purged"),
        (privacy.purge_identifying_comments, "comments_purged"),
        (privacy.mask_stale_emails, "emails_erased"),
        (privacy.expire_after_five_years, "rows_deleted"),
        (quality.drop_reloaded_anonymous_feedbacks, "rows_dropped"),
    ],
)
def test_cleanup_deletes_only_reported_rows_and_is_idempotent(
    spark, test_data, out, job, figure
):
    data_dir = str(test_data / "sf0.001")
    job(spark, data_dir, output=out)
    job(spark, data_dir, output=out)
    warehouse = Warehouse(spark, out)
    input_tables = read_tables(data_dir)
    first_count, second_count = (step.figures[figure] for step in warehouse.history())
    deleted_count = sum(
        len(input_tables[table.name]) - warehouse.read(table).count()
        for table in STORED_TABLES
    )
    assert first_count > 0 and second_count == 0
    assert deleted_count == (first_count if figure.startswith("rows_") else 0)


@pytest.mark.parametrize(
    ("check", "failures"),
    [
        (quality.check_not_null, [("contrats.statut.required", 1, 7)]),
        (
            quality.check_unique,
            [("sessions.code.unique", 2, 1), ("stagiaires.id.unique", 2, 5)],
        ),
        (quality.check_type_limits, [("sessions.titre.length", 1, 2)]),
    ],
)
def test_constraint_checks_detect_injected_violations(spark, tmp_path, check, failures):
    data_dir = write_tables(
        tmp_path,
        db_sessions=[
            rows.session(1, titre="é" * 255),
            rows.session(2, code="ABC-1", titre="é" * 256),
        ],
        db_stagiaires=[rows.trainee(5), rows.trainee(5, email=None)],
        db_feedbacks=[rows.feedback(id, stagiaire_email=None) for id in (1, 2)],
        db_contrats=[rows.contract(7, statut=None)],
    )
    assert (
        values(
            check(spark, data_dir).filter("nb_failed > 0"),
            "check_name",
            "nb_failed",
            "first_id",
        )
        == failures
    )


@pytest.mark.usefixtures("many_tasks")
def test_clustering_preserves_rows_in_disjoint_sorted_files_after_load(
    spark, sample, out
):
    loads.write_clustered_tables(spark, sample, output=out)
    loads.load_contrats(spark, sample, output=out)
    warehouse = Warehouse(spark, out)
    data = read_tables(sample)
    by_hand.load_contracts(data)
    for table in STORED_TABLES:
        assert_same_rows(warehouse.read(table), data[table.name])
    for table, cluster_cols in [
        (FEEDBACKS, ["session_id"]),
        (CONTRACTS, ["statut", "date_signature"]),
    ]:
        files = [
            pq.read_table(urlparse(file).path, columns=cluster_cols)
            for file in sorted(warehouse.read(table).inputFiles())
        ]
        keys = [tuple(row.values()) for file in files for row in file.to_pylist()]
        assert len(files) > 4 and keys == sorted(keys)


def test_partitioning_does_not_change_refresh_results(spark, awkward, out):
    loads.slice_stored_tables(spark, awkward, output=out)
    loads.full_refresh(spark, awkward, output=out)
    warehouse = Warehouse(spark, out)
    data = read_tables(awkward)
    existing_feedbacks = data["db_feedbacks"]
    by_hand.refresh(data)
    for table in STORED_TABLES:
        actual = collect_rows(warehouse.read(table))
        assert_same_rows(
            (
                renumber_new_ids(actual, existing_feedbacks)
                if table == FEEDBACKS
                else actual
            ),
            data[table.name],
        )


def test_loads_and_retention_rewrite_only_changed_monthly_partitions(
    spark, tmp_path, out
):
    pseudonymised = [
        by_hand.treated(rows.feedback(month, date_saisie=date(2024, month, 1)))
        for month in range(1, 13)
    ]
    due_for_purge = rows.feedback(13, date_saisie=date(2026, 1, 1))
    files = [rows.export(1, "1;;2026-03-10;4;")]
    data_dir = write_tables(
        tmp_path,
        db_feedbacks=[*pseudonymised, due_for_purge],
        feedback_files=files,
        **PARENT_TABLES,
    )
    loads.slice_stored_tables(spark, data_dir, output=out)
    partitions = set(Warehouse(spark, out).paths(FEEDBACKS))
    written_counts = []
    for job in (
        loads.ingest_feedbacks,
        privacy.apply_retention,
        privacy.apply_retention,
    ):
        assert job(spark, data_dir, output=out).count() == 14
        previous_partitions = partitions
        partitions = set(Warehouse(spark, out).paths(FEEDBACKS))
        written_counts.append(len(partitions - previous_partitions))
    assert written_counts == [1, 1, 0]
    assert [
        step.figures.get("comments_purged") for step in Warehouse(spark, out).history()
    ] == [None, None, 1, 0]
