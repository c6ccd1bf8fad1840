"""Test data subject requests, redaction and expiry. All names, emails, phone numbers and comments are synthetic."""

import json
from pathlib import Path

import pytest

from cursus.clock import SNAPSHOT_CLOCK
from cursus.model import FEEDBACK_FILES, FEEDBACKS, TRAINEE_PAGES, TRAINEES
from cursus.plans import copying, expiry, retention
from cursus.queries import loads, privacy
from cursus.sources.warehouse import Warehouse
from tests.support import by_hand, expected, rows
from tests.support.reads import count_rows_read
from tests.support.tables import (
    assert_same_rows,
    read_tables,
    collect_rows,
    write_tables,
)
from tests.test_jobs import values, read_output_as_text


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def test_requests_resolve_identity_across_emails_except_shared_mailboxes(
    spark, tmp_path, out
):
    emails = ["Ana@x.test", "ana@y.test", "desk@x.test"]
    trainees = [rows.trainee(id, email=email) for id, email in enumerate(emails)]
    trainees += [
        rows.trainee(3, prenom="Bo", email="desk@x.test"),
        rows.trainee(4, prenom="Cy", email="cy@x.test"),
    ]
    authors = [
        " ANA@y.test",
        *map(by_hand.pseudonym, ["Ana@x.test", "ANA@Y.TEST"]),
        "desk@x.test",
        "cy@x.test",
    ]
    feedbacks = [
        rows.feedback(id, stagiaire_email=author) for id, author in enumerate(authors)
    ]
    request_cases = [
        ("ANA@Y.TEST ", "erase"),
        ("ana@x.test", "export"),
        ("desk@x.test", "erase"),
        ("cy@x.test", "Erase"),
    ]
    request_cases += [(None, "export"), ("nobody@x.test", "erase")]
    requests = [rows.request(id, *case) for id, case in enumerate(request_cases)]
    stored_tables = dict(
        db_sessions=[rows.session(1)], db_stagiaires=trainees, db_feedbacks=feedbacks
    )
    privacy.erase_data_subject(
        spark,
        write_tables(tmp_path, privacy_requests=requests, **stored_tables),
        output=out,
    )

    warehouse = Warehouse(spark, out)
    assert_same_rows(warehouse.read(TRAINEES), trainees[3:])
    assert_same_rows(warehouse.read(FEEDBACKS), feedbacks[3:])
    assert_same_rows(
        warehouse.read("exported_stagiaires"),
        [row | {"request_id": 1} for row in trainees[:3]],
    )
    assert_same_rows(
        warehouse.read("exported_feedbacks"),
        [row | {"request_id": 1} for row in feedbacks[:2]],
    )
    assert values(warehouse.read("request_log"), "*") == [
        (0, "served", None, 6),
        (1, "served", None, 5),
        (2, "refused", "shared_address", 0),
        (3, "refused", "unknown_kind", 0),
        (4, "refused", "no_address", 0),
        (5, "nothing_found", None, 0),
    ]


def test_requests_handle_null_ids_duplicate_ids_and_feedback_only_email_variants(
    spark, tmp_path
):
    people = [
        (1, "Ana", "ana@x.test"),
        (2, "Bo", None),
        (3, "Cy", "cy@x.test"),
        (4, None, ""),
        (5, "Di", None),
    ]
    people += [(9, name, None) for name in ("Ana", "Bo", "Cy")] + [
        (None, "Ana", "ANA@x.test"),
        (None, "Di", None),
    ]
    trainees = [
        rows.trainee(id, prenom=name, email=email) for id, name, email in people
    ]
    pseudonyms = map(
        by_hand.pseudonym,
        ["ANA@x.test", "cy@x.test", "Cy@x.test", "Éva@x.test", "CY@x.test"],
    )
    authors = [" Cy@x.test", *pseudonyms, "Éva@x.test", None, ""]
    data_dir = write_tables(
        tmp_path,
        privacy_requests=[rows.request(1, "ana@x.test"), rows.request(2, "éva@x.test")],
        db_sessions=[rows.session(1)],
        db_stagiaires=trainees,
        db_feedbacks=[
            rows.feedback(id, stagiaire_email=author)
            for id, author in enumerate(authors)
        ],
    )
    expected_rows = [(1, FEEDBACKS.name, id) for id in range(4)] + [
        (1, TRAINEES.name, id) for id in (1, 2, 3, *[9] * 9)
    ]
    expected_rows += [(2, FEEDBACKS.name, id) for id in (4, 6)]
    assert (
        values(
            privacy.erase_data_subject(spark, data_dir),
            "request_id",
            "table_name",
            "id",
        )
        == expected_rows
    )
    groups = {None: (None, 1), 4: (4, 1), 5: (5, 1)}
    expected_rows = [
        dict(zip(("id", "person_id", "nb_enrolments"), (id, *groups.get(id, (1, 4)))))
        for id, *_ in people
    ]
    assert_same_rows(privacy.trainee_identity_groups(spark, data_dir), expected_rows)


def test_identity_resolution_skips_enrolments_with_duplicate_match_keys(
    spark, tmp_path
):
    trainees = [rows.trainee(id, email="ana@x.test") for id in range(1_000)]
    stored_tables = dict(db_sessions=[rows.session(1)], db_stagiaires=trainees)
    data_dir = write_tables(
        tmp_path, privacy_requests=[rows.request(1, "bo@x.test")], **stored_tables
    )
    assert (
        count_rows_read(
            spark, tmp_path, lambda: privacy.erase_data_subject(spark, data_dir)
        )
        // 1_000
        <= 10
    )


def test_redacted_files_contain_only_allowed_data_and_load_identically(
    spark, awkward, out
):
    privacy.redact_landing_files(spark, awkward, output=out)
    before = read_tables(awkward)
    warehouse = Warehouse(spark, out)
    after = before | {
        feed.name: collect_rows(warehouse.read(feed))
        for feed in (TRAINEE_PAGES, FEEDBACK_FILES)
    }
    for original, redacted in zip(
        by_hand.pages(before), by_hand.pages(after), strict=True
    ):
        assert (
            by_hand.omit(original.row, "body") == by_hand.omit(redacted.row, "body")
            and original.next_cursor == redacted.next_cursor
        )
        assert [item and list(item) for item in redacted.items] == [
            list(by_hand.TRAINEE_RULES) if entry["valid"] else None
            for entry in original.entries
        ]
        assert (
            isinstance(json.loads(redacted.row["body"]), dict)
            if original.readable
            else redacted.row["body"] is None
        )
    for original, redacted in zip(
        by_hand.parse_csv_exports(before), by_hand.parse_csv_exports(after), strict=True
    ):
        assert (
            redacted.records == list(map(by_hand.treated, original.records))
            and not redacted.rejects
        )
        assert (redacted.row["body"] is None) == (original.row["body"] is None)
    assert "0639980000" not in read_output_as_text(out)
    assert_same_rows(
        loads.ingest_stagiaires(spark, out), expected.ingest_stagiaires(before)
    )


def test_expiry_removes_only_unreferenced_versions_written_by_current_run(
    spark, tmp_path, out
):
    feedbacks = [
        rows.feedback(
            1, date_saisie=SNAPSHOT_CLOCK.days_ago(400), commentaire="Ancien"
        ),
        rows.feedback(2),
    ]
    data_dir = write_tables(tmp_path, db_feedbacks=feedbacks)
    warehouse = Warehouse.for_job(spark, data_dir, out)
    copying.cluster_tables(warehouse, sliced=True)
    with pytest.raises(InterruptedError), warehouse.step("stopped") as step:
        step.write(FEEDBACKS, warehouse.read(FEEDBACKS))
        raise InterruptedError
    retention.enforce_retention(warehouse, SNAPSHOT_CLOCK)
    other_run_dir = Path(out, "00000001-another_run-0123abcd")
    other_run_dir.mkdir()

    expired_versions = privacy.list_expired_versions(spark, out).collect()
    assert sorted(
        row.reason
        for row in expired_versions
        if "stopped" in row.path or "slice=" in row.path
    ) == [
        "superseded",
        "unfinished",
    ]
    assert expiry.remove_own_expired_versions(
        Warehouse(spark, out)
    ) == [] and "Ancien" in read_output_as_text(out)

    assert (
        len(expiry.remove_own_expired_versions(warehouse))
        == warehouse.read(expiry.EXPIRY_LOG).count()
        == len(expired_versions) - 1
    )
    assert expiry.remove_own_expired_versions(warehouse) == []
    assert (
        "Ancien" not in read_output_as_text(out)
        and other_run_dir.exists()
        and read_tables(data_dir)["db_feedbacks"] == feedbacks
    )
    assert_same_rows(
        Warehouse(spark, out).read(FEEDBACKS), list(map(by_hand.treated, feedbacks))
    )
    assert ("db_feedbacks", 2, 2, 1, 1) in values(
        expiry.count_rows_on_disk(warehouse), "*"
    )
