"""Test reading landing files and databases. Emails, phone numbers and malformed files are synthetic."""

from decimal import Decimal

import pytest

from cursus.model import (
    CLIENTS,
    CONTRACT_FILES,
    FEEDBACK_FILES,
    FEEDBACKS,
    FEEDS,
    SESSION_RESPONSES,
    STORED_TABLES,
    TRAINEE_PAGES,
)
from cursus.queries import loads, privacy, quality, reports
from cursus.sources import feeds
from cursus.sources.chunks import RECORDS_PER_CHUNK
from cursus.sources.database import Database, create_table_sql
from cursus.sources.landing import read_folder
from cursus.sources.warehouse import Warehouse
from tests.support import expected, rows
from tests.support.tables import (
    assert_same_rows,
    read_tables,
    collect_rows,
    write_tables,
)


def create_landing_df(spark, feed, *files):
    return spark.createDataFrame(files, feed.schema)


def write_source_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


def parse_raw_records(spark, body, *columns):
    entries_df = feeds.parse_raw_feedback_entries(
        create_landing_df(spark, FEEDBACK_FILES, rows.export(1, body=body))
    )
    return [
        tuple(row)
        for row in entries_df.select("record_no", *columns)
        .orderBy("record_no")
        .collect()
    ]


def test_csv_quoting_blank_lines_and_ragged_records(spark):
    body = '\N{BYTE ORDER MARK}"commentaire";session_id\r\n"a;""b""\n\nc";1\r\n\r\n15" \\;2;more\n;\n""\nNULL'
    assert parse_raw_records(
        spark, body, "nb_fields", "commentaire", "session_id", "stagiaire_email"
    ) == [
        (2, 2, 'a;"b"\n\nc', "1", None),
        (3, 3, '15" \\', "2", None),
        (4, 2, "", "", None),
        (5, 1, "", None, None),
        (6, 1, "NULL", None, None),
    ]


def test_very_long_quoted_comment_is_not_split_or_truncated(spark):
    comment = 'mot "cité" ;\n' * 100_000
    body = 'commentaire\n"' + comment.replace('"', '""') + '"'
    assert parse_raw_records(spark, body, "commentaire") == [(2, comment)]


@pytest.mark.usefixtures("many_tasks")
def test_large_redelivered_file_is_deduplicated_and_parsed_in_order_across_tasks(spark):
    nb_records = 20 * RECORDS_PER_CHUNK
    file = rows.export(1, *(f"{n};;2026-01-01;3;" for n in range(2, nb_records + 2)))
    entries_df = feeds.parse_feedback_entries(
        create_landing_df(spark, FEEDBACK_FILES, file, file).repartition("run_id")
    )
    actual_rows = entries_df.selectExpr(
        "record_no", "session_id", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row[:2] for row in actual_rows) == [
        (n, n) for n in range(2, nb_records + 2)
    ]
    assert len({row.task for row in actual_rows}) > 4


def test_only_single_valid_json_object_with_items_array_is_readable(spark):
    malformed_bodies = [
        None,
        "",
        "{}",
        '{"items": "[]"}',
        '[{"items": []}]',
        '{"items": []}]',
        '{"items": []},1',
        "{'items': []}",
        '{"items": [], "count": tru}',
        '{"items": [], "count": NaN}',
        '{"items": [{"id": 1,}]}',
        '{"items": []}],"more":[1',
        '{"items": ""}',
    ]
    files = [
        rows.response(n, body=body)
        for n, body in enumerate([' {"items": []}\n', *malformed_bodies])
    ]
    entries = (
        feeds.parse_session_entries(create_landing_df(spark, SESSION_RESPONSES, *files))
        .orderBy("run_id")
        .collect()
    )
    assert [(row.readable, row.position) for row in entries] == [(True, 0)] + [
        (False, 0)
    ] * len(malformed_bodies)


def test_json_files_exceeding_variant_size_limit_are_read_in_full(spark, tmp_path):
    padding = "x" * 70_000
    amount = Decimal("9999999999.99")
    contracts = rows.to_json(
        [rows.contract(id, montant_ht="?", note=padding) for id in range(2_000)]
    )
    write_source_file(
        tmp_path / "contract_files" / "1.json",
        contracts.replace('"?"', "9999999999.99499999999"),
    )
    actual_rows = (
        quality.scan_json_array(spark, str(tmp_path))
        .select("id", "montant_ht", "valid")
        .collect()
    )
    assert len(contracts) > 128 << 20 and sorted(actual_rows) == [
        (id, amount, True) for id in range(2_000)
    ]
    sessions = rows.response(
        1, *(rows.session_item(id, note=padding) for id in range(2_000))
    )["body"]
    write_source_file(tmp_path / "session_responses" / "1.json", sessions)
    assert [
        row.valid for row in quality.scan_json_envelope(spark, str(tmp_path)).collect()
    ] == [True] * 2_000


def test_length_limits_count_code_points(spark):
    items = [rows.session_item(1, code="🎓" * length) for length in (2, 3, 64, 65)]
    entries_df = feeds.parse_session_entries(
        create_landing_df(spark, SESSION_RESPONSES, rows.response(1, *items))
    )
    assert [row.faults.code for row in entries_df.orderBy("position").collect()] == [
        "limit",
        None,
        None,
        "limit",
    ]


def test_export_folder_gives_same_rows_as_landing_table(spark, awkward, tmp_path):
    data = read_tables(awkward)
    for file in data["feedback_files"]:
        write_source_file(
            tmp_path / "feedback_files" / str(file["run_id"]) / file["file_name"],
            file["body"] or "",
        )
    assert_same_rows(
        quality.scan_feedback_records(spark, str(tmp_path)),
        expected.scan_feedback_records(data),
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_read_folder_includes_empty_and_hidden_files(spark, tmp_path, feed):
    extension = "csv" if feed == FEEDBACK_FILES else "json"
    bodies = {
        f"1/1.{extension}": "",
        f"2/_fix.{extension}": "é",
        f"3/.1.{extension}": "b",
        f"4/_a=1.{extension}": "c",
        "5/1": "d",
    }
    for name, body in bodies.items():
        write_source_file(tmp_path / "é 100%" / name, body)
    actual_rows = read_folder(spark, str(tmp_path / "é 100%"), feed).collect()
    assert sorted((row.run_id, row.body) for row in actual_rows) == list(
        enumerate(bodies.values(), 1)
    )


def test_empty_page_file_invalidates_its_run(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, session_responses=[rows.response(1)], trainee_pages=None
    )
    for name, body in {
        "page-1.json": "",
        "page-2.json": rows.page(1)["body"],
        "_SUCCESS": "",
    }.items():
        write_source_file(tmp_path / "trainee_pages" / "1" / name, body)
    assert quality.api_run_counts(spark, data_dir).first().outcome == "unreadable_page"


@pytest.mark.parametrize("path", ["run-1/a.csv", "1/older/a.csv"])
def test_invalid_run_folder_raises(spark, tmp_path, path):
    write_source_file(tmp_path / path, rows.HEADER)
    with pytest.raises(ValueError, match="not the folder of a run"):
        read_folder(spark, str(tmp_path), FEEDBACK_FILES)


def test_folder_without_exports_returns_no_rows(spark, tmp_path):
    (tmp_path / "feedback_files").mkdir()
    assert quality.scan_feedback_records(spark, str(tmp_path)).isEmpty()


def test_flat_folders_form_one_run_with_pages_in_numeric_order(spark, tmp_path):
    folder = tmp_path / "saved é 100%"
    write_source_file(
        folder / "session_responses" / "sessions.json",
        rows.response(1, rows.session_item(1))["body"],
    )
    for page_no, next_cursor in [(2, "more"), (9, ""), (10, None)]:
        item = rows.trainee(page_no, telephone_personnel="0639980000")
        write_source_file(
            folder / "trainee_pages" / f"page-{page_no}.json",
            rows.page(1, item, next_cursor=next_cursor)["body"],
        )
    records = collect_rows(privacy.stage_trainee_records(spark, str(folder)))
    assert sorted((row["page_no"], row["email"]) for row in records) == [
        (2, "t2@example.test"),
        (9, "t9@example.test"),
    ]
    assert "0639980000" not in str(records)


def test_non_utf8_file_is_treated_as_failed_transfer(spark, tmp_path):
    write_source_file(tmp_path / "7.json", "[é]".encode("latin-1"))
    [file] = read_folder(spark, str(tmp_path), CONTRACT_FILES).collect()
    assert (file.run_id, file.body) == (7, None)


def test_duplicate_page_number_raises(spark, tmp_path):
    write_source_file(tmp_path / "page-1.json", "{}")
    write_source_file(tmp_path / "page-01.json", "{}")
    with pytest.raises(ValueError, match="Several files"):
        read_folder(spark, str(tmp_path), TRAINEE_PAGES)


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="contract_files"):
        loads.load_contrats(spark, write_tables(tmp_path, contract_files=None))


@pytest.fixture
def url(spark, tmp_path) -> str:
    """Return the JDBC URL of an empty in-memory Derby database, embedded in this JVM with no server or open port."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{tmp_path.name};create=true"


def test_precreated_tables_load_parents_first_and_reject_orphan_rows(
    spark, url, tmp_path
):
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    for table in STORED_TABLES:
        connection.createStatement().execute(create_table_sql(table, text_type="CLOB"))
    connection.close()
    parent_tables = dict(db_clients=[rows.client(1)], db_sessions=[rows.session(1)])
    source = write_tables(
        tmp_path,
        db_feedbacks=[rows.feedback(1)],
        db_contrats=[rows.contract(1, session_id=9)],
        **parent_tables,
    )
    with pytest.raises(Exception, match="'CONTRATS' caused a violation of foreign key"):
        loads.copy_stored_tables(spark, source, output=url)
    assert collect_rows(Database(spark, url).read(FEEDBACKS)) == [rows.feedback(1)]


def test_tables_round_trip_through_database(spark, url, test_data, tmp_path):
    source = str(test_data / "sf0.001")
    profile_df = loads.copy_stored_tables(spark, source, output=url)
    loads.copy_stored_tables(spark, url, output=str(tmp_path / "back"))

    data = read_tables(source)
    warehouse = Warehouse(spark, str(tmp_path / "back"))
    assert_same_rows(profile_df, list(expected.copy_stored_tables(data)))
    for table in STORED_TABLES:
        assert_same_rows(warehouse.read(table), data[table.name])
    with pytest.raises(ValueError, match="not empty"):
        Database(spark, url).write(CLIENTS, warehouse.read(CLIENTS))


@pytest.mark.parametrize(
    ("tables", "refusal"),
    [
        (
            dict(db_clients=[rows.client(1), rows.client(1) | {"id": 2}]),
            "duplicate key",
        ),
        (dict(db_clients=[rows.client(1) | {"siret": "🎓" * 15}]), "truncation error"),
        (dict(db_sessions=[rows.session(1)]), "violation of foreign key"),
    ],
)
def test_tables_created_by_copy_enforce_key_and_length_constraints(
    spark, url, tmp_path, tables, refusal
):
    with pytest.raises(Exception, match=refusal):
        loads.copy_stored_tables(spark, write_tables(tmp_path, **tables), output=url)


def test_reports_match_for_database_and_folder_sources(spark, url, test_data):
    source = str(test_data / "sf0.001")
    loads.copy_stored_tables(spark, source, output=url)
    for report in (
        reports.top_formations,
        reports.stagiaires_par_session,
        reports.contrats_actifs,
        reports.feedbacks_recents,
        reports.feedbacks_by_rating,
        reports.run_named_query,
        reports.approx_distinct_respondents,
    ):
        assert_same_rows(report(spark, url), collect_rows(report(spark, source)))
