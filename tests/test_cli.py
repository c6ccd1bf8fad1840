"""Tests for the command-line interface."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from cursus import cli
from tests.support import by_hand, rows
from tests.support.tables import write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_entry_point():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.get_commands())


def test_options_are_passed_to_entry_point(tmp_path, capsys):
    feedbacks = [
        rows.feedback(1, note_globale=1, commentaire=None),
        rows.feedback(2, note_globale=5),
    ]
    assert (
        cli.main(
            [
                "feedback_lines",
                write_tables(tmp_path, db_feedbacks=feedbacks),
                "--note-max",
                "2",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert (
        "session=1 note=1 | None (source: old.csv)" in stdout and "note=5" not in stdout
    )


@pytest.mark.parametrize(
    ("clock", "nb_rows"), [(["--clock", "2025-01-02"], 1), ([], 0)]
)
def test_clock_defaults_to_current_time(tmp_path, clock, nb_rows):
    data_dir = write_tables(tmp_path, db_feedbacks=[rows.feedback(1)])
    save_path = str(tmp_path / "saved")
    assert (
        cli.main(
            [
                "report",
                data_dir,
                "--name",
                "feedbacks_recents",
                "--save",
                save_path,
                *clock,
            ]
        )
        == 0
    )
    assert pq.read_table(save_path).num_rows == nb_rows


def test_unknown_report_error_lists_available_reports(tmp_path, caplog):
    assert (
        cli.main(["report", str(tmp_path), "--name", "../secret"])
        == cli.EXIT_USAGE_ERROR
    )
    assert "top_formations" in caplog.text


def test_missing_table_error_includes_file_name(tmp_path, caplog):
    assert cli.main(["top_formations", str(tmp_path)]) == cli.EXIT_USAGE_ERROR
    assert "db_sessions.parquet" in caplog.text


def test_rejected_step_sets_exit_code(tmp_path):
    plaintext_row = rows.feedback(1, date_saisie=date(2020, 1, 1))
    data_dir = write_tables(
        tmp_path,
        db_feedbacks=[plaintext_row, by_hand.treated(plaintext_row) | {"id": 2}],
    )
    assert (
        cli.main(["apply_retention", data_dir, "--output", data_dir])
        == cli.EXIT_REFUSED
    )
    assert cli.main(["repair_retention", data_dir, "--output", data_dir]) == 0
    assert cli.main(["apply_retention", data_dir, "--output", data_dir]) == 0
