"""Test every entry point with an exact result against a SQL or Python reference, on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cursus.cli import get_commands
from cursus.queries import equivalent_sql
from tests.support import expected
from tests.support.tables import (
    assert_expected_columns,
    assert_same_rows,
    read_tables,
    collect_rows,
    run_sql,
    renumber_new_ids,
)

ENTRY_POINTS = get_commands()
QUERIES_WITH_SQL = {
    file.name.removesuffix(".sql")
    for file in (files("cursus.queries") / "sql").iterdir()
}
QUERIES_WITH_REFERENCE = [
    name for name in ENTRY_POINTS if name in QUERIES_WITH_SQL or hasattr(expected, name)
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit all selected test cases to a thread pool, since one small Spark job leaves most cores idle."""

    def run_entry_point(name, data_dir):
        result_df = ENTRY_POINTS[name](spark, data_dir)
        assert_expected_columns(name, result_df)
        return collect_rows(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_result"
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_entry_point, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE)
def test_result(request, results, name, tables):
    data_dir = request.getfixturevalue(tables)
    actual_rows = results.pop((name, tables)).result()
    if name in QUERIES_WITH_SQL:
        assert_same_rows(actual_rows, run_sql(data_dir, equivalent_sql(name)))
        return
    data = read_tables(data_dir)
    if name == "ingest_feedbacks":
        actual_rows = renumber_new_ids(actual_rows, data["db_feedbacks"])
    assert_same_rows(actual_rows, list(getattr(expected, name)(data)))


def test_staged_tables_contain_no_emails_names_or_comments(spark, sample):
    """Check the staged tables that the entry points above left in the shared scratch folder for PII."""
    data = read_tables(sample)
    pii_values = {
        row[name].strip().lower()
        for row in data["db_stagiaires"]
        for name in ("prenom", "nom")
    }
    pii_values |= {
        row["commentaire"].lower() for row in data["db_feedbacks"] if row["commentaire"]
    }
    for file in Path(spark.conf.get("spark.checkpoint.dir")).glob(
        "stage-*/part-*.parquet"
    ):
        string_columns = [
            column for column in pq.read_table(file).columns if column.type == "string"
        ]
        string_values = {
            text for column in string_columns for text in column.to_pylist()
        }
        assert not [
            text
            for text in string_values
            if text and len(text) > 3 and ("@" in text or text.lower() in pii_values)
        ]
