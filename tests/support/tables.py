"""Helpers to write, read and compare tables independently of the code under test."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cursus.model import FEEDS, PRIVACY_REQUESTS, STORED_TABLES

TABLES = {table.name: table for table in (*STORED_TABLES, *FEEDS, PRIVACY_REQUESTS)}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}

# Expected output schema of each entry point: column names and types, in order.
COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("columns.txt").read_text().splitlines()
)


def assert_expected_columns(name: str, df) -> None:
    actual = ", ".join(f"{column} {data_type}" for column, data_type in df.dtypes)
    assert actual == COLUMNS.get(name, actual)


def write_parquet_file(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [(field.name, ARROW_TYPES[field.type]) for field in TABLES[table_name].fields]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict] | None) -> str:
    """Write all tables as Parquet. Omitted tables are written empty; tables passed as None are skipped."""
    for name in TABLES:
        if tables.get(name, []) is not None:
            write_parquet_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist() for name in TABLES
    }


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def assert_same_rows(actual, expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, matching columns by name and floats to ten significant digits."""

    def to_multiset(rows):
        return Counter(
            tuple(
                (name, f"{value + 0.0:.10g}" if isinstance(value, float) else value)
                for name, value in sorted(row.items())
            )
            for row in rows
        )

    actual_counts = to_multiset(
        actual if isinstance(actual, list) else collect_rows(actual)
    )
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def renumber_new_ids(rows: list[dict], existing_rows: list[dict]) -> list[dict]:
    """Assign consecutive IDs to rows above the maximum existing ID, preserving their order."""
    max_id = max((row["id"] for row in existing_rows), default=0)
    new_ids = sorted({row["id"] for row in rows if row["id"] > max_id})
    id_mapping = {id: max_id + offset for offset, id in enumerate(new_ids, 1)}
    return [row | {"id": id_mapping.get(row["id"], row["id"])} for row in rows]
