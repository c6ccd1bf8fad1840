"""Entry points. Each takes a Spark session and a data directory, and returns a DataFrame.

`data_dir` contains the stored tables and the landed files, or is the `output` of an earlier job. Entry points
that write take `output`, a warehouse directory, which defaults to a new one in the cluster's shared directory.
Date-dependent entry points take `clock`. Every function here is also a `python -m cursus` command.

`sql/` contains DuckDB queries that return the same rows as the entry point of the same name on the sample clock.
"""

from importlib.resources import files


def equivalent_sql(name: str) -> str:
    """Return the SQL statement that produces the same rows as the entry point `name`."""
    return (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
