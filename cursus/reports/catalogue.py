"""Registry of predefined reports that an assistant can request by name."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from cursus.clock import Clock
from cursus.model import CLIENTS, CONTRACTS, FEEDBACKS, SESSIONS, TRAINEES
from cursus.operators.groups import union_all
from cursus.reports.contracts import aggregate_active_by_client_name
from cursus.reports.feedback import get_latest_feedbacks
from cursus.reports.sessions import get_top_third_quarter_sessions, headcount_by_title
from cursus.sources.database import Database
from cursus.sources.warehouse import Warehouse, create_empty_df

REPORTS: dict[str, Callable[[Warehouse | Database, Clock], DataFrame]] = {
    "contrats_actifs": lambda source, _: aggregate_active_by_client_name(
        *source.read_all(CONTRACTS, CLIENTS)
    ),
    "feedbacks_recents": lambda source, clock: get_latest_feedbacks(
        source.read(FEEDBACKS), clock.now
    ),
    "stagiaires_par_session": lambda source, _: headcount_by_title(
        *source.read_all(SESSIONS, CLIENTS, TRAINEES)
    ),
    "top_formations": lambda source, _: get_top_third_quarter_sessions(
        *source.read_all(SESSIONS, TRAINEES)
    ),
}


class UnknownReport(LookupError):
    """Raised when a report name is not registered. `available` lists the valid names."""

    def __init__(self, name: str):
        self.available = sorted(REPORTS)
        super().__init__(
            f"Unknown report {name!r}. Available: {', '.join(self.available)}"
        )


def run_report(source: Warehouse | Database, name: str, clock: Clock) -> DataFrame:
    """Run the named report. `name` is only used as a dictionary key, so untrusted input is safe."""
    if name not in REPORTS:
        raise UnknownReport(name)
    return REPORTS[name](source, clock)


def describe_reports(
    source: Warehouse | Database, names: Sequence[str], clock: Clock
) -> DataFrame:
    """Return each named report's row count and columns, or the available reports if the name is unknown."""
    summaries = [
        create_empty_df(
            source.spark,
            "query_name string, nb_rows bigint, column_names string, available string",
        )
    ]
    for name in names:
        try:
            report = run_report(source, name, clock)
            summary = report.agg(
                count("*").alias("nb_rows"),
                lit(",".join(report.columns)).alias("column_names"),
            )
        except UnknownReport as exc:
            summary = source.spark.range(1, numPartitions=1).select(
                lit(",".join(exc.available)).alias("available")
            )
        summaries.append(summary.withColumn("query_name", lit(name)))
    return union_all(*summaries)
