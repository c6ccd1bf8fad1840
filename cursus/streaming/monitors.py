"""Streaming metrics on incoming files and feedback. No monitor stores names, emails or comments."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    isnotnull,
    lit,
    sequence,
    weekday,
    when,
)

from cursus.functions.domain import is_low_rating, has_valid_rating, share
from cursus.model import SESSIONS
from cursus.operators.groups import union_all
from cursus.sources.feeds import (
    parse_feedback_entries,
    summarise_pages,
    with_final_page,
)
from cursus.sources.layout import partition_by_range
from cursus.sources.warehouse import Step, Warehouse, create_empty_df
from cursus.streaming.live_table import LiveTable
from cursus.streaming.runner import run_foreach_batch

DAYS_IN_WEEK = 7
ALERT_LOW_RATINGS = 3

# Run ids are millisecond timestamps, so a range covers about three days. Any other numbering works too.
_RUN_IDS_PER_RANGE = 2**28
_FIRST_RECORD_NO = 2


def monitor_run_completeness(
    warehouse: Warehouse, pages: DataFrame, interval: str | None = None
) -> DataFrame:
    """Maintain `run_status`: whether every page of each run, up to its final page, has arrived and is readable.

    One row per page is stored, because a late-arriving final page can make previously received pages stale.
    """
    summaries = summarise_pages(pages).drop("request_cursor", "next_cursor")
    partition_expr = partition_by_range("run_id", _RUN_IDS_PER_RANGE)
    empty_summaries = _empty_like(summaries)
    arrived_pages = LiveTable(
        warehouse, "arrived_pages", partition_expr, empty_summaries
    )
    status = LiveTable(
        warehouse, "run_status", partition_expr, compute_run_status(empty_summaries)
    )

    def process_batch(batch: DataFrame, step: Step) -> None:
        scope = arrived_pages.around(batch)
        all_pages = arrived_pages.replace(step, scope, union_all(scope.rows, batch))
        status.replace(step, status.around(batch), compute_run_status(all_pages))

    run_foreach_batch(
        summaries, warehouse, status.name, process_batch, interval=interval
    )
    return status.read()


def compute_run_status(summaries: DataFrame) -> DataFrame:
    """Return each run's final page, non-stale page and item counts, and completion status and time."""
    is_complete = count_if(col("readable") & (col("page_no") >= 1)) >= col("final_page")
    return (
        with_final_page(summaries)
        .filter("NOT stale")
        .groupBy("run_id", "final_page")
        .agg(
            count("*").alias("nb_pages"),
            F.sum("nb_items").alias("nb_items"),
            coalesce(is_complete, lit(False)).alias("complete"),
            when(is_complete, F.max("received_at")).alias("completed_at"),
        )
    )


def monitor_reject_rates(
    warehouse: Warehouse, files: DataFrame, interval: str | None = None
) -> DataFrame:
    """Maintain `reject_rates`: received exports, failed exports and rejected records per arrival date."""
    is_first_entry = coalesce("record_no", lit(_FIRST_RECORD_NO)) == _FIRST_RECORD_NO
    daily = (
        parse_feedback_entries(files)
        .groupBy(col("received_at").cast("date").alias("day"))
        .agg(
            count_if(is_first_entry).alias("nb_files"),
            count_if(~col("readable")).alias("nb_failed_files"),
            count("record_no").alias("nb_records"),
            count("errors").alias("nb_rejected"),
        )
    )
    reject_rate = share("nb_rejected", "nb_records")
    return _run_daily_totals_stream(
        warehouse,
        "reject_rates",
        daily,
        interval,
        lambda df: df.withColumn("reject_rate", reject_rate),
    )


def monitor_trailing_week_ratings(
    warehouse: Warehouse, feedbacks: DataFrame, interval: str | None = None
) -> DataFrame:
    """Maintain `trailing_week_ratings`: rolling aggregates of the ratings loaded each day and the previous six days.

    The streaming state holds one row of totals per day. A sliding window would process every row seven times.
    """
    daily = (
        feedbacks.filter(has_valid_rating() & isnotnull("created_at"))
        .groupBy(col("created_at").cast("date").alias("day"))
        .agg(
            count("*").alias("ratings"),
            count_if(is_low_rating()).alias("low"),
            F.sum("note_globale").alias("points"),
        )
    )
    return _run_daily_totals_stream(
        warehouse, "trailing_week_ratings", daily, interval, _aggregate_trailing_weeks
    )


def monitor_low_ratings(
    warehouse: Warehouse, feedbacks: DataFrame, interval: str | None = None
) -> DataFrame:
    """Maintain `low_rating_alerts` per session and week.

    An alert requires at least `ALERT_LOW_RATINGS` low ratings, making up at least half of that week's ratings.
    """
    week_start = date_sub("date_saisie", weekday("date_saisie")).alias("week_start")
    weekly_totals = (
        feedbacks.filter(has_valid_rating())
        .groupBy("session_id", week_start)
        .agg(
            count("*").alias("nb_feedbacks"), count_if(is_low_rating()).alias("nb_low")
        )
    )

    def build_alerts(totals: DataFrame) -> DataFrame:
        sessions = warehouse.read(SESSIONS).selectExpr(
            "id AS session_id", "code", "client_id"
        )
        alerts = totals.filter(
            (col("nb_low") >= ALERT_LOW_RATINGS)
            & (col("nb_low") * 2 >= col("nb_feedbacks"))
        )
        return alerts.join(sessions, "session_id", "left").select(
            "session_id", "week_start", "code", "client_id", "nb_feedbacks", "nb_low"
        )

    table = LiveTable(
        warehouse,
        "low_rating_alerts",
        partition_by_range("session_id"),
        build_alerts(_empty_like(weekly_totals)),
    )

    def process_batch(updated_totals: DataFrame, step: Step) -> None:
        scope = table.around(updated_totals)
        unchanged_alerts = scope.rows.join(
            updated_totals, ["session_id", "week_start"], "left_anti"
        )
        table.replace(
            step, scope, union_all(unchanged_alerts, build_alerts(updated_totals))
        )

    run_foreach_batch(
        weekly_totals, warehouse, table.name, process_batch, "update", interval
    )
    return table.read()


def _aggregate_trailing_weeks(daily: DataFrame) -> DataFrame:
    return (
        daily.withColumn(
            "day", explode(sequence("day", date_add("day", DAYS_IN_WEEK - 1)))
        )
        .groupBy("day")
        .agg(
            F.sum("ratings").alias("nb_feedbacks"),
            F.sum("low").alias("nb_low"),
            (F.sum("points") / F.sum("ratings")).alias("mean_rating"),
        )
    )


def _run_daily_totals_stream(
    warehouse: Warehouse,
    name: str,
    daily: DataFrame,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Stream daily totals in complete output mode. With one row per day, each batch can rewrite the whole table."""
    run_foreach_batch(
        daily,
        warehouse,
        name,
        lambda batch, step: step.write(name, transform(batch)),
        "complete",
        interval,
    )
    return (
        warehouse.read(name) if warehouse.has(name) else transform(_empty_like(daily))
    )


def _empty_like(stream: DataFrame) -> DataFrame:
    return create_empty_df(stream.sparkSession, stream.schema.toNullable().toDDL())
