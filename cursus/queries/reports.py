"""Reports on the stored tables. `data_dir` is either their directory or the JDBC URL of their database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cursus.clock import SNAPSHOT_CLOCK, Clock
from cursus.model import (
    CLIENTS,
    CONTRACTS,
    FEEDBACKS,
    MAX_RATING,
    MIN_RATING,
    SESSIONS,
    STORED_TABLES,
    TRAINEES,
)
from cursus.reports import catalogue, clients, contracts, feedback, sessions, sketches
from cursus.sources.warehouse import open_tables, read_tables, single_step

# Sample arguments for the assistant's two tools, including deliberately invalid ones.
SAMPLE_REPORT_NAMES = (*catalogue.REPORTS, "Top_Formations", "../contrats_actifs")
SAMPLE_RATING_RANGES = ((1, 5), (3, 4), (4, 2))


def report(
    spark: SparkSession, data_dir: str, *, name: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Run a predefined report. An unknown name raises `UnknownReport`, which lists the available reports."""
    return catalogue.run_report(open_tables(spark, data_dir), name, clock)


def run_named_query(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] = SAMPLE_REPORT_NAMES,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Return each named report's row count and columns, or the available reports if the name is unknown."""
    return catalogue.describe_reports(open_tables(spark, data_dir), names, clock)


def feedback_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    note_min: int = MIN_RATING,
    note_max: int = MAX_RATING,
) -> DataFrame:
    """Return the 50 lowest-rated feedbacks in a rating range, newest first on ties, each with a formatted line."""
    return feedbacks_by_rating(spark, data_dir, ranges=[(note_min, note_max)])


def feedbacks_by_rating(
    spark: SparkSession,
    data_dir: str,
    *,
    ranges: Sequence[tuple[int, int]] = SAMPLE_RATING_RANGES,
) -> DataFrame:
    """Return the 50 lowest-rated feedbacks in each rating range, newest first on ties."""
    return feedback.get_lowest_rated_per_range(
        *read_tables(spark, data_dir, FEEDBACKS), ranges
    )


def top_formations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten third-quarter sessions by trainee count."""
    return sessions.get_top_third_quarter_sessions(
        *read_tables(spark, data_dir, SESSIONS, TRAINEES)
    )


def top_formations_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sessions by trainee count for each quarter."""
    return sessions.get_top_sessions_by_quarter(
        *read_tables(spark, data_dir, SESSIONS, TRAINEES)
    )


def stagiaires_par_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trainee counts by session title and client name, in descending order."""
    return sessions.headcount_by_title(
        *read_tables(spark, data_dir, SESSIONS, CLIENTS, TRAINEES)
    )


def contrats_actifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of active contracts per client name."""
    return contracts.aggregate_active_by_client_name(
        *read_tables(spark, data_dir, CONTRACTS, CLIENTS)
    )


def feedbacks_recents(
    spark: SparkSession, data_dir: str, *, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the 50 latest feedbacks loaded in the last seven days."""
    return feedback.get_latest_feedbacks(
        *read_tables(spark, data_dir, FEEDBACKS), clock.now
    )


def negative_feedback_latest_sessions(
    spark: SparkSession, data_dir: str, *, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the low ratings for each client's three latest completed sessions."""
    return feedback.get_latest_session_low_ratings(
        *read_tables(spark, data_dir, SESSIONS, FEEDBACKS), clock.today
    )


def sample_feedbacks_by_rating(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Return an unbiased, reproducible stratified sample of 50 comments per rating."""
    return feedback.sample_per_rating(
        *read_tables(spark, data_dir, FEEDBACKS), seed=seed
    )


def session_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its client, fill rate, ratings and contract amounts."""
    return sessions.build_session_scorecard(
        *read_tables(spark, data_dir, *STORED_TABLES)
    )


def client_overview(
    spark: SparkSession, data_dir: str, *, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return one row per client summarising sessions, trainees, hours, ratings and active contracts."""
    return clients.build_client_overview(
        *read_tables(spark, data_dir, *STORED_TABLES), clock.today
    )


def client_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clients by total contract amount, with the cumulative share of revenue."""
    return clients.revenue_ranking(*read_tables(spark, data_dir, CONTRACTS, CLIENTS))


def client_billing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients that pay for each other's sessions and sum each group's active contract amounts."""
    return clients.billing_groups(
        *read_tables(spark, data_dir, CLIENTS, SESSIONS, CONTRACTS)
    )


def course_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return capacity and enrolments per course and quarter, with counts of empty and overbooked sessions."""
    return sessions.fill_rates(*read_tables(spark, data_dir, SESSIONS, TRAINEES))


def course_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter-over-quarter rating trend for each course."""
    return feedback.rating_trend(*read_tables(spark, data_dir, FEEDBACKS, SESSIONS))


def daily_session_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count running sessions, seats and trainees per course and day."""
    return sessions.aggregate_daily_sessions(
        *read_tables(spark, data_dir, SESSIONS, TRAINEES)
    )


def trainee_double_bookings(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the email addresses enrolled in sessions with overlapping dates."""
    with single_step(spark, data_dir, output, "find_double_bookings") as step:
        bookings = sessions.find_double_bookings(
            *read_tables(spark, data_dir, TRAINEES, SESSIONS)
        )
        return step.write("double_bookings", bookings)


def feedback_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of trainees who submitted feedback for each session."""
    return feedback.response_rates(
        *read_tables(spark, data_dir, SESSIONS, TRAINEES, FEEDBACKS)
    )


def feedback_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag between feedback entry and ingestion for each export."""
    return feedback.load_lag(*read_tables(spark, data_dir, FEEDBACKS))


def contract_amount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up contract counts and amounts by status, year and quarter, with subtotals and a grand total."""
    return contracts.amount_rollup(*read_tables(spark, data_dir, CONTRACTS))


def contract_reconciliation(
    spark: SparkSession, data_dir: str, *, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Find training without a contract, third-party payers, late signatures and stale active contracts."""
    return contracts.reconcile(
        *read_tables(spark, data_dir, CONTRACTS, SESSIONS, TRAINEES), clock.today
    )


def approx_distinct_respondents(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write mergeable sketches of feedback authors and estimate distinct counts per course and year, and overall."""
    author_sketches = sketches.build_author_sketches(
        *read_tables(spark, data_dir, FEEDBACKS, SESSIONS)
    )
    with single_step(spark, data_dir, output, "sketch_authors") as step:
        return sketches.estimate_distinct_authors(
            step.write("author_sketches", author_sketches)
        )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of contract amounts per status and year."""
    return sketches.estimate_amount_quantiles(*read_tables(spark, data_dir, CONTRACTS))


def approx_complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words in negative comments."""
    return sketches.find_frequent_complaint_words(
        *read_tables(spark, data_dir, FEEDBACKS)
    )
