"""Reports on ratings and comments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count_if,
    datediff,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from cursus.clock import timestamp_ntz_literal
from cursus.functions.domain import (
    count_or_zero,
    course,
    format_feedback_line,
    is_low_rating,
    has_valid_rating,
    pseudonym,
    session_is_active,
    share,
    year_and_quarter,
)
from cursus.functions.text import blank_to_null
from cursus.operators.groups import top_k_per_group, union_all
from cursus.privacy.retention import COMMENT_RETENTION_DAYS, EMAIL_RETENTION_DAYS
from cursus.reports.sessions import with_child_aggregates

PAGE_SIZE = 50
RECENT_DAYS = 7
LATEST_SESSIONS = 3


def filter_recently_loaded(feedbacks: DataFrame, now: datetime) -> DataFrame:
    """Keep rows loaded less than `RECENT_DAYS` days ago, including those with a future timestamp."""
    return feedbacks.filter(
        col("created_at") > timestamp_ntz_literal(now - timedelta(days=RECENT_DAYS))
    )


def get_latest_feedbacks(
    feedbacks: DataFrame, now: datetime, k: int = PAGE_SIZE
) -> DataFrame:
    """Return the latest `k` recently loaded rows. Rows from one load share a timestamp, so the id breaks ties."""
    latest = (
        filter_recently_loaded(feedbacks, now)
        .orderBy(desc("created_at"), desc("id"))
        .limit(k)
    )
    return latest.select(
        "session_id",
        "stagiaire_email",
        "note_globale",
        "commentaire",
        "date_saisie",
        "created_at",
    )


def filter_by_rating_range(
    feedbacks: DataFrame, min_rating: int, max_rating: int
) -> DataFrame:
    """Keep rows whose rating is within the inclusive range. Reversed bounds return no rows."""
    return feedbacks.filter(col("note_globale").between(min_rating, max_rating))


def get_lowest_rated_per_range(
    feedbacks: DataFrame, ranges: Sequence[tuple[int, int]], k: int = PAGE_SIZE
) -> DataFrame:
    """Return the `k` lowest-rated rows per `(note_min, note_max)` range, most recent first on ties.

    Rows are numbered within each range and include a formatted text `line`.
    """
    sort_order = [asc("note_globale"), desc("date_saisie"), asc("id")]
    pages = (
        filter_by_rating_range(feedbacks, min_rating, max_rating)
        .orderBy(*sort_order)
        .limit(k)
        .withColumns({"note_min": lit(min_rating), "note_max": lit(max_rating)})
        for min_rating, max_rating in dict.fromkeys(ranges)
    )
    return top_k_per_group(
        union_all(*pages), ["note_min", "note_max"], sort_order, k
    ).select(
        "note_min",
        "note_max",
        "row_no",
        "session_id",
        "note_globale",
        "commentaire",
        "source_csv",
        format_feedback_line().alias("line"),
    )


def sample_per_rating(
    feedbacks: DataFrame, k: int = PAGE_SIZE, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `k` commented rows per rating. Hashing the id keeps retries deterministic."""
    candidates = feedbacks.filter(has_valid_rating() & isnotnull("commentaire"))
    candidate_counts = candidates.groupBy("note_globale").agg(
        F.count("*").alias("nb_candidates")
    )
    sampled = top_k_per_group(
        candidates, ["note_globale"], [xxhash64(lit(seed), "id"), "id"], k
    )
    return sampled.join(candidate_counts, "note_globale").selectExpr(
        "note_globale",
        "row_no AS draw_no",
        "nb_candidates",
        "id AS feedback_id",
        "session_id",
        "commentaire",
    )


def get_latest_session_low_ratings(
    sessions: DataFrame, feedbacks: DataFrame, today: date, k: int = LATEST_SESSIONS
) -> DataFrame:
    """Return the low ratings for each client's `k` most recently ended sessions, omitting author emails."""
    ended = sessions.filter(~session_is_active(today))
    latest = top_k_per_group(ended, ["client_id"], [desc("date_fin"), desc("id")], k)
    return (
        feedbacks.filter(is_low_rating())
        .join(
            latest.selectExpr(
                "id AS session_id", "client_id", "row_no AS session_rank"
            ),
            "session_id",
        )
        .selectExpr(
            "id AS feedback_id",
            "client_id",
            "session_id",
            "session_rank",
            "note_globale",
            "date_saisie",
            "commentaire",
        )
    )


def with_course(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the `course` of each row's session, dropping rows with no matching session."""
    return df.join(
        sessions.select(col("id").alias("session_id"), course()), "session_id"
    )


def rating_trend(feedbacks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Aggregate ratings by course and submission quarter, adding the previous calendar quarter's mean."""
    per_session = (
        feedbacks.filter(has_valid_rating())
        .groupBy("session_id", *year_and_quarter("date_saisie"))
        .agg(
            F.count("*").alias("ratings"),
            F.sum("note_globale").alias("points"),
            count_if(is_low_rating()).alias("low"),
        )
    )
    previous_quarter = (
        Window.partitionBy("course")
        .orderBy(col("year") * 4 + col("quarter"))
        .rangeBetween(-1, -1)
    )
    return (
        with_course(per_session, sessions)
        .groupBy("course", "year", "quarter")
        .agg(
            F.sum("ratings").alias("nb_ratings"),
            F.count("*").alias("nb_sessions"),
            (F.sum("points") / F.sum("ratings")).alias("mean_rating"),
            (F.sum("low") / F.sum("ratings")).alias("low_share"),
        )
        .withColumn("previous_mean", F.max("mean_rating").over(previous_quarter))
    )


def response_rates(
    sessions: DataFrame, trainees: DataFrame, feedbacks: DataFrame
) -> DataFrame:
    """Compute each session's response rate over distinct trainee emails, matching on plaintext or pseudonym."""
    addresses = (
        trainees.select("session_id", blank_to_null("email").alias("address"))
        .dropna()
        .distinct()
    )
    address_variants = addresses.withColumn(
        "author", explode(array("address", pseudonym("address")))
    )
    author_counts = feedbacks.groupBy(
        "session_id", col("stagiaire_email").alias("author")
    ).count()
    # Unmatched feedback is grouped into one row per session with a null address.
    per_address = (
        address_variants.join(author_counts, ["session_id", "author"], "full")
        .groupBy("session_id", "address")
        .agg(
            F.sum(when(isnotnull("author"), col("count"))).alias("signed"),
            F.sum(when(isnull("author"), col("count"))).alias("anonymous"),
        )
    )
    return with_child_aggregates(
        sessions,
        per_address,
        nb_addresses=F.count("address"),
        nb_responded=count_if(isnotnull("address") & isnotnull("signed")),
        nb_anonymous=F.sum("anonymous"),
        nb_unmatched=F.sum(when(isnull("address"), col("signed"))),
    ).select(
        col("id").alias("session_id"),
        count_or_zero("nb_addresses"),
        count_or_zero("nb_responded"),
        share("nb_responded", "nb_addresses").alias("response_rate"),
        count_or_zero("nb_anonymous"),
        count_or_zero("nb_unmatched"),
    )


def load_lag(feedbacks: DataFrame) -> DataFrame:
    """Summarise each export's submission-to-load lag in days and count rows loaded past a retention limit.

    Quantiles are exact. They are computed from a histogram with one row per lag, which stays small for large exports.
    """
    lag, count = col("lag"), col("count")
    window = Window.partitionBy("source_csv")

    def exact_percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("total") * percent, lag))

    return (
        feedbacks.dropna(subset="created_at")
        .groupBy(
            "source_csv",
            datediff(col("created_at").cast("date"), "date_saisie").alias("lag"),
        )
        .count()
        .withColumns(
            {
                "so_far": F.sum(count).over(window.orderBy(lag)),
                "total": F.sum(count).over(window),
            }
        )
        .groupBy("source_csv")
        .agg(
            F.sum(count).alias("nb_feedbacks"),
            exact_percentile(50).alias("median_lag"),
            exact_percentile(95).alias("p95_lag"),
            F.max(lag).alias("max_lag"),
            *(
                F.sum(when(lag > days, count).otherwise(0)).alias(f"nb_over_{days}")
                for days in (COMMENT_RETENTION_DAYS, EMAIL_RETENTION_DAYS)
            ),
        )
    )
