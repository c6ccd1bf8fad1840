"""Machine learning entry points. Each publishes its results to `output` and records evaluation metrics on the step.

Models with a `cutoff` are trained on data before that date and evaluated on the rest. Models that read comments
drop words with fewer than `fewest_uses` occurrences, since a rare word could re-identify its author.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cursus.clock import SNAPSHOT_CLOCK, Clock
from cursus.learning import (
    amounts,
    comments,
    forecast,
    headcount,
    identifying,
    recommendations,
    segments,
    themes,
)
from cursus.learning.bayes import MIN_TERM_COUNT
from cursus.learning.common import DEFAULT_CUTOFF
from cursus.sources.warehouse import Warehouse


def predict_low_rating(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    fewest_uses: int = MIN_TERM_COUNT,
) -> DataFrame:
    """Score recent comments by the likelihood of a rating of 1 or 2."""
    return comments.train_low_rating_model(
        Warehouse.for_job(spark, data_dir, output), cutoff, fewest_uses
    )


def detect_identifying_comments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    fewest_uses: int = MIN_TERM_COUNT,
) -> DataFrame:
    """Flag comments that could identify someone, even if they contain no known keyword or first name."""
    return identifying.train_identifying_comment_model(
        Warehouse.for_job(spark, data_dir, output), fewest_uses
    )


def comment_themes(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    fewest_uses: int = MIN_TERM_COUNT,
) -> DataFrame:
    """Extract comment themes, with their weight and sentiment per course."""
    return themes.extract_themes(
        Warehouse.for_job(spark, data_dir, output), fewest_uses
    )


def predict_session_headcount(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Predict the number of trainees for each session that starts on or after the cutoff."""
    return headcount.train_headcount_model(
        Warehouse.for_job(spark, data_dir, output), cutoff, clock.today
    )


def estimate_contract_amount(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the expected and actual amount of each recent contract, to help detect data entry errors."""
    return amounts.train_amount_model(
        Warehouse.for_job(spark, data_dir, output), cutoff
    )


def recommend_courses(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Recommend five courses that each client has not booked, based on similar clients' bookings."""
    return recommendations.build_recommendations(
        Warehouse.for_job(spark, data_dir, output), cutoff
    )


def forecast_monthly_enrolments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast each course's enrolments for the six months from the cutoff."""
    return forecast.forecast_enrolments(
        Warehouse.for_job(spark, data_dir, output), cutoff
    )


def segment_clients(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Cluster clients into five segments by booking volume and spend."""
    return segments.train_client_segments(Warehouse.for_job(spark, data_dir, output))
