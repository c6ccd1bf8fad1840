"""Compact summaries of large tables: distinct authors, amount quantiles and frequent complaint words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    lower,
    percentile_approx,
    year,
)

from cursus.functions.domain import pseudonymised_author, is_low_rating
from cursus.functions.text import extract_words
from cursus.reports.feedback import with_course

# 2 ** 14 registers give a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14
# The rank error of a quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

MIN_COMPLAINT_WORD_LENGTH = 5
FREQUENT_WORD_PERCENT = 2


def build_author_sketches(feedbacks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of feedback authors per course and year.

    Plaintext emails are pseudonymised first, so an author with rows on both sides of the retention cutoff counts once.
    """
    # The sketch ignores empty strings, so add a prefix to count an empty author like any other.
    author_sketch = hll_sketch_agg(
        concat(lit(":"), pseudonymised_author()), SKETCH_BITS
    )
    return (
        with_course(feedbacks.dropna(subset="stagiaire_email"), sessions)
        .groupBy("course", year("date_saisie").alias("year"))
        .agg(count("*").alias("nb_feedbacks"), author_sketch.alias("authors"))
    )


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Merge sketches from one or more builds to estimate distinct authors by course and year, by course and overall."""
    return sketches.rollup("course", "year").agg(
        F.sum("nb_feedbacks").alias("nb_feedbacks"),
        hll_sketch_estimate(hll_union_agg("authors")).alias("nb_authors"),
    )


def estimate_amount_quantiles(contracts: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of amounts by status and year. Each estimate is an observed value."""
    estimates = percentile_approx(
        "montant_ht", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return contracts.groupBy("statut", year("date_signature").alias("year")).agg(
        count("*").alias("nb_contrats"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_frequent_complaint_words(
    feedbacks: DataFrame, min_percent: float = FREQUENT_WORD_PERCENT
) -> DataFrame:
    """Return words found in at least `min_percent` percent of low-rating comments, ignoring short words.

    Counts are exact. Map-side aggregation means only word counts are shuffled, not the comment text.
    """
    complaints = feedbacks.filter(is_low_rating() & isnotnull("commentaire"))
    long_words = array_distinct(
        extract_words(lower("commentaire"), MIN_COMPLAINT_WORD_LENGTH)
    )
    word_counts = (
        complaints.select(explode(long_words).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("nb_comments"))
    )
    return word_counts.filter(
        col("nb_comments") * 100 >= complaints.agg(count("*")).scalar() * min_percent
    )
