"""Next-course recommendations for each client.

A client belongs to the *cohort* of every course it has booked, with an affinity that grows with its booking count,
and is recommended the courses those cohorts book most. There is no pairwise client comparison, and the work per
client is bounded by the catalogue size.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    expr,
    isnotnull,
    lit,
    sqrt,
)

from cursus.functions.domain import course
from cursus.model import SESSIONS
from cursus.operators.groups import splittable_join, top_k_per_group, union_all
from cursus.sources.scratch import stage
from cursus.sources.warehouse import Warehouse

RECOMMENDATIONS = "course_recommendations"

NB_RECOMMENDED = 5
# Smoothing term added to each cohort's size, so that tiny cohorts do not produce overconfident scores.
PRIOR_MEMBERS = 5
# Cohort of all clients, used to backfill short lists and as the baseline. No course contains a dash.
GLOBAL_COHORT = "-"
GLOBAL_COHORT_WEIGHT = 0.1
# A task holds one aggregate per (client, course), so the partition count scales with the number of candidates.
OFFERS_PER_TASK = 1_000_000


def build_recommendations(
    warehouse: Warehouse, cutoff: date, k: int = NB_RECOMMENDED
) -> DataFrame:
    """Publish the top `k` unbooked courses per client, based on the sessions before `cutoff`.

    The step records how many clients later booked a recommended course, and the same count for a popularity baseline.
    """
    sessions = warehouse.read(SESSIONS).select("client_id", course(), "date_debut")
    bookings = stage(
        sessions.filter(col("date_debut") < cutoff)
        .groupBy("client_id", "course")
        .agg(count("*").alias("weight"))
    )
    candidates = score_cohort_candidates(bookings)
    with warehouse.step(RECOMMENDATIONS) as step:
        recommended = step.write(RECOMMENDATIONS, select_top_candidates(candidates, k))
        baseline = select_top_candidates(
            candidates.filter((col("cohort") == GLOBAL_COHORT) | col("booked")), k
        )
        step.figures.update(
            _compute_hit_metrics(
                sessions.filter(col("date_debut") >= cutoff),
                bookings,
                recommended,
                baseline,
            )
        )
    return recommended


def score_cohort_candidates(bookings: DataFrame) -> DataFrame:
    """Score every course booked by each of a client's cohorts, returning one row per client, cohort and course.

    The cohort's own course is flagged as `booked`, so that `select_top_candidates` can exclude it.

    Candidates far outnumber bookings, which Spark cannot estimate from file sizes. The data is therefore
    repartitioned by client, with the partition count derived from the number of candidates.
    """
    clients = bookings.select("client_id").distinct()
    members = stage(
        union_all(
            bookings.select(
                "client_id",
                col("course").alias("cohort"),
                sqrt("weight").alias("affinity"),
            ),
            clients.select(
                "client_id",
                lit(GLOBAL_COHORT).alias("cohort"),
                lit(GLOBAL_COHORT_WEIGHT).alias("affinity"),
            ),
        )
    )
    cohort_sizes = members.groupBy("cohort").agg(count("*").alias("size"))
    cooccurrences = (
        members.join(bookings, "client_id")
        .groupBy("cohort", "course")
        .agg(count("*").alias("votes"))
    )
    share = col("votes") / (col("size") + PRIOR_MEMBERS)
    cohort_scores = stage(
        cooccurrences.join(cohort_sizes, "cohort").select(
            "cohort", "course", "size", share.alias("share")
        )
    )
    nb_candidates = cohort_scores.agg(F.sum("size")).first()[0] or 0
    nb_partitions = max(
        math.ceil(nb_candidates / OFFERS_PER_TASK),
        bookings.sparkSession.sparkContext.defaultParallelism,
    )
    is_booked = isnotnull("client_id") & col("cohort").eqNullSafe(col("course"))
    return (
        splittable_join(
            members.repartition(nb_partitions, "client_id"), cohort_scores, ["cohort"]
        ).select(
            "client_id",
            "cohort",
            "course",
            expr("affinity * share AS score"),
            is_booked.alias("booked"),
        )
        # Spark skips this shuffle when it broadcasts the cohort scores, since the partitioning is then preserved.
        .repartition(nb_partitions, "client_id")
    )


def select_top_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Return each client's top `k` unbooked courses. Scores are summed as decimals to be independent of row order."""
    totals = (
        candidates.groupBy("client_id", "course")
        .agg(
            F.sum(col("score").cast("decimal(28,18)")).alias("score"),
            bool_or("booked").alias("booked"),
        )
        .filter(~col("booked"))
    )
    return top_k_per_group(totals, ["client_id"], [desc("score"), "course"], k).select(
        "client_id", "row_no", "course"
    )


def _compute_hit_metrics(
    holdout: DataFrame, bookings: DataFrame, recommended: DataFrame, baseline: DataFrame
) -> dict:
    """Count the known clients that later booked a known course new to them, and those with a hit in each list."""
    join_keys = ["client_id", "course"]
    new_bookings = (
        holdout.select(*join_keys).distinct().join(bookings, join_keys, "left_anti")
    )
    return (
        new_bookings.join(bookings.select("course").distinct(), "course", "left_semi")
        .join(bookings.select("client_id").distinct(), "client_id", "left_semi")
        .join(recommended.selectExpr(*join_keys, "client_id AS hit"), join_keys, "left")
        .join(
            baseline.selectExpr(*join_keys, "client_id AS baseline_hit"),
            join_keys,
            "left",
        )
        .agg(
            count_distinct("client_id").alias("clients_evaluated"),
            count_distinct("hit").alias("hits"),
            count_distinct("baseline_hit").alias("baseline_hits"),
        )
        .first()
        .asDict()
    )
