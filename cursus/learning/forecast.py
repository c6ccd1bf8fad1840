"""Forecast monthly enrolments per course.

Most courses have too few sessions a month to estimate seasonality or trend, so both are pooled across all courses.
A forecast is next year's expected total, times the month's share, times the course's share. If a course was more
stable over the last year than the pooled pattern, its forecast is blended towards its own monthly mean.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    desc,
    expr,
    floor,
    get,
    greatest,
    lead,
    lit,
    months_between,
    posexplode,
    row_number,
    trunc,
    when,
)

from cursus.functions.domain import count_or_zero, course
from cursus.model import SESSIONS, TRAINEES
from cursus.reports.sessions import with_headcount
from cursus.sources.scratch import stage
from cursus.sources.warehouse import Warehouse

FORECASTS = "enrolment_forecasts"

HORIZON_MONTHS = 6
MONTHS_IN_YEAR = 12
# Decay factor applied per year of history when computing a course's share.
YEARLY_DECAY = 0.8
GROWTH_LIMITS = (0.5, 2.0)
# A month that exceeds every other month of its course by this factor is treated as a non-recurring outlier.
OUTLIER_RATIO = 20


def forecast_enrolments(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Publish forecasts from the month of `cutoff` on, with their squared error and a seasonal naive baseline's."""
    first_month = cutoff.replace(day=1)
    headcounts = with_headcount(*warehouse.read_all(SESSIONS, TRAINEES))
    with warehouse.step(FORECASTS) as step:
        sessions = stage(
            headcounts.select(
                course(), trunc("date_debut", "month").alias("month"), "nb_stagiaires"
            )
        )
        actuals = sessions.groupBy("course", "month").agg(
            F.sum("nb_stagiaires").alias("actual")
        )
        baseline = actuals.select(
            "course",
            add_months("month", MONTHS_IN_YEAR).alias("month"),
            col("actual").alias("baseline"),
        )
        evaluation_df = (
            forecast(sessions.filter(col("month") < first_month), first_month)
            .join(actuals, ["course", "month"], "left")
            .join(baseline, ["course", "month"], "left")
            .select(
                "course",
                "month",
                count_or_zero("actual"),
                "forecast",
                count_or_zero("baseline"),
            )
        )
        metrics = {
            f"{name}_squared_error": F.sum((col(name) - col("actual")) ** 2)
            for name in ("forecast", "baseline")
        }
        return step.write(FORECASTS, evaluation_df, **metrics).drop("baseline")


def forecast(history: DataFrame, first_month: date) -> DataFrame:
    """Return a `forecast` per course and month from sessions `(course, month, nb_stagiaires)` before `first_month`."""
    age = (months_between(lit(first_month), "month").cast("int") - 1).alias("age")
    monthly_df = stage(
        _cap_outlier_months(
            history.groupBy("course", age).agg(
                F.sum("nb_stagiaires").alias("enrolments")
            )
        )
    )
    totals_by_age = dict(monthly_df.groupBy("age").agg(F.sum("enrolments")).collect())
    num_recent_months = min(max(totals_by_age, default=0) + 1, MONTHS_IN_YEAR)
    recent_enrolments = when(
        col("age") < num_recent_months, col("enrolments")
    ).otherwise(0.0)
    course_stats = monthly_df.groupBy("course").agg(
        F.sum(
            col("enrolments") * YEARLY_DECAY ** floor(col("age") / MONTHS_IN_YEAR)
        ).alias("weight"),
        (F.sum(recent_enrolments) / num_recent_months).alias("level"),
        _stability_score(
            recent_enrolments,
            np.array(
                [totals_by_age.get(age, 0) for age in range(num_recent_months)], float
            ),
        ).alias("steady"),
    )
    horizon_df = course_stats.select(
        "*",
        posexplode(lit(_enrolments_per_weight(totals_by_age))).alias("ahead", "rate"),
    )
    blended = expr("steady * level + (1 - steady) * weight * rate AS forecast")
    return horizon_df.select(
        "course", add_months(lit(first_month), "ahead").alias("month"), blended
    )


def _cap_outlier_months(monthly_df: DataFrame) -> DataFrame:
    """Cap a course's outlier month at its second-largest value. A course's only month is zeroed once a year old."""
    window = Window.partitionBy("course").orderBy(desc("enrolments"), "age")
    enrolments = col("enrolments")
    next_largest = lead("enrolments", 1, 0).over(window)
    is_spike = (row_number().over(window) == 1) & (
        enrolments > next_largest * OUTLIER_RATIO
    )
    is_outlier = is_spike & ((next_largest > 0) | (col("age") >= MONTHS_IN_YEAR))
    return monthly_df.withColumn(
        "enrolments", when(is_outlier, next_largest).otherwise(enrolments)
    )


def _stability_score(enrolments: Column, totals: np.ndarray) -> Column:
    """Return the relative reduction in squared error (0 to 1) from using a course's mean over the pooled pattern."""
    pattern = totals / max(totals.sum(), 1)
    course_total = F.sum(enrolments)
    sum_squares = F.sum(enrolments * enrolments)
    dot_product = F.sum(enrolments * get(lit(pattern.tolist()), "age"))
    pattern_error = (
        sum_squares
        - 2 * course_total * dot_product
        + course_total * course_total * float(pattern @ pattern)
    )
    level_error = greatest(
        sum_squares - course_total * course_total / len(totals), lit(0.0)
    )
    return when(level_error < pattern_error, 1 - level_error / pattern_error).otherwise(
        0.0
    )


def _enrolments_per_weight(totals_by_age: dict[int, int]) -> list[float]:
    """Return each forecast month's expected total divided by the sum of all course weights.

    `totals_by_age` has one total per month of history, where age 0 is the latest month.
    """
    if not any(totals_by_age.values()):
        return [0.0] * HORIZON_MONTHS
    num_years = max(totals_by_age) // MONTHS_IN_YEAR + 1
    monthly_totals = np.array(
        [totals_by_age.get(age, 0) for age in range(num_years * MONTHS_IN_YEAR)],
        dtype=float,
    )
    year_month_totals = monthly_totals.reshape(num_years, MONTHS_IN_YEAR)[:, ::-1]
    total_weight = year_month_totals.sum(axis=1) @ YEARLY_DECAY ** np.arange(num_years)
    complete_years = year_month_totals[: (max(totals_by_age) + 1) // MONTHS_IN_YEAR]
    if not complete_years.any():
        return [
            float(monthly_totals.sum() / (max(totals_by_age) + 1) / total_weight)
        ] * HORIZON_MONTHS
    yearly_totals = complete_years.sum(axis=1)[:3]
    growth = (
        np.clip(yearly_totals[:-1].sum() / yearly_totals[1:].sum(), *GROWTH_LIMITS)
        if yearly_totals[1:].any()
        else 1.0
    )
    seasonality = complete_years.sum(axis=0) / complete_years.sum()
    return (
        yearly_totals[0] * growth * seasonality[:HORIZON_MONTHS] / total_weight
    ).tolist()
