"""Predict the number of trainees in a session.

The model is trained on the fill rate rather than the headcount, so that a very large session has no more
influence than any other.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    log2,
    month,
    percentile_approx,
)

from cursus.functions.domain import course
from cursus.learning.common import (
    build_categories,
    require_rows,
    build_ridge_pipeline,
    huber_weight,
    save_model,
)
from cursus.model import SESSIONS, TRAINEES
from cursus.operators.groups import splittable_join
from cursus.reports.sessions import with_headcount
from cursus.sources.scratch import run_concurrently, stage
from cursus.sources.warehouse import Warehouse

MODEL = "headcount_model"
PREDICTIONS = "headcount_predictions"

FILL_RATE_HUBER_DELTA = 0.3


def train_headcount_model(warehouse: Warehouse, cutoff: date, today: date) -> DataFrame:
    """Train on sessions before `cutoff` and publish the model and its predictions for the rest.

    The step records the mean absolute error of the model and of a median baseline on sessions started by `today`.
    """
    with warehouse.step(PREDICTIONS) as step:
        sessions = stage(with_headcount(*warehouse.read_all(SESSIONS, TRAINEES)))
        train_df = require_rows(
            sessions.filter(col("date_debut") < cutoff), "earlier sessions"
        )
        model, median = run_concurrently(
            warehouse.spark,
            lambda: fit(train_df),
            lambda: train_df.agg(percentile_approx("nb_stagiaires", 0.5)).first()[0],
        )
        predictions = predict(model, sessions.filter(col("date_debut") >= cutoff))
        metrics = predictions.filter(col("date_debut") <= today).agg(
            count("*").alias("sessions_evaluated"),
            avg(F.abs(col("nb_stagiaires") - col("predicted"))).alias("mean_error"),
            avg(F.abs(col("nb_stagiaires") - median)).alias("baseline_mean_error"),
        )
        run_concurrently(
            warehouse.spark,
            lambda: save_model(step, MODEL, model),
            lambda: step.write(
                PREDICTIONS,
                predictions.selectExpr(
                    "id AS session_id", "nb_stagiaires", "predicted"
                ),
            ),
            lambda: step.figures.update(metrics.first().asDict()),
        )
    return warehouse.read(PREDICTIONS)


def fit(sessions: DataFrame) -> PipelineModel:
    """Fit the fill rate model on sessions that include `nb_stagiaires`.

    Sessions far from their course's median fill rate are downweighted, since their seat count is probably wrong.
    """
    train_df = _build_features(sessions).select(
        "*", course(), (col("nb_stagiaires") / col("seats")).alias("label")
    )
    course_medians = stage(
        train_df.groupBy("course").agg(percentile_approx("label", 0.5).alias("usual"))
    )
    weight = huber_weight(col("label") - col("usual"), FILL_RATE_HUBER_DELTA)
    return build_ridge_pipeline(["log_hours"]).fit(
        splittable_join(train_df, course_medians, ["course"]).withColumn(
            "weight", weight
        )
    )


def predict(model: PipelineModel, sessions: DataFrame) -> DataFrame:
    """Add the `predicted` headcount, using only each session's own columns."""
    predicted = greatest("prediction", lit(0.0)) * col("seats")
    return model.transform(_build_features(sessions)).select(
        *sessions.columns, predicted.alias("predicted")
    )


def _build_features(sessions: DataFrame) -> DataFrame:
    seats = greatest("places_max", lit(1))
    return sessions.select(
        "*",
        seats.alias("seats"),
        log(greatest("duree_heures", lit(1))).alias("log_hours"),
        build_categories(
            course=course(), month=month("date_debut"), size=floor(log2(seats))
        ),
    )
