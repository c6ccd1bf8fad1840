"""Client segmentation by training volume and spend, using k-means on scaled, log-transformed features."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from cursus.functions.domain import amount_or_zero, count_or_zero
from cursus.learning.common import require_rows
from cursus.model import CLIENTS, CONTRACTS, SESSIONS, TRAINEES
from cursus.reports.sessions import with_headcount
from cursus.sources.scratch import run_concurrently, stage
from cursus.sources.warehouse import Warehouse

SEGMENTS = "client_segments"
CENTROIDS = "segment_centres"

NB_SEGMENTS = 5
FEATURE_COLUMNS = ("nb_sessions", "nb_stagiaires", "montant_total_ht")
# K-means converges to a local optimum, so several seeds are fitted concurrently and the lowest-cost model is kept.
NB_STARTS = 3


def train_client_segments(warehouse: Warehouse, k: int = NB_SEGMENTS) -> DataFrame:
    """Publish each client's segment, numbered by ascending mean amount, and each segment's centroid and size."""
    with warehouse.step(SEGMENTS) as step:
        clients = stage(
            build_client_features(
                *warehouse.read_all(CLIENTS, SESSIONS, TRAINEES, CONTRACTS)
            )
        )
        features = clients.withColumn(
            "point", _scaled_feature_vector(require_rows(clients, "clients"))
        )
        features = features.withColumn("features", array_to_vector(col("point")))
        fit_jobs = (
            partial(KMeans(k=k, seed=seed, tol=0.01).fit, features)
            for seed in range(NB_STARTS)
        )
        model = min(
            run_concurrently(warehouse.spark, *fit_jobs),
            key=lambda fitted: fitted.summary.trainingCost,
        )
        predictions = model.transform(features)
        clusters_by_amount = sorted(
            predictions.groupBy("prediction").agg(avg("montant_total_ht")).collect(),
            key=lambda row: row[::-1],
        )
        segment = array_position(
            lit([row.prediction for row in clusters_by_amount]), col("prediction")
        ).cast("int")
        segmented = predictions.withColumn("segment", segment)
        centroids = segmented.groupBy("segment").agg(
            count("*").alias("nb_clients"),
            array(
                *(avg(col("point")[axis]) for axis in range(len(FEATURE_COLUMNS)))
            ).alias("centre"),
            *(
                avg(feature).cast("double").alias(f"mean_{feature}")
                for feature in FEATURE_COLUMNS
            ),
        )
        step.write_all(
            {
                SEGMENTS: segmented.select("client_id", *FEATURE_COLUMNS, "segment"),
                CENTROIDS: centroids,
            }
        )
        step.figures["squared_distances"] = model.summary.trainingCost
    return warehouse.read(SEGMENTS)


def build_client_features(
    clients: DataFrame, sessions: DataFrame, trainees: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return each client's session count, trainee count and the total amount of the contracts it pays for."""
    session_totals = (
        with_headcount(sessions, trainees)
        .groupBy("client_id")
        .agg(
            count("*").alias("nb_sessions"),
            F.sum("nb_stagiaires").alias("nb_stagiaires"),
        )
    )
    contract_totals = contracts.groupBy("client_id").agg(
        F.sum("montant_ht").alias("montant_total_ht")
    )
    return (
        clients.selectExpr("id AS client_id")
        .join(session_totals, "client_id", "left")
        .join(contract_totals, "client_id", "left")
        .select(
            "client_id",
            count_or_zero("nb_sessions"),
            count_or_zero("nb_stagiaires"),
            amount_or_zero("montant_total_ht"),
        )
    )


def _scaled_feature_vector(clients: DataFrame) -> Column:
    """Return the log-transformed features scaled to unit variance. Constant features are set to 0."""
    log_features = [log1p(greatest(feature, lit(0))) for feature in FEATURE_COLUMNS]
    stddevs = clients.agg(
        *(
            when(F.min(column) < F.max(column), stddev_pop(column))
            for column in log_features
        )
    ).first()
    return array(
        *(
            column / stddev if stddev else lit(0.0)
            for column, stddev in zip(log_features, stddevs)
        )
    )
