"""Estimate the expected price of a contract.

Prices are modelled on a log scale: a rate per course, times a power of the hours, times yearly inflation.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    unix_date,
)

from cursus.functions.domain import course
from cursus.learning.common import (
    build_categories,
    require_rows,
    build_ridge_pipeline,
    huber_weight,
    save_model,
)
from cursus.model import CONTRACTS, SESSIONS
from cursus.sources.scratch import run_concurrently, stage
from cursus.sources.warehouse import Warehouse

MODEL = "amount_model"
ESTIMATES = "amount_estimates"

LOG_ERROR_HUBER_DELTA = 0.3
SMALLEST_AMOUNT, LARGEST_AMOUNT = 0.01, 1e10
DAYS_PER_YEAR = 365.25


def train_amount_model(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Train on contracts signed before `cutoff` and publish the model, its estimates for the rest and their error."""
    median_error = percentile_approx(
        F.abs(col("expected_ht") / col("montant_ht") - 1), 0.5
    )
    with warehouse.step(ESTIMATES) as step:
        contracts = stage(
            get_priced_contracts(*warehouse.read_all(CONTRACTS, SESSIONS))
        )
        model = fit(
            require_rows(
                contracts.filter(col("date_signature") < cutoff), "earlier contracts"
            )
        )
        predictions = predict_amounts(
            model, contracts.filter(col("date_signature") >= cutoff)
        )
        estimates = predictions.selectExpr(
            "id AS contract_id", "montant_ht", "expected_ht"
        )
        run_concurrently(
            warehouse.spark,
            lambda: save_model(step, MODEL, model),
            lambda: step.write(
                ESTIMATES,
                estimates,
                contracts_evaluated=count("*"),
                median_error=median_error,
            ),
        )
    return warehouse.read(ESTIMATES)


def get_priced_contracts(contracts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return contracts with a positive amount, joined to their session's code and hours."""
    return contracts.filter("montant_ht > 0").join(
        sessions.selectExpr("id AS session_id", "code", "duree_heures"), "session_id"
    )


def fit(contracts: DataFrame) -> PipelineModel:
    """Fit an initial model, then refit with Huber weights to downweight outlier amounts, which are likely typos."""
    pipeline = build_ridge_pipeline(["log_hours", "years"])
    train_df = _build_features(contracts).withColumns(
        {"label": log("montant_ht"), "weight": lit(1.0)}
    )
    initial_model = pipeline.fit(train_df)
    weight = huber_weight(col("label") - col("prediction"), LOG_ERROR_HUBER_DELTA)
    reweighted = (
        initial_model.transform(train_df)
        .withColumn("weight", weight)
        .drop("prediction")
    )
    return PipelineModel(
        [*initial_model.stages[:-1], pipeline.getStages()[-1].fit(reweighted)]
    )


def predict_amounts(model: PipelineModel, contracts: DataFrame) -> DataFrame:
    """Add the predicted amount as `expected_ht`, clipped to the valid amount range."""
    expected = least(
        greatest(exp("prediction"), lit(SMALLEST_AMOUNT)), lit(LARGEST_AMOUNT)
    )
    return model.transform(_build_features(contracts)).select(
        *contracts.columns, expected.alias("expected_ht")
    )


def _build_features(contracts: DataFrame) -> DataFrame:
    return contracts.select(
        "*",
        log(greatest("duree_heures", lit(1))).alias("log_hours"),
        (unix_date("date_signature") / DAYS_PER_YEAR).alias("years"),
        build_categories(course=course()),
    )
