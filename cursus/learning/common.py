"""Shared model utilities: the train/test cutoff, a ridge regression pipeline and model persistence."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, greatest, lit

from cursus.sources.warehouse import Step, Warehouse

# Models are trained on data before this date and evaluated on data from this date onwards.
DEFAULT_CUTOFF = date(2025, 7, 1)

MAX_CATEGORIES = 2**31 - 1
RIDGE_PENALTY = 0.01


def require_rows(df: DataFrame, description: str) -> DataFrame:
    """Return `df`, raising a clear ValueError if it is empty so that training does not fail deep inside Spark."""
    if df.isEmpty():
        raise ValueError(f"There are no {description} to learn from")
    return df


def build_categories(**features: Column) -> Column:
    """Build the `categories` array of `name=value` strings that `build_ridge_pipeline` expects."""
    return array(
        *(concat_ws("=", lit(name), value) for name, value in features.items())
    ).alias("categories")


def huber_weight(residual: Column, delta: float) -> Column:
    """Return the Huber weight, which makes residuals beyond `delta` contribute linearly to the loss."""
    return delta / greatest(F.abs(residual), lit(delta))


def build_ridge_pipeline(numeric_cols: Sequence[str]) -> Pipeline:
    """Build a weighted ridge regression of `label` on `numeric_cols` and one-hot categories, ignoring unseen ones.

    Spark solves it in one pass for up to 4,096 features. Above that, an iterative solver converges to the same result.
    """
    return Pipeline(
        stages=[
            CountVectorizer(
                inputCol="categories", outputCol="indicators", vocabSize=MAX_CATEGORIES
            ),
            VectorAssembler(
                inputCols=["indicators", *numeric_cols], outputCol="features"
            ),
            LinearRegression(solver="auto", regParam=RIDGE_PENALTY, weightCol="weight"),
        ]
    )


def save_model(step: Step, name: str, model: PipelineModel) -> None:
    """Save a fitted model, to be published with the step's tables."""
    model.save(step.reserve(name))


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest published version of a model."""
    [path] = warehouse.paths(name)
    return PipelineModel.load(path)
