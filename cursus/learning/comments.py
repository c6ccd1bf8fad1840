"""Predict low ratings from comment text alone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, count, isnotnull, lower

from cursus.functions.domain import is_low_rating, has_valid_rating
from cursus.functions.text import extract_words
from cursus.learning import bayes
from cursus.learning.common import require_rows
from cursus.model import FEEDBACKS
from cursus.sources.warehouse import Warehouse

LOW_RATING_MODEL = "low_rating_model"
LOW_RATING_SCORES = "low_rating_scores"


def train_low_rating_model(
    warehouse: Warehouse, cutoff: date, min_term_count: int = bayes.MIN_TERM_COUNT
) -> DataFrame:
    """Train on comments entered before `cutoff` and publish the model, its scores for the rest and their AUC."""
    labelled_df = (
        warehouse.read(FEEDBACKS)
        .filter(has_valid_rating() & isnotnull("commentaire"))
        .withColumn("is_low", is_low_rating())
    )
    train_df = require_rows(
        labelled_df.filter(col("date_saisie") < cutoff), "earlier comments"
    )
    with warehouse.step(LOW_RATING_SCORES) as step:
        model = step.write(
            LOW_RATING_MODEL,
            bayes.fit(train_df, sentiment_terms(), col("is_low"), min_term_count),
        )
        holdout_scores = bayes.score(
            model,
            labelled_df.filter(col("date_saisie") >= cutoff),
            sentiment_terms(),
            "is_low",
        )
        scores = step.write(
            LOW_RATING_SCORES, holdout_scores, comments_evaluated=count("*")
        )
        step.figures["auc"] = bayes.area_under_curve(scores, col("is_low"))
    return scores


def sentiment_terms() -> Column:
    """Return the low-rating model's features: the distinct lowercased words in `commentaire`."""
    return array_distinct(extract_words(lower("commentaire")))
