"""A binary naive Bayes classifier whose model is stored as a table.

Training is one aggregation and scoring is one join, so neither makes repeated passes over the text, and the
vocabulary never has to fit in one machine's memory.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    floor,
    greatest,
    lit,
    log,
    signum,
    sqrt,
    try_divide,
    when,
)

from cursus.operators.groups import splittable_join
from cursus.sources.scratch import stage

MIN_TERM_COUNT = 5
SCORE_BINS = 1_000

# Sentinel term for the model row that holds the prior. It is counted once for every document.
_PRIOR_TERM = ""


def fit(
    docs: DataFrame, terms: Column, label: Column, min_term_count: int = MIN_TERM_COUNT
) -> DataFrame:
    """Fit the model and return each `term` with its log-odds `weight`. `terms` is an array of distinct terms.

    Each weight is shrunk towards zero by its standard error. Otherwise noise from many uninformative terms would
    accumulate and give long documents spuriously extreme scores. Terms in fewer than `min_term_count` documents are
    dropped for privacy, since the model would retain them after their comments are purged; 1 keeps all terms.
    """
    is_prior = col("term") == _PRIOR_TERM
    counts = stage(
        docs.select(
            label.alias("label"),
            explode(array_append(terms, _PRIOR_TERM)).alias("term"),
        )
        .groupBy("term")
        .agg(
            (count_if("label") + 1).alias("if_true"),
            (count_if(~col("label")) + 1).alias("if_false"),
            count("*").alias("uses"),
        )
        .filter(is_prior | (col("uses") >= min_term_count))
    )
    positive_total, negative_total = (
        counts.filter(~is_prior).agg(F.sum("if_true"), F.sum("if_false")).first()
    )
    imbalance = math.log(positive_total / negative_total) if positive_total else 0.0
    log_odds = log(col("if_true") / col("if_false"))
    log_ratio = log_odds - imbalance
    standard_error = sqrt(1 / col("if_true") + 1 / col("if_false"))
    shrunk_log_ratio = signum(log_ratio) * greatest(
        F.abs(log_ratio) - standard_error, lit(0.0)
    )
    weight = when(is_prior, log_odds).otherwise(shrunk_log_ratio)
    # Decimal sums are order-independent, so identical documents get exactly the same score.
    return counts.select("term", weight.cast("decimal(8,6)").alias("weight"))


def score(
    model: DataFrame, docs: DataFrame, terms: Column, *keep_cols: str
) -> DataFrame:
    """Return each document's `id`, `keep_cols` and `score` (0 to 1). Out-of-vocabulary terms are ignored."""
    return assess(model, docs, terms, *keep_cols).drop("unknown_share")


def assess(
    model: DataFrame, docs: DataFrame, terms: Column, *keep_cols: str
) -> DataFrame:
    """Score documents as `score` does, adding `unknown_share`: the fraction of terms that are out of vocabulary."""
    prior = model.filter(col("term") == _PRIOR_TERM).first()["weight"]
    term_weights = splittable_join(
        docs.select("id", *keep_cols, explode_outer(terms).alias("term")),
        model,
        ["term"],
        "left",
    )
    return term_weights.groupBy("id", *keep_cols).agg(
        (1 / (1 + exp(-prior - coalesce(F.sum("weight"), lit(0))))).alias("score"),
        (1 - coalesce(try_divide(count("weight"), count("term")), lit(1))).alias(
            "unknown_share"
        ),
    )


def area_under_curve(scores: DataFrame, label: Column) -> float | None:
    """Approximate ROC AUC from a score histogram with `SCORE_BINS` bins. Return None if either class is empty."""
    histogram = scores.groupBy(floor(col("score") * SCORE_BINS)).agg(
        count_if(label), count_if(~label)
    )
    concordant_pairs = num_positives = num_negatives = 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (num_negatives + bin_negatives / 2)
        num_positives = num_positives + bin_positives
        num_negatives = num_negatives + bin_negatives
    return (
        concordant_pairs / (num_positives * num_negatives)
        if num_positives and num_negatives
        else None
    )
