"""Test the quality model against held-out labels and the closed-form Gaussian posterior."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cursus.llm import quality, queries
from tests.llm.corpora import write_corpus
from tests.llm.test_language import is_held_out
from tests.support.tables import collect_rows


def test_predicts_held_out_labels(spark, sample):
    scores = pd.DataFrame(collect_rows(queries.score_quality(spark, sample)))
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.7)).all()
    )
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{sample}/labels.parquet"), on="doc_id"
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.93


def test_edge_case_texts_and_labels_produce_valid_scores(spark, documents, tmp_path):
    labels = [
        dict(doc_id=row["doc_id"], quality=[0, 1, 1, None, 7][i % 5])
        for i, row in enumerate(documents * 2)
    ]
    actual = queries.score_quality(
        spark, write_corpus(tmp_path, documents=documents, labels=labels)
    ).collect()
    assert len(actual) == len(documents) and all(0 <= row.score <= 1 for row in actual)


def test_ignores_held_out_labels_and_returns_prior_for_single_class(
    spark, documents, tmp_path
):
    labels = [
        dict(doc_id=doc_id, quality=int(not is_held_out(doc_id)))
        for doc_id in range(40)
    ]
    actual = queries.score_quality(
        spark, write_corpus(tmp_path, documents=documents, labels=labels * 2)
    ).collect()
    num_positive = sum(label["quality"] for label in labels)
    assert [row.score for row in actual] == pytest.approx(
        [(num_positive + 1) / (num_positive + 2)] * len(documents)
    )


def test_scores_match_gaussian_posteriors_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(2)
    labels = (np.arange(300) % 3 > 0).astype(int)
    features = (
        rng.normal(size=(300, len(quality.STATISTICS))) * (1.3 - 0.3 * labels[:, None])
        + 0.2 * labels[:, None]
    )
    train_df = spark.createDataFrame(
        pa.table(
            {"doc_id": range(300), "quality": labels, "statistics": features.tolist()}
        )
    )
    model = quality.fit_quality_model(
        train_df.repartition(3), train_df, towards_pooled=0.25, towards_diagonal=0.5
    )

    samples_by_class = [features[labels == label] for label in (0, 1)]
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in samples_by_class)
        / 300
    )
    densities = []
    for samples in samples_by_class:
        shrunk_cov = 0.75 * np.cov(samples.T, bias=True) + 0.25 * pooled_cov
        covariance = (
            shrunk_cov + np.diag(features.var(axis=0) + quality.MIN_VARIANCE)
        ) / 2
        deviations = features - samples.mean(axis=0)
        mahalanobis_sq = (deviations @ np.linalg.inv(covariance) * deviations).sum(
            axis=1
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    actual = sorted(train_df.select("doc_id", model.score("statistics")).collect())
    assert [score for _, score in actual] == pytest.approx(
        densities[1] / sum(densities)
    )
