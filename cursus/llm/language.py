"""Language identification with a nearest-centroid classifier.

Each text is represented as a unit TF-IDF vector of hashed character n-grams. Each language has several centroids,
fitted by spherical k-means, to cover its different scripts and registers. A text is assigned the language of the
centroid with the highest cosine similarity, and is rejected if that similarity is below a threshold.

Short texts have low similarity to every centroid, so the threshold is relative to the expected cosine of training
texts with the same number n of distinct n-grams: 1 / sqrt(1 + noise / n), with `noise` fitted per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from cursus.llm.batches import as_list_array, as_matrix, iter_texts
from cursus.operators.groups import top_k_per_group
from cursus.sources.scratch import stage

UNDETERMINED = "und"
FEATURE_BITS = 16
NB_FEATURES = 1 << FEATURE_BITS
LONGEST_NGRAM = 3
CENTROIDS_PER_LANGUAGE = 4
SAMPLE_PER_LANGUAGE = 1_000
MAX_CENTROIDS = 1_024
MIN_RELATIVE_COSINE = 0.3
KMEANS_PASSES = 10
MIN_CLUSTER_SHARE = 0.5

PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. `centroids` has one column per entry of `languages` and `noise`."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    noise: np.ndarray

    def predict(
        self, text: Column | str, min_relative_cosine: float = MIN_RELATIVE_COSINE
    ) -> Column:
        """Return a struct of the predicted language `lang_pred`, its cosine `score`, and a `rejected` flag.

        Null texts and texts without letters are rejected as `und` with score 0, as is every text if the model has
        no languages. Ties go to the language that sorts first.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            rows = [
                self._nearest(doc_text, min_relative_cosine)
                for doc_text in iter_texts(texts)
            ]
            return pa.array(
                rows,
                pa.struct(
                    {
                        "lang_pred": pa.string(),
                        "score": pa.float64(),
                        "rejected": pa.bool_(),
                    }
                ),
            )

        return arrow_udf(predict_batch, PREDICTION_SCHEMA)(text)

    def _nearest(
        self, text: str, min_relative_cosine: float
    ) -> tuple[str, float, bool]:
        features, weights = tf_idf(text, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        cosines = weights @ self.centroids.take(features, axis=0)
        best = cosines.argmax()
        expected = (1 + self.noise[best] / len(features)) ** -0.5
        return (
            self.languages[best],
            min(float(cosines[best]), 1.0),
            bool(cosines[best] < min_relative_cosine * expected),
        )


def fit_language_model(
    documents: DataFrame,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, ignoring rows where either is null and texts without letters.

    Document frequencies are counted over all labelled texts. Centroids are fitted on the full texts of at most
    `sample_per_language` documents per language, sampled by a hash of doc_id and text so the fit is reproducible.
    Duplicate rows are sampled once. Different texts with the same id or a null id are sampled independently.
    """
    labelled = documents.select(
        "lang", "text", xxhash64("doc_id", "text").alias("draw")
    ).dropna()
    sample_keys = _sample_per_language(
        labelled, sample_per_language, MAX_CENTROIDS // centroids_per_language
    )
    idf = _inverse_document_frequencies(labelled)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        vectors = [
            tf_idf(text, idf) for text in iter_texts(sample.sort_by("draw")["text"])
        ]
        centroids, noise = _spherical_kmeans(
            [v for v in vectors if len(v[0])], centroids_per_language
        )
        columns = {
            "lang": pa.repeat(sample["lang"][0], len(centroids)),
            "noise": np.full(len(centroids), noise),
            "centroid": as_list_array(
                centroids.ravel(), np.full(len(centroids), NB_FEATURES)
            ),
        }
        return pa.table(columns)

    sampled = labelled.join(broadcast(sample_keys), ["lang", "draw"], "left_semi")
    deduplicated = sampled.groupBy("lang", "draw").agg(F.max("text").alias("text"))
    fitted = deduplicated.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, noise double, centroid array<float>"
    )
    centroid_table = fitted.toArrow().sort_by("lang")
    centroids = np.ascontiguousarray(
        as_matrix(centroid_table["centroid"].combine_chunks(), NB_FEATURES).T
    )
    return LanguageModel(
        idf,
        centroids,
        centroid_table["lang"].to_pylist(),
        centroid_table["noise"].to_numpy(),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id` and the `LanguageModel.predict` fields for each row's text, including duplicate rows."""
    return documents.select("doc_id", model.predict("text").alias("found")).select(
        "doc_id", "found.*"
    )


def drop_unrecognised(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out rows whose text the model rejects, preserving all columns."""
    return documents.filter(~model.predict("text")["rejected"])


def ngram_features(text: str) -> np.ndarray:
    """Return the hashed n-grams of the lower-cased text, collapsing each run of non-letters to one word boundary."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    if not is_letter.any():
        return code_points[:0]
    keep_mask = is_letter.copy()
    keep_mask[0], keep_mask[1:] = True, is_letter[1:] | is_letter[:-1]
    code_points = (code_points * is_letter)[keep_mask] + np.uint32(1)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    hashes_by_length = []
    for offset in range(LONGEST_NGRAM):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        hashes_by_length.append(hashes)
    return np.concatenate(hashes_by_length) >> (32 - FEATURE_BITS)


def tf_idf(text: str, idf: np.ndarray) -> SparseVector:
    """Return a text's feature indices and L2-normalised weights: sublinear term frequency times `idf`."""
    features, counts = np.unique(ngram_features(text), return_counts=True)
    weights = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    return features, weights / np.sqrt(weights @ weights)


def _sample_per_language(
    labelled: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Return the `sample_size` smallest `draw` hashes for each language.

    Distinct hashes are uniformly distributed, so the cutoff can be estimated from their count. Prefiltering on that
    estimate leaves only about twice the sample size to rank.
    """
    hashes = stage(labelled.select("lang", "draw").distinct())
    counts = stage(hashes.groupBy("lang").count())
    if counts.count() > max_languages:
        raise ValueError(
            f"A model of more than {max_languages} languages is too large to send to every task"
        )
    is_candidate = col("draw") / 2.0**64 + 0.5 <= (2 * sample_size + 50) / col("count")
    candidates = (
        hashes.join(broadcast(counts), "lang")
        .filter(is_candidate)
        .select("lang", "draw")
    )
    return top_k_per_group(candidates, ["lang"], ["draw"], sample_size).drop("row_no")


def _inverse_document_frequencies(labelled: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights from per-partition document frequencies.

    One extra feature index holds the document count, which includes only texts with at least one letter.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NB_FEATURES + 1, np.int64)
        for batch in batches:
            for features in map(ngram_features, iter_texts(batch["text"])):
                counts[features.astype(np.intp)] += 1
                counts[NB_FEATURES] += len(features) > 0
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_features, "feature bigint, texts bigint"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.zeros(NB_FEATURES + 1)
    frequencies[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _spherical_kmeans(vectors: list[SparseVector], k: int) -> tuple[np.ndarray, float]:
    """Fit up to `k` unit centroids, initialised from the first vectors, and estimate the noise around them.

    Clusters smaller than `MIN_CLUSTER_SHARE` times the size of an even split are dropped. They tend to collect
    mislabelled texts or boilerplate, and would match texts in other languages.
    """
    if not vectors:
        return np.zeros((0, NB_FEATURES), np.float32), 0.0
    assignments = np.arange(min(k, len(vectors)))
    for _ in range(KMEANS_PASSES):
        sums = np.zeros((k, NB_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        sums = sums[
            np.bincount(assignments, minlength=k)
            >= MIN_CLUSTER_SHARE * len(assignments) / k
        ]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        cosines = np.array(
            [centroids[:, features] @ weights for features, weights in vectors]
        )
        assignments = cosines.argmax(axis=1)
    feature_counts = np.array([len(features) for features, _ in vectors])
    return centroids, max(
        float(np.median(feature_counts * (cosines.max(axis=1) ** -2.0 - 1))), 0.0
    )
