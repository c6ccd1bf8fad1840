"""Test language identification on held-out documents."""

import zlib

import pandas as pd
import pytest

from cursus.llm import language, queries
from tests.llm.corpora import make_documents_df, write_corpus
from tests.support.tables import assert_same_rows, collect_rows


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark, corpus):
    return language.fit_language_model(
        spark.read.parquet(f"{corpus}/documents.parquet")
    )


def test_held_out_accuracy_is_high_and_rejection_rate_is_low(spark, sample):
    predictions = pd.DataFrame(collect_rows(queries.identify_languages(spark, sample)))
    predictions = predictions.merge(
        pd.read_parquet(f"{sample}/documents.parquet"),
        on="doc_id",
        how="outer",
        validate="1:1",
    )
    assert (
        predictions.held_out == predictions.doc_id.map(is_held_out)
    ).all() and predictions.score.between(0, 1).all()
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.99
    assert predictions.rejected.mean() <= 0.002


def test_predictions_ignore_sources_and_held_out_labels(
    spark, corpus, documents, tmp_path
):
    modified_rows = [
        row
        | {"source": "other"}
        | ({"lang": "xx"} if is_held_out(row["doc_id"]) else {})
        for row in documents
    ]
    baseline = collect_rows(queries.identify_languages(spark, corpus))
    assert len(baseline) == len(documents)
    assert_same_rows(
        queries.identify_languages(
            spark, write_corpus(tmp_path, documents=modified_rows[::-1])
        ),
        baseline,
    )


def test_texts_without_letters_are_undetermined_and_unknown_languages_are_rejected(
    spark, model
):
    unknown_texts = [
        "Это предложение написано на другом языке. " * 5,
        "日本語のテキストです。" * 9,
        "qxj zzvk wqq jjx kvq xqz " * 20,
    ]
    predictions = sorted(
        language.identify_languages(
            make_documents_df(spark, [None, "", "12 %", *unknown_texts]), model
        ).collect()
    )
    assert [row[1:] for row in predictions[:3]] == [("und", 0, True)] * 3
    assert all(
        row.rejected and row.lang_pred in model.languages for row in predictions[3:]
    )


def test_fits_one_centroid_per_script_of_a_language(spark):
    rows = [
        (i, ["dobar dan prijatelju", "добар дан пријатељу"][i % 2], "sr")
        for i in range(40)
    ]
    rows += [
        (99, "good day my friend", "en"),
        (98, "42", "xx"),
        (97, None, "yy"),
        (96, "unlabelled", None),
    ]
    model = language.fit_language_model(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )
    predictions = language.identify_languages(
        make_documents_df(spark, [rows[0][1], rows[1][1]]), model
    ).collect()
    assert model.languages == ["en", "sr", "sr"]
    assert [(row.lang_pred, round(row.score, 4)) for row in predictions] == [
        ("sr", 1)
    ] * 2


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = spark.createDataFrame(
        [(1, "some text", None)], "doc_id long, text string, lang string"
    )
    assert language.identify_languages(
        docs_df, language.fit_language_model(docs_df)
    ).collect() == [(1, "und", 0, True)]


def test_null_ids_duplicate_ids_and_null_texts_do_not_shrink_training_sample(spark):
    texts_by_lang = {
        "sr": ["dobar dan", "добар дан"],
        "en": ["good day", "my friend"],
        "fr": ["bonjour", "mon ami"],
    }
    rows = [
        (doc_id, text, lang)
        for doc_id, lang in [(None, "sr"), (7, "en")]
        for text in texts_by_lang[lang]
    ] * 5_000
    rows += [
        (i, text, "fr") for i, text in enumerate(texts_by_lang["fr"] + [None] * 20_000)
    ]
    model = language.fit_language_model(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )
    assert model.languages == ["en", "en", "fr", "fr", "sr", "sr"]
