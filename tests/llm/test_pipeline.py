"""Integration tests for the corpus pipeline and for behaviour common to all entry points."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from cursus.llm import byte_bpe, queries
from cursus.llm.__main__ import main
from cursus.llm.corpus import get_vocabulary_path
from cursus.sources.scratch import job_scope, stage
from tests.llm.by_hand import sha256, split_words
from tests.llm.corpora import make_document, write_corpus
from tests.support.tables import collect_rows

ENTRY_POINTS = [
    queries.sketch_documents,
    queries.scan_secrets,
    queries.simhash_groups,
    queries.identify_languages,
    queries.scan_personal_data,
    queries.byte_bpe_round_trip,
    queries.embedding_groups,
    queries.pack_token_ids,
    queries.mix_sources,
    queries.score_quality,
    corpus_pipeline.run,
]


def test_each_stage_produces_expected_output(spark, documents, tmp_path):
    long_text = max((row["text"] for row in documents[:200]), key=len)
    # The email address is synthetic.
    injected_texts = [
        long_text,
        f"{long_text} the",
        f"{long_text[:300]} someone@example.test",
        "Привет " * 40,
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            *documents,
            *(make_document(*case) for case in enumerate(injected_texts, 800)),
        ],
    )
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_outputs = []
    with job_scope(spark):
        for _, stage_fn in corpus_pipeline.STAGES:
            input_dtypes, docs_df = docs_df.dtypes, stage(
                stage_fn(spark, docs_df, corpus_dir)
            )
            stage_outputs.append(collect_rows(docs_df))
            assert docs_df.dtypes == input_dtypes or len(stage_outputs) == len(
                corpus_pipeline.STAGES
            )
    language_filtered, deduplicated, masked = (
        {row["doc_id"]: row["text"] for row in rows} for rows in stage_outputs[:3]
    )
    mixed, encoded = stage_outputs[3:]

    assert (
        set(range(200)) | {800, 801, 802} <= set(language_filtered)
        and 803 not in language_filtered
        and all(language_filtered.values())
    )
    assert (
        not {800, 801} & set(deduplicated)
        and len(set(deduplicated.values())) == len(deduplicated) > 170
    )
    assert (
        set(masked) == set(deduplicated) and masked[802] == f"{long_text[:300]} [EMAIL]"
    )
    input_word_count, mixed_word_count = (
        sum(len(split_words(row["text"])) for row in rows)
        for rows in (stage_outputs[2], mixed)
    )
    assert (
        mixed_word_count == pytest.approx(input_word_count, abs=12)
        and max(Counter(row["doc_id"] for row in mixed).values()) > 1
    )
    assert all(row["n_chars"] == len(row["text"]) for row in mixed)
    assert sorted(row["decoded_sha256"] for row in encoded) == sorted(
        sha256(row["text"]) for row in mixed
    )


def test_run_writes_token_ids_and_cleans_up_staging_tables(spark, documents, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    rows = [row | {"source": "only"} for row in documents[:5]]
    corpus_dir = write_corpus(tmp_path, documents=rows)
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    result_df = corpus_pipeline.run(spark, corpus_dir, output=str(tmp_path / "ids"))
    decoded_df = byte_bpe.decode(
        result_df,
        byte_bpe.Vocabulary.from_file(get_vocabulary_path(queries.BYTE_RANKS)),
    )
    assert [row.decoded.decode() for row in sorted(decoded_df.collect())] == [
        row["text"] for row in rows
    ]
    assert set(checkpoint_dir.rglob("*.parquet")) == files_before


def test_cli_saves_full_result(spark, corpus, documents, tmp_path):
    main(
        [
            "pack_token_ids",
            corpus,
            "--output",
            str(tmp_path / "tokens"),
            "--save",
            str(tmp_path / "places"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "places")).count() == len(documents)
    assert list(tmp_path.glob("tokens/shards/*.bin"))


@pytest.mark.parametrize("entry_point", ENTRY_POINTS)
def test_empty_input_returns_no_rows(spark, empty_corpus, entry_point):
    assert entry_point(spark, empty_corpus).collect() == []
