"""Test source mixing against a reference implementation of budget allocation and per-source sampling."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, xxhash64

from cursus.llm import mixing, queries
from tests.llm.by_hand import split_words
from tests.llm.corpora import CONFLICTING_COLUMNS, make_document, write_corpus
from tests.support.expected import group_by
from tests.support.tables import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


def compute_expected_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        words_per_weight = Fraction(
            sum(source_sizes.values()) - sum(capped_targets.values()),
            sum(weights.values()),
        )
        sources_over_cap = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * source_sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * source_sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def skewed(documents, tmp_path_factory):
    """Build a corpus with one dominant source, some too small to fill their budgets, and one with no words."""
    sources = ["hot"] * 12 + ["a", "B", "🙂", "￿", None]
    rows = [row | {"source": sources[i % 17]} for i, row in enumerate(documents[:200])]
    rows += [
        make_document(900, "one\ttwo\xa0three", source="tiny"),
        make_document(901, None, source=""),
    ]
    return rows, write_corpus(tmp_path_factory.mktemp("skewed"), documents=rows)


def test_samples_each_source_to_exact_budget_in_hash_order(spark, skewed):
    rows, corpus_dir = skewed
    sort_keys = dict(spark.range(1000).select("id", xxhash64(lit(0), "id")).collect())
    rows_by_source = group_by(rows, "source")
    source_sizes = {
        source: sum(len(split_words(row["text"])) for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    expected = []
    for source, target in compute_expected_targets(source_sizes).items():
        epochs, remaining = divmod(
            int(target + Fraction(1, 2)), source_sizes[source] or 1
        )
        for row in sorted(
            rows_by_source[source], key=lambda row: sort_keys[row["doc_id"]]
        ):
            size = len(split_words(row["text"]))
            source_fields = dict(
                source=source, source_size=source_sizes[source], target=float(target)
            )
            expected.append(
                source_fields
                | dict(
                    doc_id=row["doc_id"],
                    size=size,
                    taken=epochs * size + min(size, remaining),
                )
            )
            remaining -= min(size, remaining)
    assert_same_rows(queries.mix_sources(spark, corpus_dir), expected)
    assert {0, 3} <= {row["taken"] / row["size"] for row in expected if row["size"]}


def test_mixed_word_counts_match_source_budgets(spark, skewed, monkeypatch):
    monkeypatch.setattr("cursus.llm.joins.MAX_BROADCAST_BYTES", 0)
    rows, corpus_dir = skewed
    weights_df = spark.createDataFrame(
        [("hot", 1), ("tiny", 9), (None, 1), ("a", None)], "source string, weight int"
    )
    config = mixing.MixConfig(weights_df, share=0.1, max_epochs=4, seed=7)
    mixed_rows = collect_rows(
        mixing.mix_documents(
            spark.read.parquet(f"{corpus_dir}/documents.parquet"), config
        )
    )
    texts_by_id = {row["doc_id"]: row["text"] for row in rows}
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row["source"]] += len(split_words(row["text"]))
        assert texts_by_id[row["doc_id"]].startswith(row["text"]) and all(
            row[name] == "extra" for name in CONFLICTING_COLUMNS
        )
    uncapped_budget = int(
        (0.1 * sum(len(split_words(text)) for text in texts_by_id.values()) - 8) / 2
        + 0.5
    )
    assert word_counts == {"tiny": 8, "hot": uncapped_budget, None: uncapped_budget}
    assert sum(row["text"] != texts_by_id[row["doc_id"]] for row in mixed_rows) <= 2


def test_preserves_edge_case_rows_and_allocates_duplicates_equally(
    spark, corpus, documents
):
    actual = collect_rows(queries.mix_sources(spark, corpus))
    assert len(actual) == len(documents) and all(
        0 <= row["taken"] <= 3 * row["size"] for row in actual
    )
    assert len({row["taken"] for row in actual if row["doc_id"] == 5000}) == 1
    for source_rows in group_by(actual, "source").values():
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            source_rows[0]["target"], abs=1.5
        )
