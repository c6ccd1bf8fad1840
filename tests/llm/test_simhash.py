"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cursus.llm import queries, simhash
from cursus.llm.gray_index import GrayIndex, gray_rank, find_hamming_pairs
from tests.llm import by_hand
from tests.llm.corpora import CONFLICTING_COLUMNS
from tests.support.tables import assert_same_rows, collect_rows


def reference_simhash(text):
    hashes = np.array(by_hand.shingle_hashes(text, 3), np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_simhash_groups(rows):
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return fingerprints, by_hand.compute_component_ids(
        [row["doc_id"] for row in rows], edges
    )


def generate_clustered_fingerprints(size):
    """Generate random and boundary fingerprints, then add neighbours by flipping 1-3 bits of existing ones."""
    rng = random.Random(1)
    fingerprints = [
        0,
        2**63,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(size // 20)),
    ]
    while len(fingerprints) < size:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    return sorted(set(fingerprints))


def test_groups_match_brute_force(spark, corpus, documents):
    expected = [
        dict(
            doc_id=row["doc_id"],
            fingerprint=f"{fingerprint:016x}",
            component_id=component_id,
        )
        for row, fingerprint, component_id in zip(
            documents, *reference_simhash_groups(documents)
        )
    ]
    assert_same_rows(queries.simhash_groups(spark, corpus), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, corpus, documents
):
    deduplicated = collect_rows(
        simhash.drop_near_duplicates(spark.read.parquet(f"{corpus}/documents.parquet"))
    )
    # The two texts that share ID 5001 belong to separate groups.
    assert sorted((row["doc_id"] for row in deduplicated), key=str) == sorted(
        [*set(reference_simhash_groups(documents)[1]), 5001], key=str
    )
    assert all(
        row[name] == "extra" for row in deduplicated for name in CONFLICTING_COLUMNS
    )


@pytest.mark.usefixtures("many_tasks")
def test_deduplication_shuffles_text_once(spark, corpus, capsys):
    simhash.drop_near_duplicates(
        spark.read.parquet(f"{corpus}/documents.parquet")
    ).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        sum("row#" in columns or "text#" in columns for columns in exchange_inputs) == 1
    )


@pytest.mark.parametrize("max_distance", [2, 5])
def test_finds_hamming_pairs_across_blocks(spark, configure, max_distance):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    fingerprints = generate_clustered_fingerprints(1500)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": list(map(by_hand.signed, fingerprints))})
    )
    actual = [
        tuple(sorted(value % 2**64 for value in row))
        for row in find_hamming_pairs(fingerprints_df, max_distance, 90).collect()
    ]
    assert sorted(actual) == [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def test_index_stores_each_fingerprint_bit_once_per_path():
    fingerprints = np.array(generate_clustered_fingerprints(200), np.uint64)
    index = GrayIndex(fingerprints, fingerprints)
    nodes = np.arange(len(fingerprints))
    bit_counts = np.bitwise_count(index.root_mask)
    reconstructed = index.root_pattern & index.root_mask
    for masks, patterns, _ in reversed(index.levels):
        bit_counts = bit_counts + np.bitwise_count(masks.ravel()[nodes])
        reconstructed = reconstructed | (patterns & masks).ravel()[nodes]
        nodes //= masks.shape[1]
    assert (bit_counts == 64).all() and (reconstructed == fingerprints).all()


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    numbers_df = spark.range(256)
    ordered = [row.id for row in numbers_df.orderBy(gray_rank(numbers_df.id)).collect()]
    assert all((a ^ b).bit_count() == 1 for a, b in zip(ordered, ordered[1:]))
