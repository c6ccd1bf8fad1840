"""Test embedding deduplication against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pytest

from cursus.llm import queries
from cursus.llm.embedding_dedup import link_near_duplicates
from tests.llm import by_hand
from tests.llm.corpora import write_corpus
from tests.support.tables import assert_same_rows

EMBEDDING_DIM = 16


def embeddings():
    """Return random vectors, a cluster near the similarity threshold, a long chain, scaled copies and edge cases."""
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(400, EMBEDDING_DIM))
    cluster = 1 + 0.33 * rng.normal(size=(700, EMBEDDING_DIM))
    chain = [
        [math.cos(angle), -math.sin(angle), *[0] * (EMBEDDING_DIM - 2)]
        for angle in np.arange(0, 4, 0.4)
    ]
    copies = [random_vectors[0] * scale for scale in (1, 1, 1, 1e-30, 1e30, -1)] + [
        cluster[0]
    ] * 30
    invalid = [
        None,
        [],
        [0.0] * EMBEDDING_DIM,
        *(
            [value] + [1.0] * (EMBEDDING_DIM - 1)
            for value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    vectors = [
        *np.vstack([random_vectors, cluster, chain, copies]).tolist(),
        *invalid,
        *invalid,
        [1, 2],
        [2, 4.1],
        [1, 1, 1],
    ]
    rows = [
        dict(vec_id=int(i) - 500, embedding=v)
        for i, v in zip(rng.permutation(len(vectors)), vectors)
    ]
    return [
        *rows,
        rows[1],
        dict(vec_id=None, embedding=vectors[2]),
        dict(vec_id=None, embedding=None),
    ]


def deduplicate_by_brute_force(rows, min_cosine):
    vectors = [
        np.array(row["embedding"] or [], np.float32).astype(float) for row in rows
    ]
    adjacency = np.zeros((len(rows), len(rows)), bool)
    for dim in set(map(len, vectors)):
        if valid_indices := [
            i
            for i, v in enumerate(vectors)
            if len(v) == dim and np.isfinite(v).all() and v.any()
        ]:
            unit_vectors = np.array(
                [vectors[i] / np.linalg.norm(vectors[i]) for i in valid_indices]
            )
            adjacency[np.ix_(valid_indices, valid_indices)] = (
                unit_vectors @ unit_vectors.T >= min_cosine
            )
    np.fill_diagonal(adjacency, False)
    ids = [row["vec_id"] for row in rows]
    return [
        dict(
            vec_id=vec_id,
            n_links=int(links.sum()),
            component_id=component_id,
            kept=vec_id is not None and vec_id == component_id,
        )
        for vec_id, links, component_id in zip(
            ids,
            adjacency,
            by_hand.compute_component_ids(ids, np.argwhere(adjacency).tolist()),
        )
    ]


def test_groups_match_brute_force(spark, tmp_path):
    rows = embeddings()
    result_df = queries.embedding_groups(spark, write_corpus(tmp_path, embeddings=rows))
    assert_same_rows(result_df, deduplicate_by_brute_force(rows, 0.9))


@pytest.mark.usefixtures("many_tasks")
def test_finds_near_duplicates_across_tiles(spark, tmp_path):
    rows = [row for row in embeddings() if len(row["embedding"] or []) == EMBEDDING_DIM]
    embeddings_df = spark.read.parquet(
        f"{write_corpus(tmp_path, embeddings=rows)}/embeddings.parquet"
    )
    assert_same_rows(
        link_near_duplicates(embeddings_df, 0.8, tile_values=50 * EMBEDDING_DIM),
        deduplicate_by_brute_force(rows, 0.8),
    )


def test_classifies_pairs_within_rounding_error_of_threshold(spark, tmp_path):
    """Use 2D vectors, for which the pruning bound is tight and tiles at opposite ends are never compared."""
    rng = np.random.default_rng(2)
    base_angles = rng.uniform(0, 2 * math.pi, 300)
    angles = [
        *base_angles,
        *(base_angles + math.acos(0.9) + rng.normal(size=300) * 1e-7),
    ]
    vectors = [[math.cos(angle), math.sin(angle)] for angle in angles] + [
        [0.0, 1.0],
        [-0.0, 1.0],
    ]
    rows = [
        dict(vec_id=vec_id, embedding=vector) for vec_id, vector in enumerate(vectors)
    ]
    embeddings_df = spark.read.parquet(
        f"{write_corpus(tmp_path, embeddings=rows)}/embeddings.parquet"
    )
    assert_same_rows(
        link_near_duplicates(embeddings_df, tile_values=150),
        deduplicate_by_brute_force(rows, 0.9),
    )
