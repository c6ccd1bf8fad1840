"""Near-duplicate detection with SimHash (Charikar, "Similarity estimation techniques from rounding algorithms", 2002).

A fingerprint bit is set if it is set in more than half of the text's shingle hashes, duplicates included. Texts
whose fingerprints are within a small Hamming distance are linked, and each connected component forms a group.
Fingerprints are deduplicated before the pair search, so a large set of exact duplicates generates no extra pairs.

Null texts and texts without words have fingerprint 0 and are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, xxhash64
from pyspark.sql.types import StructType

from cursus.llm.expressions import shingle_hashes
from cursus.llm.gray_index import BLOCK_SIZE, find_hamming_pairs
from cursus.llm.joins import with_component_min
from cursus.operators.groups import splittable_join, top_k_per_group
from cursus.sources.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_BATCH_SIZE = 65_535


def group_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the minimum doc_id in the group) for each row.

    Duplicate rows each get their own output row, and other columns are ignored. Rows with a null id are linked
    as usual, and a group containing only such rows has a null `component_id`.
    """
    grouped_df = _with_group_representative(
        documents_df, shingle_words, max_distance, block_size
    )
    return grouped_df.select(
        "document.doc_id", "fingerprint", col("smallest.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one row per group, with all its columns: the row with the smallest doc_id, nulls last.

    Ties on doc_id are broken by a hash of the text.
    """
    grouped_df = _with_group_representative(
        documents_df, shingle_words, max_distance, block_size
    )
    # Cast the join key to string so its type is identical on both sides and the join reuses the window's shuffle.
    representatives_df = grouped_df.filter(col("document") == col("smallest")).select(
        col("document").cast("string")
    )
    keyed_df = documents_df.select(
        _document_key().cast("string").alias("document"), struct("*").alias("row")
    )
    deduplicated_df = top_k_per_group(keyed_df, ["document"], ["document"], 1)
    return deduplicated_df.join(representatives_df, "document", "left_semi").select(
        "row.*"
    )


def _document_key() -> Column:
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def _with_group_representative(
    documents_df: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    fingerprints_df = stage(_compute_fingerprints(documents_df, shingle_words))
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    edges_df = find_hamming_pairs(distinct_df, max_distance, block_size)
    components_df = with_component_min(
        distinct_df.withColumnRenamed("fingerprint", "node"), edges_df, "first"
    )
    return splittable_join(
        fingerprints_df,
        components_df.select(col("node").alias("fingerprint"), "smallest"),
        ["fingerprint"],
    )


def _compute_fingerprints(documents_df: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "fingerprint": _majority_vote_bits(batch["hashes"]),
                }
            )

    hashes_df = documents_df.select(
        _document_key().alias("document"),
        shingle_hashes("text", shingle_words).alias("hashes"),
    )
    return hashes_df.mapInArrow(
        fingerprint_batches,
        StructType([hashes_df.schema["document"]]).add("fingerprint", "long"),
    )


def _majority_vote_bits(hash_lists: pa.Array) -> pa.Array:
    fingerprints = np.zeros((len(hash_lists), 8), np.uint8)
    for fingerprint, hash_list in zip(fingerprints, hash_lists):
        hashes = hash_list.values.to_numpy()
        bit_counts = np.zeros(64, np.int64)
        for offset in range(0, len(hashes), HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[offset : offset + HASH_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        fingerprint[:] = np.packbits(2 * bit_counts > len(hashes))
    return pa.array(fingerprints.view(np.int64).ravel())
