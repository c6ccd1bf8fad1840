"""Hamming-distance self-join of 64-bit fingerprints, using a tree index in Gray code order.

Fingerprints that are adjacent in Gray order share their leading bits. Each internal node stores, as a mask and a
pattern, the bits common to all its descendants that no ancestor already covers. A search accumulates the Hamming
distance as it descends and prunes a subtree once the distance exceeds the limit (Tang et al., "Efficient
processing of Hamming-distance-based similarity-search queries over MapReduce", 2015).

Spark range-partitions the fingerprints into blocks. The global index, 16 bytes per block, is sent to every task
and determines which blocks a fingerprint must probe. Each task builds the local index for its own block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    col,
    shiftrightunsigned,
    spark_partition_id,
)

from cursus.llm.batches import as_list_array
from cursus.sources.scratch import stage

BLOCK_SIZE = 1_000_000
FAN_OUT = 4
PATH_BATCH_SIZE = 1 << 15


class GrayIndex:
    """A tree index over Gray-ordered leaves, each described by the bitwise AND and OR of its fingerprints."""

    def __init__(self, and_bits: np.ndarray, or_bits: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        while len(and_bits) > 1 or not self.levels:
            size, padding = len(and_bits), (0, -len(and_bits) % FAN_OUT)
            patterns, set_bits = (
                np.pad(bits, padding, "edge").reshape(-1, FAN_OUT)
                for bits in (and_bits, or_bits)
            )
            and_bits, or_bits = np.bitwise_and.reduce(
                patterns, axis=1
            ), np.bitwise_or.reduce(set_bits, axis=1)
            parent_varying_bits = (and_bits ^ or_bits)[:, None]
            self.levels.insert(
                0, (~(patterns ^ set_bits) & parent_varying_bits, patterns, size)
            )
        self.root_mask = ~(and_bits ^ or_bits)
        self.root_pattern = and_bits

    def search(
        self, probes: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probes, leaf indices) where the leaf's common bits are within `max_distance`."""
        distances = np.bitwise_count((probes ^ self.root_pattern) & self.root_mask)
        yield from self._descend(
            0, probes, np.zeros(len(probes), np.int64), distances, max_distance
        )

    def _descend(
        self,
        depth: int,
        probes: np.ndarray,
        nodes: np.ndarray,
        distances: np.ndarray,
        max_distance: int,
    ):
        if depth == len(self.levels):
            yield probes, nodes
            return
        masks, patterns, size = self.levels[depth]
        for start in range(0, len(probes), PATH_BATCH_SIZE):
            probe, parent, distance = (
                column[start : start + PATH_BATCH_SIZE]
                for column in (probes, nodes, distances)
            )
            differences = (probe[:, None] ^ patterns.take(parent, axis=0)) & masks.take(
                parent, axis=0
            )
            total = (distance[:, None] + np.bitwise_count(differences)).ravel()
            children = (parent[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            hits = np.flatnonzero((total <= max_distance) & (children < size))
            yield from self._descend(
                depth + 1,
                probe[hits // FAN_OUT],
                children[hits],
                total[hits],
                max_distance,
            )


def gray_rank(fingerprint: Column) -> Column:
    """Return the position of a bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprint = fingerprint.bitwiseXOR(shiftrightunsigned(fingerprint, shift))
    return fingerprint


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each pair `(a, b)` of distinct `fingerprint` values within Hamming distance `max_distance` once.

    The input must be deduplicated, which bounds the matches per value: 2,080 at a distance of 2. Blocks are range
    partitions of about `block_size` values, so a dense cluster of fingerprints is split like any other range.
    """
    sc = fingerprints.sparkSession.sparkContext
    nb_blocks = max(math.ceil(fingerprints.count() / block_size), sc.defaultParallelism)
    ranked = fingerprints.select(
        "fingerprint", gray_rank(col("fingerprint")).alias("rank")
    )
    blocks = stage(
        ranked.repartitionByRange(nb_blocks, "rank").withColumn(
            "block", spark_partition_id()
        )
    )
    block_bits = (
        blocks.groupBy("block")
        .agg(bit_and("fingerprint"), bit_or("fingerprint"))
        .toArrow()
    )
    if not block_bits.num_rows:
        return blocks.select(
            col("fingerprint").alias("a"), col("fingerprint").alias("b")
        )
    block_ids, and_bits, or_bits = (
        column.to_numpy() for column in block_bits.sort_by("block").columns
    )
    global_index = GrayIndex(and_bits.view(np.uint64), or_bits.view(np.uint64))

    def route_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _as_uint64(batch["fingerprint"])
            source_blocks = batch["block"].to_numpy()
            yield _build_block_batch(
                source_blocks, _as_uint64(batch["rank"]), visiting=False
            )
            for source_block in np.unique(source_blocks):
                for probes, leaves in global_index.search(
                    values[source_blocks == source_block], max_distance
                ):
                    probe_mask = _should_probe(source_block, block_ids[leaves])
                    yield _build_block_batch(
                        block_ids[leaves][probe_mask], probes[probe_mask], visiting=True
                    )

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for (_, is_cross_block), group in groupby(
            rows, key=lambda row: (row[0].as_py(), row[1].as_py())
        ):
            payloads = (_as_uint64(row[2].values) for row in group)
            if not is_cross_block:
                ranks = np.sort(np.concatenate(list(payloads)))
                block_values = ranks ^ (ranks >> 1)
                local_index = GrayIndex(block_values, block_values)
                payloads = [block_values]
            for probes in payloads:
                for a, leaves in local_index.search(probes, max_distance):
                    b = block_values[leaves]
                    dedup_mask = is_cross_block | (a < b)
                    yield pa.record_batch(
                        {
                            "a": a[dedup_mask].view(np.int64),
                            "b": b[dedup_mask].view(np.int64),
                        }
                    )

    routed = blocks.mapInArrow(
        route_to_blocks, "block int, visiting boolean, contents array<bigint>"
    )
    build_side_first = routed.repartitionById(
        int(block_ids[-1]) + 1, "block"
    ).sortWithinPartitions("block", "visiting")
    return build_side_first.mapInArrow(search_blocks, "a bigint, b bigint")


def _should_probe(source: int, targets: np.ndarray) -> np.ndarray:
    """Return a mask of the target blocks that the source block should probe.

    Each pair of blocks is probed in one direction only, chosen by parity to balance the load.
    """
    return (targets != source) & ((targets > source) == ((targets + source) % 2 == 0))


def _build_block_batch(
    block_ids: np.ndarray, values: np.ndarray, visiting: bool
) -> pa.RecordBatch:
    """Build one row per block, holding its own Gray ranks or, if `visiting`, probe fingerprints from other blocks."""
    targets, counts = np.unique(block_ids, return_counts=True)
    payloads = as_list_array(values[np.argsort(block_ids)].view(np.int64), counts)
    return pa.record_batch(
        {
            "block": targets,
            "visiting": np.full(len(targets), visiting),
            "contents": payloads,
        }
    )


def _as_uint64(values: pa.Array) -> np.ndarray:
    return values.to_numpy().view(np.uint64)
