"""Find near-duplicate vectors by cosine similarity, using tiled comparisons in the principal component basis.

In that basis the leading dimensions account for most of the similarity, and the contribution of the rest is bounded
by the product of the two suffix norms. A vector is pruned from a comparison as soon as none of its pairs can reach
the threshold. The remaining candidates are verified exactly, so there are no false negatives or false positives.

Exact duplicates are collapsed first. Vectors are range-partitioned into tiles by their first component, and tiles
too far apart in it are never compared. A task holds one pair of tiles at a time and emits edge counts and a spanning
forest instead of edges, so a dense cluster never materialises all its pairs. Pruning is ineffective for vectors
with no dominant direction: all tile pairs are compared, and the cost is quadratic in the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    shiftright,
    size,
    to_json,
    unhex,
    when,
)

from cursus.llm.batches import as_matrix
from cursus.llm.joins import with_component_min
from cursus.llm.moments import compute_gram_matrices
from cursus.operators.groups import splittable_join, union_all
from cursus.operators.running import with_running_totals
from cursus.sources.scratch import stage
from cursus.sources.warehouse import create_empty_df

MIN_COSINE = 0.9
TILE_VALUES = 1 << 23
STRIP_ROWS = 512
EDGE_BATCH_SIZE = 1 << 18
MAX_TASKS = 100_000
VARIANCE_STEPS = (0.5, 0.75, 0.9)
ROUNDING_MARGIN = 1e-9

EDGES_SCHEMA = "node bigint, root bigint, n_links bigint"


def link_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return each row's `vec_id`, its `n_links` to other rows, its `component_id` and whether it is `kept`.

    Two rows are linked if the double-precision cosine similarity of their `embedding` is at least `min_cosine`. The
    component id is the smallest vec_id in the connected component, and the row with that id is kept. Vectors that are
    null, empty or zero, or contain a null or non-finite value, are never linked; nor are vectors of different lengths.
    Duplicate rows link to each other, a row with a null id is never kept, and other columns are ignored.
    A tile holds at most `tile_values` values, which bounds task memory without affecting the result.
    """
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_vector = when(is_finite & exists(vector, lambda value: value != 0), vector)
    rows = embeddings.select("vec_id", valid_vector.alias("vector"))
    valid_rows = rows.dropna(subset="vector").withColumn(
        "digest", unhex(sha2(to_json("vector"), 256))
    )
    by_vector = valid_rows.groupBy("digest", "vector")
    distinct = by_vector.agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    nodes = stage(distinct.withColumn("node", monotonically_increasing_id()))

    dim_counts = nodes.groupBy(size("vector")).count().filter("count > 1").collect()
    edges_per_dim = (
        _find_similarity_edges(nodes, dim, nb_vectors, min_cosine, tile_values)
        for dim, nb_vectors in dim_counts
    )
    edges = union_all(
        create_empty_df(embeddings.sparkSession, EDGES_SCHEMA), *edges_per_dim
    )
    edges = stage(edges.groupBy("node", "root").agg(F.sum("n_links").alias("n_links")))

    components = with_component_min(
        nodes.drop("vector"), edges.selectExpr("node AS a", "root AS b"), "first_id"
    )
    components = components.join(
        edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )
    n_links = (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links")
    by_digest = components.select(
        "digest", n_links, col("smallest").alias("component_id")
    )
    linked_rows = splittable_join(valid_rows, by_digest, ["digest"]).select(
        "vec_id", "n_links", "component_id"
    )
    invalid_rows = rows.filter(isnull("vector")).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return union_all(linked_rows, invalid_rows).withColumn(
        "kept", expr("coalesce(vec_id = component_id, false)")
    )


@dataclass(frozen=True)
class _PrincipalAxes:
    """The principal axes as matrix columns, and the prefix lengths at which the upper bound is checked."""

    rotation: np.ndarray
    stops: list[int]

    @classmethod
    def of(cls, nodes: DataFrame, dim: int) -> _PrincipalAxes:
        """Compute the axes from uncentred moments, so that the rotation preserves cosine similarity."""
        moments = compute_gram_matrices(
            nodes, lit(0), col("vector"), dim, prepare=_normalise_rows
        )[0]
        variances, axes = np.linalg.eigh(moments)
        explained = np.cumsum(variances[::-1]) / variances.sum()
        return cls(
            axes[:, ::-1].copy(),
            sorted({int(stop) + 1 for stop in explained.searchsorted(VARIANCE_STEPS)}),
        )


class _Strip:
    """A block of a tile's vectors at offset `start`, small enough for their dot products to fit in the CPU cache.

    Each step holds a range of dimensions, the suffix norm after that range, and the previous step's suffix norm.
    One matrix product then tightens the upper bound by adding the first two terms and subtracting the third. Single
    precision is sufficient because `margin` exceeds its rounding error.
    """

    def __init__(self, vectors: np.ndarray, start: int, axes: _PrincipalAxes):
        self.vectors, self.start = vectors, start
        rotated = _normalise_rows(vectors) @ axes.rotation
        suffix_norms = [
            np.linalg.norm(rotated[:, stop:], axis=1) for stop in axes.stops
        ]
        steps = zip(
            np.split(rotated, axes.stops, axis=1),
            suffix_norms,
            [np.zeros(len(vectors)), *suffix_norms],
        )
        self.steps = [np.column_stack(step).astype(np.float32) for step in steps]
        self.margin = (
            4
            * (len(axes.rotation) + 4 * len(axes.stops))
            * float(np.finfo(np.float32).eps)
        )

    def links_to(self, other: _Strip, min_cosine: float) -> np.ndarray:
        """Return the unique index pairs with similarity of at least `min_cosine`, as an array of shape (2, n)."""
        left_indices = np.arange(len(self.vectors))
        right_indices = np.arange(len(other.vectors))
        prev_bound = None
        for a, b in zip(self.steps, other.steps):
            a = a.take(left_indices, axis=0)
            a[:, -1] *= -1
            bound = a @ b.take(right_indices, axis=0).T
            if prev_bound is not None:
                bound += prev_bound
            rows = bound.max(axis=1) >= min_cosine - self.margin
            if not rows.any():
                return np.empty((2, 0), np.int64)
            columns = bound[rows].max(axis=0) >= min_cosine - self.margin
            left_indices = left_indices[rows]
            right_indices = right_indices[columns]
            prev_bound = bound[rows][:, columns]
        a = _rescale_rows(self.vectors[left_indices])
        b = _rescale_rows(other.vectors[right_indices])
        cosines = (
            a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
        )
        rows, columns = np.nonzero(cosines >= min_cosine)
        edges = np.array(
            [left_indices[rows] + self.start, right_indices[columns] + other.start]
        )
        return edges[:, edges[0] < edges[1]] if other is self else edges


def _find_similarity_edges(
    nodes: DataFrame, dim: int, nb_vectors: int, min_cosine: float, tile_values: int
) -> DataFrame:
    """Return one row per tile pair and linked `node`, with its component `root` and `n_links` within that pair."""
    nodes = nodes.filter(size("vector") == dim).select("node", "copies", "vector")
    axes = _PrincipalAxes.of(nodes, dim)

    def project_first_component(vectors: pa.Array) -> pa.Array:
        return pa.array(
            np.einsum(
                "ij,j->i", _normalise_rows(as_matrix(vectors, dim)), axes.rotation[:, 0]
            )
        )

    def compare_pair(tile_pair: pa.Table) -> pa.Table:
        return _compare_tiles(tile_pair, axes, min_cosine)

    # Vectors are replicated once per tile pair, so use the fewest tiles that still give every core a pair.
    min_tiles = math.isqrt(2 * nodes.sparkSession.sparkContext.defaultParallelism)
    tile_rows = min(math.ceil(nb_vectors / min_tiles), max(tile_values // dim, 1))
    projected = nodes.select(
        "node",
        arrow_udf(project_first_component, "double")("vector").alias("lead"),
        lit(1).alias("one"),
    )
    ranked = with_running_totals(projected, [], ["lead", "node"], position="one")
    tiled = stage(
        ranked.selectExpr("node", "lead", f"(position - 1) DIV {tile_rows} AS tile")
    )
    paired = _replicate_to_tile_pairs(
        nodes, tiled, math.sqrt(2 - 2 * min_cosine + ROUNDING_MARGIN)
    )
    return paired.groupBy("task", "pair").applyInArrow(compare_pair, EDGES_SCHEMA)


def _replicate_to_tile_pairs(
    nodes: DataFrame, tiled: DataFrame, radius: float
) -> DataFrame:
    """Replicate each node to every `pair` of its tile and a tile within `radius` along the first component.

    Each tile is also paired with itself. Only each tile's minimum and maximum are collected to the driver.
    """
    _, tile_mins, tile_maxes = map(
        np.array,
        zip(*sorted(tiled.groupBy("tile").agg(F.min("lead"), F.max("lead")).collect())),
    )
    last_neighbours = tile_mins.searchsorted(tile_maxes + radius, "right") - 1
    first_neighbours = last_neighbours.searchsorted(np.arange(len(tile_mins)))
    neighbours = sequence(
        *(lit(bounds)[col("tile")] for bounds in (first_neighbours, last_neighbours))
    )
    lower_tile = least("tile", "partner")
    upper_tile = greatest("tile", "partner")
    nb_partitions = min(math.comb(len(tile_mins) + 1, 2), MAX_TASKS)
    return (
        nodes.join(tiled.drop("lead"), "node")
        .withColumn("partner", explode(neighbours))
        .withColumn("pair", shiftright(upper_tile * (upper_tile + 1), 1) + lower_tile)
        .select(
            *nodes.columns,
            "tile",
            "pair",
            (col("pair") % nb_partitions).cast("int").alias("task"),
        )
        .repartitionById(nb_partitions, "task")
    )


def _compare_tiles(
    tile_pair: pa.Table, axes: _PrincipalAxes, min_cosine: float
) -> pa.Table:
    """Find the edges between two tiles, or within a single tile, and return each linked node's root and link count."""
    tile_pair = tile_pair.sort_by("tile")
    nodes, copies, tiles = (
        tile_pair[name].to_numpy() for name in ("node", "copies", "tile")
    )
    vectors = as_matrix(tile_pair["vector"].combine_chunks(), len(axes.rotation))
    boundary = int(tiles.searchsorted(tiles[0], "right"))
    left_strips, right_strips = (
        [
            _Strip(vectors[offset : min(offset + STRIP_ROWS, end)], offset, axes)
            for offset in range(start, end, STRIP_ROWS)
        ]
        for start, end in ((0, boundary), (boundary, len(nodes)))
    )
    strip_pairs = (
        product(left_strips, right_strips)
        if right_strips
        else combinations_with_replacement(left_strips, 2)
    )
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in _batch_edges(a.links_to(b, min_cosine) for a, b in strip_pairs):
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        _union_components(roots, left, right)
    is_linked = n_links > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "root": nodes[roots[is_linked]],
            "n_links": n_links[is_linked],
        }
    )


def _batch_edges(edge_arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield edges in batches of about `EDGE_BATCH_SIZE`, since each union-find update scans all nodes."""
    buffer, nb_buffered = [], 0
    for edges in filter(np.size, edge_arrays):
        buffer.append(edges)
        nb_buffered += edges.shape[1]
        if nb_buffered >= EDGE_BATCH_SIZE:
            yield np.hstack(buffer)
            buffer, nb_buffered = [], 0
    if buffer:
        yield np.hstack(buffer)


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the endpoints of each edge in place, keeping the `roots` forest fully path-compressed."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots[:] = roots[roots]


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, which keeps its squares in range without rounding."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
