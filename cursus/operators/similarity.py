"""Exact similarity self-join for edit distance at most one, with cost proportional to input text plus output size.

Two texts differ by a substitution when deleting the same position from both makes them equal, and by an
insertion when deleting one position from the longer gives the shorter. Both checks are equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    pmod,
    sequence,
    xxhash64,
)

from cursus.operators.groups import splittable_join, union_all
from cursus.session import SHUFFLE_PARTITIONS
from cursus.sources.scratch import stage

IDS_PER_TILE = 500


def find_pairs_within_one_edit(
    rows: DataFrame, ids_per_tile: int = IDS_PER_TILE
) -> DataFrame:
    """Return the unique pairs `id_a < id_b` at edit `distance` 0 or 1, given rows `(id, text)` with non-empty text.

    Texts are deduplicated before comparison. The ids of a frequent text are hashed into tiles of about
    `ids_per_tile`, so that pair generation is distributed across tasks.
    """
    texts = stage(
        rows.groupBy("text").agg(
            F.min("id").alias("text_id"), count("*").alias("nb_ids")
        )
    )
    tile = pmod(xxhash64("id"), ceil(col("nb_ids") / ids_per_tile)).alias("tile")
    rows_with_text_id = splittable_join(rows, texts, ["text"])
    tiles = rows_with_text_id.groupBy("text_id", "text", tile).agg(
        collect_list("id").alias("ids")
    )
    tiles_a, tiles_b = (
        tiles.toDF(side, f"text_{side}", f"tile_{side}", f"ids_{side}") for side in "ab"
    )
    exact_matches = texts.filter("nb_ids > 1").selectExpr(
        "text_id AS a", "text_id AS b"
    )
    nb_partitions = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return (
        union_all(exact_matches, _find_candidate_pairs(texts))
        .join(tiles_a, "a")
        .join(tiles_b, "b")
        .withColumn("distance", levenshtein("text_a", "text_b"))
        .filter("distance <= 1")
        .repartition(nb_partitions, "a", "tile_a", "b", "tile_b")
        .withColumn("one", explode("ids_a"))
        .withColumn("other", explode("ids_b"))
        .filter("a != b OR one < other")
        .select(
            least("one", "other").alias("id_a"),
            greatest("one", "other").alias("id_b"),
            "distance",
        )
    )


def _find_candidate_pairs(texts: DataFrame) -> DataFrame:
    """Return text id pairs `a < b` that match on a hashed deletion. Only hash collisions cause false positives."""
    deletions = texts.select(
        "*", explode(sequence(lit(1), length("text"))).alias("position")
    ).select(
        col("text_id").alias("a"),
        "position",
        xxhash64(overlay("text", lit(""), "position", 1)).alias("rest"),
    )
    text_hashes = texts.select(
        col("text_id").alias("b"), xxhash64("text").alias("rest")
    )
    substitutions = deletions.join(
        deletions.withColumnRenamed("a", "b"), ["position", "rest"]
    )
    matches = union_all(substitutions, deletions.join(text_hashes, "rest")).filter(
        "a != b"
    )
    return matches.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
