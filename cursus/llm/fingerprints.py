"""Document fingerprints as bottom-k sketches: the k smallest distinct hashes of a text's word shingles.

A sketch is an ascending `array<bigint>`. It is a uniform sample of the shingle set, drawn consistently across
texts, so sketches can be compared and merged (Broder, "On the resemblance and containment of documents",
1997; Beyer et al., "On synopses for distinct-value estimation under multiset operations", 2007). Estimates are
exact for texts with fewer than k distinct shingles. Otherwise their standard error is about 1 / sqrt(k).

Null texts and texts without words produce an empty sketch. A text shorter than the shingle size is one shingle.
Sketches must be built with the same `k` to be compared or merged, and comparing with a null sketch returns null.
These are column expressions, so duplicate rows get equal values and other columns have no effect.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from cursus.llm.expressions import hex_digits, let, shingle_hashes
from cursus.operators.groups import top_k_per_group

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def build_sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Build the bottom-k sketch of a text."""
    return _bottom_k(shingle_hashes(text, shingle_words), k)


def merge(*sketches: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of the shingle sets.

    Merging chunks that overlap by one word less than the shingle size gives the sketch of the full text.
    """
    return _bottom_k(concat(*sketches), k)


def merge_sketches_by_group(
    df: DataFrame, keys: Sequence[str], column: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the sketches in each group, such as a book's chapters or a source's documents.

    Each task sends at most `k` hashes per group, regardless of group size. Null keys compare equal, and null
    sketches are treated as empty.
    """
    hashes = df.select(
        struct(*keys).alias("group"), explode_outer(column).alias("hash")
    ).distinct()
    smallest_hashes = top_k_per_group(hashes, ["group"], [asc_nulls_last("hash")], k)
    merged = smallest_hashes.groupBy("group").agg(
        sort_array(collect_list("hash")).alias("hashes")
    )
    return merged.select("group.*", col("hashes").alias(column))


def estimate_jaccard(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Return 1 if both are empty."""
    jaccard = _compare_sketches(
        a, b, k, lambda n_a, n_b, n_both: try_divide(n_both, n_a + n_b - n_both)
    )
    return when(size(a) + size(b) == 0, 1.0).otherwise(jaccard)


def estimate_containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the shingles of `a` that are contained in `b`. Return 1 if `a` is empty.

    The result is null if `b` is so much longer that no hash of `a` falls in the range its sketch covers.
    """
    return when(size(a) == 0, 1.0).otherwise(
        _compare_sketches(a, b, k, lambda n_a, _, n_both: try_divide(n_both, n_a))
    )


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash, normalised to the unit interval."""
    normalised_kth_hash = get(sketch, k - 1) / 2.0**64 + 0.5
    return coalesce(
        try_divide(lit(k - 1), normalised_kth_hash), size(sketch).cast("double")
    )


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a string with 16 hex digits per hash."""
    return array_join(transform(sketch, hex_digits), "")


def _bottom_k(hashes: Column, k: int) -> Column:
    if k < 2:
        raise ValueError("A sketch needs room for two hashes at least")
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def _compare_sketches(
    a: Column, b: Column, k: int, estimator: Callable[[Column, Column, Column], Column]
) -> Column:
    """Apply `estimator` to the hash counts of `a`, `b` and their intersection, in the range both sketches cover."""

    def apply_estimator(threshold: Column) -> Column:
        def count_below(hashes: Column) -> Column:
            return size(
                F.filter(hashes, lambda value: threshold.isNull() | (value < threshold))
            )

        return estimator(
            count_below(a), count_below(b), count_below(array_intersect(a, b))
        )

    return let(least(get(a, k - 1), get(b, k - 1)), apply_estimator)
