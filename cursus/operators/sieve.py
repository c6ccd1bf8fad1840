"""Bloom filter prefiltering that separates out rows a join cannot match, without shuffling the large table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from cursus.sources.scratch import stage

NB_SLOTS = 2**20
BITS_PER_KEY = 4


def split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible key matches with `other` and definite non-matches. Null keys never match.

    Each key of `other` sets a few bits in one 64-bit slot of a blocked Bloom filter. The filter has at most
    `NB_SLOTS` rows, so it can be broadcast regardless of the size of `other`. There are no false negatives, but
    an exact join must follow: the false positive rate grows with the number of keys per slot.
    """
    # Equal values of different types, such as int and bigint, have different hashes.
    key_schema = rows.select(*keys).union(other.select(*keys)).schema
    key_hash = xxhash64(
        *(col(field.name).cast(field.dataType) for field in key_schema)
    ).alias("_digest")
    slot = pmod("_digest", lit(NB_SLOTS)).alias("_slot")
    bitmask = reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (
            expr(f"shiftleft(1L, int(shiftright(_digest, {58 - 6 * n}) & 63))")
            for n in range(BITS_PER_KEY)
        ),
    )
    bloom_filter = stage(
        other.filter(_keys_not_null(keys))
        .select(key_hash)
        .groupBy(slot)
        .agg(bit_or(bitmask).alias("_bits"))
    )
    probed = (
        rows.select("*", key_hash)
        .select("*", slot)
        .join(broadcast(bloom_filter), "_slot", "left")
    )
    may_match = _keys_not_null(keys) & col("_bits").bitwiseAND(bitmask).eqNullSafe(
        bitmask
    )
    return probed.filter(may_match).select(*rows.columns), probed.filter(
        ~may_match
    ).select(*rows.columns)


def _keys_not_null(keys: Sequence[str]) -> Column:
    return reduce(and_, map(isnotnull, keys))
