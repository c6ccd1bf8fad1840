"""Column expressions for text and arrays. All run in the JVM, in near-linear time in the text length."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat_ws,
    format_string,
    get,
    greatest,
    lit,
    log2,
    lower,
    lpad,
    regexp_count,
    regexp_extract_all,
    regexp_substr,
    sequence,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it for each element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(items: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(items) + 1).cast("int")), items, scan_step
        )

    return let(values, scan)


def sorted_contains(values: Column, value: Column) -> Column:
    """Check by binary search whether an ascending array without nulls contains `value`. False for a null array."""

    def search(target: Column) -> Column:
        def advance(index: Column, level: Column) -> Column:
            next_index = index + call_function("shiftleft", lit(1), level)
            return when(get(values, next_index) <= target, next_index).otherwise(index)

        levels = sequence(log2(size(values)).cast("int"), lit(0))
        return get(values, aggregate(levels, lit(0), advance)) == target

    return coalesce(let(value, search), lit(False))


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(or_empty(text), lit(WORD_PATTERN)).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """Truncate the text after its first `count` words. It must contain at least that many."""
    return regexp_substr(text, format_string(r"^(?:\s*+\S++){%d}+", count))


def shingle_hashes(text: Column | str, nb_words: int) -> Column:
    """Return the XXH64 hash (seed 42) of each shingle of `nb_words` words, space-joined and ASCII-lowercased.

    Duplicates are kept. A shorter text yields a single shingle, and a null text or one without words yields none.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return xxhash64(
                concat_ws(" ", *(get(words, start + i) for i in range(nb_words)))
            )

        starts = sequence(lit(0), greatest(size(words) - nb_words, lit(0)))
        return when(size(words) > 0, transform(starts, hash_shingle_at)).otherwise(
            array()
        )

    lowercased = translate(
        or_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return let(regexp_extract_all(lowercased, lit(WORD_PATTERN), 0), hash_shingles)


def hex_digits(number: Column | str) -> Column:
    """Format a 64-bit integer, treated as unsigned, as 16 lower-case hex digits."""
    return lpad(lower(F.hex(number)), 16, "0")
