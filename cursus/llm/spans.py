"""Finding and replacing stretches of text with built-in functions.

A span is a struct of `kind`, `start`, `end` and the `value` between them. Positions count code points from 0,
and the end is exclusive.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from cursus.llm.expressions import let, prefix_scan

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, value: string>>"
UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Rule:
    """A kind of span: the leftmost non-overlapping matches of a Java `pattern` that never matches the empty text.

    Matches whose text `accept` refuses are dropped, and nothing inside them is tried again.
    """

    kind: str
    pattern: str
    accept: Callable[[Column], Column] | None = None


def empty_spans() -> Column:
    """The empty array of spans."""
    return array().cast(SPANS_TYPE)


def find_spans(text: Column, rule: Rule) -> Column:
    """The spans of one rule, by start; none for a null text.

    Positions are running sums of the lengths of the matches and of the gaps between them.
    """

    def span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(
            lit(rule.kind).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def located(values: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)),
            operator.add,
        )
        spans = zip_with(values, ends, span)
        accepted = (
            F.filter(spans, lambda found: rule.accept(found["value"]))
            if rule.accept
            else spans
        )
        return when(size(values) > 0, accepted).otherwise(empty_spans())

    return let(regexp_extract_all(text, lit(rule.pattern), 0), located)


def sort_by_start(spans: Column) -> Column:
    """The spans by start. Those that start together keep their order."""
    return array_sort(spans, lambda a, b: a["start"] - b["start"])


def without_values(spans: Column | str) -> Column:
    """Only the `kind`, `start` and `end` of the spans, which are safe to store."""
    return transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def format_spans(spans: Column | str) -> Column:
    """The spans as `kind:start:end`, joined by commas."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def encode_fixed_width(text: Column) -> Column:
    """The text in four bytes for each code point, so that `between` need not walk it from the start."""
    return encode(text, "UTF-32")


def between(code_points: Column, start: Column, end: Column) -> Column:
    """A stretch of a `fixed_width` text. The mark keeps the decoder from dropping a leading U+FEFF."""
    stretch = substring(code_points, start * 4 + 1, (end - start) * 4)
    return decode(concat(lit(UTF32_BYTE_ORDER_MARK), stretch), "UTF-32")


def replace(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """The text with `replacement(span, width)` in place of each span; without spans, the text as it is.

    Spans may overlap. `width` counts the code points that no earlier span covers, and a span without any is skipped.
    """

    def rewritten(code_points: Column, ordered: Column, reach: Column) -> Column:
        def up_to_end(span: Column, i: Column) -> Column:
            covered = coalesce(get(reach, i - 1), lit(0))
            start = greatest(span["start"], covered)
            written = concat(
                between(code_points, covered, start),
                replacement(span, span["end"] - start),
            )
            return when(span["end"] > covered, written)

        rest = between(
            code_points, element_at(reach, -1), shiftright(length(code_points), 2)
        )
        return concat(array_join(transform(ordered, up_to_end), ""), rest)

    def with_ordered(ordered: Column) -> Column:
        furthest_ends = prefix_scan(ordered["end"], greatest)
        return let(
            furthest_ends,
            lambda reach: let(
                encode_fixed_width(text), lambda wide: rewritten(wide, ordered, reach)
            ),
        )

    def widest_first(a: Column, b: Column) -> Column:
        return when(a["start"] == b["start"], b["end"] - a["end"]).otherwise(
            a["start"] - b["start"]
        )

    return when(
        size(spans) > 0, let(array_sort(spans, widest_first), with_ordered)
    ).otherwise(text)
