"""Overlap detection for date intervals without a pairwise self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_remove,
    call_function,
    ceil,
    col,
    collect_list,
    date_add,
    date_sub,
    explode,
    flatten,
    inline,
    lead,
    lit,
    log2,
    sequence,
    struct,
    transform,
    when,
)

from cursus.operators.groups import splittable_join, top_k_per_group
from cursus.sources.scratch import stage


def compute_daily_totals(
    intervals: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Return `nb_open`, `nb_starting` and each measure summed over open intervals, per `key` and covered `day`.

    Intervals are inclusive, with `start <= end`. Each emits a positive delta on its first day and a negative one
    the day after its last, so the work does not grow with interval length. Window partitions have one row per day.
    """
    sum_columns = ["nb_open", *measures]

    def build_delta(day: Column, sign: int) -> Column:
        signed_values = (
            (col(name).cast("bigint") * sign).alias(name) for name in sum_columns
        )
        return struct(
            day.alias("since"), lit(max(sign, 0)).alias("nb_starting"), *signed_values
        )

    window = Window.partitionBy(key).orderBy("since")
    running_totals = (
        intervals.withColumn("nb_open", lit(1))
        .select(
            key,
            inline(
                array(build_delta(col("start"), 1), build_delta(date_add("end", 1), -1))
            ),
        )
        .groupBy(key, "since")
        .agg(*(F.sum(name).alias(name) for name in ["nb_starting", *sum_columns]))
        .withColumns(
            {
                "until": lead("since").over(window),
                **{name: F.sum(name).over(window) for name in sum_columns},
            }
        )
    )
    return (
        running_totals.filter(col("nb_open") > 0)
        .withColumn("day", explode(sequence("since", date_sub("until", 1))))
        .withColumn(
            "nb_starting",
            when(col("day") == col("since"), col("nb_starting")).otherwise(0),
        )
        .select(key, "day", "nb_open", "nb_starting", *measures)
    )


def find_overlapping_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Find which of the distinct intervals `(key, id, start, end)` share a day with another of the same key.

    Returns `key`, `id`, `nb_overlaps` and `first_other_id`, the lowest overlapping id. Identical spans are
    deduplicated first, so the rows per key are bounded by the date range regardless of the number of intervals.

    Two intervals overlap when one contains the start of the other. Each interval is therefore indexed under a
    logarithmic number of dyadic (power-of-two) ranges: those it covers and those it starts in. Each range
    keeps its two lowest ids. A span finds its lowest overlapping id by looking up ranges with the opposite role.
    """
    span_keys = [key, "start", "end"]
    range_keys = [key, "role", "level", "index"]
    intervals = stage(intervals)
    spans = stage(_find_overlapping_spans(intervals, key))
    overlapping = splittable_join(intervals, spans, span_keys)
    range_index = overlapping.select(
        key, "id", _dyadic_ranges(covered="covers", started_in="starts")
    )
    lookups = spans.select(
        *span_keys, _dyadic_ranges(covered="starts", started_in="covers")
    )
    matches = (
        lookups.join(top_k_per_group(range_index, range_keys, ["id"], 2), range_keys)
        .select(*span_keys, "id")
        .distinct()
    )
    lowest_ids = (
        top_k_per_group(matches, span_keys, ["id"], 2)
        .groupBy(*span_keys)
        .agg(collect_list("id").alias("ids"))
    )
    first_other_id = array_min(array_remove("ids", col("id"))).alias("first_other_id")
    return overlapping.join(stage(lowest_ids), span_keys).select(
        key, "id", "nb_overlaps", first_other_id
    )


def _find_overlapping_spans(intervals: DataFrame, key: str) -> DataFrame:
    """Return spans with overlaps, counting the intervals started by their end minus those ended before their start.

    `low` and `high` count the intervals started by the span's first and last day. They preserve date order
    but stay small for a key with few intervals. Window partitions have at most two rows per day.
    """
    endpoints = array(
        *(
            struct(col(column).alias("day"), lit(column == "end").alias("is_end"))
            for column in ("start", "end")
        )
    )
    key_window = Window.partitionBy(key)
    running_window = key_window.orderBy("day", "is_end")
    nb_started, nb_ended = (
        F.sum(when(col("is_end") == is_end, col("count")).otherwise(0))
        for is_end in (False, True)
    )
    running_counts = stage(
        intervals.select(key, inline(endpoints))
        .groupBy(key, "day", "is_end")
        .count()
        .withColumns(
            {
                "begun": nb_started.over(running_window),
                "over": nb_ended.over(running_window),
                "total": nb_started.over(key_window),
            }
        )
    )
    starts = running_counts.filter("NOT is_end").selectExpr(
        key, "day AS start", "begun AS low", "over", "total"
    )
    ends = running_counts.filter("is_end").selectExpr(
        key, "day AS end", "begun AS high"
    )
    spans = (
        intervals.select(key, "start", "end")
        .distinct()
        .join(starts, [key, "start"])
        .join(ends, [key, "end"])
    )
    return (
        spans.withColumn("nb_overlaps", col("high") - col("over") - 1)
        .filter("nb_overlaps > 0")
        .drop("over")
    )


def _dyadic_ranges(covered: str, started_in: str) -> Column:
    """Generate `(role, level, index)` rows for ranges of size `2 ** level` that tile `low..high` or contain `low`."""

    def build_level_ranges(level: Column) -> Column:
        def get_range_index(position: Column) -> Column:
            return call_function("shiftright", position, level)

        def build_range(role: str, index: Column) -> Column:
            return struct(
                lit(role).alias("role"), level.alias("level"), index.alias("index")
            )

        start = get_range_index(col("low") - 1) + 1
        stop = get_range_index(col("high") + 1)
        return array(
            build_range(started_in, get_range_index(col("low"))),
            when((start < stop) & (start % 2 == 1), build_range(covered, start)),
            when((start < stop) & (stop % 2 == 1), build_range(covered, stop - 1)),
        )

    levels = sequence(lit(0), ceil(log2("total")).cast("int"))
    return inline(array_compact(flatten(transform(levels, build_level_ranges))))
