"""Test the generic operators against brute-force results, with inputs spread over several partitions."""

import random
import re
from datetime import date, timedelta
from itertools import accumulate, combinations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, spark_partition_id

from cursus.operators import groups, sieve
from cursus.operators.components import connected_components
from cursus.operators.intervals import find_overlapping_intervals
from cursus.operators.running import with_previous_row, with_running_totals
from cursus.operators.similarity import find_pairs_within_one_edit
from cursus.operators.upsert import (
    get_latest_per_key,
    find_inserts,
    upsert_by_id,
    upsert_by_key,
)
from tests.support.expected import find_connected_components

pytestmark = pytest.mark.usefixtures("many_tasks")

IDS = st.integers(0, 5)
VALUES = st.none() | st.sampled_from("abc")


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def count_shuffled_rows(df, capsys) -> float:
    """Return the total row count across all shuffle stages. The DataFrame must already have been collected."""
    df.explain("formatted")
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    return sum(
        map(float, re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)\)", final_plan))
    )


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    stored=st.dictionaries(IDS, VALUES),
    records=st.lists(st.tuples(IDS, VALUES), max_size=15),
)
def test_upsert_matches_applying_records_sequentially(spark, stored, records):
    stored_df = spark.createDataFrame(
        [(*row, None) for row in stored.items()], "id int, value string, origin string"
    )
    batch_df = spark.createDataFrame(
        [(*record, n) for n, record in enumerate(records)],
        "id int, value string, n int",
    )
    changes_df = get_latest_per_key(batch_df, ["id"], ["n"], ["value"]).withColumn(
        "origin", lit("new")
    )
    expected_rows = [
        (id, value, None if id in stored else "new")
        for id, value in (stored | dict(records)).items()
    ]
    assert collect_sorted_tuples(
        upsert_by_id(stored_df, changes_df, ["value"])
    ) == sort_rows(expected_rows)


def test_upsert_by_key_updates_all_matches_except_null_keys_and_newer_rows(spark):
    schema = "key string, value string, version int"
    stored_df = spark.createDataFrame(
        [("a", "x", 1), ("a", "y", None), ("b", "x", 9), (None, "x", 1)], schema
    )
    changes_df = spark.createDataFrame(
        [("a", None, 5), ("b", "z", 5), (None, "z", 5), ("c", "z", 5)], schema
    )
    expected_rows = [
        ("a", None, 5),
        ("a", None, 5),
        ("b", "x", 9),
        (None, "x", 1),
        (None, "z", 5),
        ("c", "z", 5),
    ]
    assert collect_sorted_tuples(
        upsert_by_key(stored_df, changes_df, ["key"], ["value", "version"], "version")
    ) == sort_rows(expected_rows)


def test_small_batch_does_not_shuffle_stored_table(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    stored_df = spark.range(100_000).selectExpr("id", "string(id) AS payload")
    merged_df = upsert_by_id(
        stored_df,
        spark.createDataFrame([(5, "x"), (-1, "y")], stored_df.schema),
        ["payload"],
    )
    assert len(merged_df.collect()) == 100_001
    merged_df.explain("formatted")
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert (
        "BroadcastHashJoin LeftOuter" in final_plan
        and "SortMergeJoin" not in final_plan
    )


def test_batch_too_large_to_broadcast_does_not_shuffle_unmatched_stored_rows(
    spark, capsys
):
    stored_df = spark.range(20_000).selectExpr("id AS key", "'old' AS value")
    changes_df = spark.range(-100, 100).selectExpr("id AS key", "'new' AS value")
    merged_df = upsert_by_key(stored_df, changes_df, ["key"], ["value"])
    inserts_df = find_inserts(changes_df, stored_df, ["key"])
    assert collect_sorted_tuples(merged_df) == sort_rows(
        (key, "new" if key < 100 else "old") for key in range(-100, 20_000)
    )
    assert collect_sorted_tuples(inserts_df) == sort_rows(
        (key, "new") for key in range(-100, 0)
    )
    assert (
        0 < count_shuffled_rows(merged_df, capsys) < 1_000
        and 0 < count_shuffled_rows(inserts_df, capsys) < 1_000
    )


@pytest.mark.parametrize("nb_slots", [1, 1_000])
def test_upsert_by_key_is_exact_with_saturated_prefilter_and_mixed_width_keys(
    spark, monkeypatch, nb_slots
):
    monkeypatch.setattr(sieve, "NB_SLOTS", nb_slots)
    old_keys = [None, None, 250, *range(300)]
    changed_keys = [None, *range(200, 500)]
    stored_df = spark.createDataFrame(
        [(key, "old") for key in old_keys], "key bigint, value string"
    )
    changes_df = spark.createDataFrame(
        [(key, "new") for key in changed_keys], "key int, value string"
    )
    expected_rows = [(key, "old") for key in [None, None, *range(200)]] + [
        (key, "new") for key in [250, *changed_keys]
    ]
    assert collect_sorted_tuples(
        upsert_by_key(stored_df, changes_df, ["key"], ["value"])
    ) == sort_rows(expected_rows)


@pytest.mark.parametrize("broadcast_groups", [1, 100])
def test_group_aggregates_are_exact_regardless_of_broadcast_limit(
    spark, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(groups, "MAX_LARGE_GROUPS", broadcast_groups)
    df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id div 30 END AS key"
    )
    actual_df = groups.with_group_aggregates(
        df, ["key"], ["id"], low=(F.min, col("id")), size=(count, lit(1))
    )
    expected_df = df.selectExpr(
        "*", "min(id) OVER (PARTITION BY key)", "count(*) OVER (PARTITION BY key)"
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


def test_skewed_group_is_spread_across_partitions(spark):
    df = spark.range(8000).withColumn("key", least("id", lit(100)))
    actual_df = groups.with_group_aggregates(
        df, ["key"], ["id"], low=(F.min, col("id"))
    )
    partition_counts = (
        actual_df.groupBy(spark_partition_id())
        .agg(count("low").alias("rows"))
        .collect()
    )
    assert max(partition.rows for partition in partition_counts) < 1500


def test_skewed_join_key_is_split_even_before_aggregating_by_that_key(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(100_000, numPartitions=4).withColumn("key", least("id", lit(9)))
    max_ids_df = (
        groups.splittable_join(df, spark.range(10).toDF("key"), ["key"])
        .groupBy("key")
        .agg(F.max("id"))
    )
    assert dict(max_ids_df.collect()) == {key: key for key in range(9)} | {9: 99_999}
    max_ids_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_and_previous_row_continue_across_blocks(spark, keys):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", None, str(rng.randrange(30))]),
            n,
            rng.randint(-5, 5),
        )
        for n in range(400)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, n int, value int"
    )
    sequences = (
        [[row for row in rows if row[0] == key] for key in {row[0] for row in rows}]
        if keys
        else [rows]
    )
    expected_totals = [
        (*row, total)
        for seq in sequences
        for row, total in zip(seq, accumulate(row[2] for row in seq))
    ]
    expected_previous = [
        (*row, previous)
        for seq in sequences
        for row, previous in zip(seq, [None, *(row[1] for row in seq)])
    ]
    assert collect_sorted_tuples(
        with_running_totals(df, keys, ["n"], total="value")
    ) == sort_rows(expected_totals)
    assert collect_sorted_tuples(
        with_previous_row(df, keys, ["n"], ["n"]).select(*df.columns, "previous.n")
    ) == sort_rows(expected_previous)


def test_connected_components_of_long_chain_star_and_disjoint_pairs(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    rng = random.Random(5)
    ids = rng.sample(range(-(2**61), 2**61), 400)
    edges = [
        *zip(ids[:200], ids[1:200]),
        *((ids[200], id) for id in ids[201:300]),
        *zip(ids[300::2], ids[301::2]),
    ]
    shuffled_edges = rng.sample(edges, len(edges)) + edges[:5] + [(1, 1)]
    actual_df = connected_components(
        spark.createDataFrame(shuffled_edges, "a long, b long"), edges_in_memory=16
    )
    assert collect_sorted_tuples(actual_df) == sort_rows(
        (id, min(component), len(component))
        for id, component in find_connected_components(ids, edges).items()
    )


def test_overlapping_intervals_match_brute_force(spark):
    rng, rows = random.Random(11), []
    for id in rng.sample(range(10_000), 500):
        start = date(2025, 1, 1) + timedelta(rng.randrange(300))
        key = rng.choice(["hot", str(rng.randrange(25))])
        rows.append(
            (key, id, start, start + timedelta(rng.choice([0, 0, 1, 2, 9, 9, 120])))
        )
    overlapping_ids = {
        (key, id): [
            other[1]
            for other in rows
            if other[0] == key
            and other[1] != id
            and other[2] <= end
            and start <= other[3]
        ]
        for key, id, start, end in rows
    }
    actual_df = find_overlapping_intervals(
        spark.createDataFrame(rows, "key string, id long, start date, end date"), "key"
    )
    assert collect_sorted_tuples(actual_df) == sort_rows(
        (*row_key, len(ids), min(ids))
        for row_key, ids in overlapping_ids.items()
        if ids
    )


def test_pairs_within_one_edit_match_brute_force(spark):
    def edit_distance(a, b):
        if not a or not b:
            return len(a + b)
        if a[0] == b[0]:
            return edit_distance(a[1:], b[1:])
        return 1 + min(
            edit_distance(a[1:], b),
            edit_distance(a, b[1:]),
            edit_distance(a[1:], b[1:]),
        )

    rng = random.Random(13)
    items = list(
        enumerate(
            ["ab"] * 20
            + ["".join(rng.choices("abé🙂", k=rng.randint(1, 4))) for _ in range(80)]
        )
    )
    pair_distances = [
        (a, b, edit_distance(text_a, text_b))
        for (a, text_a), (b, text_b) in combinations(items, 2)
    ]
    actual_df = find_pairs_within_one_edit(
        spark.createDataFrame(items, "id long, text string"), ids_per_tile=3
    )
    assert collect_sorted_tuples(actual_df) == sort_rows(
        pair for pair in pair_distances if pair[2] <= 1
    )
