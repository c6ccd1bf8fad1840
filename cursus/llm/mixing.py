"""Mixing sources to target weights, with built-in functions only.

Each source gets a budget of tokens. It is repeated for as many whole epochs as fit. For the rest, its documents
are range-sorted by a hash-random key, their sizes are summed across the ranges, and the source is cut at the token
where the budget ends. A large source is spread over many ranges, like any other stretch of the order.

The plan is one row for each source, so the texts themselves are never sorted. It depends only on the rows and the
seed. Null is a source like any other. Rows of size 0, or null, are never taken. Rows that agree in source, id and
size are treated alike, so a cut that falls on n such rows misses the budget by fewer than n tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cursus.llm.expressions import first_words, word_count
from cursus.llm.joins import stage_lookup
from cursus.operators.groups import splittable_join
from cursus.operators.running import with_running_totals
from cursus.sources.scratch import stage


@dataclass(frozen=True)
class MixConfig:
    """`weights` gives each `source` a `weight`; sources that it lacks are left out of the mix.

    The mix is `share` times as large as the corpus. No source is used for more than `max_epochs` times its size:
    what it cannot supply is shared among the others by weight.
    """

    weights: DataFrame
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Weights that repeat `cycle` over the sources, in the order of their code points and with null last."""
    sources = (
        documents.select("source")
        .distinct()
        .withColumns({"unnamed": isnull("source"), "one": lit(1)})
    )
    ranked = with_running_totals(sources, [], ["unnamed", "source"], position="one")
    return ranked.select(
        "source", lit(list(cycle))[(col("position") - 1) % len(cycle)].alias("weight")
    )


def count_document_words(documents: DataFrame) -> DataFrame:
    """`doc_id`, `source` and the `size` of each text in words."""
    return documents.select("doc_id", "source", word_count("text").alias("size"))


def allocate_tokens(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """For each row of `doc_id`, `source` and `size`, in any kind of token: how many tokens the mix has `taken`.

    Repeats are counted. `source_size` and `target` are those of the row's source. Other columns are ignored.
    """
    sizes = _stage_sizes(sizes)
    return _with_allocated_tokens(
        sizes, _build_sampling_plan(sizes, recipe), recipe
    ).select(*sizes.columns, "source_size", "target", "taken")


def mix_documents(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """The mix itself, measured in words: each row once for each time that it is taken, with all its columns.

    The one copy in each source on which the budget ends has its `text` cut there.
    """
    rows = documents.select(
        struct("*").alias("row"), "doc_id", "source", word_count("text").alias("size")
    )
    allocated = _with_allocated_tokens(
        rows,
        _build_sampling_plan(_stage_sizes(count_document_words(documents)), recipe),
        recipe,
    )
    words_left = when(col("taken") > 0, sequence("taken", lit(1), -col("size")))
    copies = allocated.select("row", "size", explode(words_left).alias("left"))
    text = col("row.text")
    text = when(col("left") < col("size"), first_words(text, col("left"))).otherwise(
        text
    )
    return copies.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _stage_sizes(sizes: DataFrame) -> DataFrame:
    return stage(
        sizes.select(
            "doc_id", "source", greatest(col("size").cast("long"), lit(0)).alias("size")
        )
    )


def _sampling_key(recipe: MixConfig) -> Column:
    return xxhash64(lit(recipe.seed), "doc_id").alias("key")


def _stage_source_lookup(rows: DataFrame) -> DataFrame:
    return stage_lookup(rows, octet_length("source"))


def _compute_source_targets(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Raise the tokens for each unit of weight until no further source is full."""
    weights = recipe.weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _stage_source_lookup(
        splittable_join(sources, weights, ["source"], "left")
    )
    weight = greatest("weight", lit(0.0))
    most = col("source_size") * recipe.max_epochs
    level = 0.0
    while True:
        is_full = weight * level >= most
        to_share = F.sum("source_size") * recipe.share - F.sum(
            when(is_full, most).otherwise(0)
        )
        raised = sources.agg(
            try_divide(to_share, F.sum(when(~is_full, weight)))
        ).first()[0]
        if raised is None or raised <= level:
            return sources.withColumn(
                "target", least(weight * level, most.cast("double"))
            ).drop("weight")
        level = raised


def _build_sampling_plan(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """For each source: its whole `epochs`, the row at which the last one is `cut`, and the tokens taken of it."""
    budgets = _compute_source_targets(sizes, recipe).withColumn(
        "budget", F.round("target").cast("long")
    )
    budgets = budgets.withColumn("epochs", expr("budget DIV greatest(source_size, 1)"))
    alike = (
        sizes.filter("size > 0")
        .groupBy("source", _sampling_key(recipe), "size")
        .agg(F.sum("size").alias("tokens"))
    )
    summed = with_running_totals(alike, ["source"], ["key", "size"], through="tokens")
    left = col("budget") % col("source_size") - (col("through") - col("tokens"))
    cuts = (
        splittable_join(summed, budgets, ["source"])
        .withColumn("left", left)
        .filter("0 <= left AND left < tokens")
    )
    cuts = cuts.selectExpr(
        "source",
        "struct(key, size) AS cut",
        "left DIV (tokens DIV size) AS taken_at_cut",
    )
    return _stage_source_lookup(splittable_join(budgets, cuts, ["source"], "left"))


def _with_allocated_tokens(
    rows: DataFrame, plan: DataFrame, recipe: MixConfig
) -> DataFrame:
    place = struct(_sampling_key(recipe), "size")
    size = col("size")
    in_last_epoch = (
        when(place < col("cut"), size)
        .when(place == col("cut"), col("taken_at_cut"))
        .otherwise(0)
    )
    return splittable_join(rows, plan, ["source"]).withColumn(
        "taken", col("epochs") * size + in_last_epoch
    )
