"""An inverted index from trigrams to documents, built and searched with built-in functions.

A trigram is three bytes of the lower-cased UTF-8 text. Its posting list is cut into blocks of 64 consecutive
ids, each stored as a bitmap: a row is `trigram`, `block` and `documents`. So no row or task holds the whole
list of a frequent trigram, and lists are intersected by a bitwise AND.

Rows that share a doc_id share their postings, and a null id counts as 0. That only adds candidates.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    substring,
    try_element_at,
)

from cursus.llm.trigram_queries import AllOf, Query, trigrams_in

POSITION_BATCH_SIZE = 1 << 16


def posting_block(doc_id: Column | str) -> Column:
    """The block that holds a document's postings."""
    return shiftright(coalesce(doc_id, lit(0)).cast("long"), 6)


def posting_bit(doc_id: Column | str) -> Column:
    """The bit that stands for a document in the bitmaps of its block."""
    return call_function(
        "shiftleft",
        lit(1).cast("long"),
        coalesce(doc_id, lit(0)).bitwiseAND(63).cast("int"),
    )


def build_index(documents: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """The postings of every trigram of every text, or `only` of these trigrams. Null and short texts have none.

    Store a full index to serve any later rules. For one known set of rules, their own trigrams are enough.
    """

    def starts(column: str, step: int) -> Column:
        return explode(
            sequence(lit(1), greatest(length(column) - 2, lit(1)), lit(step))
        ).alias("at")

    def cut(rows: DataFrame, step: int) -> DataFrame:
        piece = substring("bytes", col("at"), step + 2).alias("bytes")
        return rows.select("*", starts("bytes", step)).select("doc_id", piece)

    texts = documents.select("doc_id", lower("text").cast("binary").alias("bytes"))
    trigrams = cut(cut(texts, POSITION_BATCH_SIZE), 1).withColumnRenamed(
        "bytes", "trigram"
    )
    wanted = length("trigram") == 3 if only is None else _trigram_is_in(only)
    postings = trigrams.filter(wanted).groupBy(
        "trigram", posting_block("doc_id").alias("block")
    )
    return postings.agg(bit_or(posting_bit("doc_id")).alias("documents"))


def search(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """For each `block` with a hit, `candidates`: one bitmap for each query. A query must require some trigram."""
    posting = struct(col("trigram").cast("string"), "documents")
    asked = index.filter(_trigram_is_in(set().union(*map(trigrams_in, queries))))
    blocks = asked.groupBy("block").agg(
        map_from_entries(collect_list(posting)).alias("postings")
    )
    bitmaps = array(*map(_evaluate, queries)).cast("array<bigint>").alias("candidates")
    return blocks.select("block", bitmaps).filter(
        exists("candidates", lambda bitmap: bitmap != 0)
    )


def _trigram_is_in(trigrams: Collection[str]) -> Column:
    return col("trigram").cast("string").isin(sorted(trigrams))


def _evaluate(query: Query) -> Column:
    if isinstance(query, str):
        return coalesce(try_element_at("postings", lit(query)), lit(0))
    if isinstance(query, AllOf):
        return reduce(lambda a, b: a.bitwiseAND(b), map(_evaluate, query.parts))
    return reduce(lambda a, b: a.bitwiseOR(b), map(_evaluate, query.parts))
