"""Turn raw documents into training token ids: filter by language, deduplicate, mask PII, mix sources and tokenise.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve the input columns. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from cursus.llm import language, mixing, personal_data, simhash
from cursus.llm.corpus import held_out, read_documents
from cursus.llm.queries import encode_and_digest
from cursus.sources.scratch import job_scope, new_scratch_path, stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learnt from the document labels."""
    return language.drop_unrecognised(
        docs, language.fit_language_model(docs.filter(~held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest doc_id in each SimHash group. Exact duplicate rows are removed too."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and the terms that disclose them. No rows are dropped; other texts and nulls are unchanged."""
    return _recompute_char_count(personal_data.sanitise(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to cyclic source weights (1, 2, 3, 1, ...). Copies keep their doc_id.

    A null source is ordered last, and documents without words are dropped.
    """
    return _recompute_char_count(
        mixing.mix_documents(docs, mixing.MixConfig(mixing.cyclic_weights(docs)))
    )


def encode_bytes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token `ids`, token count and round-trip digests. Null text is treated as empty."""
    return encode_and_digest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode_bytes),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, write the result to `output` and return it.

    Each stage is materialised as Parquet in the cluster's shared folder, so losing an executor only reruns that
    executor's tasks. The intermediate tables contain unmasked text and are deleted when the run ends.
    """
    output = output or new_scratch_path(spark, "corpus")
    *intermediate_stages, (_, final_stage_fn) = STAGES
    with job_scope(spark):
        docs = read_documents(spark, sf_dir)
        for _, stage_fn in intermediate_stages:
            docs = stage(stage_fn(spark, docs, sf_dir))
        final_stage_fn(spark, docs, sf_dir).write.parquet(output)
    return spark.read.parquet(output)


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from `text`, keeping the existing value where the text is null."""
    return docs.withColumn("n_chars", coalesce(length("text").cast("long"), "n_chars"))
