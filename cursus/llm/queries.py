"""Query entry points. Each applies one operator to a full corpus table and returns one row per input row.

The corpus directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality) and
`embeddings` (vec_id, embedding). Large results, such as token ids, are returned as digests for cross-system comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from cursus.llm import (
    byte_bpe,
    fingerprints,
    language,
    mixing,
    personal_data,
    quality,
    secret_scan,
    simhash,
    spans,
    token_files,
)
from cursus.llm.corpus import held_out, read_documents, read_table, get_vocabulary_path
from cursus.llm.embedding_dedup import link_near_duplicates
from cursus.llm.expressions import hex_digits
from cursus.sources.scratch import new_scratch_path, stage

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
QUALITY_THRESHOLD = 0.7


def sketch_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bottom-k sketch of 5-word shingles and its estimated distinct shingle count."""
    sketches_df = read_documents(spark, data_dir).select(
        "doc_id", fingerprints.build_sketch("text").alias("sketch")
    )
    return sketches_df.withColumn(
        "distinct_shingles", fingerprints.estimate_distinct_shingles(col("sketch"))
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document: counts and a digest for the three base kinds, plus all spans."""
    return _build_span_report(
        secret_scan.find_secrets(read_documents(spark, data_dir)),
        secret_scan.BASE_RULES,
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and the minimum doc_id of its connected component.

    Two documents are linked if the Hamming distance between their fingerprints is at most 2.
    """
    groups_df = simhash.group_near_duplicates(read_documents(spark, data_dir))
    return groups_df.withColumn("fingerprint", hex_digits("fingerprint"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag rejected predictions. Training excludes held-out documents."""
    documents_df = read_documents(spark, data_dir)
    predictions_df = language.identify_languages(
        documents_df, language.fit_language_model(documents_df.filter(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data (PII) in each document: counts and a digest for the identifiers, plus all spans."""
    return _build_span_report(
        personal_data.find_personal_data(read_documents(spark, data_dir)),
        personal_data.IDENTIFIER_RULES,
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    return encode_and_digest(read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9, its group, and whether to keep it."""
    return link_near_duplicates(read_table(spark, data_dir, "embeddings"))


def pack_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as bit-packed token files, then read back each document's offset, length and checksum.

    Files are written to `output`, which defaults to a new path in the cluster's shared scratch directory.
    """
    output_dir = output or new_scratch_path(spark, "tokens")
    tokenizer_path = get_vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    encoder = token_files.TextEncoder.from_file(
        tokenizer_path, END_OF_DOCUMENT, by_word=True
    )
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, encoder
    )
    tokens_df = token_files.read_token_files(spark, output_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    documents_df = read_documents(spark, data_dir)
    allocated_df = mixing.allocate_tokens(
        mixing.count_document_words(documents_df),
        mixing.MixConfig(mixing.cyclic_weights(documents_df)),
    )
    return allocated_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good and its predicted class at a threshold of 0.7.

    Training excludes held-out labels.
    """
    documents_df = read_documents(spark, data_dir)
    features_df = stage(
        documents_df.select(
            "doc_id", quality.text_statistics("text").alias("statistics")
        )
    )
    model = quality.fit_quality_model(
        features_df, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    scored_df = features_df.select(
        "doc_id", held_out().alias("held_out"), model.score("statistics").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def encode_and_digest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode with byte-level BPE. Return the token count, SHA-256 digests of the ids and decoded bytes, and `ids`."""
    vocabulary = byte_bpe.Vocabulary.from_file(
        get_vocabulary_path(BYTE_RANKS, tokenizer_dir)
    )
    return byte_bpe.encode(documents, vocabulary, with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _build_span_report(
    spans_df: DataFrame, base_rules: Sequence[spans.Rule]
) -> DataFrame:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    kinds = [rule.kind for rule in base_rules]
    return spans_df.select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(spans.format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        spans.format_spans("spans").alias("spans"),
    )
