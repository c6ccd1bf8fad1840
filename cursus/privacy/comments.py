"""Detect comments that identify a person by mentioning a manager or the first name of a trainee in the session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, explode, lit, when, xxhash64

from cursus.functions.text import distinct_lower_words
from cursus.operators.groups import union_all
from cursus.sources.scratch import stage, stage_and_count

MANAGER = "manager"
FIRST_NAME = "first_name"

MAX_BROADCAST_NAMES = 2_000_000


def first_name_words(trainees: DataFrame) -> DataFrame:
    """Tokenise trainee first names into (`session_id`, `word`) rows."""
    names = trainees.select("session_id", "prenom").distinct()
    return names.select(
        "session_id", explode(distinct_lower_words("prenom")).alias("word")
    )


def with_identifying_reason(feedbacks: DataFrame, trainees: DataFrame) -> DataFrame:
    """Add `reason` from whole-word matches in the comment: `manager` first, then `first_name`, otherwise null."""
    name_words = first_name_words(trainees)
    comments = feedbacks.dropna(subset="commentaire")
    words = comments.select(
        "id", "session_id", explode(distinct_lower_words("commentaire")).alias("word")
    )
    manager_words = comments.select("session_id", lit(MANAGER).alias("word")).distinct()
    keywords = stage(union_all(name_words, manager_words))
    mentions = _prefilter_by_vocabulary(words, keywords).join(
        keywords, ["session_id", "word"], "left_semi"
    )
    reason = when(bool_or(col("word") == MANAGER), MANAGER).otherwise(FIRST_NAME)
    return feedbacks.join(
        stage(mentions.groupBy("id").agg(reason.alias("reason"))), "id", "left"
    )


def _prefilter_by_vocabulary(words: DataFrame, keywords: DataFrame) -> DataFrame:
    """Drop words that match no keyword before any shuffle, if the vocabulary is small enough to broadcast."""
    word_hash = xxhash64("word").alias("word_hash")
    vocabulary, vocabulary_size = stage_and_count(keywords.select(word_hash).distinct())
    if vocabulary_size > MAX_BROADCAST_NAMES:
        return words
    return (
        words.select("*", word_hash)
        .join(broadcast(vocabulary), "word_hash", "left_semi")
        .drop("word_hash")
    )
