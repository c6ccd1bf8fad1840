"""Extract feedback themes and their weight per course, as aggregates that may be retained longer than the comments.

A theme is a community in the word co-occurrence graph. Each word starts in its own community, and communities merge
with their most strongly connected neighbour until no strong edge remains between them, so the number of themes is
data-driven. Filler words, which co-occur with all others at about chance level, express an opinion regardless of
topic and are removed first. A comment usually covers several topics, so themes are assigned per sentence.

Phrasings that share no word, directly or through other sentences, remain separate themes.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    trim,
    when,
    xxhash64,
)

from cursus.functions.domain import is_low_rating
from cursus.functions.text import extract_words
from cursus.learning.bayes import MIN_TERM_COUNT
from cursus.model import FEEDBACKS, SESSIONS
from cursus.operators.components import connected_components
from cursus.operators.groups import splittable_join, top_k_per_group
from cursus.reports.feedback import with_course
from cursus.sources.scratch import stage
from cursus.sources.warehouse import Warehouse

THEMES = "themes"
COURSE_THEMES = "course_themes"
OTHER_THEME = "(other)"

KEYWORDS_PER_THEME = 6
MIN_WORD_LENGTH = 3
# Two words co-occur if they are at most this many words apart.
COOCCURRENCE_WINDOW = 10
# From 0 to 1: a word is filler if its co-occurrences are at least this close to chance level.
FILLER_THRESHOLD = 0.4
# A community merges with another that accounts for at least this share of its co-occurrences.
MERGE_SHARE = 0.15

SENTENCE_END_PATTERN = r"[.!?…\n]+"

# French stop words missing from Spark's list: prepositions, conjunctions, quantifiers, adverbs and numbers.
STOP_WORDS = """
    après avant chez contre depuis derrière dès devant entre hors jusque malgré parmi pendant sans sauf selon sous vers
    car comme donc lorsque parce puis puisque quand quoique
    aucun aucune autre autres certains chacun chacune chaque plusieurs quelque quelques rien tous tout toute toutes
    assez aussi autant beaucoup bien déjà encore jamais mal mieux moins parfois peu plus plutôt presque souvent tant
    toujours très trop
    deux trois quatre cinq six sept huit dix vingt trente cent
""".split()


def extract_themes(
    warehouse: Warehouse, min_term_count: int = MIN_TERM_COUNT
) -> DataFrame:
    """Publish all themes with their keywords, and one row per course and theme.

    Each row has the theme's sentence count, its `weight` among all the course's sentences, and `low_share`, the
    fraction that came with a low rating. Only words that occur in lower case at least `min_term_count` times are
    used, which filters out proper names. Sentences without any such word are assigned to `(other)`.
    """
    comments = with_course(
        warehouse.read(FEEDBACKS).dropna(subset="commentaire"), warehouse.read(SESSIONS)
    )
    with warehouse.step(COURSE_THEMES) as step:
        sentences = stage(_split_sentences(comments))
        terms = stage(_extract_terms(sentences))
        vocabulary = stage(_build_vocabulary(terms, min_term_count))
        cooccurrences = stage(
            _compute_cooccurrences(
                terms, vocabulary, sentences.agg(F.sum("uses")).first()[0] or 0
            )
        )
        topic_words = stage(
            vocabulary.join(
                _find_filler_words(cooccurrences, vocabulary), "word", "left_anti"
            )
        )
        communities = _detect_communities(topic_words, cooccurrences)
        themes = step.write(
            THEMES, _label_groups(terms, communities), themes=count("*")
        )
        assigned = sentences.join(
            _assign_dominant_groups(terms, communities), "sentence", "left"
        )
        return step.write(
            COURSE_THEMES,
            _compute_theme_weights(
                splittable_join(assigned, themes, ["group"], "left")
            ),
        )


def _split_sentences(comments: DataFrame) -> DataFrame:
    """Return the distinct sentences per course, each as a hash and its words as written, excluding short ones."""
    return (
        comments.withColumn("text", explode(split("commentaire", SENTENCE_END_PATTERN)))
        .filter(trim("text") != "")
        .groupBy("course", extract_words("text", MIN_WORD_LENGTH).alias("spellings"))
        .agg(count("*").alias("uses"), count_if(is_low_rating()).alias("low_uses"))
        .withColumn("sentence", xxhash64("spellings"))
    )


def _extract_terms(sentences: DataFrame) -> DataFrame:
    """Return one row per distinct sentence and word, excluding stop words."""
    distinct = sentences.groupBy("sentence", "spellings").agg(
        F.sum("uses").alias("uses")
    )
    terms = distinct.select(
        "sentence",
        "uses",
        posexplode(array_distinct("spellings")).alias("place", "spelling"),
    )
    stop_words = [*STOP_WORDS, *StopWordsRemover.loadDefaultStopWords("french")]
    return terms.withColumn("word", lower("spelling")).filter(
        ~col("word").isin(stop_words)
    )


def _build_vocabulary(terms: DataFrame, min_term_count: int) -> DataFrame:
    lower_case_count = F.sum(when(col("spelling") == col("word"), col("uses")))
    word_counts = terms.groupBy("word").agg(
        F.sum("uses").alias("word_uses"), lower_case_count.alias("lower_case_uses")
    )
    return word_counts.filter(col("lower_case_uses") >= min_term_count).drop(
        "lower_case_uses"
    )


def _compute_cooccurrences(
    terms: DataFrame, vocabulary: DataFrame, nb_sentences: int
) -> DataFrame:
    """Compute the co-occurrence count (`together`) and the `lift` of each (`word`, `other`) pair."""
    vocabulary_terms = splittable_join(terms, vocabulary, ["word"])
    context_terms = vocabulary_terms.selectExpr(
        "sentence", "place", "word AS other", "word_uses AS other_uses"
    )
    windows = vocabulary_terms.withColumn(
        "place",
        explode(
            sequence(
                col("place") - COOCCURRENCE_WINDOW, col("place") + COOCCURRENCE_WINDOW
            )
        ),
    )
    return (
        windows.join(context_terms, ["sentence", "place"])
        .filter("word != other")
        .groupBy("word", "other", "word_uses", "other_uses")
        .agg(F.sum("uses").alias("together"))
        .withColumn(
            "lift",
            col("together") / col("word_uses") / col("other_uses") * nb_sentences,
        )
    )


def _find_filler_words(cooccurrences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Find words whose lift is near 1 across the vocabulary. Frequent words weigh more, as their lift is less noisy."""
    total_weight = vocabulary.agg(F.sum(sqrt("word_uses"))).first()[0] or 0
    filler_score = F.sum(sqrt("other_uses") * least("lift", 1 / col("lift"))).alias(
        "nearness"
    )
    return (
        cooccurrences.groupBy("word")
        .agg(filler_score)
        .filter(col("nearness") >= FILLER_THRESHOLD * total_weight)
    )


def _detect_communities(topic_words: DataFrame, cooccurrences: DataFrame) -> DataFrame:
    """Add each word's community as `group`. The first iteration merges nearest neighbours with no minimum share."""
    communities = topic_words.withColumn("group", xxhash64("word"))
    min_share = 0.0
    while True:
        word_edges = splittable_join(
            cooccurrences.filter("lift > 1"),
            communities.selectExpr("word", "group AS a"),
            ["word"],
        )
        word_edges = splittable_join(
            word_edges, communities.selectExpr("word AS other", "group AS b"), ["other"]
        )
        community_edges = stage(
            word_edges.groupBy("a", "b").agg(F.sum("together").alias("tie"))
        )
        volumes = community_edges.groupBy("a").agg(F.sum("tie").alias("volume"))
        strong_edges = community_edges.join(volumes, "a").filter(
            (col("a") != col("b")) & (expr("tie / volume") >= min_share)
        )
        nearest_neighbour = max_by(
            "b", struct(col("tie") / sqrt("other_volume"), "b")
        ).alias("b")
        merges = stage(
            strong_edges.join(volumes.toDF("b", "other_volume"), "b")
            .groupBy("a")
            .agg(nearest_neighbour)
        )
        if merges.isEmpty():
            return communities
        components = connected_components(merges).selectExpr(
            "node AS group", "component"
        )
        relabelled = communities.join(components, "group", "left").withColumn(
            "group", coalesce("component", "group")
        )
        communities = stage(relabelled.drop("component"))
        min_share = MERGE_SHARE


def _label_groups(terms: DataFrame, communities: DataFrame) -> DataFrame:
    """Pick each group's `theme` and `keywords`, favouring words that come first in sentences (usually the subject)."""
    sentence_groups = splittable_join(terms, communities, ["word"]).groupBy(
        "sentence", "uses", "group"
    )
    first_word_counts = (
        sentence_groups.agg(min_by("word", "place").alias("word"))
        .groupBy("word")
        .agg(F.sum("uses").alias("leads"))
    )
    order = [desc("leads"), desc("word_uses"), "word"]
    top_words = top_k_per_group(
        communities.join(first_word_counts, "word", "left"),
        ["group"],
        order,
        KEYWORDS_PER_THEME,
    )
    keywords = sort_array(collect_list(struct("row_no", "word")))["word"]
    return top_words.groupBy("group").agg(
        keywords[0].alias("theme"), array_join(keywords, ", ").alias("keywords")
    )


def _assign_dominant_groups(terms: DataFrame, communities: DataFrame) -> DataFrame:
    """Assign each sentence to the group with the most words in it, breaking ties by earliest word position."""
    score = struct(count("*"), -F.min("place")).alias("claim")
    group_scores = (
        splittable_join(terms, communities, ["word"])
        .groupBy("sentence", "group")
        .agg(score)
    )
    return group_scores.groupBy("sentence").agg(max_by("group", "claim").alias("group"))


def _compute_theme_weights(sentences: DataFrame) -> DataFrame:
    nb_sentences = col("nb_sentences")
    return (
        sentences.groupBy(
            "course", coalesce("theme", lit(OTHER_THEME)).alias("theme"), "keywords"
        )
        .agg(
            F.sum("uses").alias("nb_sentences"),
            (F.sum("low_uses") / F.sum("uses")).alias("low_share"),
        )
        .withColumn(
            "weight",
            nb_sentences / F.sum(nb_sentences).over(Window.partitionBy("course")),
        )
    )
