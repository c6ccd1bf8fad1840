"""Detect comments that could identify someone, by name or by description.

Three signals are combined as independent probabilities (noisy-OR):

- A capitalised word that matches any trainee's first name. Other capitalised words, such as products, are ignored.
- Regex cues that the author describes a person: by role, uniqueness, health, age, site or family. A cue has more
  weight when the wording is rare, since common wording does not single anyone out.
- A weakly supervised classifier. There are no manual labels, so the cues act as labels and naive Bayes learns which
  bigrams co-occur with them. This also catches descriptions that no cue matches.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    isnotnull,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    translate,
    when,
    xxhash64,
)

from cursus.functions.text import LETTER_PATTERN, extract_words
from cursus.learning import bayes
from cursus.learning.common import require_rows
from cursus.model import FEEDBACKS, TRAINEES
from cursus.operators.groups import splittable_join
from cursus.privacy.comments import first_name_words, with_identifying_reason
from cursus.sources.scratch import stage
from cursus.sources.warehouse import Warehouse

MODEL = "identifying_model"
SCORES = "identifying_scores"

FLAG_THRESHOLD = 0.5
HOLDOUT_MODULUS = 5
NAME_STRENGTH = 0.9
# Fraction of its strength that a cue retains when the comment's wording is common.
COMMON_WORDING = 0.7

# Matches a French phone number or anything that looks like an email address.
CONTACT_DETAILS_PATTERN = (
    r"(?<![0-9])(?:\+33 ?|0)[1-9](?:[ .-]?[0-9]{2}){4}(?![0-9])|\w@\w"
)

# Regex fragments for French self-references and terms for people, jobs, workplaces, relatives and health.
_SELF_DESCRIPTION = r"(?:je suis|j'étais|j'ai été|en tant qu[e']|étant|moi qui suis) ?(?:l[ea] |l'|une? )?"
_FIRST_PERSON = r"\b(?:je|j'|moi|me|m'|mon|ma|mes)\b"
_ROLE = (
    r"(?:chef(?:fe)?|responsable|manager|direct(?:eur|rice)|patron(?:ne)?|supérieure?|adjointe?|assistante?|gérante?"
    r"|collègue|binôme|tut(?:eur|rice)|déléguée?|élue?|apprentie?|intérimaire|cadre|comptable|secrétaire|ingénieure?"
    r"|technicien(?:ne)?|infirmi(?:er|ère)|opérat(?:eur|rice)|ouvri(?:er|ère)|commerciale?|drh)\b"
)
_PERSON = rf"(?:(?:femme|homme|fille|garçon|personne|stagiaire|participante?|salariée?|débutante?)\b|{_ROLE})"
_UNIQUENESS = r"(?:seule?|unique)\b"
_SUPERLATIVE = r"(?:plus (?:jeune|âgée?|ancien(?:ne)?|vieux|vieille)|doyen(?:ne)?|dernière? arrivée?)\b"
_SITE = r"(?:agence|site|usine|équipe|service|atelier|magasin|entrepôt|antenne|bureau|filiale|dépôt)"
_RELATIVE = r"(?:mari|femme|épou(?:x|se)|conjointe?|compagn(?:on|e)|fils|fille|bébé|père|mère|frère|sœur|divorce)\b"
_HEALTH = (
    r"\b(?:enceinte|grossesse|maternité|maladie|handicap|fauteuil roulant|béquilles|dyslexi|diab[eè]t|diabéti|cancer"
    r"|chimio|burn-?out|dépressi|épilep|asthm|allergi|malentendant|malvoyant|sourde?\b|autis|hospitalis|opérée?\b)"
)

# Maps each cue to its strength and the patterns that must all match a comment.
CUES = {
    "contact": (0.99, [CONTACT_DETAILS_PATTERN]),
    "surname": (0.9, [r"\b(?:M\.|Mme|Mlle|Dr|monsieur|madame) (?-i)\p{Lu}"]),
    "health": (0.9, [_HEALTH, rf"{_FIRST_PERSON}|\b{_SELF_DESCRIPTION}"]),
    "uniqueness": (
        0.85,
        [
            rf"\b{_SELF_DESCRIPTION}(?:{_UNIQUENESS}|{_SUPERLATIVE})|\b{_UNIQUENESS} {_PERSON}|{_SUPERLATIVE} d[eu]\b"
        ],
    ),
    "role": (0.75, [rf"\b(?:{_SELF_DESCRIPTION}|mon |ma |notre ){_ROLE}"]),
    "age": (
        0.7,
        [r"\b(?:j'ai|j'aurai|à|mes|âgée? de) [1-9][0-9] ans\b|\bnée? (?:en|le) [0-9]"],
    ),
    "family": (0.65, [rf"\b(?:mon|ma) {_RELATIVE}"]),
    "site": (
        0.65,
        [rf"\b{_SITE} (?:de |d'|du |à )(?:nuit|week-end|(?-i)\p{{Lu}})", _FIRST_PERSON],
    ),
}

CAPITALISED_WORD_PATTERN = rf"(?<!{LETTER_PATTERN})\p{{Lu}}{LETTER_PATTERN}+"
# Captures two words in a lookahead and consumes only the first, so that the bigrams overlap.
BIGRAM_PATTERN = r"(?<!\S)(?=(\S+ \S+))\S+"


def train_identifying_comment_model(
    warehouse: Warehouse, min_term_count: int = bayes.MIN_TERM_COUNT
) -> DataFrame:
    """Train and publish the model with each comment's `cues`, `score` and `flagged` status, omitting the text.

    `rule` names the rule that flags a comment regardless of score: a manager, a fellow trainee's first name or contact
    details. One session in five is held out of training, and the step records the holdout AUC against these rules.
    """
    feedbacks, trainees = warehouse.read_all(FEEDBACKS, TRAINEES)
    is_held_out = pmod(xxhash64("session_id"), HOLDOUT_MODULUS) == 0
    rule = coalesce(
        "reason", when(col("commentaire").rlike(CONTACT_DETAILS_PATTERN), "contact")
    ).alias("rule")
    flagged_by_rule = isnotnull("rule")
    flagged_by_model = col("score") >= FLAG_THRESHOLD
    with warehouse.step(SCORES) as step:
        annotated_feedbacks = with_identifying_reason(
            feedbacks.dropna(subset="commentaire"), trainees
        )
        comments = stage(
            extract_comment_features(
                annotated_feedbacks, "session_id", rule, is_held_out.alias("held_out")
            )
        )
        train_df = require_rows(comments.filter("NOT held_out"), "comments")
        model = step.write(
            MODEL, bayes.fit(train_df, col("terms"), col("cues") != "", min_term_count)
        )
        scored = score(model, comments, trainees, "session_id", "rule", "held_out")
        scores = step.write(
            SCORES,
            scored.withColumn("flagged", flagged_by_rule | flagged_by_model),
            flagged=count_if("flagged"),
            flagged_beyond_rules=count_if(flagged_by_model & ~flagged_by_rule),
        )
        step.figures["auc"] = bayes.area_under_curve(
            scores.filter("held_out"), flagged_by_rule
        )
    return scores


def extract_comment_features(
    feedbacks: DataFrame, *keep_cols: Column | str
) -> DataFrame:
    """Extract the matched `cues`, bigram `terms` and `capitalised` words from each `commentaire`."""
    text = translate("commentaire", "’\xa0", "' ")

    def matches_all(patterns: list[str]) -> Column:
        first, *rest = patterns
        return text.rlike(f"(?iU){first}") & (matches_all(rest) if rest else lit(True))

    bigrams = regexp_extract_all(
        array_join(extract_words(lower("commentaire")), " "), lit(BIGRAM_PATTERN), 1
    )
    return feedbacks.select(
        "id",
        *keep_cols,
        concat_ws(
            ",",
            *(
                when(matches_all(patterns), name)
                for name, (_, patterns) in CUES.items()
            ),
        ).alias("cues"),
        array_distinct(bigrams).alias("terms"),
        array_distinct(
            regexp_extract_all("commentaire", lit(CAPITALISED_WORD_PATTERN), 0)
        ).alias("capitalised"),
    )


def score(
    model: DataFrame, comments: DataFrame, trainees: DataFrame, *keep_cols: str
) -> DataFrame:
    """Score the output of `extract_comment_features`, returning `id`, `keep_cols`, `cues` and `score` (0 to 1)."""
    first_names = stage(first_name_words(trainees).select("word").distinct())
    candidate_words = comments.select(
        "id", explode("capitalised").alias("word")
    ).withColumn("word", lower("word"))
    name_matches = (
        splittable_join(candidate_words, first_names, ["word"], "left_semi")
        .selectExpr("id", "true AS named")
        .distinct()
    )
    scored = bayes.assess(model, comments, col("terms"), *keep_cols, "cues").join(
        name_matches, "id", "left"
    )
    rarity = COMMON_WORDING + (1 - COMMON_WORDING) * col("unknown_share")
    probabilities = [
        col("score"),
        when(col("named"), NAME_STRENGTH).otherwise(0),
        *(
            when(col("cues").contains(name), strength * rarity).otherwise(0)
            for name, (strength, _) in CUES.items()
        ),
    ]
    return scored.select(
        "id",
        *keep_cols,
        "cues",
        (1 - math.prod(1 - p for p in probabilities)).alias("score"),
    )
