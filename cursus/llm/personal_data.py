"""Masking personal identifiers, and the words that would give them away. All of it is built-in functions.

Patterns find the protected entities: email and IP addresses, card and phone numbers. Masking one is not enough
if a word beside it, such as a surname, points at it anyway. Following Sánchez and Batet ("C-sanitized: a privacy
model for document redaction and sanitization", 2016), a term t discloses an entity c when

    PMI(c; t) = log(p(c | t) / p(c))   reaches a share of   IC(c) = -log p(c).

Among all N documents, n(c) mention the entity, n(t) hold the term, and n(c, t) do both, however far apart. Then

    p(c) = n(c) / N   and   p(c | t) = (n(c, t) + s p(c)) / (n(t) + s),

as if the term were also seen in s documents that mention the entity only by chance. Thin evidence so lowers a score,
but every pair has one, even if it is found in a single text.

In a text that mentions an entity, each use of a term that discloses it is generalised, or removed if the more general
term discloses too. Counts cannot tell a surname from another word as rare, so both are hidden. Texts without a
protected entity are never changed.

Entities and terms are shuffled and staged as 64-bit hashes only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_position,
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    first,
    forall,
    format_string,
    isnotnull,
    least,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from cursus.llm import spans
from cursus.llm.expressions import let, sorted_contains
from cursus.llm.joins import stage_lookup
from cursus.llm.spans import Rule
from cursus.operators.groups import splittable_join
from cursus.sources.scratch import stage

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

GENERALISED = "generalised"
REMOVED = "removed"


def _is_ip_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (place % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    values = transform(split(reverse(_extract_digits(match)), ""), luhn_value)
    checksum = aggregate(values, lit(0), lambda total, value: total + value)
    return when(
        length(_extract_digits(match)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


# The look-behinds and possessive repeats change no match. They keep long runs from costing quadratic time or stack.
IDENTIFIER_RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: length(_extract_digits(match)).between(8, 15),
    ),
)
# Each of them holds such a character, so one cheap search clears most texts.
IDENTIFIER_PREFILTER = "[0-9@]"


def leading_letters(term: Column) -> Column:
    """A generalisation that needs no ontology: `Dupont` becomes `Du*`, and the postcode `75011` becomes `75*`."""
    return concat(substring(term, 1, 2), lit("*"))


@dataclass(frozen=True)
class PrivacyPolicy:
    """What is protected, and how strictly.

    A term discloses from `max_disclosure` of an entity's information on. `smoothing` is the s of the estimate: half
    a document weighs on a word seen once, and hardly on one seen often. With 0, the PMI is that of the plain counts.
    `generalise` maps a term to a broader one, for example through a taxonomy.
    """

    protected: Sequence[Rule] = IDENTIFIER_RULES
    max_disclosure: float = 0.9
    smoothing: float = 0.5
    generalise: Callable[[Column], Column] = leading_letters


def find_personal_data(
    documents: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """For each row, `doc_id` and its `spans` (kind, start, end), by kind and then by start.

    The kinds are those of the policy's rules, then `generalised` and `removed`. An identifier that is recognisable
    only once its neighbour is masked counts as `removed`. Null and empty texts have no spans. Repeated rows and
    null ids are answered each for itself, and other columns are ignored.
    """
    found = _with_spans(documents.select("doc_id", "text"), policy)
    return found.select("row.doc_id", spans.without_values("spans").alias("spans"))


def sanitise(
    documents: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Every row with all its columns, and with each span of `find_personal_data` rewritten in its `text`.

    A span becomes its broader term, or else its kind in brackets, such as `[EMAIL]`. Null texts stay null.
    """

    def stand_in(span: Column, _: Column) -> Column:
        broader = when(span["kind"] == GENERALISED, policy.generalise(span["value"]))
        return coalesce(broader, format_string("[%s]", upper(span["kind"])))

    text = spans.replace(col("row.text"), col("spans"), stand_in)
    return (
        _with_spans(documents, policy)
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _with_spans(documents: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Each document as `row`, beside all its `spans`."""

    def discloses(term: Column) -> Column:
        return sorted_contains(col("disclosing"), xxhash64(term))

    def judged(span: Column) -> Column:
        term = lower(span["value"])
        kind = when(discloses(policy.generalise(term)), REMOVED).when(
            discloses(term), GENERALISED
        )
        return span.withField("kind", kind)

    def by_kind(a: Column, b: Column) -> Column:
        kinds = lit([*(rule.kind for rule in policy.protected), GENERALISED, REMOVED])
        return (
            array_position(kinds, a["kind"]) - array_position(kinds, b["kind"])
        ).cast("int")

    exposed = stage_lookup(
        _find_disclosing_terms(documents.select("text"), policy), size("disclosing") * 8
    )
    rows = documents.select(
        struct("*").alias("row"), xxhash64("text").alias("text_hash")
    )
    rows = _with_entities(
        splittable_join(rows, exposed, ["text_hash"], "left"), col("row.text"), policy
    )
    terms = transform(
        spans.find_spans(
            when(isnotnull("disclosing"), col("masked")), Rule("term", TERM_PATTERN)
        ),
        judged,
    )
    found = spans.sort_by_start(
        concat("entities", F.filter(terms, lambda span: span["kind"].isNotNull()))
    )
    return rows.select("row", array_sort(found, by_kind).alias("spans"))


def _with_entities(rows: DataFrame, text: Column, policy: PrivacyPolicy) -> DataFrame:
    """Add the spans of the protected `entities`, and the text `masked` by as many spaces in their place."""

    def blanked(text: Column, found: str) -> Column:
        return spans.replace(text, col(found), lambda _, width: repeat(lit(" "), width))

    cue = IDENTIFIER_PREFILTER if set(policy.protected) <= set(IDENTIFIER_RULES) else ""
    plain = when(
        text.rlike(cue),
        concat(*(spans.find_spans(text, rule) for rule in policy.protected)),
    )
    remainder = when(size("plain") > 0, col("masked"))
    uncovered = (
        spans.find_spans(remainder, replace(rule, kind=REMOVED))
        for rule in policy.protected
    )
    return (
        rows.withColumn("plain", plain.otherwise(spans.empty_spans()))
        .withColumn("masked", blanked(text, "plain"))
        .withColumn("uncovered", concat(*uncovered))
        .withColumns(
            {
                "masked": blanked(col("masked"), "uncovered"),
                "entities": concat("plain", "uncovered"),
            }
        )
    )


def _term_hashes(text: Column, policy: PrivacyPolicy) -> Column:
    """The distinct hashes of a text's terms, in lower case, and of their generalisations."""

    def with_broader(terms: Column) -> Column:
        broader = transform(terms, lambda term: xxhash64(policy.generalise(term)))
        return concat(transform(terms, lambda term: xxhash64(term)), broader)

    return array_distinct(
        let(
            array_distinct(regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)),
            with_broader,
        )
    )


def _extract_mentions(texts: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """For each distinct text with an entity: its `copies`, and the hashes of all its `entities` and `terms`."""
    entities = transform(
        "entities", lambda span: xxhash64(translate(lower(span["value"]), " ()-", ""))
    )
    found = texts.filter(size("plain") > 0).select(
        xxhash64("text").alias("text_hash"),
        array_distinct(entities).alias("entities"),
        _term_hashes(col("masked"), policy).alias("terms"),
    )
    hashes = (first(name).alias(name) for name in ("entities", "terms"))
    return found.groupBy("text_hash").agg(count("*").alias("copies"), *hashes)


def _count_entity_mentions(mentions: DataFrame) -> DataFrame:
    """Each `text_hash` and its `copies`, beside each `entity` in it and the `n_entity` documents that mention that.

    Entities found in just the same texts score alike with every term. They become one `entity`, a hash of those
    texts, so that a directory of addresses does not pair each of them with each of its words.
    """
    entities = mentions.select(
        "text_hash", "copies", explode("entities").alias("entity")
    )
    counts = entities.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"), bit_xor("text_hash").alias("texts")
    )
    counted = splittable_join(entities, counts, ["entity"])
    return counted.select(
        "text_hash", "copies", col("texts").alias("entity"), "n_entity"
    ).distinct()


def _find_disclosing_terms(texts: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """For each `text_hash` that has some: the sorted hashes of its terms that are `disclosing` one of its entities."""
    nb_documents = lit(float(texts.count()))

    def discloses(n_both: Column) -> Column:
        information = log(nb_documents / col("n_entity"))
        by_chance = policy.smoothing * col("n_entity") / nb_documents
        revealed = information + log(
            (n_both + by_chance) / (col("n_term") + policy.smoothing)
        )
        return (revealed > 0) & (revealed >= policy.max_disclosure * information)

    texts = _with_entities(texts, col("text"), policy)
    mentions = stage(_extract_mentions(texts, policy))
    terms = texts.select(explode(_term_hashes(col("masked"), policy)).alias("term"))
    term_counts = terms.groupBy("term").agg(count("*").alias("n_term"))
    held = splittable_join(
        mentions.select("text_hash", explode("terms").alias("term")),
        term_counts,
        ["term"],
    )

    # The score grows with `n_both`, which exceeds neither count. A pair that fails even then need not be counted.
    may_disclose = discloses(least("n_entity", "n_term"))
    together = stage(
        splittable_join(held, _count_entity_mentions(mentions), ["text_hash"]).filter(
            may_disclose
        )
    )
    pairs = together.groupBy("entity", "term", "n_entity", "n_term").agg(
        F.sum("copies").alias("n_both")
    )
    disclosing = pairs.filter(discloses(col("n_both")))
    exposed = splittable_join(
        together, disclosing.select("entity", "term"), ["entity", "term"], "left_semi"
    )
    return exposed.groupBy("text_hash").agg(
        sort_array(collect_set("term")).alias("disclosing")
    )
