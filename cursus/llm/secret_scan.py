"""Finding credentials in texts, with a trigram index that spares most texts most rules.

Each rule's pattern gives a Boolean query over trigrams. The postings are intersected, and the pattern runs only
on the candidates. A rule without mandatory trigrams, such as a run of hex digits, runs on every text. All of
it is built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, length, regexp_extract, size, when

from cursus.llm import spans, trigram_index
from cursus.llm.joins import stage_lookup
from cursus.llm.spans import Rule
from cursus.llm.trigram_queries import MATCH_ALL, required_trigrams, trigrams_in
from cursus.operators.groups import splittable_join

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# A value assigned to a telling name, a cloud access key id, and a long run of hex digits.
BASE_RULES = (
    Rule(
        "assign",
        _ASSIGNMENT_PATTERN,
        accept=lambda match: length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Published formats: PEM private keys, JSON web tokens, bearer headers, passwords in URLs, and two services' tokens.
FORMAT_RULES = (
    Rule("pem", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)authorization: bearer [\w.~+/=-]{16,}"),
    Rule("url", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abpr]-[A-Za-z0-9-]{10,}"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """For each row, `doc_id` and its `spans` (kind, start, end), by start and then in the order of the rules.

    `index` is a stored `trigram_index.build_index` of these documents; without it, the trigrams that the rules
    ask for are indexed now. Null and empty texts have no spans. Repeated rows and null ids are answered each
    for itself, other columns are ignored, and the secrets themselves are never returned or stored.
    """
    queries = {
        rule: query
        for rule in rules
        if (query := required_trigrams(rule.pattern)) != MATCH_ALL
    }
    rows = documents.select(
        "doc_id", "text", trigram_index.posting_block("doc_id").alias("block")
    )
    if queries:
        if index is None:
            index = trigram_index.build_index(
                documents, only=set().union(*map(trigrams_in, queries.values()))
            )
        candidates = stage_lookup(
            trigram_index.search(index, list(queries.values())), size("candidates") * 8
        )
        rows = splittable_join(rows, candidates, ["block"], "left")

    def verified(rule: Rule) -> Column:
        if rule not in queries:
            return spans.find_spans(col("text"), rule)
        is_candidate = (
            col("candidates")[list(queries).index(rule)].bitwiseAND(
                trigram_index.posting_bit("doc_id")
            )
            != 0
        )
        return when(is_candidate, spans.find_spans(col("text"), rule)).otherwise(
            spans.empty_spans()
        )

    found = spans.sort_by_start(concat(spans.empty_spans(), *map(verified, rules)))
    return rows.select("doc_id", spans.without_values(found).alias("spans"))
