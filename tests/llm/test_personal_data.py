"""Test PII detection against reference regexes, and disclosure-based redaction on constructed cases.

All names, addresses and numbers are synthetic.
"""

import math
import random
import re
from collections import Counter

import pytest

from cursus.llm import personal_data, queries
from tests.llm import by_hand
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_document,
    make_documents_df,
    write_corpus,
)
from tests.support.tables import assert_same_rows, collect_rows

CARD = "4111 1111 1111 1111"
TEXTS = [
    "🙂 a.b+c@mail.example.test, x@y, a@b.test_c@d.test and é@e.test",
    "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 000000000001.2.3.4 99999999999999999999.1.1.1 1.2.3",
    f"{CARD}, 4111-1111-1111-1112, {CARD} 0000, 4111  1111 1111 1111, 000{CARD.replace(' ', '')}",
    "+1 (555) 010-0100, +1234567, +1234567890123456, +33.6.39.98.00.00. and +192.0.2.100",
    "a" * 200_000 + " @ " + "1" * 200_000 + ".1 +1" + " " * 100_000,
    "a@b.test " * 5_000,
]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


# The first two patterns include an alternative that consumes very long words to avoid quadratic matching time.
REFERENCE_PII_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+|[a-z0-9]{999,}",
        lambda text: "@" in text,
    ),
    "ip": (
        r"[0-9]{999,}|[0-9]+(\.[0-9]+){3}",
        lambda text: "." in text and max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_pii_scan_matches_reference_patterns(spark, documents, tmp_path):
    rows = [*documents, *(make_document(-i, text) for i, text in enumerate(TEXTS, 1))]
    expected = []
    for row in rows:
        base_spans = find_pii_spans(row["text"])
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in base_spans)
            for kind in REFERENCE_PII_RULES
        }
        span_fields = dict(
            base_sha256=by_hand.sha256(by_hand.format_spans(base_spans)),
            spans=by_hand.format_spans(base_spans),
        )
        expected.append(dict(doc_id=row["doc_id"]) | counts | span_fields)
    actual = collect_rows(
        queries.scan_personal_data(spark, write_corpus(tmp_path, documents=rows))
    )
    assert_same_rows(
        [
            row | {"spans": re.sub(",(generalised|removed).*", "", row["spans"])}
            for row in actual
        ],
        expected,
    )


def test_sanitise_redacts_all_pii_and_preserves_clean_rows(spark, corpus, documents):
    actual = collect_rows(
        personal_data.sanitise(spark.read.parquet(f"{corpus}/documents.parquet"))
    )
    clean_rows = [
        dict.fromkeys(CONFLICTING_COLUMNS, "extra") | row
        for row in documents
        if not find_pii_spans(row["text"])
    ]
    assert len(clean_rows) < len(documents) == len(actual) and not any(
        find_pii_spans(row["text"]) for row in actual
    )
    assert_same_rows(
        [row for row in actual if "[" not in (row["text"] or "")], clean_rows
    )


@pytest.mark.usefixtures("many_tasks")
def test_generalises_or_removes_terms_by_disclosure_risk(spark, monkeypatch):
    monkeypatch.setattr("cursus.llm.joins.MAX_BROADCAST_BYTES", 0)
    padding = " and so on" * 30
    cases = {
        f"note {i}: write to the market, call me and so on": None for i in range(200)
    }
    for i in range(3):
        # Marchetti shares its prefix with many words; Zyzzyx, Faraway and "at" have unique prefixes.
        cases[
            f"note {i}: write to Marchetti at m@a.test{padding} Faraway MARCHETTI"
        ] = f"note {i}: write to Ma* [REMOVED] [EMAIL]{padding} [REMOVED] MA*"
        cases[f"﻿🙂 call Zyzzyx {i}, +1 555 010 0100﻿"] = (
            f"﻿🙂 call [REMOVED] {i}, [PHONE]﻿"
        )
    cases |= {
        "Marchetti alone": None,
        "Once o@a.test": "On* [EMAIL]",
        f"192.0.2.123 {CARD} +192.0.2.100": "[IP] [REMOVED] [PHONE]",
    }
    texts = [*cases, *["Once o@a.test"] * 5]
    actual = (
        personal_data.sanitise(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [cases[text] or text for text in texts]


def assert_sanitised(spark, cases):
    """Check each (input, expected) pair in `cases`, alongside 200 background texts that must remain unchanged."""
    cases = [*cases, *[("write to the market, call me and so on",) * 2] * 200]
    actual = personal_data.sanitise(
        make_documents_df(spark, [text for text, _ in cases])
    ).collect()
    assert [row.text for row in sorted(actual)] == [expected for _, expected in cases]


def test_masks_name_regardless_of_distance_from_email(spark):
    bodies = [
        " and so on" * repeats for repeats in (0, 1, 2, 3, 30, 40, 50, 60, 70, 5_000)
    ]
    assert_sanitised(
        spark, [(f"Marchetti{body} m@a.test", f"Ma*{body} [EMAIL]") for body in bodies]
    )


def test_masks_all_names_in_long_contact_list(spark):
    contact_list = "".join(f"Marchetti{i} m{i}@a.test and " for i in range(3_000))
    assert_sanitised(
        spark,
        [
            (contact_list + suffix, "Ma* [EMAIL] and " * 3_000 + suffix)
            for suffix in ("me", "so", "on")
        ],
    )


def test_masks_rare_names_that_cooccur_with_an_email(spark):
    single_occurrence = [("write to Marchetti m@a.test", "write to Ma* [EMAIL]")]
    two_occurrences = [
        ("call Zyzzyx z@a.test", "call [REMOVED] [EMAIL]"),
        ("z@a.test to Zyzzyx", "[EMAIL] to [REMOVED]"),
    ]
    duplicates = [("call Castellane c@a.test", "call Ca* [EMAIL]")] * 4
    non_identifying = [
        ("Tomorrow t@a.test", "Tomorrow [EMAIL]"),
        *[("call me tomorrow",) * 2] * 3,
    ]
    assert_sanitised(
        spark, single_occurrence + two_occurrences + duplicates + non_identifying
    )


def test_masked_terms_match_brute_force_scoring(spark):
    rng = random.Random(1)
    people_per_doc = [rng.sample(range(150), rng.randrange(4)) for _ in range(300)]
    words_per_doc = [
        [f"{person_id:02x}name" for person_id in people] + [f"word{rng.randrange(200)}"]
        for people in people_per_doc
    ]
    emails_per_doc = [
        [f"p{person_id}@a.test" for person_id in people if rng.random() < 0.7]
        for people in people_per_doc
    ]
    terms_per_doc = [
        {*words, *(f"{word[:2]}*" for word in words)} for words in words_per_doc
    ]
    doc_frequencies = Counter(
        item for items in terms_per_doc + emails_per_doc for item in items
    )
    cooccurrences = Counter(
        (entity, term)
        for emails, terms in zip(emails_per_doc, terms_per_doc)
        for entity in emails
        for term in terms
    )

    def discloses(term, entity):
        prior = doc_frequencies[entity] / (len(people_per_doc) + 200)
        return math.log(
            (cooccurrences[entity, term] + prior / 2)
            / (doc_frequencies[term] + 0.5)
            / prior
        ) >= -0.9 * math.log(prior)

    def sanitise_word(word, emails):
        if any(discloses(f"{word[:2]}*", entity) for entity in emails):
            return "[REMOVED]"
        return (
            f"{word[:2]}*"
            if any(discloses(word, entity) for entity in emails)
            else word
        )

    cases = [
        (
            " ".join(words + emails),
            " ".join(
                [sanitise_word(word, emails) for word in words]
                + ["[EMAIL]"] * len(emails)
            ),
        )
        for words, emails in zip(words_per_doc, emails_per_doc)
    ]
    assert_sanitised(spark, cases)
