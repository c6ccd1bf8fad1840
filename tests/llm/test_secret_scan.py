"""Test the trigram-indexed secret scan against a brute-force regex scan. All credentials are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cursus.llm import queries, secret_scan, trigram_index
from cursus.llm.trigram_queries import MATCH_ALL, AllOf, AnyOf, required_trigrams
from cursus.sources.scratch import stage
from tests.llm import by_hand
from tests.llm.corpora import make_document, make_documents_df, write_corpus
from tests.support.tables import assert_same_rows

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_SAMPLES = [
    'é🙂 "PassWord" : "hunter22" and API_KEY=abc12 and apikey=abc123',
    "token: token: abcdefgh",
    f"AKIA{'0' * 16} AKIA{'Z' * 15} akia{'0' * 16} {'a' * 23} {'b' * 24}",
    f"secret={'0f' * 20}",
    f"ſecret=abcdefgh to\N{KELVIN SIGN}en=abcdefgh İİİ passwd='{'x' * 6}'",
    f"-----BEGIN RSA PRIVATE KEY----- ghp_{'X' * 36} xoxb-{'Y' * 12} db://me:made-up@host.test",
    f"Authorization: Bearer eyJ{'h' * 9}.eyJ{'p' * 9}.{'s' * 9}",
    "x" * (trigram_index.POSITION_BATCH_SIZE - 2) + "token=on-the-seam",
    "token=abcdef " * 20_000,
]


def find_encoded_spans(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    return spans + [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_indexed_scan_matches_brute_force(
    spark, documents, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("cursus.llm.joins.MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        *documents,
        *(make_document(63 - 32 * i, text) for i, text in enumerate(SECRET_SAMPLES)),
        make_document(None, SECRET_SAMPLES[0]),
    ]
    expected = []
    for row in rows:
        text = row["text"] or ""
        format_rule_spans = [
            (r.kind, *m.span())
            for r in secret_scan.FORMAT_RULES
            for m in re.finditer(r.pattern, text, re.A)
        ]
        base_spans, all_spans = (
            sorted(find_encoded_spans(text) + extra_spans, key=lambda span: span[1])
            for extra_spans in ([], format_rule_spans)
        )
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in base_spans)
            for kind in ("assign", "access", "hex")
        }
        span_fields = dict(
            base_sha256=by_hand.sha256(by_hand.format_spans(base_spans)),
            spans=by_hand.format_spans(all_spans),
        )
        expected.append(dict(doc_id=row["doc_id"]) | counts | span_fields)
    assert_same_rows(
        queries.scan_secrets(spark, write_corpus(tmp_path, documents=rows)), expected
    )
    assert all(
        any(f"{rule.kind}:" in row["spans"] for row in expected)
        for rule in secret_scan.RULES
    )


def test_full_index_contains_all_postings_and_returns_only_candidates(spark):
    texts = ["A Token=abcdef", "tok oke", "oke ken tok", "é", None, "ééé"]
    index_df = stage(trigram_index.build_index(make_documents_df(spark, texts)))
    postings = {
        (bytes(row.trigram), doc_id)
        for row in index_df.collect()
        for doc_id in range(64)
        if row.documents >> doc_id & 1
    }
    encoded = [(text or "").lower().encode() for text in texts]
    assert postings == {
        (data[start : start + 3], doc_id)
        for doc_id, data in enumerate(encoded)
        for start in range(len(data) - 2)
    }
    assert trigram_index.search(
        index_df, [required_trigrams("token")]
    ).first().candidates == [0b101]
    result_df = secret_scan.find_secrets(
        make_documents_df(spark, texts), index=index_df
    )
    assert {row.doc_id: row.spans for row in result_df.collect() if row.spans} == {
        0: [("assign", 2, 14)]
    }


def test_trigram_query_reflects_regex_structure():
    assert required_trigrams(r"\bAKIA\w+") == AllOf(frozenset({"aki", "kia"}))
    assert required_trigrams("ab[cd]") == AnyOf(frozenset({"abc", "abd"}))
    assert required_trigrams("(foo.*|bar)+x*end") == AllOf(
        frozenset({AnyOf(frozenset({"foo", "bar"})), "end"})
    )


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24,}", "abc|d", "(abc)?", r"\p{L}abc", "[a[b]]cd", "(?iu)secret"],
)
def test_patterns_without_required_trigrams_return_match_all(pattern):
    assert required_trigrams(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "Cab", "[ab]", "[^a]", "[a-c]", ".", r"\d", "é"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}"])
    ),
    max_leaves=7,
)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        required_trigrams(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcBCé1")),
    )
