"""Derive the trigrams that a text must contain to match a regular expression.

Based on Cox, "Regular expression matching with a trigram index", 2012. A query may produce false positives, but
never false negatives. Queries use only printable ASCII, lowercased to match the index. Patterns are parsed with
Python's regex parser; those using Java-only syntax fall back to `MATCH_ALL`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as sre
from re import _parser

MAX_ALTERNATIVES = 16

# Syntax that Python accepts but interprets differently from Java: nested or intersected sets, and the u and x flags.
_INCOMPATIBLE_SYNTAX = re.compile(r"\[\^?\]?(?:\\.|[^\]\\])*?(?:\[|&&)|\(\?[a-z-]*[ux]")
_REPEATS = (sre.MAX_REPEAT, sre.MIN_REPEAT, sre.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[Query]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def required_trigrams(pattern: str) -> Query:
    """Return a Boolean trigram query that every matching text satisfies, or `MATCH_ALL` if no trigram is required."""
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _build_query(_parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by the query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _all_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def _build_query(nodes) -> Query:
    """Expand runs of consecutive nodes into small sets of literal strings, and require one string from each run."""
    runs, subqueries = [{""}], []
    for node in nodes:
        matches = _enumerate_matches(node)
        if extended_run := _concat_matches([runs[-1], matches]):
            runs[-1] = extended_run
        else:
            runs.append(matches or {""})
            if not matches and (alternatives := _get_alternatives(node)):
                subqueries.append(_any_of(map(_build_query, alternatives)))
    run_queries = (
        _any_of(_all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in run)
        for run in runs
    )
    return _all_of([*run_queries, *subqueries])


def _get_alternatives(node) -> list:
    """Return the node's subpatterns, at least one of which must match for the node to match."""
    opcode, argument = node
    if opcode is sre.BRANCH:
        return argument[1]
    if opcode is sre.ATOMIC_GROUP:
        return [argument]
    if opcode is sre.SUBPATTERN or (opcode in _REPEATS and argument[0] > 0):
        return [argument[-1]]
    return []


def _enumerate_matches(node) -> set[str] | None:
    """Return all strings the node can match, lowercased, or None if they are too many or cannot be enumerated."""
    opcode, argument = node
    if opcode is sre.LITERAL:
        return {chr(argument).lower()} if 0x20 <= argument < 0x7F else None
    if opcode in (sre.AT, sre.ASSERT, sre.ASSERT_NOT):
        return {""}
    if opcode is sre.IN:
        return _union_matches(map(_enumerate_matches, argument))
    if opcode is sre.RANGE:
        return _union_matches(
            _enumerate_matches((sre.LITERAL, code))
            for code in range(argument[0], argument[1] + 1)
        )
    if opcode in _REPEATS:
        min_count, max_count, body = argument
        body_matches = _concat_matches(map(_enumerate_matches, body))
        return (
            _union_matches(
                _concat_matches([body_matches] * n)
                for n in range(min_count, max_count + 1)
            )
            if max_count <= MAX_ALTERNATIVES
            else None
        )
    return _union_matches(
        _concat_matches(map(_enumerate_matches, nodes))
        for nodes in _get_alternatives(node)
    )


def _union_matches(match_sets: Iterable[set[str] | None]) -> set[str] | None:
    union: set[str] = set()
    for matches in match_sets:
        if not matches or len(union := union | matches) > MAX_ALTERNATIVES:
            return None
    return union or None


def _concat_matches(match_sets: Iterable[set[str] | None]) -> set[str] | None:
    prefixes = {""}
    for suffixes in match_sets:
        if not suffixes or len(prefixes) * len(suffixes) > MAX_ALTERNATIVES:
            return None
        prefixes = {prefix + suffix for prefix in prefixes for suffix in suffixes}
    return prefixes
