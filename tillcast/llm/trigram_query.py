"""Derive the trigrams that a text must contain to match a regular expression.

Implements the analysis from Cox, "Regular Expression Matching with a Trigram Index", on the syntax
tree of Python's ``re``. Trigrams are lowercase ASCII. Unsupported constructs add no constraint, so a
query may produce false positives but never false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser

# Larger sets of alternatives are not selective enough to justify reading their postings.
_MAX_STRINGS = 16
# Syntax that Java, which executes the patterns, interprets differently from Python.
_JAVA_ONLY_SYNTAX = re.compile(r"&&|\[\^?\]?(\\.|[^\]\\])*\[|\\[v0]|\(\?[a-z]*[ux]")


@dataclass(frozen=True)
class AllOf:
    """A conjunction (AND) of subqueries. An empty conjunction matches any text."""

    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    """A disjunction (OR) of subqueries."""

    parts: frozenset


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Return a query that every matching text satisfies, or ``MATCH_ALL`` if no trigram is required."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _summarize_matches(_analyze_sequence(_parser.parse(pattern))).query
    except re.error:
        return MATCH_ALL


def collect_trigrams(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(collect_trigrams, query.parts))
    )


@dataclass(frozen=True)
class _MatchSummary:
    """The prefixes, suffixes and required trigrams of a match set too large to enumerate."""

    heads: frozenset[str] = frozenset({""})
    tails: frozenset[str] = frozenset({""})
    query: Query = MATCH_ALL


_Matches = frozenset | _MatchSummary
_EMPTY_MATCH = frozenset({""})


def _analyze_sequence(nodes: Iterable) -> _Matches:
    return reduce(
        _concat_matches,
        (_analyze_node(str(opcode), value) for opcode, value in nodes),
        _EMPTY_MATCH,
    )


def _analyze_node(opcode: str, value) -> _Matches:
    match opcode:
        case "LITERAL" if value < 128:
            return frozenset({chr(value).lower()})
        case "RANGE" if value[1] < 128:
            return _union_matches(
                [
                    _analyze_node("LITERAL", code)
                    for code in range(value[0], value[1] + 1)
                ]
            )
        case "IN":
            return _union_matches(
                [
                    _analyze_node(str(item_opcode), item_value)
                    for item_opcode, item_value in value
                ]
            )
        case "BRANCH":
            return _union_matches([_analyze_sequence(branch) for branch in value[1]])
        case "SUBPATTERN":
            return _analyze_sequence(value[-1])
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_count, max_count, body = value
            if (min_count, max_count) == (0, 1):
                return _union_matches([_EMPTY_MATCH, _analyze_sequence(body)])
            unrolled = _analyze_sequence(list(body) * min(min_count, 3))
            return (
                unrolled
                if min_count == max_count <= 3
                else _summarize_matches(unrolled)
            )
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return _EMPTY_MATCH
    return _MatchSummary()


def _union_matches(alternatives: list[_Matches]) -> _Matches:
    if all(isinstance(alternative, frozenset) for alternative in alternatives):
        strings = frozenset().union(*alternatives)
        if len(strings) <= _MAX_STRINGS:
            return strings
    summaries = [_summarize_matches(alternative) for alternative in alternatives]
    return _MatchSummary(
        _limit_string_set(prefix for summary in summaries for prefix in summary.heads),
        _limit_string_set(suffix for summary in summaries for suffix in summary.tails),
        _any_of(summary.query for summary in summaries),
    )


def _concat_matches(first: _Matches, second: _Matches) -> _Matches:
    first_is_exact = isinstance(first, frozenset)
    second_is_exact = isinstance(second, frozenset)
    if first_is_exact and second_is_exact and len(first) * len(second) <= _MAX_STRINGS:
        return _cross_concat(first, second)
    left = _summarize_matches(first)
    right = _summarize_matches(second)
    prefixes = _cross_concat(first, right.heads) if first_is_exact else left.heads
    suffixes = _cross_concat(left.tails, second) if second_is_exact else right.tails
    boundary_query = _strings_to_query(
        _limit_string_set(_cross_concat(left.tails, right.heads))
    )
    return _MatchSummary(
        _limit_string_set(prefix[:2] for prefix in prefixes),
        _limit_string_set(suffix[-2:] for suffix in suffixes),
        _all_of([left.query, boundary_query, right.query]),
    )


def _summarize_matches(matches: _Matches) -> _MatchSummary:
    if isinstance(matches, _MatchSummary):
        return matches
    prefixes = _limit_string_set(text[:2] for text in matches)
    suffixes = _limit_string_set(text[-2:] for text in matches)
    return _MatchSummary(prefixes, suffixes, _strings_to_query(matches))


def _cross_concat(prefixes: Iterable[str], suffixes: Iterable[str]) -> frozenset[str]:
    return frozenset(prefix + suffix for prefix in prefixes for suffix in suffixes)


def _limit_string_set(strings: Iterable[str]) -> frozenset[str]:
    distinct = frozenset(strings)
    return distinct if len(distinct) <= _MAX_STRINGS else _EMPTY_MATCH


def _strings_to_query(strings: Iterable[str]) -> Query:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
    )


def _all_of(queries: Iterable[Query]) -> Query:
    return _flatten_query(AllOf, queries)


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = set(queries)
    return (
        MATCH_ALL if MATCH_ALL in alternatives else _flatten_query(AnyOf, alternatives)
    )


def _flatten_query(query_type: type, queries: Iterable[Query]) -> Query:
    parts = frozenset().union(
        *(q.parts if isinstance(q, query_type) else {q} for q in queries)
    )
    return next(iter(parts)) if len(parts) == 1 else query_type(parts)
