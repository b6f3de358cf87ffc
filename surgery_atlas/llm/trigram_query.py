"""Extract the trigrams that any match of a regular expression must contain.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). The analysis is
conservative: unsupported constructs are assumed to match anything.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable
from re import _parser
from typing import NamedTuple

# Maximum number of strings tracked in a subpattern's exact match set.
MAX_STRINGS = 16


class Query(NamedTuple):
    """An AND or OR of ``terms``, each a lowercase trigram or a nested query."""

    needs_all: bool
    terms: tuple[str | Query, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams in the query and its subqueries."""
        nested = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*nested)


MATCH_ALL = Query(True, ())


def _combine(needs_all: bool, terms: Iterable[str | Query]) -> Query:
    terms = tuple(dict.fromkeys(terms))
    if MATCH_ALL in terms and not needs_all:
        return MATCH_ALL
    terms = tuple(term for term in terms if term != MATCH_ALL)
    return (
        terms[0]
        if len(terms) == 1 and isinstance(terms[0], Query)
        else Query(needs_all, terms)
    )


def _as_query(known: set[str] | Query) -> Query:
    if isinstance(known, Query):
        return known
    trigram_lists = (
        [text[i : i + 3] for i in range(len(text) - 2)] for text in sorted(known)
    )
    return _combine(False, (_combine(True, trigrams) for trigrams in trigram_lists))


def _analyse_character_class(members: list) -> set[str] | Query:
    code_points = []
    for opcode, value in members:
        if opcode not in (_parser.LITERAL, _parser.RANGE):
            return MATCH_ALL
        low, high = value if opcode is _parser.RANGE else (value, value)
        if not 0x20 <= low <= high < 0x7F:
            return MATCH_ALL
        code_points += range(low, high + 1)
    characters = {chr(code_point).lower() for code_point in code_points}
    return characters if len(characters) < MAX_STRINGS else MATCH_ALL


def _analyse_item(opcode: object, value: object) -> set[str] | Query:
    """Return a regex node's exact match set, or else a query that all its matches satisfy."""
    if opcode is _parser.LITERAL:
        return _analyse_character_class([(opcode, value)])
    if opcode is _parser.IN:
        return _analyse_character_class(value)
    if opcode is _parser.SUBPATTERN:
        return _analyse_sequence(value[-1])
    if opcode in (_parser.AT, _parser.ASSERT, _parser.ASSERT_NOT):
        return {""}
    if opcode is _parser.BRANCH:
        branches = [_analyse_sequence(branch) for branch in value[-1]]
        if all(isinstance(branch, set) for branch in branches):
            return set().union(*branches)
        return _combine(False, map(_as_query, branches))
    if opcode in (_parser.MAX_REPEAT, _parser.MIN_REPEAT, _parser.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        body_matches = _analyse_sequence(body)
        if max_repeats == 1 and isinstance(body_matches, set):
            return body_matches if min_repeats else body_matches | {""}
        return _as_query(_analyse_sequence(list(body) * min(min_repeats, 3)))
    return MATCH_ALL


def _analyse_sequence(items: Iterable) -> set[str] | Query:
    required, exact_set = [], {""}
    for matches in (_analyse_item(*item) for item in items):
        if isinstance(matches, Query):
            required, exact_set = [*required, exact_set, matches], {""}
        elif len(exact_set) * len(matches) > MAX_STRINGS:
            required, exact_set = [*required, exact_set], matches
        else:
            exact_set = {prefix + suffix for prefix in exact_set for suffix in matches}
    return (
        _combine(True, map(_as_query, [*required, exact_set]))
        if required
        else exact_set
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies once lowercased, or return ``MATCH_ALL``."""
    with warnings.catch_warnings(action="error"):
        try:
            return _as_query(_analyse_sequence(_parser.parse(pattern)))
        except (re.error, Warning):
            return MATCH_ALL
