"""A trigram index for regular expressions, based on Cox (2012).

Each pattern is compiled to a Boolean trigram query that every matching text must satisfy. The query is evaluated
against an inverted index, so the regex only has to run on the candidate documents. Trigrams are lowercase ASCII, so
one index supports both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable
from functools import reduce
from re import _constants as tokens
from re import _parser as pattern_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    collect_set,
    contains,
    explode,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from joblake.llm.corpus import DOC_KEY, doc_key, sanitize_text

# Limits on the alternatives enumerated per subpattern. Exceeding them makes the query less selective, never incorrect.
_MAX_STRINGS = 64
_MAX_CLASS_CHARS = 8
_REPEATS = (tokens.MAX_REPEAT, tokens.MIN_REPEAT, tokens.POSSESSIVE_REPEAT)


class Query(NamedTuple):
    """A Boolean AND (if `needs_all`) or OR over trigrams and subqueries."""

    needs_all: bool
    parts: frozenset["str | Query"]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def holds_for(self, trigrams: Column) -> Column:
        """Build a predicate that checks whether an array of trigrams satisfies the query."""
        conditions = [
            (
                array_contains(trigrams, part)
                if isinstance(part, str)
                else part.holds_for(trigrams)
            )
            for part in self.parts
        ]
        return reduce(
            lambda a, b: a & b if self.needs_all else a | b,
            conditions,
            lit(self.needs_all),
        )


MATCH_ALL = Query(True, frozenset())

# Analysis result for a subpattern: either every string it can match, or a query that all its matches satisfy.
_MatchInfo = set[str] | Query


def trigram_query(pattern: str) -> Query:
    """Compile a regex to a query that every matching text satisfies, or `MATCH_ALL` if no trigram is required.

    Spark evaluates Java regexes, but this uses Python's parser, so Java-only syntax falls back to `MATCH_ALL`.
    """
    if re.search(
        r"\\v|&&|\[(?:\\.|[^\]\\])*\[", pattern
    ):  # Python parses these constructs differently from Java.
        return MATCH_ALL
    try:
        return _to_query(_analyze_sequence(pattern_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def postings(docs: DataFrame, trigram_filter: Iterable[str] | None = None) -> DataFrame:
    """Build the inverted index, with one row per `trigram` and key of a document that contains it.

    The full index is worth persisting when rules change more often than texts. For a single scan, pass the
    trigrams of its queries as `trigram_filter` to index only those.
    """
    lowercased_df = docs.select(
        *doc_key(), explode(array(lower(sanitize_text()))).alias("text")
    )
    if trigram_filter is None:
        doc_trigrams = array_distinct(
            regexp_extract_all("text", lit(r"(?=(\p{ASCII}{3}))"), 1)
        )
    else:
        query_trigrams = lit(sorted(trigram_filter)).cast("array<string>")
        doc_trigrams = F.filter(
            query_trigrams, lambda trigram: contains(col("text"), trigram)
        )
    return lowercased_df.select(explode(doc_trigrams).alias("trigram"), *DOC_KEY)


def find_candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Return the key of each document that satisfies at least one query, with the `names` of those queries.

    Postings are grouped by document rather than by trigram, so a trigram that occurs in every text causes no skew.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    doc_trigrams_df = (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy(DOC_KEY)
        .agg(collect_set("trigram").alias("trigrams"))
    )
    names = [
        when(query.holds_for(col("trigrams")), name) for name, query in queries.items()
    ]
    matches_df = doc_trigrams_df.select(
        *DOC_KEY, array_compact(array(*names).cast("array<string>")).alias("names")
    )
    return matches_df.filter("size(names) > 0")


def _analyze_sequence(items: Iterable[tuple]) -> _MatchInfo:
    clauses, strings = [], {""}
    for match_info in (_analyze_item(opcode, value) for opcode, value in items):
        if isinstance(match_info, Query):
            clauses, strings = [*clauses, _to_query(strings), match_info], {""}
        elif len(strings) * len(match_info) > _MAX_STRINGS:
            clauses, strings = [*clauses, _to_query(strings)], match_info
        else:
            strings = {prefix + suffix for prefix in strings for suffix in match_info}
    return (
        _combine_queries(True, [*clauses, _to_query(strings)]) if clauses else strings
    )


def _analyze_item(opcode: object, value: object) -> _MatchInfo:
    if opcode in (tokens.AT, tokens.ASSERT, tokens.ASSERT_NOT):
        return {""}
    if opcode is tokens.LITERAL:
        return _analyze_char_class([(opcode, value)])
    if opcode is tokens.IN:
        return _analyze_char_class(value)
    if opcode is tokens.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode is tokens.BRANCH:
        branches = [_analyze_sequence(branch) for branch in value[1]]
        if all(isinstance(branch, set) for branch in branches):
            return set().union(*branches)
        return _combine_queries(False, map(_to_query, branches))
    if opcode in _REPEATS:
        min_repeats, max_repeats, body = value
        if (min_repeats, max_repeats) == (0, 1) and isinstance(
            match_info := _analyze_sequence(body), set
        ):
            return match_info | {""}
        required = _analyze_sequence([*body] * min(min_repeats, 3))
        return required if max_repeats == min_repeats <= 3 else _to_query(required)
    return MATCH_ALL


def _analyze_char_class(members: list[tuple]) -> _MatchInfo:
    bounds = [
        (value, value) if opcode is tokens.LITERAL else value
        for opcode, value in members
    ]
    if any(
        opcode not in (tokens.LITERAL, tokens.RANGE) for opcode, _ in members
    ) or any(high > 127 for _, high in bounds):
        return MATCH_ALL
    characters = {
        chr(codepoint).lower()
        for low, high in bounds
        for codepoint in range(low, high + 1)
    }
    return characters if len(characters) <= _MAX_CLASS_CHARS else MATCH_ALL


def _to_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    alternatives = {
        frozenset(string[i : i + 3] for i in range(len(string) - 2)) for string in known
    }
    minimal_sets = [
        trigrams
        for trigrams in alternatives
        if not any(other < trigrams for other in alternatives)
    ]
    return _combine_queries(False, (Query(True, trigrams) for trigrams in minimal_sets))


def _combine_queries(needs_all: bool, queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts and not needs_all:
        return MATCH_ALL
    parts -= {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else Query(needs_all, parts)
