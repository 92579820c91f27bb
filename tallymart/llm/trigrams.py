"""Build a trigram inverted index and translate regular expressions into Boolean queries on it.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index and queries are
lowercased. A query may return false positives, but never false negatives.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_set,
    contains,
    explode,
    lit,
    lower,
    regexp_extract_all,
)

# A subpattern is expanded to its exact matches as long as there are no more than this many.
MAX_EXACT_STRINGS = 16
MAX_CLASS_SIZE = 6


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean AND (if ``needs_all``) or OR of trigrams and nested queries."""

    needs_all: bool
    terms: frozenset["str | Query"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query and its subqueries."""
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)

    def holds(self, doc_trigrams: Column) -> Column:
        """Return a predicate that tests whether an array of trigrams satisfies the query."""
        conditions = (
            (
                array_contains(doc_trigrams, term)
                if isinstance(term, str)
                else term.holds(doc_trigrams)
            )
            for term in self.terms
        )
        return reduce(and_ if self.needs_all else or_, conditions, lit(self.needs_all))


MATCH_ALL = TrigramQuery(True, frozenset())


def regex_to_query(pattern: str) -> TrigramQuery:
    """Return a trigram query satisfied by every text in which a Java regex finds a match.

    Returns ``MATCH_ALL`` if no trigram is required, or if the pattern uses syntax that Java and
    Python do not share.
    """
    try:
        with warnings.catch_warnings(action="error"):
            return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))
    except (re.error, FutureWarning, ValueError):
        return MATCH_ALL


def build_postings(
    documents_df: DataFrame, trigrams: Iterable[str] | None = None
) -> DataFrame:
    """Return one (``trigram``, ``doc_id``) row per distinct trigram in each document.

    The full index is worth storing when rules change more often than the corpus. For a single scan
    it is much cheaper to pass only the ``trigrams`` that the queries reference.
    """
    lowercase_df = documents_df.select("doc_id", lower("text").alias("text"))
    if trigrams is None:
        doc_trigrams = array_distinct(regexp_extract_all("text", lit("(?s)(?=(...))")))
        return lowercase_df.select(explode(doc_trigrams).alias("trigram"), "doc_id")
    query_trigrams = lit(sorted(trigrams)).cast("array<string>")
    exploded_df = lowercase_df.withColumn("trigram", explode(query_trigrams))
    return exploded_df.filter(contains("text", "trigram")).select("trigram", "doc_id")


def find_candidates(postings_df: DataFrame, queries: list[TrigramQuery]) -> DataFrame:
    """Return each ``doc_id`` that satisfies any query, with one flag per query in ``satisfies``.

    Postings are grouped by document, so a very common trigram does not cause skew.
    """
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    trigrams_by_doc = postings_df.filter(col("trigram").isin(query_trigrams)).groupBy(
        "doc_id"
    )
    trigrams_by_doc = trigrams_by_doc.agg(collect_set("trigram").alias("present"))
    flags = array(*(query.holds(col("present")) for query in queries)).cast(
        "array<boolean>"
    )
    flagged_df = trigrams_by_doc.select("doc_id", flags.alias("satisfies"))
    return flagged_df.filter(array_contains("satisfies", True))


# The result of analyzing a subpattern: the exact set of strings it can match, or else a query.
MatchInfo = frozenset[str] | TrigramQuery
EMPTY_MATCH = frozenset({""})


def _analyze_sequence(nodes) -> MatchInfo:
    exact_strings, conjuncts = EMPTY_MATCH, []
    for info in (_analyze_node(*node) for node in nodes):
        if isinstance(info, TrigramQuery):
            exact_strings, conjuncts = EMPTY_MATCH, [*conjuncts, exact_strings, info]
        elif len(exact_strings) * len(info) > MAX_EXACT_STRINGS:
            exact_strings, conjuncts = info, [*conjuncts, exact_strings]
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in info
            )
    return (
        _all_of(map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_node(opcode, value) -> MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([value])
        case syntax.IN:
            if (syntax.LITERAL, ord("[")) in value:
                raise ValueError("Java may read this as a nested class")
            all_literals = all(
                member_opcode == syntax.LITERAL for member_opcode, _ in value
            )
            return (
                _analyze_char_class([code for _, code in value])
                if all_literals
                else MATCH_ALL
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return EMPTY_MATCH
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if min_repeats:
                return _as_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
            return (
                _analyze_alternation([EMPTY_MATCH, _analyze_sequence(body)])
                if max_repeats == 1
                else MATCH_ALL
            )
    return MATCH_ALL


def _analyze_char_class(codes: list[int]) -> MatchInfo:
    """Expand a small class of printable ASCII, the only range with portable casing and escapes."""
    if len(codes) > MAX_CLASS_SIZE or not all(
        " " <= chr(code) <= "~" for code in codes
    ):
        return MATCH_ALL
    return frozenset(chr(code).lower() for code in codes)


def _analyze_alternation(branches: list[MatchInfo]) -> MatchInfo:
    if not any(isinstance(branch, TrigramQuery) for branch in branches):
        return frozenset().union(*branches)
    return _any_of(map(_as_query, branches))


def _as_query(known: MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    # An alternative that contains another is redundant: matching it also matches the substring.
    minimal_strings = [
        text for text in known if not any(other in text for other in known - {text})
    ]
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in minimal_strings
    )


def _all_of(terms: Iterable[str | TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)
