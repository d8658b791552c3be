"""A trigram inverted index, and translation of regular expressions to Boolean trigram queries.

Texts and patterns are both lowercased, so one index serves every pattern. A query may return false
positives, but never false negatives.
"""

from __future__ import annotations

import operator
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.llm.frames import KEY, document_key, index_range, prevent_inlining

# A subpattern that matches more strings than this is not selective enough for an index lookup.
_MAX_EXACT_STRINGS = 8


@dataclass(frozen=True)
class TrigramQuery:
    """Trigrams and subqueries, combined with AND if ``needs_all`` is set and with OR otherwise."""

    terms: tuple[str | TrigramQuery, ...] = ()
    needs_all: bool = True

    @property
    def trigrams(self) -> set[str]:
        """The trigrams to look up. A query with no trigrams matches every text."""
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams for term in self.terms
        )
        return set().union(*trigram_sets)

    def holds(self, doc_trigrams: Column) -> Column:
        """Return a predicate that is true when the ``doc_trigrams`` array satisfies this query."""
        conditions = [
            (
                F.array_contains(doc_trigrams, term)
                if isinstance(term, str)
                else term.holds(doc_trigrams)
            )
            for term in self.terms
        ]
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, conditions, F.lit(self.needs_all))


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a trigram query that every match of ``pattern`` satisfies.

    The pattern must have the same semantics in Python and Java.
    """
    return _query(syntax.parse(pattern))


def can_match_empty(pattern: str) -> bool:
    """Return whether the pattern can produce a zero-length match."""
    return syntax.parse(pattern).getwidth()[0] == 0


def build_inverted_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index with one row per ``trigram`` (three bytes) and containing document.

    If ``trigrams`` is omitted, all are indexed. A full index is worth storing if rules change often.
    """
    lowercased = docs.select(
        document_key(), prevent_inlining(F.lower("text").cast("binary")).alias("bytes")
    )
    positions = lowercased.withColumn(
        "at", F.explode(index_range(1, F.length("bytes") - 1))
    )
    postings = positions.select(
        F.substring("bytes", F.col("at"), 3).alias("trigram"), KEY
    )
    return (
        postings if trigrams is None else _filter_by_trigrams(postings, trigrams)
    ).distinct()


def select_documents(index: DataFrame, queries: dict[str, TrigramQuery]) -> DataFrame:
    """Return the indexed documents that satisfy any query, with the matching query ``names``."""
    query_trigrams = set().union(*(query.trigrams for query in queries.values()))
    doc_trigrams = F.collect_set(F.col("trigram").cast("string")).alias("present")
    names = [
        F.when(query.holds(F.col("present")), name) for name, query in queries.items()
    ]
    return (
        _filter_by_trigrams(index, query_trigrams)
        .groupBy(KEY)
        .agg(doc_trigrams)
        .select(
            KEY,
            prevent_inlining(
                F.array_compact(F.array(*names).cast("array<string>"))
            ).alias("names"),
        )
        .filter(F.size("names") > 0)
    )


def _filter_by_trigrams(index: DataFrame, trigrams: Collection[str]) -> DataFrame:
    # Cast to string: Spark's isin uses a hash set for strings but a tree set for binary values.
    return index.filter(F.col("trigram").cast("string").isin(sorted(trigrams)))


def _query(nodes: syntax.SubPattern) -> TrigramQuery:
    """Expand consecutive regex nodes into small sets of exact strings and require one per set."""
    clauses, current = [], {""}
    for opcode, args in nodes:
        strings = _exact_strings(opcode, args)
        extended = _cross_concat(current, strings)
        if extended is None:
            clauses.append(_query_for_strings(current))
        if strings is None:
            clauses.append(_subpattern_query(opcode, args))
        current = extended or strings or {""}
    terms = [term for term in (*clauses, _query_for_strings(current)) if term.trigrams]
    return terms[0] if len(terms) == 1 else TrigramQuery(tuple(terms))


def _subpattern_query(opcode: object, args: tuple) -> TrigramQuery:
    if opcode is syntax.SUBPATTERN:
        return _query(args[-1])
    if opcode is syntax.BRANCH:
        return _or_query([_query(branch) for branch in args[-1]])
    if (
        opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
        and args[0] > 0
    ):
        return _query(args[-1])
    return TrigramQuery()


def _exact_strings(opcode: object, args) -> set[str] | None:
    """Return all strings a regex node can match, or ``None`` if they are too many or non-ASCII."""
    if opcode is syntax.LITERAL:
        return {chr(args).lower()} if args < 128 else None
    if opcode is syntax.AT:
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _sequence_exact_strings(args[-1])
    if opcode is syntax.RANGE and args[1] - args[0] < _MAX_EXACT_STRINGS:
        options = [
            _exact_strings(syntax.LITERAL, code) for code in range(args[0], args[1] + 1)
        ]
    elif opcode is syntax.IN:
        options = [_exact_strings(*member) for member in args]
    elif opcode is syntax.BRANCH:
        options = [_sequence_exact_strings(branch) for branch in args[-1]]
    elif (
        opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT)
        and args[1] <= _MAX_EXACT_STRINGS
    ):
        min_count, max_count, body = args
        options = [
            _sequence_exact_strings(list(body) * n)
            for n in range(min_count, max_count + 1)
        ]
    else:
        return None
    return None if None in options else _none_if_too_many(set().union(*options))


def _sequence_exact_strings(nodes) -> set[str] | None:
    return reduce(_cross_concat, (_exact_strings(*node) for node in nodes), {""})


def _cross_concat(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    return (
        heads
        and tails
        and _none_if_too_many({head + tail for head in heads for tail in tails})
    )


def _none_if_too_many(strings: set[str]) -> set[str] | None:
    return strings if len(strings) <= _MAX_EXACT_STRINGS else None


def _query_for_strings(strings: set[str]) -> TrigramQuery:
    def build_and_query(text: str) -> TrigramQuery:
        return TrigramQuery(
            tuple(sorted({text[i : i + 3] for i in range(len(text) - 2)}))
        )

    return _or_query([build_and_query(text) for text in sorted(strings)])


def _or_query(options: list[TrigramQuery]) -> TrigramQuery:
    if not all(option.trigrams for option in options):
        return TrigramQuery()
    return (
        options[0]
        if len(options) == 1
        else TrigramQuery(tuple(options), needs_all=False)
    )
