"""Build a trigram index over texts, and derive the Boolean trigram query that every match of a regex satisfies.

The index and queries are lowercase and cover printable ASCII only. This can produce false positives,
but never false negatives.
"""

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import and_, or_
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    collect_set,
    explode,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from ledgerstar.llm.frames import select_with_barrier, doc_key, text_or_empty

# Subpatterns that can match more strings than this are not enumerated.
MAX_EXACT_SET_SIZE = 64

# Python and Java differ on nested character classes and on the Unicode-case and free-spacing flags.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*\[|\(\?[a-zA-Z]*[ux]")


@dataclass(frozen=True)
class Query:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def holds_for(self, trigrams: Column) -> Column:
        """Return a predicate that tests whether an array of trigrams satisfies the query."""
        terms = (
            array_contains(trigrams, p) if isinstance(p, str) else p.holds_for(trigrams)
            for p in self.parts
        )
        return reduce(and_ if self.needs_all else or_, terms, lit(self.needs_all))

    def rarest_cover(self, counts: Mapping[str, int]) -> set[str]:
        """Return trigrams with short posting lists such that every matching indexed text has at least one."""
        covers = [
            {p} & counts.keys() if isinstance(p, str) else p.rarest_cover(counts)
            for p in self.parts
        ]
        if self.needs_all:
            return min(
                covers, key=lambda cover: sum(counts[trigram] for trigram in cover)
            )
        return set().union(*covers)


MATCH_ALL = Query(True, ())


def _all_of(parts: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any_of(parts: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(parts))
    return MATCH_ALL if MATCH_ALL in parts else Query(False, parts)


def _as_query(known: set[str] | Query) -> Query:
    if isinstance(known, Query):
        return known
    minimal_strings = sorted(
        text for text in known if not any(other in text for other in known - {text})
    )
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in minimal_strings
    )


def _analyze_char_class(members: Iterable[tuple]) -> set[str] | Query:
    code_points: set[int] = set()
    for opcode, value in members:
        if opcode.name not in ("LITERAL", "RANGE"):
            return MATCH_ALL
        low, high = value if opcode.name == "RANGE" else (value, value)
        if low < ord(" ") or high > ord("~"):
            return MATCH_ALL
        code_points.update(range(low, high + 1))
    return {chr(code_point).lower() for code_point in code_points}


def _analyze_element(opcode, value) -> set[str] | Query:
    """Return the exact set of strings a parsed regex element can match, or else a query they all satisfy."""
    match opcode.name:
        case "LITERAL":
            return _analyze_char_class([(opcode, value)])
        case "IN":
            return _analyze_char_class(value)
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {""}
        case "SUBPATTERN":
            return _analyze_sequence(value[-1])
        case "BRANCH":
            branches = [_analyze_sequence(branch) for branch in value[1]]
            if all(isinstance(branch, set) for branch in branches):
                return set().union(*branches)
            return _any_of(map(_as_query, branches))
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_repeats = value[0]
            max_repeats = value[1]
            operand = _analyze_sequence(value[2])
            if max_repeats == 1 and isinstance(operand, set):
                return operand if min_repeats else operand | {""}
            return _as_query(operand) if min_repeats else MATCH_ALL
    return MATCH_ALL


def _analyze_sequence(elements: Iterable[tuple]) -> set[str] | Query:
    clauses, exact_set = [], {""}
    for analysis in (_analyze_element(*element) for element in elements):
        if isinstance(analysis, Query):
            clauses += [_as_query(exact_set), analysis]
            exact_set = {""}
        elif len(exact_set) * len(analysis) > MAX_EXACT_SET_SIZE:
            clauses.append(_as_query(exact_set))
            exact_set = analysis
        else:
            exact_set = {prefix + suffix for prefix in exact_set for suffix in analysis}
    return _all_of([*clauses, _as_query(exact_set)]) if clauses else exact_set


def build_trigram_query(pattern: str) -> Query:
    """Build the query a text must satisfy to match a Java regex, or ``MATCH_ALL`` if no required trigram is known."""
    try:
        return (
            MATCH_ALL
            if _JAVA_ONLY_SYNTAX.search(pattern)
            else _as_query(_analyze_sequence(regex_syntax.parse(pattern)))
        )
    except re.error:
        return MATCH_ALL


def case_folded_text() -> Column:
    """Return the lowercased text used for indexing, treating null as empty."""
    return lower(text_or_empty())


def build_trigram_postings(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build the inverted index: one row of ``trigram`` and document ``key`` per distinct trigram in each text.

    Pass ``trigrams`` to build only the posting lists that known queries will read.
    """
    pattern = "[ -~]{3}"
    if trigrams is not None:
        by_prefix = groupby(sorted(trigrams), key=lambda trigram: trigram[0])
        branches = (
            f"{re.escape(char)}(?:{'|'.join(re.escape(t[1:]) for t in group)})"
            for char, group in by_prefix
        )
        pattern = "|".join(branches) or "(?!)"
    matches = array_distinct(
        regexp_extract_all(case_folded_text(), lit(f"(?=({pattern}))"), 1)
    )
    return select_with_barrier(docs, doc_key(), matches.alias("found")).select(
        explode("found").alias("trigram"), "key"
    )


def find_matching_keys(postings: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Intersect the posting lists and return each matching ``key`` with the names of the queries it ``satisfies``."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    by_key = (
        postings.filter(col("trigram").isin(trigrams))
        .groupBy("key")
        .agg(collect_set("trigram").alias("found"))
    )
    names = (
        when(query.holds_for(col("found")), lit(name))
        for name, query in queries.items()
    )
    return by_key.select("key", array_compact(array(*names)).alias("satisfies")).filter(
        "size(satisfies) > 0"
    )
