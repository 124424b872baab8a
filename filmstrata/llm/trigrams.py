"""A trigram inverted index, and compilation of regular expressions to Boolean trigram queries.

A text can match a pattern only if it contains certain trigrams (Cox, 2012). The index is
case-insensitive. Each posting is a bitmap of 64 consecutive doc_ids, so AND and OR are bitwise
operations.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    exists,
    expr,
    lit,
    lower,
    shiftright,
    when,
)

from filmstrata.llm.frames import select_texts

_MAX_EXPANSIONS = 32
_MAX_CLASS_SIZE = 8
_SECTION_BYTES = 4096

# Syntax that Python accepts but interprets differently from Java: character class unions and
# intersections, vertical whitespace, octal escapes, and the Unicode case and comments flags.
_INCOMPATIBLE_SYNTAX = re.compile(
    r"\[\^?\]?(?:[^\]\\]|\\.)*(?:\[|&&)|\\[v0]|\(\?[a-z]*[ux]"
)


@dataclass(frozen=True)
class TrigramQuery:
    """An AND of terms if `needs_all`, otherwise an OR. Each term is a trigram or a subquery."""

    needs_all: bool
    terms: tuple["str | Query", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )

    def evaluate(self, postings: Mapping[str, Column]) -> Column:
        """Combine the per-trigram bitmaps into a bitmap of the documents matching the query."""
        bitmaps = [
            postings[t] if isinstance(t, str) else t.evaluate(postings)
            for t in self.terms
        ]
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


def trigram_query(pattern: str) -> TrigramQuery | None:
    """Build a query satisfied by every text matching `pattern`, or None if no trigram is required.

    Spark evaluates the pattern as a Java regex, but it is parsed here as a Python regex. Patterns
    outside their common syntax return None to avoid false negatives.
    """
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return None
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return None


def _sequence_query(nodes: Iterable[tuple]) -> TrigramQuery | None:
    """Build an AND query for a sequence of regex nodes.

    A run of nodes that expands to a small set of literals requires one of those literals. Other
    nodes contribute their own subquery.
    """
    clauses, literals = [], {""}
    for node in nodes:
        expansions = _spellings(node)
        if extended := _product(literals, expansions):
            literals = extended
        else:
            clauses += [
                _any_literal_query(literals),
                None if expansions else _node_query(node),
            ]
            literals = expansions or {""}
    terms = tuple(filter(None, [*clauses, _any_literal_query(literals)]))
    return TrigramQuery(True, terms) if terms else None


def _node_query(node: tuple) -> TrigramQuery | None:
    match node:
        case (syntax.SUBPATTERN, (_, _, _, inner)) | (syntax.ATOMIC_GROUP, inner):
            return _sequence_query(inner)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            _,
            inner,
        ):
            return _sequence_query(inner) if min_count else None
        case syntax.BRANCH, (_, branches):
            alternatives = tuple(map(_sequence_query, branches))
            return TrigramQuery(False, alternatives) if all(alternatives) else None
    return None


def _spellings(node: tuple) -> set[str] | None:
    """Expand a node to the lowercase literals it can match, or None if too many or non-ASCII."""
    match node:
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case syntax.RANGE, (low, high) if high < min(128, low + _MAX_CLASS_SIZE):
            return {chr(code).lower() for code in range(low, high + 1)}
        case syntax.IN, members:
            return _union(map(_spellings, members))
        case syntax.BRANCH, (_, branches):
            return _union(map(_expand_sequence, branches))
        case syntax.SUBPATTERN, (_, _, _, inner):
            return _expand_sequence(inner)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (0, 1, inner):
            return _union([{""}, _expand_sequence(inner)])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
    return None


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    return reduce(_product, map(_spellings, nodes), {""})


def _product(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if not heads or not tails or len(heads) * len(tails) > _MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}


def _union(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    return set().union(*alternatives) if all(alternatives) else None


def _any_literal_query(literals: set[str]) -> TrigramQuery | None:
    if min(map(len, literals)) < 3:
        return None
    minimal = [
        s for s in sorted(literals) if not any(other in s for other in literals - {s})
    ]
    alternatives = (
        TrigramQuery(True, tuple(s[i : i + 3] for i in range(len(s) - 2)))
        for s in minimal
    )
    return TrigramQuery(False, tuple(alternatives))


def posting_block_id(doc_id: Column) -> Column:
    """Return a document's posting block ID. A null doc_id is treated as 0."""
    return shiftright(coalesce(doc_id.cast("bigint"), lit(0)), 6)


def doc_bitmask(doc_id: Column) -> Column:
    """Return the bitmask that selects this document within its posting block."""
    bit_index = coalesce(doc_id.cast("bigint"), lit(0)).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)


def trigram_index(docs: DataFrame) -> DataFrame:
    """Build (trigram, block, members) postings for all byte trigrams of the lowercased texts.

    Persist the index to reuse it across queries. If it is not persisted, a query's trigram filter
    is applied right after the scan, so only the matching postings are shuffled.
    """
    doc_id = col("doc_id")
    lowercased = select_texts(docs).select(
        posting_block_id(doc_id).alias("block"),
        doc_bitmask(doc_id).alias("bit"),
        lower("text").cast("binary").alias("bytes"),
    )
    sections = lowercased.withColumn(
        "at", expr(f"explode(sequence(0, length(bytes), {_SECTION_BYTES}))")
    ).selectExpr(
        "block", "bit", f"substring(bytes, at + 1, {_SECTION_BYTES + 2}) AS section"
    )
    starts = expr(
        "explode(if(length(section) > 2, sequence(1, length(section) - 2), NULL))"
    )
    return (
        sections.withColumn("at", starts)
        .groupBy(expr("substring(section, at, 3) AS trigram"), "block")
        .agg(bit_or("bit").alias("members"))
    )


def search(index: DataFrame, queries: list[TrigramQuery]) -> DataFrame:
    """Return (block, candidates) with one bitmap per query, omitting blocks with no candidates."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    trigram = col("trigram").cast("string")
    postings = {
        t: bit_or(when(trigram == t, col("members")).otherwise(0))
        for t in query_trigrams
    }
    return (
        index.filter(trigram.isin(query_trigrams))
        .groupBy("block")
        .agg(
            array(*(query.evaluate(postings) for query in queries)).alias("candidates")
        )
        .filter(exists("candidates", lambda bitmap: bitmap != 0))
    )
