"""An inverted index of byte trigrams, and the translation of regular expressions into Boolean trigram queries.

Any text that matches ``api_?key`` contains ``api`` and ``key``, plus either ``pik`` and ``ike`` or ``pi_``, ``i_k``
and ``_ke``. Intersecting the postings of those trigrams leaves a few candidates to run the regex on.
See Cox, "Regular expression matching with a trigram index" (2012).

Postings are bitmaps over blocks of 64 ids, so intersection and union are bitwise operations in one aggregation.
"""

import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial, reduce
from re import _parser as syntax

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.llm.tasks import arrow_row_udf
from stopclock.llm.texts import sanitize_text

# A subexpression is tracked as an exact set of literal strings until the set would exceed this size.
_MAX_EXACT_STRINGS = 8


@dataclass(frozen=True)
class Query:
    """An AND (``all``) or OR (``any``) of terms, each a trigram or a subquery. An empty AND matches everything."""

    needs: Callable
    terms: tuple["int | Query", ...] = ()

    @property
    def trigrams(self) -> set[int]:
        return {
            gram
            for term in self.terms
            for gram in (term.trigrams if isinstance(term, Query) else [term])
        }

    def documents(self, postings: Column) -> Column:
        """Return the bitmap of a block's documents that match the query, given a map from trigram to bitmap."""
        bitmaps = [
            (
                term.documents(postings)
                if isinstance(term, Query)
                else F.coalesce(postings[term], F.lit(0))
            )
            for term in self.terms
        ]
        combine, identity = (
            (Column.bitwiseAND, -1) if self.needs is all else (Column.bitwiseOR, 0)
        )
        return reduce(combine, bitmaps, F.lit(identity).cast("bigint"))


def extract_trigrams(text: bytes) -> np.ndarray:
    """Return the trigrams of a text in order as 24-bit integers, with ASCII letters lowercased."""
    codes = np.frombuffer(text.lower(), np.uint8).astype(np.int32)
    return codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]


def _and_queries(queries: list[Query]) -> Query:
    return Query(all, tuple(query for query in queries if query.terms))


def _or_queries(queries: list[Query]) -> Query:
    return (
        Query(any, tuple(queries))
        if all(query.terms for query in queries)
        else Query(all)
    )


def _as_query(match_info: set[bytes] | Query) -> Query:
    if isinstance(match_info, Query):
        return match_info
    return _or_queries(
        [
            Query(all, tuple(extract_trigrams(string).tolist()))
            for string in sorted(match_info)
        ]
    )


def _analyse_node(opcode, args) -> set[bytes] | Query:
    """Return the exact set of strings a regex node can match if it is small, or else a query that they all satisfy."""
    if opcode is syntax.LITERAL:
        return {chr(args).encode(errors="replace").lower()}
    if opcode is syntax.IN and all(
        member_opcode is syntax.LITERAL for member_opcode, _ in args
    ):
        return set().union(*(_analyse_node(*member) for member in args))
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}
    if opcode is syntax.SUBPATTERN and not args[1] & re.UNICODE:
        return _analyse(args[3])
    if opcode is syntax.BRANCH:
        branches = [_analyse(branch) for branch in args[1]]
        if all(isinstance(branch, set) for branch in branches):
            return set().union(*branches)
        return _or_queries([_as_query(branch) for branch in branches])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats = args[0]
        max_repeats = args[1]
        body = _analyse(args[2])
        if max_repeats == 1 and isinstance(body, set):
            return body if min_repeats else body | {b""}
        if min_repeats:
            return _as_query(body)
    return Query(all)


def _analyse(nodes) -> set[bytes] | Query:
    exact_strings, clauses = {b""}, []
    for node in nodes:
        match_info = _analyse_node(*node)
        if isinstance(match_info, Query):
            clauses += [_as_query(exact_strings), match_info]
            exact_strings = {b""}
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            clauses.append(_as_query(exact_strings))
            exact_strings = match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return (
        _and_queries([*clauses, _as_query(exact_strings)]) if clauses else exact_strings
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by any text matching ``pattern`` under ``re.ASCII``; empty if no trigram is required."""
    return _as_query(_analyse(syntax.parse(pattern, re.ASCII)))


def doc_id_block() -> Column:
    return F.shiftright(F.col("doc_id").cast("bigint"), 6)


def doc_id_bitmask() -> Column:
    return F.expr("shiftleft(1L, int(bigint(doc_id) & 63))")


def _distinct_trigrams(wanted: np.ndarray | None, text: bytes) -> np.ndarray:
    trigrams = extract_trigrams(text)
    return np.unique(trigrams if wanted is None else trigrams[wanted.take(trigrams)])


def build_index(
    documents: DataFrame, include_trigrams: Collection[int] | None = None
) -> DataFrame:
    """Build the postings (``trigram``, ``block``, ``bitmap``) for rows with a non-null ``doc_id``.

    An index that is persisted for future rules needs all trigrams. For a one-off scan, pass ``include_trigrams`` to
    index only those that its rules query.
    """

    def make_extractor() -> Callable[[bytes], np.ndarray]:
        if include_trigrams is None:
            return partial(_distinct_trigrams, None)
        wanted = np.zeros(1 << 24, bool)
        wanted[list(include_trigrams)] = True
        return partial(_distinct_trigrams, wanted)

    trigrams = arrow_row_udf(
        make_extractor, "array<int>", sanitize_text().cast("binary")
    )
    return (
        documents.filter(F.col("doc_id").isNotNull())
        .select(
            doc_id_block().alias("block"),
            doc_id_bitmask().alias("bit"),
            trigrams.alias("trigrams"),
        )
        .select("block", "bit", F.explode("trigrams").alias("trigram"))
        .groupBy("trigram", "block")
        .agg(F.bit_or("bit").alias("bitmap"))
    )


def search(index: DataFrame, queries: Collection[Query]) -> DataFrame:
    """Return each ``block`` that has a candidate, with one entry in ``bitmaps`` per query. Queries must be non-empty."""
    query_trigrams = sorted(set().union(*(query.trigrams for query in queries)))
    blocks = (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "bitmap"))).alias(
                "postings"
            )
        )
    )
    bitmaps = F.array(*(query.documents(F.col("postings")) for query in queries)).cast(
        "array<bigint>"
    )
    return blocks.select("block", bitmaps.alias("bitmaps")).filter(
        F.exists("bitmaps", lambda bitmap: bitmap != 0)
    )
