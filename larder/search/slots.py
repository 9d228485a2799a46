"""Query analysis: parse query texts into slots (exact terms or prefixes) and expand slots to index terms."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from larder.functions.sql import literal, is_in
from larder.operators.joins import skew_join
from larder.search import bm25
from larder.search.index import TextIndex
from larder.workspace import materialize, materialize_with_metrics

# Up to this many terms are pushed down to the scan as a filter, so it can skip the other postings.
MAX_PUSHDOWN_TERMS = 256
# Prefix lookups equi-join on up to this many leading characters; the rest is compared after the join.
_LOOKUP_PREFIX_LENGTH = 16
_MAX_KEY_LENGTH = 64


class SlotTerms(NamedTuple):
    """Slots paired with each matching ``term``, and postings that cover at least those terms."""

    terms: DataFrame
    postings: DataFrame


def analyze_searches(requests: DataFrame) -> DataFrame:
    """Return one row per distinct non-null ``query_text``, with its ``slots`` and its ``search`` key.

    Texts that differ only in case, accents, punctuation or inflection share the same ``search`` key.
    """
    query_texts = (
        requests.select("query_text").filter("query_text IS NOT NULL").distinct()
    )
    analyzed = query_texts.selectExpr(
        "query_text", f"{bm25.query_slots_expr('query_text')} AS slots"
    )
    joined_slots_expr = "array_join(slots, ' ')"
    # The key is repeated on every slot and match row, so hash it when the text is very long.
    key_expr = f"IF(length({joined_slots_expr}) <= {_MAX_KEY_LENGTH}, {joined_slots_expr}, sha2({joined_slots_expr}, 256))"
    return materialize(analyzed.selectExpr("*", f"{key_expr} AS search"), "searches")


def explode_slots(searches: DataFrame) -> DataFrame:
    """Return one row per slot of each search, with its zero-based position (``place``) and ``slot_text``."""
    return searches.selectExpr(
        "search", "slots", "posexplode(slots) AS (place, slot_text)"
    )


def assign_slot_ids(search_slots: DataFrame, *key_columns: str) -> DataFrame:
    """Assign each distinct key a numeric ID, ``slot``, which is faster to look up than text."""
    return materialize(
        search_slots.select(*key_columns)
        .distinct()
        .selectExpr("*", "monotonically_increasing_id() AS slot"),
        "slots",
    )


def expand_slots_to_terms(index: TextIndex, slots: DataFrame) -> SlotTerms:
    """Expand a table of distinct ``slot_text`` values to terms."""
    is_prefix = f"endswith(slot_text, {literal(bm25.PREFIX_MARK)})"
    exact_terms = slots.filter(f"NOT {is_prefix}").selectExpr("*", "slot_text AS term")
    prefixes = slots.filter(is_prefix).selectExpr(
        "*", "left(slot_text, length(slot_text) - 1) AS stem"
    )
    prefix_terms = join_terms_by_prefix(index.terms, prefixes).drop("stem")
    terms, metrics = materialize_with_metrics(
        exact_terms.unionByName(prefix_terms), "slot-terms", n_terms="count(*)"
    )
    if metrics["n_terms"] > MAX_PUSHDOWN_TERMS:
        return SlotTerms(terms, index.postings)
    return SlotTerms(
        terms,
        index.postings.filter(is_in("term", {row.term for row in terms.collect()})),
    )


def join_terms_by_prefix(terms: DataFrame, stems: DataFrame) -> DataFrame:
    """Pair each row of ``stems`` with every ``term`` that starts with its ``stem``, using an equi-join."""
    prefix_lengths = terms.selectExpr(
        "term",
        f"explode(sequence(1, least(length(term), {_LOOKUP_PREFIX_LENGTH}))) AS n",
    )
    term_prefixes = prefix_lengths.selectExpr("term", "left(term, n) AS head")
    stem_prefixes = stems.selectExpr(
        "*", f"left(stem, {_LOOKUP_PREFIX_LENGTH}) AS head"
    )
    return (
        skew_join(term_prefixes, stem_prefixes, ["head"], "inner", spread_by="term")
        .filter("startswith(term, stem)")
        .drop("head")
    )
