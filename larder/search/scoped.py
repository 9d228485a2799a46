"""Field-scoped matching: anywhere in a field, as a phrase, or at the start of a field.

A word's positional constraint (the preceding term, or a fixed position) is part of its slot key. A
field is then joined only to searches whose rarest such slot it matches, however common each word is.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from larder.functions.sql import is_in
from larder.operators.joins import skew_join
from larder.operators.partitioning import repartition_by_key
from larder.search.index import TextIndex
from larder.search.matching import Matcher, build_matcher
from larder.search.slots import assign_slot_ids, explode_slots, expand_slots_to_terms


def match_scoped(
    index: TextIndex,
    searches: DataFrame,
    fields: Sequence[str] | None = None,
    phrase: bool = False,
    at_start: bool = False,
) -> DataFrame:
    """Return (search, id, field) for every field that matches all slots, limited to ``fields`` if given.

    With ``at_start`` the slots must be the field's first words. With ``phrase`` they must be consecutive,
    anywhere in the field; this adds ``n_occurrences`` and excludes single-word searches.
    """
    if fields is not None:
        index = replace(index, postings=index.postings.filter(is_in("field", fields)))
    key_columns = ("search", index.id_column, "field")
    if at_start:
        return (
            _build_field_start_matcher(index, searches).matches().select(*key_columns)
        )
    if not phrase:
        return (
            build_matcher(index, searches, ["field"], "sum(tf)")
            .matches()
            .select(*key_columns)
        )
    shifted_positions_expr = "transform(slice(evidence, 2, size(evidence)), (places, i) -> transform(places, pos -> pos - i - 1))"
    phrase_positions_expr = f"aggregate({shifted_positions_expr}, evidence[0], (so_far, places) -> array_intersect(so_far, places))"
    matches = _build_phrase_matcher(index, searches).matches()
    # Wrap the count in a generator so that filter pushdown does not evaluate it twice.
    occurrence_counts = matches.selectExpr(
        *key_columns, f"explode(array(size({phrase_positions_expr}))) AS n_occurrences"
    )
    return occurrence_counts.filter("n_occurrences > 0")


def _build_field_start_matcher(index: TextIndex, searches: DataFrame) -> Matcher:
    search_slots = explode_slots(searches).selectExpr("*", "place AS pos")
    terms, postings = expand_slots_to_terms(
        index, search_slots.select("slot_text").distinct()
    )
    return _build_context_matcher(
        index,
        search_slots,
        "pos",
        postings.selectExpr("*", "explode(positions) AS pos"),
        terms,
        "count(*)",
    )


def _build_phrase_matcher(index: TextIndex, searches: DataFrame) -> Matcher:
    search_slots = explode_slots(searches).selectExpr(
        "*", "get(slots, place - 1) AS previous"
    )
    terms, postings = expand_slots_to_terms(
        index, search_slots.select("slot_text").distinct()
    )
    matching_postings = skew_join(
        postings, terms, ["term"], "semi", spread_by=index.id_column
    )
    window_clause = f"OVER (PARTITION BY {index.id_column}, field ORDER BY pos)"
    occurrences = (
        repartition_by_key(matching_postings, index.id_column)
        .selectExpr("term", index.id_column, "field", "explode(positions) AS pos")
        .selectExpr(
            "*",
            f"IF(lag(pos) {window_clause} = pos - 1, lag(term) {window_clause}, NULL) AS previous",
        )
    )
    return _build_context_matcher(
        index,
        search_slots.filter("place > 0"),
        "previous",
        occurrences,
        terms,
        "collect_list(pos)",
    )


def _build_context_matcher(
    index: TextIndex,
    search_slots: DataFrame,
    context_column: str,
    occurrences: DataFrame,
    terms: DataFrame,
    evidence_expr: str,
) -> Matcher:
    """Build a field-level matcher that adds ``context_column`` to the join key between slots and occurrences."""
    slot_ids = assign_slot_ids(search_slots, "slot_text", context_column)
    term_matches = skew_join(
        occurrences, terms, ["term"], "inner", spread_by=index.id_column
    )
    slot_postings = skew_join(
        term_matches,
        slot_ids,
        ["slot_text", context_column],
        "inner",
        spread_by=index.id_column,
    )
    return Matcher.gather(
        index, search_slots, slot_ids, slot_postings, ["field"], evidence_expr
    )
