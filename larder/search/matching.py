"""Batch matching and scoring of searches in a single pass over the postings.

Joining every search to the postings of each of its words would duplicate the long posting lists of
common words once per search. Instead:

1. query texts with the same slots are deduplicated, and each distinct slot is looked up once;
2. the slots that each document matches are aggregated into a map;
3. each search is joined to documents on its rarest slot, and the other slots are checked in the map.

Matches are never shuffled here, so they stay partitioned by document and popular searches cause no skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from larder.functions.sql import case_when, aliased_columns
from larder.operators.columns import derive_columns
from larder.operators.joins import broadcast_if_small, hot_key_broadcast_join, skew_join
from larder.operators.partitioning import small_splits, repartition_by_key
from larder.search import bm25
from larder.search.index import TOKEN_EXPANSION_FACTOR, TextIndex
from larder.search.slots import assign_slot_ids, explode_slots, expand_slots_to_terms
from larder.session import aggregating_in_order
from larder.workspace import materialize

# Nearly all searches have at most this many words.
_SHORT_SEARCH_MAX_SLOTS = 4
# A term matches its exact slot and at most one slot for each of its prefixes.
_SLOTS_PER_TERM = 8


@dataclass(frozen=True)
class Matcher:
    """A batch of searches prepared for matching against an index.

    units:    one row per document or document field, with ``found``, a map from matched slots to evidence
    searches: one row per search, with its slots, each slot's matching unit count (``reach``) and
              ``idf``, and the two rarest slots, ``anchor`` and ``runner_up``
    """

    index: TextIndex
    units: DataFrame
    searches: DataFrame

    @classmethod
    def gather(
        cls,
        index: TextIndex,
        search_slots: DataFrame,
        slot_ids: DataFrame,
        slot_postings: DataFrame,
        unit_columns: Sequence[str],
        evidence: str,
    ) -> "Matcher":
        """Build ``units`` and ``searches`` from the exploded slots, their IDs and their matching postings."""
        unit_key = [index.id_column, *unit_columns]
        slot_maps = (
            repartition_by_key(slot_postings, index.id_column, TOKEN_EXPANSION_FACTOR)
            .groupBy(*unit_key, "slot")
            .agg(*aliased_columns(evidence=evidence))
            .sortWithinPartitions(*unit_key)
            .groupBy(*unit_key)
            .agg(
                *aliased_columns(
                    found="map_from_entries(collect_list(struct(slot, evidence)))"
                )
            )
        )
        with small_splits(slot_postings.sparkSession), aggregating_in_order(
            slot_postings.sparkSession
        ):
            units = materialize(slot_maps, "matched-slots")
        unit_counts = (
            units.selectExpr("explode(map_keys(found)) AS slot")
            .groupBy("slot")
            .agg(*aliased_columns(n_units="count(*)"))
        )
        slot_key = slot_ids.drop("slot").columns
        searches = (
            skew_join(
                search_slots,
                slot_ids.join(unit_counts, "slot", "left"),
                slot_key,
                "inner",
                spread_by="search",
            )
            .groupBy("search")
            .agg(
                *aliased_columns(
                    parts="sort_array(collect_set(struct(place, slot, coalesce(n_units, 0) AS n_units)))"
                )
            )
            .selectExpr("search", "parts.slot AS slots", "parts.n_units AS reach")
            .filter("array_min(reach) > 0")
            .selectExpr("*", "sort_array(arrays_zip(reach, slots)).slots AS by_rarity")
            .selectExpr(
                "*",
                "by_rarity[0] AS anchor",
                "by_rarity[least(1, size(slots) - 1)] AS runner_up",
            )
            .selectExpr(
                "* EXCEPT (by_rarity)",
                f"transform(reach, n -> {bm25.idf('n', index.n_documents)}) AS idf",
            )
        )
        return cls(index, units, materialize(searches, "search-plans"))

    def among(self, documents: DataFrame) -> "Matcher":
        """Return a matcher restricted to ``documents``, whose columns are included in its matches."""
        return replace(
            self,
            units=self.units.join(broadcast_if_small(documents), self.index.id_column),
        )

    def matches(self) -> DataFrame:
        """Return one row per search and unit that matches all its slots, with each slot's ``evidence``."""
        units_by_anchor = self.units.selectExpr(
            "*", "explode(map_keys(found)) AS anchor"
        )
        return self.completed(
            skew_join(
                units_by_anchor,
                self.searches,
                ["anchor"],
                "inner",
                spread_by=self.index.id_column,
            )
        )

    def completed(self, candidate_pairs: DataFrame) -> DataFrame:
        """Filter candidate (unit, search) pairs to those that match all slots, as in ``matches``."""
        # Higher-order array functions have no codegen, and Spark would copy the whole map into them for
        # every pair. Unroll the lookups for short searches, and keep the map only for long ones.
        lookups = [f"found[slots[{i}]]" for i in range(_SHORT_SEARCH_MAX_SLOTS)]
        unrolled_lookup_expr = case_when(
            {
                f"size(slots) = {n}": f"array({', '.join(lookups[:n])})"
                for n in range(1, _SHORT_SEARCH_MAX_SLOTS + 1)
            }
        )
        candidates = derive_columns(
            candidate_pairs.filter(
                "runner_up = anchor OR found[runner_up] IS NOT NULL"
            ),
            looked_up=unrolled_lookup_expr,
            found=f"IF(size(slots) > {_SHORT_SEARCH_MAX_SLOTS}, found, NULL)",
        )
        evidence_expr = "coalesce(looked_up, transform(slots, slot -> found[slot]))"
        full_match_expr = f"filter(array({evidence_expr}), parts -> forall(parts, part -> part IS NOT NULL))"
        return candidates.selectExpr(
            "* EXCEPT (found, looked_up)", f"explode({full_match_expr}) AS evidence"
        )


def build_matcher(
    index: TextIndex, searches: DataFrame, unit_columns: Sequence[str], evidence: str
) -> Matcher:
    """Build a matcher from ``analyze_searches`` output. ``evidence`` aggregates postings per slot and unit."""
    search_slots = explode_slots(searches)
    slot_ids = assign_slot_ids(search_slots, "slot_text")
    terms, postings = expand_slots_to_terms(index, slot_ids)
    slot_postings = hot_key_broadcast_join(
        postings, terms, ["term"], "inner", rows_per_key=_SLOTS_PER_TERM
    )
    return Matcher.gather(
        index, search_slots, slot_ids, slot_postings, unit_columns, evidence
    )


def build_document_matcher(index: TextIndex, searches: DataFrame) -> Matcher:
    """Build a document-level matcher whose evidence is the weighted term frequency across all fields."""
    return build_matcher(
        index, searches, ["doc_length"], f"sum({bm25.weighted_tf(index.field_weights)})"
    )


def match_terms(matcher: Matcher) -> DataFrame:
    """Return (search, id) for every document that matches all slots, in any combination of fields."""
    return matcher.matches().select("search", matcher.index.id_column)


def bm25_rank(
    matcher: Matcher, candidate_pairs: DataFrame | None = None, kept: Sequence[str] = ()
) -> DataFrame:
    """Return (search, id, doc_length, rank) and the ``kept`` columns per match, within ``candidate_pairs`` if given."""
    index = matcher.index
    matches = (
        matcher.matches()
        if candidate_pairs is None
        else matcher.completed(candidate_pairs)
    )
    score_expr = bm25.slot_score("weight", "tf", "doc_length", index.mean_length)
    rank_expr = bm25.rank(f"zip_with(idf, evidence, (weight, tf) -> {score_expr})")
    return matches.selectExpr(
        "search", index.id_column, "doc_length", f"{rank_expr} AS rank", *kept
    )


def expand_to_query_texts(results: DataFrame, searches: DataFrame) -> DataFrame:
    """Repeat each search's result rows for every ``query_text`` that normalizes to that search."""
    result_columns = [name for name in results.columns if name != "search"]
    query_texts = searches.select("search", "query_text")
    return skew_join(results, query_texts, ["search"], "inner", spread_by="*").select(
        "query_text", *result_columns
    )
