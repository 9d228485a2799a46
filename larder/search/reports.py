"""Reports on a log of search requests: hit counts, facets, filtered rankings and ranking quality."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from larder.functions.sql import case_when, literal, aliased_columns
from larder.functions.text import normalize_and_collapse_spaces
from larder.operators.columns import derive_columns
from larder.operators.joins import skew_join
from larder.operators.ranking import with_position
from larder.search.index import TextIndex
from larder.search.matching import (
    Matcher,
    bm25_rank,
    match_terms,
    expand_to_query_texts,
    build_document_matcher,
)
from larder.search.paging import PAGE_SIZE, best_matches
from larder.search.slots import analyze_searches
from larder.workspace import materialize


def count_matches(index: TextIndex, requests: DataFrame) -> DataFrame:
    """Count requests, slots, matches and pages per query text, including zero-result queries."""
    searches = analyze_searches(requests)
    match_counts = (
        match_terms(build_document_matcher(index, searches))
        .groupBy("search")
        .agg(*aliased_columns(n_matches="count(*)"))
    )
    request_counts = requests.groupBy("query_text").agg(
        *aliased_columns(n_requests="count(DISTINCT request_id)")
    )
    query_stats = (
        searches.join(request_counts, "query_text")
        .join(match_counts, "search", "left")
        .fillna(0, ["n_matches"])
    )
    return query_stats.selectExpr(
        "query_text",
        "n_requests",
        "size(slots) AS n_slots",
        "n_matches",
        f"(n_matches + {PAGE_SIZE - 1}) div {PAGE_SIZE} AS n_pages",
    )


def count_facets(
    index: TextIndex, requests: DataFrame, facets: Sequence[str]
) -> DataFrame:
    """Count matches per query text and facet value. ``facets`` must be columns of ``index.documents``."""
    searches = analyze_searches(requests)
    matcher = build_document_matcher(index, searches).among(
        index.documents.select(index.id_column, *facets)
    )
    combination_counts = (
        matcher.matches().groupBy("search", *facets).agg(*aliased_columns(n="count(*)"))
    )
    stack_args = ", ".join(f"{literal(facet)}, {facet}" for facet in facets)
    unpivoted = combination_counts.selectExpr(
        "search", f"stack({len(facets)}, {stack_args}) AS (facet, facet_value)", "n"
    )
    return expand_to_query_texts(
        unpivoted.groupBy("search", "facet", "facet_value").agg(
            *aliased_columns(n_documents="sum(n)")
        ),
        searches,
    )


def get_top_filtered_matches(
    index: TextIndex,
    requests: DataFrame,
    allowed_documents: DataFrame,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Return the top matches per query text among ``allowed_documents``, including that table's columns.

    The filter is applied before matching, but ranks still use the statistics of the whole index.
    """
    searches = analyze_searches(requests)
    id_column = index.id_column
    matcher = build_document_matcher(index, searches).among(
        allowed_documents.select(id_column)
    )
    hits = expand_to_query_texts(
        best_matches(matcher, limit).select("search", "position", id_column, "rank"),
        searches,
    )
    return skew_join(
        materialize(hits, "hits"),
        allowed_documents,
        [id_column],
        "inner",
        spread_by="query_text",
    )


def get_click_positions(
    index: TextIndex, requests: DataFrame, opened_column: str
) -> DataFrame:
    """For each request with a click, return the clicked document's position in the search's full ranking."""
    clicked_requests = (
        requests.select("request_id", "query_text", opened_column).dropna().distinct()
    )
    searches = analyze_searches(clicked_requests)
    clicks = skew_join(
        clicked_requests,
        searches.drop("slots"),
        ["query_text"],
        "inner",
        spread_by="request_id",
    )
    clicks = materialize(
        clicks.selectExpr("*", f"{opened_column} AS clicked_id"), "clicks"
    )
    distinct_clicks = clicks.select("search", "clicked_id").distinct()
    match_counts, positions = _compute_click_ranks(
        build_document_matcher(index, searches), distinct_clicks
    )
    joined = skew_join(clicks, match_counts, ["search"], "left", spread_by="request_id")
    joined = skew_join(
        joined, positions, ["search", "clicked_id"], "left", spread_by="request_id"
    )
    metric_exprs = (
        "coalesce(n_matches, 0) AS n_matches",
        "position",
        "coalesce(1 / position, 0) AS reciprocal_rank",
    )
    return joined.selectExpr(*clicked_requests.columns, *metric_exprs)


def count_query_rewrites(requests: DataFrame, opened_column: str) -> DataFrame:
    """Count how often a query with no click was directly followed by a different one, and how often that got a click."""
    normalized = requests.selectExpr(
        "session_id",
        "requested_at",
        "request_id",
        f"{normalize_and_collapse_spaces('query_text')} AS search_key",
        f"{opened_column} IS NOT NULL AS opened",
    )
    # Pair consecutive requests with a self-join on position, since a crawler's session can be arbitrarily large.
    session_requests = normalized.filter(
        "session_id IS NOT NULL AND search_key <> ''"
    ).distinct()
    ordered = with_position(
        session_requests, ["session_id"], ["requested_at", "request_id"]
    )
    unclicked_requests = ordered.filter("NOT opened").selectExpr(
        "session_id", "position + 1 AS position", "search_key AS from_key"
    )
    transitions = ordered.withColumnRenamed("search_key", "to_key").join(
        unclicked_requests, ["session_id", "position"]
    )
    aggregates = aliased_columns(n_rewrites="count(*)", n_opened="count_if(opened)")
    return (
        transitions.filter("from_key <> to_key")
        .groupBy("from_key", "to_key")
        .agg(*aggregates)
    )


def _compute_click_ranks(
    matcher: Matcher, clicks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_matches`` per search, and the ``position`` of each (search, clicked_id) that is a match.

    A position is the number of better matches plus one, so matches are counted rather than sorted.
    Matches above a search's best click share one bucket, as do those below its worst; the rest are
    counted per rank. Only ties within the range of clicked IDs at their rank keep individual rows.
    """
    id_column = matcher.index.id_column
    rank_key = ["search", "rank"]
    candidate_pairs = skew_join(
        clicks.toDF("search", id_column),
        matcher.units,
        [id_column],
        "inner",
        spread_by="search",
    )
    candidate_pairs = skew_join(
        candidate_pairs, matcher.searches, ["search"], "inner", spread_by=id_column
    )
    id_bounds = aliased_columns(
        first_id=f"min({id_column})", last_id=f"max({id_column})"
    )
    clicked_ranks = materialize(
        bm25_rank(matcher, candidate_pairs).groupBy(rank_key).agg(*id_bounds),
        "clicked-ranks",
    )

    rank_bounds = clicked_ranks.groupBy("search").agg(
        *aliased_columns(best="min(rank)", worst="max(rank)")
    )
    matcher_with_bounds = replace(
        matcher, searches=matcher.searches.join(rank_bounds, "search", "left")
    )
    matches = bm25_rank(matcher_with_bounds, kept=["best", "worst"])
    bucketed = derive_columns(
        matches,
        rank=case_when(
            {"rank < best": "double('-inf')", "rank <= worst": "rank"}, "double('inf')"
        ),
    )
    tied_id_expr = f"IF({id_column} BETWEEN first_id AND last_id, {id_column}, NULL)"
    bucket_counts = materialize(
        skew_join(bucketed, clicked_ranks, rank_key, "left", spread_by=id_column)
        .groupBy(*rank_key, *aliased_columns(clicked_id=tied_id_expr))
        .agg(
            *aliased_columns(
                n="count(*)", n_lower_ids=f"count_if({id_column} < first_id)"
            )
        ),
        "match-counts",
    )

    rank_counts = bucket_counts.groupBy(rank_key).agg(
        *aliased_columns(n="sum(n)", n_lower_ids="sum(n_lower_ids)")
    )
    rank_offsets = rank_counts.selectExpr(
        *rank_key,
        "sum(n) OVER (PARTITION BY search ORDER BY rank) - n + n_lower_ids AS n_ahead",
    )
    ties = with_position(
        bucket_counts.filter("clicked_id IS NOT NULL"), rank_key, ["clicked_id"]
    )
    positions = ties.join(rank_offsets, rank_key).selectExpr(
        "search", "clicked_id", "n_ahead + position AS position"
    )
    return (
        bucket_counts.groupBy("search").agg(*aliased_columns(n_matches="sum(n)")),
        positions,
    )
