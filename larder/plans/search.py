"""Queries that index the food profiles, run the logged searches and analyse the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from larder.analytics.rankings import browse
from larder.functions.sql import aliased_columns
from larder.jobs import search_index
from larder.nutrition.profiles import (
    food_profiles,
    get_profile_attributes,
    get_profile_texts,
)
from larder.plans.stores import build_stored_explorer
from larder.schema import SEARCH_FIELDS
from larder.search import field_weights, index, matching, paging, reports, suggestions
from larder.search.scoped import match_scoped
from larder.search.slots import analyze_searches
from larder.sources.dump import Dump
from larder.sources.tables import read_table, create_small_table

SAMPLE_SEARCHES = ("chicken soup", "whey isolate", "tomato", "straw")
DOCUMENT_SEARCHES = ("that thin", "lying", "RACIÓN", "einer der", "entre elle", "the")


def tokenize_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token in the six searchable profile fields, with its position."""
    return index.tokenize_corpus(
        get_profile_texts(Dump.from_parquet(spark, data_dir)), "fdc_id", SEARCH_FIELDS
    )


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct token with its stem, occurrence count and document frequency."""
    return _build_vocabulary(spark, data_dir).selectExpr(
        "token", "term", "occurrences", "n_documents AS n_foods"
    )


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full-text index of the profiles and return its postings."""
    return build_stored_explorer(spark, data_dir, index=True).index.postings


def search_scores(
    spark: SparkSession, data_dir: str, query_texts: Sequence[str] = SAMPLE_SEARCHES
) -> DataFrame:
    """Return every food that matches one of the queries, with its BM25 rank."""
    searches = analyze_searches(create_small_table(spark, query_text=query_texts))
    scored = matching.bm25_rank(
        matching.build_document_matcher(_build_profile_index(spark, data_dir), searches)
    )
    return matching.expand_to_query_texts(scored.drop("doc_length"), searches)


def search_one_text(
    spark: SparkSession, data_dir: str, text: str = SAMPLE_SEARCHES[0], page_no: int = 1
) -> DataFrame:
    """Return one page of result cards via the interactive path, which reads only the query's postings."""
    return build_stored_explorer(spark, data_dir, matrix=True, index=True).cards_for(
        text, page_no
    )


def search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked page of 30 foods for each logged query and page number."""
    return build_stored_explorer(spark, data_dir, index=True).pages(
        _read_search_requests(spark, data_dir)
    )


def search_result_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested page as result cards with a caption and key nutrients."""
    return build_stored_explorer(spark, data_dir, matrix=True, index=True).cards(
        _read_search_requests(spark, data_dir)
    )


def search_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits and pages for each logged query, which exposes zero-result searches."""
    return reports.count_matches(
        _build_profile_index(spark, data_dir), _read_search_requests(spark, data_dir)
    )


def search_in_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foods that match each logged query within the description or ingredients field."""
    searches = analyze_searches(_read_search_requests(spark, data_dir))
    matches = match_scoped(
        _build_profile_index(spark, data_dir),
        searches,
        fields=["description", "ingredients"],
    )
    return matching.expand_to_query_texts(
        matches.select("search", "field", "fdc_id"), searches
    )


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foods that match each logged multi-word query as a phrase."""
    searches = analyze_searches(_read_search_requests(spark, data_dir)).filter(
        "size(slots) > 1"
    )
    field_matches = match_scoped(
        _build_profile_index(spark, data_dir), searches, phrase=True
    )
    aggregations = aliased_columns(
        n_occurrences="sum(n_occurrences)", n_fields="int(count(*))"
    )
    return matching.expand_to_query_texts(
        field_matches.groupBy("search", "fdc_id").agg(*aggregations), searches
    )


def search_field_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foods and fields where each logged query matches at the start of the field."""
    searches = analyze_searches(_read_search_requests(spark, data_dir))
    matches = match_scoped(
        _build_profile_index(spark, data_dir), searches, at_start=True
    )
    return matching.expand_to_query_texts(matches, searches)


def search_with_filters(
    spark: SparkSession,
    data_dir: str,
    types: Sequence[str] = ("Branded", "Foundation"),
    min_protein: float = 10.0,
) -> DataFrame:
    """Return the top 30 foods for each logged query, filtered by food type and minimum protein."""
    profiles = food_profiles(Dump.from_parquet(spark, data_dir)).rows
    filtered_foods = browse(profiles, types, min_protein).select(
        "fdc_id", "description", "data_type_norm", "protein_g"
    )
    profile_index = index.prepare_index_for_reuse(
        search_index.index_profiles(profiles, ())
    )
    hits = reports.get_top_filtered_matches(
        profile_index, _read_search_requests(spark, data_dir), filtered_foods
    )
    return hits.select("query_text", "position", *filtered_foods.columns, "rank")


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits for each logged query by food type and by category."""
    facets = ("data_type_norm", "food_category")
    counts = reports.count_facets(
        _build_profile_index(spark, data_dir, facets),
        _read_search_requests(spark, data_dir),
        facets,
    )
    return counts.withColumnRenamed("n_documents", "n_foods")


def prefix_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five description words by document frequency for each prefix of up to 12 characters."""
    descriptions = get_profile_attributes(
        Dump.from_parquet(spark, data_dir), "description"
    )
    vocabulary = index.count_tokens(
        index.tokenize_corpus(descriptions, "fdc_id", ["description"]), "fdc_id"
    )
    return suggestions.build_prefix_suggestions(vocabulary).withColumnRenamed(
        "n_documents", "n_foods"
    )


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest indexed word for each query word that has no match in the index."""
    return suggestions.build_spelling_suggestions(
        _build_vocabulary(spark, data_dir), _read_search_requests(spark, data_dir)
    )


def opened_result_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clicked food's position in the search results, as a measure of ranking quality."""
    return reports.get_click_positions(
        _build_profile_index(spark, data_dir),
        _read_search_requests(spark, data_dir),
        "selected_fdc_id",
    )


def search_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count query rewrites after unsuccessful searches, as candidates for synonyms and corrections."""
    return reports.count_query_rewrites(
        _read_search_requests(spark, data_dir), "selected_fdc_id"
    )


def learn_field_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn weights for the six fields from clicks and report their loss on a 20% holdout set."""
    return field_weights.learn_field_weights(
        _build_profile_index(spark, data_dir),
        _read_search_requests(spark, data_dir),
        "selected_fdc_id",
        held_out="pmod(hash(request_id), 5) = 0",
    )


def search_documents(
    spark: SparkSession, data_dir: str, query_texts: Sequence[str] = DOCUMENT_SEARCHES
) -> DataFrame:
    """Apply the same indexing and ranking to the ``documents`` table and return the top 50 hits per query."""
    document_index = index.build_text_index(
        read_table(spark, data_dir, "documents"), "doc_id", ["text"]
    )
    hits = paging.top_matches(
        document_index, create_small_table(spark, query_text=query_texts)
    )
    return hits.select("query_text", "position", "doc_id", "doc_length", "rank")


def _read_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_request")


def _build_profile_index(
    spark: SparkSession, data_dir: str, display_columns: tuple[str, ...] = ()
) -> index.TextIndex:
    return index.prepare_index_for_reuse(
        search_index.index_profiles(
            get_profile_texts(Dump.from_parquet(spark, data_dir)), display_columns
        )
    )


def _build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return index.stem_vocabulary(
        index.count_tokens(tokenize_profiles(spark, data_dir), "fdc_id")
    )
