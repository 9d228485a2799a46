"""Tests for stemming, ranking and pagination, using known examples and SQLite full-text search as references."""

import random
import sqlite3
from contextlib import closing
from dataclasses import replace
from itertools import product

import pytest

from larder.functions.stemming import stem
from larder.plans.stores import build_stored_explorer
from larder.schema import SEARCH_FIELDS
from larder.search.index import build_text_index, open_index, save_index, update_index
from larder.search.matching import (
    bm25_rank,
    expand_to_query_texts,
    build_document_matcher,
)
from larder.search.reports import get_click_positions
from larder.search.scoped import match_scoped
from larder.search.slots import analyze_searches, expand_slots_to_terms
from larder.search.suggestions import find_fuzzy_matches
from larder.sources.tables import create_small_table
from tests.comparison import (
    evaluate_expression,
    run_reference_query,
    get_physical_plan,
    collect_sorted_rows,
)

SUFFIXES = """s sses ies ss eed ed ing ated bled izing y ational tional enci anci izer bli alli entli eli ousli ization
    ation ator alism iveness fulness ousness aliti iviti biliti logi icate ative alize iciti ical ful ness al ance ence
    er ic able ible ant ement ment ent sion tion ion ou ism ate iti ous ive ize e ll lled tting""".split()


def build_sqlite_index(columns, rows):
    """Create an in-memory FTS5 table ``t`` with Porter stemming. The first value of each row is its ID."""
    connection = sqlite3.connect(":memory:")
    connection.execute(
        f"CREATE VIRTUAL TABLE t USING fts5({', '.join(columns)}, tokenize='porter')"
    )
    connection.executemany(
        f"INSERT INTO t(rowid, {', '.join(columns)}) VALUES (?{', ?' * len(columns)})",
        rows,
    )
    return closing(connection)


@pytest.fixture(scope="module")
def explorer(spark, small_dir):
    return build_stored_explorer(spark, small_dir, matrix=True, index=True)


def test_stems_match_known_examples(spark):
    cases = {
        "tomatoes": "tomato",
        "strawberry": "strawberri",
        "running": "run",
        "as": "as",
        "és": "é",
        "sky": "sky",
    }
    cases |= {
        "a" * 63 + "s": "a" * 63,
        "a" * 64 + "s": "a" * 64 + "s",
        "ies": "i",
        "feed": "feed",
        "agreed": "agre",
    }
    assert evaluate_expression(spark, stem("x"), list(cases)) == list(cases.values())


def test_stems_match_sqlite(spark):
    rng = random.Random(0)
    prefixes = {
        "".join(rng.choices("aeiouybcdlstwxz1", k=rng.randint(1, 6)))
        for _ in range(400)
    }
    endings = ["", "", *SUFFIXES[:7]]
    words = {
        prefix + suffix + rng.choice(endings)
        for prefix in sorted(prefixes)
        for suffix in SUFFIXES
    }
    # Stemmers disagree on whether "yy" is a double consonant; according to Porter's paper it never is.
    words = sorted(word for word in words if "yy" not in word)
    with build_sqlite_index(["word"], enumerate(words)) as connection:
        connection.execute("CREATE VIRTUAL TABLE stems USING fts5vocab(t, instance)")
        expected = [
            term
            for (term,) in connection.execute("SELECT term FROM stems ORDER BY doc")
        ]
    assert evaluate_expression(spark, stem("x"), words) == expected


@pytest.mark.parametrize(
    "text",
    [
        "chicken soup",
        "straw",
        "tomatoes",
        "CRÈME",
        "s",
        "salt salt",
        "straw jam",
        "runni",
    ],
)
def test_ranks_match_sqlite(explorer, small_dir, text):
    profiles = (
        run_reference_query("food_profiles", small_dir)
        .select(["fdc_id", *SEARCH_FIELDS])
        .to_pylist()
    )
    with build_sqlite_index(
        SEARCH_FIELDS, (tuple(profile.values()) for profile in profiles)
    ) as connection:
        expected = dict(
            connection.execute("SELECT rowid, rank FROM t(?)", [f"{text}*"])
        )
    actual = explorer.search(text, limit=len(profiles)).collect()
    assert {row.fdc_id: row.rank for row in actual} == pytest.approx(
        expected, rel=1e-12
    )
    assert actual == sorted(actual, key=lambda row: (row.rank, row.fdc_id))


@pytest.mark.parametrize("text", [None, "", " \t", "%*'\""])
def test_search_without_tokens_returns_empty_page(explorer, text):
    page = explorer.search(text)
    assert page.isEmpty()
    assert page.columns == [
        "fdc_id",
        "description",
        "brand_owner",
        "brand_name",
        "food_category",
        "rank",
    ]


def test_paginated_results_match_bulk_ranking(explorer):
    ranking = [
        fdc_id
        for _, fdc_id in collect_sorted_rows(
            explorer.search_all(["s"], limit=60), "position", "fdc_id"
        )
    ]
    paginated_rows = (
        explorer.search("s", limit=30).collect()
        + explorer.cards_for(" S!", page_no=2).collect()
    )
    assert len(ranking) == 60
    assert [row.fdc_id for row in paginated_rows] == ranking


def test_small_batch_pushes_down_term_filter(spark, explorer):
    _, postings = expand_slots_to_terms(
        explorer.index, create_small_table(spark, slot_text=["chicken", "straw*"])
    )
    assert "In(term, [" in get_physical_plan(postings)
    assert set(collect_sorted_rows(postings, "term")) == {
        ("chicken",),
        ("straw",),
        ("strawberri",),
    }


def test_lookup_many_returns_key_nutrients_by_id(explorer, small_dir):
    foods = (
        run_reference_query("key_nutrient_matrix", small_dir)
        .sort_by("fdc_id")
        .to_pylist()[:3]
    )
    actual_df = explorer.lookup_many([-1, *(food["fdc_id"] for food in foods)])
    assert collect_sorted_rows(actual_df, "fdc_id", "sodium_mg") == [
        (food["fdc_id"], food["sodium_mg"]) for food in foods
    ]
    assert (
        explorer.lookup_many([]).isEmpty()
        and explorer.lookup_many([]).columns == actual_df.columns
    )


def varied_index(spark):
    """Build an index over documents of varying length, a third of which are identical."""
    rng = random.Random(0)
    words = "soup salt sugar tea rice corn".split()
    texts = [
        " ".join(rng.choices(words, k=rng.randint(1, 4)) + ["x"] * rng.randint(0, 40))
        for _ in range(4000)
    ]
    return build_text_index(
        create_small_table(spark, id=range(6000), text=texts + ["soup soup"] * 2000),
        "id",
        ["text"],
    )


def test_click_positions_match_sorted_ranking(spark, as_if_large):
    index = varied_index(spark)
    clicks = spark.range(300).selectExpr(
        "id AS request_id", "'soup' AS query_text", "id * id % 6100 AS opened"
    )
    ranking = [
        doc_id
        for _, doc_id in collect_sorted_rows(
            bm25_rank(build_document_matcher(index, analyze_searches(clicks))),
            "rank",
            "id",
        )
    ]
    for clicked_id, n_matches, position in collect_sorted_rows(
        get_click_positions(index, clicks, "opened"), "opened", "n_matches", "position"
    ):
        assert (n_matches, position) == (
            len(ranking),
            ranking.index(clicked_id) + 1 if clicked_id in ranking else None,
        )


def test_scoped_matching_agrees_with_brute_force_scan(spark):
    rng = random.Random(0)
    words = ["b", "bc", "d"]
    documents = [rng.choices([*words, "x"], k=rng.randint(0, 40)) for _ in range(60)]
    queries = sorted(
        {" ".join(rng.choices(words, k=rng.randint(1, 7))) for _ in range(150)}
    )
    index = build_text_index(
        create_small_table(spark, id=range(60), text=map(" ".join, documents)),
        "id",
        ["text"],
    )
    searches = analyze_searches(create_small_table(spark, query_text=queries))
    term_matches = []
    phrase_matches = []
    start_matches = []
    for query, (i, document) in product(queries, enumerate(documents)):
        *exact_terms, prefix = query.split()
        prefix_positions = [
            p for p, word in enumerate(document) if word.startswith(prefix)
        ]
        phrase_starts = [
            p - len(exact_terms)
            for p in prefix_positions
            if p >= len(exact_terms)
            and document[p - len(exact_terms) : p] == exact_terms
        ]
        term_matches += [(query, i, "text")] * bool(
            prefix_positions and set(exact_terms) <= set(document)
        )
        phrase_matches += [(query, i, "text", len(phrase_starts))] * bool(
            phrase_starts and exact_terms
        )
        start_matches += [(query, i, "text")] * (0 in phrase_starts)
    for options, expected in [
        ({}, term_matches),
        ({"phrase": True}, phrase_matches),
        ({"at_start": True}, start_matches),
    ]:
        assert (
            collect_sorted_rows(
                expand_to_query_texts(
                    match_scoped(index, searches, **options), searches
                )
            )
            == expected
        )


def test_interrupted_index_update_is_not_visible_to_readers(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    index_dir = str(tmp_path)
    changed_ids = create_small_table(spark, id=[1])
    save_index(
        build_text_index(
            create_small_table(spark, id=[1, 2], text=["old", "jam"]), "id", ["text"]
        ),
        index_dir,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("larder.search.index._publish", raise_interrupted)
        update_index(
            index_dir, changed_ids, create_small_table(spark, id=[1], text=["lost"])
        )
    assert collect_sorted_rows(open_index(spark, index_dir).postings, "term") == [
        ("jam",),
        ("old",),
    ]
    update_index(
        index_dir, changed_ids, create_small_table(spark, id=[1], text=["new"])
    )
    assert collect_sorted_rows(open_index(spark, index_dir).postings, "term") == [
        ("jam",),
        ("new",),
    ]


def test_fuzzy_matching_has_full_recall_at_any_word_length(spark):
    rng = random.Random(0)

    def add_typos(word):
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(word))
            word = (
                word[:position]
                + rng.choice(["", "a", "é"])
                + word[position + rng.randint(0, 1) :]
            )
        return word

    tokens = sorted(
        {
            "".join(
                rng.choices("abé", k=rng.choice([4, 6, 22, 23, 24, 25, 26, 27, 90]))
            )
            for _ in range(250)
        }
    )
    words = create_small_table(
        spark, word=sorted({add_typos(token) for token in tokens})
    )
    vocabulary = create_small_table(spark, token=tokens)
    all_pairs_df = words.join(vocabulary).selectExpr(
        "*", "levenshtein(word, token) AS distance"
    )
    actual_df = find_fuzzy_matches(words, vocabulary).distinct()
    assert collect_sorted_rows(
        actual_df, "word", "token", "distance"
    ) == collect_sorted_rows(all_pairs_df.filter("distance <= 2"))
