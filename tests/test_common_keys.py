"""Tests for skew-aware joins that avoid shuffling rows with hot keys."""

import pytest

from larder.operators import joins
from larder.search.index import build_text_index
from larder.sources.tables import create_small_table
from tests.comparison import get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("n_common", [0, 3, 1000])
def test_hot_key_join_matches_regular_join(
    spark, as_if_large, monkeypatch, how, n_common
):
    monkeypatch.setattr(joins, "MAX_COMMON_ROWS", n_common)
    skewed_df = spark.range(5000).selectExpr(
        "id", "nullif(IF(id % 3 = 0, id % 200, id % 4), 1) AS key"
    )
    lookup_df = spark.range(300).selectExpr("nullif(id div 2, 2) AS key", "id AS value")
    assert collect_sorted_rows(
        joins.hot_key_broadcast_join(skewed_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


def test_stem_lookup_uses_broadcast_join_for_frequent_words(spark, as_if_large):
    corpus = create_small_table(
        spark, id=range(1000), name=[f"peas {i}" for i in range(1000)]
    )
    postings = build_text_index(corpus, "id", ["name"]).postings
    assert "BroadcastHashJoin Inner" in get_physical_plan(postings)
    assert collect_sorted_rows(postings, "id", "term") == sorted(
        (i, term) for i in range(1000) for term in ("pea", str(i))
    )
