"""Tests that stages with one row per token scale their partition count with input size."""

from larder.operators import partitioning
from larder.search import index
from larder.sources.tables import create_small_table
from tests.comparison import collect_sorted_rows


def soups(spark):
    return create_small_table(spark, id=range(400), name=["pea soup, pea"] * 400)


def test_token_counting_uses_small_partitions(spark, monkeypatch):
    corpus_df = soups(spark)
    monkeypatch.setattr(
        partitioning, "BYTES_PER_TASK", partitioning.stored_bytes(corpus_df) // 2
    )
    tokens_df = index.tokenize_corpus(corpus_df, "id", ["name"])
    assert tokens_df.rdd.getNumPartitions() == 16
    assert collect_sorted_rows(index.count_tokens(tokens_df, "id")) == [
        ("pea", 800, 400),
        ("soup", 400, 400),
    ]


def test_postings_are_sorted_in_fixed_size_range_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(index, "ROWS_PER_TASK", 100)
    postings_df = index._merge_postings(
        index.build_text_index(soups(spark), "id", ["name"])
    )
    assert postings_df.rdd.getNumPartitions() == 13
    assert {(row.term, row.field, *row.positions) for row in postings_df.collect()} == {
        ("pea", "name", 0, 2),
        ("soup", "name", 1),
    }
