"""Tests that batch search matching keeps partitions small and avoids shuffling postings."""

from larder.operators import partitioning
from larder.search import field_weights, matching
from larder.search.index import build_text_index
from larder.search.slots import analyze_searches
from larder.sources.tables import create_small_table
from tests.comparison import get_physical_plan, collect_sorted_rows


def soup_index(spark):
    return build_text_index(
        create_small_table(spark, id=range(400), name=["pea soup", "tea"] * 200),
        "id",
        ["name"],
    )


def test_slots_are_aggregated_in_small_partitions(spark, monkeypatch):
    index = soup_index(spark)
    searches = analyze_searches(create_small_table(spark, query_text=["soup"]))
    monkeypatch.setattr(
        partitioning, "BYTES_PER_TASK", partitioning.stored_bytes(index.postings)
    )
    units = matching.build_matcher(index, searches, ["field"], "sum(tf)").units
    assert len(units.inputFiles()) >= 8
    assert collect_sorted_rows(units, "id") == [(i,) for i in range(0, 400, 2)]


def test_frequent_terms_are_broadcast_joined_to_slots(spark, as_if_large, written_by):
    written_dfs = written_by(matching)
    matching.build_document_matcher(
        soup_index(spark),
        analyze_searches(create_small_table(spark, query_text=["soup"])),
    )
    plan_nodes = get_physical_plan(written_dfs["matched-slots"]).split("\n\n")
    assert any(
        "BroadcastHashJoin" in node and "[term#" in node and "Inner" in node
        for node in plan_nodes[1:]
    )


def test_clicks_are_joined_to_matches_in_fixed_size_partitions(
    spark, monkeypatch, written_by
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 60)
    written_dfs = written_by(field_weights)
    requests = create_small_table(
        spark, request_id=[1, 2], query_text=["soup", "soup"], opened=[0, 2]
    )
    patterns = field_weights._aggregate_match_patterns(
        soup_index(spark), requests, "opened", "request_id = 2"
    )
    assert ", 11), REPARTITION_BY_NUM" in get_physical_plan(
        written_dfs["match-patterns"]
    )
    assert collect_sorted_rows(patterns, "n_matches", "n_training", "n_held_out") == [
        (200, 1, 1)
    ]
