"""Tests for range-partitioned storage of the long table and the postings."""

from itertools import pairwise

import pyarrow.parquet as pq

from larder.nutrition.measurements import build_long
from larder.search import index
from larder.sources import tables
from larder.sources.dump import Dump
from tests.comparison import get_physical_plan

SORT_COLUMNS = ["fdc_id", "row_seq"]


def test_presorted_rows_are_written_in_order_with_one_shuffle(
    spark, small_dir, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(tables, "_ONE_FILE_BYTES", 0)
    dump = Dump.from_parquet(spark, small_dir)
    long_df = build_long(dump, presort=True).filter("fdc_id IS NOT NULL")
    assert (
        get_physical_plan(long_df.orderBy(*SORT_COLUMNS)).count("rangepartitioning")
        == 1
    )

    tables.parquet_sink(long_df, str(tmp_path / "long"), SORT_COLUMNS)
    parts = sorted((tmp_path / "long").glob("part-*"))
    keys = [
        tuple(row.values())
        for part in parts
        for row in pq.read_table(part, columns=SORT_COLUMNS).to_pylist()
    ]
    assert (
        len(parts) > 1
        and len(keys) == dump["food_nutrient"].filter("fdc_id IS NOT NULL").count()
    )
    assert all(prev_key < next_key for prev_key, next_key in pairwise(keys))


def test_postings_merge_and_write_share_one_sort(spark, monkeypatch):
    monkeypatch.setattr(tables, "_ONE_FILE_BYTES", 0)
    corpus = tables.create_small_table(
        spark, id=[2, 1], name=["pea soup, peas", "soup"]
    )
    text_index = index.build_text_index(corpus, "id", ["name"])
    sorted_df = tables.sort_into_ranges(
        index._merge_postings(text_index), index._postings_sort_keys(text_index)
    )
    plan = get_physical_plan(sorted_df)
    assert plan.count("rangepartitioning") == 1 and "HashAggregate" not in plan
    postings = [
        (row.term, row.id, row.tf, row.positions) for row in sorted_df.collect()
    ]
    assert postings == [("pea", 2, 2, [0, 2]), ("soup", 1, 1, [0]), ("soup", 2, 1, [1])]
