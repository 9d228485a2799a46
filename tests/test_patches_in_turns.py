"""Tests for sorting a large patch in batches, one key range at a time."""

from larder.sources.keyed_table import KeyedTable
from tests.comparison import collect_sorted_rows


def test_batched_patch_upserts_and_deletes_rows(spark, tmp_path):
    table = KeyedTable.create(
        spark.range(200).selectExpr("id", "'old' AS age"), str(tmp_path / "t"), ["id"]
    )
    table.replace(
        spark.range(100).selectExpr("id", "'new' AS age"),
        clear=spark.range(150),
        turns=3,
    )
    assert len(list((tmp_path / "t" / "_layers").rglob("part-*"))) == 3
    assert collect_sorted_rows(table.read()) == [(n, "new") for n in range(100)] + [
        (n, "old") for n in range(150, 200)
    ]
