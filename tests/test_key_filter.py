"""Tests that reading a patched table does not shuffle its unchanged rows."""

import pytest

from larder.operators import joins
from larder.sources.keyed_table import KeyedTable
from tests.comparison import collect_sorted_rows


@pytest.mark.parametrize("filter_rows", [1, 2**19])
def test_anti_join_keys_matches_plain_anti_join(
    spark, as_if_large, monkeypatch, filter_rows
):
    monkeypatch.setattr(joins, "KEY_FILTER_ROWS", filter_rows)
    df = spark.range(2000).selectExpr(
        "nullif(id % 200, 3) AS a", "nullif(string(id % 3), '0') AS b", "id"
    )
    keys_df = df.filter("id % 600 < 90").select("a", "b")
    assert collect_sorted_rows(
        joins.anti_join_keys(df, keys_df, ["a", "b"])
    ) == collect_sorted_rows(df.join(keys_df, ["a", "b"], "anti"))


def test_only_patched_rows_are_joined_with_patch(
    spark, as_if_large, tmp_path, monkeypatch
):
    table = KeyedTable.create(
        spark.range(2000).selectExpr("id", "0 AS version"), str(tmp_path / "t"), ["id"]
    )
    table.replace(spark.range(20).selectExpr("id", "1 AS version"))
    join_input_counts = []
    original_skew_join = joins.skew_join

    def spy_skew_join(df, *args, **kwargs):
        join_input_counts.append(df.count())
        return original_skew_join(df, *args, **kwargs)

    monkeypatch.setattr(joins, "skew_join", spy_skew_join)
    assert collect_sorted_rows(table.read()) == [(n, int(n < 20)) for n in range(2000)]
    assert join_input_counts == [20]
