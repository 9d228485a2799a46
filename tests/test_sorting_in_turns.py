"""Tests for sorting a table in batches, one key range at a time."""

from itertools import chain

import pyarrow.parquet as pq
import pytest

from larder.sources.tables import parquet_sink


@pytest.mark.parametrize(
    ("key", "n_files"), [("nullif(id % 100, 7)", 4), ("5L", 1), ("bigint(NULL)", 1)]
)
def test_batched_sort_writes_each_row_once_in_disjoint_ranges(
    spark, tmp_path, key, n_files
):
    df = spark.range(1000).selectExpr(f"{key} AS key", "id")
    parquet_sink(df, str(tmp_path / "t"))
    assert parquet_sink(df, str(tmp_path / "t"), ["key", "id"], turns=4) == 1000

    def get_sort_key(row):
        return -1 if row["key"] is None else row["key"], row["id"]

    keys_per_file = [
        list(map(get_sort_key, pq.read_table(part).to_pylist()))
        for part in (tmp_path / "t").glob("part-*")
    ]
    assert sum(map(bool, keys_per_file)) == n_files
    assert list(chain(*sorted(keys_per_file))) == sorted(
        map(get_sort_key, df.collect())
    )
