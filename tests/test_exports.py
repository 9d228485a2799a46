"""Tests for lossless compression of large CSV exports."""

import gzip

from larder.sources import csv_files
from larder.sources.tables import create_small_table
from tests.comparison import collect_sorted_rows


def test_large_export_is_gzipped_and_round_trips(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "PLAIN_TEXT_BYTES", 0)
    df = create_small_table(
        spark,
        id=range(3000),
        text=[' Crème, "salted"\r\n\\ NA ' * 10, None, "007"] * 1000,
    )
    path = str(tmp_path / "out")
    assert csv_files.csv_sink(df, path)["n_rows"] == 3000
    parts = [part.read_bytes() for part in (tmp_path / "out").glob("part-*")]
    assert 10 * sum(map(len, parts)) < sum(len(gzip.decompress(part)) for part in parts)
    for scan in (csv_files.scan_export, csv_files.csv_scan):
        assert collect_sorted_rows(
            scan(spark, path, dict(df.dtypes))
        ) == collect_sorted_rows(df)
