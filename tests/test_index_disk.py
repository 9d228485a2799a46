"""Tests for shuffle file cleanup during the index stage, which runs at peak disk usage."""

from larder.jobs.search_index import build_search_index
from larder.jobs.store import PROFILES, StoreWriter
from larder.schema import SEARCH_FIELDS
from larder.sources.tables import create_small_table
from tests.comparison import collect_sorted_rows
from tests.disk import list_shuffle_files, find_leaked_shuffle_files


def test_index_stage_cleans_up_shuffle_files(spark, tmp_path):
    writer = StoreWriter.replacing(spark, str(tmp_path / "store"))
    writer.add_table(
        PROFILES,
        create_small_table(
            spark, fdc_id=[1, 2], **dict.fromkeys(SEARCH_FIELDS, ["peas", "soup"])
        ),
    )
    writer.publish()
    files_before = list_shuffle_files(spark)
    index = build_search_index(spark, writer.folder, str(tmp_path / "index"))
    assert not find_leaked_shuffle_files(spark, files_before)
    assert collect_sorted_rows(index.terms) == [("pea",), ("soup",)]
