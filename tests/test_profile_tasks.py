"""Tests that the partition count of the profile text join scales with input size."""

from larder.nutrition.profiles import get_profile_texts
from larder.operators import partitioning
from larder.sources.dump import Dump
from tests.comparison import collect_sorted_rows


def test_text_join_partition_count_scales_with_input_size(
    spark, small_dir, configure, monkeypatch
):
    dump = Dump.from_parquet(spark, small_dir)
    expected = collect_sorted_rows(get_profile_texts(dump))
    size_bytes = partitioning.stored_bytes(get_profile_texts(dump))
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": partitioning.stored_bytes(
                dump["food_category"]
            )
        }
    )
    for scale_factor in (1, 2):
        monkeypatch.setattr(partitioning, "BYTES_PER_TASK", size_bytes // scale_factor)
        assert get_profile_texts(dump).rdd.getNumPartitions() == 8 * scale_factor
    assert collect_sorted_rows(get_profile_texts(dump)) == expected
