"""Tests that postings are built from small input splits without shuffling documents."""

from larder.operators.partitioning import (
    SMALL_SPLIT_BYTES,
    get_conf_bytes,
    small_splits,
)
from larder.search.index import build_text_index
from larder.sources.tables import create_small_table
from tests.comparison import get_physical_plan, collect_sorted_rows

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_tokenized_documents_are_not_shuffled(spark):
    postings = build_text_index(
        create_small_table(spark, id=[1, 2], name=["pea soup", "peas"]), "id", ["name"]
    ).postings
    assert "hashpartitioning" not in get_physical_plan(postings)
    assert collect_sorted_rows(postings, "term", "id") == [
        ("pea", 1),
        ("pea", 2),
        ("soup", 1),
    ]


def test_small_splits_caps_split_size_and_restores_config(spark, configure):
    for configured_bytes in (2**30, 2**10):
        configure({MAX_PARTITION_BYTES_KEY: configured_bytes})
        with small_splits(spark):
            assert get_conf_bytes(spark, MAX_PARTITION_BYTES_KEY) == min(
                configured_bytes, SMALL_SPLIT_BYTES
            )
        assert get_conf_bytes(spark, MAX_PARTITION_BYTES_KEY) == configured_bytes
