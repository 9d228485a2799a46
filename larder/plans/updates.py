"""Queries that write a table, apply the change feeds to it and return the result."""

from pyspark.sql import DataFrame, SparkSession

from larder.jobs import refresh
from larder.jobs.corrections import FOOD_FEED, MEASUREMENT_FEED, Feed, live_rows
from larder.jobs.search_index import index_profiles
from larder.nutrition.matrix import get_matrix_rows, pivot_per_100g
from larder.nutrition.profiles import food_profiles, get_profile_texts
from larder.schema import PER_100G
from larder.search.index import open_index, save_index
from larder.sources.dump import Dump
from larder.sources.tables import read_table
from larder.workspace import run_concurrently, new_scratch_path

MERGED_MEASUREMENT_COLUMNS = (
    "row_seq",
    "fdc_id",
    "nutrient_id",
    "amount",
    "last_change_id",
)


def merge_food_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ``food_change`` into the stored food table and return the result."""
    return _merge_change_feed(spark, data_dir, "food", FOOD_FEED)


def merge_measurement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ``food_nutrient_change`` into the stored measurements and return the result."""
    return _merge_change_feed(
        spark, data_dir, "food_nutrient", MEASUREMENT_FEED
    ).select(*MERGED_MEASUREMENT_COLUMNS)


def refresh_wide_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored per-100 g matrix from both change feeds and return its cells."""
    dump = Dump.from_parquet(spark, data_dir)
    folder = new_scratch_path(spark, "wide_g")
    table, corrected_dump = run_concurrently(
        spark,
        lambda: refresh.store_matrix(
            pivot_per_100g(get_matrix_rows(dump, PER_100G)), folder
        ),
        lambda: _build_corrected_dump(spark, data_dir, dump),
    )
    refresh.refresh_matrix(table, corrected_dump)
    return refresh.stored_matrix(table).cells()


def refresh_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored profiles from both change feeds and return those inserted, updated or deleted."""
    dump = Dump.from_parquet(spark, data_dir)
    folder = new_scratch_path(spark, "profiles")
    table, corrected_dump = run_concurrently(
        spark,
        lambda: refresh.store_profiles(food_profiles(dump), folder),
        lambda: _build_corrected_dump(spark, data_dir, dump),
    )
    return refresh.refresh_profiles(table, corrected_dump)


def refresh_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored index from ``food_change`` and return its postings."""
    dump = Dump.from_parquet(spark, data_dir)
    folder = new_scratch_path(spark, "index")
    _, corrected_dump = run_concurrently(
        spark,
        lambda: save_index(index_profiles(get_profile_texts(dump)), folder),
        lambda: refresh.Corrected.of(dump, read_table(spark, data_dir, "food_change")),
    )
    refresh.refresh_search_index(folder, corrected_dump)
    return open_index(spark, folder).postings


def _merge_change_feed(
    spark: SparkSession, data_dir: str, name: str, feed: Feed
) -> DataFrame:
    table = feed.store(read_table(spark, data_dir, name), new_scratch_path(spark, name))
    feed.merge(
        table,
        read_table(spark, data_dir, f"{name}_change"),
        new_scratch_path(spark, "quarantine"),
    )
    return live_rows(table.read())


def _build_corrected_dump(
    spark: SparkSession, data_dir: str, dump: Dump
) -> refresh.Corrected:
    change_feeds = (
        read_table(spark, data_dir, name)
        for name in ("food_change", "food_nutrient_change")
    )
    return refresh.Corrected.of(dump, *change_feeds)
