"""Scratch stores for the queries that read from stored tables. Each table is written in full."""

from pyspark.sql import SparkSession

from larder.explorer import Explorer
from larder.jobs.search_index import build_search_index
from larder.jobs.store import PROFILES, WIDE_G, StoreWriter
from larder.nutrition.matrix import get_matrix_rows, pivot_per_100g
from larder.nutrition.profiles import food_profiles
from larder.schema import PER_100G
from larder.sources.dump import Dump
from larder.workspace import run_concurrently, new_scratch_path


def build_stored_explorer(
    spark: SparkSession, data_dir: str, *, matrix: bool = False, index: bool = False
) -> Explorer:
    """Write the profiles and, optionally, the per-100 g matrix and full-text index; return an ``Explorer``."""
    dump = Dump.from_parquet(spark, data_dir)
    writer = StoreWriter.replacing(spark, new_scratch_path(spark, "store"))
    write_steps = [lambda: writer.add_table(PROFILES, food_profiles(dump).rows)]
    if matrix:
        write_steps.append(
            lambda: writer.add_matrix(
                WIDE_G, pivot_per_100g(get_matrix_rows(dump, PER_100G))
            )
        )
    run_concurrently(spark, *write_steps)
    writer.publish()
    index_dir = new_scratch_path(spark, "index") if index else None
    if index:
        build_search_index(spark, writer.folder, index_dir)
    return Explorer(spark, writer.folder, index_dir)
