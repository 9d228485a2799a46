"""Detail-view queries for the foods that users selected in search requests."""

from pyspark.sql import DataFrame, SparkSession

from larder.explorer import Explorer
from larder.jobs.store import LONG, StoreWriter
from larder.nutrition import items
from larder.nutrition.measurements import build_long
from larder.plans.stores import build_stored_explorer
from larder.sources.dump import Dump
from larder.sources.tables import read_table
from larder.workspace import new_scratch_path


def item_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the long table to a store and look up all measurements of each selected food."""
    writer = StoreWriter.replacing(spark, new_scratch_path(spark, "store"))
    writer.add_table(LONG, build_long(Dump.from_parquet(spark, data_dir), presort=True))
    return Explorer(spark, writer.publish().folder).lookup_items(
        _opened(spark, data_dir)
    )


def lookup_key_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matrix and profiles to a store and look up each selected food's key nutrients and display fields."""
    return build_stored_explorer(spark, data_dir, matrix=True).lookup_many(
        _opened(spark, data_dir)
    )


def item_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail-view header (description, caption and ingredients) of each selected food."""
    return items.item_headers(_build_opened_items(spark, data_dir))


def nutrient_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selected food's nutrients per 100 g and per 100 ml, numbered in name order."""
    return items.nutrient_panels(_build_opened_items(spark, data_dir))


def basis_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all measurements of each selected food with their usable values, numbered in basis and name order."""
    return items.basis_panels(_build_opened_items(spark, data_dir))


def _opened(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "search_request")
        .selectExpr("selected_fdc_id AS fdc_id")
        .dropna()
        .distinct()
    )


def _build_opened_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_long(
        Dump.from_parquet(spark, data_dir).only_foods(_opened(spark, data_dir)),
        items.ITEM_COLUMNS,
    )
