"""Tests that matrix rows are built from measurements in a single shuffle."""

from larder.nutrition import cells
from larder.sources.dump import Dump
from larder.sources.tables import create_small_table
from tests.comparison import get_physical_plan


def test_measurements_are_shuffled_once(spark, small_dir):
    assert (
        get_physical_plan(
            cells.build_sparse_rows(Dump.from_parquet(spark, small_dir))
        ).count("hashpartitioning")
        == 1
    )


def test_skewed_food_measurements_are_deduplicated_before_shuffle(spark, as_if_large):
    measurements = spark.range(6000).selectExpr(
        "6000 - id AS row_seq",
        "IF(id < 3, 2, 1) AS fdc_id",
        "id % 3 AS nutrient_id",
        "nullif(id, 5999) AS amount",
    )
    nutrients = create_small_table(
        spark, id=[0, 1, 2], name=["Iron", "Iron", "Zinc"], unit_name=["MG"] * 3
    )
    dump = Dump.from_tables(spark, food_nutrient=measurements, nutrient=nutrients)
    assert cells._partition_amounts_by_food(dump, 3).count() == 6
    assert {
        row.fdc_id: row.cells for row in cells.build_sparse_rows(dump).collect()
    } == {
        1: {"Iron (MG)": 5998, "Zinc (MG)": 5996},
        2: {"Iron (MG)": 1, "Zinc (MG)": 2},
    }
