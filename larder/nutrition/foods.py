"""Food dimension with type, category, brand and serving attributes."""

from pyspark.sql import DataFrame

from larder.functions.servings import (
    UNKNOWN,
    classify_food_type,
    serving_grams,
    serving_millilitres,
    format_serving,
    classify_unit,
)
from larder.functions.sql import aliased_columns
from larder.operators.joins import broadcast_if_small, skew_join
from larder.schema import BRAND_COLUMNS
from larder.sources.dump import Dump

FOOD_ATTRIBUTES = (
    "description",
    "data_type",
    "data_type_norm",
    "food_category",
    *BRAND_COLUMNS,
)
# Columns required to scale a food's amounts to 100 g or 100 ml.
SCALING_COLUMNS = ("data_type_norm", "serving_size_g", "serving_size_ml")


def with_serving_sizes(branded_food: DataFrame) -> DataFrame:
    """Add unit_class, serving_size_g, serving_size_ml and serving_text to branded food records."""
    classified = branded_food.selectExpr(
        "*", f"{classify_unit('serving_size_unit')} AS unit_class"
    )
    return classified.select(
        "*",
        *aliased_columns(
            serving_size_g=serving_grams("serving_size", "unit_class"),
            serving_size_ml=serving_millilitres("serving_size", "unit_class"),
            serving_text=format_serving(
                "serving_size", "serving_size_unit", "household_serving_fulltext"
            ),
        ),
    )


def join_branded(foods: DataFrame, dump: Dump) -> DataFrame:
    """Left join the brand and serving columns from ``branded_food``, regardless of food type."""
    return foods.join(
        with_serving_sizes(dump["branded_food"]), dump.key("fdc_id"), "left"
    )


def join_category(foods: DataFrame, dump: Dump) -> DataFrame:
    """Add ``food_category``. IDs are compared as strings, so ``047`` does not match category ``47``."""
    categories = dump["food_category"].withColumnsRenamed(
        {"id": "food_category_id", "description": "food_category"}
    )
    return skew_join(
        foods, categories, dump.key("food_category_id"), "left", spread_by="fdc_id"
    )


def build_food_dimension(dump: Dump, *columns: str) -> DataFrame:
    """Return all foods with the requested columns, joining only the tables those columns require."""
    requested_columns = list(dict.fromkeys(columns))
    foods = dump["food"].selectExpr(
        "*", f"{classify_food_type('data_type')} AS data_type_norm"
    )
    joined_tables = ["food"]
    if set(requested_columns) - {*foods.columns, "food_category"}:
        foods = join_branded(foods, dump)
        joined_tables.append("branded_food")
    if "food_category" in requested_columns:
        foods = join_category(foods, dump)
        joined_tables.append("food_category")
    return foods.selectExpr(
        *dump.key("fdc_id"), *requested_columns, *dump.record_order(*joined_tables)
    )


def join_foods(
    df: DataFrame, dump: Dump, *columns: str, spread_by: str | None = None
) -> DataFrame:
    """Left join food columns on fdc_id. Foods missing from the dump get the type ``Unknown``.

    Pass ``spread_by`` to handle skew unless ``df`` has been aggregated to a bounded number of rows per food.
    """
    foods = build_food_dimension(dump, *columns)
    join_keys = dump.key("fdc_id")
    if spread_by:
        joined = skew_join(df, foods, join_keys, "left", spread_by=spread_by)
    else:
        joined = df.join(broadcast_if_small(foods), join_keys, "left")
    return (
        joined.fillna(UNKNOWN, ["data_type_norm"])
        if "data_type_norm" in columns
        else joined
    )
