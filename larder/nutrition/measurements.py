"""The long table: every measurement with its nutrient, provenance, food and standardized amount.

All joins are left joins from the measurements, so orphan measurements are retained and foods
without measurements are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from larder.functions.servings import format_nutrient_label, per_100g, per_100ml
from larder.functions.sql import case_when, literal, aliased_columns, quoted
from larder.nutrition.foods import (
    FOOD_ATTRIBUTES,
    SCALING_COLUMNS,
    build_food_dimension,
    join_foods,
)
from larder.operators.columns import derive_columns
from larder.operators.joins import fits_broadcast, skew_join
from larder.operators.partitioning import ensure_scan_parallelism
from larder.schema import BASIS_COLUMNS, LONG_TABLE, PER_100G, PER_100ML, PER_SERVING
from larder.sources.dump import RECORD_ORDER, Dump

STANDARDIZED_COLUMNS = (
    "row_seq",
    "fdc_id",
    "nutrient_id",
    "data_type_norm",
    "amount",
    "amount_per_100g",
    "amount_per_100ml",
    *BASIS_COLUMNS,
    "serving_label",
)
NUTRIENT_COLUMNS = (
    "nutrient_number",
    "nutrient_name",
    "nutrient_unit",
    "nutrient_rank",
    "nutrient_col",
)
PROVENANCE_COLUMNS = (
    "derivation_id",
    "derivation_code",
    "derivation_desc",
    "source_id",
    "source_code",
    "source_desc",
)
_SERVING_COLUMNS = ("serving_size", "serving_size_unit", "household_serving_fulltext")
# Adjacent rows usually belong to the same food, so partitioning in blocks improves compression of the wide rows.
_ROW_BLOCK_SIZE = 1024
_FOOD_SORT_KEYS = ("fdc_id", "row_seq")


def build_nutrient_dimension(nutrient: DataFrame) -> DataFrame:
    """Add each nutrient's label and rename the columns to match the long table schema."""
    labelled = nutrient.selectExpr(
        "*", f"{format_nutrient_label('name', 'unit_name')} AS nutrient_col"
    )
    return labelled.withColumnsRenamed(
        {
            "id": "nutrient_id",
            "name": "nutrient_name",
            "unit_name": "nutrient_unit",
            "nutrient_nbr": "nutrient_number",
            "rank": "nutrient_rank",
        }
    )


def join_nutrient(df: DataFrame, dump: Dump) -> DataFrame:
    """Left join nutrient columns to measurements. Unmatched nutrients get an empty label."""
    nutrients = build_nutrient_dimension(dump["nutrient"])
    return skew_join(
        df, nutrients, dump.key("nutrient_id"), "left", spread_by="row_seq"
    ).fillna("", ["nutrient_col"])


def join_derivation(df: DataFrame, dump: Dump, spread_by: str = "row_seq") -> DataFrame:
    """Left join each value's derivation method. A row's own ``source_id`` takes precedence over the derivation's."""
    derivations = dump["food_nutrient_derivation"].withColumnsRenamed(
        {
            "id": "derivation_id",
            "code": "derivation_code",
            "description": "derivation_desc",
            "source_id": "_source_id",
        }
    )
    joined = skew_join(
        df, derivations, dump.key("derivation_id"), "left", spread_by=spread_by
    )
    return derive_columns(joined, source_id="coalesce(source_id, _source_id)").drop(
        "_source_id"
    )


def join_source(df: DataFrame, dump: Dump, spread_by: str = "row_seq") -> DataFrame:
    """Left join the code and description of each row's source."""
    sources = dump["food_nutrient_source"].withColumnsRenamed(
        {"id": "source_id", "code": "source_code", "description": "source_desc"}
    )
    return skew_join(df, sources, dump.key("source_id"), "left", spread_by=spread_by)


def with_value_basis(df: DataFrame) -> DataFrame:
    """Scale ``amount`` and record the first available basis: per 100 g, per 100 ml or per serving."""

    def case_by_basis(mass_expr, volume_expr, serving_expr) -> str:
        branches = {
            "amount_per_100g IS NOT NULL": mass_expr,
            "amount_per_100ml IS NOT NULL": volume_expr,
        }
        return case_when(branches, serving_expr)

    scaled = df.select(
        "*",
        *aliased_columns(
            amount_per_100g=per_100g("amount", "data_type_norm", "serving_size_g"),
            amount_per_100ml=per_100ml("amount", "data_type_norm", "serving_size_ml"),
        ),
    )
    unit_expr = case_by_basis("'g'", "'ml'", "'serving'")
    return scaled.select(
        "*",
        *aliased_columns(
            amount_value_custom="coalesce(amount_per_100g, amount_per_100ml, amount)",
            value_basis=case_by_basis(
                *map(literal, (PER_100G, PER_100ML, PER_SERVING))
            ),
            value_basis_unit=unit_expr,
            standardized_ref_value=case_by_basis("100D", "100D", "1D"),
            standardized_ref_unit=unit_expr,
            serving_label=case_by_basis("NULL", "NULL", "serving_text"),
        ),
    )


def standardize(dump: Dump, *food_columns: str) -> DataFrame:
    """Return every measurement with its standardized amount, value basis and the requested food columns."""
    columns = (*SCALING_COLUMNS, "serving_text", *food_columns)
    return with_value_basis(
        join_foods(dump["food_nutrient"], dump, *columns, spread_by="row_seq")
    )


def label_measurements(df: DataFrame, dump: Dump) -> DataFrame:
    """Enrich measurements with nutrient, derivation and source columns."""
    return join_source(join_derivation(join_nutrient(df, dump), dump), dump)


def build_long(
    dump: Dump,
    columns: Sequence[str] = ("row_seq", *LONG_TABLE),
    *,
    presort: bool = False,
) -> DataFrame:
    """Build the long table or a subset of its columns. For a raw dump, the record order columns are appended.

    Set ``presort`` if the result will be sorted by (fdc_id, row_seq). If the food dimension can be broadcast,
    the narrow measurements are range-partitioned before the joins, which avoids shuffling the wide rows.
    """
    if presort and fits_broadcast(build_food_dimension(dump, *FOOD_ATTRIBUTES)):
        measurements = dump["food_nutrient"].repartitionByRange(*_FOOD_SORT_KEYS)
    else:
        measurements = ensure_scan_parallelism(
            dump["food_nutrient"], f"row_seq div {_ROW_BLOCK_SIZE}"
        )
    dump = dump.with_tables(food_nutrient=measurements)
    df = standardize(
        dump,
        *(name for name in (*FOOD_ATTRIBUTES, *_SERVING_COLUMNS) if name in columns),
    )
    df = (
        label_measurements(df, dump)
        if set(columns) & set(PROVENANCE_COLUMNS)
        else join_nutrient(df, dump)
    )
    order_columns = [
        name for name in dump.record_order(*RECORD_ORDER) if name in df.columns
    ]
    return df.selectExpr(*dump.key(*columns), *order_columns)


def drop_missing_measure(df: DataFrame, measure: str) -> DataFrame:
    """Drop rows where the ``measure`` column is null. Zeros are retained."""
    return df.filter(f"{quoted(measure)} IS NOT NULL")
