"""Data quality audits for issues the build does not report: orphans, duplicates and dropped measurements."""

from functools import reduce

from pyspark.sql import DataFrame

from larder.functions.servings import BRANDED
from larder.functions.sql import case_when, literal, aliased_columns
from larder.functions.text import normalize_text
from larder.nutrition.cells import FOOD_BASIS_EXPR, build_sparse_rows
from larder.nutrition.counters import rows_per_food
from larder.nutrition.foods import SCALING_COLUMNS, build_food_dimension, join_foods
from larder.nutrition.measurements import join_derivation, join_nutrient, join_source
from larder.schema import PER_100G, PER_100ML
from larder.sources.dump import Dump
from larder.sources.tables import create_small_table
from larder.workspace import materialize

# Maps each foreign key column to the column it references.
FOREIGN_KEYS = {
    "food_nutrient.fdc_id": "food.fdc_id",
    "branded_food.fdc_id": "food.fdc_id",
    "food_nutrient.nutrient_id": "nutrient.id",
    "food_nutrient.derivation_id": "food_nutrient_derivation.id",
    "food_nutrient_derivation.source_id": "food_nutrient_source.id",
    "food.food_category_id": "food_category.id",
    "food.fdc_id": "food_nutrient.fdc_id",
}


def audit_foreign_keys(dump: Dump) -> DataFrame:
    """Count the null, matched and orphaned values of each foreign key."""

    def select_keys(qualified_column: str) -> DataFrame:
        table, column = qualified_column.split(".")
        return dump[table].selectExpr(f"{column} AS key")

    def audit_foreign_key(foreign_key: str) -> DataFrame:
        referenced_keys = (
            select_keys(FOREIGN_KEYS[foreign_key])
            .distinct()
            .selectExpr("key", "true AS found")
        )
        key_counts = (
            select_keys(foreign_key)
            .groupBy("key")
            .agg(*aliased_columns(n="count(*)"))
            .join(referenced_keys, "key", "left")
        )
        is_orphan = "key IS NOT NULL AND found IS NULL"
        conditions = {
            "n_rows": "true",
            "n_null": "key IS NULL",
            "n_matched": "found",
            "n_orphans": is_orphan,
        }
        count_exprs = {
            name: f"coalesce(sum(IF({condition}, n, 0)), 0)"
            for name, condition in conditions.items()
        }
        return key_counts.agg(
            *aliased_columns(
                link=literal(foreign_key),
                **count_exprs,
                n_orphan_keys=f"count_if({is_orphan})",
            )
        )

    return reduce(DataFrame.union, map(audit_foreign_key, FOREIGN_KEYS))


def find_duplicate_measurements(dump: Dump) -> DataFrame:
    """Return the (food, nutrient) pairs that have multiple rows, flagging conflicting amounts."""
    grouped = (
        dump["food_nutrient"]
        .dropna(subset=["fdc_id", "nutrient_id"])
        .groupBy("fdc_id", "nutrient_id")
    )
    order_key = "IF(amount IS NULL, NULL, row_seq)"
    summary = grouped.agg(
        *aliased_columns(
            n_rows="count(*)",
            n_amounts="count(DISTINCT amount)",
            first_amount=f"min_by(amount, {order_key})",
            last_amount=f"max_by(amount, {order_key})",
            min_amount="min(amount)",
            max_amount="max(amount)",
        )
    )
    return summary.filter("n_rows > 1").selectExpr("*", "n_amounts > 1 AS conflicting")


def reconcile_long_to_wide(dump: Dump) -> DataFrame:
    """For each nutrient label, count the measurements that become matrix cells and those dropped, by reason."""
    counts_by_food = (
        join_nutrient(dump["food_nutrient"], dump)
        .groupBy("fdc_id", "nutrient_col")
        .agg(*aliased_columns(n_rows="count(*)", n_amounts="count(amount)"))
    )
    with_basis = join_foods(counts_by_food, dump, *SCALING_COLUMNS).selectExpr(
        "*", f"{FOOD_BASIS_EXPR} AS basis"
    )
    outcome_exprs = {
        "n_no_amount": "n_rows - n_amounts",
        "n_per_serving": "IF(basis IS NULL, n_amounts, 0)",
        "n_shadowed": "IF(basis IS NULL, 0, greatest(n_amounts - 1, 0))",
        "n_cells_g": f"IF(basis = {literal(PER_100G)}, least(n_amounts, 1), 0)",
        "n_cells_ml": f"IF(basis = {literal(PER_100ML)}, least(n_amounts, 1), 0)",
    }
    return with_basis.groupBy("nutrient_col").agg(
        *aliased_columns(
            n_rows="sum(n_rows)",
            n_no_food="sum(IF(fdc_id IS NULL, n_rows, 0))",
            **{
                name: f"sum(IF(fdc_id IS NULL, 0, {count_expr}))"
                for name, count_expr in outcome_exprs.items()
            },
        )
    )


def audit_unconvertible_servings(dump: Dump) -> DataFrame:
    """Count the branded foods and measurements excluded from both matrices by their serving unit or size."""
    foods = build_food_dimension(
        dump, *SCALING_COLUMNS, "unit_class", "serving_size_unit"
    ).filter(
        f"data_type_norm = {literal(BRANDED)} AND coalesce(serving_size_g, serving_size_ml) IS NULL"
    )
    unit_text = f"coalesce({normalize_text('serving_size_unit')}, '')"
    reason = case_when(
        {
            "unit_class IS NULL": "'no_label_row'",
            f"{unit_text} = ''": "'missing_unit'",
            "unit_class = 'other'": "'unknown_unit'",
        },
        "'bad_size'",
    )
    with_reason = foods.select(
        "fdc_id", *aliased_columns(reason=reason, unit_text=unit_text)
    )
    agg_columns = aliased_columns(
        n_foods="count(*)", n_measurements="coalesce(sum(n_rows), 0)"
    )
    return (
        with_reason.join(rows_per_food(dump), "fdc_id", "left")
        .groupBy("reason", "unit_text")
        .agg(*agg_columns)
    )


def compute_nutrient_coverage(dump: Dump) -> DataFrame:
    """Compute the fill rate of each nutrient label in the per-100 g matrix, by food type."""
    sparse_rows = build_sparse_rows(dump, "data_type_norm").filter(
        f"value_basis = {literal(PER_100G)}"
    )
    fill_counts = materialize(
        sparse_rows.selectExpr(
            "data_type_norm", "posexplode(cells) AS (place, nutrient_col, value)"
        )
        .groupBy("data_type_norm", "nutrient_col")
        .agg(
            *aliased_columns(
                n_filled="count(*)",
                n_zero="count_if(value = 0)",
                n_first_cells="count_if(place = 0)",
            )
        ),
        "coverage",
    )
    # Counting first cells counts each food once. The label set is bounded by the number of nutrients.
    food_counts = fill_counts.groupBy("data_type_norm").agg(
        *aliased_columns(n_foods="sum(n_first_cells)")
    )
    labels = fill_counts.agg(
        *aliased_columns(labels="collect_set(nutrient_col)")
    ).scalar()
    type_label_pairs = food_counts.withColumn("labels", labels).selectExpr(
        "data_type_norm", "explode(labels) AS nutrient_col", "n_foods"
    )
    coverage = type_label_pairs.join(
        fill_counts.drop("n_first_cells"), ["data_type_norm", "nutrient_col"], "left"
    ).fillna(0)
    return coverage.selectExpr("*", "n_filled / n_foods AS fill_rate")


def build_provenance_rollup(dump: Dump) -> DataFrame:
    """Count measurements, foods and standardized values per derivation, per source and in total."""
    counts_by_food = (
        dump["food_nutrient"]
        .groupBy("fdc_id", "derivation_id", "source_id")
        .agg(*aliased_columns(n_rows="count(*)", n_amounts="count(amount)"))
    )
    with_provenance = join_source(
        join_derivation(counts_by_food, dump, spread_by="fdc_id"),
        dump,
        spread_by="fdc_id",
    )
    group_keys = (
        "rollup_level",
        "source_id",
        "derivation_id",
        "source_desc",
        "derivation_code",
    )
    levels_expr = f"""stack(3,
        'derivation', source_id, derivation_id, source_desc, derivation_code,
        'source', source_id, NULL, source_desc, NULL,
        'total', NULL, NULL, NULL, NULL) AS ({", ".join(group_keys)})"""
    rollup_rows = join_foods(with_provenance, dump, *SCALING_COLUMNS).selectExpr(
        levels_expr,
        "fdc_id",
        "n_rows",
        f"IF({FOOD_BASIS_EXPR} IS NULL, 0, n_amounts) AS n_standardized",
    )
    total_placeholder = create_small_table(
        rollup_rows.sparkSession, rollup_level=["total"]
    )
    return (
        rollup_rows.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                n_rows="coalesce(sum(n_rows), 0)",
                n_foods="count(DISTINCT fdc_id)",
                n_standardized="coalesce(sum(n_standardized), 0)",
            )
        )
    )
