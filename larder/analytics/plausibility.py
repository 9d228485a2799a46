"""Plausibility checks that compare amounts with physical limits to detect wrong units and double scaling."""

from pyspark.sql import DataFrame

from larder.functions.numbers import is_finite
from larder.functions.servings import BRANDED
from larder.functions.sql import case_when, literal, aliased_columns
from larder.nutrition.cells import build_label_columns
from larder.nutrition.foods import build_food_dimension
from larder.nutrition.labels import ENERGY_RULES, KILOJOULE_RULE, rank_labels
from larder.nutrition.matrix import key_nutrient_matrix
from larder.nutrition.measurements import join_nutrient, standardize
from larder.operators.joins import skew_join
from larder.operators.quantiles import compute_order_statistics
from larder.schema import PER_100G
from larder.sources.dump import Dump
from larder.workspace import materialize

KILOJOULES_PER_KCAL = 4.184
# Upper bounds per 100 g of food, by unit: its total mass, or the energy of pure fat.
LIMITS_PER_100G = {"g": 100, "mg": 100_000, "ug": 100_000_000, "kcal": 900, "kj": 3766}
# Atwater's general factors, in kcal per gram.
KCAL_PER_GRAM = {"protein_g": 4, "fat_g": 9, "carbohydrate_g": 4}


def find_implausible_amounts(dump: Dump) -> DataFrame:
    """Return the measurements that are ``negative`` or exceed the limit per 100 g (``too_high``)."""
    limit = case_when(
        {
            f"lower(nutrient_unit) = {literal(unit)}": str(max_amount)
            for unit, max_amount in LIMITS_PER_100G.items()
        }
    )
    reason = case_when(
        {
            "amount_value_custom < 0": "'negative'",
            f"value_basis = {literal(PER_100G)} AND amount_value_custom > {limit}": "'too_high'",
        }
    )
    with_reason = join_nutrient(standardize(dump), dump).selectExpr(
        "row_seq",
        "fdc_id",
        "nutrient_col",
        "value_basis",
        "amount_value_custom",
        f"{reason} AS reason",
    )
    return with_reason.filter("reason IS NOT NULL")


def find_energy_mismatches(
    foods: DataFrame, min_ratio: float = 0.8, max_ratio: float = 1.2
) -> DataFrame:
    """Return the rows of a key nutrient matrix whose reported energy is inconsistent with their macronutrients."""
    computed_kcal = " + ".join(
        f"{factor} * {nutrient}" for nutrient, factor in KCAL_PER_GRAM.items()
    )
    mismatch_type = case_when(
        {
            f"ratio < {literal(min_ratio)}": "'understated'",
            f"ratio > {literal(max_ratio)}": "'overstated'",
        }
    )
    return (
        foods.selectExpr("*", f"{computed_kcal} AS computed_kcal")
        .filter("computed_kcal > 0")
        .selectExpr("*", "try_divide(energy_kcal, computed_kcal) AS ratio")
        .selectExpr("*", f"{mismatch_type} AS verdict")
        .filter("verdict IS NOT NULL")
    )


def find_double_scaled_foods(dump: Dump, max_grams: float = 105.0) -> DataFrame:
    """Return the branded foods whose amounts appear to have already been per 100 g before scaling.

    Their protein, fat and carbohydrate sum to more than ``max_grams`` per 100 g after scaling, but
    to at most 100 g as reported. The default threshold allows for rounding on product labels.
    """
    foods = key_nutrient_matrix(dump, "description", "data_type_norm")
    branded_foods = foods.join(
        build_food_dimension(dump, "serving_size_g"), "fdc_id"
    ).filter(f"data_type_norm = {literal(BRANDED)}")
    macro_total = f"({' + '.join(KCAL_PER_GRAM)})"
    total_columns = aliased_columns(
        scaled_total_g=macro_total,
        reported_total_g=f"{macro_total} * serving_size_g / 100",
    )
    return branded_foods.select(
        "fdc_id", "description", "serving_size_g", *total_columns
    ).filter(f"scaled_total_g > {literal(max_grams)} AND reported_total_g <= 100")


def find_sample_statistic_conflicts(dump: Dump) -> DataFrame:
    """Return the measurements that contradict their own sample statistics, with the first matching ``reason``."""
    reason = case_when(
        {
            "min > max": "'min_above_max'",
            "amount < min OR amount > max": "'amount_out_of_range'",
            "median < min OR median > max": "'median_out_of_range'",
            "amount > 0 AND amount < loq": "'below_quantification'",
        }
    )
    output_columns = (
        "row_seq",
        "fdc_id",
        "nutrient_id",
        "amount",
        "min",
        "max",
        "median",
        "loq",
    )
    return (
        dump["food_nutrient"]
        .selectExpr(*output_columns, f"{reason} AS reason")
        .filter("reason IS NOT NULL")
    )


def find_daily_value_conflicts(dump: Dump, factor: float = 2.0) -> DataFrame:
    """Return the amounts that differ from their reported percent daily value by more than a factor of ``factor``.

    Daily values are not in the data, so each is estimated as the median implied by the nutrient's rows.
    Product labels round to whole percents, so a difference of one percentage point is always accepted.
    """
    output_columns = (
        "row_seq",
        "fdc_id",
        "nutrient_id",
        "amount",
        "percent_daily_value",
    )
    reported = (
        dump["food_nutrient"]
        .filter("amount > 0 AND percent_daily_value > 0")
        .select(*output_columns)
    )
    reported = materialize(
        reported.selectExpr("*", "amount * 100 / percent_daily_value AS value"),
        "daily-values",
    )
    implied_values = reported.filter(is_finite("value"))
    medians = compute_order_statistics(
        implied_values, ["nutrient_id"], "row_seq", daily_value="(n + 1) div 2"
    )
    daily_values = materialize(medians.select("nutrient_id", "daily_value"), "medians")
    with_expected = skew_join(
        reported, daily_values, ["nutrient_id"], "inner", spread_by="row_seq"
    ).selectExpr(
        *output_columns,
        "daily_value",
        "try_divide(amount * 100, daily_value) AS expected_percent",
    )
    percent_columns = "percent_daily_value, expected_percent"
    return with_expected.filter(
        f"greatest({percent_columns}) > {literal(factor)} * least({percent_columns}) + 1"
    )


def estimate_missing_energy(dump: Dump) -> DataFrame:
    """Return the foods in the matrix that lack canonical energy, each with its best fallback value in kcal."""
    rules = (*ENERGY_RULES, KILOJOULE_RULE)
    label_columns = build_label_columns(dump, rules, "data_type_norm")
    kcal_labels = rank_labels(label_columns.columns, ENERGY_RULES)
    label_cases, value_cases = {}, {}
    for label in rank_labels(label_columns.columns, rules):
        cell = label_columns.columns[label]
        label_cases[is_finite(cell)] = literal(label)
        value_cases[is_finite(cell)] = (
            cell if label in kcal_labels else f"{cell} / {literal(KILOJOULES_PER_KCAL)}"
        )
    foods_without_energy = label_columns.foods.filter(
        f"has_100g AND {label_columns.chosen(ENERGY_RULES)} IS NULL"
    )
    fallback_columns = aliased_columns(
        fallback_col=case_when(label_cases, "string(NULL)"),
        fallback_kcal=case_when(value_cases, "double(NULL)"),
    )
    return foods_without_energy.select("fdc_id", "data_type_norm", *fallback_columns)
