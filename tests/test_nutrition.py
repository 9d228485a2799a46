"""Example-based tests for standardization, nutrient matrices and food profiles."""

import math

import pytest

from larder.nutrition.labels import column_names
from larder.nutrition.matrix import (
    key_nutrient_matrix,
    get_matrix_rows,
    pivot_per_100g,
    pivot_per_100ml,
)
from larder.nutrition.measurements import build_long, standardize
from larder.nutrition.profiles import build_profiles, food_profiles
from larder.operators.columns import conform_columns
from larder.plans.standardization import wide_per_100ml
from larder.schema import LONG_TABLE
from larder.sources.dump import Dump
from larder.sources.tables import create_small_table
from tests.comparison import assert_same_rows, collect_sorted_rows

# Input: (food type, amount, serving size, unit, household text). Expected: (value, basis, serving label).
SERVING_CASES = [
    (("foundation", 12.0, None, None, None), (12.0, "per_100g", None)),
    (("branded", 6.0, 30.0, "g", None), (20.0, "per_100g", None)),
    (("branded", 0.0, 50.0, " Grams ", None), (0.0, "per_100g", None)),
    (("branded", 8.0, 250.0, "mL", None), (3.2, "per_100ml", None)),
    (("branded", 10.0, 0.5, "L", None), (2.0, "per_100ml", None)),
    (("branded", 10.0, 8.0, "fl oz", None), (1000 / 236.5882365, "per_100ml", None)),
    (("branded", 5.0, 100.0, "GRM", "1 bar"), (5.0, "per_serving", "100 GRM")),
    (("branded", 5.0, 1.5, "oz", None), (5.0, "per_serving", "1.5 oz")),
    (("branded", 5.0, 0.0, "g", "1 cup"), (5.0, "per_serving", "1 cup")),
    (("branded", 5.0, math.nan, "ml", ""), (5.0, "per_serving", None)),
    (("branded", 5.0, 30.0, None, "2 tbsp"), (5.0, "per_serving", "2 tbsp")),
    (("branded", 5.0, 30.0, " ", "2 tbsp"), (5.0, "per_serving", "30")),
    (("branded", math.inf, 30.0, "g", None), (None, "per_serving", "30 g")),
    (("foundation", None, None, None, None), (None, "per_serving", None)),
    (("other", 7.0, 200.0, "ml", None), (7.0, "per_100g", None)),
]


def make_dump(spark, *measurements):
    """Build a dump from (fdc_id, nutrient name, unit, amount) tuples, giving each row a unique nutrient ID."""
    fdc_ids, names, units, amounts = zip(*measurements)
    ids = range(len(measurements))
    return Dump.from_tables(
        spark,
        nutrient=create_small_table(spark, id=ids, name=names, unit_name=units),
        food_nutrient=create_small_table(
            spark, row_seq=ids, fdc_id=fdc_ids, nutrient_id=ids, amount=amounts
        ),
    )


def test_standardize_selects_best_available_basis(spark):
    food_types, amounts, sizes, units, household_texts = zip(
        *(inputs for inputs, _ in SERVING_CASES)
    )
    ids = range(len(SERVING_CASES))
    branded_df = create_small_table(
        spark,
        fdc_id=ids,
        serving_size=sizes,
        serving_size_unit=units,
        household_serving_fulltext=household_texts,
    )
    dump = Dump.from_tables(
        spark,
        food=create_small_table(spark, fdc_id=ids, data_type=food_types),
        branded_food=branded_df,
        food_nutrient=create_small_table(
            spark, row_seq=ids, fdc_id=ids, amount=amounts
        ),
    )
    actual = collect_sorted_rows(
        standardize(dump),
        "row_seq",
        "amount_value_custom",
        "value_basis",
        "serving_label",
    )
    assert [row[1:] for row in actual] == [expected for _, expected in SERVING_CASES]


def test_pivot_keeps_first_valid_value_per_label(spark):
    dump = make_dump(
        spark,
        (1, "Protein", "G", None),
        (1, "Protein", "G", 4.0),
        (1, "Protein", "G", 9.0),
    )
    assert collect_sorted_rows(pivot_per_100g(get_matrix_rows(dump)).rows) == [
        (1, None, "Unknown", 4.0)
    ]


def test_canonical_energy_source_is_selected_once_per_matrix(spark):
    plain_kcal = (1, "Energy", "KCAL", 50.0)
    kilojoules = (3, "Energy", "kJ", 9.0)
    atwater_specific = (2, "Atwater Specific", "kcal", 60.0)
    atwater_general = (3, "Atwater General", "KCAL", 62.0)

    def get_canonical_energy(*measurements):
        cells = pivot_per_100g(get_matrix_rows(make_dump(spark, *measurements))).cells()
        return collect_sorted_rows(
            cells.filter("nutrient_col = 'Energy_kcal_canonical'"), "fdc_id", "value"
        )

    assert get_canonical_energy(atwater_general, atwater_specific, plain_kcal) == [
        (1, 50.0)
    ]
    assert get_canonical_energy(
        atwater_general, atwater_specific, (1, "Energy", "KCAL", None)
    ) == [(2, 60.0)]
    assert get_canonical_energy(kilojoules) == []


def test_colliding_labels_get_unique_column_names():
    assert column_names(["b", "B", "b_2", "", "FDC_ID"]) == {
        "": "_unlabelled",
        "B": "B",
        "FDC_ID": "FDC_ID_2",
        "b": "b_2",
        "b_2": "b_2_2",
    }


def test_pivot_raises_when_labels_exceed_max_values(spark, configure):
    configure({"spark.sql.pivotMaxValues": 1})
    with pytest.raises(ValueError, match="pivotMaxValues"):
        pivot_per_100g(
            get_matrix_rows(make_dump(spark, (1, "A", "G", 1.0), (1, "B", "G", 1.0)))
        )


def test_fixed_schema_tables_support_any_number_of_nutrients(spark):
    nutrients = spark.range(30_000).selectExpr(
        "id", "IF(id % 2 = 0, 'Protein', string(id)) AS name", "'G' AS unit_name"
    )
    measurements = create_small_table(
        spark,
        row_seq=[2, 1, 0],
        fdc_id=[1] * 3,
        nutrient_id=[0, 29_998, 1],
        amount=[1.0, 2.0, 3.0],
    )
    dump = Dump.from_tables(spark, nutrient=nutrients, food_nutrient=measurements)
    assert (
        collect_sorted_rows(key_nutrient_matrix(dump), "protein_g")
        == collect_sorted_rows(food_profiles(dump).rows, "protein_g")
        == [(2,)]
    )


def test_volume_matrix_is_empty_without_volume_data_or_when_disabled(spark, small_dir):
    assert (
        pivot_per_100ml(get_matrix_rows(make_dump(spark, (1, "A", "G", 1.0)))).columns
        == {}
    )
    assert wide_per_100ml(spark, small_dir, enabled=False).isEmpty()


def test_profile_uses_first_non_blank_value_per_attribute(spark):
    df = create_small_table(
        spark,
        row_seq=[4, 3, 2, 1],
        fdc_id=[1] * 4,
        brand_name=["B", " Acme ", "\xa0", None],
        description=list("wxyz"),
    )
    long_df = conform_columns(df, {"row_seq": "bigint", **LONG_TABLE})
    profiles = build_profiles(
        long_df,
        pivot_per_100g(get_matrix_rows(make_dump(spark, (1, "protein", "grams", 3.0)))),
    )
    actual = collect_sorted_rows(
        profiles.rows, "brand_name", "search_text", "protein_g", "energy_kcal"
    )
    assert actual == [(" Acme ", "z | acme", 3.0, None)]
    assert profiles.labels == {"protein_g": "protein (grams)", "energy_kcal": None}


def test_profiles_from_source_tables_match_profiles_from_long_table(spark, awkward_dir):
    dump = Dump.from_parquet(spark, awkward_dir)
    from_source = food_profiles(dump)
    from_long = build_profiles(build_long(dump), pivot_per_100g(get_matrix_rows(dump)))
    assert from_source.labels == from_long.labels
    assert_same_rows(from_source.rows, from_long.rows)
