"""Example-based tests for the data quality audits and log reports. All rows are synthetic."""

from datetime import datetime

import pytest

from larder.plans import archives, quality, search
from tests.awkward_data import write_tables
from tests.comparison import collect_sorted_rows


def test_classifies_barcodes_as_missing_malformed_bad_check_digit_or_valid(
    spark, tmp_path
):
    barcodes_by_owner = {
        "missing": [None, " "],
        "malformed": ["17", "123", "n/a", "00000000", "136000291452036"],
        "wrong": ["036000291453"],
        "valid": ["036000291452", "0-36000-29145-2", "96385074", "00000017"],
    }
    owner_barcode_pairs = [
        (owner, barcode)
        for owner, barcodes in barcodes_by_owner.items()
        for barcode in barcodes
    ]
    data_dir = write_tables(
        tmp_path,
        branded_food=[
            (i, owner, None, None, barcode)
            for i, (owner, barcode) in enumerate(owner_barcode_pairs)
        ],
    )
    assert collect_sorted_rows(quality.barcode_audit(spark, data_dir)) == [
        ("malformed", 5, 0, 5, 0, 0),
        ("missing", 2, 2, 0, 0, 0),
        ("valid", 4, 0, 0, 0, 4),
        ("wrong", 1, 0, 0, 1, 0),
    ]


def test_flags_measurements_that_conflict_with_sample_statistics(spark, tmp_path):
    # amount, min, max, median, loq
    cases = [
        (5, 1, 9, 5, 1),
        (5, 9, 1),
        (10, 1, 9),
        (5, 1, 9, 0),
        (0.5, None, None, None, 1),
        (0, None, None, None, 1),
    ]
    rows = [
        (i, 1, 7, amount, None, None, *statistics)
        for i, (amount, *statistics) in enumerate(cases)
    ]
    conflicts_df = quality.laboratory_conflicts(
        spark, write_tables(tmp_path, food_nutrient=rows)
    )
    assert collect_sorted_rows(conflicts_df, "row_seq", "reason") == [
        (1, "min_above_max"),
        (2, "amount_out_of_range"),
        (3, "median_out_of_range"),
        (4, "below_quantification"),
    ]


def test_infers_daily_value_from_majority_of_labels(spark, tmp_path):
    label_values = [(5, 10), (10, 20), (25, 50), (20, 4), (20, 25)]
    rows = [
        (i, i, 7, amount, *[None] * 7, percent)
        for i, (amount, percent) in enumerate(label_values)
    ]
    conflicts_df = quality.daily_value_conflicts(
        spark, write_tables(tmp_path, food_nutrient=rows)
    )
    assert collect_sorted_rows(
        conflicts_df, "row_seq", "daily_value", "expected_percent"
    ) == [(3, 50, 40)]


def test_detects_double_scaled_amounts_for_small_servings(spark, tmp_path):
    amounts = {1: (20, 10, 60), 2: (5, 2, 15), 3: (200, 10, 60)}
    data_dir = write_tables(
        tmp_path,
        food=[(fdc_id, "branded", "Bar") for fdc_id in amounts],
        branded_food=[(fdc_id, *[None] * 6, 25, "g") for fdc_id in amounts],
        nutrient=[
            (0, "Protein", "G"),
            (1, "Total lipid (fat)", "G"),
            (2, "Carbohydrate, by difference", "G"),
        ],
        food_nutrient=[
            (3 * fdc_id + i, fdc_id, i, amount)
            for fdc_id in amounts
            for i, amount in enumerate(amounts[fdc_id])
        ],
    )
    assert collect_sorted_rows(quality.double_scaled_foods(spark, data_dir)) == [
        (1, "Bar", 25, 360, pytest.approx(90))
    ]


def test_detects_query_rewrite_after_search_without_click(spark, tmp_path):
    searches = [
        (1, "Suop", None),
        (1, "soup", 7),
        (1, "jam", None),
        (2, " suop", None),
        (2, "suop", None),
        (2, "", None),
        (2, "SOUP", None),
        (None, "tea", None),
    ]
    rows = [
        (i, session, datetime(2025, 3, 1, i), text, 1, clicked_id)
        for i, (session, text, clicked_id) in enumerate(searches)
    ]
    rewrites_df = search.search_rewrites(
        spark, write_tables(tmp_path, search_request=rows * 2)
    )
    assert collect_sorted_rows(rewrites_df) == [("suop", "soup", 2, 1)]


def test_column_profile_uses_only_parseable_records(spark, tmp_path):
    records = ["1,1.5E-2", '2,"trace"', "3", "4,5,6", '5,"cut', ""]
    data_dir = write_tables(
        tmp_path,
        dump_file=[(1, "old", "food_nutrient.csv", "fdc_id,amount")],
        dump_record=[(i, 1, text) for i, text in enumerate(records)],
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(archives.dump_column_profile(spark, data_dir))
    ] == [
        (1, "fdc_id", 3, 3, 3, 1),
        (2, "amount", 3, 2, 1, 6),
    ]
