"""Tests for row-level SQL expressions, using known examples and Python's number formatting as references."""

import math
import random
from decimal import Decimal

import pytest

from larder.functions import csv_records, numbers, servings, text
from larder.functions.sql import literal
from larder.functions.tokens import tokens
from tests.awkward_data import EDGE_CASE_TEXTS
from tests.comparison import evaluate_expression


def assert_expression_results(spark, expression, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases)))) == cases
    )


def test_sql_literals_round_trip(spark):
    values = [
        *EDGE_CASE_TEXTS,
        "'; --",
        "${spark.app.name}",
        "\\u0041",
        "\0",
        "🥕",
        -(2**63),
        1e-320,
        -math.inf,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_classify_food_type(spark):
    cases = {
        "branded_food": "Branded",
        " BRAND ": "Branded",
        "foundation_brand": "Branded",
        "foundation_food": "Foundation",
        "legacy SR": "SR Legacy",
        "FNDDS": "Survey (FNDDS)",
        "sub_sample_food": "Sub Sample",
        "agricultural_acquisition": "Agricultural Acquisition",
        **dict.fromkeys(["legacy", "sub sample", "", None], "Unknown"),
    }
    assert_expression_results(spark, servings.classify_food_type("x"), cases)


def test_classify_unit(spark):
    cases = {"\xa0Grams\t": "g", "mL": "ml", "litres": "l", "FL OZ": "fl_oz"}
    assert_expression_results(
        spark,
        servings.classify_unit("x"),
        cases | dict.fromkeys(["oz", "kg", "millilitre", "fl  oz", None], "other"),
    )


def test_parse_number_is_strict(spark):
    cases = {".5": 0.5, "5.": 5.0, " +1.5E-2 ": 0.015, "-7": -7.0}
    invalid_inputs = [
        "",
        ".",
        "1,5",
        "trace",
        "nan",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "\t1",
        "1\n",
        "٣",
        None,
    ]
    assert_expression_results(
        spark, numbers.parse_number("x"), cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_integer_is_exact(spark):
    cases = {
        "71.0": 71,
        "7.1E1": 71,
        " +071 ": 71,
        "7100e-2": 71,
        "5.": 5,
        "-0.0": 0,
        "0e99999999999": 0,
    }
    cases |= {
        "9007199254740993.0": 2**53 + 1,
        "-9223372036854775808": -(2**63),
        "1." + "0" * 50: 1,
    }
    invalid_inputs = [
        "71.5",
        "71." + "0" * 25 + "1",
        "9223372036854775808",
        "1L",
        "",
        None,
    ]
    invalid_inputs += ["1e-30", "1e-99999999", "1e400", "1e99999999999"]
    assert_expression_results(
        spark,
        numbers.parse_integer("x", "bigint"),
        cases | dict.fromkeys(invalid_inputs),
    )
    assert_expression_results(
        spark,
        numbers.parse_integer("x", "int"),
        {"2147483647": 2**31 - 1, "2147483648": None, "3e9": None},
    )


def generate_sample_doubles():
    rng = random.Random(0)
    near_ties = [rng.randrange(10 ** rng.randint(1, 16)) / 200 for _ in range(1500)]
    mixed_magnitudes = [
        rng.random() * 10.0 ** rng.randint(-25, 25) for _ in range(1500)
    ]
    return [
        *near_ties,
        *mixed_magnitudes,
        2.675,
        0.005,
        0.5,
        5e-4,
        1e7,
        2e23,
        1e23,
        2.0**46 + 0.5,
        2.0**63,
        1.7e308,
        1e-300,
    ]


def test_format_plain_decimal_uses_shortest_representation(spark):
    values = [value for value in generate_sample_doubles() if value]
    assert evaluate_expression(spark, numbers.format_plain_decimal("x"), values) == [
        f"{Decimal(repr(x)).normalize():f}" for x in values
    ]


@pytest.mark.parametrize("decimals", [0, 2])
def test_format_fixed_point_matches_python_rounding(spark, decimals):
    values = [
        sign * value
        for value in (*generate_sample_doubles(), math.inf)
        for sign in (1, -1)
    ]
    assert evaluate_expression(
        spark, numbers.format_fixed_point("x", decimals), [*values, None]
    ) == [
        *(f"{value:.{decimals}f}" for value in values),
        None,
    ]


def test_tokenization(spark):
    cases = {
        "2% Low-Fat Crème": ["2", "low", "fat", "creme"],
        "CRE\N{COMBINING GRAVE ACCENT}ME \N{COMBINING ACUTE ACCENT} a_b": [
            "creme",
            "a",
            "b",
        ],
        "Straße Ø 김치 ЧАЙ ¾ phở": ["straße", "ø", "김치", "чай", "¾", "pho"],
        " 🍓 ": [],
        None: [],
    }
    assert_expression_results(spark, tokens("x"), cases)


def test_display_text(spark):
    parts = ("x", "string(NULL)", "' '", "'Soups'")
    assert_expression_results(
        spark,
        text.search_text(*parts),
        {" Tomato Soup\xa0": "tomato soup | soups", None: "soups"},
    )
    assert_expression_results(
        spark, text.build_caption(*parts), {" Acme ": " Acme  • Soups", "\t": "Soups"}
    )
    assert_expression_results(
        spark, text.normalize_and_collapse_spaces("x"), {"\xa0Low \t\n Fat ": "low fat"}
    )


def test_normalize_barcode(spark):
    invalid_cases = dict.fromkeys(["000", "NA", "4.1E+11", "", "１２", None])
    assert_expression_results(
        spark,
        text.normalize_barcode("x"),
        {"0012-30 ": "1230", "0 0\xa07\n": "7", **invalid_cases},
    )


def test_csv_record_parsing_is_strict(spark):
    long_field = '"",' * 50_000
    cases = {
        'a,"b,""c""\n",,""': ["a", 'b,"c"\n', "", ""],
        " a\\,": [" a\\", ""],
        f'"{long_field}"': [long_field.replace('""', '"')],
        **dict.fromkeys(['"a', '"a"b', 'a"b', ' "a"', "a\nb", "a\r", '"a""']),
    }
    assert_expression_results(
        spark,
        f"transform({csv_records.split_raw_fields('x')}, f -> {csv_records.unquote('f')})",
        cases,
    )
