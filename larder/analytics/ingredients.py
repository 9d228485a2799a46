"""Ingredient list parsing and frequent itemset mining."""

from pyspark.sql import DataFrame

from larder.functions.sql import case_when, aliased_columns
from larder.functions.text import normalize_and_collapse_spaces
from larder.operators.itemsets import find_frequent_itemsets
from larder.operators.partitioning import repartition_by_key
from larder.workspace import materialize_with_metrics

_AFTER_DELIMITER = r"r'(?<=[,;:.\n()\[\]])'"
_BRACKET_DEPTH_DELTA = case_when(
    {"delimiter IN ('(', '[')": "1", "delimiter IN (')', ']')": "-1"}, "0"
)
_CUMULATIVE_WINDOW = (
    "OVER (PARTITION BY fdc_id ORDER BY piece_no ROWS UNBOUNDED PRECEDING)"
)


def parse_ingredients(branded_food: DataFrame) -> DataFrame:
    """Parse ingredient lists into (fdc_id, position, ingredient, depth) rows, excluding headings.

    A closing bracket at depth 0 is ignored, so the depth is the running bracket balance minus
    its running minimum.
    """
    with_balance = _pieces(branded_food).selectExpr(
        "*",
        f"sum({_BRACKET_DEPTH_DELTA}) {_CUMULATIVE_WINDOW} - {_BRACKET_DEPTH_DELTA} AS balance",
    )
    entries = with_balance.select(
        "fdc_id",
        *aliased_columns(
            position=f"int(count(ingredient) {_CUMULATIVE_WINDOW})",
            ingredient="ingredient",
            depth=f"int(balance - min(balance) {_CUMULATIVE_WINDOW})",
        ),
    )
    return entries.filter("ingredient IS NOT NULL")


def find_frequent_ingredient_sets(
    branded_food: DataFrame, min_percent: int = 1, max_size: int = 3
) -> DataFrame:
    """Return the ingredient sets found in at least two lists and ``min_percent`` of all lists, with support and lift."""
    ingredients = (
        _pieces(branded_food)
        .groupBy("fdc_id")
        .agg(*aliased_columns(basket="collect_set(ingredient)"))
    )
    baskets, metrics = materialize_with_metrics(
        ingredients.filter("size(basket) > 0"), "baskets", n="count(*)"
    )
    n_lists = metrics["n"]
    min_count = max(2, -(-n_lists * min_percent // 100))
    expected_support = (
        f"aggregate(member_counts, 1D, (product, n) -> product * (n / {n_lists}))"
    )
    return find_frequent_itemsets(baskets, "fdc_id", min_count, max_size).select(
        *aliased_columns(
            ingredient_set="array_join(members, ', ')",
            set_size="size(members)",
            n_foods="n_baskets",
            support=f"n_baskets / {n_lists}",
            lift=f"n_baskets / {n_lists} / {expected_support}",
        )
    )


def _pieces(branded_food: DataFrame) -> DataFrame:
    """Split each ingredient list after every delimiter. ``ingredient`` is null for headings and empty segments."""
    ingredient_lists = repartition_by_key(
        branded_food.select("fdc_id", "ingredients").filter("ingredients IS NOT NULL"),
        "fdc_id",
    )
    split_expr = f"split(ingredients || ',', {_AFTER_DELIMITER})"
    segments = ingredient_lists.selectExpr(
        "fdc_id", f"posexplode({split_expr}) AS (piece_no, piece)"
    )
    normalized_text = normalize_and_collapse_spaces(
        "IF(endswith(piece, ':'), '', left(piece, length(piece) - 1))"
    )
    return segments.select(
        "fdc_id",
        "piece_no",
        *aliased_columns(
            delimiter="right(piece, 1)", ingredient=f"nullif({normalized_text}, '')"
        ),
    )
