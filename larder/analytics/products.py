"""Product version history. A republished product gets a new fdc_id but keeps its barcode or name."""

from pyspark.sql import DataFrame

from larder.functions.numbers import is_finite
from larder.functions.sql import case_when, literal, aliased_columns
from larder.functions.text import normalize_barcode, normalize_text, nonblank
from larder.nutrition.cells import build_sparse_rows
from larder.operators.components import connected_components
from larder.operators.joins import skew_join
from larder.operators.ranking import with_position
from larder.sources.dump import Dump
from larder.workspace import materialize

SHORTEST_GTIN, GTIN_DIGITS = 8, 14


def get_labelled_foods(food: DataFrame, branded_food: DataFrame) -> DataFrame:
    """Return the foods that have a product label, with a nullable, normalized ``barcode``."""
    labels = branded_food.selectExpr(
        "fdc_id", "brand_owner", f"{normalize_barcode('gtin_upc')} AS barcode"
    )
    return labels.join(
        food.select("fdc_id", "description", "publication_date"), "fdc_id"
    )


def audit_barcodes(branded_food: DataFrame) -> DataFrame:
    """Count each brand owner's product labels by barcode status: missing, malformed, bad check digit or valid.

    A barcode must have at least eight digits, including leading zeros.
    """
    padded_barcode = f"lpad(barcode, {GTIN_DIGITS}, '0')"
    checksum = " + ".join(
        f"{1 if i % 2 else 3} * int(substr({padded_barcode}, {i + 1}, 1))"
        for i in range(GTIN_DIGITS)
    )
    n_digits = "regexp_count(gtin_upc, '[0-9]')"
    state_conditions = {
        "missing": f"{nonblank('gtin_upc')} IS NULL",
        "malformed": f"barcode IS NULL OR length(barcode) > {GTIN_DIGITS} OR {n_digits} < {SHORTEST_GTIN}",
        "bad_check_digit": f"({checksum}) % 10 <> 0",
        "valid": "true",
    }
    state_expr = case_when(
        {condition: literal(name) for name, condition in state_conditions.items()}
    )
    labels = branded_food.selectExpr("*", f"{normalize_barcode('gtin_upc')} AS barcode")
    with_state = labels.select(
        *aliased_columns(
            owner_key=normalize_text(nonblank("brand_owner")), state=state_expr
        )
    )
    count_exprs = {
        f"n_{name}": f"count_if(state = {literal(name)})" for name in state_conditions
    }
    return with_state.groupBy("owner_key").agg(
        *aliased_columns(n_labels="count(*)", **count_exprs)
    )


def get_latest_products(products: DataFrame) -> DataFrame:
    """Return the latest version per barcode from ``get_labelled_foods`` output. Undated versions count as oldest."""
    grouped = products.filter("barcode IS NOT NULL").groupBy("barcode")
    return grouped.agg(
        *aliased_columns(
            last="max(struct(publication_date, fdc_id, description))",
            n_versions="count(*)",
            first_published="min(publication_date)",
        )
    ).select(
        "barcode",
        "last.fdc_id",
        "last.description",
        "last.publication_date",
        "n_versions",
        "first_published",
    )


def find_reformulations(dump: Dump, tolerance: float = 0.1) -> DataFrame:
    """Return the nutrient values whose relative change from the previous version exceeds ``tolerance``."""
    versions = get_labelled_foods(dump["food"], dump["branded_food"]).filter(
        "barcode IS NOT NULL"
    )
    with_cells = versions.select("barcode", "publication_date", "fdc_id").join(
        build_sparse_rows(dump), "fdc_id", "left"
    )
    # Self-join consecutive versions on position to avoid skew: a placeholder barcode can have any number of versions.
    ranked_versions = with_position(
        with_cells, ["barcode"], ["publication_date", "fdc_id"]
    )
    previous_versions = ranked_versions.selectExpr(
        "barcode",
        "position + 1 AS position",
        "value_basis",
        "fdc_id AS previous_fdc_id",
        "cells AS old_cells",
    )
    value_pairs = (
        ranked_versions.join(previous_versions, ["barcode", "position", "value_basis"])
        .selectExpr("*", "explode(cells) AS (nutrient_col, new_value)")
        .selectExpr("*", "old_cells[nutrient_col] AS old_value")
    )
    exceeds_tolerance = (
        f"abs(new_value - old_value) > {literal(tolerance)} * abs(old_value)"
    )
    return value_pairs.filter(
        f"{is_finite('old_value')} AND {is_finite('new_value')} AND {exceeds_tolerance}"
    ).select(
        "barcode",
        "fdc_id",
        "previous_fdc_id",
        "value_basis",
        "nutrient_col",
        "old_value",
        "new_value",
    )


def group_product_families(products: DataFrame) -> DataFrame:
    """Group ``get_labelled_foods`` output into connected components, linked by barcode or by owner and name."""
    owner = normalize_text(nonblank("brand_owner"))
    name = normalize_text(nonblank("description"))
    product_keys = materialize(
        products.select("fdc_id", "barcode", *aliased_columns(owner=owner, name=name)),
        "product-keys",
    )
    # Barcode keys use an empty owner, so they cannot collide with name keys.
    match_keys = product_keys.selectExpr(
        "fdc_id", "stack(2, '', barcode, owner, name) AS (owner, key)"
    ).dropna()
    # Link each food only to the lowest id with the same key, so n foods sharing a key produce n edges.
    first_ids = (
        match_keys.groupBy("owner", "key")
        .agg(*aliased_columns(first_id="min(fdc_id)", n="count(*)"))
        .filter("n > 1")
    )
    edges = skew_join(
        match_keys, first_ids, ["owner", "key"], "inner", spread_by="fdc_id"
    ).select("fdc_id", "first_id")
    components = connected_components(edges).withColumnRenamed("node", "fdc_id")
    family_sizes = (
        components.groupBy("root")
        .agg(*aliased_columns(family_size="count(*) + 1"))
        .withColumnRenamed("root", "family_id")
    )
    members = product_keys.join(components, "fdc_id", "left").selectExpr(
        "fdc_id", "coalesce(root, fdc_id) AS family_id"
    )
    with_size = skew_join(
        members, family_sizes, ["family_id"], "left", spread_by="fdc_id"
    )
    return with_size.selectExpr(
        "fdc_id", "family_id", "coalesce(family_size, 1) AS family_size"
    )
