"""Profiles: one searchable row per measured food.

``food_profiles`` reads a dump with unique keys and avoids duplicating food text per measurement.
``build_profiles`` reads a long table and a matrix, and ``build_profiles_per_dump`` reads several raw
dumps at once. In those two cases a food's rows may conflict, so the first non-blank value is used.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from larder.functions.sql import array_literal, literal, aliased_columns
from larder.functions.text import nonblank, search_text
from larder.nutrition.cells import (
    FOOD_BASIS_EXPR,
    first_measurements,
    build_label_columns,
)
from larder.nutrition.foods import SCALING_COLUMNS, join_foods
from larder.nutrition.labels import (
    CANONICAL_ENERGY,
    ENERGY_RULES,
    PROTEIN_RULES,
    rank_labels,
    get_preferred_label,
    collect_labels,
    filter_by_label_rules,
)
from larder.nutrition.matrix import Matrix
from larder.nutrition.measurements import build_nutrient_dimension
from larder.operators.columns import derive_columns, select_available
from larder.operators.joins import fits_broadcast, skew_join
from larder.operators.partitioning import estimate_task_count
from larder.operators.ranking import first_nonblank
from larder.schema import (
    DISPLAY_FIELDS,
    PER_100G,
    PER_100ML,
    PROFILE_ATTRIBUTES,
    PROFILE_COLUMNS,
)
from larder.sources.dump import FOOD_RECORD_ORDER, Dump
from larder.workspace import materialize

METRIC_RULES = {"protein_g": PROTEIN_RULES, "energy_kcal": ENERGY_RULES}
_SEARCH_TEXT_EXPR = f"{search_text(*DISPLAY_FIELDS)} AS search_text"
# Product label text is much larger in memory than on disk, so its joins use partitions smaller by this factor.
_TEXT_EXPANSION_FACTOR = 8


class Profiles(NamedTuple):
    """The profile rows and the source nutrient labels of protein_g and energy_kcal."""

    rows: DataFrame
    labels: dict[str, str | None]


def nullify_blanks(foods: DataFrame, *columns: str) -> DataFrame:
    """Replace blank strings with null in the given columns, matching the profile output."""
    return derive_columns(foods, **{name: nonblank(name) for name in columns})


def get_profile_attributes(dump: Dump, *columns: str) -> DataFrame:
    """Return profile text columns without nutrient amounts. Large tables are joined in smaller partitions."""
    measured_ids = (
        dump["food_nutrient"].select("fdc_id").filter("fdc_id IS NOT NULL").distinct()
    )
    foods = join_foods(measured_ids, dump, *columns)
    if not fits_broadcast(foods):
        n_partitions = estimate_task_count(foods, _TEXT_EXPANSION_FACTOR)
        tables = {
            name: dump[name].repartition(n_partitions, "fdc_id")
            for name in ("food", "branded_food")
        }
        foods = join_foods(
            measured_ids.repartition(n_partitions, "fdc_id"),
            dump.with_tables(**tables),
            *columns,
        )
    return nullify_blanks(foods, *columns)


def get_profile_texts(dump: Dump) -> DataFrame:
    """Return each profile's food type and six searchable fields."""
    return get_profile_attributes(
        dump, "data_type_norm", *DISPLAY_FIELDS, "ingredients"
    ).selectExpr("*", _SEARCH_TEXT_EXPR)


def food_profiles(
    dump: Dump, attributes: Sequence[str] = PROFILE_ATTRIBUTES, all_foods: bool = True
) -> Profiles:
    """Build profiles from a dump with unique keys. ``attributes`` must include the display fields.

    If ``all_foods`` is False, only protein and energy measurements are read, which is enough for browsing.
    """
    label_columns = build_label_columns(
        dump, (*PROTEIN_RULES, *ENERGY_RULES), *attributes, all_foods=all_foods
    )
    metric_exprs = {
        name: label_columns.chosen(rules) for name, rules in METRIC_RULES.items()
    }
    return _finalize_profiles(
        derive_columns(
            nullify_blanks(label_columns.foods, *attributes), **metric_exprs
        ),
        label_columns.columns,
    )


def has_volume_basis() -> str:
    """Return a SQL aggregate that checks whether any long table row has an amount per 100 ml."""
    return "bool_or(amount_per_100ml IS NOT NULL)"


def join_key_metrics(foods: DataFrame, matrix_100g: Matrix) -> DataFrame:
    """Left join protein_g and energy_kcal from the per-100 g matrix. Missing columns yield null."""
    metric_labels = {
        "protein_g": get_preferred_label(matrix_100g.columns, PROTEIN_RULES),
        "energy_kcal": CANONICAL_ENERGY,
    }
    return foods.join(
        matrix_100g.pick(metric_labels).select("fdc_id", *metric_labels),
        "fdc_id",
        "left",
    )


def build_profiles(long_df: DataFrame, matrix_100g: Matrix) -> Profiles:
    """Build profiles from a long table with ``row_seq``. Record order columns, if present, break ties."""
    tiebreakers = [name for name in FOOD_RECORD_ORDER if name in long_df.columns]
    # A food's rows nearly always share the same attributes, so deduplicating by hash aggregation leaves few candidates.
    variants = (
        long_df.filter("fdc_id IS NOT NULL")
        .groupBy("fdc_id", *PROFILE_ATTRIBUTES, *tiebreakers)
        .agg(*aliased_columns(row_seq="min(row_seq)", has_100ml=has_volume_basis()))
    )
    foods = _aggregate_first_attributes(
        variants, ["fdc_id"], f"struct({', '.join(['row_seq', *tiebreakers])})"
    )
    return _finalize_profiles(join_key_metrics(foods, matrix_100g), matrix_100g.columns)


def build_profiles_per_dump(dump: Dump) -> DataFrame:
    """Build profiles from several raw dumps, selecting ``protein_col`` and ``energy_label`` per dump."""
    dump, keys = dump.without_copies(), dump.key("fdc_id")
    amount_counts = (
        dump["food_nutrient"]
        .filter("fdc_id IS NOT NULL")
        .groupBy(*keys)
        .agg(*aliased_columns(n_amounts="count(amount)"))
    )
    variants = join_foods(
        amount_counts, dump, *PROFILE_ATTRIBUTES, *SCALING_COLUMNS
    ).selectExpr(
        "*",
        f"n_amounts > 0 AND {FOOD_BASIS_EXPR} <=> {literal(PER_100ML)} AS has_100ml",
    )
    order_by = ", ".join(dump.record_order("food", "food_category", "branded_food"))
    foods = _aggregate_first_attributes(variants, keys, f"struct({order_by})")

    cells, selected_labels = _get_candidate_cells(dump)
    cell_maps = cells.groupBy(*keys).agg(
        *aliased_columns(
            cells="map_from_entries(collect_list(struct(nutrient_col, value)))"
        )
    )
    df = skew_join(
        foods.join(cell_maps, keys, "left"),
        selected_labels,
        dump.scope,
        "left",
        spread_by="fdc_id",
    )
    df = df.selectExpr(
        "*",
        "cells[protein_col] AS protein_g",
        "cells[energy_label] AS energy_kcal",
        _SEARCH_TEXT_EXPR,
    )
    return df.select(*dump.key(*PROFILE_COLUMNS), "protein_col", "energy_label")


def _get_candidate_cells(dump: Dump) -> tuple[DataFrame, DataFrame]:
    """Return the candidate per-100 g protein and energy cells, and the preferred labels for each dump."""
    nutrients = filter_by_label_rules(
        build_nutrient_dimension(dump["nutrient"]), (*PROTEIN_RULES, *ENERGY_RULES)
    )
    labels_df = nutrients.select("nutrient_col").distinct()
    candidate_labels = [row.nutrient_col for row in collect_labels(labels_df)]
    ranked_arrays = {
        "protein_col": array_literal(
            rank_labels(candidate_labels, PROTEIN_RULES), "string"
        ),
        "energy_label": array_literal(
            rank_labels(candidate_labels, ENERGY_RULES), "string"
        ),
    }
    is_candidate = (
        f"array_contains(concat({', '.join(ranked_arrays.values())}), nutrient_col)"
    )
    cells = first_measurements(dump).filter(
        f"value_basis = {literal(PER_100G)} AND {is_candidate}"
    )
    cells = materialize(cells, "candidate-cells")
    preferred_label_exprs = {
        name: f"get({ranked_array}, int(min(nullif(array_position({ranked_array}, nutrient_col), 0))) - 1)"
        for name, ranked_array in ranked_arrays.items()
    }
    return cells, materialize(
        cells.groupBy(*dump.scope).agg(*aliased_columns(**preferred_label_exprs)),
        "label-choices",
    )


def _aggregate_first_attributes(
    variants: DataFrame, keys: list[str], order_by: str
) -> DataFrame:
    attribute_aggs = first_nonblank(PROFILE_ATTRIBUTES, order_by)
    return variants.groupBy(*keys).agg(
        *attribute_aggs, *aliased_columns(has_100ml="bool_or(has_100ml)")
    )


def _finalize_profiles(df: DataFrame, labels: Collection[str]) -> Profiles:
    metric_labels = {
        name: get_preferred_label(labels, rules) for name, rules in METRIC_RULES.items()
    }
    return Profiles(
        select_available(df.selectExpr("*", _SEARCH_TEXT_EXPR), PROFILE_COLUMNS),
        metric_labels,
    )
