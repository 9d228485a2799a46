"""Deduplicate measurements to one value per food and nutrient label: the first usable one in file order.

A value's basis depends only on its food, so measurements are aggregated to one raw amount per food
and label before foods are joined. This limits skew: even a food with a third of all measurements is
reduced to a few dozen rows per task before the shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from larder.functions.numbers import is_finite
from larder.functions.servings import BRANDED, per_100g, per_100ml
from larder.functions.sql import (
    array_literal,
    case_when,
    literal,
    aliased_columns,
    is_in,
)
from larder.nutrition.foods import SCALING_COLUMNS, build_food_dimension, join_foods
from larder.nutrition.labels import (
    LabelRule,
    get_preferred_label,
    collect_labels,
    filter_by_label_rules,
)
from larder.nutrition.measurements import join_nutrient, build_nutrient_dimension
from larder.operators.joins import (
    MAX_HOT_KEYS,
    fits_broadcast,
    find_hot_keys,
    skew_join,
)
from larder.operators.partitioning import estimate_task_count
from larder.operators.ranking import keep_first
from larder.schema import PER_100G, PER_100ML
from larder.sources.dump import RECORD_ORDER, Dump
from larder.workspace import materialize_with_metrics

# The basis to which a food's amounts can be scaled; null if they remain per serving.
FOOD_BASIS_EXPR = case_when(
    {
        f"data_type_norm <> {literal(BRANDED)} OR serving_size_g IS NOT NULL": literal(
            PER_100G
        ),
        "serving_size_ml IS NOT NULL": literal(PER_100ML),
    }
)
CELL_COLUMNS = (
    "fdc_id",
    "value_basis",
    "nutrient_col",
    "row_seq",
    "value",
    "n_candidates",
)
# A measurement takes only a few bytes on disk, so tasks that hold them in memory get less input by this factor.
_MEASUREMENT_EXPANSION_FACTOR = 4


def aggregate_first_amounts(
    measurements: DataFrame, keys: Sequence[str] = ("fdc_id",)
) -> DataFrame:
    """Return the raw ``amount`` with the lowest ``row_seq`` and the candidate count for each food and label."""
    candidates = measurements.filter("fdc_id IS NOT NULL AND amount IS NOT NULL")
    return candidates.groupBy(*keys, "nutrient_col").agg(
        *aliased_columns(
            amount="min_by(amount, row_seq)",
            row_seq="min(row_seq)",
            n_candidates="count(*)",
        )
    )


def scale_amounts(amounts: DataFrame, dump: Dump, *food_columns: str) -> DataFrame:
    """Scale the output of ``aggregate_first_amounts`` into matrix cells, dropping foods that have no basis."""
    with_basis = _assign_value_basis(amounts, dump, food_columns, ["nutrient_col"])
    return with_basis.selectExpr(
        "*", f"{_scaled_amount_expr('amount')} AS value"
    ).select(*dump.key(*CELL_COLUMNS), *food_columns)


def first_measurements(dump: Dump, *food_columns: str) -> DataFrame:
    """Return one row per matrix cell, with the requested food columns."""
    return scale_amounts(_get_first_amounts(dump), dump, *food_columns)


def finite_cells(
    dump: Dump, *food_columns: str, basis: str | None = PER_100G
) -> DataFrame:
    """Return the cells with finite values on the given ``basis``, or on both bases if it is None."""
    cells = first_measurements(dump, *food_columns).filter(is_finite("value"))
    return cells.filter(f"value_basis = {literal(basis)}") if basis else cells


def build_sparse_rows(dump: Dump, *food_columns: str) -> DataFrame:
    """Build one row per food and basis, with a ``cells`` map from label to value."""
    measurements = dump["food_nutrient"]
    n_partitions = estimate_task_count(measurements, _MEASUREMENT_EXPANSION_FACTOR)
    if not fits_broadcast(build_food_dimension(dump, *SCALING_COLUMNS)):
        # Co-partition the food tables. With fewer than spark.sql.shuffle.partitions, the join would shuffle again.
        n_partitions = max(
            n_partitions,
            int(measurements.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        food_tables = {
            name: dump[name].repartition(n_partitions, *dump.key("fdc_id"))
            for name in ("food", "branded_food")
        }
        dump = dump.with_tables(**food_tables)
    amounts_by_food = (
        _get_first_amounts(
            dump.with_tables(
                food_nutrient=_partition_amounts_by_food(dump, n_partitions)
            )
        )
        .sortWithinPartitions(*dump.key("fdc_id"))
        .groupBy(*dump.key("fdc_id"))
        .agg(
            *aliased_columns(
                amounts="map_from_entries(collect_list(struct(nutrient_col, amount)))"
            )
        )
    )
    cells_expr = f"transform_values(amounts, (label, amount) -> {_scaled_amount_expr('amount')}) AS cells"
    return _assign_value_basis(amounts_by_food, dump, food_columns, []).selectExpr(
        *dump.key("fdc_id"), "value_basis", cells_expr, *food_columns
    )


class LabelColumns(NamedTuple):
    """One row per measured food, plus the column name of each label that has at least one value."""

    foods: DataFrame
    columns: dict[str, str]

    def chosen(self, rules: Sequence[LabelRule]) -> str:
        """Return the column of the label preferred by ``rules``, or a SQL null if none matches."""
        return self.columns.get(
            get_preferred_label(self.columns, rules), "double(NULL)"
        )


def build_label_columns(
    dump: Dump, rules: Sequence[LabelRule], *food_columns: str, all_foods: bool = True
) -> LabelColumns:
    """Pivot the labels that match ``rules`` into per-100 g columns, without building the whole matrix.

    ``has_100g`` and ``has_100ml`` indicate which matrix has a row for the food. This takes one pass over
    the measurements and one shuffle of a fixed-width row per food. The dump's keys must be unique.
    If ``all_foods`` is False, measurements with other labels are filtered out first and ignored entirely.
    """
    nutrients = filter_by_label_rules(
        build_nutrient_dimension(dump["nutrient"]), rules
    ).select("nutrient_id", "nutrient_col")
    labels = sorted(
        row.nutrient_col
        for row in collect_labels(nutrients.select("nutrient_col").distinct())
    )
    column_names = {label: f"cell_{index}" for index, label in enumerate(labels, 1)}
    label_index_expr = (
        f"array_position({array_literal(labels, 'string')}, nutrient_col)"
    )
    indexed_nutrients = nutrients.selectExpr(
        "nutrient_id", f"{label_index_expr} AS label"
    )
    first_amount_exprs = {
        name: f"min_by(amount, IF(amount IS NOT NULL AND label = {index}, row_seq, NULL))"
        for index, name in enumerate(column_names.values(), 1)
    }
    measurements = dump["food_nutrient"].filter("fdc_id IS NOT NULL")
    labelled = skew_join(
        measurements,
        indexed_nutrients,
        ["nutrient_id"],
        "left" if all_foods else "inner",
        spread_by="row_seq",
    )
    amounts = labelled.groupBy("fdc_id").agg(
        *aliased_columns(has_amount="count(amount) > 0", **first_amount_exprs)
    )
    foods = join_foods(amounts, dump, *SCALING_COLUMNS, *food_columns).select(
        "fdc_id",
        *food_columns,
        *aliased_columns(
            has_100g=f"has_amount AND {FOOD_BASIS_EXPR} <=> {literal(PER_100G)}",
            has_100ml=f"has_amount AND {FOOD_BASIS_EXPR} <=> {literal(PER_100ML)}",
            **{
                name: per_100g(name, "data_type_norm", "serving_size_g")
                for name in first_amount_exprs
            },
        ),
    )
    count_exprs = {name: f"count({name})" for name in first_amount_exprs}
    materialized, non_null_counts = materialize_with_metrics(
        foods, "label-columns", n_foods="count(*)", **count_exprs
    )
    return LabelColumns(
        materialized,
        {label: name for label, name in column_names.items() if non_null_counts[name]},
    )


def _partition_amounts_by_food(dump: Dump, n_partitions: int) -> DataFrame:
    """Repartition the usable measurements by food in one shuffle, before labels are joined.

    To limit skew, foods that are hot keys keep only their first measurement of each nutrient.
    """
    food_key = dump.key("fdc_id")
    valid_measurements = dump["food_nutrient"].filter(
        "fdc_id IS NOT NULL AND amount IS NOT NULL"
    )
    amounts = valid_measurements.select(*food_key, "nutrient_id", "row_seq", "amount")
    key_hash = f"xxhash64({', '.join(food_key)})"
    if not fits_broadcast(amounts) and (
        hot_keys := find_hot_keys(
            amounts, key_hash, min(MAX_HOT_KEYS, 4 * n_partitions)
        )
    ):
        is_hot = is_in(key_hash, hot_keys)
        deduplicated = keep_first(
            amounts.filter(is_hot),
            [*food_key, "nutrient_id"],
            [asc_nulls_last("row_seq")],
        )
        amounts = amounts.filter(f"NOT ({is_hot})").unionByName(deduplicated)
    return amounts.repartition(n_partitions, *food_key)


def _get_first_amounts(dump: Dump) -> DataFrame:
    return aggregate_first_amounts(
        join_nutrient(dump["food_nutrient"], dump), dump.key("fdc_id")
    )


def _assign_value_basis(
    amounts: DataFrame, dump: Dump, food_columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    joined = join_foods(amounts, dump, *SCALING_COLUMNS, *food_columns)
    with_basis = joined.selectExpr("*", f"{FOOD_BASIS_EXPR} AS value_basis").filter(
        "value_basis IS NOT NULL"
    )
    if not dump.raw:
        return with_basis
    # If a food has duplicate records, scale by the first record for each basis.
    order_columns = [
        column for column in RECORD_ORDER.values() if column in with_basis.columns
    ]
    return keep_first(
        with_basis, dump.key("fdc_id", "value_basis", *keys), order_columns
    )


def _scaled_amount_expr(amount: str) -> str:
    per_100g_expr = per_100g(amount, "data_type_norm", "serving_size_g")
    return f"coalesce({per_100g_expr}, {per_100ml(amount, 'data_type_norm', 'serving_size_ml')})"
