"""Food-by-nutrient matrices with one column per nutrient label in the data."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from larder.functions.numbers import finite_or_null
from larder.functions.sql import array_literal, literal, aliased_columns, quoted
from larder.functions.text import nonblank
from larder.nutrition.cells import LabelColumns, build_label_columns, build_sparse_rows
from larder.nutrition.labels import (
    CANONICAL_ENERGY,
    ENERGY_RULES,
    KEY_NUTRIENT_LABELS,
    MATRIX_KEYS,
    get_preferred_label,
    collect_labels,
    column_names,
    exactly,
)
from larder.schema import LONG_TABLE, PER_100G, PER_100ML
from larder.session import aggregating_in_order
from larder.sources import files
from larder.sources.csv_files import csv_sink, scan_export
from larder.sources.dump import Dump
from larder.workspace import materialize

KEY_NUTRIENT_RULES = {
    "energy_kcal": ENERGY_RULES,
    **{name: (exactly(label),) for name, label in KEY_NUTRIENT_LABELS.items()},
}
_LABEL_FILE = "_labels.json"


@dataclass(frozen=True)
class Matrix:
    """A wide table with one row per food. ``columns`` maps each label to its value column, in column order."""

    rows: DataFrame
    columns: dict[str, str]

    @classmethod
    def read_csv(cls, spark: SparkSession, path: str) -> "Matrix":
        """Read a matrix written by ``write_csv``."""
        columns = files.read_json(spark, files.join_path(path, _LABEL_FILE))
        schema = {key: LONG_TABLE[key] for key in MATRIX_KEYS} | dict.fromkeys(
            columns.values(), "double"
        )
        return cls(scan_export(spark, path, schema), columns)

    def write_csv(self, path: str) -> int:
        """Write the matrix as CSV with a JSON sidecar mapping labels to column names. Return the row count."""
        n_rows = csv_sink(self.rows, path)["n_rows"]
        files.write_json(
            self.rows.sparkSession, files.join_path(path, _LABEL_FILE), self.columns
        )
        return n_rows

    def pick(self, labels_by_alias: Mapping[str, str | None]) -> DataFrame:
        """Select the key columns and each label's values under its alias. Missing labels yield null columns."""
        null_col = expr("double(NULL)")
        values = (
            quoted(self.columns[label]) if label in self.columns else null_col
            for label in labels_by_alias.values()
        )
        return self.rows.select(*MATRIX_KEYS, *values).toDF(
            *MATRIX_KEYS, *labels_by_alias
        )

    def cells(self) -> DataFrame:
        """Unpivot to one row per non-null cell, with its label and 1-based value column position ``column_no``."""
        value_columns = [f"value_{i}" for i in range(len(self.columns))]
        # Pack the values into one array first, because Spark skips whole-stage codegen above 100 input columns.
        packed = self.rows.toDF(*MATRIX_KEYS, *value_columns).selectExpr(
            *MATRIX_KEYS,
            f"CAST(array({', '.join(value_columns)}) AS array<double>) AS row_values",
        )
        exploded = packed.selectExpr(
            *MATRIX_KEYS, "posexplode_outer(row_values) AS (place, value)"
        )
        label_expr = f"{array_literal(self.columns, 'string')}[place] AS nutrient_col"
        return exploded.filter("value IS NOT NULL").selectExpr(
            *MATRIX_KEYS, label_expr, "place + 1 AS column_no", "value"
        )

    def sparse(self, labels: Iterable[str]) -> DataFrame:
        """Return one ``cells`` map per food, from the given labels to their values, omitting nulls."""
        labels_by_alias = {
            f"value_{i}": label for i, label in enumerate(dict.fromkeys(labels))
        }
        packed = self.pick(labels_by_alias).selectExpr(
            f"CAST(array({', '.join(labels_by_alias)}) AS array<double>) AS row_values"
        )
        map_expr = f"map_from_arrays({array_literal(labels_by_alias.values(), 'string')}, row_values)"
        return packed.selectExpr(
            f"map_filter({map_expr}, (label, value) -> value IS NOT NULL) AS cells"
        )

    def filled(self, labels: Iterable[str]) -> list[str]:
        """Return the given labels that have at least one non-null value. Only their columns are read."""
        labels_by_alias = {f"value_{i}": label for i, label in enumerate(labels)}
        if not labels_by_alias:
            return []
        counts = (
            self.pick(labels_by_alias)
            .selectExpr(*(f"count({alias})" for alias in labels_by_alias))
            .first()
        )
        return [
            label for label, count in zip(labels_by_alias.values(), counts) if count
        ]

    def key_nutrients(self) -> DataFrame:
        """Return energy, protein, fat, carbohydrate and sodium under fixed names. Non-finite values become null."""
        labels = {"energy_kcal": CANONICAL_ENERGY, **KEY_NUTRIENT_LABELS}
        return self.pick(labels).select(
            "fdc_id",
            *aliased_columns(**{name: finite_or_null(name) for name in labels}),
        )


def get_matrix_rows(dump: Dump, basis: str | None = None) -> DataFrame:
    """Materialize the sparse rows that the matrices are pivoted from, for one basis or for both."""
    sparse_rows = build_sparse_rows(dump, *MATRIX_KEYS[1:])
    with aggregating_in_order(sparse_rows.sparkSession):
        return materialize(
            _filter_by_basis(sparse_rows, basis) if basis else sparse_rows,
            "matrix-rows",
        )


def collect_distinct_labels(sparse_rows: DataFrame) -> list[str]:
    """Collect the distinct labels used as keys in the ``cells`` maps."""
    return [
        row.label
        for row in collect_labels(
            sparse_rows.selectExpr("explode(map_keys(cells)) AS label").distinct()
        )
    ]


def pivot(sparse_rows: DataFrame, labels: Iterable[str]) -> Matrix:
    """Pivot sparse rows to one column per label. ``labels`` must include every label in the rows."""
    columns = column_names(labels)
    position_expr = f"array_position({array_literal(columns, 'string')}, label)"
    indexed = sparse_rows.selectExpr(
        *MATRIX_KEYS,
        f"transform_keys(cells, (label, value) -> {position_expr}) AS cells",
    )
    value_exprs = (f"cells[{position}]" for position in range(1, len(columns) + 1))
    return Matrix(
        indexed.selectExpr(*MATRIX_KEYS, *value_exprs).toDF(
            *MATRIX_KEYS, *columns.values()
        ),
        columns,
    )


def add_canonical_energy(matrix: Matrix) -> Matrix:
    """Append a copy of the preferred kcal column, if the matrix has one."""
    label = get_preferred_label(matrix.columns, ENERGY_RULES)
    if label is None:
        return matrix
    df = matrix.rows.withColumn(CANONICAL_ENERGY, col(quoted(matrix.columns[label])))
    return Matrix(df, {**matrix.columns, CANONICAL_ENERGY: CANONICAL_ENERGY})


def pivot_per_100g(sparse_rows: DataFrame) -> Matrix:
    """Pivot the output of ``get_matrix_rows`` to the per-100 g matrix and add the canonical energy column."""
    mass_rows = _filter_by_basis(sparse_rows, PER_100G)
    return add_canonical_energy(pivot(mass_rows, collect_distinct_labels(mass_rows)))


def pivot_per_100ml(sparse_rows: DataFrame) -> Matrix:
    """Pivot the output of ``get_matrix_rows`` to the per-100 ml matrix. Without volume values, ``columns`` is empty."""
    volume_rows = _filter_by_basis(sparse_rows, PER_100ML)
    return pivot(volume_rows, collect_distinct_labels(volume_rows))


def build_key_nutrients(dump: Dump, *food_columns: str) -> DataFrame:
    """Return every measured food with its five key nutrients per 100 g and ``food_columns``, with blanks as null."""
    label_columns = build_label_columns(
        dump,
        [rule for rules in KEY_NUTRIENT_RULES.values() for rule in rules],
        *food_columns,
    )
    return _select_key_nutrients(
        label_columns, KEY_NUTRIENT_RULES, food_columns, "has_100g", "has_100ml"
    )


def key_nutrient_matrix(dump: Dump, *food_columns: str) -> DataFrame:
    """Return the foods of the per-100 g matrix with a fixed schema, for reports and models."""
    return (
        build_key_nutrients(dump, *food_columns)
        .filter("has_100g")
        .drop("has_100g", "has_100ml")
    )


def build_key_nutrient_subset(
    dump: Dump, nutrient_names: Sequence[str], *food_columns: str
) -> DataFrame:
    """Return selected ``key_nutrient_matrix`` columns, at least for the foods with a value in any of them."""
    rules = [rule for name in nutrient_names for rule in KEY_NUTRIENT_RULES[name]]
    return _select_key_nutrients(
        build_label_columns(dump, rules, *food_columns, all_foods=False),
        nutrient_names,
        food_columns,
    )


def _select_key_nutrients(
    label_columns: LabelColumns,
    nutrient_names: Iterable[str],
    food_columns: Sequence[str],
    *extra_columns: str,
) -> DataFrame:
    text_cols = aliased_columns(**{name: nonblank(name) for name in food_columns})
    value_cols = aliased_columns(
        **{
            name: finite_or_null(label_columns.chosen(KEY_NUTRIENT_RULES[name]))
            for name in nutrient_names
        }
    )
    return label_columns.foods.select("fdc_id", *text_cols, *value_cols, *extra_columns)


def _filter_by_basis(df: DataFrame, basis: str) -> DataFrame:
    return df.filter(f"value_basis = {literal(basis)}")
