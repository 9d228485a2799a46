"""Rules for selecting protein and energy labels and for naming matrix columns.

A label is selected once per matrix rather than per food, so that a column does not mix
values obtained by different methods.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from larder.functions.sql import literal

CANONICAL_ENERGY = "Energy_kcal_canonical"
MATRIX_KEYS = ("fdc_id", "description", "data_type_norm")
UNLABELLED = "_unlabelled"

# Exact labels of the nutrients reported alongside energy.
KEY_NUTRIENT_LABELS = {
    "protein_g": "Protein (G)",
    "fat_g": "Total lipid (fat) (G)",
    "carbohydrate_g": "Carbohydrate, by difference (G)",
    "sodium_mg": "Sodium, Na (MG)",
}
KEY_NUTRIENTS = ("energy_kcal", *KEY_NUTRIENT_LABELS)


class LabelRule(NamedTuple):
    """A Python predicate on a label and the equivalent SQL condition on ``nutrient_col``."""

    passes: Callable[[str], bool]
    condition: str


def starts_with(prefix: str) -> LabelRule:
    """Return a rule matching labels whose lowercase form starts with ``prefix``."""
    return LabelRule(
        lambda label: label.lower().startswith(prefix),
        f"startswith(lower(nutrient_col), {literal(prefix)})",
    )


def contains(*substrings: str) -> LabelRule:
    """Return a rule matching labels whose lowercase form contains all of ``substrings``."""
    condition = " AND ".join(
        f"contains(lower(nutrient_col), {literal(substring)})"
        for substring in substrings
    )
    return LabelRule(
        lambda label: all(substring in label.lower() for substring in substrings),
        condition,
    )


def exactly(text: str) -> LabelRule:
    """Return a rule matching ``text`` exactly, including case."""
    return LabelRule(lambda label: label == text, f"nutrient_col = {literal(text)}")


def filter_by_label_rules(df: DataFrame, rules: Sequence[LabelRule]) -> DataFrame:
    """Keep the rows whose ``nutrient_col`` matches at least one rule."""
    return df.filter(" OR ".join(rule.condition for rule in rules))


# Label variants used across releases, in order of preference.
PROTEIN_RULES = (starts_with("protein (g"),)
ENERGY_RULES = (
    starts_with("energy (kcal)"),
    contains("atwater specific", "(kcal)"),
    contains("atwater general", "(kcal)"),
)
KILOJOULE_RULE = starts_with("energy (kj)")


def rank_labels(labels: Iterable[str], rules: Sequence[LabelRule]) -> list[str]:
    """Return the matching labels, ordered by first matching rule and then by code point."""
    sorted_labels = sorted(labels)
    return list(
        dict.fromkeys(
            label for rule in rules for label in sorted_labels if rule.passes(label)
        )
    )


def get_preferred_label(
    labels: Iterable[str], rules: Sequence[LabelRule]
) -> str | None:
    """Return the highest-ranked matching label, or None if no label matches."""
    return next(iter(rank_labels(labels, rules)), None)


def column_names(labels: Iterable[str]) -> dict[str, str]:
    """Map each label to a unique column name, in code point order.

    Column names are case-insensitive in Spark and Parquet readers, so colliding names get a numeric suffix.
    """
    used_names = {_normalize_case(name) for name in (*MATRIX_KEYS, CANONICAL_ENERGY)}
    names = {}
    for label in sorted(labels):
        base_name = label or UNLABELLED
        candidates = (
            base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
        )
        names[label] = next(
            name for name in candidates if _normalize_case(name) not in used_names
        )
        used_names.add(_normalize_case(names[label]))
    return names


def collect_labels(labels_df: DataFrame) -> list[Row]:
    """Collect labels to the driver, raising ValueError if there are more than ``spark.sql.pivotMaxValues``."""
    limit = int(labels_df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = labels_df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"There are more than {limit} nutrient labels; raise spark.sql.pivotMaxValues"
        )
    return rows


def _normalize_case(name: str) -> str:
    return name.upper().casefold()
