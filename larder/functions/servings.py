"""SQL expressions for classifying food types and serving units, and scaling amounts to 100 g or 100 ml.

Amounts are assumed to be per serving for branded foods and per 100 g for all others. Mass and volume are
never converted into each other, because the data has no densities.
"""

from larder.functions.numbers import finite_or_null, is_finite, format_plain_decimal
from larder.functions.sql import case_when, literal, is_in
from larder.functions.text import normalize_text, strip

BRANDED, UNKNOWN = "Branded", "Unknown"

# Each rule pairs a normalized food type with keywords that must all occur in the raw type. The first match wins.
FOOD_TYPE_RULES = (
    (BRANDED, ("brand",)),
    ("Foundation", ("foundation",)),
    ("SR Legacy", ("sr", "legacy")),
    ("Survey (FNDDS)", ("fndds",)),
    ("Survey (FNDDS)", ("survey",)),
    ("Sub Sample", ("sub_sample",)),
    ("Agricultural Acquisition", ("agricultural",)),
)
FOOD_TYPES = (*dict(FOOD_TYPE_RULES), UNKNOWN)

# Accepted aliases for each serving unit, and conversion factors from volume units to millilitres.
UNIT_ALIASES = {
    "g": ("g", "gram", "grams"),
    "ml": ("ml", "milliliter", "milliliters"),
    "l": ("l", "liter", "litre", "liters", "litres"),
    "fl_oz": ("fl oz", "floz", "fluid ounce", "fluid ounces"),
}
MILLILITRES_PER_UNIT = {"ml": 1.0, "l": 1000.0, "fl_oz": 29.5735295625}


def classify_food_type(data_type: str) -> str:
    """Return the normalized food type, or ``Unknown`` if no rule matches."""
    branches = {
        " AND ".join(
            f"contains(lower({data_type}), {literal(keyword)})" for keyword in keywords
        ): literal(food_type)
        for food_type, keywords in FOOD_TYPE_RULES
    }
    return case_when(branches, literal(UNKNOWN))


def classify_unit(unit: str) -> str:
    """Map a unit to ``g``, ``ml``, ``l``, ``fl_oz`` or ``other``, ignoring case and surrounding whitespace."""
    branches = {
        is_in(normalize_text(unit), aliases): literal(name)
        for name, aliases in UNIT_ALIASES.items()
    }
    return case_when(branches, "'other'")


def is_valid_size(size: str) -> str:
    """Check that a serving size is positive and finite, and therefore safe to divide by."""
    return f"({size} > 0 AND {is_finite(size)})"


def serving_grams(size: str, unit_kind: str) -> str:
    """Return the serving size if it is valid and given in grams, otherwise null."""
    return f"IF({unit_kind} = 'g' AND {is_valid_size(size)}, {size}, NULL)"


def serving_millilitres(size: str, unit_kind: str) -> str:
    """Convert a serving size to millilitres. Return null if it is invalid or not a volume."""
    factor = case_when(
        {
            f"{unit_kind} = {literal(name)}": literal(volume)
            for name, volume in MILLILITRES_PER_UNIT.items()
        }
    )
    return f"IF({size} > 0, {finite_or_null(f'{size} * {factor}')}, NULL)"


def format_serving(size: str, unit: str, household_text: str) -> str:
    """Format a serving from its size and raw unit, e.g. ``1.5 oz``, falling back to the household measure."""
    size_with_unit = strip(f"concat({format_plain_decimal(size)}, ' ', {unit})")
    return f"IF({is_valid_size(size)} AND {unit} <> '', {size_with_unit}, nullif({household_text}, ''))"


def per_100g(amount: str, food_type: str, grams: str) -> str:
    """Return the amount per 100 g, or null for a branded food without a serving size in grams."""
    return f"IF({food_type} = {literal(BRANDED)}, {amount} * 100 / {grams}, {amount})"


def per_100ml(amount: str, food_type: str, millilitres: str) -> str:
    """Return the amount per 100 ml for a branded food with a serving size by volume, otherwise null."""
    return f"IF({food_type} = {literal(BRANDED)}, {amount} * 100 / {millilitres}, NULL)"


def format_nutrient_label(name: str, unit: str) -> str:
    """Format a nutrient's matrix column label, e.g. ``Protein (G)``. The result is never null."""
    return f"concat(coalesce({name}, ''), coalesce(concat(' (', {unit}, ')'), ''))"
