"""Schemas of the tables that Larder reads and publishes."""

Columns = dict[str, str]


def columns(ddl: str) -> Columns:
    """Parse a DDL string such as ``"a bigint, b string"`` into an ordered mapping of names to types."""
    return dict(field.split() for field in ddl.split(","))


def to_ddl(column_types: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


DUMP_TABLES = {
    "food": columns(
        "fdc_id bigint, data_type string, description string, food_category_id string, publication_date date"
    ),
    "nutrient": columns(
        "id bigint, name string, unit_name string, nutrient_nbr string, rank double"
    ),
    "food_nutrient": columns("""
        row_seq bigint, fdc_id bigint, nutrient_id bigint, amount double, derivation_id bigint,
        source_id bigint, data_points bigint, min double, max double, median double, loq double,
        footnote string, percent_daily_value double, min_year_acquired int
    """),
    "food_category": columns("id string, description string"),
    "branded_food": columns("""
        fdc_id bigint, brand_owner string, brand_name string, subbrand_name string, gtin_upc string,
        market_country string, ingredients string, serving_size double, serving_size_unit string,
        household_serving_fulltext string
    """),
    "food_nutrient_derivation": columns(
        "id bigint, code string, description string, source_id bigint"
    ),
    "food_nutrient_source": columns("id bigint, code string, description string"),
}
REQUIRED_TABLES = ("food", "nutrient", "food_nutrient")

INPUT_TABLES = {
    **DUMP_TABLES,
    "dump_file": columns(
        "file_id bigint, dump_name string, file_name string, header_line string, lookup_records array<string>"
    ),
    "dump_record": columns("record_seq bigint, file_id bigint, record_text string"),
    "search_request": columns("""
        request_id bigint, session_id bigint, requested_at timestamp, query_text string, page_no int,
        selected_fdc_id bigint
    """),
    "food_change": columns("""
        change_id bigint, changed_at timestamp, change_type string, fdc_id bigint, data_type string,
        description string, food_category_id string
    """),
    "food_nutrient_change": columns("""
        change_id bigint, changed_at timestamp, change_type string, fdc_id bigint, nutrient_id bigint,
        amount double
    """),
    "documents": columns("doc_id bigint, text string"),
}

# Export schema of the long table. Internally, the table also includes row_seq.
LONG_TABLE = columns("""
    fdc_id bigint, description string, data_type string, data_type_norm string, food_category string,
    brand_owner string, brand_name string, subbrand_name string, gtin_upc string, market_country string,
    ingredients string, serving_size double, serving_size_unit string, serving_size_g double,
    serving_size_ml double, household_serving_fulltext string, serving_label string, nutrient_id bigint,
    nutrient_number string, nutrient_name string, nutrient_unit string, nutrient_rank double,
    amount double, amount_per_100g double, amount_per_100ml double, amount_value_custom double,
    value_basis string, value_basis_unit string, standardized_ref_value double,
    standardized_ref_unit string, data_points bigint, min double, max double, median double, loq double,
    footnote string, percent_daily_value double, derivation_id bigint, derivation_code string,
    derivation_desc string, source_id bigint, source_code string, source_desc string,
    min_year_acquired int, nutrient_col string
""")

BRAND_COLUMNS = (
    "brand_owner",
    "brand_name",
    "subbrand_name",
    "gtin_upc",
    "market_country",
    "ingredients",
)
BASIS_COLUMNS = (
    "amount_value_custom",
    "value_basis",
    "value_basis_unit",
    "standardized_ref_value",
    "standardized_ref_unit",
)
PROFILE_ATTRIBUTES = ("description", "data_type_norm", "food_category", *BRAND_COLUMNS)
PROFILE_COLUMNS = (
    "fdc_id",
    *PROFILE_ATTRIBUTES,
    "has_100ml",
    "protein_g",
    "energy_kcal",
    "search_text",
)
DISPLAY_FIELDS = ("description", "brand_owner", "brand_name", "food_category")
SEARCH_FIELDS = (*DISPLAY_FIELDS, "ingredients", "search_text")

PER_100G = "per_100g"
PER_100ML = "per_100ml"
PER_SERVING = "per_serving"
