"""Rankings, distributions and product reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import distributions, ingredients, products, rankings, similarity
from larder.functions.sql import literal
from larder.nutrition.cells import finite_cells, build_sparse_rows
from larder.nutrition.labels import KEY_NUTRIENT_LABELS, exactly
from larder.nutrition.matrix import build_key_nutrient_subset
from larder.nutrition.profiles import food_profiles
from larder.schema import DISPLAY_FIELDS, PER_100G
from larder.sources.dump import Dump
from larder.sources.tables import read_table


def browse_foods(
    spark: SparkSession,
    data_dir: str,
    types: Sequence[str] = ("Branded", "Foundation"),
    min_protein: float = 20.0,
) -> DataFrame:
    """List the foods of the given types with at least ``min_protein`` grams of protein per 100 g."""
    profiles = food_profiles(
        Dump.from_parquet(spark, data_dir),
        ("data_type_norm", *DISPLAY_FIELDS),
        all_foods=False,
    )
    return rankings.browse_listing(profiles.rows, types, min_protein)


def top_protein_foods(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Return the top ``k`` foods by protein, ranked separately per 100 g and per 100 ml."""
    cells = finite_cells(
        Dump.from_parquet(spark, data_dir), "description", "data_type_norm", basis=None
    )
    top_foods = rankings.top_by_nutrient(
        cells.filter(exactly(KEY_NUTRIENT_LABELS["protein_g"]).condition), k
    )
    return top_foods.withColumnRenamed("value", "protein_g")


def protein_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all foods by grams of protein per 100 kcal."""
    dump = Dump.from_parquet(spark, data_dir)
    nutrients = ["protein_g", "energy_kcal"]
    return rankings.protein_density(
        build_key_nutrient_subset(dump, nutrients, "description", "data_type_norm")
    )


def category_leaders(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` foods by amount per 100 g for each category and nutrient."""
    return rankings.category_leaders(Dump.from_parquet(spark, data_dir), k)


def sodium_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of sodium per 100 g for each food type, with exact quartiles."""
    foods = build_key_nutrient_subset(
        Dump.from_parquet(spark, data_dir), ["sodium_mg"], "data_type_norm"
    )
    summary = distributions.distribution_by_type(foods, "sodium_mg")
    return summary.withColumnsRenamed(
        {name: f"{name}_mg" for name in summary.columns[2:]}
    )


def nutrient_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every nutrient per 100 g by food type, by category, by both and overall."""
    return distributions.nutrient_summary_cube(Dump.from_parquet(spark, data_dir))


def brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, variety and typical nutrient values of each brand owner's product range."""
    return distributions.brand_summary(Dump.from_parquet(spark, data_dir))


def approx_nutrient_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate quartiles and 99th percentile of every nutrient for each food type."""
    return distributions.approx_quantiles(Dump.from_parquet(spark, data_dir))


def approx_nutrient_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of the foods and brand owners that report each nutrient."""
    return distributions.approx_reach(Dump.from_parquet(spark, data_dir))


def nutrient_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every pair of nutrients, over the foods that have both."""
    sparse_rows = build_sparse_rows(Dump.from_parquet(spark, data_dir))
    return similarity.nutrient_correlation(
        sparse_rows.filter(f"value_basis = {literal(PER_100G)}")
    )


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published product version for each barcode."""
    return products.get_latest_products(_read_labelled_foods(spark, data_dir))


def product_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nutrients that changed by more than 10 % between consecutive versions of a product."""
    return products.find_reformulations(Dump.from_parquet(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all versions of each product into a family, across name and barcode changes."""
    return products.group_product_families(_read_labelled_foods(spark, data_dir))


def ingredient_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product's ingredient list into ordered entries with their nesting depth."""
    return ingredients.parse_ingredients(read_table(spark, data_dir, "branded_food"))


def frequent_ingredient_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequent itemsets of up to three ingredients that occur in at least 1 % of products."""
    return ingredients.find_frequent_ingredient_sets(
        read_table(spark, data_dir, "branded_food")
    )


def _read_labelled_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.get_labelled_foods(
        read_table(spark, data_dir, "food"), read_table(spark, data_dir, "branded_food")
    )
