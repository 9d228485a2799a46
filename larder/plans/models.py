"""Nearest-neighbour, clustering and modelling queries over the foods."""

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import clusters, completion, linear_models, similarity
from larder.nutrition.cells import finite_cells
from larder.nutrition.foods import build_food_dimension
from larder.nutrition.matrix import key_nutrient_matrix
from larder.nutrition.profiles import get_profile_attributes
from larder.sources.dump import Dump


def similar_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each food's five nearest neighbours by protein, fat, carbohydrate and sodium."""
    return similarity.similar_foods(
        key_nutrient_matrix(Dump.from_parquet(spark, data_dir))
    )


def match_branded_to_generic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each branded food to the generic food with the most similar description."""
    profiles = get_profile_attributes(
        Dump.from_parquet(spark, data_dir), "description", "data_type_norm"
    )
    return similarity.match_branded_to_generic(profiles)


def complete_branded_panels(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.5
) -> DataFrame:
    """Impute the nutrients missing from a product's label using a closely matching generic food's per-100 g values."""
    matches = match_branded_to_generic(spark, data_dir)
    return similarity.borrowed_nutrients(
        Dump.from_parquet(spark, data_dir), matches, min_similarity
    )


def nutrient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the foods into twelve clusters by nutrient profile."""
    return clusters.cluster_by_nutrients(
        key_nutrient_matrix(Dump.from_parquet(spark, data_dir))
    )


def nutrient_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the foods onto the first two principal components of their key nutrients."""
    return linear_models.compute_nutrient_pca(
        key_nutrient_matrix(Dump.from_parquet(spark, data_dir))
    )


def fit_energy_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the kcal per gram of protein, fat and carbohydrate for each food type."""
    return linear_models.fit_energy_factors(
        key_nutrient_matrix(Dump.from_parquet(spark, data_dir), "data_type_norm")
    )


def predict_food_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every uncategorized food and for a 20 % holdout of the categorized ones."""
    profiles = get_profile_attributes(
        Dump.from_parquet(spark, data_dir),
        "description",
        "ingredients",
        "food_category",
    )
    return completion.predict_categories(profiles, held_out="fdc_id % 5 = 0")


def impute_missing_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute every missing value of the common nutrients, plus a 10 % holdout of the observed values."""
    dump = Dump.from_parquet(spark, data_dir)
    foods = build_food_dimension(dump, "description", "food_category")
    return completion.impute_nutrients(
        finite_cells(dump).filter("value >= 0"), foods, held_out="row_seq % 10 = 0"
    )
