"""Data-quality checks of the current dump."""

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import audits, distributions, plausibility, products
from larder.nutrition.matrix import key_nutrient_matrix
from larder.sources.dump import Dump


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, matched and orphaned values of each foreign key between the seven tables."""
    return audits.audit_foreign_keys(Dump.from_parquet(spark, data_dir))


def repeated_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (food, nutrient) pairs with duplicate measurements and flag whether they conflict."""
    return audits.find_duplicate_measurements(Dump.from_parquet(spark, data_dir))


def long_wide_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per label, how many measurements became matrix cells and why the rest were dropped."""
    return audits.reconcile_long_to_wide(Dump.from_parquet(spark, data_dir))


def unconvertible_servings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the serving units and sizes that exclude branded foods from the matrices."""
    return audits.audit_unconvertible_servings(Dump.from_parquet(spark, data_dir))


def nutrient_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each column of the per-100 g matrix by food type."""
    return audits.compute_nutrient_coverage(Dump.from_parquet(spark, data_dir))


def provenance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much of the data comes from each derivation and each source."""
    return audits.build_provenance_rollup(Dump.from_parquet(spark, data_dir))


def energy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foods missing a canonical energy value, with a fallback estimate."""
    return plausibility.estimate_missing_energy(Dump.from_parquet(spark, data_dir))


def implausible_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find standardized amounts that are physically impossible."""
    return plausibility.find_implausible_amounts(Dump.from_parquet(spark, data_dir))


def energy_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foods whose stated calories are inconsistent with their protein, fat and carbohydrate."""
    display_columns = ("description", "data_type_norm")
    mismatches = plausibility.find_energy_mismatches(
        key_nutrient_matrix(Dump.from_parquet(spark, data_dir), *display_columns)
    )
    return mismatches.select(
        "fdc_id", *display_columns, "energy_kcal", "computed_kcal", "ratio", "verdict"
    )


def category_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are outliers for their nutrient within their food category."""
    return distributions.category_outliers(Dump.from_parquet(spark, data_dir))


def double_scaled_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branded foods whose amounts were probably already per 100 g and were inflated by rescaling."""
    return plausibility.find_double_scaled_foods(Dump.from_parquet(spark, data_dir))


def laboratory_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measurements that conflict with their own minimum, maximum, median or limit of quantification."""
    return plausibility.find_sample_statistic_conflicts(
        Dump.from_parquet(spark, data_dir)
    )


def daily_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that are inconsistent with their stated percent daily value."""
    return plausibility.find_daily_value_conflicts(Dump.from_parquet(spark, data_dir))


def barcode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how reliable each brand owner's barcodes are as a key for linking product versions."""
    return products.audit_barcodes(Dump.from_parquet(spark, data_dir)["branded_food"])
