"""Queries for foods, servings, standardized measurements, matrices, profiles and run log counters."""

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.store import PROFILES, StoreWriter, csv_to_parquet
from larder.nutrition import cells, counters, foods, matrix, measurements, profiles
from larder.nutrition.matrix import Matrix
from larder.schema import PER_100G, PER_100ML
from larder.sources.csv_files import csv_sink
from larder.sources.dump import Dump
from larder.workspace import freeing_shuffles, new_scratch_path


def food_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every food with its normalized type, category and brand attributes."""
    return foods.build_food_dimension(
        Dump.from_parquet(spark, data_dir), *foods.FOOD_ATTRIBUTES
    )


def serving_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branded food's serving unit class, size in grams or millilitres, and display text."""
    branded_foods = foods.with_serving_sizes(
        Dump.from_parquet(spark, data_dir)["branded_food"]
    )
    return branded_foods.select(
        "fdc_id", "unit_class", "serving_size_g", "serving_size_ml", "serving_text"
    )


def standardize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each measurement per 100 g, falling back to per 100 ml and then to per serving."""
    return measurements.standardize(Dump.from_parquet(spark, data_dir)).selectExpr(
        *measurements.STANDARDIZED_COLUMNS
    )


def label_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each measurement with its nutrient, matrix label, derivation and source."""
    dump = Dump.from_parquet(spark, data_dir)
    return measurements.label_measurements(dump["food_nutrient"], dump).selectExpr(
        "row_seq",
        "fdc_id",
        "nutrient_id",
        *measurements.NUTRIENT_COLUMNS,
        *measurements.PROVENANCE_COLUMNS
    )


def first_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first measurement for each food, basis and label, with the number of candidates."""
    return cells.first_measurements(Dump.from_parquet(spark, data_dir))


def wide_per_100g(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-100 g matrix as CSV and return the cells read back from the files."""
    matrix_rows = matrix.get_matrix_rows(Dump.from_parquet(spark, data_dir), PER_100G)
    return _round_trip_csv(
        matrix.pivot_per_100g(matrix_rows), new_scratch_path(spark, "wide_g")
    ).cells()


def wide_per_100ml(
    spark: SparkSession, data_dir: str, enabled: bool = True
) -> DataFrame:
    """Write the per-100 ml matrix as CSV, unless it is disabled or empty, and return its cells."""
    dump = Dump.from_parquet(spark, data_dir) if enabled else Dump.from_tables(spark)
    wide_matrix = matrix.pivot_per_100ml(matrix.get_matrix_rows(dump, PER_100ML))
    return (
        _round_trip_csv(wide_matrix, new_scratch_path(spark, "wide_ml"))
        if wide_matrix.columns
        else wide_matrix
    ).cells()


def key_nutrient_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy, protein, fat, carbohydrate and sodium per 100 g for each food with a mass basis."""
    dump = Dump.from_parquet(spark, data_dir)
    return matrix.key_nutrient_matrix(
        dump, "description", "data_type_norm", "food_category"
    )


def food_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one searchable profile per food with measurements and return the stored table."""
    writer = StoreWriter.replacing(spark, new_scratch_path(spark, "store"))
    writer.add_table(
        PROFILES, profiles.food_profiles(Dump.from_parquet(spark, data_dir)).rows
    )
    return writer.publish().table(PROFILES)


def run_log_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of eight data quality counters: measurements standardized, and the rest by reason."""
    return counters.quality_counters(Dump.from_parquet(spark, data_dir))


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measurements by raw and by normalized food type."""
    return counters.type_counts(Dump.from_parquet(spark, data_dir))


def convert_long_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the long table as CSV, convert the export to Parquet and return the Parquet table."""
    csv_path = new_scratch_path(spark, "long-csv")
    with freeing_shuffles(spark):
        csv_sink(
            measurements.build_long(Dump.from_parquet(spark, data_dir)).drop("row_seq"),
            csv_path,
        )
    return csv_to_parquet(spark, csv_path, new_scratch_path(spark, "long"))


def _round_trip_csv(wide_matrix: Matrix, path: str) -> Matrix:
    wide_matrix.write_csv(path)
    return Matrix.read_csv(wide_matrix.rows.sparkSession, path)
