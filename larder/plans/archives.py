"""Queries over the archived dumps in ``dump_file`` and ``dump_record``."""

from pyspark.sql import DataFrame, SparkSession

from larder.jobs import archives
from larder.nutrition.profiles import build_profiles_per_dump
from larder.sources.archive import Archive
from larder.workspace import new_scratch_path


def dump_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the presence, columns and size of each of the seven files in every dump."""
    return Archive.from_parquet(spark, data_dir).inventory()


def dump_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fill rate and numeric rate of each column in the large files to reveal drift between releases."""
    return Archive.from_parquet(spark, data_dir).column_profile()


def read_measurement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the measurements of all dumps into one typed table, regardless of each file's schema."""
    return Archive.from_parquet(spark, data_dir).records("food_nutrient")


def read_branded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product labels of all dumps, preserving free text and barcodes."""
    return Archive.from_parquet(spark, data_dir).records("branded_food")


def dump_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed records and records with unparseable numbers, and return the quarantine table."""
    return archives.quarantine_bad_records(
        Archive.from_parquet(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


def unify_archived_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a long table and a run log per dump, and return the combined long tables."""
    return archives.unify_archive(
        Archive.from_parquet(spark, data_dir), new_scratch_path(spark, "archive")
    )


def archived_dump_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the food profiles of every loadable dump, with the protein and energy labels selected for that dump."""
    return build_profiles_per_dump(
        Archive.from_parquet(spark, data_dir).loadable_dumps()
    )


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts added, removed or revised between consecutive releases."""
    return archives.diff_releases(Archive.from_parquet(spark, data_dir))
