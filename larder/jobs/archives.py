"""Jobs for archived dumps: quarantine bad records, build a long table per dump, and diff releases."""

import logging

from pyspark.sql import DataFrame

from larder.functions.sql import case_when, literal, aliased_columns, is_in
from larder.jobs.unify import NO_SOURCE_LINK
from larder.nutrition.measurements import build_long
from larder.operators.joins import skew_join
from larder.schema import LONG_TABLE
from larder.sources import files
from larder.sources.archive import Archive
from larder.sources.dump import file_name
from larder.sources.tables import parquet_sink
from larder.workspace import run_concurrently

log = logging.getLogger(__name__)


def quarantine_bad_records(archive: Archive, path: str) -> DataFrame:
    """Write invalid records and their rejection reasons to ``path``, and return the written table."""
    invalid_df = archive.faults()
    log.info("Quarantined %d records in %s", parquet_sink(invalid_df, path), path)
    return invalid_df.sparkSession.read.schema(invalid_df.schema).parquet(path)


def unify_archive(archive: Archive, out_dir: str) -> DataFrame:
    """Write a ``long/dump=<name>`` partition for each loadable dump, and return the combined table.

    ``run_log/dump=<name>`` records whether each dump was built and, if not, which files are missing.
    """
    long_df = build_long(archive.loadable_dumps()).selectExpr(
        "dump_name", "row_seq AS record_seq", *LONG_TABLE
    )
    path = files.join_path(out_dir, "long")
    run_concurrently(
        long_df.sparkSession,
        lambda: _write_partitioned_by_dump(long_df, path, "parquet"),
        lambda: _write_partitioned_by_dump(
            build_run_logs(archive), files.join_path(out_dir, "run_log"), "json"
        ),
    )
    return long_df.sparkSession.read.schema(long_df.schema).parquet(
        path, recursiveFileLookup=True
    )


def build_run_logs(archive: Archive) -> DataFrame:
    """Return one row per dump with its loadable flag, missing required files, notes and a timestamp."""

    def has_column(column: str, *tables: str) -> str:
        return f"bool_or({is_in('file_name', map(file_name, tables))} AND array_contains(column_names, '{column}'))"

    has_source_id = has_column("source_id", "food_nutrient", "food_nutrient_derivation")
    links_df = archive.headers.groupBy("dump_name").agg(
        *aliased_columns(
            linked=f"{has_source_id} AND {has_column('id', 'food_nutrient_source')}"
        )
    )
    skipped_note = "array(concat('Not built, because it lacks ', array_join(missing_files, ', '), '.'))"
    notes = case_when(
        {
            "NOT loadable": skipped_note,
            "NOT linked": f"array({literal(NO_SOURCE_LINK)})",
        },
        "array()",
    )
    logs_df = archive.dumps().join(links_df, "dump_name")
    return logs_df.select(
        "dump_name",
        "loadable",
        "missing_files",
        *aliased_columns(notes=notes, timestamp="current_timestamp()"),
    )


def diff_releases(archive: Archive) -> DataFrame:
    """Return the amounts added, removed or revised between consecutive releases that have measurements.

    Each amount is emitted twice, as the new value for its own release and as the old value for the next,
    so a single aggregation compares all releases.
    """
    key_cols = ("fdc_id", "nutrient_id")
    measurements_df = (
        archive.records("food_nutrient")
        .select("dump_name", "record_seq", *key_cols, "amount")
        .dropna()
    )
    stacked_df = skew_join(
        measurements_df,
        _get_release_order(archive),
        ["dump_name"],
        "inner",
        spread_by="record_seq",
    ).selectExpr(
        "stack(2, dump_name, previous_dump, true, next_dump, dump_name, false) AS (dump_name, previous_dump, is_new)",
        "record_seq",
        *key_cols,
        "amount",
    )
    comparison_df = (
        stacked_df.dropna(subset=["dump_name", "previous_dump"])
        .groupBy("dump_name", "previous_dump", *key_cols)
        .agg(
            *aliased_columns(
                old_amount="min_by(amount, IF(is_new, NULL, record_seq))",
                new_amount="min_by(amount, IF(is_new, record_seq, NULL))",
            )
        )
    )
    change_kind = case_when(
        {"old_amount IS NULL": "'added'", "new_amount IS NULL": "'removed'"},
        "'revised'",
    )
    return comparison_df.filter("NOT old_amount <=> new_amount").selectExpr(
        "dump_name",
        "previous_dump",
        *key_cols,
        f"{change_kind} AS change_kind",
        "old_amount",
        "new_amount",
    )


def _get_release_order(archive: Archive) -> DataFrame:
    releases_df = archive.dump_file.filter(
        f"file_name = {literal(file_name('food_nutrient'))}"
    )
    window = "OVER (PARTITION BY file_name ORDER BY dump_name)"
    lag_lead_cols = aliased_columns(
        previous_dump=f"lag(dump_name) {window}", next_dump=f"lead(dump_name) {window}"
    )
    return (
        releases_df.select("file_name", "dump_name")
        .distinct()
        .select("dump_name", *lag_lead_cols)
    )


def _write_partitioned_by_dump(df: DataFrame, path: str, file_format: str) -> None:
    files.require_replaceable(df.sparkSession, path, own_prefix="dump=")
    # Partition by a copy of dump_name, because values such as "" or "2024" do not round-trip through partition paths.
    writer = df.selectExpr("*", "dump_name AS dump").write.partitionBy("dump")
    writer.save(path, file_format, "overwrite", partitionOverwriteMode="static")
