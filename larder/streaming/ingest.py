"""Streaming ingestion of raw CSV records from archived dumps."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from larder.functions.csv_records import unquote
from larder.functions.sql import literal, aliased_columns, is_in
from larder.schema import DUMP_TABLES
from larder.sources import files
from larder.sources.archive import FAULT_COLUMNS, Archive
from larder.sources.dump import file_name
from larder.streaming.base import StreamJob
from larder.workspace import run_concurrently, materialize_with_metrics

OTHER_FILES = "other_files"


class IngestStream(StreamJob):
    """Load accepted records into one typed table per file name, and records with errors into ``quarantine``.

    Records from files other than the seven dump tables are written to ``other_files`` as string arrays.
    """

    def __init__(self, spark: SparkSession, folder: str, dump_file: DataFrame):
        super().__init__(spark, folder)
        self.dump_file = dump_file

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        table_filters = {
            table: f"file_name = {literal(file_name(table))}" for table in DUMP_TABLES
        }
        table_filters[OTHER_FILES] = (
            f"NOT {is_in('file_name', map(file_name, DUMP_TABLES))}"
        )
        archive = Archive(self.dump_file, batch)
        validated_df, record_counts = materialize_with_metrics(
            archive.checked_records().select("file_id", "fields", *FAULT_COLUMNS),
            "checked-records",
            **{
                table: f"count_if({condition})"
                for table, condition in table_filters.items()
            },
        )
        tables = {
            "quarantine": validated_df.filter("reason IS NOT NULL").select(
                *FAULT_COLUMNS
            )
        }
        for table in filter(record_counts.get, table_filters):
            tables[table] = _build_typed_records(
                archive,
                validated_df.filter(f"NOT rejected AND {table_filters[table]}"),
                table,
            )
        run_concurrently(
            self.spark,
            *(
                partial(self.append, table, df, batch_id)
                for table, df in tables.items()
            ),
        )

    def result(self) -> DataFrame:
        """Return loaded and rejected record counts per file, computed from the output tables."""
        file_key = ("dump_name", "file_name")
        written_tables = [
            table
            for table in (*DUMP_TABLES, OTHER_FILES)
            if files.exists(self.spark, self.path(table))
        ]
        outcomes_df = reduce(
            DataFrame.union,
            (
                self.appended(table).selectExpr(*file_key, "'loaded'")
                for table in written_tables
            ),
            self.appended("quarantine").selectExpr(
                *file_key, "IF(rejected, 'rejected', reason) AS outcome"
            ),
        )
        return outcomes_df.groupBy(*file_key).agg(
            *aliased_columns(
                n_records="count_if(outcome <> 'bad_number')",
                n_loaded="count_if(outcome = 'loaded')",
                n_rejected="count_if(outcome = 'rejected')",
                n_bad_number="count_if(outcome = 'bad_number')",
            )
        )


def _build_typed_records(
    archive: Archive, accepted_df: DataFrame, table: str
) -> DataFrame:
    if table == OTHER_FILES:
        fields_expr = f"transform(fields, field -> {unquote('field')}) AS fields"
        return accepted_df.selectExpr(
            "record_seq", "dump_name", "file_name", fields_expr
        )
    return archive.typed(accepted_df, table).selectExpr(
        "*", f"{literal(file_name(table))} AS file_name"
    )
