"""Archived dumps, stored as raw CSV text in two tables.

``dump_file`` has one row per file with its header, and stores the records of small files inline.
``dump_record`` has one row per record of the large files. Schemas vary by file, so each record is
joined to the column indexes derived from its file's header. This lets a single query plan read any
number of dumps.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from larder.functions.csv_records import extract_header_names, split_raw_fields, unquote
from larder.functions.numbers import parse_number
from larder.functions.sql import (
    array_literal,
    case_when,
    literal,
    aliased_columns,
    is_in,
)
from larder.operators.columns import coerce_types
from larder.operators.joins import broadcast_if_small, fits_broadcast, skew_join
from larder.operators.partitioning import ensure_scan_parallelism
from larder.schema import DUMP_TABLES, REQUIRED_TABLES, Columns
from larder.sources.dump import HEADER_ALIASES, RECORD_ORDER, Dump, file_name
from larder.sources.tables import read_table
from larder.workspace import materialize

# Missing values in these columns change results, so unparseable ones are reported as well as set to null.
VALIDATED_NUMERIC_COLUMNS = ("amount", "serving_size")
FAULT_COLUMNS = (
    "record_seq",
    "dump_name",
    "file_name",
    "reason",
    "rejected",
    "record_text",
)
# Inline records in dump_file are numbered from this value, so they sort before any in dump_record.
_FIRST_LOOKUP_SEQ = -(2**63)

_REJECTION_REASON_EXPR = case_when(
    {
        "coalesce(record_text, '') = ''": "'empty'",
        "fields IS NULL": "'broken_quoting'",
        "size(fields) > n_columns": "'too_many_fields'",
    }
)


@dataclass(frozen=True)
class Archive:
    """The two archive tables and their typed views."""

    dump_file: DataFrame
    dump_record: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "Archive":
        """Read the archive tables from ``data_dir``."""
        return cls(
            read_table(spark, data_dir, "dump_file"),
            read_table(spark, data_dir, "dump_record"),
        )

    @cached_property
    def headers(self) -> DataFrame:
        """``dump_file`` with each file's ``column_names``."""
        return self.dump_file.selectExpr(
            "*", f"{extract_header_names('header_line')} AS column_names"
        )

    def inventory(self) -> DataFrame:
        """Report presence, columns and record count per dump and expected file, and whether the dump is loadable."""
        record_counts = self.dump_record.groupBy("file_id").agg(
            *aliased_columns(n_large="count(*)")
        )
        grouped_files = self.headers.join(record_counts, "file_id", "left").groupBy(
            "dump_name", "file_name"
        )
        file_stats = grouped_files.agg(
            *aliased_columns(
                column_names="min_by(column_names, file_id)",
                n_records="sum(coalesce(array_size(lookup_records), 0) + coalesce(n_large, 0))",
            )
        )
        file_names_expr = array_literal(map(file_name, DUMP_TABLES), "string")
        expected_files = self.dumps().selectExpr(
            "dump_name", "loadable", f"explode({file_names_expr}) AS file_name"
        )
        return expected_files.join(
            file_stats, ["dump_name", "file_name"], "left"
        ).select(
            "dump_name",
            "file_name",
            *aliased_columns(
                required=is_in("file_name", map(file_name, REQUIRED_TABLES)),
                present="n_records IS NOT NULL",
                column_names="coalesce(column_names, array())",
                n_records="coalesce(n_records, 0)",
            ),
            "loadable",
        )

    def dumps(self) -> DataFrame:
        """Return one row per dump, with the required files it lacks (``missing_files``) and a ``loadable`` flag."""
        required_files_expr = array_literal(map(file_name, REQUIRED_TABLES), "string")
        present_files_expr = f"collect_set(file_name) FILTER (WHERE array_contains({required_files_expr}, file_name))"
        dump_status = self.dump_file.groupBy("dump_name").agg(
            *aliased_columns(
                missing_files=f"array_except({required_files_expr}, {present_files_expr})"
            )
        )
        return dump_status.selectExpr("*", "size(missing_files) = 0 AS loadable")

    def records(self, table: str) -> DataFrame:
        """Return a table's valid ``dump_record`` rows, cast to its schema, with record_seq and dump_name."""
        return _cast_records(
            _filter_valid_records(self._bound(self._layouts(table), table)), table
        )

    def checked_records(self) -> DataFrame:
        """Validate every record of a known file, returning its raw ``fields`` and any failure ``reason``."""
        records = _split_fields(
            self._bound(_with_column_indexes(self.headers, VALIDATED_NUMERIC_COLUMNS))
        )
        values = records.selectExpr(
            "*",
            *(f"{_field_expr(name)} AS {name}" for name in VALIDATED_NUMERIC_COLUMNS),
        )
        has_invalid_number = " OR ".join(
            f"{name} <> '' AND {parse_number(name)} IS NULL"
            for name in VALIDATED_NUMERIC_COLUMNS
        )
        return values.select(
            "*",
            *aliased_columns(
                reason=f"coalesce({_REJECTION_REASON_EXPR}, IF({has_invalid_number}, 'bad_number', NULL))",
                rejected=f"{_REJECTION_REASON_EXPR} IS NOT NULL",
            ),
        )

    def typed(self, valid_records: DataFrame, table: str) -> DataFrame:
        """Like ``records``, but for accepted rows of ``checked_records``, reusing their already split fields."""
        records = valid_records.select("record_seq", "file_id", "fields")
        layouts = self._layouts(table).drop("lookup_records")
        return _cast_records(
            skew_join(records, layouts, ["file_id"], "inner", spread_by="record_seq"),
            table,
        )

    def faults(self) -> DataFrame:
        """Return rejected records, and those loaded with an unparseable amount or serving size."""
        return (
            self.checked_records().filter("reason IS NOT NULL").select(*FAULT_COLUMNS)
        )

    def column_profile(self) -> DataFrame:
        """Profile each file's columns over valid ``dump_record`` rows: non-empty count, numeric count and max length."""
        valid_records = _filter_valid_records(
            self._bound(_with_column_indexes(self.headers, ()))
        )
        values = valid_records.selectExpr(
            "file_id", "fields", "explode(sequence(1, n_columns)) AS column_no"
        ).selectExpr(
            "file_id",
            "column_no",
            f"nullif({unquote('get(fields, column_no - 1)')}, '') AS value",
        )
        aggregates = {
            "n_records": "count(*)",
            "n_filled": "count(value)",
            "n_numbers": f"count({parse_number('value')})",
            "max_length": "coalesce(max(length(value)), 0)",
        }
        profile = (
            values.groupBy("file_id", "column_no")
            .agg(*aliased_columns(**aggregates))
            .join(self.headers, "file_id")
        )
        column_name_expr = "element_at(column_names, column_no) AS column_name"
        return profile.selectExpr(
            "dump_name", "file_name", "column_no", column_name_expr, *aggregates
        )

    def loadable_dumps(self) -> Dump:
        """Return all dumps that have their required files, as one ``Dump`` scoped by dump_name."""
        loadable_files = self.dump_file.join(
            broadcast_if_small(self.dumps().filter("loadable")), "dump_name", "semi"
        )
        archive = replace(self, dump_file=materialize(loadable_files, "dump-files"))
        return Dump(archive._table, scope=("dump_name",), raw=True).staged(
            loadable_files.sparkSession
        )

    def _table(self, table: str) -> DataFrame:
        if table == "food_nutrient":
            return self.records(table).withColumnRenamed("record_seq", "row_seq")
        layouts = self._layouts(table)
        large_file_records = self._bound(layouts, table)
        inline_records = layouts.selectExpr(
            "*", "posexplode(lookup_records) AS (i, record_text)"
        )
        inline_records = inline_records.selectExpr(
            "*", f"{literal(_FIRST_LOOKUP_SEQ)} + i AS record_seq"
        ).select(*large_file_records.columns)
        typed_records = _cast_records(
            _filter_valid_records(large_file_records.unionByName(inline_records)), table
        )
        order_column = RECORD_ORDER.get(table)
        return (
            typed_records.withColumnRenamed("record_seq", order_column)
            if order_column
            else typed_records.drop("record_seq")
        )

    def _layouts(self, table: str) -> DataFrame:
        return _with_column_indexes(
            self.headers.filter(f"file_name = {literal(file_name(table))}"),
            _get_file_columns(table),
        )

    def _bound(self, layouts: DataFrame, table: str | None = None) -> DataFrame:
        records = self.dump_record
        if table and self._file_ids is not None:
            # Literal IDs are pushed down to the scan, which then skips the other files' row groups.
            records = records.filter(
                is_in(
                    "file_id",
                    (
                        file_id
                        for file_id, name in self._file_ids
                        if name == file_name(table)
                    ),
                )
            )
        records = ensure_scan_parallelism(records, "record_seq")
        return skew_join(
            records,
            layouts.drop("lookup_records"),
            ["file_id"],
            "inner",
            spread_by="record_seq",
        )

    @cached_property
    def _file_ids(self) -> list[tuple[int, str]] | None:
        return (
            self.dump_file.select("file_id", "file_name").collect()
            if fits_broadcast(self.dump_file)
            else None
        )


def _get_file_columns(table: str) -> Columns:
    return {
        name: data_type
        for name, data_type in DUMP_TABLES[table].items()
        if name != "row_seq"
    }


def _with_column_indexes(headers: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Return each file's layout, where ``at_<name>`` is that column's field index, or -1 if it is missing."""

    def column_index_expr(name: str) -> str:
        positions = (
            f"array_position(column_names, {literal(alias)})"
            for alias in HEADER_ALIASES.get(name, (name,))
        )
        return case_when(
            {f"{position} > 0": f"int({position}) - 1" for position in positions}, "-1"
        )

    return headers.selectExpr(
        "file_id",
        "dump_name",
        "file_name",
        "lookup_records",
        "size(column_names) AS n_columns",
        *(f"{column_index_expr(name)} AS at_{name}" for name in column_names),
    )


def _split_fields(records: DataFrame) -> DataFrame:
    # Wrap the split in a generator so that pushed-down filters on the fields do not evaluate it again.
    return records.selectExpr(
        "*", f"explode(array({split_raw_fields('record_text')})) AS fields"
    )


def _field_expr(column_name: str) -> str:
    return unquote(f"get(fields, at_{column_name})")


def _filter_valid_records(records: DataFrame) -> DataFrame:
    return _split_fields(records).filter(f"{_REJECTION_REASON_EXPR} IS NULL")


def _cast_records(valid_records: DataFrame, table: str) -> DataFrame:
    column_types = _get_file_columns(table)
    values = valid_records.selectExpr(
        "record_seq",
        "dump_name",
        *(f"{_field_expr(name)} AS {name}" for name in column_types),
    )
    return coerce_types(values, column_types)
