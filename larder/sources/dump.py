"""Load dumps, each consisting of the seven related tables of one food-composition data release."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.columns import normalize_nulls, conform_columns
from larder.operators.joins import skew_join
from larder.schema import DUMP_TABLES, REQUIRED_TABLES
from larder.sources import files
from larder.sources.csv_files import CsvTable, LoadedCsv
from larder.sources.tables import create_empty_table, read_table, table_path
from larder.workspace import run_concurrently, materialize

# Raw files can contain duplicate keys, which fan out measurements in joins. These columns hold each
# record's position in its file and are used to order the duplicates, most significant first.
RECORD_ORDER = {
    "nutrient": "nutrient_seq",
    "food": "food_seq",
    "food_category": "category_seq",
    "branded_food": "branded_seq",
}
FOOD_RECORD_ORDER = ("food_seq", "category_seq", "branded_seq")
# Header names used for a column across releases, in order of preference.
HEADER_ALIASES = {"nutrient_nbr": ("number", "nutrient_nbr")}


def file_name(table: str) -> str:
    """Return the file name of a table in a raw dump."""
    return f"{table}.csv"


@dataclass(frozen=True)
class Dump:
    """Lazily loaded tables, accessed by name. Missing values are always null.

    ``scope`` lists additional key columns for tables that contain multiple dumps. ``raw`` indicates
    that keys may be duplicated and that the tables include their ``RECORD_ORDER`` columns.
    """

    load: Callable[[str], DataFrame]
    scope: tuple[str, ...] = ()
    raw: bool = False
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self.load(table)
        return self._opened[table]

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "Dump":
        """Create a dump from Parquet tables with unique keys. Missing optional tables are empty."""

        def load(table: str) -> DataFrame:
            if table in REQUIRED_TABLES or files.exists(
                spark, table_path(data_dir, table)
            ):
                return normalize_nulls(read_table(spark, data_dir, table))
            return create_empty_table(spark, DUMP_TABLES[table])

        return cls(load)

    @classmethod
    def from_tables(cls, spark: SparkSession, **tables: DataFrame) -> "Dump":
        """Create a dump from DataFrames with unique keys. Omitted tables are empty and omitted columns are null."""
        empty_df = create_empty_table(spark, {})
        return cls(
            lambda table: normalize_nulls(
                conform_columns(tables.get(table, empty_df), DUMP_TABLES[table])
            )
        )

    def key(self, *columns: str) -> list[str]:
        """Return a join or grouping key: the scope columns followed by ``columns``."""
        return [*self.scope, *columns]

    def record_order(self, *tables: str) -> list[str]:
        """Return the columns that order duplicate keys in these tables, or an empty list if keys are unique."""
        return [
            column
            for table, column in RECORD_ORDER.items()
            if self.raw and table in tables
        ]

    def with_tables(self, **tables: DataFrame) -> "Dump":
        """Return a copy of this dump with the given tables replaced."""
        return replace(
            self, load=lambda table: tables[table] if table in tables else self[table]
        )

    def staged(self, spark: SparkSession) -> "Dump":
        """Return this dump with its tables materialized, so repeated reads do not parse the text again."""

        def stage(table: str) -> DataFrame:
            return materialize(self[table], table)

        tables = run_concurrently(
            spark, *(partial(stage, table) for table in DUMP_TABLES)
        )
        return self.with_tables(**dict(zip(DUMP_TABLES, tables)))

    def without_copies(self) -> "Dump":
        """Deduplicate identical food and label records in a raw dump, keeping the first, to avoid join fan-out."""

        def deduplicate(table: str) -> DataFrame:
            df, order_col = self[table], RECORD_ORDER[table]
            return df.groupBy(*df.drop(order_col).columns).agg(
                F.min(order_col).alias(order_col)
            )

        return self.with_tables(
            food=deduplicate("food"), branded_food=deduplicate("branded_food")
        )

    def only_foods(self, ids_df: DataFrame) -> "Dump":
        """Filter this dump to the foods in ``ids_df``, ahead of any downstream joins."""
        return self._filtered(ids_df, "semi")

    def without_foods(self, ids_df: DataFrame) -> "Dump":
        """Exclude the foods in ``ids_df`` from this dump. This is the complement of ``only_foods``."""
        return self._filtered(ids_df, "anti")

    def portions(self, n_buckets: int) -> list["Dump"]:
        """Hash-partition this dump by ``fdc_id`` into ``n_buckets`` dumps, each with the full lookup tables."""

        def load(bucket: int, table: str) -> DataFrame:
            bucket_filter = f"pmod(xxhash64(fdc_id), {n_buckets}) = {bucket}"
            return (
                self[table].filter(bucket_filter)
                if "fdc_id" in DUMP_TABLES[table]
                else self[table]
            )

        return [
            replace(self, load=partial(load, bucket)) for bucket in range(n_buckets)
        ]

    def _filtered(self, ids_df: DataFrame, how: str) -> "Dump":
        def load(table: str) -> DataFrame:
            if table == "food_nutrient":
                return skew_join(
                    self[table], ids_df, ["fdc_id"], how, spread_by="row_seq"
                )
            return (
                self[table].join(ids_df, "fdc_id", how)
                if "fdc_id" in DUMP_TABLES[table]
                else self[table]
            )

        return replace(self, load=load)


@dataclass(frozen=True)
class CsvDump:
    """A folder of raw CSV files, one per table."""

    spark: SparkSession
    tables: dict[str, CsvTable]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "CsvDump":
        """Open the dump and read its headers. Raises ``FileNotFoundError`` listing all missing required files."""
        paths = {
            table: files.join_path(folder, file_name(table)) for table in DUMP_TABLES
        }
        present = [table for table, path in paths.items() if files.exists(spark, path)]
        if missing := [
            file_name(table) for table in REQUIRED_TABLES if table not in present
        ]:
            raise FileNotFoundError(f"The dump {folder} lacks {', '.join(missing)}")
        return cls(
            spark, {table: CsvTable.open(spark, paths[table]) for table in present}
        )

    def header(self, table: str) -> list[str]:
        """Return the column names of a table's file, or an empty list if the file is missing."""
        return self.tables[table].header if table in self.tables else []

    def inventory(self) -> dict[str, dict]:
        """Report whether each expected file is present and which columns it has."""
        return {
            file_name(table): {
                "present": table in self.tables,
                "columns": self.header(table),
            }
            for table in DUMP_TABLES
        }

    def fingerprint(self) -> str:
        """Return a hash of the file metadata that changes whenever a file is added, removed or rewritten."""
        listing = [
            tuple(part) for table in self.tables.values() for part in table.parts
        ]
        return hashlib.sha256(repr(listing).encode()).hexdigest()

    def load(self) -> tuple[Dump, dict[str, LoadedCsv]]:
        """Parse each file once. Return the typed tables, and the accepted and rejected records by file name.

        Measurements without a ``row_seq`` column are numbered in file order.
        """
        results = dict(
            zip(
                self.tables,
                run_concurrently(
                    self.spark, *(partial(self._load, name) for name in self.tables)
                ),
            )
        )

        def get_table(table: str) -> DataFrame:
            order_types = (
                {RECORD_ORDER[table]: "bigint"} if table in RECORD_ORDER else {}
            )
            return (
                results[table].rows
                if table in results
                else create_empty_table(self.spark, DUMP_TABLES[table] | order_types)
            )

        return Dump(get_table, raw=True), {
            file_name(table): loaded for table, loaded in results.items()
        }

    def _load(self, table: str) -> LoadedCsv:
        types = dict(DUMP_TABLES[table])
        header = self.header(table)
        order_col = RECORD_ORDER.get(table)
        if "row_seq" in types and "row_seq" not in header:
            del types["row_seq"]
            order_col = "row_seq"
        column_map = {
            next(
                (alias for alias in HEADER_ALIASES.get(name, ()) if alias in header),
                name,
            ): name
            for name in types
        }
        loaded = self.tables[table].load(
            {alias: types[name] for alias, name in column_map.items()}, order_col
        )
        return loaded._replace(rows=loaded.rows.withColumnsRenamed(column_map))
