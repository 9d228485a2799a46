"""Stage 2: convert the build's CSV files to a Parquet store with profiles, tracked by a manifest.

Each dataset is a ``KeyedTable`` range-partitioned by fdc_id, and the manifest records which version is
visible to readers. The store also retains the dump's typed tables, which are needed to apply corrections.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.functions.sql import aliased_columns
from larder.nutrition.labels import CANONICAL_ENERGY, PROTEIN_RULES, get_preferred_label
from larder.nutrition.matrix import Matrix
from larder.nutrition.profiles import build_profiles
from larder.operators.columns import select_available
from larder.operators.partitioning import (
    estimate_task_count_for_rows,
    estimate_pass_count,
)
from larder.schema import DUMP_TABLES, LONG_TABLE, PER_100G, PER_100ML
from larder.sources import files, manifest
from larder.sources.csv_files import scan_export
from larder.sources.dump import FOOD_RECORD_ORDER, Dump
from larder.sources.keyed_table import KeyedTable
from larder.sources.tables import parquet_scan, parquet_sink, table_path
from larder.workspace import (
    run_concurrently,
    freeing_shuffles,
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
    write_in_batches,
)

LONG, WIDE_G, WIDE_ML, PROFILES = DATASETS = (
    "long",
    "wide_g",
    "wide_ml",
    "search_index",
)
MATRIX_DATASETS = {PER_100G: WIDE_G, PER_100ML: WIDE_ML}
_MANIFEST_SCHEMA = """
    datasets map<string, struct<present: boolean, path: string, n_rows: bigint>>, protein_col string, energy_col string
"""
# Adjacent export rows usually belong to the same food, so shuffling them in contiguous runs compresses well.
_ROWS_PER_RUN = 256
# Memory footprint of a long-table row, relative to a narrow row.
_LONG_ROW_WEIGHT = 4


class Store:
    """Reader for a published store. Raises ``FileNotFoundError`` if ``store_dir`` does not contain one."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark, self.folder = spark, store_dir
        self.manifest = manifest.read_manifest(spark, store_dir)

    def has(self, dataset: str) -> bool:
        """Return whether the last run wrote the dataset."""
        return self.manifest["datasets"][dataset]["present"]

    def table(self, dataset: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a dataset, optionally selecting ``columns``. Missing columns are ignored."""
        df = self.keyed(dataset).read()
        return df if columns is None else select_available(df, columns)

    def matrix(self, dataset: str) -> Matrix:
        """Read a matrix dataset along with its column labels."""
        return Matrix(self.table(dataset), self.keyed(dataset).properties["columns"])

    def keyed(self, dataset: str) -> KeyedTable:
        """Return the published version of a dataset as a ``KeyedTable``."""
        if not self.has(dataset):
            raise FileNotFoundError(f"The store {self.folder} has no dataset {dataset}")
        entry = self.manifest["datasets"][dataset]
        return KeyedTable(self.spark, entry["path"], entry["version"])

    def dump(self) -> Dump:
        """Return the dump that the store was built from, without later corrections."""
        if not (dump_entry := self.manifest["dump"]):
            raise FileNotFoundError(f"The store {self.folder} does not keep its dump")
        return _read_typed_tables(self.spark, dump_entry["path"], dump_entry["raw"])

    def datasets(self) -> DataFrame:
        """Return the manifest as a DataFrame with one row per dataset."""
        manifest_df = self.spark.read.schema(_MANIFEST_SCHEMA).json(
            manifest.manifest_path(self.folder), multiLine=True
        )
        entries_df = manifest_df.selectExpr(
            "explode(datasets) AS (dataset, entry)", "protein_col", "energy_col"
        )
        return entries_df.select("dataset", "entry.*", "protein_col", "energy_col")


class StoreWriter:
    """Stages the ``tables`` of a store and publishes them together."""

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        tables: dict[str, KeyedTable],
        metadata: dict,
    ):
        self.spark = spark
        self.folder = store_dir
        self.tables = tables
        self._facts = metadata

    @classmethod
    def replacing(
        cls, spark: SparkSession, store_dir: str, volume_matrix: bool = True
    ) -> "StoreWriter":
        """Create a writer that overwrites any existing store. The new store contains only the datasets added."""
        manifest.invalidate_manifest(spark, store_dir)
        return cls(spark, store_dir, {}, {"volume_matrix": volume_matrix, "dump": None})

    @classmethod
    def updating(cls, store: Store) -> "StoreWriter":
        """Create a writer that updates a store. Readers see the current version until the update is published."""
        tables = {
            dataset: store.keyed(dataset) for dataset in DATASETS if store.has(dataset)
        }
        metadata = {name: store.manifest[name] for name in ("volume_matrix", "dump")}
        return cls(store.spark, store.folder, tables, metadata)

    def add_table(
        self, dataset: str, df: DataFrame, n_passes: int = 1, **properties
    ) -> DataFrame:
        """Write a dataset, clustered for lookups by fdc_id, and return the stored table."""
        sort_cols = [name for name in ("fdc_id", "row_seq") if name in df.columns]
        path = table_path(self.folder, dataset)
        self.tables[dataset] = KeyedTable.create(
            df, path, ["fdc_id"], sort_cols, n_passes, **properties
        )
        return self.tables[dataset].read()

    def add_matrix(self, dataset: str, matrix: Matrix) -> Matrix:
        """Write a matrix and return the stored copy."""
        return Matrix(
            self.add_table(dataset, matrix.rows, columns=matrix.columns), matrix.columns
        )

    def add_dump(self, dump: Dump) -> None:
        """Write the dump's source tables to the store so that corrections can be applied later."""
        tables_dir = files.join_path(self.folder, "tables")
        run_concurrently(
            self.spark,
            *(
                partial(parquet_sink, dump[name], table_path(tables_dir, name))
                for name in DUMP_TABLES
            ),
        )
        self._facts["dump"] = {"path": tables_dir, "raw": dump.raw}

    def publish(self, input_id: str | None = None, **metadata) -> Store:
        """Write the manifest, making the current table versions visible to readers."""
        datasets = {
            name: {"present": False, "path": None, "n_rows": 0} for name in DATASETS
        }
        for name, table in self.tables.items():
            datasets[name] = {
                "present": True,
                "path": table.folder,
                "n_rows": table.count(),
                "version": table.state,
            }
        labels = (
            self.tables[WIDE_G].properties["columns"] if WIDE_G in self.tables else {}
        )
        nutrient_cols = {
            "protein_col": get_preferred_label(labels, PROTEIN_RULES),
            "energy_col": labels.get(CANONICAL_ENERGY),
        }
        manifest.publish(
            self.spark,
            self.folder,
            input_id,
            datasets=datasets,
            **nutrient_cols,
            **self._facts,
            **metadata,
        )
        return Store(self.spark, self.folder)


def prepare_store(spark: SparkSession, build_dir: str, store_dir: str) -> Store:
    """Convert the output of ``unify_dump`` to a store and add the profiles, overwriting any existing store.

    The stored long table retains the dump's ``row_seq``. Raises ``FileNotFoundError`` if the long table
    or the per-100 g matrix is missing, and ``ValueError`` if the long table's rows no longer match what
    the build wrote. In both cases the existing store is left intact.
    """
    build_manifest = manifest.read_manifest(spark, build_dir)
    outputs = build_manifest["outputs"]
    matrices = {
        name: Matrix.read_csv(spark, outputs[name]["path"])
        for name in MATRIX_DATASETS.values()
        if outputs[name]
    }
    with scratch_scope(spark), freeing_shuffles(spark):
        long_df = _read_long_with_row_seq(spark, outputs)
        writer = StoreWriter.replacing(
            spark, store_dir, build_manifest["volume_matrix"]
        )

        def add_matrices_and_profiles() -> None:
            wide_g, *_ = run_concurrently(
                spark, *(partial(writer.add_matrix, *item) for item in matrices.items())
            )
            writer.add_table(PROFILES, build_profiles(long_df, wide_g).rows)

        # Sorting the long table needs the most disk space, so run it before the other tables and their shuffles.
        writer.add_table(
            LONG,
            long_df.drop(*FOOD_RECORD_ORDER),
            estimate_pass_count(outputs[LONG]["n_rows"]),
        )
        run_concurrently(
            spark,
            lambda: writer.add_dump(
                _read_typed_tables(spark, outputs["tables"]["path"], raw=True)
            ),
            add_matrices_and_profiles,
        )
    return writer.publish(build_manifest["run_id"])


def csv_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str) -> DataFrame:
    """Convert an exported long table from CSV to Parquet using its declared schema, and return the result."""
    with scratch_scope(spark):
        df, metrics = materialize_with_metrics(
            scan_export(spark, csv_path, LONG_TABLE), "export", n_rows="count(*)"
        )
        parquet_sink(
            df,
            parquet_path,
            ["fdc_id", "nutrient_id", "amount"],
            estimate_pass_count(metrics["n_rows"]),
        )
    return parquet_scan(spark, parquet_path)


def _read_typed_tables(spark: SparkSession, tables_dir: str, raw: bool) -> Dump:
    return Dump(
        lambda table: parquet_scan(spark, table_path(tables_dir, table)), raw=raw
    )


def _read_long_with_row_seq(spark: SparkSession, outputs: dict) -> DataFrame:
    path = new_scratch_path(spark, "long")
    # The parsed export is as large as the long table, so use a nested scope to delete it before writing the store.
    with scratch_scope(spark):
        long_df = write_in_batches(_read_export_with_row_seq(spark, outputs), path)
    if long_df.count() != outputs[LONG]["n_rows"]:
        raise ValueError(
            f"{outputs[LONG]['path']} does not have the rows that the build listed; build it again"
        )
    return long_df


def _read_export_with_row_seq(spark: SparkSession, outputs: dict) -> list[DataFrame]:
    export_df = scan_export(
        spark, outputs[LONG]["path"], LONG_TABLE, place_column="place"
    )
    order_df = parquet_scan(spark, outputs["long_order"]["path"])
    n_rows = outputs[LONG]["n_rows"]
    n_passes = estimate_pass_count(n_rows)
    order_cols = ("row_seq", *FOOD_RECORD_ORDER)
    n_tasks = estimate_task_count_for_rows(
        export_df, _LONG_ROW_WEIGHT * n_rows // n_passes
    )
    entry = f"struct(place, struct(fdc_id, nutrient_id) AS expected, {', '.join(order_cols)})"

    def select_runs(df: DataFrame, pass_index: int) -> DataFrame:
        runs_df = df.selectExpr("*", f"place div {_ROWS_PER_RUN} AS run")
        return runs_df.filter(f"run % {n_passes} = {pass_index}").repartition(
            n_tasks, "run"
        )

    def join_order_columns(pass_index: int) -> DataFrame:
        entries_df = (
            select_runs(order_df, pass_index)
            .groupBy("run")
            .agg(*aliased_columns(entries=f"sort_array(collect_list({entry}))"))
        )
        row_entry = f"get(entries, int(place % {_ROWS_PER_RUN}))"
        joined_df = (
            select_runs(export_df, pass_index)
            .join(entries_df, "run")
            .filter(f"{row_entry}.expected <=> struct(fdc_id, nutrient_id)")
        )
        return joined_df.selectExpr(
            *LONG_TABLE, *(f"{row_entry}.{name} AS {name}" for name in order_cols)
        )

    return [join_order_columns(pass_index) for pass_index in range(n_passes)]
