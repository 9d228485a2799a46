"""Read and write Parquet tables, and create small DataFrames from in-memory values."""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from larder.operators.columns import conform_columns, select_available
from larder.operators.joins import fits_broadcast
from larder.operators.partitioning import stored_bytes
from larder.schema import INPUT_TABLES, Columns, to_ddl
from larder.sources import files
from larder.workspace import COMPACT_PARQUET_OPTIONS, freeing_shuffles, measured

# Sorted tables with less input than this are written as one file, avoiding the range-partitioning sampling scan.
_ONE_FILE_BYTES = 2**21


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` in ``data_dir``."""
    return files.join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def parquet_scan(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet table, optionally selecting those ``columns`` that exist. Accessing ``schema`` needs no scan."""
    df = spark.read.parquet(path)
    return df if columns is None else select_available(df, columns)


def parquet_sink(
    df: DataFrame, path: str, sort_by: Sequence[str] = (), turns: int = 1
) -> int:
    """Write a Parquet table, overwriting any existing one, and return its row count.

    With ``sort_by``, files are range-partitioned on those columns, so a lookup on the first column skips
    all unrelated files. Additional columns allow a skewed value to span multiple files.

    With ``turns`` > 1, the table is sorted in sequential passes, one per range of the first sort column,
    which must be an integer. This reduces the sort's peak disk usage, but ``df`` must be cheap to reread.
    """

    def save(mode: str, is_last: bool, output_df: DataFrame) -> None:
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", is_last
        )
        writer.options(**COMPACT_PARQUET_OPTIONS).parquet(path, mode=mode)

    def write_chunk(
        chunk_df: DataFrame, is_first: bool = True, is_last: bool = True
    ) -> int:
        output_df = sort_into_ranges(chunk_df, sort_by) if sort_by else chunk_df
        _, metrics = measured(
            output_df,
            partial(save, "overwrite" if is_first else "append", is_last),
            n_rows="count(*)",
        )
        return metrics["n_rows"]

    files.require_replaceable(df.sparkSession, path)
    if turns == 1 or not sort_by:
        return write_chunk(df)
    with freeing_shuffles(df.sparkSession):
        chunks = _split_by_key_range(df, sort_by[0], turns)
        return sum(
            write_chunk(chunk_df, chunk_df is chunks[0], chunk_df is chunks[-1])
            for chunk_df in chunks
        )


def create_empty_table(spark: SparkSession, types: Columns) -> DataFrame:
    """Create an empty DataFrame that Spark can optimize out of joins."""
    return conform_columns(spark.range(0).select().limit(0), types)


def create_small_table(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a small DataFrame from non-empty lists of values. Using Arrow gives it known size statistics."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def sort_into_ranges(df: DataFrame, sort_by: Sequence[str]) -> DataFrame:
    """Sort and partition rows the way ``parquet_sink`` writes them.

    Using ``orderBy`` rather than an explicit repartition avoids shuffling data that is already range-partitioned.
    """
    return (
        df.repartition(1).sortWithinPartitions(*sort_by)
        if fits_one_file(df)
        else df.orderBy(*sort_by)
    )


def fits_one_file(df: DataFrame) -> bool:
    """Return whether a sorted table is too small to benefit from range partitioning."""
    return stored_bytes(df) < _ONE_FILE_BYTES and fits_broadcast(df)


def _split_by_key_range(df: DataFrame, key: str, n: int) -> list[DataFrame]:
    """Split ``df`` into at most ``n`` similarly sized ranges of an integer column. Nulls go in the first range."""
    quantiles = ", ".join(f"{i / n}D" for i in range(1, n))
    bounds = sorted(
        set(
            df.selectExpr(f"approx_percentile({key}, array({quantiles}), 100)").first()[
                0
            ]
            or ()
        )
    )
    if not bounds:
        return [df]
    range_filters = (
        f"{key} > {low} AND {key} <= {high}" for low, high in pairwise(bounds)
    )
    return [
        df.filter(condition)
        for condition in (
            f"{key} IS NULL OR {key} <= {bounds[0]}",
            *range_filters,
            f"{key} > {bounds[-1]}",
        )
    ]
