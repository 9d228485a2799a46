"""Partition sizing and repartitioning for steps that multiply their input rows."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

# Steps that explode their input get far less data per task than a plain scan does.
BYTES_PER_TASK = 16 * 2**20
MAX_TASKS = 2**18
UNKNOWN_SIZE = 2**63 - 1
# Sorting or grouping this many narrow rows takes a few hundred MB of memory per task.
ROWS_PER_TASK = 2**20
# Every pass rescans the table, so the number of passes is capped to keep the cost linear.
ROWS_PER_PASS = 2**20
MAX_PASSES = 5
SMALL_SPLIT_BYTES = 12 * 2**20
_MIN_SPLIT_BYTES = 4 * 2**20
_SPLIT_SIZE_CONF = "spark.sql.files.maxPartitionBytes"


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return a Spark size setting, such as ``10MB`` or ``-1``, in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def stored_bytes(df: DataFrame) -> int:
    """Return the total size of the sources of ``df`` from plan statistics, without running a job.

    A source of unknown size is treated as very large.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def estimate_task_count(df: DataFrame, growth_factor: int = 1) -> int:
    """Estimate the task count for ``growth_factor`` times the source size of ``df``, with at least one per core."""
    size_bytes = stored_bytes(df)
    if size_bytes >= UNKNOWN_SIZE:
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        _get_default_parallelism(df),
        min(growth_factor * size_bytes // BYTES_PER_TASK, MAX_TASKS),
    )


def estimate_task_count_for_rows(df: DataFrame, n_rows: int) -> int:
    """Estimate the task count from a known row count, with at least one per core."""
    return max(
        _get_default_parallelism(df), min(n_rows // ROWS_PER_TASK + 1, MAX_TASKS)
    )


def estimate_pass_count(n_rows: int) -> int:
    """Estimate the number of passes for shuffling wide rows, which expand to several times their stored size."""
    return min(n_rows // ROWS_PER_PASS + 1, MAX_PASSES)


def repartition_by_key(df: DataFrame, key: str, growth_factor: int = 1) -> DataFrame:
    """Hash-partition by a SQL expression into small partitions, at least one per core.

    Adaptive execution sizes partitions by bytes, which leaves too few tasks for a step that explodes
    each row. If ``key`` is a column, later grouping by it needs no further shuffle. Steps that also
    hold the exploded rows in memory can scale up the partition count with ``growth_factor``.
    """
    return df.repartition(estimate_task_count(df, growth_factor), expr(key))


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a SQL expression if the source data is too small to use every core.

    Large tables are returned unchanged. The key is hashed first; otherwise Spark would treat this
    shuffle as redundant with an aggregation's shuffle and coalesce the partitions again.
    """
    if stored_bytes(df) >= _get_default_parallelism(df) * BYTES_PER_TASK:
        return df
    return df.repartition(_get_default_parallelism(df), expr(f"xxhash64({key})"))


def ensure_scan_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Apply ``ensure_parallelism`` to a small scan, unless it already has at least one file per core."""
    is_small = stored_bytes(df) < _get_default_parallelism(df) * _MIN_SPLIT_BYTES
    return (
        ensure_parallelism(df, key)
        if is_small and len(df.inputFiles()) < _get_default_parallelism(df)
        else df
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the file split size so that tasks that explode their rows do not spill."""
    original_bytes = get_conf_bytes(spark, _SPLIT_SIZE_CONF)
    if needs_override := original_bytes > SMALL_SPLIT_BYTES:
        spark.conf.set(_SPLIT_SIZE_CONF, SMALL_SPLIT_BYTES)
    try:
        yield
    finally:
        if needs_override:
            spark.conf.set(_SPLIT_SIZE_CONF, original_bytes)


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
