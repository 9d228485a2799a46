"""Intermediate tables in the cluster's shared checkpoint directory.

Results read by several steps are materialized rather than cached, so losing an executor retries
one task instead of recomputing the upstream lineage.
"""

import os
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from larder.functions.sql import aliased_columns
from larder.sources import files

T = TypeVar("T")

# The Parquet v2 writer uses delta encoding for IDs and repetitive strings.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
_OBSERVATION_WAIT_SECONDS = 60
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_run_dirs: dict[str, str] = {}
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return os.path.join(tempfile.gettempdir(), "larder-checkpoints")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this run's temporary directory, deleted when the run or scope ends."""
    return files.join_path(
        _scope_dir.get() or _get_run_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this block on exit. Required in long-running processes."""
    with files.temporary_folder(spark, _get_run_dir(spark)) as temp_dir:
        token = _scope_dir.set(temp_dir)
        try:
            yield
        finally:
            _scope_dir.reset(token)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each job in this block finishes, instead of waiting for garbage collection."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY).lower() == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, False)


def materialize(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage and giving it a known size."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.options(**options).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_densely(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` with higher compression, for large tables where disk usage outweighs write time."""
    return materialize(df, purpose, **COMPACT_PARQUET_OPTIONS)


def materialize_in_batches(batches: Sequence[DataFrame], purpose: str) -> DataFrame:
    """Materialize the union of ``batches``, keeping only one batch's shuffle files on disk at a time."""
    return write_in_batches(batches, new_scratch_path(batches[0].sparkSession, purpose))


def write_in_batches(batches: Sequence[DataFrame], path: str) -> DataFrame:
    """Like ``materialize_in_batches``, but write to an unused ``path`` that may outlive the input scratch tables."""
    spark = batches[0].sparkSession
    with freeing_shuffles(spark):
        for batch in batches:
            batch.write.options(**COMPACT_PARQUET_OPTIONS).parquet(path, mode="append")
    return spark.read.schema(batches[0].schema).parquet(path)


def measured(
    df: DataFrame, write: Callable[[DataFrame], T], **aggregates: str
) -> tuple[T, dict]:
    """Run ``write(df)`` and compute SQL ``aggregates`` over the written rows in the same pass."""
    observation = Observation()
    result = write(df.observe(observation, *aliased_columns(**aggregates)))
    # Observed metrics arrive via Spark's listener bus, which drops events when a large job overflows its queue.
    deadline = time.monotonic() + _OBSERVATION_WAIT_SECONDS
    while not observation._jo.future().isCompleted():
        if time.monotonic() > deadline:
            return result, df.agg(*aliased_columns(**aggregates)).first().asDict()
        time.sleep(0.002)
    return result, observation.get


def materialize_with_metrics(
    df: DataFrame, purpose: str, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with the SQL ``aggregates`` computed over its rows."""
    return measured(
        df, lambda observed_df: materialize(observed_df, purpose), **aggregates
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs, so small jobs use the cores that large ones leave idle.

    Returns the results in order. If a step fails, its error is raised after the other steps finish.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def _get_run_dir(spark: SparkSession) -> str:
    shared_dir = get_shared_dir(spark)
    if shared_dir not in _run_dirs:
        _run_dirs[shared_dir] = files.create_temp_folder(spark, shared_dir)
    return _run_dirs[shared_dir]
