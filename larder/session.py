"""Spark session configuration for Larder's jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SORT_AGGREGATE_CONF = "spark.sql.execution.replaceHashWithSortAgg"
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use streaming sort aggregation for input already sorted by its grouping keys, preserving row order.
    _SORT_AGGREGATE_CONF: "true",
    # The jobs share most of their stages, and the default 100-entry codegen cache evicts their classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression multiplies the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` override ``DEFAULT_SETTINGS``.

    The defaults only affect performance: every job gives the same result in an externally created session.
    """
    builder = SparkSession.builder.appName("larder").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def aggregating_in_order(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable sort aggregation for pre-sorted input, even in an externally created session.

    By default Spark sorts the rows two more times to collect their groups into lists.
    """
    was_disabled = spark.conf.get(_SORT_AGGREGATE_CONF).lower() == "false"
    spark.conf.set(_SORT_AGGREGATE_CONF, True)
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SORT_AGGREGATE_CONF, False)
