"""Deduplication, top-k selection and row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.sql import aliased_columns
from larder.functions.text import nonblank
from larder.operators.joins import broadcast_if_small, fits_broadcast
from larder.operators.partitioning import estimate_task_count
from larder.workspace import materialize

Order = Sequence[str | Column]

# Up to this rank, Spark applies the group limit before the shuffle (windowGroupLimitThreshold).
MAX_TOP_K = 1000
# Each task can emit k rows per group. Above this total, the rows are merged in two salted stages.
MAX_MERGED_ROWS = 1_000_000


def top_k(df: DataFrame, keys: Sequence[str], order_by: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position`` column."""
    if k > MAX_TOP_K:
        return (
            with_position(df, keys, order_by)
            .filter(f"position <= {k}")
            .drop("group_size")
        )

    def limit_per_group(input_df: DataFrame, *group_keys: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(*order_by)
        )
        return input_df.withColumn("position", row_number).filter(f"position <= {k}")

    if (n_salts := k * estimate_task_count(df) // MAX_MERGED_ROWS + 1) > 1:
        df = limit_per_group(
            df.selectExpr("*", f"spark_partition_id() % {n_salts} AS _merger"),
            *keys,
            "_merger",
        )
    return limit_per_group(df.drop("_merger", "position"), *keys)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by ``keys``. Unlike ``dropDuplicates``, this always keeps the first row by ``order_by``."""
    return top_k(df, keys, order_by, 1).drop("position")


def first_nonblank(columns: Sequence[str], order_by: str) -> list[Column]:
    """Build aggregate expressions that select the first non-blank value of each column independently."""
    return aliased_columns(
        **{
            name: f"min_by({name}, IF({nonblank(name)} IS NULL, NULL, {order_by}))"
            for name in columns
        }
    )


def with_position(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    A window would sort a whole group in one task. Instead, the table is range-partitioned, so a large
    group spans many partitions and only the per-partition row counts need a running sum. The sorted
    partitions are materialized, which keeps their boundaries stable if an executor is lost.
    ``order_by`` must break ties between any two rows that are not identical.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    numbered = sorted_df.selectExpr(
        "*", "spark_partition_id() AS _slice", "monotonically_increasing_id() AS _place"
    )
    # Struct equality is null-safe on its fields, so null keys are grouped like any other value.
    group_expr = f"struct({', '.join(keys)})" if keys else "_slice >= 0"
    keyed_df = materialize(numbered, "sorted").selectExpr(
        "*", f"{group_expr} AS _group"
    )
    partition_offsets = (
        keyed_df.groupBy("_group", "_slice")
        .agg(*aliased_columns(n_rows="count(*)", last_place="max(_place)"))
        .selectExpr(
            "_group",
            "_slice",
            "sum(n_rows) OVER (PARTITION BY _group ORDER BY _slice) - last_place AS _shift",
            "sum(n_rows) OVER (PARTITION BY _group) AS group_size",
        )
    )
    # Materializing gives the offsets a known size, so with a few large groups a broadcast avoids shuffling the rows.
    offsets = (
        partition_offsets
        if fits_broadcast(keyed_df)
        else materialize(partition_offsets, "slices")
    )
    joined = keyed_df.join(broadcast_if_small(offsets), ["_group", "_slice"])
    return joined.selectExpr(*df.columns, "_place + _shift AS position", "group_size")
