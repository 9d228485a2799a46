"""Exact quantiles for groups of any size, without a full sort.

Spark's ``percentile`` collects all of a group's values in one task. This module instead builds a
histogram, which is partially aggregated before the shuffle, to find the narrow bucket containing
each requested rank. Only those buckets are sorted, and that sort can also span many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from larder.functions.sql import aliased_columns
from larder.operators.joins import skew_join
from larder.operators.ranking import with_position
from larder.workspace import materialize, materialize_with_metrics

# If any bucket to be sorted has more rows than this, use a distributed sort instead of a window.
MAX_WINDOW_ROWS = 100_000
# Log-scale buckets: monotonically non-decreasing and about 3 % of the value wide. The logarithm of
# any double lies within [-750, 750], so the offset keeps negative and positive values apart.
_BUCKET_EXPR = "IF(value = 0, 0, int(sign(value)) * int(32 * (ln(abs(value)) + 750)))"


def compute_order_statistics(
    df: DataFrame, keys: Sequence[str], row_id: str, **ranks: str
) -> DataFrame:
    """Compute n, min, max, mean and the value at each of ``ranks`` per group, over the finite column ``value``.

    Each rank is a 1-based SQL expression in terms of ``n``. ``row_id`` must be unique within a group.
    ``df`` is scanned more than once, so it should be cheap to read.
    """
    bucketed = df.selectExpr(
        f"struct({', '.join(keys)}) AS keys",
        f"{_BUCKET_EXPR} AS bucket",
        "value",
        row_id,
    )
    group_window = "OVER (PARTITION BY keys)"
    running_window = "OVER (PARTITION BY keys ORDER BY bucket)"
    buckets, metrics = materialize_with_metrics(
        bucketed.groupBy("keys", "bucket")
        .agg(
            *aliased_columns(
                size="count(*)",
                lowest="min(value)",
                highest="max(value)",
                total="sum(value)",
            )
        )
        .select(
            "*",
            *aliased_columns(
                before=f"sum(size) {running_window} - size",
                n=f"sum(size) {group_window}",
                min=f"min(lowest) {group_window}",
                max=f"max(highest) {group_window}",
                mean=f"sum(total) {group_window} / sum(size) {group_window}",
            ),
        )
        .filter(
            " OR ".join(
                f"{rank} - before BETWEEN 1 AND size" for rank in ranks.values()
            )
        ),
        "buckets",
        largest="coalesce(max(IF(lowest < highest, size, 0)), 0)",
    )
    buckets_to_sort = buckets.filter("lowest < highest").select(
        "keys", "bucket", "before", "n"
    )
    bucket_rows = skew_join(
        bucketed, buckets_to_sort, ["keys", "bucket"], "inner", spread_by=row_id
    )
    if metrics["largest"] <= MAX_WINDOW_ROWS:
        ranked = bucket_rows.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY bucket, keys ORDER BY value) AS position",
        )
    else:
        ranked = with_position(
            materialize(bucket_rows, "bucket-values"),
            ["bucket", "keys"],
            ["value", row_id],
        )
    single_row_runs = ranked.selectExpr(
        "keys", "n", "before + position - 1 AS before", "1L AS size", "value"
    )
    runs = buckets.selectExpr(
        "*", "IF(lowest = highest, lowest, NULL) AS value"
    ).unionByName(single_row_runs, True)
    rank_aggs = {
        name: f"max(IF({rank} - before BETWEEN 1 AND size, value, NULL))"
        for name, rank in ranks.items()
    }
    summary_aggs = {name: f"max({name})" for name in ("n", "min", "max", "mean")}
    return (
        runs.groupBy("keys")
        .agg(*aliased_columns(**summary_aggs, **rank_aggs))
        .select("keys.*", *summary_aggs, *ranks)
    )


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], row_id: str, **probabilities: float
) -> DataFrame:
    """Like ``compute_order_statistics``, but for quantiles linearly interpolated between the two nearest values."""
    ranks, quantile_exprs = {}, {}
    for name, probability in probabilities.items():
        index = f"({probability}D * (n - 1))"
        low = f"{name}_low"
        high = f"{name}_high"
        ranks |= {low: f"floor({index}) + 1", high: f"ceil({index}) + 1"}
        quantile_exprs[name] = (
            f"IF({low} = {high}, {low}, {low} * (1 - {index} % 1) + {high} * ({index} % 1))"
        )
    statistics = compute_order_statistics(df, keys, row_id, **ranks)
    return statistics.select(
        *keys, "n", "min", "max", "mean", *aliased_columns(**quantile_exprs)
    )
