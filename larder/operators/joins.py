"""Join helpers with size-checked broadcasts and salting for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from larder.functions.sql import aliased_columns, is_in
from larder.operators.partitioning import (
    get_conf_bytes,
    stored_bytes,
    estimate_task_count,
)
from larder.workspace import materialize

HOT_KEY_SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 1000
MAX_SALTS = 1024
# Approximate limit on the lookup rows broadcast for the most frequent keys, regardless of table size.
MAX_COMMON_ROWS = 2**18
# Maximum number of 64-bit rows in a Bloom filter, regardless of the number of keys.
KEY_FILTER_ROWS = 2**19


def fits_broadcast(lookup: DataFrame) -> bool:
    """Whether all that ``lookup`` reads is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark applies this test to plain tables but not to a join of small tables, whose size it takes
    to be their product. ``lookup`` must not have more rows than it reads; materialize it if it has.
    """
    return stored_bytes(lookup) <= get_conf_bytes(
        lookup.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``lookup`` fits the threshold; otherwise leave it to a shuffle join."""
    return broadcast(lookup) if fits_broadcast(lookup) else lookup


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, *, spread_by: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates key skew in ``rows``.

    A small ``lookup`` is broadcast. Otherwise, sampling detects hot keys that would fill over a quarter
    of a partition. Their rows are salted by hashing the SQL expression ``spread_by``, and their lookup
    rows are replicated for every salt. Sampling affects only partition balance, never the result.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = min(MAX_SALTS, 8 * n_partitions)
    # Cast the join keys, because equal values only hash identically when their types match.
    dtypes = dict(rows.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in on)})"
    )
    is_hot = is_in(
        key_hash, find_hot_keys(rows, key_hash, min(MAX_HOT_KEYS, 4 * n_partitions))
    )
    salted_rows = rows.selectExpr(
        "*", f"IF({is_hot}, pmod(hash({spread_by}), {n_salts}), 0) AS _salt"
    )
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(IF({is_hot}, sequence(0, {n_salts - 1}), array(0))) AS _salt"
    )
    return salted_rows.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def hot_key_broadcast_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    usage: DataFrame | None = None,
    rows_per_key: int = 1,
) -> DataFrame:
    """Perform an inner or left join where a few key values, such as common words, account for most of ``rows``.

    Lookup rows for the most frequent values of the first join key are broadcast, and only the remaining
    rows are shuffled. ``rows_per_key`` is the approximate number of lookup rows per value. Frequencies are
    estimated from a sample of ``usage`` (default: ``rows``), which affects only performance, never the result.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    key = on[0]
    usage = rows if usage is None else usage
    key_counts = (
        _sample_rows(usage.select(key)).groupBy(key).count().orderBy(desc("count"), key)
    )
    hot_keys = broadcast(
        materialize(
            key_counts.limit(MAX_COMMON_ROWS // rows_per_key).select(key), "common-keys"
        )
    )
    hot_lookup = broadcast(lookup.join(hot_keys, key, "semi"))
    hot_joined = rows.join(hot_keys, key, "semi").join(hot_lookup, list(on), how)
    return hot_joined.union(
        rows.join(hot_keys, key, "anti").join(lookup, list(on), how)
    )


def anti_join_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Anti join ``rows`` with ``keys`` without shuffling most retained rows. Join key types must match.

    If ``keys`` is too large to broadcast, it is hashed into a fixed-size, single-hash Bloom filter. Only rows
    that pass the filter are shuffled and compared, so false positives affect only performance, never the result.
    """
    if fits_broadcast(keys):
        return rows.join(broadcast(keys), list(on), "anti")
    key_hash = f"xxhash64({', '.join(on)})"
    slot = f"pmod(shiftright({key_hash}, 6), {KEY_FILTER_ROWS})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bloom_filter = broadcast(
        keys.groupBy(*aliased_columns(_filter_slot=slot)).agg(
            *aliased_columns(_filter_bits=f"bit_or({bit_mask})")
        )
    )
    might_match = expr(f"{slot} = _filter_slot AND ({bit_mask} & _filter_bits) <> 0")
    false_positives = skew_join(
        rows.join(bloom_filter, might_match, "semi"), keys, on, "anti", spread_by="*"
    )
    return false_positives.unionByName(rows.join(bloom_filter, might_match, "anti"))


def find_hot_keys(rows: DataFrame, expression: str, n: int) -> list[int]:
    """Return the values of a non-null ``expression`` that account for more than ``1 / n`` of a sample."""
    sample = _sample_rows(rows.selectExpr(f"{expression} AS key"))
    key_counts = dict(
        sample.rollup("key").count().orderBy(desc("count"), "key").limit(n).collect()
    )
    n_sampled = key_counts.pop(None, 0)
    return sorted(
        key for key, count in key_counts.items() if count > max(1, n_sampled / n)
    )


def _sample_rows(rows: DataFrame) -> DataFrame:
    """Sample at most about one task's worth of rows, regardless of table size."""
    return rows.sample(
        min(HOT_KEY_SAMPLE_FRACTION, 1 / estimate_task_count(rows)), seed=0
    )
