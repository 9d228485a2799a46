"""Frequent itemsets by count distribution (Agrawal and Shafer, "Parallel Mining of Association Rules", 1996).

Identical baskets are deduplicated and weighted by their count. For each itemset size, tasks count
candidates locally and shuffle only the counts, so an item present in every basket is not a hot key.
Only frequent itemsets are extended, and only with frequent items, of which there are at most
mean basket size / support.
"""

from functools import reduce

from pyspark.sql import DataFrame

from larder.functions.sql import aliased_columns
from larder.operators.joins import skew_join
from larder.operators.partitioning import repartition_by_key, ensure_parallelism
from larder.workspace import materialize

# Candidates from baskets above this size are distributed across tasks by their first item.
_LARGE_BASKET_SIZE = 64


def find_frequent_itemsets(
    baskets: DataFrame, id_column: str, min_count: int, max_size: int
) -> DataFrame:
    """Find itemsets that occur in at least ``min_count`` baskets. Each ``basket`` array must hold distinct items.

    Returns the sorted ``members``, their individual ``member_counts`` and the itemset's support count ``n_baskets``.
    """
    basket_items = repartition_by_key(baskets, id_column).selectExpr(
        id_column, "explode(basket) AS item"
    )
    item_counts = (
        basket_items.groupBy("item")
        .agg(*aliased_columns(item_count="count(*)"))
        .filter(f"item_count >= {min_count}")
    )
    frequent_items = materialize(
        item_counts.selectExpr("*", "monotonically_increasing_id() AS code"),
        "frequent-items",
    )
    encoded_items = skew_join(
        basket_items, frequent_items, ["item"], "inner", spread_by=id_column
    )
    prefixes = _deduplicate_baskets(encoded_items, id_column).selectExpr(
        "*", "posexplode(codes) AS (place_1, code_1)"
    )
    is_large = f"size(codes) > {_LARGE_BASKET_SIZE}"
    candidates = prefixes.filter(f"NOT {is_large}").union(
        repartition_by_key(prefixes.filter(is_large), "xxhash64(codes, place_1)")
    )

    itemsets_by_size = [
        frequent_items.selectExpr("array(code) AS codes", "item_count AS n_baskets")
    ]
    for size in range(2, max_size + 1):
        code_columns = [f"code_{i}" for i in range(1, size + 1)]
        last_position = f"place_{size - 1}"
        candidates = (
            candidates.filter(f"{last_position} + 1 < size(codes)")
            .selectExpr(
                "*",
                f"explode(sequence({last_position} + 1, size(codes) - 1)) AS place_{size}",
            )
            .selectExpr("*", f"codes[place_{size}] AS code_{size}")
        )
        support_counts = candidates.groupBy(*code_columns).agg(
            *aliased_columns(n_baskets="sum(n_copies)")
        )
        frequent_itemsets = materialize(
            support_counts.filter(f"n_baskets >= {min_count}"), "frequent-sets"
        )
        candidates = skew_join(
            candidates,
            frequent_itemsets.select(*code_columns),
            code_columns,
            "semi",
            spread_by="codes",
        )
        itemsets_by_size.append(
            frequent_itemsets.selectExpr(
                f"array({', '.join(code_columns)}) AS codes", "n_baskets"
            )
        )

    members = (
        reduce(DataFrame.union, itemsets_by_size)
        .selectExpr("*", "explode(codes) AS code")
        .join(frequent_items, "code")
    )
    member_aggs = aliased_columns(
        parts="sort_array(collect_list(struct(item, item_count)))"
    )
    itemsets = members.groupBy("codes", "n_baskets").agg(*member_aggs)
    return itemsets.selectExpr(
        "parts.item AS members", "parts.item_count AS member_counts", "n_baskets"
    )


def _deduplicate_baskets(encoded_items: DataFrame, id_column: str) -> DataFrame:
    baskets = encoded_items.groupBy(id_column).agg(
        *aliased_columns(codes="sort_array(collect_list(code))")
    )
    distinct_baskets = baskets.groupBy("codes").agg(
        *aliased_columns(n_copies="count(*)")
    )
    return materialize(ensure_parallelism(distinct_baskets, "codes"), "coded-baskets")
