"""Tests comparing the generic operators with brute-force implementations on skewed data."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from larder.functions.sql import aliased_columns
from larder.operators import neighbors, quantiles, ranking
from larder.operators.columns import conform_columns, select_available
from larder.operators.components import connected_components
from larder.operators.itemsets import find_frequent_itemsets
from larder.operators.joins import fits_broadcast, find_hot_keys, skew_join
from larder.operators.quantiles import compute_exact_quantiles
from larder.operators.ranking import keep_first, top_k, with_position
from larder.operators.set_matching import find_best_matches
from larder.sources.tables import create_small_table
from tests.comparison import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with many tied values, key 0 in a third of the rows and a null key in about a tenth."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN pmod(hash(id), 500) END"
    )
    return spark.range(30_000).selectExpr(
        "id", f"{key_expr} AS key", "double(pmod(hash(id, 1), 50)) AS value"
    )


def test_column_helpers(spark):
    df = create_small_table(spark, b=[1], extra=["x"])
    assert conform_columns(df, {"a": "double", "b": "string"}).dtypes == [
        ("a", "double"),
        ("b", "string"),
    ]
    assert select_available(df, ["extra", "absent", "b"]).columns == ["extra", "b"]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(600).selectExpr(
        "nullif(id % 400, 9) AS key", "id AS payload"
    )
    assert_same_rows(
        skew_join(skewed, lookup_df, ["key"], how, spread_by="id"),
        skewed.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(
    "threshold, fits", [("1MB", True), ("7k", False), ("8000", True), ("-1", False)]
)
def test_fits_broadcast_respects_threshold(spark, configure, threshold, fits):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    assert fits_broadcast(spark.range(1000)) == fits
    assert not fits_broadcast(spark.createDataFrame([(1,)], "size_unknown int"))


def test_find_hot_keys_returns_only_frequent_keys(spark):
    assert find_hot_keys(spark.range(3_000_000), "id", 800) == []
    assert find_hot_keys(spark.range(3_000_000), "IF(id % 100 = 0, -1, id)", 800) == [
        -1
    ]


def test_salting_balances_partitions(spark, skewed, as_if_large):
    joined_df = skew_join(
        skewed, spark.range(500).toDF("key"), ["key"], "left", spread_by="id"
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.selectExpr("spark_partition_id()").collect()
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert max(partition_sizes.values()) < 0.22 * partition_sizes.total()


def test_with_position_matches_row_number_window(skewed, as_if_large):
    expected_df = skewed.selectExpr(
        "*",
        "bigint(row_number() OVER (PARTITION BY key ORDER BY value, id)) AS position",
        "count(*) OVER (PARTITION BY key) AS group_size",
    )
    assert_same_rows(with_position(skewed, ["key"], ["value", "id"]), expected_df)
    assert (
        with_position(skewed, [], ["id"])
        .where("position <> id + 1 OR group_size <> 30000")
        .isEmpty()
    )


@pytest.mark.parametrize("k", [1, 40, 1500])
def test_top_k_single_stage_two_stage_and_position_strategies(
    skewed, as_if_large, monkeypatch, k
):
    monkeypatch.setattr(ranking, "MAX_MERGED_ROWS", 100)
    ranked_df = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY value, id) AS position"
    )
    assert collect_sorted_rows(
        top_k(skewed, ["key"], ["value", "id"], k)
    ) == collect_sorted_rows(ranked_df.where(f"position <= {k}"))


def test_keep_first_deduplicates_before_shuffle(skewed):
    deduplicated_df = keep_first(skewed, ["key"], ["id"])
    assert "Partial" in get_physical_plan(deduplicated_df)
    assert_same_rows(
        deduplicated_df.select("key", "id"),
        skewed.groupBy("key").agg(*aliased_columns(id="min(id)")),
    )


@pytest.mark.parametrize(
    "value", ["value", "1 + id / 1e12", "(value - 20) * pow(10, id % 601 - 320)"]
)
def test_quantiles_are_exact(skewed, as_if_large, monkeypatch, value):
    monkeypatch.setattr(quantiles, "MAX_WINDOW_ROWS", 1000)
    df = skewed.selectExpr("id", "key", f"{value} AS value")
    reference_aggs = aliased_columns(
        n="count(*)",
        min="min(value)",
        max="max(value)",
        q="percentile(value, 0.25)",
        m="median(value)",
    )
    actual_df = compute_exact_quantiles(df, ["key"], "id", q=0.25, m=0.5).drop("mean")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        df.groupBy("key").agg(*reference_aggs)
    )


def test_connected_components_handles_long_chains_and_hubs(spark, as_if_large):
    rng = random.Random(0)
    nodes = rng.sample(range(-5000, 5000), 1200)
    chain = nodes[:600]
    star = nodes[600:1100]
    pairs = nodes[1100:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(pairs[::2], pairs[1::2]),
    ] * 2
    components = [chain, star, *zip(pairs[::2], pairs[1::2])]
    actual_df = connected_components(
        create_small_table(spark, a=[a for a, _ in edges], b=[b for _, b in edges])
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )


def test_itemset_counts_are_exact_with_duplicate_baskets(spark):
    rng = random.Random(0)
    baskets = [
        sorted(rng.sample("abcdefghijklmn", rng.randint(1, 8))) for _ in range(200)
    ] + [list("acegikxyz")] * 100
    counts = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3, 4)
        for itemset in combinations(basket, size)
    )
    actual_df = find_frequent_itemsets(
        create_small_table(spark, id=range(300), basket=baskets),
        "id",
        min_count=12,
        max_size=4,
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (list(itemset), [counts[(item,)] for item in itemset], n)
        for itemset, n in counts.items()
        if n >= 12
    )


def test_itemset_counts_are_exact_for_large_baskets(spark):
    baskets = create_small_table(
        spark, id=[1, 2, 3], basket=[list(range(70)), list(range(70)), [0, 1]]
    )
    counts = (
        find_frequent_itemsets(baskets, "id", min_count=2, max_size=2)
        .groupBy("n_baskets")
        .count()
    )
    assert collect_sorted_rows(counts) == [(2, 68 + 70 * 69 // 2 - 1), (3, 3)]


@pytest.mark.parametrize("n_points", [1, 4, 3000])
def test_nearest_neighbors_match_brute_force(spark, monkeypatch, n_points):
    monkeypatch.setattr(neighbors, "POINTS_PER_REGION", 400)
    rng = np.random.default_rng(0)
    points = np.round(rng.lognormal(size=(n_points, 3)), 1)
    points[rng.random(n_points) < 1 / 3] = 1.0
    ids = rng.permutation(n_points) - 2
    expected = []
    for i, point in enumerate(points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        nearest = [j for j in np.lexsort((ids, distances))[:6] if j != i][:5]
        expected += [
            (ids[i], rank, ids[j], distances[j]) for rank, j in enumerate(nearest, 1)
        ]
    df = create_small_table(
        spark, key=ids, x=points[:, 0], y=points[:, 1], z=points[:, 2]
    )
    assert collect_sorted_rows(
        neighbors.find_nearest_neighbors(df, "key", ["x", "y", "z"], 5)
    ) == sorted(expected)


@pytest.mark.parametrize("listed_words", [2, 10])
def test_best_matches_maximize_jaccard_similarity(spark, listed_words):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(60)]
    word_sets = [
        set(
            rng.choices(
                words, [1 / n for n in range(1, 61)], k=rng.choice([0, 2, 4, 7, 40])
            )
        )
        for _ in range(300)
    ]
    word_sets[-1] = {"unshared"}
    df = create_small_table(
        spark,
        id=range(300),
        is_target=[i < 100 for i in range(300)],
        words=map(sorted, word_sets),
    )

    def jaccard(i, j):
        return len(word_sets[i] & word_sets[j]) / max(
            len(word_sets[i] | word_sets[j]), 1
        )

    max_similarities = {
        i: max(jaccard(i, j) for j in range(100)) for i in range(100, 300)
    }
    actual = collect_sorted_rows(find_best_matches(df, listed_words))
    assert [(i, similarity) for i, _, similarity in actual] == [
        pair for pair in max_similarities.items() if pair[1]
    ]
    assert all(j < 100 and jaccard(i, j) == similarity for i, j, similarity in actual)
