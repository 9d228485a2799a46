"""Exact top-1 Jaccard similarity join between query and target word sets.

Joining on shared words would pair up all sets that contain a common word. However, a query's best
match is the smallest target containing one of the query's subsets. Both sides therefore enumerate
their subsets, and an aggregation finds the smallest target containing each, so the cost is linear
in the number of sets. Long sets enumerate only the subsets of a prefix of their rarest words. Any
matches this misses are found by prefix filtering: a join on the few words a better match must share.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from larder.functions.sql import aliased_columns
from larder.operators.joins import skew_join
from larder.operators.partitioning import repartition_by_key
from larder.operators.ranking import keep_first
from larder.workspace import materialize, materialize_with_metrics

MAX_SUBSET_WORDS = 10

_OVERLAP_EXPR = "size(array_intersect(shared, match_shared))"
_JACCARD_EXPR = f"{_OVERLAP_EXPR} / (n_words + match_n_words - {_OVERLAP_EXPR})"


def find_best_matches(
    sets: DataFrame, prefix_length: int = MAX_SUBSET_WORDS
) -> DataFrame:
    """Return the best match as (id, match_id, similarity) for every query that shares a word with a target.

    ``sets`` has a unique ``id``, an ``is_target`` flag and distinct ``words``. Non-target rows are queries.
    """
    word_sets, metrics = materialize_with_metrics(
        _with_shared_words(sets),
        "word-sets",
        n_long=f"count_if(size(shared) > {prefix_length})",
    )
    queries = word_sets.filter("NOT is_target").drop("is_target")
    targets = word_sets.filter("is_target").selectExpr(
        *(f"{name} AS match_{name}" for name in queries.columns)
    )
    matches = _verify_candidates(
        _match_by_subsets(queries, targets, prefix_length), queries, targets
    )
    if not metrics["n_long"]:
        return matches
    matches = materialize(matches, "first-matches")
    rare_word_matches = _verify_candidates(
        _match_by_rare_words(matches, queries, targets, prefix_length), queries, targets
    )
    return keep_first(
        matches.union(rare_word_matches), ["id"], [desc("similarity"), "match_id"]
    )


def _with_shared_words(sets: DataFrame) -> DataFrame:
    """Return each set's ``n_words`` and its words that occur on both sides, sorted by ascending target frequency."""
    words = sets.selectExpr(
        "id", "is_target", "size(words) AS n_words", "explode(words) AS word"
    )
    word_counts = words.groupBy("word").agg(
        *aliased_columns(n_targets="count_if(is_target)", n_sets="count(*)")
    )
    shared_words = materialize(
        word_counts.filter("n_targets BETWEEN 1 AND n_sets - 1"), "shared-words"
    )
    return (
        skew_join(words, shared_words, ["word"], "inner", spread_by="id")
        .groupBy("id", "is_target", "n_words")
        .agg(
            *aliased_columns(
                shared="sort_array(collect_list(struct(n_targets, word))).word"
            )
        )
    )


def _explode_subsets(
    sets: DataFrame, words_column: str, prefix_length: int
) -> DataFrame:
    """Return one row per non-empty subset of each set's first ``prefix_length`` words, with its hash and ``size``."""
    max_mask = f"shiftleft(1, least(size({words_column}), {prefix_length})) - 1"
    masks = sets.selectExpr("*", f"explode(sequence(1, {max_mask})) AS mask")
    masked_words = ", ".join(
        f"IF(getbit(mask, {i}) = 1, get({words_column}, {i}), NULL)"
        for i in range(prefix_length)
    )
    return masks.selectExpr(
        "*", f"xxhash64({masked_words}) AS subset", "bit_count(mask) AS size"
    ).drop(words_column, "mask")


def _match_by_subsets(
    queries: DataFrame, targets: DataFrame, prefix_length: int
) -> DataFrame:
    target_subsets = _explode_subsets(
        repartition_by_key(targets, "match_id"), "match_shared", prefix_length
    ).drop("size")
    smallest_targets = materialize(
        keep_first(target_subsets, ["subset"], ["match_n_words", "match_id"]),
        "smallest-holders",
    )
    query_subsets = _explode_subsets(
        repartition_by_key(queries, "id"), "shared", prefix_length
    )
    candidates = skew_join(
        query_subsets, smallest_targets, ["subset"], "inner", spread_by="id"
    )
    lower_bounds = candidates.selectExpr(
        "id", "match_id", "size / (n_words + match_n_words - size) AS at_least"
    )
    return keep_first(lower_bounds, ["id"], [desc("at_least"), "match_id"]).drop(
        "at_least"
    )


def _match_by_rare_words(
    matches: DataFrame, queries: DataFrame, targets: DataFrame, prefix_length: int
) -> DataFrame:
    """Return candidate pairs that involve a long set and could score higher than the current ``matches``.

    A pair's overlap is at most the number of words from its first shared word onward. Targets are
    bucketed by that number and their size, and a query joins only the buckets that could improve its score.
    """
    probes = (
        queries.join(matches.drop("match_id"), "id", "left")
        .selectExpr(
            "*", "size(shared) AS n_shared", "posexplode(shared) AS (place, word)"
        )
        .selectExpr(
            "id",
            "word",
            "n_words",
            "n_shared",
            "place",
            "coalesce(similarity, 0) AS to_beat",
        )
    )
    postings = targets.selectExpr(
        "*", "posexplode(match_shared) AS (place, word)"
    ).select(
        "match_id",
        "word",
        "match_n_words",
        *aliased_columns(
            n_left="size(match_shared) - place",
            is_long=f"size(match_shared) > {prefix_length}",
        ),
    )
    postings = materialize(postings, "target-words")
    buckets = postings.drop("match_id").distinct()
    max_overlap = "least(n_shared - place, n_left)"
    candidate_buckets = skew_join(
        probes, buckets, ["word"], "inner", spread_by="id"
    ).filter(
        f"(is_long OR n_shared > {prefix_length}) AND {max_overlap} / (n_words + match_n_words - {max_overlap}) > to_beat"
    )
    return (
        skew_join(candidate_buckets, postings, buckets.columns, "inner", spread_by="id")
        .select("id", "match_id")
        .distinct()
    )


def _verify_candidates(
    pairs: DataFrame, queries: DataFrame, targets: DataFrame
) -> DataFrame:
    joined = materialize(pairs, "pairs").join(queries, "id")
    joined = skew_join(joined, targets, ["match_id"], "inner", spread_by="id")
    return joined.selectExpr("id", "match_id", f"{_JACCARD_EXPR} AS similarity").filter(
        "similarity > 0"
    )
