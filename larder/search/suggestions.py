"""Search suggestions: prefix autocompletion and spelling correction.

Both read a vocabulary: one row per ``token`` with its document frequency, ``n_documents``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from larder.functions.sql import aliased_columns
from larder.functions.tokens import tokens
from larder.operators.joins import skew_join
from larder.operators.partitioning import repartition_by_key
from larder.operators.ranking import keep_first, top_k
from larder.search.index import stem_vocabulary
from larder.search.slots import join_terms_by_prefix
from larder.workspace import materialize

MIN_CHECKED_LENGTH = 4
MAX_EDITS = 2
# Words up to this length use deletion signatures, whose count grows quadratically with word length.
_SHORT_WORD_MAX_LENGTH = 24
_NUM_SEGMENTS = MAX_EDITS + 1


def build_prefix_suggestions(
    vocabulary: DataFrame, max_prefix_length: int = 12, max_suggestions: int = 5
) -> DataFrame:
    """Return the top completions for every token prefix, ranked by document frequency."""
    lengths_expr = f"sequence(1, least(length(token), {max_prefix_length}))"
    prefixes = vocabulary.selectExpr(
        f"explode(transform({lengths_expr}, n -> left(token, n))) AS prefix", "*"
    )
    top_completions = top_k(
        prefixes, ["prefix"], [desc("n_documents"), "token"], max_suggestions
    )
    return top_completions.select("prefix", "position", "token", "n_documents")


def build_spelling_suggestions(vocabulary: DataFrame, requests: DataFrame) -> DataFrame:
    """For each query word that matches no term, return the closest token within two edits, if any.

    ``vocabulary`` must also have each token's ``term``. Ties are broken by higher document frequency.
    """
    vocabulary = materialize(vocabulary, "vocabulary")
    unknown_words = materialize(
        _find_unknown_words(vocabulary, requests), "unknown-words"
    )
    candidates = find_fuzzy_matches(
        unknown_words.selectExpr("token AS word"), vocabulary
    )
    corrections = keep_first(
        candidates, ["word"], ["distance", desc("n_documents"), "token"]
    )
    return unknown_words.join(
        corrections.selectExpr("word AS token", "token AS suggestion", "distance"),
        "token",
        "left",
    )


def find_fuzzy_matches(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return every pair of a ``word`` and a vocabulary row within two edits, with its edit ``distance``.

    Candidate pairs are joined on a shared signature, which finds every match without a cross join.
    Pairs that share several signatures are deduplicated before comparison.
    """
    words = repartition_by_key(words, "word")
    vocabulary = repartition_by_key(vocabulary, "token")
    word_signatures = _deletion_signatures(
        words.filter(f"length(word) <= {_SHORT_WORD_MAX_LENGTH}"), "word"
    ).union(
        _segment_signatures(
            words.filter(f"length(word) > {_SHORT_WORD_MAX_LENGTH}"), "word", slack=0
        )
    )
    token_signatures = _deletion_signatures(
        vocabulary.filter(f"length(token) <= {_SHORT_WORD_MAX_LENGTH + MAX_EDITS}"),
        "token",
    ).union(
        _segment_signatures(
            vocabulary.filter(f"length(token) > {_SHORT_WORD_MAX_LENGTH - MAX_EDITS}"),
            "token",
            slack=MAX_EDITS,
        )
    )
    materialized_signatures = materialize(word_signatures, "signatures")
    candidate_pairs = skew_join(
        token_signatures,
        materialized_signatures,
        ["signature"],
        "inner",
        spread_by="token",
    ).drop("signature")
    # Wrapping the threshold in an aggregate stops Spark from pushing the comparison below the groupBy.
    distances = candidate_pairs.groupBy(candidate_pairs.columns).agg(
        *aliased_columns(distance=f"levenshtein(word, token, max({MAX_EDITS}))")
    )
    return distances.filter("distance >= 0")


def _deletion_signatures(df: DataFrame, text_column: str) -> DataFrame:
    """Hash each variant of a word with up to two characters deleted. Words within two edits share a variant."""
    past_end_expr = f"length({text_column}) + 1"
    first_deletions = df.selectExpr("*", f"explode(sequence(1, {past_end_expr})) AS i")
    deletion_pairs = first_deletions.selectExpr(
        "*", f"explode(sequence(least(i + 1, {past_end_expr}), {past_end_expr})) AS j"
    )
    variant_expr = f"concat(left({text_column}, i - 1), substr({text_column}, i + 1, j - i - 1), substr({text_column}, j + 1))"
    return deletion_pairs.selectExpr(
        *df.columns, f"xxhash64({variant_expr}) AS signature"
    )


def _segment_signatures(df: DataFrame, text_column: str, slack: int) -> DataFrame:
    """Hash each third of a word. Two edits leave at least one third intact, shifted by at most two positions."""
    offsets_expr = f"explode(sequence({-slack}, {slack}))"
    segments = (
        df.selectExpr("*", f"{offsets_expr} AS growth")
        .selectExpr(
            "*", f"length({text_column}) + growth AS n", f"{offsets_expr} AS shift"
        )
        .selectExpr("*", f"explode(sequence(0, {_NUM_SEGMENTS - 1})) AS part")
    )
    segment_expr = f"substr({text_column}, 1 + part * (n div {_NUM_SEGMENTS}) + shift, n div {_NUM_SEGMENTS})"
    return segments.selectExpr(
        *df.columns, f"xxhash64(n, part, {segment_expr}) AS signature"
    )


def _find_unknown_words(vocabulary: DataFrame, requests: DataFrame) -> DataFrame:
    query_counts = requests.groupBy("query_text").agg(
        *aliased_columns(n_requests="count(DISTINCT request_id)")
    )
    token_counts = (
        query_counts.selectExpr(
            f"explode(array_distinct({tokens('query_text')})) AS token", "n_requests"
        )
        .filter(f"length(token) >= {MIN_CHECKED_LENGTH}")
        .groupBy("token")
        .agg(*aliased_columns(n_requests="sum(n_requests)"))
    )
    words = materialize(
        stem_vocabulary(token_counts).withColumnRenamed("term", "stem"),
        "searched-words",
    )
    matched_stems = join_terms_by_prefix(
        vocabulary.select("term"), words.select("stem").distinct()
    )
    return words.join(matched_stems.select("stem").distinct(), "stem", "anti").select(
        "token", "n_requests"
    )
