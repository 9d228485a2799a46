"""Rule-based quality filtering at both the document and host level.

Each host's failure rate is shrunk towards a beta prior fitted to all hosts. This keeps a small host from
being rejected over a couple of bad documents, while a large host's estimate stays close to its observed rate.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from larder.functions.sql import let, literal, aliased_columns, quoted
from larder.llm.arrays import (
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    sliding_extremum,
    compute_suffix_ranks,
)
from larder.llm.documents import (
    WORD_PATTERN,
    iter_text_chunks,
    dictionary_encode_words,
    select_valid_documents,
)
from larder.operators.joins import skew_join
from larder.workspace import materialize, materialize_with_metrics

# Failure condition for each rule, as a SQL predicate over the columns of ``compute_text_statistics``.
QUALITY_RULES = {
    "too_short": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "n_symbols > 10 AND 100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
}
REPEAT_WINDOW = 8
# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)
_CHUNK_BYTES = 2**19
_URL_HOST_PATTERN = r"\A\s*[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?(\[[^\]/]+\]|[^/?#:\s]*[^/?#:\s.])"
_STATISTIC_COLUMNS = (
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_words",
    "word_chars",
    "n_repeat_words",
)


def extract_domain(url_or_host: str) -> str:
    """Return SQL for a URL's lowercase host, without ``www``, user or port. Non-URL values pass through unchanged."""
    return f"coalesce(nullif(regexp_extract(lower({url_or_host}), {literal(_URL_HOST_PATTERN)}, 1), ''), {url_or_host})"


def compute_text_statistics(docs_df: DataFrame, host: str = "source") -> DataFrame:
    """Return each row's doc_id, the domain extracted from the ``host`` column, and the statistics the rules use.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``.
    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any 8-gram that occurs more than once in the document.
    """
    lines = f"filter(split(text, '\\n'), line -> line RLIKE {literal(WORD_PATTERN)})"
    line_counts = let(
        "lines", lines, "array(size(lines), size(lines) - size(array_distinct(lines)))"
    )
    domain = extract_domain(f"string({quoted(host)})")
    line_counts_df = select_valid_documents(docs_df, f"{domain} AS host").selectExpr(
        "*", f"{line_counts} AS line_counts"
    )
    counts_df = line_counts_df.selectExpr(
        "doc_id",
        "host",
        "bigint(regexp_count(text, '[#*$%&|<>]')) AS n_symbols",
        "bigint(line_counts[0]) AS n_lines",
        "bigint(line_counts[1]) AS n_dup_lines",
        "text",
    )
    schema = "doc_id bigint, host string, " + ", ".join(
        f"{name} bigint" for name in _STATISTIC_COLUMNS
    )
    return counts_df.mapInArrow(_count_words, schema)


def fit_beta_prior(
    n_hosts: int, n_docs: int, n_failed: int, squared_sizes: float, squared_rates: float
) -> tuple[float, float]:
    """Estimate (alpha, beta) of the prior on host failure rates using Kleinman's method of moments.

    ``squared_sizes`` sums n² and ``squared_rates`` sums n·(k/n)² over hosts with k failures in n documents.
    Overdispersion weakens the prior; similar rates across hosts strengthen it.
    """
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    strength = min_strength
    if 1 < n_hosts < n_docs and 0 < n_failed < n_docs:
        rate = n_failed / n_docs
        chi_squared = (squared_rates - n_docs * rate**2) / (rate * (1 - rate))
        correlation = (chi_squared - (n_hosts - 1)) / (
            n_docs - squared_sizes / n_docs - (n_hosts - 1)
        )
        strength = (
            min(max(1 / correlation - 1, min_strength), max_strength)
            if correlation > 0
            else max_strength
        )
    mean = (n_failed + 0.5) / (n_docs + 1)
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(outcomes_df: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate (host, failed) rows by host into host_docs, host_failures, the smoothed host_rate and host_kept."""
    hosts_df, moments = materialize_with_metrics(
        outcomes_df.groupBy("host").agg(
            *aliased_columns(host_docs="count(*)", host_failures="count_if(failed)")
        ),
        "hosts",
        n_hosts="count(*)",
        n_docs="coalesce(sum(host_docs), 0)",
        n_failed="coalesce(sum(host_failures), 0)",
        squared_sizes="sum(pow(host_docs, 2))",
        squared_rates="sum(pow(host_failures, 2) / host_docs)",
    )
    alpha, beta = (round(value, 6) for value in fit_beta_prior(**moments))
    smoothed_rate = (
        f"(host_failures + {literal(alpha)}) / (host_docs + {literal(alpha + beta)})"
    )
    return hosts_df.selectExpr(
        "*",
        f"{smoothed_rate} AS host_rate",
        f"{smoothed_rate} <= {max_failure_rate}D AS host_kept",
    )


def apply_host_rules(
    docs_df: DataFrame,
    host: str = "source",
    rules: Mapping[str, str] = QUALITY_RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return each row's text statistics, ``failed_rules``, ``evaluate_hosts`` columns and ``kept`` flag.

    A document is kept if it passes every rule and its host's smoothed failure rate is at most
    ``max_failure_rate``. Documents with a null host are evaluated on the rules alone. Repeated input
    rows are each counted and returned.
    """
    failure_exprs = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)" for name, condition in rules.items()
    )
    stats_df = materialize(compute_text_statistics(docs_df, host), "text-statistics")
    evaluated_df = stats_df.selectExpr(
        "*",
        f"array_compact(CAST(array({failure_exprs}) AS array<string>)) AS failed_rules",
    )
    outcomes_df = evaluated_df.filter("host IS NOT NULL").selectExpr(
        "host", "size(failed_rules) > 0 AS failed"
    )
    hosts_df = evaluate_hosts(outcomes_df, max_failure_rate)
    return skew_join(
        evaluated_df, hosts_df, ["host"], "left", spread_by="doc_id"
    ).selectExpr(
        *evaluated_df.columns,
        *hosts_df.columns[1:],
        "size(failed_rules) = 0 AND host_kept IS NOT false AS kept",
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        vocabulary, codes, offsets = dictionary_encode_words(chunk["text"])
        n_words = np.diff(offsets)
        starts = concat_ranges(offsets[:-1], np.maximum(n_words - REPEAT_WINDOW + 1, 0))
        ngram_keys = (
            compute_suffix_ranks(codes, REPEAT_WINDOW) << 32
            | offsets_to_row_indices(offsets)
        )[starts]
        _, ngram_ids, counts = np.unique(
            ngram_keys, return_inverse=True, return_counts=True
        )
        is_repeat = np.zeros(len(codes) + REPEAT_WINDOW - 1, bool)
        is_repeat[starts + REPEAT_WINDOW - 1] = counts[ngram_ids] > 1
        word_chars = row_sums(pc.utf8_length(vocabulary).to_numpy()[codes], offsets)
        n_repeat_words = row_sums(
            sliding_extremum(np.maximum, is_repeat, REPEAT_WINDOW), offsets
        )
        columns = [
            *chunk.drop_columns("text").columns,
            n_words,
            word_chars,
            n_repeat_words,
        ]
        yield pa.record_batch(columns, ["doc_id", "host", *_STATISTIC_COLUMNS])
