"""Tests for the language model, perplexity filter and host rules against reference implementations."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import queries
from larder.llm.documents import semi_join_on_ids
from larder.llm.host_rules import fit_beta_prior, apply_host_rules
from larder.llm.kneser_ney import (
    END,
    FIRST_WORD_TOKEN,
    START,
    estimate_discounts,
    plan_shard_passes,
    train_kneser_ney,
)
from larder.llm.perplexity import compute_document_perplexity, apply_perplexity_filter
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    get_id_text_pairs,
    make_edge_case_rows,
    odd_table,
    generate_text,
    read_sample_rows,
    table,
    split_words,
)

TRUSTED_TEXTS = [generate_text(seed, 150) for seed in range(1000, 1040)]


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, ngrams, texts):
        self.ngrams = ngrams
        self.n_unknown = len(
            {word for text in texts for word in split_words(text)}
        ) - len(ngrams.vocabulary)
        counts, self.levels = (
            Counter(gram for text in texts for gram in self.grams(text)),
            {},
        )
        for length in range(ngrams.order, 0, -1):
            counts_of_counts, totals, backoff_mass = (
                Counter(counts.values()),
                Counter(),
                Counter(),
            )
            discounts = [
                0,
                *estimate_discounts(*(counts_of_counts[k] for k in range(1, 5))),
            ]
            for gram, n in counts.items():
                totals[gram[:-1]] += n
                backoff_mass[gram[:-1]] += discounts[min(n, 3)]
            self.levels[length] = counts, discounts, totals, backoff_mass
            counts = Counter(gram[1:] for gram in counts)

    def grams(self, text):
        tokens = self.ngrams.tokens(pa.array(split_words(text), pa.string())).tolist()
        padded = [START] * (self.ngrams.order - 1) + tokens + [END]
        return [
            tuple(padded[i : i + self.ngrams.order]) for i in range(len(tokens) + 1)
        ]

    def probability(self, gram):
        if not gram:
            return 1 / self.ngrams.n_tokens
        counts, discounts, totals, backoff_mass = self.levels[len(gram)]
        lower_order_prob = self.probability(gram[1:])
        context = gram[:-1]
        n = counts[gram]
        return (
            (n - discounts[min(n, 3)] + backoff_mass[context] * lower_order_prob)
            / totals[context]
            if totals[context]
            else lower_order_prob
        )

    def perplexity(self, text):
        probabilities = [
            self.probability(g)
            / (self.n_unknown + 1 if END < g[-1] < FIRST_WORD_TOKEN else 1)
            for g in self.grams(text)
        ]
        return math.exp(-sum(map(math.log, probabilities)) / len(probabilities))


@pytest.fixture(scope="module")
def model(spark):
    return train_kneser_ney(table(spark, TRUSTED_TEXTS))


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts(3, 0, 0, 0)
        == estimate_discounts(10, 1, 50, 1)
        == [0.5, 1.0, 1.5]
    )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_sharded_scores_match_reference_model(spark, order):
    trained_model = train_kneser_ney(table(spark, TRUSTED_TEXTS), order, shard_size=40)
    reference_model = ReferenceKneserNeyModel(trained_model.ngrams, TRUSTED_TEXTS)
    for gram in reference_model.grams(TRUSTED_TEXTS[0])[:4] + reference_model.grams(
        "never SEEN 1"
    ):
        tokens = range(END, END + trained_model.ngrams.n_tokens)
        assert sum(
            reference_model.probability((*gram[:-1], token)) for token in tokens
        ) == pytest.approx(1)
    scores = dict(
        collect_sorted_rows(
            compute_document_perplexity(odd_table(spark), trained_model),
            "doc_id",
            "perplexity",
        )
    )
    expected = {
        doc_id: reference_model.perplexity(text)
        for doc_id, text in get_id_text_pairs(make_edge_case_rows())
    }
    assert scores == pytest.approx(expected, rel=1e-5)


def test_multi_pass_scores_match_single_shard_scores(spark, model):
    sharded_model = train_kneser_ney(table(spark, TRUSTED_TEXTS), shard_size=400)
    passes = plan_shard_passes(len(sharded_model.traffic))
    assert len(passes) == 3 and [
        shard for shard_pass in passes for shard in shard_pass
    ] == list(range(len(sharded_model.traffic)))
    assert plan_shard_passes(len(model.traffic)) == [range(1)]
    docs = table(spark, [*TRUSTED_TEXTS[:3], generate_text(1, 300), "", None])
    assert collect_sorted_rows(
        compute_document_perplexity(docs, sharded_model)
    ) == collect_sorted_rows(compute_document_perplexity(docs, model))


def test_vocabulary_includes_every_word_in_at_least_two_documents(spark):
    # The synthetic vocabulary is large enough that five token IDs do not fit in one 64-bit integer.
    common_words = [f"word{i}" for i in range(9000)]
    singleton_text = " ".join(f"{i}once" for i in range(1000))
    texts = [" ".join(common_words)] * 3 + [
        "a rare zebra",
        "the rare zebra",
        f"lonely lonely {singleton_text}",
    ]
    eval_texts = [
        "rare zebra",
        "qxzv kjwpf",
        "lonely kjwpf",
        " ".join(common_words[-9:]),
    ]
    for order in (3, 5):
        trained_model = train_kneser_ney(table(spark, texts), order)
        tokens = trained_model.ngrams.tokens(pa.array([*common_words, "rare", "zebra"]))
        assert sorted(tokens) == list(range(FIRST_WORD_TOKEN, FIRST_WORD_TOKEN + 9002))
        scored_df = compute_document_perplexity(table(spark, eval_texts), trained_model)
        scores = [
            score for _, score in collect_sorted_rows(scored_df, "doc_id", "perplexity")
        ]
        assert scores[0] < scores[1] == scores[2]
        assert scores == pytest.approx(
            list(
                map(
                    ReferenceKneserNeyModel(trained_model.ngrams, texts).perplexity,
                    eval_texts,
                )
            ),
            rel=1e-5,
        )


def test_threshold_is_exact_per_language_quantile_ignoring_duplicates(
    spark, model, as_if_large
):
    rows = [
        (i, generate_text(i, 80, 400 if i % 2 else 90_000), "en" if i % 2 else None)
        for i in range(40)
    ]
    rows += [(100 + i, TRUSTED_TEXTS[0], "en") for i in range(60)]
    results = apply_perplexity_filter(
        table(spark, rows), model, quantile=0.5, tolerance=1, chance_nats=0
    ).collect()
    for lang in ("en", None):
        lang_rows = [row for row in results if row.lang == lang]
        median = np.median(list({row.perplexity for row in lang_rows}))
        assert all(
            row.threshold == pytest.approx(median)
            and row.kept == (row.perplexity <= median)
            for row in lang_rows
        )


def test_filter_separates_held_out_documents_by_quality(spark, medium_dir):
    docs, labels = (
        queries.read_corpus_table(spark, medium_dir, name)
        for name in ("documents", "labels")
    )
    trained_model = train_kneser_ney(
        semi_join_on_ids(docs, labels.filter("quality = 1 AND doc_id % 2 = 0"))
    )
    held_out = apply_perplexity_filter(docs, trained_model).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        held_out.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.35


def test_handles_empty_training_and_scoring_input(spark, model):
    assert apply_perplexity_filter(table(spark, []), model).collect() == []
    untrained_model = train_kneser_ney(table(spark, []))
    results = apply_perplexity_filter(
        table(spark, ["any text", None]), untrained_model
    ).collect()
    assert [(row.perplexity, row.kept) for row in results] == [
        (pytest.approx(untrained_model.ngrams.n_tokens), True)
    ] * 2


def reference_text_statistics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        i + k
        for i, window in enumerate(windows)
        if counts[window] > 1
        for k in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


STATISTICS_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def test_text_statistics_match_reference(spark, small_dir):
    expected = sorted(
        (doc_id, *reference_text_statistics(text))
        for doc_id, text in get_id_text_pairs(make_edge_case_rows())
    )
    assert (
        collect_sorted_rows(apply_host_rules(odd_table(spark)), *STATISTICS_COLUMNS)
        == expected
    )
    expected = sorted(
        (doc_id, *reference_text_statistics(text))
        for doc_id, text in get_id_text_pairs(read_sample_rows(small_dir))
    )
    result_df = queries.host_rule_verdicts(spark, small_dir)
    assert collect_sorted_rows(result_df, *STATISTICS_COLUMNS, "base_failed") == [
        (*r, r[1] < 20 or 100 * r[5] > 30 * r[1]) for r in expected
    ]
    assert result_df.filter("kept AND base_failed").isEmpty()
    assert apply_host_rules(table(spark, [])).collect() == []


def test_drops_entire_spam_host_but_keeps_valid_documents_of_small_host(
    spark, as_if_large
):
    host_counts = {f"fine{i}": (40, i % 5) for i in range(20)} | {
        "spam": (60, 54),
        "unlucky": (3, 2),
        None: (9, 8),
    }
    texts = [
        (host, "too short" if i < n_bad else generate_text(i, 40))
        for host, (n, n_bad) in host_counts.items()
        for i in range(n)
    ]
    result_df = apply_host_rules(
        table(spark, [(i, text, "en", host) for i, (host, text) in enumerate(texts)])
    )
    kept_counts = Counter(row.host for row in result_df.filter("kept").collect())
    assert kept_counts == {
        host: n - n_bad for host, (n, n_bad) in host_counts.items() if host != "spam"
    }


def test_groups_urls_by_normalized_host(spark):
    # Synthetic URLs.
    urls_by_host = {
        "a.example": [
            "https://a.example/x?to=me@b.example",
            "HTTP://me@WWW.A.example.:8080",
            "a.example",
        ],
        "blog.a.example": ["https://blog.a.example#top"],
        "[2001:db8::1]": ["http://[2001:db8::1]:80/", "http://[2001:db8::1]"],
        "Books": ["Books"],
        "file:///x": ["file:///x"],
    }
    urls = [url for host_urls in urls_by_host.values() for url in host_urls]
    docs = table(
        spark, [(i, generate_text(i, 40), "en", url) for i, url in enumerate(urls)]
    ).withColumnRenamed("source", "url")
    doc_counts = dict(
        collect_sorted_rows(apply_host_rules(docs, host="url"), "host", "host_docs")
    )
    assert doc_counts == {
        host: len(host_urls) for host, host_urls in urls_by_host.items()
    }


def test_recovers_beta_prior_from_simulated_hosts():
    rng = random.Random(0)
    hosts = [
        (n := rng.randint(5, 200), rng.binomialvariate(n, rng.betavariate(3, 9)))
        for _ in range(4000)
    ]
    sums = [
        sum(values) for values in zip(*((1, n, k, n * n, k * k / n) for n, k in hosts))
    ]
    assert fit_beta_prior(*sums) == pytest.approx((3, 9), rel=0.1)
