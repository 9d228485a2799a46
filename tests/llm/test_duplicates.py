"""Tests for exact, near-duplicate and repeated-passage deduplication against brute-force references."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from larder.llm import queries
from larder.llm.exact_duplicates import ENTRY_DTYPE, exact_duplicates, merge_runs
from larder.llm.repeated_passages import remove_repeated_passages
from larder.llm.simhash import simhash_duplicates, find_simhash_pairs
from larder.llm.window_sort import WindowSpec, by_anchor
from larder.sources.tables import create_small_table
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.corpus import (
    get_id_text_pairs,
    make_edge_case_rows,
    odd_table,
    generate_text,
    read_sample_rows,
    table,
    split_words,
)


@pytest.mark.parametrize(
    "keep, pick, layout",
    [("smallest", min, {"fan_in": 2, "rows_per_node": 2}), ("largest", max, {})],
)
def test_exact_duplicates_match_group_by_text(spark, keep, pick, layout):
    texts = get_id_text_pairs(make_edge_case_rows())
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[text].append(doc_id)
    expected = [
        (
            doc_id,
            pick(groups[text]),
            len(groups[text]),
            doc_id == pick(groups[text]),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in texts
    ]
    assert collect_sorted_rows(
        exact_duplicates(odd_table(spark), keep, **layout)
    ) == sorted(expected)


def test_exact_duplicates_match_reference_sql(spark, medium_dir, as_if_large):
    assert_same_rows(
        queries.exact_duplicate_groups(spark, medium_dir),
        run_sql(medium_dir, queries.EXACT_GROUPS_SQL),
    )


def test_skewed_text_forms_single_group(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "string(IF(id % 3 = 1, -1, id % 15000)) AS text"
    )
    group_sizes = (
        exact_duplicates(docs, fan_in=3, rows_per_node=1500)
        .filter("kept")
        .groupBy("group_size")
        .count()
    )
    assert collect_sorted_rows(group_sizes) == [(2, 10_000), (10_000, 1)]


def test_merge_runs_raises_on_digest_collision():
    runs = [
        np.array([(b"made-up digest", (checksum, 5), checksum, 1)], ENTRY_DTYPE)
        for checksum in (1, 2)
    ]
    with pytest.raises(ValueError, match="same digest"):
        merge_runs(runs)


def test_texts_are_compared_when_all_hashes_collide(spark, monkeypatch):
    # Stub the hashes so that texts differing only in case collide.
    monkeypatch.setattr(
        "larder.llm.exact_duplicates._DIGEST", "unhex(sha2(lower(text), 256)) AS digest"
    )
    monkeypatch.setattr("larder.llm.exact_duplicates._CHECK", "0L AS check")
    assert (
        exact_duplicates(table(spark, ["same", "same", "else"])).filter("kept").count()
        == 2
    )
    with pytest.raises(ValueError, match="same digest"):
        exact_duplicates(table(spark, ["same", "same", "SAME"]))


def reference_simhash(text):
    words = split_words(text.encode().lower().decode())
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_near_duplicate_groups(texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    roots = {doc_id: doc_id for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return sorted((doc_id, fingerprints[doc_id], roots[doc_id]) for doc_id, _ in texts)


def test_near_duplicates_match_all_pairs_comparison(spark, medium_dir):
    truncated_docs = [
        (1000 + i, generate_text(9, 2000, 10**5)[60 * i :]) for i in range(40)
    ]
    expected = reference_near_duplicate_groups(
        get_id_text_pairs(make_edge_case_rows()) + truncated_docs
    )
    assert len({root for _, _, root in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )
    actual = collect_sorted_rows(
        simhash_duplicates(
            odd_table(spark).unionByName(
                table(spark, truncated_docs), allowMissingColumns=True
            )
        )
    )
    assert [
        (doc_id, fingerprint % 2**64, root) for doc_id, fingerprint, root in actual
    ] == expected
    expected = reference_near_duplicate_groups(
        get_id_text_pairs(read_sample_rows(medium_dir))
    )
    actual = collect_sorted_rows(queries.near_duplicate_groups(spark, medium_dir))
    assert actual == [
        (doc_id, f"{fingerprint:016x}", root) for doc_id, fingerprint, root in expected
    ]


@pytest.mark.parametrize("distance, n_segments", [(0, None), (2, 3), (2, None), (3, 7)])
def test_finds_all_simhash_pairs_in_oversized_buckets(spark, distance, n_segments):
    rng, fingerprints = random.Random(distance), set()
    for centre in (0, rng.getrandbits(64), 2**64 - 1):
        flippable_bits = [63, *rng.sample(range(63), 11)]
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 4)))
            for _ in range(150)
        }
    fingerprints = sorted(fingerprints)
    df = create_small_table(
        spark,
        doc_id=range(len(fingerprints)),
        fingerprint=np.array(fingerprints, np.uint64).view(np.int64),
    )
    actual = {
        tuple(sorted(pair))
        for pair in find_simhash_pairs(
            df, distance, n_segments, bucket_size=30
        ).collect()
    }
    assert actual == {
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    }


def reference_span_removal(texts, width):
    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(texts):
        data = text.encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - width + 1):
            if (
                first_doc_by_window.setdefault(data[offset : offset + width], doc_id)
                < doc_id
            ):
                removal_mask[offset : offset + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def run_span_removal(docs, width, **options):
    rows = remove_repeated_passages(docs, width, **options).collect()
    return sorted(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


@pytest.mark.parametrize("width", [1, 7, 20, 50, 300])
def test_span_removal_matches_brute_force(spark, width):
    assert run_span_removal(odd_table(spark), width) == reference_span_removal(
        get_id_text_pairs(make_edge_case_rows()), width
    )


def make_texts_with_shared_passage():
    passage = generate_text(7, 40)
    return [
        f"{generate_text(i, 12, 10**5)} {passage if i % 3 else passage[i % 50 :][:49 + i % 4]} {generate_text(-i - 9, 12)}"
        for i in range(900)
    ]


def test_multi_pass_span_removal_handles_skewed_passage(spark, as_if_large):
    texts = (
        make_texts_with_shared_passage()
        + ["\0" * length for length in (49, 60, 50, 200)]
        + ["é" * 40, "x" + "é" * 40]
    )
    rows = list(zip(random.Random(0).sample(range(10**6), len(texts)), texts))
    assert run_span_removal(
        table(spark, rows, 5), 50, bucket_bytes=3000, fan_out=5
    ) == reference_span_removal(rows, 50)


def test_longer_anchors_reduce_skew_at_common_passage_boundaries():
    docs = pa.record_batch(
        {"doc_id": range(900), "text": make_texts_with_shared_passage()}
    )
    window_spec = WindowSpec(50)
    max_counts = []
    for _ in window_spec.anchor_lengths:
        anchors, counts = np.unique(
            window_spec.without_copies(by_anchor([window_spec.stretches(docs)]))[
                0
            ].anchor,
            return_counts=True,
        )
        max_counts.append(counts.max())
        window_spec = WindowSpec(50, (*window_spec.crowded, anchors[counts > 20]))
    assert max_counts[0] > 300 and max_counts[-1] <= 20


def test_passage_removals_match_reference_on_sample_corpus(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_span_removal(
            get_id_text_pairs(read_sample_rows(small_dir)), 50
        )
    ]
    assert collect_sorted_rows(queries.passage_removals(spark, small_dir)) == expected


@pytest.mark.parametrize(
    "operator", [exact_duplicates, simhash_duplicates, remove_repeated_passages]
)
def test_handles_empty_tables_empty_texts_and_duplicate_ids(spark, operator):
    assert operator(table(spark, [])).collect() == []
    assert operator(table(spark, [None, "", None, ""])).count() == 4
    assert (
        len(
            operator(
                table(
                    spark,
                    [
                        (1, generate_text(1, 50)),
                        (2, generate_text(1, 50)),
                        (2, "another text"),
                    ],
                )
            ).collect()
        )
        == 3
    )
