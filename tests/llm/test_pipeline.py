"""Tests for the corpus pipeline, where each stage consumes the output of the previous one."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from larder.llm import queries
from larder.workspace import materialize
from tests.llm.corpus import odd_table, read_sample_rows, table


def collect_stage_results(spark, docs, data_dir):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, data_dir), name)
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [result.collect() for result in results]


def test_stages_filter_deduplicate_mix_and_encode(spark, medium_dir):
    sample_rows = read_sample_rows(medium_dir)
    high_quality_ids = {
        doc_id
        for doc_id, quality, _ in read_sample_rows(medium_dir, "labels")
        if quality
    }
    original = max(
        (row for row in sample_rows if row[0] in high_quality_ids),
        key=lambda row: len(row[1]),
    )
    # Synthetic rows: spam, an exact duplicate, and a near duplicate that differs only in whitespace.
    extra_rows = [
        (5000, "BUY### NOW$$$ " * 50),
        (5001, original[1]),
        (5002, original[1] + "\n"),
    ]
    rows = [row[:4] for row in sample_rows] + [
        (*row, *original[2:4]) for row in extra_rows
    ]
    filtered, exact_deduped, near_deduped, mixed, encoded = collect_stage_results(
        spark, table(spark, rows), medium_dir
    )
    id_counts = [
        Counter(row.doc_id for row in result)
        for result in (filtered, exact_deduped, near_deduped, mixed, encoded)
    ]

    assert (
        5000 not in id_counts[0]
        and high_quality_ids | {5001, 5002} <= id_counts[0].keys()
    )
    assert sorted(id_counts[1]) == sorted(
        {row.text: row.doc_id for row in sorted(filtered)}.values()
    )
    assert (
        5002 in id_counts[1]
        and 5002 not in id_counts[2]
        and id_counts[2] <= id_counts[1]
    )
    assert (
        id_counts[3].keys() < id_counts[2].keys()
        and 1 < max(id_counts[3].values()) <= 3
    )
    model = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    text_by_id = dict(row[:2] for row in rows)
    assert id_counts[4] == id_counts[3] and all(
        model.decode(row.ids) == text_by_id[row.doc_id] for row in encoded
    )


@pytest.mark.parametrize(
    "make", [odd_table, lambda spark: table(spark, [])], ids=["odd", "empty"]
)
def test_all_stages_handle_edge_case_and_empty_tables(spark, small_dir, make):
    _, exact_deduped, _, mixed, encoded = collect_stage_results(
        spark, make(spark), small_dir
    )
    assert (
        len({row.text or "" for row in exact_deduped})
        == len({row.doc_id for row in exact_deduped} - {None})
        == len(exact_deduped)
    )
    assert [row.round_trip for row in encoded] == [True] * len(mixed)


def test_pipeline_runs_end_to_end(spark, small_dir):
    encoded = corpus_pipeline.run(spark, small_dir).collect()
    assert len(encoded) > 100 and all(row.round_trip for row in encoded)
