"""Tests for water-filling allocation and the sampling of full and partial epochs."""

from collections import Counter, defaultdict

import pytest

from larder.llm import queries
from larder.llm.mixing import SourceMix, allocate_by_water_filling
from larder.sources.tables import create_small_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    odd_table,
    read_sample_rows,
    table,
    split_words,
)


@pytest.mark.parametrize(
    "weights, sizes, share, targets",
    [
        ([3, 1], [100, 100], 1, [150, 50]),
        # Clamping the first source pushes the second over its limit as well.
        ([5, 2, 1], [10, 100, 890], 1, [30, 300, 670]),
        ([1, 1, 0], [10, 0, 990], 1, [30, 0, 0]),
        ([1, 1], [10, 20], 100, [30, 60]),
        ([0, 0], [10, 20], 1, [0, 0]),
    ],
)
def test_water_filling(spark, weights, sizes, share, targets):
    sources = create_small_table(
        spark, source=range(len(sizes)), weight=weights, source_size=sizes
    )
    allocations = collect_sorted_rows(
        allocate_by_water_filling(sources, share, 3), "source", "target"
    )
    assert [target for _, target in allocations] == pytest.approx(targets)


def check_rotating_plan(plan, rows):
    rows = [row for row in rows if row[0] is not None]
    assert sorted((row.doc_id, row.size) for row in plan) == sorted(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    weights = {
        source: (5, 2, 1)[i % 3]
        for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    low, high = 0, sum(sizes.values())
    for _ in range(80):
        level = (low + high) / 2
        targets = {
            source: min(level * weights[source], 3 * sizes[source]) for source in sizes
        }
        low, high = (
            (level, high)
            if sum(targets.values()) < sum(sizes.values())
            else (low, level)
        )
    for source, source_rows in rows_by_source.items():
        copy_counts = {row.n_copies for row in source_rows}
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert max(copy_counts) <= min(3, min(copy_counts) + 1) and all(
            row.taken == row.n_copies * row.size for row in source_rows
        )
        max_doc_size = max(
            sum(other.size for other in source_rows if other.doc_id == row.doc_id)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max_doc_size / 2 + 1e-6
        )


def test_sources_meet_their_targets(spark, medium_dir):
    check_rotating_plan(
        queries.source_mix(spark, medium_dir).collect(), read_sample_rows(medium_dir)
    )


def test_mixes_edge_case_rows_and_preserves_columns(spark, as_if_large):
    mix = queries.build_source_mix(odd_table(spark))
    plan = mix.plan().collect()
    documents = mix.documents()
    check_rotating_plan(plan, make_edge_case_rows())
    assert documents.columns == odd_table(spark).columns
    expected = Counter(row.doc_id for row in plan for _ in range(row.n_copies))
    assert Counter(row.doc_id for row in documents.collect()) == expected


def test_sample_depends_on_seed_but_not_partitioning(spark):
    weights = create_small_table(spark, source=["web"], weight=[1])

    def sample_doc_ids(n_partitions, seed):
        mix = SourceMix(
            table(spark, ["two words"] * 200, n_partitions),
            weights,
            budget_share=0.25,
            seed=seed,
        )
        return collect_sorted_rows(mix.documents(), "doc_id")

    baseline = sample_doc_ids(1, seed=0)
    assert len(baseline) == 50 and baseline == sample_doc_ids(
        5, seed=0
    ) != sample_doc_ids(5, seed=1)


def test_rounding_does_not_exceed_fractional_max_epochs(spark):
    mix = SourceMix(
        table(spark, ["a b c"] * 3),
        create_small_table(spark, source=["web"], weight=[1]),
        9,
        max_epochs=1.6,
    )
    assert mix.documents().count() == 4


def test_handles_empty_input_and_empty_documents(spark):
    assert queries.build_source_mix(table(spark, [])).plan().collect() == []
    assert (
        collect_sorted_rows(
            queries.build_source_mix(table(spark, [None, ""])).plan(), "target", "taken"
        )
        == [(0, 0)] * 2
    )
