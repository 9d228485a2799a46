"""Extract the main text of web pages by removing boilerplate shared across the pages of a host.

The pages' token streams are concatenated and their suffixes ranked. Long prefixes shared by suffixes
on many different pages form the host's template; the words they cover are removed and unique runs
are kept. Markup handles what repetition cannot detect, such as reader comments or single-page hosts.

A host may be far too large for one task, so it is hash-partitioned into slices. A window that is frequent
in the host must be frequent in some slice (Savasere et al., 1995): each slice generates candidates from
its suffix array, and all slices then count them. Every decision is therefore based on host-wide counts.
Whole blocks skip candidate generation: all are counted by digest, so even rarely repeated ads are found.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from larder.functions.sql import aliased_columns
from larder.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from larder.llm.html_blocks import ARTICLE, FURNITURE, UNMARKED
from larder.llm.page_streams import (
    PARSED_SCHEMA,
    PageStreams,
    unpack_page_layouts,
    parse_pages,
)
from larder.operators.joins import skew_join
from larder.operators.partitioning import ensure_scan_parallelism, estimate_task_count
from larder.workspace import materialize

# A repeat must occur on at least REPEAT_PAGES of a host's pages and, unless it is a whole block, on 1 in REPEAT_RARITY.
REPEAT_PAGES, REPEAT_RARITY = 2, 50
# A repeat is template text if it occurs on at least this fraction of the pages, or in a layout slot that
# mostly contains repeats, such as a slot for rotating ads.
TEMPLATE_THRESHOLD = 0.15
# Thresholds are much higher inside article markup, because articles get quoted and republished.
ARTICLE_SHARE, ARTICLE_PAGES = 0.8, 4
# Drop the whole block if at least this fraction is template text; the remainder is a date, name or counter.
_BLOCK_COVERAGE_THRESHOLD = 0.7
# Slices emit candidates at half the required support, so at least half of a repeat's pages are reported. The number
# of candidates reaching that count is at most this value times the average number of tokens per page.
_CANDIDATE_RARITY = 2 * REPEAT_RARITY
_HOST = ["host", "n_slices"]
_HOST_TYPES = "host string, n_slices bigint"
_SLICE = [*_HOST, "slice"]
_SLICE_TYPES = f"{_HOST_TYPES}, slice bigint"
_EXPLODE_SLICES = "explode(sequence(0L, n_slices - 1)) AS slice"
_RESULT_SCHEMA = "page_id bigint, url string, text string, n_repeated_words bigint, n_marked_words bigint"

# A step takes the window width, a slice's pages and that slice's side inputs, and returns a dict of columns.
SliceStep = Callable[[int, pa.Table, pa.Table], dict]


def extract_main_text(
    pages: DataFrame, min_tokens: int = 8, slice_bytes: int = 2**21
) -> DataFrame:
    """Return page_id, url and the whitespace-normalized main ``text`` for each (page_id, url, html) row.

    ``n_repeated_words`` counts the words removed as template text, and ``n_marked_words`` those removed
    based on markup alone. A repeat is ``min_tokens`` words long, or a whole block. A task holds about
    ``slice_bytes`` of a host at a time, which affects memory usage but never the result.

    Every row is returned, even with a null id; null or empty HTML yields empty text. Pages without a
    parseable host are grouped as one host. Identical pages count once, so duplicate rows do not affect counts.
    """
    slices = _HostSlices(pages, min_tokens, slice_bytes)
    candidates = slices.totals(_find_candidate_windows, "window string").filter(
        _is_frequent_in_host("n + unreported")
    )
    repeats = slices.totals(
        _count_candidate_windows,
        "window string",
        _replicate_to_slices(candidates, "window"),
    ).filter(_is_frequent_in_host("n"))
    repeats = _replicate_to_slices(repeats, "window", "n")
    blocks = slices.repeated_blocks()
    slot_stats = slices.totals(
        _compute_slot_statistics,
        "slot bigint",
        repeats,
        blocks,
        sums=("n_words", "n_repeated"),
    )
    rotating_slots = slot_stats.filter(
        f"n >= {REPEAT_PAGES} AND n_repeated >= {_BLOCK_COVERAGE_THRESHOLD} * n_words"
    )
    return slices.apply(
        _extract_slice_text,
        _RESULT_SCHEMA,
        repeats,
        blocks,
        _replicate_to_slices(rotating_slots, "slot"),
        slices.hosts,
    )


class _HostSlices:
    """Parsed pages, partitioned by host and slice. All steps reuse one shuffle, so each page is parsed once.

    ``hosts`` has one row per slice, with the host's distinct page count (``host_pages``) and an upper
    bound on how many of a window's pages candidate generation can miss (``unreported``).
    """

    def __init__(self, pages: DataFrame, width: int, slice_bytes: int) -> None:
        host_expr = "coalesce(lower(try_parse_url(url, 'HOST')), '') AS host"
        html_expr = "make_valid_utf8(coalesce(html, '')) AS html"
        normalized = pages.selectExpr(
            "bigint(page_id) AS page_id", "string(url) AS url", html_expr, host_expr
        )
        # Add a fixed per-row overhead, since even very short pages take up memory.
        slice_counts = normalized.groupBy("host").agg(
            *aliased_columns(
                n_slices=f"ceil(sum(octet_length(html) + 200) / {slice_bytes})"
            )
        )
        large_hosts = materialize(slice_counts.filter("n_slices > 1"), "large-hosts")
        joined = skew_join(
            ensure_scan_parallelism(normalized, "page_id, url"),
            large_hosts,
            ["host"],
            "left",
            spread_by="page_id, url",
        )
        sliced = joined.fillna(1, ["n_slices"]).selectExpr(
            *_HOST,
            "pmod(xxhash64(page_id, url, html), n_slices) AS slice",
            "page_id",
            "url",
            "html",
        )
        parsed = sliced.mapInArrow(
            partial(_parse, width),
            f"{_SLICE_TYPES}, page_id bigint, url string, {PARSED_SCHEMA}",
        )
        # With fewer than spark.sql.shuffle.partitions, Spark would reshuffle the pages to cogroup them with side inputs.
        n_tasks = max(
            2 * estimate_task_count(pages),
            int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        self._width = width
        self._pages = parsed.repartition(n_tasks, *_SLICE)

        # A native projection would be pushed below the shuffle and prevent exchange reuse.
        digests = self._pages.mapInArrow(
            _select_digests, f"{_SLICE_TYPES}, digest binary"
        )
        # Duplicate pages stay spread across slices, but only one copy is counted.
        self._counted = digests.groupBy(*_HOST, "digest").agg(
            *aliased_columns(slice="min(slice)")
        )
        pages_per_slice = self._counted.groupBy(_SLICE).agg(
            *aliased_columns(n="count(*)")
        )
        host_aggs = aliased_columns(
            host_pages="sum(n)", unreported=f"sum(n div {_CANDIDATE_RARITY})"
        )
        self.hosts = _replicate_to_slices(
            pages_per_slice.groupBy(_HOST).agg(*host_aggs), "host_pages", "unreported"
        )

    def apply(self, step: SliceStep, schema: str, *side_inputs: DataFrame) -> DataFrame:
        """Run ``step`` on every slice, cogrouped with the matching rows of ``side_inputs``."""
        width = self._width
        side_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), side_inputs
        )
        groups = self._pages.groupBy(_SLICE).cogroup(side_df.groupBy(_SLICE))
        return groups.applyInArrow(
            lambda pages, side_data: pa.table(step(width, pages, side_data)), schema
        )

    def totals(
        self,
        step: SliceStep,
        key: str,
        *side_inputs: DataFrame,
        sums: tuple[str, ...] = (),
    ) -> DataFrame:
        """Run ``step`` on deduplicated pages, then sum ``n`` and the ``sums`` columns by host and ``key``."""
        key_name, sums = key.split()[0], ("n", *sums)
        schema = ", ".join([_HOST_TYPES, key, *(f"{column} bigint" for column in sums)])
        partial_sums = self.apply(
            partial(_apply_to_counted_pages, step), schema, self._counted, *side_inputs
        )
        totals = partial_sums.groupBy(*_HOST, key_name).agg(
            *aliased_columns(**{column: f"sum({column})" for column in sums})
        )
        # Use the slice as a salt to spread a large host's keys across many tasks.
        return totals.selectExpr(
            "*", f"pmod(xxhash64({key_name}), n_slices) AS slice"
        ).join(self.hosts, _SLICE)

    def repeated_blocks(self) -> DataFrame:
        """Return each repeated ``block`` with its host-wide page count ``n``, only for the slices that contain it."""
        partial_counts = self.apply(
            _count_blocks, f"{_SLICE_TYPES}, block bigint, n bigint", self._counted
        )
        total_expr = f"sum(n) OVER (PARTITION BY {', '.join(_HOST)}, block) AS n"
        return partial_counts.selectExpr(*_SLICE, "block", total_expr).filter(
            f"n >= {REPEAT_PAGES}"
        )


def _is_frequent_in_host(n: str) -> str:
    return f"{n} >= {REPEAT_PAGES} AND {REPEAT_RARITY} * ({n}) >= host_pages"


def _replicate_to_slices(host_df: DataFrame, *columns: str) -> DataFrame:
    """Replicate host-level rows to every slice of the host."""
    return host_df.selectExpr(*_HOST, *columns, _EXPLODE_SLICES)


def _facts(side_data: pa.Table, *columns: str) -> list[pa.Array]:
    """Return ``columns`` from the side input rows where the first of those columns is not null."""
    rows = side_data.filter(side_data[columns[0]].is_valid())
    return [rows[name].combine_chunks() for name in columns]


def _parse(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough = {
            name: batch[name] for name in batch.column_names if name != "html"
        }
        yield pa.record_batch(
            passthrough | parse_pages((html.as_py() for html in batch["html"]), width)
        )


def _select_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.select([*_SLICE, "digest"]).drop_null() for batch in batches)


def _apply_to_counted_pages(
    step: SliceStep, width: int, pages: pa.Table, side_data: pa.Table
) -> dict:
    (digests,) = _facts(side_data, "digest")
    result = step(
        width,
        pages.take(pc.index_in(digests, pages["digest"].combine_chunks())),
        side_data,
    )
    first_row = np.zeros(len(result["n"]), np.int64)
    key_source = pages if len(pages) else side_data
    return {name: key_source[name].take(first_row) for name in _HOST} | result


def _find_candidate_windows(width: int, pages: pa.Table, side_data: pa.Table) -> dict:
    is_whole_host = pages["n_slices"][:1].to_pylist() == [1]
    min_pages = max(
        len(pages) // _CANDIDATE_RARITY + 1, REPEAT_PAGES if is_whole_host else 1
    )
    windows, n_pages = PageStreams(pages, width).repeats(min_pages)
    return {"window": windows, "n": n_pages}


def _count_candidate_windows(width: int, pages: pa.Table, side_data: pa.Table) -> dict:
    (windows,) = _facts(side_data, "window")
    n_pages = PageStreams(pages, width).page_counts(windows)
    return {"window": windows.filter(n_pages > 0), "n": n_pages[n_pages > 0]}


def _count_blocks(width: int, pages: pa.Table, side_data: pa.Table) -> dict:
    """Count distinct pages per non-article block. Duplicate pages emit their blocks too, to receive the host-wide count."""
    (digests,), (blocks, offsets) = _facts(side_data, "digest"), unpack_page_layouts(
        pages
    )
    counted_indices = pc.index_in(digests, pages["digest"].combine_chunks())
    is_non_article = blocks["role"] != ARTICLE
    block_digests, block_ids = np.unique(
        blocks["digest"][is_non_article], return_inverse=True
    )
    page_block_pairs = np.unique(
        offsets_to_row_indices(offsets)[is_non_article] << 32 | block_ids
    )
    block_ids = (
        page_block_pairs[np.isin(page_block_pairs >> 32, counted_indices.to_numpy())]
        % 2**32
    )
    result = {
        "block": block_digests.astype(np.int64),
        "n": np.bincount(block_ids, minlength=len(block_digests)),
    }
    return {
        name: pages[name].take(np.zeros(len(block_digests), np.int64))
        for name in _SLICE
    } | result


def _compute_slot_statistics(width: int, pages: pa.Table, side_data: pa.Table) -> dict:
    """Count the blocks, words and repeated words in each layout slot."""
    streams = PageStreams(pages, width)
    sizes, (slots, slot_indices) = streams.blocks["n_words"], np.unique(
        streams.blocks["slot"], return_inverse=True
    )
    n_repeated = row_sums(
        _compute_word_support(streams, side_data) >= REPEAT_PAGES,
        lengths_to_offsets(sizes),
    )
    per_block = {"n": None, "n_words": sizes, "n_repeated": n_repeated}
    sums = {
        name: np.bincount(slot_indices, weights).astype(np.int64)
        for name, weights in per_block.items()
    }
    return {"slot": slots.astype(np.int64), **sums}


def _extract_slice_text(width: int, pages: pa.Table, side_data: pa.Table) -> dict:
    streams = PageStreams(pages, width)
    n_pages = pc.max(side_data["host_pages"]).as_py()
    support = _compute_word_support(streams, side_data)
    in_rotating_slot = np.isin(
        streams.blocks["slot"], _facts(side_data, "slot")[0].to_numpy()
    )
    is_template, is_content = np.zeros((2, len(support)), bool)
    for block_bounds, word_bounds in zip(
        pairwise(streams.block_offsets), pairwise(streams.word_offsets)
    ):
        block_span = slice(*block_bounds)
        word_span = slice(*word_bounds)
        if len(layout := streams.blocks[block_span]):
            is_template[word_span] = _mask_template_words(
                layout, support[word_span], n_pages, in_rotating_slot[block_span], width
            )
            is_content[word_span] = _mask_content_words(layout, ~is_template[word_span])
    return {
        "page_id": pages["page_id"],
        "url": pages["url"],
        "text": streams.texts(is_content),
        "n_repeated_words": row_sums(is_template, streams.word_offsets),
        "n_marked_words": row_sums(~is_template & ~is_content, streams.word_offsets),
    }


def _compute_word_support(streams: PageStreams, side_data: pa.Table) -> np.ndarray:
    """Return each word's support: the highest page count of its block or of any window covering it."""
    (windows, n_pages), (blocks, block_pages) = _facts(
        side_data, "window", "n"
    ), _facts(side_data, "block", "n")
    indices = pc.index_in(streams.blocks["digest"].astype(np.int64), blocks)
    block_support = np.repeat(
        block_pages.take(indices).fill_null(1).to_numpy(), streams.blocks["n_words"]
    )
    return np.maximum(streams.word_support(windows, n_pages.to_numpy()), block_support)


def _mask_template_words(
    blocks: np.ndarray,
    support: np.ndarray,
    n_pages: int,
    in_rotating_slot: np.ndarray,
    min_tokens: int,
) -> np.ndarray:
    sizes = blocks["n_words"]
    offsets = lengths_to_offsets(sizes)
    in_article = np.repeat(blocks["role"] == ARTICLE, sizes)
    min_support = np.repeat(
        np.where(in_rotating_slot, 0, TEMPLATE_THRESHOLD * n_pages), sizes
    )
    is_repeat = ~in_article & (support >= np.maximum(min_support, REPEAT_PAGES))
    if in_article.any():
        is_article_template = in_article & (
            support >= max(ARTICLE_PAGES, ARTICLE_SHARE * n_pages)
        )
        is_repeat |= is_article_template & (
            2 * is_article_template.sum() < in_article.sum()
        )
    else:
        # Pages sharing this page's longest block are reprints of its article, so template text needs higher support.
        longest_block = sizes.argmax()
        n_reprints = np.median(
            support[offsets[longest_block] : offsets[longest_block + 1]]
        )
        is_repeat &= (support > n_reprints) | (n_reprints >= ARTICLE_SHARE * n_pages)

    # A repeat also covers words that happen to follow it on several pages, so keep runs shorter than min_tokens.
    run_lengths = np.diff(run_offsets(2 * offsets_to_row_indices(offsets) + is_repeat))
    in_template_block = np.repeat(
        row_sums(is_repeat, offsets) >= _BLOCK_COVERAGE_THRESHOLD * sizes, sizes
    )
    return in_template_block | is_repeat & np.repeat(
        run_lengths >= min_tokens, run_lengths
    )


def _mask_content_words(blocks: np.ndarray, is_unique: np.ndarray) -> np.ndarray:
    """Select the unique words with the highest-ranked markup role. Link blocks outside articles count as navigation."""
    is_navigation = blocks["is_linked"] & (blocks["role"] != ARTICLE)
    roles = np.repeat(
        np.where(is_navigation, FURNITURE, blocks["role"]), blocks["n_words"]
    )
    return is_unique & (roles >= roles[is_unique].max(initial=UNMARKED))
