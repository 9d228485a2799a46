"""Token stream encoding of web pages, and sliding-window operations on the streams within one task.

A stream encodes each block as a slot token, followed by its words and padding. A window is a fixed
number of consecutive tokens from one page; padding ensures that even a short block fills a window.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from larder.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    sliding_extremum,
    compute_suffix_ranks,
)
from larder.llm.documents import (
    to_binary_array,
    dictionary_encode_words,
    split_words,
    to_utf8_buffers,
)
from larder.llm.html_blocks import ARTICLE, page_blocks

# A block's digest hashes its slot and words. It is 0 for article blocks, which have no rotating slots.
LAYOUT_DTYPE = np.dtype(
    [
        ("slot", "u4"),
        ("n_words", "i4"),
        ("role", "i1"),
        ("is_linked", "?"),
        ("digest", "u8"),
    ]
)
PARSED_SCHEMA = "stream binary, layout binary, digest binary"
# This character is also a word delimiter when pages are parsed, so it never appears inside a word.
_MARKER = "\x1f"


def parse_pages(htmls: Iterable[str], width: int) -> dict[str, pa.Array]:
    """Parse each page into a compressed ``stream``, a block ``layout`` and a stream ``digest`` (null if it has no blocks)."""
    compressor = zstandard.ZstdCompressor()
    columns = {"stream": [], "layout": [], "digest": []}
    for blocks in map(page_blocks, htmls):
        segments = [
            f"{_MARKER}{block.slot} {' '.join(block.words)} "
            + f"{_MARKER} " * max(1, width - 1 - len(block.words))
            for block in blocks
        ]
        layout_rows = [
            (
                slot,
                len(words),
                role,
                is_linked,
                0 if role == ARTICLE else xxhash.xxh3_64_intdigest(segment.encode()),
            )
            for (slot, words, role, is_linked), segment in zip(blocks, segments)
        ]
        stream = "".join(segments).encode()
        layout = np.array(layout_rows, LAYOUT_DTYPE)
        columns["stream"].append(compressor.compress(stream))
        columns["layout"].append(layout.tobytes())
        columns["digest"].append(xxhash.xxh3_128_digest(stream) if blocks else None)
    return {name: pa.array(values, pa.binary()) for name, values in columns.items()}


def unpack_page_layouts(pages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated block records of the parsed pages and each page's offset into them."""
    layouts, offsets = to_utf8_buffers(
        pa.array(pages["layout"].to_pylist(), pa.binary())
    )
    return layouts.view(LAYOUT_DTYPE), offsets // LAYOUT_DTYPE.itemsize


class PageStreams:
    """The concatenated token streams of parsed pages. Windows are passed and returned as space-separated tokens.

    ``block_offsets`` holds each page's offset into ``blocks``, and ``word_offsets`` its offset into the words.
    """

    def __init__(self, pages: pa.Table, width: int) -> None:
        streams = map(
            zstandard.ZstdDecompressor().decompress, pages["stream"].to_pylist()
        )
        self._width, (self._tokens, self._offsets) = width, split_words(
            pa.array(list(streams), pa.string())
        )
        self.blocks, self.block_offsets = unpack_page_layouts(pages)
        sizes = self.blocks["n_words"]
        self.word_offsets = lengths_to_offsets(sizes)[self.block_offsets]
        self._word_places = concat_ranges(
            lengths_to_offsets(np.maximum(sizes + 2, width))[:-1] + 1, sizes
        )

    def repeats(self, min_pages: int) -> tuple[pa.Array, np.ndarray]:
        """Return the windows on at least ``min_pages`` pages and their page counts, found as runs in the suffix array."""
        starts = concat_ranges(
            self._offsets[:-1], np.maximum(np.diff(self._offsets) - self._width + 1, 0)
        )
        ranks = compute_suffix_ranks(
            self._tokens.dictionary_encode().indices.to_numpy(), self._width
        )[starts]
        n_pages = self._count_pages(starts, ranks)
        start_by_rank = np.zeros(len(n_pages), np.int64)
        start_by_rank[ranks] = starts
        is_repeat = n_pages >= min_pages
        widths = np.full(is_repeat.sum(), self._width)
        return (
            self._spelled(concat_ranges(start_by_rank[is_repeat], widths), widths),
            n_pages[is_repeat],
        )

    def page_counts(self, windows: pa.Array) -> np.ndarray:
        """Count the pages that contain each window. ``windows`` must be distinct."""
        return self._count_pages(*self._occurrences(windows), len(windows))

    def word_support(self, windows: pa.Array, n_pages: np.ndarray) -> np.ndarray:
        """For each word, return the largest ``n_pages`` of the given windows that cover it, or 1 if none does."""
        starts, window_ids = self._occurrences(windows)
        support_by_end = np.ones(len(self._tokens) + self._width - 1, np.int64)
        support_by_end[starts + self._width - 1] = n_pages[window_ids]
        return sliding_extremum(np.maximum, support_by_end, self._width)[
            self._word_places
        ]

    def texts(self, word_mask: np.ndarray) -> pa.Array:
        """Build each page's text from the words selected by ``word_mask``."""
        return self._spelled(
            self._word_places[word_mask], row_sums(word_mask, self.word_offsets)
        )

    def _occurrences(self, windows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's start position and window index. Only runs of tokens used in ``windows`` are compared."""

        def to_window_keys(codes: np.ndarray) -> pa.Array:
            return to_binary_array(
                codes, codes.itemsize * np.arange(0, codes.size + 1, self._width)
            )

        encoded_windows = dictionary_encode_words(windows)
        page_indices = offsets_to_row_indices(self._offsets)
        codes = (
            pc.index_in(self._tokens, encoded_windows.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        starts = np.flatnonzero(sliding_extremum(np.minimum, codes >= 0, self._width))
        starts = starts[page_indices[starts] == page_indices[starts + self._width - 1]]
        candidate_keys = to_window_keys(
            codes[(starts[:, None] + np.arange(self._width)).ravel()]
        )
        window_ids = (
            pc.index_in(candidate_keys, to_window_keys(encoded_windows.codes))
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        return starts[window_ids >= 0], window_ids[window_ids >= 0]

    def _count_pages(
        self, starts: np.ndarray, window_ids: np.ndarray, n_windows: int = 0
    ) -> np.ndarray:
        window_page_pairs = np.sort(
            window_ids << 32 | offsets_to_row_indices(self._offsets)[starts]
        )
        return np.bincount(
            window_page_pairs[run_offsets(window_page_pairs)[:-1]] >> 32,
            minlength=n_windows,
        )

    def _spelled(self, positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return pc.binary_join(
            pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), self._tokens.take(positions)
            ),
            " ",
        )
