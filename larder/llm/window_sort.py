"""Task-local passes of the radix sort used by ``repeated_passages``.

A window is a suffix truncated to a fixed number of bytes. Its most significant digit is its anchor, or
minimizer: the lowest hash of its short substrings (Roberts et al., 2004). Its bytes are the remaining
digits. Equal windows have equal anchors, as do most adjacent windows. Those are grouped into one
stretch, so the shuffle moves about four bytes per suffix instead of a whole window.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from larder.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_columns,
    iter_row_ranges,
    concat_ranges,
    run_offsets,
    sliding_extremum,
    unpack_columns,
)
from larder.llm.documents import to_binary_array, to_utf8_buffers

_SORT_CHUNK_SIZE = 2**15


class Spans(NamedTuple):
    """Byte ranges within documents."""

    doc_id: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def merged(self) -> "Spans":
        """Merge overlapping and adjacent ranges, and return them in sorted order."""
        doc_ids, doc_indices = np.unique(self.doc_id, return_inverse=True)
        starts = np.sort(doc_indices << 32 | self.start)
        stops = np.sort(doc_indices << 32 | self.stop)
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = starts[1:] > stops[:-1]
        starts = starts[is_gap[:-1]]
        stops = stops[is_gap[1:]]
        return Spans(
            doc_ids[starts >> 32], starts.astype(np.int32), stops.astype(np.int32)
        )


class Stretches(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    Each row of ``text`` contains the window count, then the windows' bytes, then zero padding.
    """

    anchor: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    text: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Stretches":
        """Select stretches by indices, boolean mask or slice."""
        return Stretches(*(column[rows] for column in self))


def by_anchor(parts: Sequence[Stretches]) -> Stretches:
    """Concatenate the stretches and stable-sort them by anchor."""
    combined = Stretches(*map(np.concatenate, zip(*parts)))
    keys = np.sort(
        combined.anchor.astype(np.uint64) << 32
        | np.arange(len(combined.anchor), dtype=np.uint64)
    )
    return combined.take(keys.astype(np.uint32))


class WindowSpec(NamedTuple):
    """Configuration and operations for windows of ``width`` bytes.

    ``crowded`` lists, for each anchor length in order, the hot anchors shared by too many distinct windows.
    Those windows fall back to anchors from longer substrings, and finally from their whole text.
    """

    width: int
    crowded: tuple[np.ndarray, ...] = ()

    @property
    def anchor_lengths(self) -> list[int]:
        """The lengths of the hashed substrings, in fallback order."""
        return sorted({min(16, self.width), min(32, self.width), self.width})

    @property
    def row_bytes(self) -> int:
        """The size in bytes of a stretch with the maximum number of windows."""
        return self.width + min(self.width - self.anchor_lengths[0] + 1, 255)

    def stretches(self, docs: pa.RecordBatch) -> Stretches:
        """Extract all windows from a batch of documents, grouped into stretches."""
        data, offsets = to_utf8_buffers(docs["text"])
        padded = np.concatenate(
            [np.zeros(1, np.uint8), data, np.zeros(self.row_bytes + 8, np.uint8)]
        )
        anchors = self._anchors(padded[1:], len(data))
        boundaries = np.sort(np.concatenate([run_offsets(anchors), offsets]))
        doc_indices = (
            np.minimum(np.searchsorted(offsets, boundaries[:-1], "right"), len(docs))
            - 1
        )
        stops = np.minimum(boundaries[1:], offsets[doc_indices + 1] - self.width + 1)
        max_windows = self.row_bytes - self.width
        n_stretches = np.maximum(-((boundaries[:-1] - stops) // max_windows), 0)
        starts = np.repeat(boundaries[:-1], n_stretches) + max_windows * concat_ranges(
            np.zeros_like(n_stretches), n_stretches
        )
        doc_indices = np.repeat(doc_indices, n_stretches)
        counts = np.minimum(np.repeat(stops, n_stretches) - starts, max_windows)
        text = sliding_window_view(padded, self.row_bytes)[starts]
        text *= self._is_text(counts)
        text[:, 0] = counts
        relative_starts = (starts - offsets[doc_indices]).astype(np.int32)
        return Stretches(
            anchors[starts],
            docs["doc_id"].to_numpy()[doc_indices],
            relative_starts,
            text,
        )

    def packed(self, stretches: Stretches) -> list[bytes]:
        """Serialize stretches into a shuffle block, dropping the zero padding."""
        counts = stretches.text[:, 0]
        return pack_columns(
            *stretches[:-1], counts, stretches.text[self._is_text(counts)]
        )

    def unpacked(self, block: list[bytes]) -> Stretches:
        """Deserialize a block produced by ``packed``."""
        *columns, counts, data = unpack_columns(
            block, np.uint32, np.int64, np.int32, np.uint8, np.uint8
        )
        text = np.zeros((len(counts), self.row_bytes), np.uint8)
        text[self._is_text(counts)], text[:, 0] = data, counts
        return Stretches(*columns, text)

    def without_copies(self, stretches: Stretches) -> tuple[Stretches, Spans]:
        """Drop sorted stretches that exactly duplicate one in an earlier document; return the rest and the dropped spans."""
        shared_rows = np.flatnonzero(
            _multi_document_mask(stretches.anchor, stretches.doc_id)
        )
        texts = to_binary_array(
            stretches.text[shared_rows],
            self.row_bytes * np.arange(len(shared_rows) + 1),
        )
        text_codes = texts.dictionary_encode().indices.to_numpy()
        min_doc_ids = np.full(len(shared_rows), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, text_codes, stretches.doc_id[shared_rows])
        is_duplicate = np.zeros(len(stretches.anchor), bool)
        is_duplicate[shared_rows] = (
            stretches.doc_id[shared_rows] > min_doc_ids[text_codes]
        )
        starts = stretches.start[is_duplicate]
        spans = Spans(
            stretches.doc_id[is_duplicate],
            starts,
            starts + stretches.text[is_duplicate, 0] + self.width - 1,
        )
        return stretches.take(~is_duplicate), spans

    def repeats(self, stretches: Stretches) -> Iterator[Spans]:
        """Yield the windows that also occur in an earlier document. Requires sorted, complete anchor groups."""
        shared = stretches.take(
            _multi_document_mask(stretches.anchor, stretches.doc_id)
        )
        group_offsets = run_offsets(shared.anchor)
        for start, stop in iter_row_ranges(
            lengths_to_offsets(shared.text[:, 0])[group_offsets], _SORT_CHUNK_SIZE
        ):
            yield self._sort_by_bytes(
                shared.take(slice(group_offsets[start], group_offsets[stop]))
            )

    def _sort_by_bytes(self, stretches: Stretches) -> Spans:
        """Find duplicate windows. Each radix pass splits groups by their next bytes and drops single-document groups."""
        counts = stretches.text[:, 0].astype(np.int64)
        words = _sliding_uint64_view(
            np.concatenate([stretches.text.ravel(), np.zeros(8, np.uint8)]), ">u8"
        )
        positions = concat_ranges(self.row_bytes * np.arange(len(counts)) + 1, counts)
        keys = np.repeat(stretches.anchor, counts)
        depth = 0
        while depth < self.width and len(positions):
            groups = offsets_to_row_indices(run_offsets(keys)).astype(np.uint64)
            digit_bytes = min(
                (63 - int(groups[-1]).bit_length()) // 8, self.width - depth
            )
            keys = (
                groups << 8 * digit_bytes
                | words[positions + depth] >> 64 - 8 * digit_bytes
            )
            order = np.argsort(keys)
            keys = keys[order]
            positions = positions[order]
            depth = depth + digit_bytes
            is_candidate = _multi_document_mask(
                keys, stretches.doc_id[positions // self.row_bytes]
            )
            keys = keys[is_candidate]
            positions = positions[is_candidate]
        rows, columns = np.divmod(positions, self.row_bytes)
        doc_ids = stretches.doc_id[rows]
        groups = run_offsets(keys)
        is_duplicate = doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, groups[:-1]), np.diff(groups)
        )
        starts = (stretches.start[rows] + columns - 1)[is_duplicate]
        return Spans(doc_ids[is_duplicate], starts, starts + self.width)

    def _is_text(self, counts: np.ndarray) -> np.ndarray:
        """Return a mask of the text bytes in rows with the given window counts."""
        masks_by_count = np.tri(
            self.row_bytes - self.width + 1, self.row_bytes, self.width - 1, bool
        )
        masks_by_count[:, 0] = False
        return masks_by_count[counts]

    def _anchors(self, padded: np.ndarray, n_windows: int) -> np.ndarray:
        words = _sliding_uint64_view(padded, "<u8").copy()

        def compute_minimizers(length: int) -> np.ndarray:
            n_substrings = n_windows + self.width - length
            hashes = np.full(n_substrings, length, np.uint64)
            truncated_words = words if length >= 8 else words << 64 - 8 * length
            for offset in (*range(0, length - 8, 8), max(length - 8, 0)):
                hashes += truncated_words[offset : offset + n_substrings]
                hashes *= GOLDEN_RATIO_64
                hashes ^= hashes >> 32
            return sliding_extremum(np.minimum, hashes, self.width - length + 1).astype(
                np.uint32
            )

        anchors = compute_minimizers(self.anchor_lengths[0])
        for hot_anchors, length in zip(self.crowded, self.anchor_lengths[1:]):
            runs = run_offsets(anchors)
            run_anchors = anchors[runs[:-1]]
            is_hot = (
                hot_anchors[np.searchsorted(hot_anchors, run_anchors, "right") - 1]
                == run_anchors
            )
            if is_hot.any():
                anchors = np.where(
                    np.repeat(is_hot, np.diff(runs)),
                    compute_minimizers(length),
                    anchors,
                )
        return anchors


def _sliding_uint64_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """View the eight bytes starting at each position as one 64-bit integer."""
    return np.ndarray(len(data) - 7, dtype, data, strides=1)


def _multi_document_mask(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose key occurs in more than one document. ``keys`` must be sorted."""
    is_same_key = keys[1:] == keys[:-1]
    group_ids = lengths_to_offsets(~is_same_key)[: len(keys)]
    has_multiple_docs = np.zeros(len(keys), bool)
    has_multiple_docs[group_ids[1:][is_same_key & (doc_ids[1:] != doc_ids[:-1])]] = True
    return has_multiple_docs[group_ids]
