"""NumPy helpers for ragged arrays, represented within tasks as a flat array plus row offsets."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import zstandard

# An odd constant with well-mixed bits, for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def iter_row_ranges(offsets: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Iterate over ``(start, stop)`` row ranges of about ``chunk_size`` elements each, without splitting rows."""
    return pairwise(run_offsets(offsets[:-1] // chunk_size).tolist())


def sliding_extremum(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the minimum or maximum, depending on ``ufunc``, over each sliding window of ``window_size`` values."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = ufunc(values[:-step], values[step:])
        span = span + step
    return values


def compute_suffix_ranks(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Compute each suffix's rank in the suffix array by prefix doubling, comparing only the first ``depth`` tokens.

    Two suffixes have the same rank if and only if they share a prefix of that length.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        rank_pairs = ranks << 32
        rank_pairs[:-step] |= ranks[step:]
        ranks = np.unique(rank_pairs, return_inverse=True)[1] + 1
        prefix_length = prefix_length + step
    return ranks


def pack_columns(*columns: np.ndarray) -> list[bytes]:
    """Compress columns into one ``array<binary>`` value, which is much cheaper to shuffle than individual rows.

    Each column is split into byte planes (all first bytes, then all second bytes, and so on), so that
    unused high-order bytes compress to almost nothing.
    """
    planes = (
        np.ascontiguousarray(column).view(np.uint8).reshape(-1, column.itemsize).T
        for column in columns
    )
    return [zstandard.compress(plane.tobytes()) for plane in planes]


def unpack_columns(block: Sequence[bytes], *dtypes: type) -> list[np.ndarray]:
    """Decompress a block produced by ``pack_columns`` into flat arrays of the given dtypes."""
    return [
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(np.dtype(dtype).itemsize, -1)
        .T.ravel()
        .view(dtype)
        for compressed, dtype in zip(block, dtypes, strict=True)
    ]
