"""N-best SentencePiece encoding and decoding.

A segmentation's score is the sum of its piece scores, which is its log probability for a unigram
model. A BPE model scores pieces by merge rank, so its best path can differ from greedy merging; any
SentencePiece decoder produces the same text from both.

Pieces never cross word boundaries, so the forward pass runs once per distinct word. A text's n best
paths can only differ from the best path in the n - 1 words with the smallest score margins, so the
backward search is restricted to those words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    isnotnull,
    make_valid_utf8,
    when,
)

from larder.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_row_ranges,
    run_offsets,
)
from larder.llm.documents import (
    EncodedWords,
    to_binary_array,
    iter_text_chunks,
    select_valid_documents,
    to_utf8_buffers,
)
from larder.llm.piece_lattice import Lattice, PieceModel, PieceTrie

_CHUNK_BYTES = 2 * 2**20
_LATTICE_BYTES = 2**16
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct(
        {
            "score": pa.float64(),
            "start": pa.int32(),
            "stop": pa.int32(),
            "ids": pa.list_(pa.int32()),
        }
    )
)
_ENCODED_SCHEMA = (
    "doc_id bigint, ids array<int>, score double, "
    "alternatives array<struct<score: double, start: int, stop: int, ids: array<int>>>, round_trip boolean"
)


def encode_pieces(docs: DataFrame, model_file: str, n_best: int = 4) -> DataFrame:
    """Encode each row as doc_id, the best ``ids``, their ``score``, the next-best ``alternatives`` and ``round_trip``.

    Each alternative is a patch that replaces positions [``start``, ``stop``) of the best list with its
    own ``ids``; ``explode_segmentations`` expands these into full lists. A text may have fewer than
    ``n_best`` segmentations, and an empty text has no ids. Ties are ordered deterministically, and
    duplicate rows are preserved. ``round_trip`` is true if the best ids decode to the original text.
    """
    if n_best < 1:
        raise ValueError("n_best must be 1 or more")
    return select_valid_documents(docs).mapInArrow(
        partial(_encode_batches, PieceModel(model_file), n_best), _ENCODED_SCHEMA
    )


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode ``encode_pieces`` output to one row per segmentation: doc_id, 1-based rank, score and full ids."""
    patched_ids_expr = "concat(slice(ids, 1, other.start), other.ids, slice(ids, other.stop + 1, size(ids)))"
    alternatives_expr = f"transform(alternatives, other -> struct(other.score AS score, {patched_ids_expr} AS ids))"
    paths = encoded.selectExpr(
        "doc_id",
        f"posexplode(array_prepend({alternatives_expr}, struct(score, ids))) AS (place, path)",
    )
    return paths.selectExpr("doc_id", "place + 1 AS rank", "path.*")


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """Decode a list of piece ids to text. A null list returns null; null, control and unknown ids are skipped.

    Invalid UTF-8 sequences become replacement characters.
    """
    model = PieceModel(model_file)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return model.decode(id_lists)

    valid_ids = F.filter(
        coalesce(ids, array()),
        lambda piece_id: piece_id.between(0, len(model.scores) - 1),
    )
    return when(
        isnotnull(ids),
        make_valid_utf8(arrow_udf(decode_batch, "binary")(valid_ids).cast("string")),
    )


def _encode_batches(
    model: PieceModel, n_best: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie = None
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        trie = trie or PieceTrie(model)
        yield _encode_chunk(trie, n_best, chunk)


def _encode_chunk(
    trie: PieceTrie, n_best: int, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    vocabulary, codes, offsets = words = _split_space_prefixed_words(chunk["text"])
    paths, margins, word_scores = _find_best_paths(trie, vocabulary)
    word_paths = paths.take(codes)
    best_ids = word_paths.values.to_numpy()
    piece_offsets = word_paths.offsets.to_numpy()
    scores = np.bincount(
        offsets_to_row_indices(offsets), word_scores[codes], len(chunk)
    ).astype(np.float64)

    alternatives = [[] for _ in range(len(chunk))]
    for row, word_indices, ranked_paths in _search_n_best_paths(
        trie, words, _find_lowest_margin_words(words, margins, n_best - 1), n_best
    ):
        start, ((_, best_path), *alternative_paths) = (
            piece_offsets[offsets[row]],
            ranked_paths,
        )
        make_patch = partial(
            _compute_patch,
            best_ids[start:],
            (piece_offsets[word_indices] - start).tolist(),
            best_path,
        )
        alternatives[row] = [
            (scores[row] - loss, *make_patch(path)) for loss, path in alternative_paths
        ]

    ids = pa.ListArray.from_arrays(piece_offsets[offsets], word_paths.values)
    round_trip = pc.equal(trie.model.decode(ids), chunk["text"].cast(pa.binary()))
    columns = [
        chunk["doc_id"],
        ids,
        scores,
        pa.array(alternatives, _ALTERNATIVES_TYPE),
        round_trip,
    ]
    return pa.record_batch(
        columns, ["doc_id", "ids", "score", "alternatives", "round_trip"]
    )


def _split_space_prefixed_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words that keep their leading spaces. As in SentencePiece, a space is prepended to non-empty texts."""
    data, offsets = to_utf8_buffers(texts)
    has_text = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][has_text], ord(" "))
    offsets = offsets + lengths_to_offsets(has_text)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, boundaries).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def _find_best_paths(
    trie: PieceTrie, words: pa.Array
) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    word_ranges = list(iter_row_ranges(to_utf8_buffers(words)[1], _LATTICE_BYTES)) or [
        (0, 0)
    ]
    lattices = (Lattice(trie, words[start:stop]) for start, stop in word_ranges)
    paths, margins, scores = zip(
        *((*lattice.best_paths(), lattice.scores) for lattice in lattices)
    )
    return pa.concat_arrays(paths), np.concatenate(margins), np.concatenate(scores)


def _find_lowest_margin_words(
    words: EncodedWords, margins: np.ndarray, n_words: int
) -> np.ndarray:
    """Return the sorted indices of each text's ``n_words`` words with the smallest finite margins."""
    distinct_margins, ranks = np.unique(margins, return_inverse=True)
    keys = ranks[words.codes] << 32 | np.arange(len(words.codes))
    sentinel = int(np.isfinite(distinct_margins).sum()) << 32
    starts = words.offsets[:-1][np.diff(words.offsets) > 0]
    is_selected = np.zeros(len(keys), bool)
    for _ in range(n_words):
        min_keys = np.minimum.reduceat(keys, starts)
        word_indices = min_keys[min_keys < sentinel] & 0xFFFFFFFF
        keys[word_indices], is_selected[word_indices] = sentinel, True
    return np.flatnonzero(is_selected)


def _search_n_best_paths(
    trie: PieceTrie, words: EncodedWords, word_indices: np.ndarray, n_best: int
) -> Iterator[tuple[int, np.ndarray, list]]:
    """Yield (row, selected word indices, n-best paths through those words) for each text that has alternatives."""
    rows = np.searchsorted(words.offsets, word_indices, "right") - 1
    selected_words = words.vocabulary.take(words.codes[word_indices])
    group_offsets = run_offsets(rows)
    for start, stop in iter_row_ranges(
        to_utf8_buffers(selected_words)[1][group_offsets], _LATTICE_BYTES
    ):
        batch_offsets = group_offsets[start : stop + 1]
        ranked_paths = Lattice(
            trie, selected_words[batch_offsets[0] : batch_offsets[-1]]
        ).ranked_paths(batch_offsets - batch_offsets[0], n_best)
        yield from (
            (rows[lo], word_indices[lo:hi], paths)
            for lo, hi, paths in zip(batch_offsets, batch_offsets[1:], ranked_paths)
        )


def _compute_patch(
    ids: np.ndarray, starts: list[int], best: list[list[int]], other: list[list[int]]
) -> tuple[int, int, list]:
    """Return (start, stop, replacement) for the range of ``ids`` from the first changed word through the last."""
    changes = [
        (start, old, new) for start, old, new in zip(starts, best, other) if old != new
    ]
    replacement, stop = [], changes[0][0]
    for start, old, new in changes:
        replacement += ids[stop:start].tolist() + new
        stop = start + len(old)
    return changes[0][0], stop, replacement
