"""Segmentation lattice for a SentencePiece vocabulary, with Viterbi and n-best search."""

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from larder.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from larder.llm.documents import to_binary_array, to_utf8_buffers

_SPACE_MARK = "▁"
# This byte never occurs in UTF-8, so no piece can match across it.
_WORD_END = 0xFF
_UTF8_CHAR_LENGTHS = np.repeat(
    np.array([1, 0, 2, 3, 4, 1], np.uint8), [128, 64, 32, 16, 15, 1]
)


class PieceModel:
    """Vocabulary and scores of a SentencePiece model with byte fallback and identity normalization."""

    def __init__(self, model_file: str) -> None:
        model = SentencePieceProcessor(model_file=model_file)
        ids = list(range(len(model)))
        self.scores = np.array(model.get_score(ids))
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        special_flags = zip(
            model.is_control(ids),
            model.is_unknown(ids),
            model.is_unused(ids),
            model.is_byte(ids),
        )
        piece_bytes = [
            piece.replace(_SPACE_MARK, " ").encode() for piece in model.id_to_piece(ids)
        ]
        self.pieces = {
            piece_bytes[piece_id]: piece_id
            for piece_id, flags in enumerate(special_flags)
            if not any(flags)
        }
        probe = "A  ﬁ\n"
        if (
            not all(model.is_byte(self.byte_ids.tolist()))
            or model.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK)
            or any(b" " in piece.lstrip(b" ") for piece in self.pieces)
        ):
            raise ValueError(
                f"{model_file} must fall back to bytes, keep text as it is and split pieces at spaces"
            )
        # Byte fallback scores lower than any piece, like SentencePiece's own unknown-character penalty.
        self.scores[self.byte_ids] = self.scores.min() - 10
        id_to_bytes = {piece_id: piece for piece, piece_id in self.pieces.items()}
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        self._spellings = pa.array([id_to_bytes.get(piece_id, b"") for piece_id in ids])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of piece ids to bytes, stripping the leading space added during encoding."""
        offsets = ids.offsets.to_numpy()
        data, piece_offsets = to_utf8_buffers(self._spellings.take(ids.flatten()))
        offsets = piece_offsets[offsets - offsets[0]]
        has_prefix = (np.diff(offsets) > 0) & (
            np.append(data, np.uint8(0))[offsets[:-1]] == ord(" ")
        )
        return to_binary_array(
            np.delete(data, offsets[:-1][has_prefix]),
            offsets - lengths_to_offsets(has_prefix),
        )


class PieceTrie:
    """Trie of a model's pieces, stored as a state transition table for vectorized matching."""

    def __init__(self, model: PieceModel) -> None:
        prefixes = sorted(
            {
                piece[:length]
                for piece in model.pieces
                for length in range(len(piece) + 1)
            }
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.model = model
        self._piece = np.array(
            [model.pieces.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self._next = np.zeros(256 * len(states), np.min_scalar_type(len(states)))
        self._next[
            [256 * states[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        ] = range(1, len(states))

    def matches(self, data: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and id of every piece in ``data``. Out-of-vocabulary characters use byte fallback."""
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        piece_matches = []
        char_lengths = _UTF8_CHAR_LENGTHS[data]
        is_covered = data == _WORD_END
        for length in count(1):
            states = self._next[states << 8 | data[starts + (length - 1)]]
            active = np.flatnonzero(states)
            if not len(active):
                break
            starts = starts[active]
            states = states[active].astype(np.int64)
            piece_ids = self._piece[states]
            matched = np.flatnonzero(piece_ids >= 0)
            match_starts = starts[matched]
            piece_matches.append(
                (match_starts, match_starts + length, piece_ids[matched])
            )
            if length <= 4:
                is_covered[match_starts[char_lengths[match_starts] == length]] = True
        unknown_starts = np.flatnonzero(~is_covered & (char_lengths > 0))
        match_starts = concat_ranges(unknown_starts, char_lengths[unknown_starts])
        return list(
            map(
                np.concatenate,
                zip(
                    *piece_matches,
                    (
                        match_starts,
                        match_starts + 1,
                        self.model.byte_ids[data[match_starts]],
                    ),
                ),
            )
        )


class Lattice:
    """Segmentation lattice for a batch of non-empty words. Construction runs the forward Viterbi pass.

    Nodes are byte boundaries and edges are pieces. An edge's ``loss`` is the best score at its end node
    minus the best score through that edge, so a path's losses sum to its score gap from the best path.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        data, offsets = to_utf8_buffers(
            pc.binary_join_element_wise(words, b"", bytes([_WORD_END]))
        )
        self._word_ends = offsets[1:] - 1
        self._depth = concat_ranges(np.zeros(len(words), np.int64), np.diff(offsets))
        starts, ends, piece_ids = trie.matches(data)
        depths = self._depth.astype(np.min_scalar_type(self._depth.max(initial=0)))[
            ends
        ]
        order = np.argsort(depths, kind="stable")
        self._starts = starts[order]
        self._ends = ends[order]
        self._pieces = piece_ids[order]

        forward_scores = np.where(self._depth == 0, 0, -np.inf)
        edge_scores = trie.model.scores[self._pieces]
        level_offsets = run_offsets(depths[order]).tolist()
        for level in map(slice, level_offsets, level_offsets[1:]):
            edge_scores[level] += forward_scores[self._starts[level]]
            np.maximum.at(forward_scores, self._ends[level], edge_scores[level])
        self._losses = forward_scores[self._ends] - edge_scores
        self.scores = forward_scores[self._word_ends]

    def best_paths(self) -> tuple[pa.ListArray, np.ndarray]:
        """Return each word's best piece ids and the loss of its second-best path. Ties go to the longest piece."""
        zero_loss_edges = np.flatnonzero(self._losses == 0)
        best_edges = np.zeros(len(self._depth), np.int64)
        np.maximum.at(best_edges, self._ends[zero_loss_edges], zero_loss_edges)
        on_path = np.zeros(len(self._depth), bool)
        nodes = self._word_ends
        while len(nodes):
            on_path[nodes] = True
            nodes = self._starts[best_edges[nodes]]
            nodes = nodes[self._depth[nodes] > 0]
        nodes = np.flatnonzero(on_path)
        losses = self._losses.copy()
        margins = np.full(len(self._depth), np.inf)
        losses[best_edges[nodes]] = np.inf
        np.minimum.at(margins, self._ends, losses)
        offsets = np.append(0, np.searchsorted(nodes, self._word_ends, "right"))
        paths = pa.ListArray.from_arrays(offsets, self._pieces[best_edges[nodes]])
        return paths, np.minimum.reduceat(margins[nodes], offsets[:-1])

    def ranked_paths(
        self, group_offsets: np.ndarray, n_best: int
    ) -> Iterator[list[tuple[float, tuple]]]:
        """Yield the ``n_best`` paths for each group of consecutive words, as (loss, piece ids per word).

        Runs A* search backwards from the last node. A node's forward score is an exact heuristic for
        the rest of the path, so the priority of a partial path is its accumulated loss and complete
        paths are popped in rank order. ``group_offsets`` gives the group boundaries as word indices.
        """
        order = np.argsort(self._ends, kind="stable")
        incoming_offsets = lengths_to_offsets(
            np.bincount(self._ends, minlength=len(self._depth))
        ).tolist()
        edges = list(
            zip(
                *(
                    column[order].tolist()
                    for column in (self._starts, self._pieces, self._losses)
                )
            )
        )
        depth = self._depth.tolist()
        word_ends = [-1, *self._word_ends.tolist()]
        for group_start, group_stop in zip(
            group_offsets.tolist(), group_offsets[1:].tolist()
        ):
            # Break ties in LIFO order so that the search follows the Viterbi path to completion.
            queue = [(0.0, 0, word_ends[group_stop], None)]
            tiebreaker = count(-1, -1)
            paths = []
            while queue and len(paths) < n_best:
                loss, _, node, tail = heapq.heappop(queue)
                if depth[node] == 0:
                    node, tail = node - 1, (None, tail)
                if node == word_ends[group_start]:
                    paths.append((loss, _unwind_path(tail)))
                    continue
                for start, piece_id, edge_loss in edges[
                    incoming_offsets[node] : incoming_offsets[node + 1]
                ]:
                    heapq.heappush(
                        queue,
                        (loss + edge_loss, next(tiebreaker), start, (piece_id, tail)),
                    )
            yield paths


def _unwind_path(path: tuple | None) -> list[list[int]]:
    """Convert a linked list of piece ids to one list per word. A ``None`` id marks the start of a word."""
    words = []
    while path:
        piece_id, path = path
        if piece_id is None:
            words.append([])
        else:
            words[-1].append(piece_id)
    return words
