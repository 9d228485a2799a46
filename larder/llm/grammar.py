"""Re-Pair compression (Larsson and Moffat, 2000) for a shard of token ids, with random-access decoding."""

from typing import NamedTuple

import numpy as np

from larder.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets

# Storing a rule and its length costs four symbols, so a rule must save more than that.
MIN_OCCURRENCES = 5
# Each round selects all pairs whose count is at least this fraction of the highest count.
_ROUND_FRACTION = 1 / 16
_SLOT_BITS = 18


class Grammar(NamedTuple):
    """A token sequence compressed as a Re-Pair grammar.

    Terminal symbol ``s`` maps to token id ``alphabet[s]``, and each higher symbol to a pair in ``rules``.
    ``lengths`` holds the number of tokens each rule expands to.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only the rules that overlap the range."""
        n_terminals = len(self.alphabet)
        decoded = np.empty(stop - start, self.sequence.dtype)
        lengths = np.concatenate([np.ones(n_terminals, np.int64), self.lengths])
        left, right = np.concatenate(
            [np.zeros((n_terminals, 2), np.int64), self.rules]
        ).T.copy()
        offsets = lengths_to_offsets(lengths[self.sequence]) - start
        first = np.searchsorted(offsets, 0, "right") - 1
        last = np.searchsorted(offsets, len(decoded))
        symbols = self.sequence[first:last].astype(np.int64)
        positions = offsets[first:last]
        while len(symbols):
            is_terminal = symbols < n_terminals
            in_range = (positions < len(decoded)) & (positions + lengths[symbols] > 0)
            resolved = np.flatnonzero(is_terminal & in_range)
            pending = np.flatnonzero(~is_terminal & in_range)
            decoded[positions[resolved]] = symbols[resolved]
            symbols = symbols[pending]
            positions = positions[pending]
            positions = np.concatenate([positions, positions + lengths[left][symbols]])
            symbols = np.concatenate([left[symbols], right[symbols]])
        return self.alphabet[decoded]


def build_re_pair_grammar(token_ids: np.ndarray) -> Grammar:
    """Build a grammar by repeatedly replacing the most frequent adjacent pairs with new symbols.

    Stops when no pair occurs at least ``MIN_OCCURRENCES`` times. Symbols are 16-bit until that range
    is exhausted, then 32-bit.
    """
    is_used = np.bincount(token_ids) > 0
    alphabet = np.flatnonzero(is_used).astype(np.uint32)
    dtype = np.dtype("<u2" if len(alphabet) <= 2**15 else "<u4")
    sequence = (np.cumsum(is_used) - 1).astype(dtype)[token_ids]
    rules = np.zeros((0, 2), dtype)
    lengths = np.ones(len(alphabet), np.uint32)
    # A pair's count never increases after it first appears, so infrequent pairs need not be recounted.
    is_active = np.ones(len(sequence), bool)
    while len(starts := np.flatnonzero(is_active[:-1])):
        # View each pair of adjacent symbols as a single integer.
        pairs = np.ndarray(
            len(sequence) - 1,
            f"<u{2 * dtype.itemsize}",
            sequence,
            strides=dtype.itemsize,
        ).take(starts)
        frequent_pairs, counts = _find_frequent_pairs(pairs)
        if not len(frequent_pairs):
            break
        if not (n_free_symbols := np.iinfo(dtype).max + 1 - len(lengths)):
            dtype = np.dtype("<u4")
            sequence = sequence.astype(dtype)
            rules = rules.astype(dtype)
            continue
        selected_pairs = frequent_pairs[counts >= _ROUND_FRACTION * counts[0]][
            :n_free_symbols
        ]
        slots = _hash_to_slots(pairs)
        is_used = np.zeros(2**_SLOT_BITS, bool)
        is_used[_hash_to_slots(frequent_pairs)] = True
        candidates = np.flatnonzero(is_used.take(slots))
        starts = starts.take(candidates)
        positions, ranks = _occurrences(
            starts, pairs.take(candidates), slots.take(candidates), selected_pairs
        )
        is_applied = np.bincount(ranks, minlength=len(selected_pairs)) > 0
        new_rules = selected_pairs[is_applied].view(dtype).reshape(-1, 2)
        sequence[positions] = (len(lengths) + np.cumsum(is_applied) - 1)[ranks]
        is_active = np.zeros(len(sequence), bool)
        keep_mask = np.ones(len(sequence), bool)
        is_active[starts] = is_active[positions - 1] = True
        keep_mask[positions + 1] = False
        sequence = sequence[keep_mask]
        is_active = is_active[keep_mask]
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules].sum(axis=1, dtype=np.uint32)]
        )
    return Grammar(alphabet, rules, lengths[len(alphabet) :], sequence)


def _find_frequent_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs occurring at least ``MIN_OCCURRENCES`` times and their counts, most frequent first."""
    distinct_pairs, counts = np.unique(pairs, return_counts=True)
    frequent_indices = np.flatnonzero(counts >= MIN_OCCURRENCES)
    frequent_indices = frequent_indices[
        np.argsort(-counts[frequent_indices], kind="stable")
    ]
    return distinct_pairs[frequent_indices], counts[frequent_indices]


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs * GOLDEN_RATIO_64 >> 64 - _SLOT_BITS).view(np.int64)


def _occurrences(
    starts: np.ndarray, pairs: np.ndarray, slots: np.ndarray, selected_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-overlapping positions of the selected pairs and the rank of the pair at each.

    If two pairs overlap or collide in the hash table, the more frequent takes precedence and the other
    is deferred to a later round. In a run of identical symbols, every second position is used.
    """
    rank_by_slot = np.full(2**_SLOT_BITS, len(selected_pairs) - 1, np.int32)
    np.minimum.at(
        rank_by_slot,
        _hash_to_slots(selected_pairs),
        np.arange(len(selected_pairs), dtype=np.int32),
    )
    candidate_ranks = rank_by_slot[slots]
    matches = np.flatnonzero(selected_pairs.take(candidate_ranks) == pairs)
    positions = starts[matches]
    ranks = candidate_ranks[matches]
    priority = 2 * ranks + (positions & 1).astype(np.int32)
    overlaps = np.diff(positions) == 1
    is_left_preferred = priority[:-1] < priority[1:]
    is_skipped = np.zeros(len(positions), bool)
    is_skipped[1:] = overlaps & is_left_preferred
    is_skipped[:-1] |= overlaps & ~is_left_preferred
    keep_indices = np.flatnonzero(~is_skipped)
    return positions[keep_indices], ranks[keep_indices]
