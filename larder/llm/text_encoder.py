"""Batch text encoding with the ``tokenizers`` library, caching the token ids of repeated words."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from larder.llm.documents import dictionary_encode_words

_WORDS_PER_CALL = 256
_CACHE_BYTES = 2**25
# Latin letters, which are stable across Unicode versions, followed by optional punctuation.
_PLAIN_WORD_PATTERN = "^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[[:punct:]]*)$"


class TextEncoder:
    """Produces the same token ids as running the tokenizer on whole texts, without special tokens.

    A tokenizer that ignores case and whitespace, and splits letters from punctuation, is run once
    per distinct word. Any other tokenizer is run on the whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        expected_ids = [
            token_id
            for part in ("it's", "1", "2,", "!", "été", ".)", "word", "s")
            for token_id in self._ids(part)
        ]
        probes = (
            separator.join(["", "It's", "1", "2,", "!", "ÉtÉ.)", "WORD", "s", ""])
            for separator in (*" \t\n\v\f\r", "  ")
        )
        added_tokens = pa.array(
            [
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ],
            pa.string(),
        )
        is_in_plain_word = pc.match_substring_regex(
            added_tokens, _PLAIN_WORD_PATTERN.replace("+", "*")
        ).to_pylist()
        self._by_word = all(
            self._ids(probe) == expected_ids for probe in probes
        ) and not any(is_in_plain_word)
        if self._by_word:
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return token id lists, the list indices that make up the texts, and each text's offset into those indices."""
        if not self._by_word:
            id_lists = pa.array(
                (np.array(self._ids(text.as_py()), np.int32) for text in texts),
                pa.list_(pa.int32()),
            )
            return id_lists, np.arange(len(texts)), np.arange(len(texts) + 1)
        words, codes, offsets = dictionary_encode_words(texts)
        stems, suffixes = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        word_parts = pa.concat_arrays(
            [pc.coalesce(pc.utf8_lower(stems), words), suffixes.fill_null("")]
        ).dictionary_encode()
        part_ids = self._look_up(word_parts.dictionary).take(
            word_parts.indices.to_numpy().reshape(2, -1).T.ravel()
        )
        return (
            pa.ListArray.from_arrays(part_ids.offsets.to_numpy()[::2], part_ids.values),
            codes,
            offsets,
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words. The cache keeps the first words seen, which include the common ones."""
        cache_indices = pc.index_in(words, self._known).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_each(words.take(cache_misses))]
        )
        if ids.nbytes <= _CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, words.take(cache_misses)]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        """Encode many words per tokenizer call, using the added newline token as a delimiter."""
        word_batches = pa.ListArray.from_arrays(
            [*range(0, len(words), _WORDS_PER_CALL), len(words)], words
        )
        batch_texts = (
            f"{joined.as_py()}\n" for joined in pc.binary_join(word_batches, "\n")
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, batch_texts)), np.int32)
        word_ends = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        return pa.ListArray.from_arrays(
            np.append(0, word_ends - np.arange(len(word_ends))),
            np.delete(ids, word_ends),
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids
