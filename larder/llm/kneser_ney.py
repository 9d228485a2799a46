"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), trained with Spark.

Every word that occurs in at least two trusted documents gets its own token. Out-of-vocabulary (OOV)
words map to a word-shape token, such as "capitalized, ends with a period", whose probability is split
evenly among all OOV words. An n-gram is one column of a token array, in reverse order. N-grams are
shuffled as sorted, compressed blocks, which are much smaller than one row per n-gram.

The model stores one weight per n-gram: its log probability gain over backing off, plus its own log
back-off weight as the context of the next token. The log probability of a text is then the sum of
its n-gram weights, so scoring is a join and a sum. Weights are sharded by the last two tokens, which
co-locates each n-gram with the lower-order n-grams it backs off to.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

from larder.functions.sql import literal, aliased_columns
from larder.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    pack_columns,
    concat_ranges,
    row_sums,
    run_offsets,
    unpack_columns,
)
from larder.llm.documents import (
    WORD_PATTERN,
    iter_text_chunks,
    dictionary_encode_words,
    select_valid_documents,
    to_utf8_buffers,
)
from larder.workspace import (
    freeing_shuffles,
    materialize,
    materialize_with_metrics,
    measured,
    new_scratch_path,
    scratch_scope,
)

# Weights are fixed-point integers (millionths of a nat), so sums do not depend on summation order.
UNITS_PER_NAT = 10**6
CHUNK_BYTES = 4 * 2**20
START, END, FIRST_SHAPE = 1, 2, 3
# A word shape combines letter case and the class of the last character; each has an extra "other" category.
_CASE_PREDICATES = (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper)
_ENDING_CHAR_CLASSES = (
    b".",
    b"!?",
    b",;:",
    b"0123456789",
    b"\"')]",
    b"#$%&(*+-/<=>@[\\^_`{|}~",
)
FIRST_WORD_TOKEN = FIRST_SHAPE + (len(_CASE_PREDICATES) + 1) * (
    len(_ENDING_CHAR_CLASSES) + 1
)
# Fallback discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
_DEFAULT_DISCOUNTS = [0.5, 1.0, 1.5]
_BLOCKS_SCHEMA = "shard bigint, length bigint, is_context boolean, block array<binary>"
_COUNTS_SCHEMA = (
    "block array<binary>, n bigint, n1 bigint, n2 bigint, n3 bigint, n4 bigint"
)
_COUNTS_OF_COUNTS = {f"n{k}": f"coalesce(sum(n{k}), 0)" for k in range(1, 5)}
_SHARDS_SCHEMA = "shard bigint, n_seen bigint, start_weight bigint, block array<binary>"
# Approximate bytes of text per distinct n-gram, used to make count buckets about as large as shards.
_NGRAM_BYTES = 8
# The seed of Spark's xxhash64.
_HASH_SEED = 42
# Large models are built and queried in several passes, so only some shards' shuffle data is on disk at a time.
_SHARDS_PER_TURN, _MAX_TURNS = 4, 3


class NgramEncoder(NamedTuple):
    """Encodes texts as n-grams of token IDs.

    ``vocabulary`` holds the sorted 64-bit hashes of the known words, and ``word_tokens`` their token IDs.
    """

    vocabulary: np.ndarray
    word_tokens: np.ndarray
    order: int

    @property
    def n_tokens(self) -> int:
        """Number of tokens the model can predict: vocabulary words, word shapes and the end token."""
        return FIRST_WORD_TOKEN - END + len(self.vocabulary)

    def tokens(self, words: pa.Array) -> np.ndarray:
        """Map each word to its token ID, falling back to its shape token if it is out of vocabulary."""
        data, offsets = to_utf8_buffers(words)
        case_masks = [
            predicate(words).to_numpy(zero_copy_only=False)
            for predicate in _CASE_PREDICATES
        ]
        ending_masks = [
            np.isin(data[offsets[1:] - 1], list(char_class))
            for char_class in _ENDING_CHAR_CLASSES
        ]
        case_ids, ending_ids = (
            np.select(masks, range(len(masks)), len(masks))
            for masks in (case_masks, ending_masks)
        )
        tokens = (
            FIRST_SHAPE + case_ids * (len(_ENDING_CHAR_CLASSES) + 1) + ending_ids
        ).astype(np.int32)
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(word, _HASH_SEED) for word in word_bytes), np.uint64
        ).view(np.int64)
        indices, is_known = search_sorted(self.vocabulary, hashes)
        tokens[is_known] = self.word_tokens[indices[is_known]]
        return tokens

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the highest-order n-gram at each word and end token, plus offsets and OOV counts per text."""
        words = dictionary_encode_words(texts)
        tokens = self.tokens(words.vocabulary)[words.codes]
        n_words = np.diff(words.offsets)
        padding = self.order - 1
        padded_offsets = lengths_to_offsets(padding + n_words + 1)
        stream = np.full(padded_offsets[-1], START, np.int32)
        stream[concat_ranges(padded_offsets[:-1] + padding, n_words)] = tokens
        stream[padded_offsets[1:] - 1] = END
        positions = np.flatnonzero(stream != START)
        grams = np.stack([stream[positions - lag] for lag in range(self.order)])
        n_unknown = row_sums(tokens < FIRST_WORD_TOKEN, words.offsets)
        return grams, lengths_to_offsets(n_words + 1), n_unknown


class LanguageModel(NamedTuple):
    """A trained model. Only each word's hash, token and weight (20 bytes per word) are held on the driver.

    ``shards`` has one ``block`` per ``shard``, containing its sorted, zero-padded n-grams and their weights.
    ``traffic`` is the number of training tokens assigned to each shard.
    """

    ngrams: NgramEncoder
    shards: DataFrame
    traffic: list[int]
    token_weights: np.ndarray
    start_weight: int
    unknown_weight: int


def train_kneser_ney(
    trusted_docs: DataFrame, order: int = 3, *, shard_size: int = 2**19
) -> LanguageModel:
    """Train a model on all of ``trusted_docs``. Duplicate rows are counted every time they occur.

    The vocabulary consists of the words found in at least two documents; the remaining words are used to
    estimate OOV probabilities. With no training text, the distribution over tokens is uniform.
    """
    if order < 2:
        raise ValueError("The order must be 2 or more")
    spark = trusted_docs.sparkSession
    shards_path = new_scratch_path(spark, "language-model")
    with scratch_scope(spark), freeing_shuffles(spark):
        counts_path = new_scratch_path(spark, "ngrams")
        with scratch_scope(spark):
            docs, size_metrics = materialize_with_metrics(
                trusted_docs.select("doc_id", "text"),
                "trusted",
                n="sum(octet_length(text))",
            )
            texts = select_valid_documents(docs).select("text")
            n_buckets = (size_metrics["n"] or 0) // (_NGRAM_BYTES * shard_size) + 1
            encoder, n_unknown = _build_vocabulary(texts, order)
            count_fn = partial(
                _count_ngrams, spark.sparkContext.broadcast(encoder), n_buckets
            )
            counts = _aggregate_counts(texts.mapInArrow(count_fn, _BLOCKS_SCHEMA))
            _, count_metrics = measured(
                counts,
                lambda df: df.write.parquet(counts_path),
                n="sum(n)",
                **_COUNTS_OF_COUNTS,
            )
        counts, n_shards = (
            spark.read.schema(_COUNTS_SCHEMA).parquet(counts_path),
            (count_metrics.pop("n") or 0) // shard_size + 1,
        )

        levels = []
        for length in range(order, 1, -1):
            levels.append(
                (
                    counts,
                    partial(
                        _emit_shard_contributions,
                        estimate_discounts(**count_metrics),
                        length == order,
                        n_shards,
                    ),
                )
            )
            suffix_counts = _aggregate_counts(
                counts.mapInArrow(partial(_count_suffixes, n_buckets), _BLOCKS_SCHEMA)
            )
            counts, count_metrics = materialize_with_metrics(
                suffix_counts, "ngrams", **_COUNTS_OF_COUNTS
            )

        def build_contributions(shard_range: range) -> list[DataFrame]:
            return [
                level.mapInArrow(partial(emit_fn, shard_range), _BLOCKS_SCHEMA)
                for level, emit_fn in levels
            ]

        probabilities, backoffs = _estimate_unigrams(
            counts,
            estimate_discounts(**count_metrics),
            build_contributions(range(0))[-1],
            encoder,
        )
        broadcast_probabilities = spark.sparkContext.broadcast(probabilities)
        for pass_shards in plan_shard_passes(n_shards):
            by_shard = (
                reduce(DataFrame.union, build_contributions(pass_shards))
                .filter("length > 1")
                .groupBy("shard")
            )
            packed = by_shard.applyInArrow(
                lambda table: _pack_shard(table, broadcast_probabilities.value, order),
                _SHARDS_SCHEMA,
            )
            packed.write.parquet(shards_path, mode="append")
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(shards_path)
    shard_stats = shards.drop("block").collect()
    tokens_per_shard = {row.shard: row.n_seen for row in shard_stats}
    return LanguageModel(
        encoder,
        shards.select("shard", "block"),
        [tokens_per_shard.get(shard, 0) for shard in range(n_shards)],
        _quantize_nats(np.log(probabilities)) + backoffs,
        int(backoffs[START]) + sum(row.start_weight for row in shard_stats),
        -round(UNITS_PER_NAT * math.log(n_unknown + 1)),
    )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams seen one to four times."""
    if min(n1, n2, n3, n4) == 0:
        return _DEFAULT_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    estimates = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return estimates if min(estimates) > 0 else _DEFAULT_DISCOUNTS


def assign_shards(grams: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard ID of each n-gram, by hashing its last two tokens."""
    return _hash_partition(grams[:2], n_shards)


def plan_shard_passes(n_shards: int) -> list[range]:
    """Split the shards into contiguous ranges, one per sequential pass."""
    n_passes = min(math.ceil(n_shards / _SHARDS_PER_TURN), _MAX_TURNS)
    return [
        range(*bounds)
        for bounds in pairwise(n_shards * i // n_passes for i in range(n_passes + 1))
    ]


def iter_shard_indices(
    shard_ids: np.ndarray, shard_range: range
) -> Iterator[np.ndarray]:
    """Yield the ascending indices into ``shard_ids`` of each shard in ``shard_range`` that is present."""
    indices = np.flatnonzero(
        (shard_ids >= shard_range.start) & (shard_ids < shard_range.stop)
    )
    indices = indices[np.argsort(shard_ids[indices], kind="stable")]
    return (
        indices[start:stop] for start, stop in pairwise(run_offsets(shard_ids[indices]))
    )


def search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's insertion index in ``sorted_keys`` and a mask of the values that were found."""
    indices = np.searchsorted(sorted_keys, values)
    return indices, (
        sorted_keys.take(indices, mode="clip") == values
        if len(sorted_keys)
        else np.zeros(len(values), bool)
    )


def deduplicate_ngrams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the inverse indices that map the input to them."""
    codes = grams[0].astype(np.int64)
    for tokens in grams[1:] if len(grams) > 1 else grams:
        keys, codes = np.unique(codes << 32 | tokens, return_inverse=True)
    unique_indices = np.empty(len(keys), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return grams.take(unique_indices, axis=1), codes


def pack_ngrams(grams: np.ndarray) -> list[bytes]:
    """Compress sorted n-grams, delta-encoding each one through the first token that differs from the previous n-gram."""
    encoded = []
    is_same_prefix = np.ones(grams.shape[1], bool)
    for tokens in grams:
        deltas = np.diff(tokens, prepend=np.int32(0))
        encoded.append(np.where(is_same_prefix, deltas, tokens))
        is_same_prefix &= deltas == 0
    return pack_columns(*encoded)


def unpack_ngrams(block: list[bytes]) -> np.ndarray:
    """Decode a block produced by ``pack_ngrams``."""
    grams = np.stack(unpack_columns(block, *[np.int32] * len(block)))
    prefix_differs = np.zeros(grams.shape[1], bool)
    for deltas in grams:
        sums = np.cumsum(deltas, dtype=np.int64)
        sums -= np.maximum.accumulate((sums - deltas) * prefix_differs)
        prefix_differs |= deltas != 0
        deltas[:] = sums
    return grams


def _build_vocabulary(texts: DataFrame, order: int) -> tuple[NgramEncoder, int]:
    words = texts.selectExpr(
        f"explode(array_distinct(regexp_extract_all(text, {literal(WORD_PATTERN)}, 0))) AS word"
    )
    vocabulary, metrics = measured(
        words.groupBy(*aliased_columns(word="xxhash64(word)")).agg(
            *aliased_columns(n_docs="count(*)")
        ),
        lambda counts: materialize(counts.filter("n_docs > 1"), "vocabulary"),
        n="count(*)",
    )
    hashes, n_docs = (
        column.to_numpy() for column in vocabulary.toArrow().sort_by("word").columns
    )
    # Frequent words get small token IDs, which compress best.
    tokens = np.empty(len(hashes), np.int32)
    tokens[np.argsort(-n_docs, kind="stable")] = FIRST_WORD_TOKEN + np.arange(
        len(hashes)
    )
    return NgramEncoder(hashes, tokens, order), metrics["n"] - len(hashes)


def _hash_partition(grams: np.ndarray, n_partitions: int) -> np.ndarray:
    hashes = reduce(
        lambda acc, tokens: (acc + tokens.astype(np.uint64)) * GOLDEN_RATIO_64,
        grams,
        np.uint64(0),
    )
    return ((hashes >> 32) * n_partitions >> 32).astype(
        np.min_scalar_type(n_partitions)
    )


def _quantize_nats(nats: np.ndarray) -> np.ndarray:
    return np.rint(UNITS_PER_NAT * nats).astype(np.int64)


def _partition_into_blocks(
    shard_ids: np.ndarray,
    shard_range: range,
    grams: np.ndarray,
    *columns: np.ndarray,
    is_context: bool = False,
) -> list[dict]:
    """Pack sorted n-grams and their value columns into one block per non-empty shard in ``shard_range``."""
    rows = []
    for indices in iter_shard_indices(shard_ids, shard_range):
        block = pack_ngrams(grams.take(indices, axis=1)) + pack_columns(
            *(column[indices] for column in columns)
        )
        rows.append(
            {
                "shard": int(shard_ids[indices[0]]),
                "length": len(grams),
                "is_context": is_context,
                "block": block,
            }
        )
    return rows


def _concat_blocks(blocks: list[list[bytes]], *dtypes: type) -> list[np.ndarray]:
    """Unpack one or more blocks and concatenate their n-grams and value columns."""
    parts = (
        [
            unpack_ngrams(block[: -len(dtypes)]),
            *unpack_columns(block[-len(dtypes) :], *dtypes),
        ]
        for block in blocks
    )
    return [np.concatenate(column, axis=-1) for column in zip(*parts)]


def _counted(grams: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Count n-grams and bucket them by context. Unigrams have no context and are spread evenly by token hash."""
    distinct, codes = deduplicate_ngrams(grams)
    buckets = _hash_partition(distinct[1:] if len(grams) > 1 else distinct, n_buckets)
    return pa.RecordBatch.from_pylist(
        _partition_into_blocks(buckets, range(n_buckets), distinct, np.bincount(codes))
    )


def _count_ngrams(
    ngrams: Broadcast, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        _counted(ngrams.value.of(chunk["text"])[0], n_buckets)
        for chunk in iter_text_chunks(batches, CHUNK_BYTES)
    )


def _count_suffixes(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute continuation counts: a lower-order n-gram counts once per distinct preceding token."""
    return (_counted(grams[:-1], n_buckets) for grams, _ in _unpack_buckets(batches))


def _unpack_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    return (
        _concat_blocks([block.as_py()], np.int64)
        for batch in batches
        for block in batch["block"]
    )


def _aggregate_counts(blocks: DataFrame) -> DataFrame:
    """Merge partial counts into one block per bucket, with its number of n-grams and counts of counts for 1 to 4."""

    def merge_counts(table: pa.Table) -> pa.Table:
        grams, partial_counts = _concat_blocks(table["block"].to_pylist(), np.int64)
        grams, codes = deduplicate_ngrams(grams)
        counts = np.bincount(codes, partial_counts).astype(np.int64)
        counts_of_counts = {
            f"n{k}": [np.count_nonzero(counts == k)] for k in range(1, 5)
        }
        return pa.table(
            {
                "block": [pack_ngrams(grams) + pack_columns(counts)],
                "n": [len(counts)],
                **counts_of_counts,
            }
        )

    return blocks.groupBy("shard").applyInArrow(merge_counts, _COUNTS_SCHEMA)


def _emit_shard_contributions(
    discounts: list[float],
    is_highest_order: bool,
    n_shards: int,
    shard_range: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit each n-gram's count, scaled count and back-off, and each context's log back-off, keyed by their shards.

    Output is limited to ``shard_range``. Single-token contexts belong to no shard and are always emitted.
    """
    for grams, counts in _unpack_buckets(batches):
        (contexts, codes), ngram_discounts = deduplicate_ngrams(grams[1:]), np.take(
            discounts, counts - 1, mode="clip"
        )
        discount_mass = np.bincount(codes, ngram_discounts)
        scaled_counts = (counts - ngram_discounts) / discount_mass[codes]
        backoffs = discount_mass / np.bincount(codes, counts)
        # Nothing backs off to the highest-order n-grams, so their back-offs are unused; zeros compress away.
        ngram_backoffs = np.zeros(len(codes)) if is_highest_order else backoffs[codes]
        columns = (
            counts,
            scaled_counts.astype(np.float32),
            ngram_backoffs.astype(np.float32),
        )
        rows = _partition_into_blocks(
            assign_shards(grams, n_shards), shard_range, grams, *columns
        )
        context_shards = shard_range if len(contexts) > 1 else range(n_shards)
        rows += _partition_into_blocks(
            assign_shards(contexts, n_shards),
            context_shards,
            contexts,
            _quantize_nats(np.log(backoffs)),
            is_context=True,
        )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _estimate_unigrams(
    counts: DataFrame, discounts: list[float], contexts: DataFrame, ngrams: NgramEncoder
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's unigram probability and its log back-off weight as a context."""
    # The empty context backs off to the uniform distribution.
    probabilities = np.full(END + ngrams.n_tokens, 1 / ngrams.n_tokens)
    backoffs = np.zeros(len(probabilities), np.int64)
    if blocks := counts.toArrow()["block"].to_pylist():
        (tokens,), token_counts = _concat_blocks(blocks, np.int64)
        token_discounts = np.take(discounts, token_counts - 1, mode="clip")
        probabilities *= math.fsum(token_discounts) / token_counts.sum()
        probabilities[tokens] += (token_counts - token_discounts) / token_counts.sum()
        (tokens,), weights = _concat_blocks(
            contexts.toArrow()["block"].to_pylist(), np.int64
        )
        backoffs[tokens] = weights
    return probabilities, backoffs


def _compute_shard_weights(
    table: pa.Table, probabilities: np.ndarray, order: int
) -> Iterator[tuple]:
    """Yield a shard's contexts and n-grams by increasing length, with their weights and training token count."""
    for length in range(2, order + 1):
        level = table.filter(pc.field("length") == length)
        if blocks := level.filter(pc.field("is_context"))["block"].to_pylist():
            yield *_concat_blocks(blocks, np.int64), 0
        if blocks := level.filter(~pc.field("is_context"))["block"].to_pylist():
            grams, counts, scaled_counts, backoffs = _concat_blocks(
                blocks, np.int64, np.float32, np.float32
            )
            # The distinct suffixes are exactly this shard's n-grams of the next lower order.
            lower_order_probs = probabilities[
                grams[0] if length == 2 else deduplicate_ngrams(grams[:-1])[1]
            ]
            yield grams, _quantize_nats(np.log1p(scaled_counts / lower_order_probs)), (
                counts.sum() if length == order else 0
            )
            if length < order:
                probabilities = np.empty(len(lower_order_probs))
                probabilities[deduplicate_ngrams(grams)[1]] = backoffs * (
                    lower_order_probs + scaled_counts
                )


def _pack_shard(
    table: pa.Table, token_probabilities: np.ndarray, order: int
) -> pa.Table:
    parts, partial_weights, token_counts = zip(
        *_compute_shard_weights(table, token_probabilities, order)
    )
    grams, codes = deduplicate_ngrams(
        np.hstack([np.pad(part, [(0, order - len(part)), (0, 0)]) for part in parts])
    )
    weights = np.bincount(codes, np.concatenate(partial_weights)).astype(np.int64)
    shard_stats = {
        "n_seen": [sum(token_counts)],
        "start_weight": [weights[grams[0] == START].sum()],
    }
    return pa.table(
        {
            "shard": table["shard"][:1],
            **shard_stats,
            "block": [pack_ngrams(grams) + pack_columns(weights)],
        }
    )
