"""Quality filtering by perplexity, using a sharded language model that need not fit on one machine.

Each task counts the n-grams in its documents and shuffles the packed counts to the model's shards,
where they are joined with the weights. The per-document sums are shuffled back in packed form too.
Each shard is replicated in proportion to its traffic, so a very frequent bigram does not cause skew.
Large models are processed in several passes over the shards to limit the shuffle data on disk.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from larder.functions.sql import literal, aliased_columns
from larder.llm.arrays import (
    offsets_to_row_indices,
    pack_columns,
    row_sums,
    run_offsets,
    unpack_columns,
)
from larder.llm.documents import iter_text_chunks, select_valid_documents
from larder.llm.kneser_ney import (
    CHUNK_BYTES,
    UNITS_PER_NAT,
    LanguageModel,
    iter_shard_indices,
    deduplicate_ngrams,
    search_sorted,
    pack_ngrams,
    assign_shards,
    plan_shard_passes,
    unpack_ngrams,
)
from larder.operators.joins import skew_join
from larder.operators.partitioning import estimate_task_count
from larder.operators.quantiles import compute_exact_quantiles
from larder.workspace import freeing_shuffles, materialize, materialize_in_batches

# Block content types. Within a partition, a shard's weights sort before the counts that join to them.
_WEIGHTS, _COUNTS, _TOTALS = range(3)
_BLOCKS_SCHEMA = "shard bigint, n_servers bigint, content bigint, block array<binary>"
_AGGREGATION_BATCH_SIZE = 256


def compute_document_perplexity(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return lang, n_tokens (words plus the end token) and per-token perplexity for each ``doc_id``.

    An empty text is scored on its end token alone. Rows that share an id are scored as one document
    with the minimum ``lang``, so exact duplicates only affect ``n_tokens``.
    """
    texts = select_valid_documents(docs)
    n_tasks = estimate_task_count(texts)
    tokens_per_replica = max(sum(model.traffic), 1) / n_tasks
    replica_counts = [
        max(1, round(n_tokens / tokens_per_replica)) for n_tokens in model.traffic
    ]

    replica_count_expr = f"{literal(replica_counts)}[int(shard)] AS n_servers"
    weight_blocks = model.shards.selectExpr(
        "shard", replica_count_expr, f"{_WEIGHTS}L AS content", "block"
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        model._replace(shards=None)
    )

    def compute_partial_sums(shard_range: range) -> DataFrame:
        count_blocks = texts.mapInArrow(
            partial(_emit_count_blocks, broadcast_model, replica_counts, shard_range),
            _BLOCKS_SCHEMA,
        )
        return (
            weight_blocks.filter(
                f"shard >= {shard_range.start} AND shard < {shard_range.stop}"
            )
            .selectExpr(
                "*", "-1 AS origin", "explode(sequence(0, n_servers - 1)) AS server"
            )
            .unionByName(
                count_blocks.selectExpr(
                    "*",
                    "spark_partition_id() AS origin",
                    "origin % n_servers AS server",
                )
            )
            .repartition(
                math.ceil(4 * n_tasks * len(shard_range) / len(replica_counts)),
                "shard",
                "server",
            )
            .sortWithinPartitions("shard", "server", "content")
            .mapInArrow(
                partial(_join_counts, model.ngrams.order),
                "origin bigint, block array<binary>",
            )
            .repartition(n_tasks, "origin")
            .mapInArrow(
                _aggregate_scores, "doc_id bigint, n_tokens bigint, weight bigint"
            )
        )

    partial_sums = [
        compute_partial_sums(shard_range)
        for shard_range in plan_shard_passes(len(replica_counts))
    ]
    sums = (
        materialize_in_batches(partial_sums, "weights")
        if len(partial_sums) > 1
        else partial_sums[0]
    )
    languages = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "string(lang) AS lang"
    )
    perplexity_expr = f"exp(-sum(weight) / sum(n_tokens) / {UNITS_PER_NAT})"
    aggregations = aliased_columns(
        lang="min(lang)", n_tokens="sum(n_tokens)", perplexity=perplexity_expr
    )
    return (
        sums.unionByName(languages, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*aggregations)
    )


def apply_perplexity_filter(
    docs: DataFrame,
    model: LanguageModel,
    quantile: float = 0.7,
    tolerance: float = 6.0,
    chance_nats: float = 8.0,
) -> DataFrame:
    """Return the output of ``compute_document_perplexity`` with ``threshold`` and ``kept`` columns added.

    The threshold is ``tolerance`` times the exact ``quantile`` of the language's perplexities, so
    nothing is dropped from a clean corpus. Perplexities are deduplicated first, since a large group of
    duplicates would otherwise determine the quantile. Short texts have higher variance, so the log
    threshold is raised by ``chance_nats / sqrt(n_tokens)``. The threshold is inclusive, and a null
    language is treated as its own group.
    """
    with freeing_shuffles(docs.sparkSession):
        scores = materialize(compute_document_perplexity(docs, model), "perplexity")
    distinct_scores = scores.groupBy("lang", *aliased_columns(value="perplexity")).agg(
        *aliased_columns(doc_id="min(doc_id)")
    )
    quantiles = compute_exact_quantiles(
        materialize(distinct_scores, "distinct-scores"),
        ["lang"],
        "doc_id",
        usual=quantile,
    )
    join_key_expr = "struct(lang) AS language"
    baselines = materialize(quantiles.selectExpr(join_key_expr, "usual"), "languages")
    threshold_expr = f"{tolerance}D * usual * exp({chance_nats}D / sqrt(n_tokens))"
    joined = skew_join(
        scores.selectExpr("*", join_key_expr),
        baselines,
        ["language"],
        "inner",
        spread_by="doc_id",
    )
    return joined.selectExpr(
        *scores.columns,
        f"{threshold_expr} AS threshold",
        f"perplexity <= {threshold_expr} AS kept",
    )


def _emit_count_blocks(
    broadcast_model: Broadcast,
    replica_counts: list[int],
    shard_range: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        if shard_blocks := list(
            _build_shard_blocks(
                broadcast_model.value, len(replica_counts), shard_range, chunk
            )
        ):
            shards, blocks = zip(*shard_blocks)
            n_replicas = [
                sum(replica_counts) if shard < 0 else replica_counts[shard]
                for shard in shards
            ]
            content_types = [_TOTALS if shard < 0 else _COUNTS for shard in shards]
            yield pa.record_batch(
                {
                    "shard": shards,
                    "n_servers": n_replicas,
                    "content": content_types,
                    "block": blocks,
                }
            )


def _build_shard_blocks(
    model: LanguageModel, n_shards: int, shard_range: range, docs: pa.RecordBatch
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield packed n-gram counts for each shard in range. The first pass also yields per-document unigram totals."""
    doc_ids = docs["doc_id"].to_numpy()
    ngrams, offsets, n_unknown = model.ngrams.of(docs["text"])
    if 0 in shard_range:
        unigram_sums = row_sums(model.token_weights[ngrams[0]], offsets)
        yield -1, pack_columns(
            doc_ids,
            np.diff(offsets),
            unigram_sums + model.start_weight + model.unknown_weight * n_unknown,
        )

    shards = assign_shards(ngrams, n_shards)
    doc_indices = offsets_to_row_indices(offsets)
    for indices in iter_shard_indices(shards, shard_range):
        distinct_ngrams, codes = deduplicate_ngrams(ngrams.take(indices, axis=1))
        pair_keys, counts = np.unique(
            codes * len(doc_ids) + doc_indices[indices], return_counts=True
        )
        codes, rows = np.divmod(pair_keys, len(doc_ids))
        block = pack_ngrams(distinct_ngrams) + pack_columns(
            np.bincount(codes), doc_ids[rows], counts.astype(np.uint32)
        )
        yield int(shards[indices[0]]), block


def _join_counts(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Join n-gram counts with their shard's weights and yield packed per-document sums.

    A shard with no weights reuses an earlier shard's trie. This is safe because none of its n-grams can match.
    """
    trie_levels = []
    for batch in batches:
        for content_type, origin, value in zip(
            batch["content"].to_pylist(), batch["origin"].to_pylist(), batch["block"]
        ):
            block = value.as_py()
            if content_type == _WEIGHTS:
                trie_levels = list(
                    _build_trie(
                        unpack_ngrams(block[:order]),
                        *unpack_columns(block[order:], np.int64),
                    )
                )
                continue
            if content_type == _COUNTS:
                n_docs, doc_ids, counts = unpack_columns(
                    block[order:], np.int64, np.int64, np.uint32
                )
                ngram_weights = _sum_suffix_weights(
                    trie_levels, unpack_ngrams(block[:order])
                )
                doc_ids, sums = _sum_by_document(
                    doc_ids, np.repeat(ngram_weights, n_docs) * counts
                )
                block = pack_columns(doc_ids, np.zeros_like(sums), sums)
            yield pa.record_batch({"origin": [origin], "block": [block]})


def _build_trie(
    ngrams: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted keys and weights for each n-gram length from 2. A key packs a suffix's index with the preceding token."""
    node_indices = ngrams[0].astype(np.int64)
    lengths = np.count_nonzero(ngrams, axis=0)
    for length, tokens in enumerate(ngrams[1:], 2):
        offsets = run_offsets(keys := node_indices << 32 | tokens)
        node_indices = offsets_to_row_indices(offsets)
        run_starts = offsets[:-1]
        yield keys[run_starts], weights[run_starts] * (lengths[run_starts] == length)


def _sum_suffix_weights(
    trie_levels: list[tuple[np.ndarray, np.ndarray]], ngrams: np.ndarray
) -> np.ndarray:
    """Sum the weights of each n-gram and its suffixes in a trie from ``_build_trie``."""
    node_indices = ngrams[0].astype(np.int64)
    weight_sums = np.zeros(ngrams.shape[1], np.int64)
    rows = np.arange(len(weight_sums))
    for (keys, weights), tokens in zip(trie_levels, ngrams[1:]):
        node_indices, is_match = search_sorted(keys, node_indices << 32 | tokens[rows])
        node_indices = node_indices[is_match]
        rows = rows[is_match]
        weight_sums[rows] += weights[node_indices]
    return weight_sums


def _aggregate_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partial_sums = (
        unpack_columns(block.as_py(), *[np.int64] * 3)
        for batch in batches
        for block in batch["block"]
    )
    totals = np.zeros((3, 0), np.int64)
    while pending_sums := list(islice(partial_sums, _AGGREGATION_BATCH_SIZE)):
        totals = _sum_by_document(*np.concatenate([totals, *pending_sums], axis=1))
    yield pa.record_batch(list(totals), ["doc_id", "n_tokens", "weight"])


def _sum_by_document(doc_ids: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Group by document id and return the distinct ids followed by each column's sums."""
    encoded_ids = pa.array(doc_ids).dictionary_encode()
    sums = np.zeros((len(columns), len(encoded_ids.dictionary)), np.int64)
    for total, column in zip(sums, columns):
        np.add.at(total, encoded_ids.indices.to_numpy(), column)
    return [encoded_ids.dictionary.to_numpy(), *sums]
