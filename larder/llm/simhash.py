"""Near-duplicate detection by SimHash (Charikar, 2002) with pigeonring filtering (Qin and Xiao, 2018).

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most d bits,
some segment starts a chain whose first l segments contain at most l*d/m differing bits, for every l.
With m > d that segment is equal in both, so it serves as a bucket key. The rest of the chain prunes
a bucket's candidate pairs before their full Hamming distance is computed.

A bucket that is too large for one task is split recursively: its members can differ only in the
remaining bits, which form a new ring. Buckets are never truncated.
"""

from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from larder.functions.sql import literal, aliased_columns
from larder.llm.arrays import lengths_to_offsets, concat_ranges
from larder.llm.documents import iter_text_chunks, select_valid_documents, split_words
from larder.operators.components import connected_components
from larder.operators.joins import skew_join
from larder.workspace import materialize, materialize_with_metrics

HASH_SEED = 42
_CHUNK_BYTES = 2**20
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)


def compute_simhash_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's doc_id and the 64-bit ``fingerprint`` of its ASCII-lowercased word shingles.

    A bit is set if it is set in the XXH64 of more than half of the shingles, duplicates included; a tie
    gives 0. A text shorter than ``shingle_words`` is one shingle, and one without words has fingerprint 0.
    """
    return select_valid_documents(docs).mapInArrow(
        partial(_fingerprint_batches, shingle_words),
        "doc_id bigint, fingerprint bigint",
    )


def find_simhash_pairs(
    fingerprints: DataFrame,
    max_distance: int = 2,
    n_segments: int | None = None,
    bucket_size: int = 256,
) -> DataFrame:
    """Return all id pairs (a, b) whose fingerprints are within Hamming distance ``max_distance``.

    The input is (doc_id, fingerprint) with distinct fingerprints. The output may contain duplicate
    pairs. ``n_segments`` defaults to ``max_distance + 2``.
    """
    n_segments = n_segments or max_distance + 2
    if not 0 <= max_distance < n_segments:
        raise ValueError("There must be more segments than differing bits")
    # A bucket with only as many free bits as segments must not be split further.
    bucket_size = max(bucket_size, 2**n_segments)
    members, fixed_masks, buckets = (
        fingerprints.selectExpr("doc_id", "fingerprint", "0L AS fixed"),
        {0},
        [],
    )
    bucket_key = ["fixed", "segment", "bits"]
    while fixed_masks:
        ring_entries = ", ".join(
            f"{literal(mask)}, {literal(_build_segment_masks(mask, n_segments))}"
            for mask in sorted(fixed_masks)
        )
        bucketed = members.selectExpr(
            "*", f"explode(map({ring_entries})[fixed]) AS segment"
        )
        bucketed = bucketed.selectExpr("*", "fingerprint & (fixed | segment) AS bits")
        oversized_counts = (
            bucketed.groupBy(bucket_key).count().filter(f"count > {bucket_size}")
        )
        oversized_buckets, metrics = materialize_with_metrics(
            oversized_counts, "large-buckets", masks="collect_set(fixed | segment)"
        )
        if fixed_masks := set(metrics["masks"]):
            bucketed = materialize(
                skew_join(
                    bucketed,
                    oversized_buckets,
                    bucket_key,
                    "left",
                    spread_by="fingerprint",
                ),
                "buckets",
            )
            oversized_rows = bucketed.filter("count IS NOT NULL")
            bucketed = bucketed.filter("count IS NULL")
            members = oversized_rows.selectExpr(
                "doc_id", "fingerprint", "fixed | segment AS fixed"
            ).distinct()
        buckets.append(
            bucketed.groupBy(bucket_key).agg(
                *aliased_columns(members="collect_list(struct(doc_id, fingerprint))")
            )
        )
    candidates = reduce(DataFrame.union, buckets).filter("size(members) > 1")
    return candidates.mapInArrow(
        partial(_emit_matching_pairs, max_distance, n_segments), "a bigint, b bigint"
    )


def simhash_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicates and return each row's doc_id, fingerprint and component_id.

    ``component_id`` is the smallest id in the row's connected component. Texts without words are
    near-duplicates of each other. Duplicate rows are preserved, and rows with the same id but
    different texts keep their own fingerprints.
    """
    fingerprints = materialize(
        compute_simhash_fingerprints(docs, shingle_words), "fingerprints"
    )
    representatives = materialize(
        fingerprints.groupBy("fingerprint").agg(*aliased_columns(doc_id="min(doc_id)")),
        "classes",
    )
    roots = connected_components(
        find_simhash_pairs(representatives, max_distance)
    ).withColumnRenamed("node", "doc_id")
    with_roots = representatives.join(roots, "doc_id", "left")
    components = materialize(
        with_roots.selectExpr("fingerprint", "coalesce(root, doc_id) AS component_id"),
        "components",
    )
    joined = skew_join(
        fingerprints, components, ["fingerprint"], "inner", spread_by="doc_id"
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        words, offsets = split_words(pc.ascii_lower(chunk["text"]))
        n_words = np.diff(offsets)
        n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
        widths = np.repeat(np.minimum(n_words, shingle_words), n_shingles)
        shingle_tokens = words.take(
            concat_ranges(concat_ranges(offsets[:-1], n_shingles), widths)
        )
        shingles = pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(widths), shingle_tokens), " "
        ).cast(pa.binary())
        digests = map(
            xxhash.xxh64_intdigest,
            shingles.to_numpy(zero_copy_only=False),
            repeat(HASH_SEED),
        )
        bit_counts = _count_set_bits(
            np.fromiter(digests, np.uint64, len(shingles)), n_shingles
        )
        bits = np.packbits(
            2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "fingerprint": bits.view("<i8").ravel()}
        )


def _count_set_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count how often each bit is set in each row's hashes, eight bits at a time in blocks of 255 hashes."""
    n_blocks = -(-lengths // 255)
    starts = np.repeat(
        lengths_to_offsets(lengths)[:-1], n_blocks
    ) + 255 * concat_ranges(np.zeros_like(n_blocks), n_blocks)
    lanes = [
        np.add.reduceat(hashes >> np.uint64(bit) & _BYTE_LSB_MASK, starts).view(
            np.uint8
        )
        for bit in range(8)
    ]
    prefix_sums = np.zeros((len(starts) + 1, 64), np.int64)
    np.cumsum(np.stack(lanes, axis=1).reshape(-1, 64), axis=0, out=prefix_sums[1:])
    return np.diff(prefix_sums[lengths_to_offsets(n_blocks)], axis=0)


def _build_segment_masks(fixed_mask: int, n_segments: int) -> list[int]:
    """Split the bits outside ``fixed_mask`` into consecutive segments, returned as signed 64-bit masks."""
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    return [
        int(np.bitwise_or.reduce(1 << segment_bits))
        for segment_bits in np.array_split(free_bits, n_segments)
    ]


def _emit_matching_pairs(
    max_distance: int, n_segments: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @cache
    def build_chain_masks(fixed_mask: int, segment_mask: int) -> np.ndarray:
        ring = _build_segment_masks(fixed_mask, n_segments)
        return np.bitwise_or.accumulate(np.roll(ring, -ring.index(segment_mask)))

    for batch in filter(len, batches):
        doc_ids, fingerprints = (
            column.to_numpy() for column in batch["members"].flatten().flatten()
        )
        sizes = batch["members"].value_lengths().to_numpy()
        chain_masks = np.repeat(
            list(
                map(
                    build_chain_masks,
                    batch["fixed"].to_pylist(),
                    batch["segment"].to_pylist(),
                )
            ),
            sizes,
            axis=0,
        )
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        left = np.arange(len(doc_ids))
        for step in range(1, sizes.max()):
            left = left[left + step < bucket_ends[left]]
            candidates = left
            diff_bits = fingerprints[left] ^ fingerprints[left + step]
            # The longest chain covers every segment, so the last iteration checks the full Hamming distance.
            for length in range(2, n_segments + 1):
                distances = np.bitwise_count(
                    (diff_bits & chain_masks[candidates, length - 1]).view(np.uint64)
                )
                within_threshold = distances <= length * max_distance // n_segments
                candidates = candidates[within_threshold]
                diff_bits = diff_bits[within_threshold]
            if len(candidates):
                yield pa.record_batch(
                    {"a": doc_ids[candidates], "b": doc_ids[candidates + step]}
                )
