"""Cross-document substring deduplication using a depth-limited radix sort of all suffixes.

Suffixes are sorted on their first ``min_bytes`` bytes only, most significant digit first, so the
groups that remain tied are exactly the repeated windows. The initial passes are shuffles: each
splits every bucket into at most ``fan_out`` smaller ones, until a bucket fits in a single task.
That task runs the remaining passes. Every pass deduplicates locally first, so even a passage that
appears in a third of all documents is shuffled only once per chunk.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.functions.sql import aliased_columns
from larder.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_columns,
    concat_ranges,
    row_sums,
    run_offsets,
    unpack_columns,
)
from larder.llm.documents import (
    to_binary_array,
    iter_text_chunks,
    select_valid_documents,
    to_utf8_buffers,
)
from larder.llm.window_sort import Spans, Stretches, WindowSpec, by_anchor
from larder.operators.partitioning import estimate_task_count
from larder.workspace import freeing_shuffles, materialize, measured

MAX_SKEWED_ANCHORS = 2**20
# Measured in sampled stretches. An anchor with this many would fill about half a bucket.
_SKEW_THRESHOLD = 64
_TEXT_CHUNK_BYTES = 2**16
_STRETCH_CHUNK_BYTES = 2**25
# Sentinel bucket for blocks that contain resolved duplicate spans instead of stretches.
_RESOLVED_BUCKET = -1
_BLOCKS_SCHEMA = "bucket bigint, block array<binary>"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: int, stop: int>>, kept binary"


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 50, bucket_bytes: int = 2**22, fan_out: int = 512
) -> DataFrame:
    """Return byte ranges (doc_id, start, stop) covering every window that also occurs in a document with a smaller id.

    Ranges may overlap. ``bucket_bytes`` is the approximate number of suffixes a task sorts at a time.
    """
    if min_bytes < 1 or fan_out < 2:
        raise ValueError("min_bytes must be 1 or more, and fan_out 2 or more")
    texts = select_valid_documents(docs)
    sample_predicate = f"pmod(xxhash64(doc_id, 1), {bucket_bytes // (_SKEW_THRESHOLD * min_bytes) + 1}) = 0"
    sample, metrics = measured(
        texts,
        lambda df: materialize(df.filter(sample_predicate), "sample"),
        n_bytes="coalesce(sum(octet_length(text)), 0)",
    )
    windows = _build_balanced_windows(sample, min_bytes)
    # A pass with stride s assigns anchor a to bucket a // s.
    strides = [
        -(-(2**32) // (metrics["n_bytes"] // bucket_bytes + estimate_task_count(texts)))
    ]
    while strides[0] * fan_out < 2**32:
        strides.insert(0, strides[0] * fan_out)

    # The stretches are about four times the size of the input text.
    n_tasks = 4 * estimate_task_count(texts)

    def repartition_by_bucket(blocks: DataFrame, stride: int) -> DataFrame:
        """Repartition by bucket, with one salt value for each final bucket it will be split into."""
        salt_expr = f"spark_partition_id() % IF(bucket = {_RESOLVED_BUCKET}, {n_tasks}, {stride // strides[-1]}) AS share"
        return (
            blocks.selectExpr("*", salt_expr)
            .repartition(n_tasks, "bucket", "share")
            .drop("share")
        )

    # Sorting keeps task retries deterministic: they build the same chunks and resolve the same duplicates.
    blocks = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        partial(_run_first_pass, windows, strides[0]), _BLOCKS_SCHEMA
    )
    for stride, next_stride in pairwise(strides):
        sorted_blocks = repartition_by_bucket(blocks, stride).sortWithinPartitions(
            "bucket", "block"
        )
        blocks = sorted_blocks.mapInArrow(
            partial(_run_intermediate_pass, windows, next_stride), _BLOCKS_SCHEMA
        )
    sorted_blocks = repartition_by_bucket(blocks, strides[-1]).sortWithinPartitions(
        "bucket"
    )
    return sorted_blocks.mapInArrow(
        partial(_run_final_passes, windows), "doc_id bigint, start int, stop int"
    )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, **layout: int
) -> DataFrame:
    """Return doc_id, n_bytes, the maximal removed ``spans`` and the ``kept`` UTF-8 bytes for each row.

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs in an input document
    with a smaller id. Repeats within a single document and shorter matches are preserved. A span
    boundary may split a multi-byte character, so ``kept`` is binary. Rows that share an id are treated
    as copies of one document: each is returned, with the spans found in any of them removed.
    ``layout`` is forwarded to ``find_repeated_spans``.
    """
    grouped_spans = (
        find_repeated_spans(docs, min_bytes, **layout)
        .repartition("doc_id")
        .groupBy("doc_id")
    )
    with freeing_shuffles(docs.sparkSession):
        spans_by_doc = materialize(
            grouped_spans.agg(
                *aliased_columns(
                    spans="collect_list(shiftleft(bigint(start), 32) | stop)"
                )
            ),
            "cuts",
        )
    return (
        select_valid_documents(docs)
        .join(spans_by_doc, "doc_id", "left")
        .mapInArrow(_remove_spans, _RESULT_SCHEMA)
    )


def _build_balanced_windows(sample: DataFrame, width: int) -> WindowSpec:
    """Build a window spec that accounts for skewed anchors. The sample only affects load balancing, never the result."""
    windows = WindowSpec(width)
    for _ in windows.anchor_lengths[1:]:
        counts = (
            sample.mapInArrow(
                partial(_emit_unresolved_anchors, windows), "anchor bigint"
            )
            .groupBy("anchor")
            .count()
        )
        top_anchors = (
            counts.filter(f"count >= {_SKEW_THRESHOLD}")
            .orderBy("count", ascending=False)
            .limit(MAX_SKEWED_ANCHORS)
        )
        if not len(skewed_anchors := top_anchors.toArrow()["anchor"]):
            break
        windows = WindowSpec(
            width,
            (*windows.crowded, np.sort(skewed_anchors.to_numpy()).astype(np.uint32)),
        )
    return windows


def _emit_unresolved_anchors(
    windows: WindowSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for stretches in _coalesce_chunks(
        map(windows.stretches, iter_text_chunks(batches, _TEXT_CHUNK_BYTES))
    ):
        unresolved, _ = windows.without_copies(stretches)
        anchor_doc_pairs = np.unique(
            np.column_stack([unresolved.anchor, unresolved.doc_id]), axis=0
        )
        yield pa.record_batch({"anchor": anchor_doc_pairs[:, 0]})


def _run_first_pass(
    windows: WindowSpec, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _partition_into_buckets(
        windows,
        stride,
        map(windows.stretches, iter_text_chunks(batches, _TEXT_CHUNK_BYTES)),
    )


def _run_intermediate_pass(
    windows: WindowSpec, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bucket, blocks in _group_by_bucket(batches):
        if bucket == _RESOLVED_BUCKET:
            yield from (
                pa.record_batch({"bucket": [bucket], "block": [block]})
                for block in blocks
            )
        else:
            yield from _partition_into_buckets(
                windows, stride, map(windows.unpacked, blocks)
            )


def _run_final_passes(
    windows: WindowSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bucket, blocks in _group_by_bucket(batches):
        if bucket == _RESOLVED_BUCKET:
            span_batches = (
                Spans(*unpack_columns(block, np.int64, np.int32, np.int32))
                for block in blocks
            )
        else:
            span_batches = _sort_bucket(windows, map(windows.unpacked, blocks))
        yield from (pa.record_batch(spans.merged()._asdict()) for spans in span_batches)


def _sort_bucket(windows: WindowSpec, chunks: Iterable[Stretches]) -> Iterator[Spans]:
    unresolved = None
    for stretches in _coalesce_chunks(chunks):
        unresolved, duplicate_spans = windows.without_copies(
            by_anchor([unresolved, stretches]) if unresolved else stretches
        )
        yield duplicate_spans
    yield from windows.repeats(unresolved)


def _partition_into_buckets(
    windows: WindowSpec, stride: int, chunks: Iterable[Stretches]
) -> Iterator[pa.RecordBatch]:
    for stretches, duplicate_spans in map(
        windows.without_copies, _coalesce_chunks(chunks)
    ):
        buckets = stretches.anchor.astype(np.int64) // stride
        offsets = run_offsets(buckets)
        blocks = [
            windows.packed(stretches.take(slice(start, stop)))
            for start, stop in pairwise(offsets)
        ]
        blocks.append(pack_columns(*duplicate_spans.merged()))
        yield pa.record_batch(
            {"bucket": [*buckets[offsets[:-1]], _RESOLVED_BUCKET], "block": blocks}
        )


def _coalesce_chunks(chunks: Iterable[Stretches]) -> Iterator[Stretches]:
    """Combine stretches into chunks of bounded size, each sorted by anchor."""
    chunks = iter(chunks)

    def fill_buffer() -> list[Stretches]:
        buffer, n_bytes = [], 0
        while n_bytes < _STRETCH_CHUNK_BYTES and (chunk := next(chunks, None)):
            buffer.append(chunk)
            n_bytes += chunk.text.nbytes
        return buffer

    return map(by_anchor, iter(fill_buffer, []))


def _group_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[list[bytes]]]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), batch["block"])
    )
    return (
        (bucket, (block.as_py() for _, block in group))
        for bucket, group in groupby(rows, itemgetter(0))
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, 2**21):
        data, offsets = to_utf8_buffers(chunk["text"])
        packed_spans = chunk["spans"].flatten().to_numpy()
        rows = offsets_to_row_indices(
            lengths_to_offsets(chunk["spans"].value_lengths().fill_null(0).to_numpy())
        )
        rows, starts, stops = Spans(
            rows, packed_spans >> 32, packed_spans & 0xFFFFFFFF
        ).merged()
        stops = np.minimum(stops, np.diff(offsets)[rows]).astype(np.int32)
        rows, starts, stops = (
            column[starts < stops] for column in (rows, starts, stops)
        )
        keep_mask = np.ones(len(data), bool)
        keep_mask[concat_ranges(offsets[rows] + starts, stops - starts)] = False
        span_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(chunk)))
        spans = pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        )
        kept_bytes = to_binary_array(
            data[keep_mask],
            lengths_to_offsets(
                np.diff(offsets) - row_sums(stops - starts, span_offsets)
            ),
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": spans,
                "kept": kept_bytes,
            }
        )
