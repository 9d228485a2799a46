"""Helpers for handling documents as Spark DataFrames and, within tasks, as byte buffers and word arrays."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from larder.functions.sql import aliased_columns
from larder.llm.arrays import iter_row_ranges
from larder.operators.partitioning import get_conf_bytes, ensure_scan_parallelism

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Maximum number of 64-bit rows in the ID Bloom filter, regardless of how many IDs it holds.
_BLOOM_FILTER_ROWS = 2**18
_BATCH_LIMITS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 * 2**20,
    "spark.sql.parquet.columnarReaderBatchSize": 256,
}


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[codes[offsets[i] : offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def select_valid_documents(docs_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols`` from rows with a non-null ID.

    Null text becomes an empty string, and invalid UTF-8 bytes become replacement characters.
    """
    valid_df = docs_df.filter("doc_id IS NOT NULL")
    text_expr = "make_valid_utf8(coalesce(text, '')) AS text"
    return ensure_scan_parallelism(
        valid_df.selectExpr("bigint(doc_id) AS doc_id", text_expr, *extra_cols),
        "doc_id",
    )


def split_by_candidate_ids(
    docs_df: DataFrame, ids_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose ``doc_id`` may be in ``ids_df`` and those whose ID definitely is not.

    The split does not shuffle the documents, so joining only the candidates avoids shuffling most of the text.
    It uses a fixed-size Bloom filter, whose false positive rate rises once there are many millions of IDs.
    """
    slot = f"pmod(xxhash64(bigint(doc_id)), {_BLOOM_FILTER_ROWS})"
    bitmask = "shiftleft(1L, hash(bigint(doc_id)) & 63)"
    bloom_df = ids_df.groupBy(*aliased_columns(_filter_slot=slot)).agg(
        *aliased_columns(_filter_bits=f"bit_or({bitmask})")
    )
    might_contain = (expr(slot) == bloom_df["_filter_slot"]) & (
        expr(bitmask).bitwiseAND(bloom_df["_filter_bits"]) != 0
    )
    return docs_df.join(broadcast(bloom_df), might_contain, "semi"), docs_df.join(
        broadcast(bloom_df), might_contain, "anti"
    )


def semi_join_on_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Semi join on ``doc_id`` with a Bloom prefilter. Intended for IDs that match a minority of the documents."""
    candidates_df, _ = split_by_candidate_ids(docs_df, ids_df)
    return candidates_df.join(ids_df.select("doc_id"), "doc_id", "semi")


def configure_small_batches(spark: SparkSession) -> None:
    """Cap the Parquet reader and Arrow batch sizes for the rest of the session to suit full-text rows.

    Spark's default batches have thousands of rows, which is tens of MB of text. An executor and its Python
    workers hold several copies of each batch and retain that memory afterwards.
    """
    for name, limit in _BATCH_LIMITS.items():
        if get_conf_bytes(spark, name) > limit:
            spark.conf.set(name, limit)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole documents with about ``chunk_bytes`` of text each, to bound a task's memory usage."""
    for batch in batches:
        for start, stop in iter_row_ranges(
            to_utf8_buffers(batch["text"])[1], chunk_bytes
        ):
            yield batch.slice(start, stop - start)
        # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
    _trim_heap()


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer and offsets of a string array, which must not contain nulls."""
    _, offsets, data = (binary_array := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets; the inverse of ``to_utf8_buffers``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of the words in order and each text's offsets into it."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    if is_word.all():
        return tokens, offsets
    return tokens.filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def dictionary_encode_words(texts: pa.Array) -> EncodedWords:
    """Split texts with ``split_words`` and dictionary-encode the result, storing each distinct word once."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def _trim_heap() -> None:
    """Release memory freed by NumPy back to the OS, since glibc otherwise retains it for reuse."""
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
