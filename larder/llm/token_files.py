"""Store token ids in grammar-compressed files that support random access.

An output directory contains two Parquet tables. ``shards`` stores the token ids in ascending ``doc_id``
order, about a million per row, each row with its own Re-Pair grammar in little-endian binary columns.
``parts`` stores the offset of each partition's shards in the global token stream.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from larder.functions.sql import aliased_columns
from larder.llm.arrays import lengths_to_offsets, iter_row_ranges
from larder.llm.documents import (
    to_binary_array,
    iter_text_chunks,
    select_valid_documents,
)
from larder.llm.grammar import Grammar, build_re_pair_grammar
from larder.llm.text_encoder import TextEncoder
from larder.operators.joins import broadcast_if_small
from larder.operators.partitioning import estimate_task_count
from larder.sources.files import join_path

_CHUNK_BYTES = 12 * 2**20
# Partition size, as a multiple of the text that a regular task reads.
_PART_TASKS = 4
# Keep files small because a reader loads a whole file into memory.
_SHARDS_PER_FILE = 8
_SHARD_SCHEMA = (
    "part bigint, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "symbol_bytes bigint, alphabet binary, rules binary, lengths binary, sequence binary"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 2**20,
) -> None:
    """Tokenize every text, append ``end_id`` and write the ids to ``folder``, which must not contain token files yet.

    An empty text is encoded as just ``end_id``. Rows with the same doc_id are all written, ordered by text.
    Documents are never split across shards.
    """
    valid_docs = select_valid_documents(docs)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    # Larger partitions see fewer uncached words per byte. A multiple of the core count keeps all cores busy.
    n_partitions = n_cores * math.ceil(
        estimate_task_count(valid_docs) / _PART_TASKS / n_cores
    )
    sorted_docs = valid_docs.repartitionByRange(
        n_partitions, "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    compress = partial(
        _compress_shards,
        Tokenizer.from_file(tokenizer_file).to_str(),
        end_id,
        shard_tokens,
    )
    shards = sorted_docs.selectExpr("*", "spark_partition_id() AS part").mapInArrow(
        compress, _SHARD_SCHEMA
    )
    writer = shards.write.option("parquet.enable.dictionary", False).option(
        "maxRecordsPerFile", _SHARDS_PER_FILE
    )
    writer.parquet(join_path(folder, "shards"), compression="none")
    part_sizes = (
        _read_shards(docs.sparkSession, folder)
        .groupBy("part")
        .agg(*aliased_columns(n_tokens="sum(n_tokens)"))
    )
    part_offsets = part_sizes.selectExpr(
        "part", "sum(n_tokens) OVER (ORDER BY part) - n_tokens AS part_start"
    )
    part_offsets.write.parquet(join_path(folder, "parts"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's doc_id, ``start`` offset in the stream, n_tokens, and ``ids`` as little-endian 32-bit integers."""
    shards = _read_shards_with_start(spark, folder)
    return shards.mapInArrow(
        _decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at positions [``start``, ``stop``), as one (start, ids) row per overlapping shard."""
    boundary_exprs = (
        f"max(IF(part_start <= {position}, part, 0))" for position in (start, stop)
    )
    first_part, last_part = (
        _read_part_offsets(spark, folder).selectExpr(*boundary_exprs).first()
    )
    shard_ranges = (
        _read_shards_with_start(spark, folder)
        .filter(f"part BETWEEN {first_part or 0} AND {last_part or 0}")
        .selectExpr(
            "*",
            f"greatest({start} - start, 0) AS first",
            f"least({stop} - start, n_tokens) AS stop",
        )
    )
    return shard_ranges.filter("first < stop").mapInArrow(
        _decode_ranges, "start bigint, ids array<bigint>"
    )


def _compress_shards(
    tokenizer_json: str,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(tokenizer_json)
    tokens_written = 0
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        id_lists, codes, offsets = encoder.encode(chunk["text"])
        n_ids = np.append(id_lists.value_lengths().to_numpy()[codes], np.int32(0))
        doc_lengths = np.add.reduceat(n_ids, offsets[:-1], dtype=np.int32) * (
            np.diff(offsets) > 0
        ) + np.int64(1)
        for start, stop in iter_row_ranges(
            lengths_to_offsets(doc_lengths), shard_tokens
        ):
            lengths = doc_lengths[start:stop]
            ids = (
                id_lists.take(codes[offsets[start] : offsets[stop]])
                .flatten()
                .to_numpy()
            )
            ids = np.insert(ids, np.cumsum(lengths - 1), end_id)
            grammar = build_re_pair_grammar(ids)
            row = {
                "part": chunk["part"][0].as_py(),
                "offset": tokens_written,
                "n_tokens": len(ids),
                "doc_ids": chunk["doc_id"].to_numpy()[start:stop],
                "doc_lengths": lengths,
                "symbol_bytes": grammar.sequence.itemsize,
            }
            yield pa.RecordBatch.from_pylist(
                [
                    row
                    | {
                        name: array.tobytes()
                        for name, array in grammar._asdict().items()
                    }
                ]
            )
            tokens_written += len(ids)


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(join_path(folder, "shards"))


def _read_part_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("part bigint, part_start bigint").parquet(
        join_path(folder, "parts")
    )


def _read_shards_with_start(spark: SparkSession, folder: str) -> DataFrame:
    shards = _read_shards(spark, folder).join(
        broadcast_if_small(_read_part_offsets(spark, folder)), "part"
    )
    return shards.selectExpr("*", "part_start + offset AS start")


def _iter_shard_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (row,) = batch.slice(row_index, 1).to_pylist()
            symbol_dtype = f"<u{row['symbol_bytes']}"
            dtypes = Grammar(
                alphabet="<u4",
                rules=(symbol_dtype, 2),
                lengths="<u4",
                sequence=symbol_dtype,
            )
            yield row, Grammar(
                *(
                    np.frombuffer(row[name], dtype)
                    for name, dtype in dtypes._asdict().items()
                )
            )


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, grammar in _iter_shard_grammars(batches):
        offsets = lengths_to_offsets(row["doc_lengths"])
        ids = to_binary_array(grammar.decode(0, row["n_tokens"]), 4 * offsets)
        columns = {
            "doc_id": row["doc_ids"],
            "start": row["start"] + offsets[:-1],
            "n_tokens": row["doc_lengths"],
        }
        yield pa.record_batch(columns | {"ids": ids})


def _decode_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, grammar in _iter_shard_grammars(batches):
        ids = grammar.decode(row["first"], row["stop"]).astype(np.int64)
        yield pa.record_batch({"start": [row["start"] + row["first"]], "ids": [ids]})
