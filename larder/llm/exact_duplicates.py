"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into runs. In each round, nodes whose ids differ in one digit
exchange runs, and each keeps the digests that match its own id in that digit. This forms parallel
binomial trees, one per digest range, so no single root processes the whole corpus. Each merge
leaves one entry per text, so a node receives a text at most once per run, however many duplicates it has.

Each merge verifies digest matches against a second hash and the text length. Finally, the texts of
all duplicates are compared byte by byte, so a hash collision cannot cause a document to be dropped.
"""

from collections.abc import Callable
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm.arrays import run_offsets
from larder.llm.documents import (
    to_binary_array,
    select_valid_documents,
    split_by_candidate_ids,
    to_utf8_buffers,
)
from larder.operators.joins import skew_join
from larder.workspace import materialize, materialize_with_metrics

# Runs are sorted by digest. "witness" holds an independent hash and the text length, used to detect collisions.
ENTRY_DTYPE = np.dtype(
    [("digest", "S32"), ("witness", "i8", 2), ("doc_id", "i8"), ("n_rows", "i8")]
)
_DIGEST = "unhex(sha2(text, 256)) AS digest"
_CHECK = "xxhash64(text) AS check"
_RUNS_SCHEMA = "node bigint, run binary"
_GROUPS_SCHEMA = "digest binary, keep_id bigint, group_size bigint"


def exact_duplicates(
    docs_df: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 4,
    rows_per_node: int = 500_000,
) -> DataFrame:
    """Find exact duplicates and return doc_id, keep_id, group_size, kept and text_sha256 for each row.

    ``keep_id`` is the id retained from each group of identical texts. Null and empty texts are treated
    as equal. Repeated input rows are each counted and returned, and ``kept`` is true for every row with
    the retained id. Nodes exchange runs in groups of ``fan_in``, for as many rounds as needed to limit
    each node to about ``rows_per_node`` rows. A digest collision fails the job instead of merging
    different texts.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in 2 or more")
    texts_df = select_valid_documents(docs_df)
    hashed_df = texts_df.selectExpr(
        "doc_id", _DIGEST, _CHECK, "bigint(octet_length(text)) AS n_bytes"
    )
    digests_df, metrics = materialize_with_metrics(
        hashed_df, "digests", n_rows="count(*)"
    )
    n_nodes = max(
        metrics["n_rows"] / rows_per_node,
        docs_df.sparkSession.sparkContext.defaultParallelism,
    )
    strides = [1]
    while strides[-1] * fan_in < n_nodes:
        strides.append(strides[-1] * fan_in)

    # Merges retain the smallest id, so reverse the id order with a bitwise NOT to keep the largest.
    invert_op = "~" if keep == "largest" else ""
    leaves_df = digests_df.selectExpr(
        "digest", "check", "n_bytes", f"{invert_op}doc_id AS doc_id"
    )
    runs_df = leaves_df.selectExpr(
        "*", f"pmod(xxhash64(doc_id), {strides[-1] * fan_in}) AS node"
    )
    runs_df = runs_df.groupBy("node").applyInArrow(
        _make_exchange_round(_build_sorted_run, 1, fan_in), _RUNS_SCHEMA
    )
    for stride in strides[1:]:
        runs_df = runs_df.groupBy("node").applyInArrow(
            _make_exchange_round(_merge_serialized_runs, stride, fan_in), _RUNS_SCHEMA
        )
    groups_df = materialize(
        runs_df.groupBy("node").applyInArrow(_get_duplicate_groups, _GROUPS_SCHEMA),
        "copies",
    )
    _check_hash_collisions(
        texts_df,
        skew_join(digests_df, groups_df, ["digest"], "semi", spread_by="doc_id"),
    )

    keep_id = f"coalesce({invert_op}keep_id, doc_id)"
    return skew_join(
        digests_df.select("doc_id", "digest"),
        groups_df,
        ["digest"],
        "left",
        spread_by="doc_id",
    ).selectExpr(
        "doc_id",
        f"{keep_id} AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        f"doc_id = {keep_id} AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Merge runs into one sorted run with the smallest id and total row count for each digest."""
    entries = np.concatenate(runs)
    # The stable sort detects presorted runs and merges them instead of sorting from scratch.
    entries = entries[np.argsort(entries["digest"], kind="stable")]
    offsets = run_offsets(entries["digest"])
    merged = entries[offsets[:-1]]
    if (
        np.repeat(merged["witness"], np.diff(offsets), axis=0) != entries["witness"]
    ).any():
        raise ValueError("Two different texts have the same digest")
    merged["doc_id"] = np.minimum.reduceat(entries["doc_id"], offsets[:-1])
    merged["n_rows"] = np.add.reduceat(entries["n_rows"], offsets[:-1])
    return merged


def _check_hash_collisions(texts_df: DataFrame, duplicates_df: DataFrame) -> None:
    """Raise if different texts share a digest. Only duplicate texts are shuffled, each once per task."""
    distinct_df = (
        split_by_candidate_ids(texts_df, duplicates_df)[0].select("text").distinct()
    )
    if (
        not distinct_df.selectExpr(_DIGEST)
        .groupBy("digest")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        raise ValueError("Two different texts have the same digest")


def _build_sorted_run(rows: pa.Table) -> np.ndarray:
    entries = np.ones(len(rows), ENTRY_DTYPE)
    entries["digest"] = to_utf8_buffers(rows["digest"].combine_chunks())[0].view("S32")
    entries["witness"] = np.column_stack([rows["check"], rows["n_bytes"]])
    entries["doc_id"] = rows["doc_id"]
    return merge_runs([entries])


def _merge_serialized_runs(rows: pa.Table) -> np.ndarray:
    return merge_runs(
        [np.frombuffer(run.as_buffer(), ENTRY_DTYPE) for run in rows["run"]]
    )


def _make_exchange_round(
    merge_fn: Callable[[pa.Table], np.ndarray], stride: int, fan_in: int
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that merges a node's input into one run and partitions it among the node's peers."""

    def merge_and_partition(rows: pa.Table) -> pa.Table:
        run = merge_fn(rows)
        node = rows["node"][0].as_py()
        digits = run["digest"].astype("S8").view(">u8") // stride % fan_in
        first_peer = node - node // stride % fan_in * stride
        distinct_digits = np.unique(digits).tolist()
        partitions = [run[digits == digit].tobytes() for digit in distinct_digits]
        return pa.table(
            {
                "node": [first_peer + digit * stride for digit in distinct_digits],
                "run": partitions,
            }
        )

    return merge_and_partition


def _get_duplicate_groups(rows: pa.Table) -> pa.Table:
    run = _merge_serialized_runs(rows)
    duplicates = run[run["n_rows"] > 1]
    digests = to_binary_array(
        duplicates["digest"].copy().view(np.uint8), 32 * np.arange(len(duplicates) + 1)
    )
    return pa.table(
        {
            "digest": digests,
            "keep_id": duplicates["doc_id"],
            "group_size": duplicates["n_rows"],
        }
    )
