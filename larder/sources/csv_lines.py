"""Parse raw CSV files into records per input split, with support for multiline quoted fields.

Lines are LF-delimited, and the first line of a file is its header. A line with an unclosed quote is
merged with the following lines, up to the one that completes the record. If the quote is never closed,
or text follows the closing quote, the lines are not merged, so only the first of them is lost.

The only state carried between lines is whether a quote is open. The first scan computes each split's
effect on that state. The second scan merges lines within each split, so only the lines of records
that cross a split boundary need to be shuffled.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession

from larder.functions.csv_records import BROKEN, OPEN, WHOLE, classify_line_ending
from larder.functions.sql import aliased_columns
from larder.operators.partitioning import get_conf_bytes
from larder.operators.shipping import register_module_by_value
from larder.sources.files import DataFile

register_module_by_value(__name__)

SPLITS_CHANGED_MESSAGE = "The file or its splits changed between two scans"
# Spark's target split size is never below the minimum of these settings.
_SPLIT_CONFS = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
_SPLIT_SUMMARY_SCHEMA = (
    "split string, n_lines bigint, ending bigint, open_after array<boolean>"
)


class SplitContext(NamedTuple):
    """File-level context that a task needs to parse one split.

    ``head`` and ``tail`` are the IDs of the records, if any, that cross the start and end of the split.
    """

    part: int
    lines_before: int = 0
    head: int | None = None
    tail: int | None = None


def read_record_texts(
    spark: SparkSession, path: str, parts: Sequence[DataFile]
) -> DataFrame:
    """Return (part, line_no, text, crossing) for each header and record. Line numbers start at 1 in each part.

    A record that spans splits is returned as fragments sharing a ``crossing`` ID; see ``merge_record_fragments``.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "concat_ws(':', _metadata.file_name, _metadata.file_block_start, _metadata.file_block_length) AS split",
        f"{classify_line_ending('value', in_quotes=False)} AS starting",
        f"{classify_line_ending('value', in_quotes=True)} AS continuing",
        "value AS text",
    )
    part_indices = {part.name: index for index, part in enumerate(parts)}
    min_split_bytes = min(get_conf_bytes(spark, name) for name in _SPLIT_CONFS)
    contexts = {
        f"{part.name}:0:{part.size}": SplitContext(part_indices[part.name])
        for part in parts
    }
    if any(part.size > min_split_bytes for part in parts):
        # Safe to collect: one small row per split, and Spark already lists every split to plan the scan.
        summaries_df = lines_df.drop("text").mapInArrow(
            _summarize_splits, _SPLIT_SUMMARY_SCHEMA
        )
        contexts = _chain(summaries_df.collect(), part_indices)
    return lines_df.mapInArrow(
        partial(_parse_records, contexts),
        "part bigint, line_no bigint, text string, crossing bigint",
    )


def merge_record_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble records that span splits. The output schema matches ``read_record_texts``."""
    text_expr = (
        r"array_join(array_sort(collect_list(struct(line_no, text))).text, '\n')"
    )
    records_df = fragments_df.groupBy("part", "crossing").agg(
        *aliased_columns(line_no="min(line_no)", text=text_expr)
    )
    return records_df.selectExpr("part", "line_no", "text", "bigint(NULL) AS crossing")


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    def iter_slices() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["split"])
            for split, (start, stop) in zip(
                runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
            ):
                yield split, batch[start:stop]

    for split, group in groupby(iter_slices(), itemgetter(0)):
        yield split, _with_closed_header(split, (lines for _, lines in group))


def _with_closed_header(
    split: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if _parse_split_id(split)[1] == 0:
        first_batch = next(batches)
        starting = pa.concat_arrays(
            [pa.array([WHOLE], pa.int8()), first_batch["starting"][1:]]
        )
        yield first_batch.set_column(1, first_batch.field("starting"), starting)
    yield from batches


def _parse_split_id(split: str) -> tuple[str, int]:
    file_name, offset, _ = split.rsplit(":", 2)
    return file_name, int(offset)


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summarize each split: how it ends an already open quote, and its final quote state for each initial state."""
    for split, group in _group_by_split(batches):
        n_lines = 0
        ending = OPEN
        is_open = np.array([False, True])
        for lines in group:
            opens_quote = lines["starting"].to_numpy() == OPEN
            continuing = lines["continuing"].to_numpy()
            if ending == OPEN:
                ending = int(continuing[np.argmax(continuing != OPEN)])
            # Each line either resets the quote state to a fixed value, preserves it or toggles it.
            reset_indices = np.flatnonzero(
                opens_quote
                == ((continuing == OPEN) | (continuing == BROKEN) & opens_quote)
            )
            if len(reset_indices):
                is_open[:], opens_quote = False, opens_quote[reset_indices[-1] :]
            is_open ^= np.logical_xor.reduce(opens_quote)
            n_lines += len(lines)
        yield pa.record_batch(
            {
                "split": [split],
                "n_lines": [n_lines],
                "ending": [ending],
                "open_after": [is_open],
            }
        )


def _chain(
    summaries: Sequence[Row], part_indices: Mapping[str, int]
) -> dict[str, SplitContext]:
    contexts = {}
    sorted_summaries = sorted(
        summaries, key=lambda summary: _parse_split_id(summary.split)
    )
    for file_name, group in groupby(
        sorted_summaries, lambda summary: _parse_split_id(summary.split)[0]
    ):
        lines_before, pending_splits = 0, []
        for summary in group:
            contexts[summary.split] = SplitContext(
                part_indices[file_name], lines_before
            )
            is_open = summary.open_after[bool(pending_splits)]
            if summary.ending == WHOLE:
                for prev_split, next_split in pairwise(
                    [*pending_splits, summary.split]
                ):
                    contexts[prev_split] = contexts[prev_split]._replace(
                        tail=lines_before
                    )
                    contexts[next_split] = contexts[next_split]._replace(
                        head=lines_before
                    )
            if summary.ending != OPEN:
                pending_splits = []
            if is_open:
                pending_splits.append(summary.split)
            lines_before += summary.n_lines
    return contexts


def _parse_records(
    contexts: Mapping[str, SplitContext], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split_id, group in _group_by_split(batches):
        if split_id not in contexts:
            raise RuntimeError(f"{SPLITS_CHANGED_MESSAGE}: {split_id}")
        split = contexts[split_id]
        line_no = split.lines_before + 1
        for texts, n_lines, crossing_id in _assemble_records(split, group):
            start_line_nos = line_no + np.cumsum(n_lines) - n_lines
            crossing_ids = pa.repeat(pa.scalar(crossing_id, pa.int64()), len(texts))
            columns = [
                np.full(len(texts), split.part),
                start_line_nos,
                texts,
                crossing_ids,
            ]
            yield pa.record_batch(columns, ["part", "line_no", "text", "crossing"])
            line_no += n_lines.sum()


def _assemble_records(
    split: SplitContext, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray, int | None]]:
    """Yield a split's records and fragments in order, as (texts, line counts, crossing ID)."""

    def as_single_lines(
        texts: pa.Array, crossing_id: int | None = None
    ) -> tuple[pa.Array, np.ndarray, int | None]:
        return texts, np.ones(len(texts), np.int64), crossing_id

    in_head, pending_batches = split.head is not None, []
    for lines in batches:
        ends = np.flatnonzero(lines["continuing"].to_numpy() != OPEN)
        if in_head:
            stop = ends[0] + 1 if len(ends) else len(lines)
            yield as_single_lines(lines["text"][:stop], split.head)
            in_head, lines = not len(ends), lines[stop:]
        elif pending_batches and not len(ends):
            pending_batches.append(lines)
            continue
        lines, pending_batches = pa.concat_batches([*pending_batches, lines]), []
        continuing = lines["continuing"].to_numpy()
        is_boundary = np.ones(len(lines) + 1, bool)
        starts = np.flatnonzero(lines["starting"].to_numpy() == OPEN)
        ends = np.flatnonzero(continuing != OPEN)
        for first, last in zip(
            starts, np.append(ends, len(lines))[np.searchsorted(ends, starts, "right")]
        ):
            if is_boundary[first] and last == len(lines):
                is_boundary[first + 1 :], pending_batches = False, [lines[first:]]
            elif is_boundary[first] and continuing[last] == WHOLE:
                is_boundary[first + 1 : last + 1] = False
        offsets = np.flatnonzero(is_boundary)
        yield pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines["text"]), "\n"
        ), np.diff(offsets), None
    yield from (as_single_lines(lines["text"], split.tail) for lines in pending_batches)
