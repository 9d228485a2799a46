"""An inverted index stored as three tables: postings, documents and terms.

Stored postings are range-partitioned by term and document. A search for a rare word therefore reads
one or two files, while a word that occurs in every document is still spread across many tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.functions.sql import array_literal, literal, aliased_columns
from larder.functions.stemming import stem
from larder.functions.tokens import tokens
from larder.operators.joins import hot_key_broadcast_join, fits_broadcast
from larder.operators.partitioning import (
    ROWS_PER_TASK,
    small_splits,
    repartition_by_key,
    estimate_task_count_for_rows,
    ensure_parallelism,
)
from larder.session import aggregating_in_order
from larder.sources import files, manifest
from larder.sources.keyed_table import KeyedTable
from larder.sources.tables import fits_one_file
from larder.workspace import run_concurrently, materialize, measured

_TABLES = ("postings", "documents", "terms")
_CORPUS_STATS_EXPRS = {
    "n_documents": "count(*)",
    "n_tokens": "coalesce(sum(doc_length), 0)",
}
# Grouping by document holds a row for nearly every token, so the input per task is reduced by this factor.
TOKEN_EXPANSION_FACTOR = 8
# Scans split only at row group boundaries. Small row groups keep tasks over tokenized documents small without a shuffle.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(4 * 2**20)}


@dataclass(frozen=True)
class TextIndex:
    """The index tables and corpus statistics used by searches.

    postings:  term, id, field, tf, positions, doc_length; one row per occurrence until saved
    documents: id, the display columns, doc_length
    terms:     term; after an update it may include stale terms that no longer occur in any document

    ``field_weights`` maps each field to its term frequency multiplier, which defaults to 1.
    """

    id_column: str
    fields: tuple[str, ...]
    postings: DataFrame
    documents: DataFrame
    terms: DataFrame
    n_documents: int
    n_tokens: int
    field_weights: Mapping[str, float] | None = None

    @property
    def mean_length(self) -> float:
        """The mean number of tokens per document, including empty documents."""
        return self.n_tokens / self.n_documents if self.n_documents else 0.0


def tokenize_corpus(
    corpus: DataFrame, id_column: str, fields: Sequence[str]
) -> DataFrame:
    """Return one row (id, field, pos, token) per token; ``pos`` is zero-based within the field."""
    return _occurrences(
        _with_tokens(
            repartition_by_key(corpus, id_column, TOKEN_EXPANSION_FACTOR), fields
        ),
        [id_column],
        fields,
    )


def stem_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Add the stem as ``term`` to a table of distinct tokens, so that each word is stemmed only once."""
    return ensure_parallelism(vocabulary, "token").selectExpr(
        "*", f"{stem('token')} AS term"
    )


def count_tokens(occurrences: DataFrame, id_column: str) -> DataFrame:
    """Return each token's total count (``occurrences``) and document frequency (``n_documents``)."""
    counts_per_document = occurrences.groupBy(id_column, "token").agg(
        *aliased_columns(n="count(*)")
    )
    return counts_per_document.groupBy("token").agg(
        *aliased_columns(occurrences="sum(n)", n_documents="count(*)")
    )


def build_text_index(
    corpus: DataFrame,
    id_column: str,
    fields: Sequence[str],
    display_columns: Sequence[str] = (),
) -> TextIndex:
    """Index the text ``fields`` of a table with unique ids, keeping ``display_columns`` in the documents table."""
    token_columns = [_token_column_name(field) for field in fields]
    doc_length_expr = " + ".join(f"bigint(size({column}))" for column in token_columns)
    tokenized = _with_tokens(ensure_parallelism(corpus, id_column), fields)
    analyzed, corpus_stats = measured(
        tokenized.selectExpr(
            id_column,
            *display_columns,
            f"{doc_length_expr} AS doc_length",
            *token_columns,
        ),
        partial(materialize, purpose="analyzed", **_SMALL_ROW_GROUP_OPTIONS),
        **_CORPUS_STATS_EXPRS,
    )
    all_tokens = analyzed.selectExpr(
        f"explode(concat({', '.join(token_columns)})) AS token"
    )
    vocabulary = materialize(stem_vocabulary(all_tokens.distinct()), "vocabulary")
    occurrences = _occurrences(analyzed, [id_column, "doc_length"], fields)
    postings = hot_key_broadcast_join(
        occurrences, vocabulary, ["token"], "inner", usage=all_tokens
    ).selectExpr(
        "term", id_column, "field", "1L AS tf", "array(pos) AS positions", "doc_length"
    )
    terms = vocabulary.select("term").distinct()
    return TextIndex(
        id_column,
        tuple(fields),
        postings,
        analyzed.drop(*token_columns),
        terms,
        **corpus_stats,
    )


def prepare_index_for_reuse(index: TextIndex) -> TextIndex:
    """Make an unsaved index's postings cheap to read twice, as a large batch of searches requires.

    Postings are materialized only if the vocabulary is too large to broadcast, since they then need a shuffle.
    """
    return (
        index
        if fits_broadcast(index.terms)
        else replace(index, postings=materialize(index.postings, "postings"))
    )


def save_index(index: TextIndex, folder: str, input_id: str | None = None) -> None:
    """Write the index, overwriting any existing one. Raises ``ValueError`` on duplicate ids."""
    spark = index.postings.sparkSession
    id_column = index.id_column
    postings = _merge_postings(index)
    _require_unique_ids(index)
    manifest.invalidate_manifest(spark, folder)
    with small_splits(spark), aggregating_in_order(spark):
        tables = run_concurrently(
            spark,
            lambda: KeyedTable.create(
                postings,
                files.join_path(folder, "postings"),
                [id_column],
                _postings_sort_keys(index),
            ),
            lambda: KeyedTable.create(
                index.documents, files.join_path(folder, "documents"), [id_column]
            ),
            lambda: KeyedTable.create(
                index.terms, files.join_path(folder, "terms"), ["term"]
            ),
        )
    _publish(index, tables, folder, input_id)


def open_index(
    spark: SparkSession, folder: str, field_weights: Mapping[str, float] | None = None
) -> TextIndex:
    """Load a saved index. Raises ``FileNotFoundError`` unless its build has finished."""
    metadata = manifest.read_manifest(spark, folder)
    tables = {
        name: table.read()
        for name, table in zip(_TABLES, _open_published_tables(spark, folder, metadata))
    }
    corpus_stats = {name: metadata[name] for name in _CORPUS_STATS_EXPRS}
    return TextIndex(
        metadata["id_column"],
        tuple(metadata["fields"]),
        **tables,
        **corpus_stats,
        field_weights=field_weights,
    )


def update_index(
    folder: str, changed_ids: DataFrame, corpus: DataFrame, input_id: str | None = None
) -> None:
    """Re-index the documents in ``changed_ids``; ``corpus`` contains those that have not been deleted.

    Only their postings are written. The update is atomic: if it is interrupted, readers see none of it.
    """
    spark = corpus.sparkSession
    metadata = manifest.read_manifest(spark, folder)
    id_column = metadata["id_column"]
    postings, documents, terms = tables = _open_published_tables(
        spark, folder, metadata
    )
    display_columns = [
        name
        for name in documents.read().columns
        if name not in (id_column, "doc_length")
    ]
    delta_index = build_text_index(
        corpus, id_column, metadata["fields"], display_columns
    )
    _require_unique_ids(delta_index)
    for table in tables:
        table.free_superseded()
    with small_splits(spark), aggregating_in_order(spark):
        run_concurrently(
            spark,
            lambda: postings.replace(_merge_postings(delta_index), clear=changed_ids),
            lambda: documents.replace(delta_index.documents, clear=changed_ids),
            lambda: terms.replace(delta_index.terms),
        )
    corpus_stats = documents.read().agg(*aliased_columns(**_CORPUS_STATS_EXPRS)).first()
    _publish(replace(delta_index, **corpus_stats.asDict()), tables, folder, input_id)


def _merge_postings(index: TextIndex) -> DataFrame:
    """Aggregate the postings to one row per term, document and field.

    Occurrences are put in storage order first, so range partitioning samples only a cheap scan and one
    sort serves both the aggregation and the write. Field and position are packed into one number for
    the shuffle, and each partition is small enough to sort in memory.
    """
    sort_keys = _postings_sort_keys(index)
    fields = array_literal(index.fields, "string")
    packed_position_expr = (
        f"shiftleft(array_position({fields}, field) - 1, 32) + pos AS place"
    )
    packed = index.postings.selectExpr(
        *sort_keys, "explode(positions) AS pos"
    ).selectExpr(*sort_keys[:-1], packed_position_expr)
    if fits_one_file(packed):
        partitioned = packed.repartition(1)
    elif index.n_tokens <= ROWS_PER_TASK:
        partitioned = packed.repartitionByRange("term", index.id_column)
    else:
        partitioned = packed.repartitionByRange(
            estimate_task_count_for_rows(packed, index.n_tokens),
            "term",
            index.id_column,
        )
    unpacked_columns = aliased_columns(
        field=f"{fields}[int(shiftright(place, 32))]", pos=f"int(place % {2**32})"
    )
    grouped = (
        partitioned.select(*sort_keys[:-1], *unpacked_columns)
        .sortWithinPartitions(*sort_keys)
        .groupBy(sort_keys)
    )
    merged = grouped.agg(
        *aliased_columns(tf="count(*)", positions="sort_array(collect_list(pos))")
    )
    return merged.selectExpr(*index.postings.columns)


def _postings_sort_keys(index: TextIndex) -> list[str]:
    return ["term", index.id_column, "doc_length", "field"]


def _publish(
    index: TextIndex, tables: Sequence[KeyedTable], folder: str, input_id: str | None
) -> None:
    """Publish a manifest that records the corpus statistics and table versions as one consistent snapshot."""
    metadata = {
        name: getattr(index, name)
        for name in ("id_column", "fields", *_CORPUS_STATS_EXPRS, "mean_length")
    }
    versions = {name: table.state for name, table in zip(_TABLES, tables)}
    manifest.publish(
        index.postings.sparkSession, folder, input_id, **metadata, tables=versions
    )


def _open_published_tables(
    spark: SparkSession, folder: str, metadata: dict
) -> list[KeyedTable]:
    return [
        KeyedTable(spark, files.join_path(folder, name), metadata["tables"][name])
        for name in _TABLES
    ]


def _require_unique_ids(index: TextIndex) -> None:
    duplicate = (
        index.documents.groupBy(index.id_column).count().filter("count > 1").first()
    )
    if duplicate:
        raise ValueError(
            f"{index.id_column} {duplicate[0]} occurs {duplicate[1]} times in the table to index"
        )


def _token_column_name(field: str) -> str:
    return f"{field}_tokens"


def _with_tokens(corpus: DataFrame, fields: Sequence[str]) -> DataFrame:
    token_exprs = (
        f"{tokens(field)} AS {_token_column_name(field)}" for field in fields
    )
    return corpus.selectExpr("*", *token_exprs)


def _occurrences(
    analyzed: DataFrame, kept: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    field_structs = ", ".join(
        f"struct({literal(field)} AS field, {_token_column_name(field)} AS tokens)"
        for field in fields
    )
    field_rows = analyzed.selectExpr(*kept, f"inline(array({field_structs}))")
    return field_rows.selectExpr(*kept, "field", "posexplode(tokens) AS (pos, token)")
