"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, mixing and encoding.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve their input schema. Null text is treated as empty, a null language or source forms
its own group, rows with a null id are dropped, and empty input produces empty output.
Ids identify documents: when several rows share an id, deduplication keeps the one whose text
sorts first. Stages that pass text to Python lower the session's batch sizes.
"""

from pyspark.sql import DataFrame, SparkSession

from larder.functions.sql import aliased_columns
from larder.llm.documents import split_by_candidate_ids, configure_small_batches
from larder.llm.exact_duplicates import exact_duplicates
from larder.llm.perplexity import apply_perplexity_filter
from larder.llm.queries import (
    PIECE_MODEL,
    read_corpus_table,
    build_source_mix,
    resolve_tokenizer_path,
    train_trusted_model,
)
from larder.llm.segmentation import encode_pieces
from larder.llm.simhash import simhash_duplicates
from larder.operators.ranking import keep_first
from larder.workspace import freeing_shuffles, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with unusually high perplexity for their language. ``sf_dir`` holds the trusted corpus."""
    configure_small_batches(spark)
    return _apply_filter_results(
        docs, apply_perplexity_filter(docs, train_trusted_model(spark, sf_dir))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id in each group."""
    return _apply_filter_results(docs, exact_duplicates(docs, keep="largest"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance of at most 2), keeping the smallest id in each group."""
    configure_small_batches(spark)
    components = simhash_duplicates(docs, shingle_words=3, max_distance=2)
    return _apply_filter_results(
        docs, components.selectExpr("doc_id", "doc_id = component_id AS kept")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Each appears up to three times and keeps its id."""
    return build_source_mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute each row's four best SentencePiece segmentations and check that the best one round-trips."""
    configure_small_batches(spark)
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL), n_best=4)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    with freeing_shuffles(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _apply_filter_results(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Filter by (doc_id, kept) results, keeping one row per repeated id. Only candidates for removal are shuffled."""
    results_by_id = filter_results.groupBy("doc_id").agg(
        *aliased_columns(kept="bool_or(kept)", n_verdicts="count(*)")
    )
    flagged_ids = materialize(
        results_by_id.filter("NOT kept OR n_verdicts > 1"), "verdicts"
    )
    candidate_docs, unaffected_docs = split_by_candidate_ids(
        docs.filter("doc_id IS NOT NULL"), flagged_ids
    )
    retained_rows = candidate_docs.selectExpr("doc_id", "struct(*) AS row").join(
        flagged_ids.filter("NOT kept"), "doc_id", "anti"
    )
    return (
        keep_first(retained_rows, ["doc_id"], ["row.text"])
        .select("row.*")
        .union(unaffected_docs)
    )
