"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents``, ``labels`` (for a subset of documents) and ``pages``. Tokenizer
files are read from the ``TOKENIZER_DIR`` environment variable's path unless a directory is passed in.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from larder.functions.sql import literal
from larder.llm.documents import semi_join_on_ids
from larder.llm.exact_duplicates import exact_duplicates
from larder.llm.host_rules import apply_host_rules
from larder.llm.kneser_ney import LanguageModel, train_kneser_ney
from larder.llm.main_text import extract_main_text
from larder.llm.mixing import SourceMix
from larder.llm.perplexity import apply_perplexity_filter
from larder.llm.repeated_passages import remove_repeated_passages
from larder.llm.segmentation import encode_pieces
from larder.llm.simhash import simhash_duplicates
from larder.llm.surrogates import replace_personal_data
from larder.llm.token_files import read_token_files, write_token_files
from larder.operators.ranking import with_position
from larder.sources.tables import table_path
from larder.workspace import materialize, new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
# Assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = [5, 2, 1]
SECRET_CONFIG_KEY = "spark.larder.surrogates.secret"
# Anyone can recompute surrogates generated with this value. Set the config key above for real data.
_EXAMPLE_SECRET = "example"

# DuckDB SQL equivalent of ``exact_duplicate_groups``.
EXACT_GROUPS_SQL = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file on the machine that submits the job."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def train_trusted_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train a trigram model on all documents that are labelled high quality and not labelled toxic."""
    trusted_labels = read_corpus_table(spark, data_dir, "labels").filter(
        "quality = 1 AND NOT toxic <=> 1"
    )
    return train_kneser_ney(
        semi_join_on_ids(
            read_corpus_table(spark, data_dir).select("doc_id", "text"), trusted_labels
        )
    )


def build_source_mix(docs: DataFrame) -> SourceMix:
    """Build a corpus-sized mix using ``SOURCE_WEIGHTS``, with the null source last and at most three epochs."""
    sources = docs.filter("doc_id IS NOT NULL").selectExpr(
        "source IS NULL AS is_null", "string(source) AS source"
    )
    ranked_sources = with_position(
        materialize(sources.distinct(), "sources"), [], ["is_null", "source"]
    )
    weight_expr = f"{literal(SOURCE_WEIGHTS)}[int((position - 1) % {len(SOURCE_WEIGHTS)})] AS weight"
    return SourceMix(
        docs,
        ranked_sources.selectExpr("source", weight_expr),
        budget_share=1.0,
        max_epochs=3,
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under the trusted model and whether it passes its language's threshold."""
    return apply_perplexity_filter(
        read_corpus_table(spark, data_dir), train_trusted_model(spark, data_dir)
    )


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it and its source pass the quality rules."""
    return apply_host_rules(read_corpus_table(spark, data_dir)).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "arrays_overlap(failed_rules, array('too_short', 'repeated_words')) AS base_failed",
        *("kept", "failed_rules", "host", "host_rate"),
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return removal counts and a hash of the remaining text."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document by the mix from ``build_source_mix``."""
    return build_source_mix(read_corpus_table(spark, data_dir)).plan()


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its near-duplicate group at Hamming distance <= 2."""
    groups = simhash_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates keyed by the secret configured under ``SECRET_CONFIG_KEY``."""
    return replace_personal_data(
        read_corpus_table(spark, data_dir),
        spark.conf.get(SECRET_CONFIG_KEY, _EXAMPLE_SECRET),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    return exact_duplicates(read_corpus_table(spark, data_dir), keep="largest")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", *texts.columns[3:]
    )


def piece_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and whether the best one round-trips."""
    return encode_pieces(
        read_corpus_table(spark, data_dir),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
        n_best=4,
    )
