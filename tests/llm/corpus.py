"""Small synthetic corpora for the tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from larder.sources.tables import table_path

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "kept size weight key row bucket shard digest fingerprint spans place names host count draw".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "  padded\tand\r\nbroken  lines \n\n",
    "nul\x00inside \x00\x00 and\xa0no-break spaces\x1c\x85",
    "naïve café é ΟΔΥΣΣΕΥΣ İstanbul ﬁ ① ▁marked▁ 김치 日本語のテキスト 🙂🙂 \U0010ffff",
    "it's <|endoftext|> <|ENDOFTEXT|> <s> a</w> 'tis 1,234.5 ÉCOLE!! Straße_ dogs' A.b",
    "a" * 3000,
    "ab " * 700,
]


def generate_text(seed: int, n_words: int, vocab_size: int = 400) -> str:
    """Generate sentences of synthetic words with Zipf-distributed frequencies."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo en al".split()
    word_ids = rng.choices(
        range(1, vocab_size + 1),
        [1 / rank for rank in range(1, vocab_size + 1)],
        k=n_words,
    )
    words = (
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 1, 1])[0] for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, rows: list, partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from texts (given sequential IDs) or (doc_id, text[, lang[, source]]) tuples."""
    tuples = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    records = [
        {"lang": "en", "source": "web"} | dict(zip(SCHEMA.names, row)) for row in tuples
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        partitions
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, boundary IDs, a very long text, duplicate texts, a duplicate row and a null ID."""
    rows = [(i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(100 + i, generate_text(i % 17, 60), "en", f"s{i % 3}") for i in range(24)]
    rows += [
        (-(2**63), generate_text(3, 60), "de", ""),
        (2**63 - 1, generate_text(4, 60), "de", "é"),
        (50, generate_text(1, 60_000), "en", "s0"),
    ]
    return [*rows, rows[-5], (None, generate_text(5, 60), "en", "s1")]


def odd_table(spark: SparkSession) -> DataFrame:
    """Create a DataFrame from ``make_edge_case_rows``, adding columns with conflicting names."""
    return table(spark, make_edge_case_rows()).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "a.b"))
    )


def get_id_text_pairs(rows: list[tuple]) -> list[tuple[int, str]]:
    """Return (doc_id, text) pairs as the operators read them: null IDs are dropped and null texts become empty."""
    return [(row[0], row[1] or "") for row in rows if row[0] is not None]


def read_sample_rows(data_dir: str, name: str = "documents") -> list[tuple]:
    """Read a sample table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, name)).to_pylist()
    ]
