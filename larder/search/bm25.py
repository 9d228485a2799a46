"""SQL expressions for BM25 scoring (Robertson and Zaragoza, 2009) and query parsing.

A query is parsed into one slot (query term) per token, holding the token's stem. The last slot is
suffixed with ``*`` and matches every term that starts with the stem, which supports search-as-you-type.
"""

from collections.abc import Mapping

from larder.functions.sql import case_when, let, literal
from larder.functions.stemming import stem
from larder.functions.tokens import tokens

K1, B = 1.2, 0.75
# Without a floor, a slot that matches at least half of all documents would get a zero or negative IDF.
MIN_IDF = 1e-6
PREFIX_MARK = "*"


def query_slots_expr(query_text: str) -> str:
    """Parse a query into slots, preserving order and duplicates. No character is treated as an operator."""
    suffix_expr = f"IF(i = size(words) - 1, {literal(PREFIX_MARK)}, '')"
    return let(
        "words",
        tokens(query_text),
        f"transform(words, (token, i) -> concat({stem('token')}, {suffix_expr}))",
    )


def weighted_tf(field_weights: Mapping[str, float] | None) -> str:
    """Return a posting's term frequency multiplied by the weight of its field."""
    branches = {
        f"field = {literal(name)}": f"tf * {literal(weight)}"
        for name, weight in (field_weights or {}).items()
    }
    return case_when(branches, "tf")


def idf(n_matching: str, n_documents: int) -> str:
    """Return the inverse document frequency of a slot that matches ``n_matching`` documents on its own."""
    odds = f"({literal(n_documents)} - {n_matching} + 0.5D) / ({n_matching} + 0.5D)"
    return f"IF({odds} > 1, ln({odds}), {literal(MIN_IDF)})"


def half_saturation_tf(doc_length: str, mean_length: float) -> str:
    """Return the term frequency at which a document of this length reaches half of a slot's maximum score."""
    return f"{K1}D * ({1 - B}D + {B}D * {doc_length} / {literal(mean_length)})"


def slot_score(idf_weight: str, tf: str, doc_length: str, mean_length: float) -> str:
    """Return one slot's contribution to a document's BM25 score."""
    return f"{idf_weight} * {tf} * {K1 + 1}D / ({tf} + {half_saturation_tf(doc_length, mean_length)})"


def rank(slot_scores: str) -> str:
    """Negate the sum of an array of scores, so lower is better. Summing in order keeps ranks deterministic."""
    return f"-aggregate({slot_scores}, 0D, (total, score) -> total + score)"
