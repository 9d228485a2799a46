"""Pseudonymize personal data (PII) with realistic surrogates, using only Spark SQL functions.

An entity is a kind and a normalized value. Its surrogate is derived from a keyed hash, so it cannot
be reversed without the secret. Across the corpus, entities map one-to-one to surrogates, and no
surrogate equals a detected value. Given names are the exception to the last rule: they are permuted
among the common names of the same script and gender.
"""

import hashlib
import hmac
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from larder.functions.sql import case_when, let, literal, aliased_columns, is_in
from larder.llm.documents import select_valid_documents, split_by_candidate_ids
from larder.llm.entities import (
    CASE_INSENSITIVE_KINDS,
    GIVEN_NAMES,
    GROUPED_KINDS,
    HEX_KINDS,
    iban_checksum,
    classify_mention,
    luhn_checksum,
    build_mention_pattern,
    extract_mention_part,
    extract_person_names,
)
from larder.operators.joins import skew_join
from larder.workspace import materialize, materialize_with_metrics

# A character that matches a pattern is replaced by one from that pattern's alphabet; others are unchanged.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öù-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    "[αεηιουωάέήίόύώ]": "αεηιου",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    r"\p{IsGreek}": "βγδκλμνπρτ",
    r"\p{IsArabic}": "ابتجدرسعفكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסרשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴明华文平",
    r"\p{IsHangul}": "김이박최정민서준지현수영",
    r"\p{IsHiragana}|\p{IsKatakana}": "あいかきさしたなのまみやゆり",
    r"\p{Lu}": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"\p{L}": "bcdfghklmnprstvz",
}
_REPLACEABLE_CHAR_PATTERN = r"[\p{L}\p{N}]"
# After this many collisions a surrogate grows by one character, so a format's value space is never exhausted.
_ATTEMPTS_PER_LENGTH = 4


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention: doc_id, its 0-based index ``place``, and its entity's ``kind`` and ``value``.

    The other columns are needed to substitute the surrogate. A null kind marks a false positive.
    """
    docs_with_names = _with_text_hash(docs).selectExpr(
        "*", f"{extract_person_names('text')} AS names"
    )
    matches_expr = f"posexplode(regexp_extract_all(text, {build_mention_pattern('names')}, 0)) AS (place, mention)"
    mentions = docs_with_names.selectExpr(
        "doc_id", "text_hash", "names", matches_expr
    ).selectExpr("*", f"{classify_mention('mention')} AS kind")
    part_exprs = {
        name: extract_mention_part("mention", "kind", group)
        for group, name in enumerate(("lead", "core", "tail"), 1)
    }
    normalization_rules = {
        is_in("kind", GROUPED_KINDS): "regexp_replace(core, '[^0-9A-Z]', '')",
        is_in("kind", CASE_INSENSITIVE_KINDS): "lower(core)",
    }
    return mentions.select("*", *aliased_columns(**part_exprs)).selectExpr(
        "*", f"{case_when(normalization_rules, 'core')} AS value"
    )


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign a ``surrogate`` to every distinct (kind, value).

    When several entities collide on a candidate, it goes to the smallest value. The others are retried,
    as are those whose candidate is already assigned or equals a detected value.
    """
    pending, entity_metrics = materialize_with_metrics(
        entities.select("kind", "value").filter("kind IS NOT NULL").distinct(),
        "entities",
        n_drawn="count_if(kind <> 'given_name')",
    )
    assigned = [
        pending.filter("kind = 'given_name'").selectExpr(
            "*", f"{_build_given_name_map(secret)}[value] AS surrogate"
        )
    ]
    reserved = pending.selectExpr("kind", "value AS surrogate")
    n_pending = entity_metrics["n_drawn"]
    pending = pending.filter("kind <> 'given_name'")
    for attempt in count():
        if not n_pending:
            return reduce(DataFrame.unionByName, assigned)
        seed_expr = f"sha2(concat_ws(':', '{_hmac_sha256(secret, 'entities')}', kind, {attempt}, value), 256) AS seed"
        candidates = pending.selectExpr("*", seed_expr).selectExpr(
            "kind", "value", f"{_generate_candidate(attempt)} AS surrogate"
        )
        deduplicated = candidates.groupBy("kind", "surrogate").agg(
            *aliased_columns(value="min(value)")
        )
        available = deduplicated.join(reserved, ["kind", "surrogate"], "anti")
        accepted, attempt_metrics = materialize_with_metrics(
            available, "surrogates", n="count(*)"
        )
        assigned.append(accepted)
        reserved = reserved.union(accepted.drop("value"))
        n_pending = n_pending - attempt_metrics["n"]
        if n_pending:
            pending = materialize(
                pending.join(accepted, ["kind", "value"], "anti"), "entities"
            )


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Return each row's doc_id, pseudonymized ``text``, ``n_replaced`` and the ``kinds`` that were replaced.

    Detects email, IP and MAC addresses, phone, card, bank account and social security numbers,
    credentials, and names that begin with a common given name or a title. A surrogate preserves its
    mention's script, case and punctuation; cards keep their network, accounts their country, and both
    a valid checksum. Name parts that recur in the text are replaced consistently, and initials are kept.
    Texts without mentions are unchanged, and duplicate rows are preserved.
    A key derived from ``secret`` appears in Spark's query plans, and detected values are written to the
    checkpoint directory, so both need the same protection as the corpus.
    """
    mentions = materialize(find_mentions(docs), "mentions")
    surrogates = assign_surrogates(mentions, secret)
    replacement_expr = (
        f"coalesce(concat(lead, {_format_surrogate()}, tail), mention) AS replacement"
    )
    edits = materialize(
        skew_join(
            mentions, surrogates, ["kind", "value"], "left", spread_by="doc_id, place"
        )
        .groupBy("doc_id", "text_hash", "names")
        .agg(
            *aliased_columns(
                edits=f"sort_array(collect_set(struct(place, kind, {replacement_expr})))"
            )
        ),
        "edits",
    )
    candidate_docs, unchanged_docs = split_by_candidate_ids(
        _with_text_hash(docs), edits
    )
    docs_with_edits = candidate_docs.join(
        edits, ["doc_id", "text_hash"], "left"
    ).unionByName(unchanged_docs, allowMissingColumns=True)
    rewritten_expr = _interleave(
        f"split(text, {build_mention_pattern('names')}, -1)", "edits.replacement"
    )
    kinds_expr = "array_compact(coalesce(edits.kind, array()))"
    return docs_with_edits.selectExpr(
        "doc_id",
        f"IF(edits IS NULL, text, {rewritten_expr}) AS text",
        f"bigint(size({kinds_expr})) AS n_replaced",
        f"sort_array(array_distinct({kinds_expr})) AS kinds",
    )


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return select_valid_documents(docs).selectExpr("*", "xxhash64(text) AS text_hash")


def _hmac_sha256(secret: str, message: str) -> str:
    return hmac.new(secret.encode(), message.encode(), hashlib.sha256).hexdigest()


def _build_given_name_map(secret: str) -> str:
    """Build a SQL map from each given name to the next one of the same script and gender, in HMAC order."""
    pairs = []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names.lower().split(), key=lambda name: _hmac_sha256(secret, name)
        )
        pairs += zip(cycle, cycle[1:] + cycle[:1])
    return f"map({', '.join(literal(name) for pair in pairs for name in pair)})"


def _generate_candidate(attempt: int) -> str:
    """Return SQL for a candidate surrogate of the same kind and format, derived from the ``seed`` column."""
    n_extra_chars = attempt // _ATTEMPTS_PER_LENGTH
    alphabets = {
        "kind = 'phone' AND (i = 0 OR i = length(value) - 7)": "'23456789'",
        "kind = 'secret' AND c RLIKE '[a-f]' AND value RLIKE '^[0-9a-f]+$'": "'abcdef'",
        f"{is_in('kind', HEX_KINDS)} AND c RLIKE '[a-f]'": "'abcdef'",
        **{
            f"c RLIKE {literal(pattern)}": literal(alphabet)
            for pattern, alphabet in _ALPHABETS.items()
        },
    }
    random_char = let(
        "letters",
        case_when(alphabets, "c"),
        "substr(letters, int(pmod(xxhash64(seed, i), length(letters))) + 1, 1)",
    )
    template = f"concat(repeat(regexp_substr(value, {literal(_REPLACEABLE_CHAR_PATTERN)}), {n_extra_chars}), value)"
    randomized = (
        f"array_join(transform(split({template}, ''), (c, i) -> {random_char}), '')"
    )
    card_body = f"concat(left(value, 1), substr({randomized}, 3))"
    card = let(
        "body", card_body, f"concat(body, (10 - {luhn_checksum('body || 0')}) % 10)"
    )
    iban_body = f"concat(left(value, 2), '00', right({randomized}, length(value) - 4))"
    check_digits = f"lpad(string(98 - {iban_checksum('body')}), 2, '0')"
    iban = let("body", iban_body, f"overlay(body PLACING {check_digits} FROM 3)")
    # Use the private 10.0.0.0/8 range until repeated collisions require a larger address space.
    first_octet = "pmod(xxhash64(seed), 223) + 1" if n_extra_chars else "10"
    ip_address = f"concat_ws('.', {first_octet}, {', '.join(f'pmod(xxhash64(seed, {i}), 254) + 1' for i in range(3))})"
    return case_when(
        {
            "kind = 'card'": card,
            "kind = 'bank_account'": iban,
            "kind = 'ip_address'": ip_address,
        },
        randomized,
    )


def _format_surrogate() -> str:
    """Return SQL that formats the ``surrogate`` column to match the layout and case of the ``core`` column."""
    capitalized = "array_join(transform(split(surrogate, '(?<=[-\\\\x27])'), part -> initcap(part)), '')"
    return case_when(
        {
            is_in("kind", GROUPED_KINDS): _interleave(
                "split(core, '[0-9A-Z]', -1)", "split(surrogate, '')"
            ),
            f"NOT {is_in('kind', CASE_INSENSITIVE_KINDS)} OR core = value": "surrogate",
            "core = upper(core)": "upper(surrogate)",
            "left(core, 1) = left(value, 1)": "surrogate",
        },
        capitalized,
    )


def _interleave(segments: str, replacements: str) -> str:
    return f"array_join(zip_with({segments}, {replacements}, (gap, filling) -> concat_ws('', gap, filling)), '')"
