"""Tests for token files and SentencePiece segmentation, using round trips and exhaustive search."""

import zlib
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from larder.llm import queries
from larder.llm.grammar import MIN_OCCURRENCES, build_re_pair_grammar
from larder.llm.segmentation import decode_pieces, encode_pieces, explode_segmentations
from larder.llm.token_files import read_token_files, read_token_range, write_token_files
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    get_id_text_pairs,
    make_edge_case_rows,
    odd_table,
    read_sample_rows,
    table,
)


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=6), st.integers(1, 40)),
        max_size=8,
    ),
    st.data(),
)
def test_grammar_decodes_any_range(phrases, data):
    ids = np.array(
        [70_000]
        + [token for phrase, n_repeats in phrases for token in phrase * n_repeats]
    )
    grammar = build_re_pair_grammar(ids)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.decode(0, len(ids)).tolist() == ids.tolist()
    assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("n_kinds", [500, 40_000])
def test_compresses_repeats_into_nested_rules(n_kinds):
    ids = np.tile(np.random.default_rng(0).permutation(n_kinds), 40)
    grammar = build_re_pair_grammar(ids)
    assert len(grammar.sequence) < len(ids) / 20 and grammar.lengths.max() > 20
    assert np.array_equal(grammar.decode(0, len(ids)), ids)


@pytest.mark.parametrize(
    "n_noise, n_repeated, symbol_bytes", [(50_000, 40, 2), (0, 90_000, 4)]
)
def test_replaces_all_frequent_pairs_despite_low_gain_or_symbol_overflow(
    n_noise, n_repeated, symbol_bytes
):
    noise, phrase = np.split(
        np.random.default_rng(0).integers(0, 30_000, n_noise + n_repeated), [n_noise]
    )
    ids = np.concatenate([noise, np.tile(phrase, 6)])
    grammar = build_re_pair_grammar(ids)
    pairs = grammar.sequence[:-1].astype(np.int64) << 32 | grammar.sequence[1:]
    assert np.unique(pairs, return_counts=True)[1].max() < MIN_OCCURRENCES
    assert grammar.sequence.itemsize == grammar.rules.itemsize == symbol_bytes
    assert np.array_equal(grammar.decode(0, len(ids)), ids)


def reference_token_stream(texts, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = []
    start = 0
    for doc_id, text in sorted(texts):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        rows.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return rows


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_files_match_full_text_tokenization(spark, tmp_path, name):
    output_dir = str(tmp_path / "tokens")
    tokenizer_file = queries.resolve_tokenizer_path(name)
    write_token_files(
        odd_table(spark), output_dir, tokenizer_file, end_id=1, shard_tokens=700
    )
    expected = reference_token_stream(
        get_id_text_pairs(make_edge_case_rows()), tokenizer_file
    )
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == expected
    stream = np.frombuffer(b"".join(row[3] for row in expected), "<u4")
    for start, stop in [
        (0, 1),
        (150, 9000),
        (50_000, 50_007),
        (len(stream) - 2000, len(stream) + 5),
        (5, 5),
    ]:
        chunks = collect_sorted_rows(read_token_range(spark, output_dir, start, stop))
        assert [token for _, ids in chunks for token in ids] == stream[
            start:stop
        ].tolist()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(odd_table(spark), output_dir, tokenizer_file, end_id=1)


def test_sample_corpus_token_index_matches_reference(spark, small_dir, as_if_large):
    expected = reference_token_stream(
        get_id_text_pairs(read_sample_rows(small_dir)),
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER),
    )
    assert collect_sorted_rows(queries.token_file_index(spark, small_dir)) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_token_files_handle_empty_input_and_blank_documents(spark, tmp_path, texts):
    write_token_files(
        table(spark, texts),
        str(tmp_path),
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER),
        end_id=1,
    )
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == [
        (i, i, 1, b"\1\0\0\0") for i in range(len(texts))
    ]


@pytest.fixture(scope="module")
def model_file():
    return queries.resolve_tokenizer_path(queries.PIECE_MODEL)


def reference_n_best_scores(model, text, n_best):
    """Return the n best segmentation scores, using character-level dynamic programming over the full text."""

    @cache
    def score_piece(piece):
        piece_id = model.piece_to_id(piece.replace(" ", "▁"))
        if "▁" not in piece and not (
            model.is_unknown(piece_id)
            or model.is_control(piece_id)
            or model.is_byte(piece_id)
        ):
            return model.get_score(piece_id)
        return (-1e9 - 10) * len(piece.encode()) if len(piece) == 1 else None

    prefixed_text = text and f" {text}"
    best_scores = [[0.0]]
    for end in range(1, len(prefixed_text) + 1):
        edges = [
            (start, score_piece(prefixed_text[start:end]))
            for start in range(max(end - 16, 0), end)
        ]
        totals = (
            total + edge_score
            for start, edge_score in edges
            if edge_score is not None
            for total in best_scores[start]
        )
        best_scores.append(sorted(totals, reverse=True)[:n_best])
    return best_scores[-1]


@pytest.mark.parametrize("n_best", [1, 4, 30])
def test_n_best_segmentations_match_reference_and_round_trip(spark, model_file, n_best):
    model = SentencePieceProcessor(model_file=model_file)
    encoded = encode_pieces(odd_table(spark), model_file, n_best)
    assert collect_sorted_rows(encoded, "doc_id", "round_trip") == sorted(
        (doc_id, True) for doc_id, _ in get_id_text_pairs(make_edge_case_rows())
    )
    segmentations = (
        explode_segmentations(encoded)
        .distinct()
        .withColumn("text", decode_pieces("ids", model_file))
        .collect()
    )
    for doc_id, text in get_id_text_pairs(make_edge_case_rows()):
        paths = sorted(
            (row for row in segmentations if row.doc_id == doc_id),
            key=lambda row: row.rank,
        )
        assert [row.score for row in paths] == reference_n_best_scores(
            model, text, n_best
        )
        assert len({tuple(row.ids) for row in paths}) == len(paths)
        for row in paths[:4]:
            assert row.text == model.decode(row.ids) == text
            assert row.score == sum(
                -1e9 - 10 if model.is_byte(piece_id) else model.get_score(piece_id)
                for piece_id in row.ids
            )


def test_decodes_ids_from_sentencepiece_library(spark, model_file):
    model = SentencePieceProcessor(model_file=model_file)
    id_lists = [
        [1, *model.encode(" héllo  wörld ①\n"), 2],
        None,
        [],
        [None, -5, 10**6, 0],
        [model.piece_to_id("<0xE2>")],
    ]
    decoded = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).select(decode_pieces("ids", model_file))
    assert [row[0] for row in decoded.collect()] == [
        " héllo  wörld ①\n",
        None,
        "",
        "",
        "�",
    ]


def test_sample_corpus_round_trips(spark, small_dir, model_file):
    encoded = queries.piece_segmentations(spark, small_dir)
    assert collect_sorted_rows(encoded, "round_trip") == [(True,)] * len(
        read_sample_rows(small_dir)
    )
    assert encode_pieces(table(spark, []), model_file).collect() == []
    assert collect_sorted_rows(encode_pieces(table(spark, [None]), model_file)) == [
        (0, [], 0.0, [], True)
    ]
