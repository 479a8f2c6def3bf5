"""Tests that the max-plus scan matches SentencePiece token ids regardless of chunk boundaries."""

from __future__ import annotations

from collections import Counter
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ledgermill.llm import queries
from ledgermill.llm.pieces import (
    PieceEncoder,
    find_best_states,
    decode_pieces,
    encode_pieces,
)
from ledgermill.llm.ragged import RaggedArray
from ledgermill.llm.tokens import get_tokenizer_path
from tests.comparing import assert_rows, read_table_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, table

MODEL = "piece_bpe_32k.model"
FRAGMENTS = [
    " ",
    "     ",
    "a",
    "aaaa",
    "==",
    "----",
    "\n",
    "inter",
    "nation",
    "the",
    "é",
    "梦",
    "\U0001fae0",
    "ст",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=150).map("".join)


@cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(MODEL))


@cache
def encoder() -> PieceEncoder:
    return PieceEncoder(Path(get_tokenizer_path(MODEL)).read_bytes())


@given(TEXTS, st.sampled_from([1, 2, 7, 30, 70]))
@settings(max_examples=200, deadline=None, database=None)
def test_token_ids_match_sentencepiece_for_any_chunk_size(text, chunk_size):
    chunks = (
        encoder().split(RaggedArray.from_binary(pa.array([text])), chunk_size).flatten()
    )
    boundaries, cores = chunks.flatten()
    states = find_best_states(
        [np.array(matrix) for matrix in encoder().transfer(boundaries).to_pylist()]
    )
    ids = encoder().backtrace(
        boundaries, cores, pa.array(states[:-1]), pa.array(states[1:])
    )
    assert ids.flatten().to_pylist() == library().encode(text)


@pytest.mark.parametrize("count", range(1, 8))
def test_scan_finds_highest_scoring_path(count):
    matrices = list(np.random.default_rng(count).normal(size=(count, 3, 3)))
    paths = product(range(3), repeat=count + 1)
    best_path = max(
        paths,
        key=lambda path: sum(
            matrix[step] for matrix, step in zip(matrices, zip(path, path[1:]))
        ),
    )
    assert find_best_states(matrices) == list(best_path)


@pytest.mark.parametrize("chunk_bytes", [101, 1 << 15])
def test_large_and_edge_case_documents_round_trip(spark, chunk_bytes):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(1, 8000).replace(" ", "")),
        (2, " " * 700),
        (3, "梦里" * 9000),
        (4, "a▁b"),
    ]
    docs_df = documents(spark, rows, "ids row chunk rest")
    decoded_df = decode_pieces(
        encode_pieces(docs_df, get_tokenizer_path(MODEL), chunk_bytes),
        get_tokenizer_path(MODEL),
    )
    assert decoded_df.columns == ["doc_id", "row", "chunk", "rest", "ids", "text"]
    expected = [
        (doc_id, tuple(library().encode(text or "")), (text or "").replace("▁", " "))
        for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, tuple(row.ids), row.text) for row in decoded_df.collect()
    ) == Counter(expected)


def test_decode_handles_special_and_invalid_ids(spark):
    word_id = library().piece_to_id("▁the")
    space_byte_id = library().piece_to_id("<0x20>")
    id_lists = [
        [1, word_id, word_id, 2],
        [0, word_id],
        [space_byte_id, word_id],
        [word_id, library().piece_to_id("<0xFF>")],
        [2],
        [],
    ]
    expected = [(ids, library().decode(ids)) for ids in id_lists]
    expected += [(None, ""), ([None, -1, 10**6], library().decode([0, 0, 0]))]
    assert_rows(
        decode_pieces(
            table(spark, expected, "ids array<int>"), get_tokenizer_path(MODEL)
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_pieces(
            documents(spark, []).select("text"), get_tokenizer_path(MODEL)
        ).collect()
        == []
    )


def test_sample_documents_match_sentencepiece(spark, sample_dir):
    ids_by_doc = {
        row["doc_id"]: library().encode(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    assert_rows(
        queries.sentence_pieces(spark, sample_dir),
        [
            (doc_id, len(ids_by_doc[doc_id]), ids_by_doc[doc_id], True)
            for doc_id in ids_by_doc
        ],
    )
