"""Tests that sequence packing and token files preserve the exact ids from tokenizing each full text."""

from __future__ import annotations

import zlib
from collections import Counter
from functools import cache
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgermill.llm import elias_fano, queries
from ledgermill.llm.packing import assemble_sequences, hilbert_keys, pack_along_curve
from ledgermill.llm.ragged import RaggedArray
from ledgermill.llm.token_files import ShardReader, read_token_files, write_token_files
from ledgermill.llm.tokens import TextEncoder, CachedWordEncoder, get_tokenizer_path
from tests.comparing import assert_rows, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
CHARACTERS = st.sampled_from("".join(EDGE_CASE_TEXTS[1:]) + "   ''sдd") | st.characters(
    codec="utf-8"
)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder(name: str) -> TextEncoder:
    return TextEncoder(Path(get_tokenizer_path(name)).read_bytes())


def encode_token_ids(text: str | None, name: str, end_id: int) -> bytes:
    return np.array(
        [*library(name).encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
    ).tobytes()


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@given(st.lists(st.text(CHARACTERS), min_size=1))
@settings(max_examples=300, deadline=None, database=None)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    assert encoder(name).by_words
    actual = encoder(name).encode(RaggedArray.from_binary(pa.array(texts)), 7)
    assert [ids.astype("<u4").tobytes() for ids in actual] == [
        encode_token_ids(text, name, 7) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_special_token_in_text_encodes_to_single_id(name):
    special_tokens = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof"]
    affixes = [
        "",
        "a",
        " ",
        "  ",
        "\n",
        "\u00a0",
        "!",
        "'s",
        "é",
        "\u0338",
        "7",
        "text|>",
        special_tokens[0],
    ]
    texts = list(
        map("".join, product(affixes, affixes, special_tokens, affixes, affixes))
    )
    actual = encoder(name).encode(RaggedArray.from_binary(pa.array(texts)), 7)
    assert encoder(name).by_words and actual[0].tolist() == [
        library(name).token_to_id(special_tokens[0]),
        7,
    ]
    assert [ids.astype("<u4").tobytes() for ids in actual] == [
        encode_token_ids(text, name, 7) for text in texts
    ]


def test_cache_eviction_does_not_change_output():
    cached_encoder = CachedWordEncoder(lambda words: words, np.dtype("u1"), capacity=50)
    for seed in range(5):
        texts = RaggedArray.from_binary(
            pa.array([generate_text(seed, 30), "", generate_text(0, 5)])
        )
        assert (
            cached_encoder.encode(texts, texts.values[1:] == 0x20).to_binary()
            == texts.to_binary()
        )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def collect_packed_sequences(spark, rows, num_ranges: int) -> list:
    docs_df = documents(spark, rows, "ids place range start")
    segments = pack_along_curve(
        docs_df, get_tokenizer_path(WORD_BPE), end_id=2, length=128, ranges=num_ranges
    ).collect()
    return sorted(segments, key=lambda segment: (segment.sequence_id, segment.offset))


def test_sequences_are_full_and_contain_each_token_once(spark):
    rows = (
        [(seed, generate_text(seed % 40, 3 * (seed % 40))) for seed in range(120)]
        + make_edge_case_rows()
        + [(5, "same id")]
    )
    segments = collect_packed_sequences(spark, rows, 7)
    position = 0
    rebuilt_docs = []
    for segment in segments:
        assert (segment.sequence_id, segment.offset) == divmod(
            position, 128
        ) and segment.offset + segment.length <= 128
        if segment.start == 0:
            rebuilt_docs.append([segment.doc_id, segment.doc_tokens, b""])
        assert (
            len(rebuilt_docs[-1][2]) == 4 * segment.start
            and len(segment.ids) == 4 * segment.length
        )
        rebuilt_docs[-1][2] += segment.ids
        position += segment.length
    expected_docs = [
        (doc_id, encode_token_ids(text, WORD_BPE, 2)) for doc_id, text in rows
    ]
    assert Counter(map(tuple, rebuilt_docs)) == Counter(
        (doc_id, len(ids) // 4, ids) for doc_id, ids in expected_docs
    )
    assert collect_packed_sequences(spark, rows[::-1], 1) == segments
    assert collect_packed_sequences(spark, [], 7) == []


def test_only_the_last_sequence_is_padded(spark):
    segments_df = pack_along_curve(
        documents(spark, [(1, "a b"), (2, "a b")]),
        get_tokenizer_path(WORD_BPE),
        2,
        length=4,
    )
    ids = encode_token_ids("a b", WORD_BPE, 2) * 2 + bytes([9, 0, 0, 0]) * 2
    assert_rows(
        assemble_sequences(segments_df, pad_id=9, length=4),
        [(0, ids[:16], [0, 3]), (1, ids[16:], [0])],
    )


def test_hilbert_order_clusters_documents_by_language(spark):
    languages = list(SYLLABLES)
    segments = collect_packed_sequences(
        spark,
        [(seed, generate_text(seed, 200, languages[seed % 3])) for seed in range(150)],
        4,
    )
    language_order = [segment.doc_id % 3 for segment in segments if segment.start == 0]
    assert np.mean([left == right for left, right in pairwise(language_order)]) > 0.8


def test_sample_segment_checksums_match_token_ids(spark, data_root):
    data_dir = data_root / "sf0.001"
    ids_by_doc = {
        row["doc_id"]: encode_token_ids(row["text"], WORD_BPE, 2)
        for row in read_table_rows(data_dir, "documents")
    }
    segments = queries.packed_sequences(spark, str(data_dir)).collect()
    assert 4 * sum(segment.length for segment in segments) == sum(
        map(len, ids_by_doc.values())
    )
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            ids_by_doc[segment.doc_id][4 * segment.start :][: 4 * segment.length]
        )


@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), min_size=1).map(sorted),
    st.integers(1, 40),
)
@settings(deadline=None, database=None)
def test_elias_fano_round_trips_with_random_access(values, repeats):
    values = np.repeat(np.array(values, "u8"), repeats)
    indices = np.random.default_rng(0).permutation(len(values))
    assert np.array_equal(
        elias_fano.EliasFano(elias_fano.encode(values)).take(indices), values[indices]
    )


def test_elias_fano_offsets_use_near_optimal_space():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    assert 8 * len(elias_fano.encode(offsets)) / len(offsets) < np.log2(1000) + 2.5


def test_token_files_round_trip_in_id_order(spark, tmp_path):
    rows = [
        (seed * 977 % 301 - 50, generate_text(seed, seed)) for seed in range(200)
    ] + make_edge_case_rows()
    rows += [
        (-(2**63), "least id"),
        (2**63 - 1, "greatest id"),
        (9000, "same id"),
        (None, None),
    ]
    docs_df = documents(spark, rows, "tie ids start")
    output_dir = str(tmp_path / "token files")
    write_token_files(
        docs_df, output_dir, get_tokenizer_path(BYTE_BPE), end_id=0, shard_tokens=2000
    )
    # Simulate a partially written shard left behind by a lost executor.
    Path(output_dir, "shard-0000000-00000-lost.tokens").write_bytes(b"half written")
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = Counter(
        (doc_id, encode_token_ids(text, BYTE_BPE, 0)) for doc_id, text in rows
    )
    assert Counter((row.doc_id, row.ids) for row in actual) == expected
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]
    assert len(list(Path(output_dir).glob("*.tokens"))) > 16
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, get_tokenizer_path(BYTE_BPE), end_id=0)
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(b"half written"))


def test_token_files_round_trip_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), get_tokenizer_path(BYTE_BPE), end_id=0
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_token_files(spark, data_root):
    expected, start = [], 0
    for row in sorted(
        read_table_rows(data_root / "sf0.001", "documents"),
        key=lambda row: row["doc_id"],
    ):
        ids = encode_token_ids(row["text"], BYTE_BPE, 0)
        expected.append((row["doc_id"], start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert_rows(queries.token_file_index(spark, str(data_root / "sf0.001")), expected)
