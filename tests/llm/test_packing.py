"""Tests that packing plans cover every piece and document tokens round-trip through packing."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aeromart.llm.packing import assemble_sequences, pack_sequences
from aeromart.llm.packing_plan import (
    best_fit_decreasing,
    fit_pattern_counts,
    exact_fit_patterns,
    plan_sequences,
)
from aeromart.llm.queries import packed_sequences, read_table
from aeromart.llm.tokens import TOKEN_ID_DTYPE, default_tokenizer_file, token_pieces
from tests.llm.support import documents, random_words, table

TEXTS = [
    None,
    "",
    "one two three four five six seven",
    "one two three four five six seven eight",
    "It's  <|endoftext|> naïve\u00a0\u0085\x1c 日本語 😀\r\n\n  \t x \x00 12,345 'LL   ",
    *[" ".join(random_words(n, n)) for n in range(1, 40)],
]


def encode_token_ids(text: str | None, tokenizer: Tokenizer) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 0], TOKEN_ID_DTYPE).tobytes()


def count_sequences(plan) -> int:
    return sum(repeats for _, repeats in plan)


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24)
)
def test_plan_includes_every_piece_exactly_once(counts):
    plan = plan_sequences(np.array([0, *counts]))
    planned_counts = [
        sum(lengths.count(n + 1) * repeats for lengths, repeats in plan)
        for n in range(len(counts))
    ]
    assert planned_counts == counts
    assert all(
        0 < sum(lengths) <= len(counts) and repeats > 0 for lengths, repeats in plan
    )


def test_least_squares_outperforms_best_fit_decreasing():
    histogram = np.bincount([5, 4, 3, 6, 3, 3, 5, 5, 2, 4, 4, 4] * 1000, minlength=13)
    patterns = exact_fit_patterns(histogram)
    repeats = fit_pattern_counts(patterns, histogram)
    fitted_histogram = sum(np.bincount(lengths, repeats, 13) for lengths in patterns)
    assert repeats.min() >= 0 and fitted_histogram[1:] == pytest.approx(
        histogram[1:], abs=5
    )

    histogram = np.bincount([4, 3, 3] * 6000, minlength=11)
    assert (
        count_sequences(plan_sequences(histogram))
        == 6000
        < count_sequences(best_fit_decreasing(histogram))
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    packed_df = pack_sequences(
        token_pieces(documents(spark, list(enumerate(TEXTS))), tokenizer_path, 8), 8
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 8 * 4
    restored = [b""] * len(TEXTS)
    for row in packed_df.orderBy("piece").collect():
        assert 4 * row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 8
        )
        restored[row.doc_id] += sequences[row.sequence_id][4 * row.offset :][
            : 4 * row.length
        ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert restored == [encode_token_ids(text, tokenizer) for text in TEXTS]


def test_packs_null_ids_duplicates_and_very_long_text(spark):
    long_text = " " * 300_000 + "word " * 50_000
    docs_df = documents(
        spark, [(None, "a b")] * 900 + [(1, "a b")] * 2 + [(2, long_text)]
    )
    pieces_df = token_pieces(docs_df, default_tokenizer_file(), 2048)
    packed_rows = pack_sequences(
        pieces_df.selectExpr("*", "'own' AS rank", "'stale' AS offset"), 2048
    ).collect()
    num_tokens = (
        902 * 3
        + len(
            encode_token_ids(long_text, Tokenizer.from_file(default_tokenizer_file()))
        )
        // 4
    )
    positions = {
        (row.sequence_id, row.offset + i)
        for row in packed_rows
        for i in range(row.length)
    }
    assert len(positions) == num_tokens and {row.rank for row in packed_rows} == {"own"}


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(
        token_pieces(documents(spark, []), default_tokenizer_file(), 8), 8
    ).isEmpty()


def test_rejects_pieces_with_invalid_length(spark):
    pieces_df = table(
        spark, [(1, 0, 9), (2, 0, None)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="2 pieces have no length"):
        pack_sequences(pieces_df, 8)


def test_query_packs_sequences_with_minimal_padding(spark, medium):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    docs = read_table(spark, medium, "documents").collect()
    token_bytes = {row.doc_id: encode_token_ids(row.text, tokenizer) for row in docs}
    seq_lengths = Counter()
    for row in packed_sequences(spark, medium).orderBy("offset").collect():
        assert row.ids_crc32 == zlib.crc32(
            token_bytes[row.doc_id][4 * row.start :][: 4 * row.length]
        )
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert (
        4 * seq_lengths.total() == sum(map(len, token_bytes.values()))
        and max(seq_lengths.values()) == 2048
    )
    assert len(seq_lengths) <= 1.01 * math.ceil(seq_lengths.total() / 2048)
