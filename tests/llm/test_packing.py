"""Tests that packing preserves all tokens, leaves no gaps and uses few sequences."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    prose,
    query_corpus,
    with_conflicting_columns,
)
from tillflow.llm import queries
from tillflow.llm.packing import pack_pieces, build_sequences
from tillflow.llm.packing_plan import (
    fill_best_fit,
    build_knapsack_table,
    plan_sequences,
)
from tillflow.llm.tokens import (
    TOKEN_ID_DTYPE,
    make_text_encoder,
    tokenize_into_pieces,
    get_tokenizer_path,
)


def build_expected_pieces(rows, tokenizer_file: str, max_tokens: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), max_tokens)):
            piece_tokens = np.array(ids[start : start + max_tokens], TOKEN_ID_DTYPE)
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def count_gapless_sequences(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_tokenizer_output_for_edge_cases(spark, name):
    pieces_df = tokenize_into_pieces(
        make_edge_case_documents(spark), get_tokenizer_path(name), 500, 0
    )
    assert_rows(
        pieces_df, build_expected_pieces(EDGE_CASE_ROWS, get_tokenizer_path(name), 500)
    )


@pytest.mark.parametrize("text_type", [pa.string(), pa.large_string()])
@pytest.mark.parametrize("known_bytes", [0, 2_000, 1_000_000])
def test_token_ids_are_independent_of_word_cache_size(known_bytes, text_type):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILE))
    cache = []
    encode = make_text_encoder(tokenizer, cache, known_bytes)
    for seed in range(100):
        texts = [f"{prose(seed, 10).title()}, {seed}!", "", "y" * 100]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        actual = encode(pa.array(texts, text_type))
        assert [
            np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in actual
        ] == expected
    assert sum(chunk.nbytes for chunk in cache[:-1]) <= known_bytes


def test_sample_corpus_packs_into_minimum_sequence_count(spark, sample_dir):
    rows = queries.packed_pieces(spark, sample_dir).collect()
    texts = query_corpus(sample_dir, "SELECT doc_id, text FROM documents")
    pieces = build_expected_pieces(
        texts, get_tokenizer_path(queries.TOKENIZER_FILE), 2048
    )
    assert_rows(
        [row[:5] for row in rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    assert count_gapless_sequences(rows, 2048) == math.ceil(
        sum(row.length for row in rows) / 2048
    )


def test_pieces_round_trip_through_sequences(spark):
    pieces_df = tokenize_into_pieces(
        make_edge_case_documents(spark),
        get_tokenizer_path(queries.TOKENIZER_FILE),
        256,
        0,
    )
    unpacked = [
        (doc_id, row.ids[4 * start : end and 4 * end])
        for row in build_sequences(pack_pieces(pieces_df, 256)).collect()
        for doc_id, (start, end) in zip(
            row.doc_ids, pairwise([*row.offsets, None]), strict=True
        )
    ]
    assert_rows(unpacked, pieces_df.select("doc_id", "ids"))


def test_handles_duplicates_invalid_lengths_and_conflicting_columns(spark):
    rows = [(1, 0, 3)] * 700 + [(None, None, 4), (2, 0, None), (3, 0, 0), (4, 0, 11)]
    pieces_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, piece int, length int")
    )
    packed = pack_pieces(pieces_df, 10).collect()
    assert_rows(
        [(row.doc_id,) for row in packed if row.sequence_id is None], [(2,), (3,), (4,)]
    )
    assert (
        count_gapless_sequences([row for row in packed if row.offset is not None], 10)
        == 234
    )
    assert {row["_rank"] for row in packed} == {"mine"}


def test_handles_empty_input(spark):
    assert pack_pieces(
        queries.build_document_pieces(documents(spark, [])), 2048
    ).isEmpty()


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=30)
)
def test_plan_assigns_every_piece_exactly_once(counts):
    planned_counts = Counter()
    for configuration, num_sequences in plan_sequences(np.array([0, *counts])).items():
        assert num_sequences > 0 and 0 < sum(configuration) <= len(counts)
        for length in configuration:
            planned_counts[length] += num_sequences
    assert planned_counts == Counter(dict(enumerate(counts, 1)))


def test_knapsack_table_matches_brute_force():
    prices = np.append(0, np.random.default_rng(0).random(12) * np.arange(1, 13))

    def find_max_value(capacity: int) -> float:
        return max(
            (prices[n] + find_max_value(capacity - n) for n in range(1, capacity + 1)),
            default=0,
        )

    assert build_knapsack_table(prices) == pytest.approx(
        [find_max_value(capacity) for capacity in range(13)]
    )


def test_plan_outperforms_best_fit_for_pieces_near_one_third_capacity():
    lengths = np.random.default_rng(0).integers(110, 230, 20_000)
    demand = np.bincount(lengths, minlength=513)
    assert plan_sequences(demand).total() < 1.01 * lengths.sum() / 512
    assert fill_best_fit(Counter(), demand).total() > 1.05 * lengths.sum() / 512
