"""Tests that packed sequences contain exactly the tokenizer's IDs, with little padding."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpus
from tillroll.llm import packing, packing_plan, tokens


def padding_ratio(histogram: dict[int, int], window: int) -> float:
    patterns = packing_plan.plan_sequences(histogram, window, depth=3)
    packed_counts = Counter()
    for pattern in patterns:
        assert pattern.repeats > 0 and 0 < sum(pattern.pieces.elements()) <= window
        packed_counts.update(
            {
                length: count * pattern.repeats
                for length, count in pattern.pieces.items()
            }
        )
    assert packed_counts == histogram
    capacity = window * sum(pattern.repeats for pattern in patterns)
    return 1 - sum(length * count for length, count in histogram.items()) / max(
        capacity, 1
    )


def expected_token_ids(tokenizer_path: str, rows: list[tuple]) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return Counter(
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for doc_id, text in rows
    )


@pytest.mark.parametrize("seed", range(5))
def test_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (12, 40)).astype(float)
    target = rng.integers(0, 100, 12) ** 2.0
    solution = packing_plan.non_negative_least_squares(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and gradient.max() < 1e-2
        and np.abs(gradient[solution > 0]).max() < 1e-2
    )


def test_least_squares_finds_exact_fit_missed_by_greedy_packing():
    assert padding_ratio({40: 1000, 30: 2000}, 100) == 0


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**11)), st.integers(0, 9))
@settings(deadline=None, database=None)
def test_packs_all_chunks_for_any_histogram(histogram, extra_capacity):
    padding_ratio(histogram, max(histogram, default=1) + extra_capacity)


@pytest.mark.parametrize(
    "typical, window", [(3, 2048), (300, 2048), (700, 2048), (300, 1001)]
)
def test_padding_is_small_for_short_and_long_documents(typical, window):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(typical), 1, 200_000).astype(int)
        % window
        + 1
    )
    assert padding_ratio(Counter(lengths.tolist()), window) < 0.015


def test_rejects_chunk_longer_than_window():
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        packing_plan.plan_sequences({9: 1}, 8, depth=3)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_match_reference_tokenizer(spark, name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 100)
    tokenizer_path = tokens.resolve_tokenizer_path(name)
    rows = [
        *corpus.edge_case_rows(),
        (
            20,
            "a<|endoftext|>b <|ENDOFTEXT|> it 's ΟΔΟΣ \u0301x 12 Word, WORD!! don't? Été.",
        ),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows)
    ).coalesce(2)
    chunks = tokens.tokenize_into_chunks(
        docs, tokenizer_path, end_id=1, window=10**6
    ).collect()
    actual = Counter(
        (chunk["doc_id"], *np.frombuffer(chunk["ids"], "<u4").tolist())
        for chunk in chunks
    )
    assert actual == expected_token_ids(tokenizer_path, rows)


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(0)
    tokenizer_path = tokens.resolve_tokenizer_path("word_bpe_49k.json")
    rows = [
        (i, corpus.generate_text(rng, rng.randint(0, 12)) if i % 3 else None)
        for i in range(600)
    ]
    sequences = packing.pack_documents(
        corpus.create_documents_df(spark, rows),
        tokenizer_path,
        end_id=1,
        pad_id=7,
        window=128,
    ).collect()

    chunks_by_doc_id = defaultdict(dict)
    for sequence in sequences:
        ids = np.frombuffer(sequence["ids"], "<u4")
        *chunks, padding = np.split(ids, np.cumsum(sequence["lengths"]))
        assert len(ids) == 128 and padding.tolist() == [7] * (
            128 - sequence["n_tokens"]
        )
        for doc_id, start, chunk in zip(
            sequence["doc_ids"], sequence["starts"], chunks
        ):
            chunks_by_doc_id[doc_id][start] = chunk.tolist()
    actual = Counter(
        (doc_id, *sum((doc_chunks[start] for start in sorted(doc_chunks)), []))
        for doc_id, doc_chunks in chunks_by_doc_id.items()
    )
    assert actual == expected_token_ids(tokenizer_path, rows)
    assert sorted(sequence["sequence_id"] for sequence in sequences) == list(
        range(len(sequences))
    )
    assert sum(sequence["n_tokens"] for sequence in sequences) > 0.98 * 128 * len(
        sequences
    )


def test_duplicate_chunks_get_distinct_positions(spark):
    chunks_df = spark.createDataFrame(
        [(None, 0, 3)] * 4 + [(1, 0, 2)] * 2, "doc_id long, start long, length long"
    )
    assigned_df = packing.assign_pieces_to_sequences(
        corpus.with_conflicting_columns(chunks_df), window=8
    )
    positions = sorted(
        map(tuple, assigned_df.select("sequence_id", "offset", "length").collect())
    )
    assert positions == [
        (sequence_id, offset, length)
        for sequence_id in (0, 1)
        for offset, length in ((0, 3), (3, 3), (6, 2))
    ]
    corpus.assert_input_columns_preserved(assigned_df, ["offset"])
