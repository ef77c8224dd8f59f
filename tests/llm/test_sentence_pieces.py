"""Tests that the DataFrame-based lattice encoder matches the SentencePiece library and that decoding round-trips."""

import random
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.compare import assert_rows
from tests.llm import corpus
from tillroll.llm import sentence_pieces
from tillroll.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="module")
def bpe_model() -> str:
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def unigram_model(tmp_path_factory) -> str:
    """Return the path to a small synthetic unigram model that has no byte fallback and collapses repeated spaces."""
    rng, model = random.Random(0), ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    multi_char_pieces = {
        rng.choice(["▁", ""]) + "".join(rng.choices("aeinst", k=rng.randint(2, 4)))
        for _ in range(300)
    }
    for piece in [*"▁aeinst", *sorted(multi_char_pieces)]:
        model.pieces.add(piece=piece, score=-rng.uniform(3, 12))
    path = Path(tmp_path_factory.mktemp("model"), "unigram.model")
    path.write_bytes(model.SerializeToString())
    return str(path)


def generate_random_texts() -> list[tuple[int, str]]:
    """Generate texts with many possible segmentations, using small alphabets, repeated characters and several scripts."""
    rng = random.Random(1)
    alphabets = [
        "aeinst ",
        "el",
        "a ",
        " \n\t-",
        "=-*_.",
        "отнаеи ",
        "ab1é中文😀\u0301𝔘 ",
        "thequickbrownfox  ",
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 120)))
        for alphabet in alphabets
        for _ in range(150)
    ]
    texts += [
        char * count + "x"
        for char in " a-."
        for count in (*range(1, 50), 255, 256, 257)
    ]
    return list(enumerate(texts, 100))


def test_bpe_encoding_matches_sentencepiece_and_round_trips(
    spark, bpe_model, monkeypatch
):
    monkeypatch.setattr(sentence_pieces, "BLOCK_BYTES", 20_000)
    rows = (
        corpus.edge_case_rows()
        + generate_random_texts()
        + [(99, "the same row " * 20)] * 100
    )
    reference = SentencePieceProcessor(model_file=bpe_model)
    docs = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    encoded_df = sentence_pieces.encode(docs, bpe_model, decoded=True)
    actual = Counter(
        (doc_id, tuple(ids or ()), text) for doc_id, ids, text in encoded_df.collect()
    )
    assert actual == Counter(
        (doc_id, tuple(reference.encode(text or "")), text) for doc_id, text in rows
    )


def test_hot_word_lookups_are_partitioned_by_block_group(spark, bpe_model, monkeypatch):
    original_fn = sentence_pieces._asked_words
    blocks_per_group = 5

    def check_request_count(requests):
        assert len(requests) <= blocks_per_group
        return original_fn(requests)

    monkeypatch.setattr(sentence_pieces, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(sentence_pieces, "DISTRICT_BLOCKS", blocks_per_group)
    monkeypatch.setattr(sentence_pieces, "_asked_words", check_request_count)
    rows = [(doc_id, f"the {text}") for doc_id, text in generate_random_texts()]
    reference = SentencePieceProcessor(model_file=bpe_model)
    encoded_df = sentence_pieces.encode(
        corpus.create_documents_df(spark, rows), bpe_model
    )
    assert dict(encoded_df.collect()) == {
        doc_id: reference.encode(text) for doc_id, text in rows
    }


def test_unigram_segmentation_likelihood_matches_sentencepiece(spark, unigram_model):
    rows = generate_random_texts()
    reference = SentencePieceProcessor(model_file=unigram_model)
    encoded_df = sentence_pieces.encode(
        corpus.create_documents_df(spark, rows), unigram_model
    )
    actual = {
        doc_id: (ids, text)
        for doc_id, ids, text in sentence_pieces.decode(
            encoded_df, unigram_model
        ).collect()
    }
    for doc_id, text in rows:
        # Compare sorted IDs because segmentations with the same pieces in a different order have equal scores.
        assert sorted(actual[doc_id][0]) == sorted(reference.encode(text))
        assert actual[doc_id][1] == reference.decode(reference.encode(text))


def test_decode_handles_edge_case_ids(spark, bpe_model):
    word_id, lead_byte_id = SentencePieceProcessor(model_file=bpe_model).piece_to_id(
        ["▁the", "<0xC3>"]
    )
    rows = [
        (0, None),
        (1, []),
        (2, [1, word_id, 2]),
        (3, [word_id, lead_byte_id]),
        (4, [word_id, None, -1, 10**6]),
    ]
    decoded_df = sentence_pieces.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), bpe_model
    )
    expected = [None, "", "the", "the\ufffd", "the" + " ⁇ " * 3]
    assert_rows(decoded_df.select("doc_id", "decoded"), enumerate(expected))
