"""Substring deduplication matches a brute-force sliding window reference implementation."""

import random

import pytest

from tests.compare import assert_rows
from tests.llm import corpus
from tillroll.llm import substrings, words
from tillroll.llm.scratch import Scratch


def expected_kept_words(rows: list[tuple], window: int) -> dict[tuple, list[bytes]]:
    seen_ngrams, kept_words_by_row = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        doc_words, removed_positions = corpus.split(row[1]), set()
        for start in range(len(doc_words) - window + 1):
            if (ngram := tuple(doc_words[start : start + window])) in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        kept_words_by_row[row] = [
            word for i, word in enumerate(doc_words) if i not in removed_positions
        ]
    return kept_words_by_row


def assert_matches_reference(result_df, rows: list[tuple], window: int) -> None:
    expected = expected_kept_words(rows, window)
    actual_rows = result_df.collect()
    assert len(actual_rows) == len(rows)
    for row in actual_rows:
        doc_words = corpus.split(row["text"])
        kept_words = expected[row["doc_id"], row["text"]]
        assert corpus.split(row["kept_text"]) == kept_words
        assert (row["n_words"], row["n_removed"]) == (
            len(doc_words),
            len(doc_words) - len(kept_words),
        )
        assert row["n_removed"] or row["kept_text"] == row["text"]
        for start, length, source_id, source_start in row["removed_spans"]:
            sources = [
                corpus.split(text) for doc_id, text in rows if doc_id == source_id
            ]
            assert doc_words[start : start + length] in [
                source[source_start : source_start + length] for source in sources
            ]


def generate_overlapping_texts(seed: int) -> list[tuple[int, str]]:
    """Generate texts with overlapping excerpts of shared passages, repeated phrases and two-word vocabularies."""
    rng = random.Random(seed)
    passages = [corpus.words(rng, 40) for _ in range(3)]

    def generate_segment() -> list[str]:
        start = rng.randrange(30)
        return rng.choice(
            [
                rng.choice(passages)[start : start + rng.randint(3, 40)],
                corpus.words(rng, 8),
                corpus.words(rng, rng.randint(1, 3)) * 7,
                rng.choices("ab", k=25),
            ]
        )

    texts = [
        " ".join(word for _ in range(rng.randint(1, 4)) for word in generate_segment())
        for _ in range(120)
    ]
    return list(zip(rng.sample(range(1000), 130), texts + texts[:10]))


@pytest.mark.parametrize("window", [1, 6])
def test_branching_and_cyclic_repeats_match_reference(
    spark, tiny_blocks, large_joins, window
):
    rows = generate_overlapping_texts(seed=window)
    assert_matches_reference(
        substrings.remove_repeats(
            corpus.create_documents_df(spark, rows), window=window
        ),
        rows,
        window,
    )


def test_hash_collisions_cause_no_false_positives_or_negatives(spark, monkeypatch):
    mix_hash = words.mixed
    original_hash = words.hash_sequences
    monkeypatch.setattr(
        substrings,
        "hash_sequences",
        lambda *args: mix_hash(original_hash(*args) % 4001),
    )
    rows = generate_overlapping_texts(seed=2)
    assert_matches_reference(
        substrings.remove_repeats(corpus.create_documents_df(spark, rows), window=6),
        rows,
        6,
    )


def test_path_compaction_splits_where_a_text_enters_or_exits(spark):
    full_path_rows = [
        (edge, text_id, 10 * text_id + edge) for text_id in (1, 2) for edge in range(9)
    ]
    partial_path_rows = [(edge, 3, edge) for edge in range(3, 5)]
    occurrences_df = spark.createDataFrame(
        full_path_rows + partial_path_rows, "edge long, text_id long, start int"
    )
    with Scratch(spark, "paths") as scratch:
        paths_df = substrings._compact_paths(occurrences_df, scratch).select(
            "edge", "occurrences", "source.*", "continues"
        )
        assert_rows(paths_df, [(0, 2, 1, 10, None), (3, 3, 1, 13, 2), (5, 2, 1, 15, 4)])


def test_shared_passage_is_one_span_despite_prefixes_of_varying_length(spark):
    passage = [f"w{i}" for i in range(40)]
    rows = [
        (doc_id, " ".join([f"own{doc_id}", *passage[: 40 - max(doc_id - 9, 0)]]))
        for doc_id in range(40)
    ]
    result_df = substrings.remove_repeats(
        corpus.create_documents_df(spark, rows), window=5
    )
    assert_matches_reference(result_df, rows, 5)
    assert_rows(result_df.selectExpr("sum(size(removed_spans))"), [(39,)])


def test_cyclic_repetitions_are_merged_into_one_span(spark):
    rows = [(doc_id, f"own{doc_id} " + "tick tock " * 300) for doc_id in range(5)]
    result_df = substrings.remove_repeats(corpus.create_documents_df(spark, rows))
    assert_matches_reference(result_df, rows, 50)
    # Three spans: the first cycle, all later cycles, and the segment they repeat, which is also in the first text.
    assert_rows(result_df.selectExpr("max(size(removed_spans))"), [(3,)])


def test_kept_text_preserves_whitespace(spark):
    docs_df = corpus.create_documents_df(
        spark, [(1, "a b c"), (2, " x\n\na  b\tc y\r\n"), (3, "A b c")]
    )
    deduplicated_df = substrings.remove_repeats(docs_df, window=3).select(
        "doc_id", "kept_text"
    )
    assert_rows(deduplicated_df, [(1, "a b c"), (2, " x\n\ny\r\n"), (3, "A b c")])


def test_filtering_on_counts_does_not_reevaluate_udf(spark):
    docs_df = corpus.create_documents_df(
        spark, [(1, "a b c"), (2, "a b c"), (3, "a b c d")]
    )
    filtered_df = (
        substrings.remove_repeats(docs_df, window=3)
        .filter("n_removed < n_words")
        .select("doc_id", "kept_text")
    )
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert_rows(filtered_df, [(1, "a b c"), (3, "d")])


def test_handles_edge_case_rows(spark):
    rows = corpus.edge_case_rows()
    result_df = substrings.remove_repeats(
        corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    )
    assert_matches_reference(result_df, rows, 50)
    corpus.assert_input_columns_preserved(result_df, ["n_words"])
