"""Tests that the Jaccard similarity join finds exactly the same pairs as a brute-force comparison."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows
from tests.llm import corpus
from tillroll.llm import jaccard, tiles
from tillroll.llm.segments import Signatures, Similarity


def generate_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate texts of varying length with similarities on both sides of the thresholds, some in transitive chains."""
    rng, texts = random.Random(seed), []
    footer = corpus.words(rng, 12)
    for size in (1, 3, 5, 9, 14, 22, 35, 60, 100, 170, 400):
        variant = original = corpus.words(rng, size) + footer * (size % 2)
        for i in range(12):
            variant = corpus.apply_random_edits(
                rng, variant if i % 2 else original, rng.randint(0, 1 + size // 40)
            )
            texts.append(" ".join(variant[: len(variant) - rng.randint(0, size // 6)]))
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def expected_components(
    rows: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    components = {text: {text} for _, text in rows}
    for left, right in corpus.find_similar_text_pairs(components, width, threshold_pct):
        components |= dict.fromkeys(
            merged := components[left] | components[right], merged
        )

    def get_component_id(text: str) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other_text in rows
                if other_text in components[text] and doc_id is not None
            ),
            default=None,
        )

    shingle_counts = {text: len(corpus.shingles(text, width)) for text in components}
    return [
        (
            doc_id,
            shingle_counts[text],
            get_component_id(text) if shingle_counts[text] else doc_id,
        )
        for doc_id, text in rows
    ]


def compute_components(docs, width: int, threshold_pct: int):
    components_df = jaccard.with_similarity_components(
        docs, width=width, threshold=threshold_pct / 100
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


class LocalCounts:
    def __init__(self, marked: np.ndarray, unmarked: np.ndarray):
        self.marked = Counter(marked.tolist())
        self.all = self.marked + Counter(unmarked.tolist())

    def counts(self, keys: np.ndarray) -> np.ndarray:
        shared_keys = [
            key if self.all[key] > 1 and self.marked[key] else None
            for key in keys.tolist()
        ]
        return np.array(
            [
                [self.all[key] for key in shared_keys],
                [self.marked[key] for key in shared_keys],
            ]
        )


@pytest.mark.parametrize(
    "width, percent", [(1, 50), (1, 90), (2, 70), (4, 85), (5, 80), (3, 100)]
)
@pytest.mark.parametrize("seed", range(4))
def test_candidate_filter_has_no_false_negatives(seed, width, percent):
    texts = sorted({text for _, text in generate_near_duplicates(seed)})
    signatures = Signatures(pa.array(texts), Similarity(width, Fraction(percent, 100)))
    counts = LocalCounts(signatures.subsets, signatures.deletions())
    join_keys = {
        (text, is_probe): set() for text in texts for is_probe in (True, False)
    }
    for key, row_index, is_probe in zip(*signatures.entries(counts)):
        join_keys[texts[row_index], is_probe].add(key)
    is_candidate = dict(zip(texts, signatures.may_have_partners(counts)))

    for left, right in corpus.find_similar_text_pairs(texts, width, percent):
        assert is_candidate[left] and is_candidate[right]
        assert (
            join_keys[left, True] & join_keys[right, False]
            or join_keys[right, True] & join_keys[left, False]
        )


def test_shared_footer_produces_no_candidates():
    rng = random.Random(0)
    footer = corpus.words(rng, 40)
    texts = pa.array([" ".join(corpus.words(rng, 80) + footer) for _ in range(200)])
    signatures = Signatures(texts, Similarity(5, Fraction(4, 5)))
    assert not signatures.entries(
        LocalCounts(signatures.subsets, signatures.deletions())
    )[2].any()


def test_components_are_exact_when_groups_span_many_tiles(
    spark, tiny_blocks, large_joins, monkeypatch
):
    monkeypatch.setattr(tiles, "SIDE_TEXTS", 3)
    monkeypatch.setattr(jaccard, "PIVOTS", 1)
    rows = generate_near_duplicates(seed=5)
    assert_rows(
        compute_components(corpus.create_documents_df(spark, rows), 4, 85),
        expected_components(rows, 4, 85),
    )


def test_pairs_are_exact_and_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(14)]
    rows = [
        *generate_near_duplicates(seed=6),
        (1001, " ".join(words)),
        (1002, " ".join(words[:12])),
        (1003, " ".join(words[3:])),
    ]
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    expected = [
        tuple(sorted((min_id_by_text[left], min_id_by_text[right])))
        for left, right in corpus.find_similar_text_pairs(min_id_by_text, 5, 80)
    ]
    assert (1001, 1002) in expected and (1001, 1003) not in expected
    assert_rows(
        jaccard.find_similar_pairs(corpus.create_documents_df(spark, rows)), expected
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    body = " ".join(corpus.words(random.Random(0), 80))
    docs = corpus.create_documents_df(
        spark, [(i, f"{body} copy{i}") for i in range(1500)] + [(0, f"{body} copy0")]
    )
    input_row_counts = []

    def verified_links_spy(assignments_df, *args, **kwargs):
        input_row_counts.append(assignments_df.count())
        return tiles.verified_links(assignments_df, *args, **kwargs)

    monkeypatch.setattr(tiles, "SIDE_TEXTS", 50)
    monkeypatch.setattr(jaccard, "verified_links", verified_links_spy)
    deduped_df = jaccard.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row["doc_id"] for row in deduped_df.collect()] == [0]
    assert sum(input_row_counts) < 3 * 1500


def test_handles_edge_case_rows(spark):
    rows = corpus.edge_case_rows()
    components_df = jaccard.with_similarity_components(
        corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    )
    assert_rows(
        components_df.select("doc_id", "n_shingles", "component_id"),
        expected_components(rows, 5, 80),
    )
    corpus.assert_input_columns_preserved(components_df, ["n_shingles", "component_id"])


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard.with_similarity_components(
            corpus.create_documents_df(spark, []), threshold=0
        )
