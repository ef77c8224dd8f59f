"""Tests for nearest-neighbour search over binary codes and vectors, checked against brute force."""

import numpy as np
import pytest

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns
from tillroll.llm import hamming, neighbours
from tillroll.llm.vectors import binary_quantize

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
CODES_SCHEMA = "vec_id long, code array<long>"


@pytest.fixture
def many_shards(monkeypatch):
    monkeypatch.setattr(hamming, "SHARD_ROWS", 150)


def generate_clustered_codes(count: int, n_words: int) -> np.ndarray:
    """Generate random binary codes, of which a third are identical and a third cluster around a few other codes."""
    rng = np.random.default_rng(0)
    bits = rng.random((count, 64 * n_words)) < 0.5
    bits[1::3] = bits[1]
    bits[2::3] = bits[rng.integers(0, 12, len(bits[2::3]))] ^ (
        rng.random(bits[2::3].shape) < 0.06
    )
    return np.packbits(bits, axis=1).view(np.uint64)


def expected_cosine_matches(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    normalized = {
        vec_id: np.divide(vector, np.abs(vector).max())
        for vec_id, vector in vectors.items()
    }
    normalized = {
        vec_id: vector / np.linalg.norm(vector) for vec_id, vector in normalized.items()
    }
    expected = []
    for query_id in query_ids:
        ranked = sorted(
            (-round(float(normalized[query_id] @ normalized[vec_id]), 12), vec_id)
            for vec_id in normalized
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return expected


@pytest.mark.parametrize("count, words", [(3, 1), (40, 1), (3000, 1), (500, 3)])
def test_radius_and_knn_search_match_brute_force(count, words):
    codes = generate_clustered_codes(max(count, 12), words)[:count]
    index = hamming.SegmentTables(codes)
    for code, segments in zip(codes[:6], index.split(codes[:6])):
        distances = np.bitwise_count(codes ^ code).sum(axis=1)
        for radius in (0, 1, 5, 12, 27 * words, 64 * words):
            assert (
                index.within(code, segments, radius).tolist()
                == np.flatnonzero(distances <= radius).tolist()
            )
        for k in (1, 7, count + 1):
            expected = np.argsort(distances, kind="stable")[:k]
            assert (
                index.nearest(code, segments, k, index.bits).tolist()
                == expected.tolist()
            )


def test_search_terminates_once_top_k_is_guaranteed(monkeypatch):
    codes = generate_clustered_codes(3000, 1)
    steps = []
    index = hamming.SegmentTables(codes)
    original_probe = index.probe
    monkeypatch.setattr(
        index,
        "probe",
        lambda segments, step: steps.append(step) or original_probe(segments, step),
    )
    row_indices = index.nearest(codes[2], index.split(codes[2:3])[0], 5, index.bits)
    assert max(steps) == index.distances(codes[2], row_indices).max() < 12


def test_nearest_codes_are_exact_across_shards(spark, many_shards):
    codes = generate_clustered_codes(600, 2)
    codes_df = spark.createDataFrame(
        list(enumerate(codes.view(np.int64).tolist())), CODES_SCHEMA
    )
    expected = [
        (query_id, rank, vec_id, distance)
        for query_id in range(0, 600, 20)
        for distances in [
            np.bitwise_count(codes ^ codes[query_id]).sum(axis=1).tolist()
        ]
        for rank, (distance, vec_id) in enumerate(
            sorted(zip(distances, range(600)))[:10], 1
        )
    ]
    assert_rows(
        hamming.find_nearest_codes(codes_df, codes_df.filter("vec_id % 20 = 0")),
        expected,
    )


def test_handles_duplicate_and_invalid_codes(spark):
    rows = [(1, [0]), (1, [0]), (2, [7]), (2, [3]), (3, [-1])]
    rows += [(4, None), (5, []), (6, [None]), (7, [0, 0]), (None, [0])]
    codes_df = with_conflicting_columns(spark.createDataFrame(rows, CODES_SCHEMA))
    matches_df = hamming.find_nearest_codes(
        codes_df, codes_df.filter("vec_id IN (1, 4, 7)")
    )
    assert_rows(matches_df, [(1, 1, 1, 0), (1, 2, 2, 2), (1, 3, 3, 64)])


def test_binary_quantize_emits_one_bit_per_dimension(spark):
    rows = [
        (1, [1.0] * 64 + [-1.0, 2.0]),
        (2, [0.0]),
        (3, None),
        (4, [1.0, float("nan")]),
        (5, []),
    ]
    codes_df = spark.createDataFrame(rows, VECTORS_SCHEMA).select(
        "vec_id", binary_quantize("embedding")
    )
    assert_rows(codes_df, [(1, [-1, 1]), (2, None), (3, None), (4, None), (5, None)])


def test_learned_rotation_reduces_quantization_error():
    sample = np.random.default_rng(0).standard_normal((2000, 100)) * np.linspace(
        3, 0.1, 100
    )
    centre, projection = neighbours.learn_rotation(sample, 64)
    assert np.allclose(projection.T @ projection, np.eye(64))
    assert (
        np.abs((sample - centre) @ projection).sum()
        > 1.05 * np.abs(sample[:, :64]).sum()
    )


def test_search_reaches_target_recall_with_exact_scores(spark, many_shards):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((25, 40))[
        rng.integers(0, 25, 900)
    ] + 0.8 * rng.standard_normal((900, 40))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = spark.createDataFrame(list(vectors.items()), VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 10 = 0")

    index = neighbours.build_index(vectors_df, max_sample=300)
    radius = index.radius_for(0.97)
    matches_df = index.search(queries_df, radius=radius)
    scores = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in collect_rows(matches_df)
    }
    expected_scores = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in expected_cosine_matches(
            vectors, list(range(0, 900, 10)), 5
        )
    }
    hits = scores.keys() & expected_scores.keys()
    assert radius < 28 and len(scores) == len(expected_scores)
    assert (
        0.9
        <= len(hits) / len(expected_scores)
        == pytest.approx(index.recall_of(matches_df, queries_df))
    )
    assert all(
        scores[pair] == pytest.approx(expected_scores[pair], abs=1e-11) for pair in hits
    )


def test_search_skips_invalid_vectors_and_expands_radius_when_too_few_matches(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [-1e300, 1e300],
        3: [0.0, 2.0**-1070],
        4: [0.0, 4.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (4, [0.0, 4.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    assert_rows(
        neighbours.build_index(vectors_df).search(vectors_df, radius=0),
        expected_cosine_matches(valid_vectors, list(valid_vectors), 5),
    )
